"""Report queries that run each operator over a full table in a corpus folder.

Texts and token ids returned by an operator are reported as digests, so that two runs can be
compared cheaply row by row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm import recipe
from tillworks.llm.byte_pairs import encode_and_decode
from tillworks.llm.corpus import extract_words
from tillworks.llm.exact_dedup import find_exact_duplicates
from tillworks.llm.html_text import extract_text
from tillworks.llm.minhash import MinHashConfig
from tillworks.llm.near_dedup import find_near_duplicates
from tillworks.llm.packing import pack_documents
from tillworks.llm.quality_rules import evaluate_quality
from tillworks.llm.recipe import read_table
from tillworks.llm.secret_scan import (
    ACCESS,
    ASSIGN,
    HEX,
    NoveltyConfig,
    find_secrets,
    learn_identifiers,
)
from tillworks.llm.substring_dedup import remove_repeated_passages
from tillworks.llm.toxicity import score_toxicity
from tillworks.llm.url_filter import apply_url_rules


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity over three-word shingles."""
    similarity = MinHashConfig(shingle_words=3, threshold=0.85)
    return find_near_duplicates(read_table(spark, folder, "documents"), similarity)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the visible text of each page, preserving block, list and table layout."""
    texts = extract_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics and whether it passes its language's quality rules."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    return evaluate_quality(docs, labels, stratum="lang").verdicts.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "failed_rules",
    )


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return encode_and_decode(
        read_table(spark, folder, "documents"), recipe.load_byte_pair_encoding()
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability per toxicity category and whether it is kept."""
    chain = recipe.train_toxicity_chain(spark, folder)
    return score_toxicity(read_table(spark, folder, "documents"), chain)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position of each piece."""
    docs = read_table(spark, folder, "documents")
    return pack_documents(
        docs, recipe.load_word_tokenizer(), recipe.END_OF_DOCUMENT_ID
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and identify the document to keep."""
    return find_exact_duplicates(
        read_table(spark, folder, "documents"), recipe.DEDUP_RULE
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of known-pattern matches."""
    docs = read_table(spark, folder, "documents")
    pattern_kinds = (ASSIGN, ACCESS, HEX)

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.concat_ws(",", formatted)

    return find_secrets(docs, NoveltyConfig(learn_identifiers(docs))).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words removed per document by substring deduplication with a 35-word window."""
    return remove_repeated_passages(
        read_table(spark, folder, "documents"), window=35
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.concat_ws(" ", extract_words("text")), 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each page's URL is allowed and which rule matched."""
    return apply_url_rules(
        read_table(spark, folder, "pages"), recipe.build_url_rules(spark)
    )
