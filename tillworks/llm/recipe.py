"""Operator configuration shared by the corpus reports and the corpus pipeline.

A corpus folder holds ``documents.parquet``, ``labels.parquet`` (``doc_id``, ``quality``, ``toxic``)
and ``pages.parquet``.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm.byte_pairs import BytePairEncoding
from tillworks.llm.exact_dedup import DedupRule
from tillworks.llm.tokenizer_file import TokenizerFile
from tillworks.llm.toxicity import ClassifierChain, train_chain
from tillworks.llm.url_filter import ALLOW, BLOCK

# Among texts that differ only in whitespace, keep the longest, as it retains the most formatting.
DEDUP_RULE = DedupRule(prefer_longest=True)

END_OF_DOCUMENT_ID = 2

# Each rule is (host, path prefix, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def build_url_rules(spark: SparkSession) -> DataFrame:
    """Build the rules DataFrame from literals, since a Python list would start Python workers."""
    rules = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(rules))
        .toDF("host", "path", "verdict")
    )


def load_byte_pair_encoding(tokenizer_folder: str | None = None) -> BytePairEncoding:
    return BytePairEncoding.from_file(
        _vocabulary_path(tokenizer_folder, "byte_bpe_50k.tiktoken")
    )


def load_word_tokenizer(tokenizer_folder: str | None = None) -> TokenizerFile:
    path = _vocabulary_path(tokenizer_folder, "word_bpe_49k.json")
    return TokenizerFile.from_file(path, drops_white_space=True)


def train_toxicity_chain(spark: SparkSession, folder: str) -> ClassifierChain:
    """Train a classifier chain on categories derived from the labels, with overall toxicity last."""
    is_spam = F.col("quality") == 0
    is_toxic = F.col("toxic") == 1
    categories = {
        "spam": is_spam,
        "abusive_spam": is_spam & is_toxic,
        "toxic": is_toxic,
    }
    labels = read_table(spark, folder, "labels").select(
        "doc_id", *(flag.alias(name) for name, flag in categories.items())
    )
    return train_chain(read_table(spark, folder, "documents"), labels, list(categories))


def _vocabulary_path(folder: str | None, filename: str) -> Path:
    return Path(folder or os.environ["TOKENIZER_DIR"], filename)
