"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus directory.
All stages except the last preserve the input columns. Null text is treated as an empty string
throughout, and an empty input DataFrame produces an empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillworks.llm import recipe
from tillworks.llm.exact_dedup import drop_exact_duplicates
from tillworks.llm.minhash import MinHashConfig
from tillworks.llm.near_dedup import drop_near_duplicates
from tillworks.llm.packing import assemble_sequences, pack_documents
from tillworks.llm.secret_scan import NoveltyConfig, learn_identifiers, redact_secrets
from tillworks.llm.toxicity import drop_toxic
from tillworks.session import build_session
from tillworks.sources.scratch import materialize, create_scratch_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows using a classifier chain trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, recipe.train_toxicity_chain(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate rows by text, ignoring whitespace. Blank texts collapse to a single row."""
    return drop_exact_duplicates(docs, recipe.DEDUP_RULE)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID per cluster (5-word shingles, Jaccard >= 0.8) and all blank texts."""
    return drop_near_duplicates(docs, MinHashConfig(shingle_words=5, threshold=0.8))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping rows. Rows with null text or no secrets are unchanged."""
    return redact_secrets(docs, NoveltyConfig(learn_identifiers(docs)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return their pieces with positions in 4,096-token sequences."""
    return pack_documents(docs, recipe.load_word_tokenizer(), recipe.END_OF_DOCUMENT_ID)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, staging intermediate results as Parquet in shared scratch."""
    docs = recipe.read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with create_scratch_folder(spark, "pipeline") as scratch_dir:
        for name, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir), scratch_dir / name)
        # Packing materializes its own output, so the intermediate tables are safe to delete.
        return final_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the sequences")
    parser.add_argument("--pad-id", type=int, default=0)
    args = parser.parse_args()
    pieces_df = run(build_session("corpus pipeline"), args.corpus)
    assemble_sequences(pieces_df, args.pad_id).write.parquet(args.output)


if __name__ == "__main__":
    main()
