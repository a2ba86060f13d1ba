"""Synthetic documents and corpus builders for tests."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' intermediate and output columns, or that need quoting.
CLASHING_COLUMNS = (
    *"row key range content kept keep_id place listed node digest component_id spans ids".split(),
    *"doc start length words n_words stratum quality toxic p host path verdict point".split(),
    "with.dot",
    "with `tick`",
)


def random_text(seed: int, num_words: int) -> str:
    """Generate text from random words so that different seeds share no phrases."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("ghiklmnoprstu", k=6)) for _ in range(num_words)
    )


LONG_TEXT = random_text(1, 40_000)

# Nulls, blanks, unusual whitespace and characters, very long text, duplicate rows and IDs.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "one"),
    (5, "ONE"),
    (6, "one two"),
    (7, "Été \u00a0 ÉTÉ\u2028x \x1c\x85 \0 😀 漢字 İ ß <|endoftext|>"),
    (8, LONG_TEXT),
    (9, "x" * 70_000),
    (10, random_text(2, 60)),
    (10, random_text(2, 60)),
    (11, random_text(3, 60)),
    (11, random_text(4, 60)),
    (None, random_text(5, 60)),
    (None, None),
    (-(2**63), "la " * 200),
    (2**63 - 1, "a | b\n\na | b\n \n \n#c\na | b"),
]


def corpus(
    spark: SparkSession, rows: list[tuple], columns=("doc_id", "text")
) -> DataFrame:
    """Create a DataFrame from ``rows``, adding a literal column per ``CLASHING_COLUMNS`` entry."""
    df = spark.createDataFrame(_to_arrow_table(rows, columns))
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_COLUMNS))


def write_documents(output_dir: Path, rows: list[tuple]) -> str:
    table = _to_arrow_table(rows, ("doc_id", "text"))
    pq.write_table(table, output_dir / "documents.parquet")
    return str(output_dir)


def _to_arrow_table(rows: list[tuple], columns: tuple[str, str]) -> pa.Table:
    ids, texts = zip(*rows) if rows else ((), ())
    return pa.table(
        [pa.array(ids, pa.int64()), pa.array(texts, pa.string())], names=list(columns)
    )
