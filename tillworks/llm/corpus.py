"""Text sanitization, tokenization and filtering helpers shared by all operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import ColumnOrName

# ASCII whitespace used to delimit words. Matches the delimiters of ``bytes.split()``.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = rf"[^{WHITESPACE_CHARS}]+"

MAX_BROADCAST_IDS = 2_000_000


def sanitize_text(column: str = "text") -> Column:
    """Cast the column to string, replacing null with "" and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def extract_words(text: ColumnOrName) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi or anti join ``docs`` to the single-column ``ids``, which should be cheap to count.

    Uses a broadcast join for up to ``MAX_BROADCAST_IDS`` ids and a shuffle join beyond that.
    """
    ids_df = ids.toDF("listed")
    right_df = F.broadcast(ids_df) if ids.count() <= MAX_BROADCAST_IDS else ids_df
    return docs.join(right_df, docs["doc_id"] == ids_df["listed"], how)
