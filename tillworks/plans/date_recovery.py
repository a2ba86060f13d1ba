"""Lenient fallback parsing for dates that the cleaning rules reject as invalid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import nullify_out_of_range_date, parse_date
from tillworks.functions.free_form_dates import (
    normalize_date_text,
    infer_date_format,
    replace_month_name,
)
from tillworks.functions.lenient_dates import normalize_lenient_date
from tillworks.operators.rows import with_column_evaluated_once
from tillworks.plans.cleaning import convert_dates


def with_lenient_dates(raw: DataFrame) -> DataFrame:
    """Normalize invalid ``date`` strings that match a lenient format, leaving others unchanged."""
    normalized = F.when(parse_date("date").isNull(), normalize_lenient_date("date"))
    recovered = F.when(parse_date("_retried").isNotNull(), F.col("_retried"))
    df = with_column_evaluated_once(raw, "_retried", normalized)
    return with_column_evaluated_once(df, "date", F.coalesce(recovered, "date")).drop(
        "_retried"
    )


def recover_dates(raw: DataFrame) -> DataFrame:
    """Return each row's ``transaction_date``, inferring it when no standard format matches.

    ``status`` is the standard parser's status, or ``guessed`` for inferred dates. ``precision`` is
    the granularity of the input: ``day``, ``month``, ``quarter`` or ``year``. Impossible dates stay
    invalid, and a missing year is never imputed.
    """
    status = F.col("date_status")
    steps = {
        "words": normalize_date_text(F.when(status == "invalid", F.col("date"))),
        "layout": infer_date_format("words"),
        "numbers": replace_month_name("layout.text"),
        "guess": parse_date("numbers"),
    }
    # Codegen would fuse plain projections into a method too large for the JVM to compile.
    df = convert_dates(raw)
    for name, expr in steps.items():
        df = with_column_evaluated_once(df, name, expr)
    inferred_date = nullify_out_of_range_date("guess")
    transaction_date = F.coalesce("transaction_date", inferred_date)
    return df.select(
        "row_no",
        "date",
        F.when(inferred_date.isNotNull(), "guessed").otherwise(status).alias("status"),
        transaction_date.alias("transaction_date"),
        F.when(transaction_date.isNotNull(), F.col("layout.precision")).alias(
            "precision"
        ),
    )
