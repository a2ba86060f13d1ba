"""Data quality reports on the raw exports, before cleaning."""

from collections.abc import Sequence
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.columns import sum_where
from tillworks.functions.dates import SUSPECT_DATES, is_day_month_ambiguous, utc_date
from tillworks.functions.emails import email_domain, is_denied_email, is_valid_email
from tillworks.functions.labels import STANDARD_CATEGORIES, standard_spelling
from tillworks.functions.missing import all_missing, is_missing
from tillworks.functions.money import in_money_range
from tillworks.functions.numbers import to_number
from tillworks.operators.joins import lookup
from tillworks.operators.profile import value_counts
from tillworks.operators.rows import (
    unpivot_columns,
    literal_rows,
    nullify_missing_values,
    union_labelled,
)
from tillworks.plans import cleaning
from tillworks.schema import EXPORTS, Datasets

BASELINE_DAYS = 28
ALERT_FACTOR = 3


def missing_markers(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each missing-value ``marker`` per column, treating null as an empty string."""
    return (
        unpivot_columns(raw, columns)
        .filter(is_missing("value"))
        .groupBy("column_name", F.coalesce("value", F.lit("")).alias("marker"))
        .agg(F.count("*").alias("row_count"))
    )


def count_email_defects(raw_customers: DataFrame) -> DataFrame:
    """Return one row of counts. ``invalid_emails`` covers missing and denylisted emails."""
    is_missing_email = is_missing("email")
    return raw_customers.agg(
        F.count("*").alias("rows"),
        F.count_if(is_missing_email).alias("missing_emails"),
        F.count_if(is_missing_email | is_denied_email("email")).alias("invalid_emails"),
    )


def count_date_defects(raw_transactions: DataFrame) -> DataFrame:
    """Return one row of counts. ``invalid_dates`` covers missing dates and ``SUSPECT_DATES``."""
    return raw_transactions.agg(*_date_defect_aggregates(copies=F.lit(1)))


def count_duplicate_transactions(raw_transactions: DataFrame) -> DataFrame:
    """Return one row counting exact duplicate transactions, excluding first occurrences."""
    return _compute_transaction_metrics(raw_transactions).select("duplicate_rows")


def count_rows_by_spelling(raw_products: DataFrame) -> DataFrame:
    """Return the ``row_count`` of each category ``spelling``."""
    counts = value_counts(
        nullify_missing_values(raw_products, ["category"]), "category"
    )
    return counts.withColumnRenamed("category", "spelling")


def count_distinct_spellings(raw_products: DataFrame) -> DataFrame:
    """Return one row with the number of distinct category spellings as ``category_variations``."""
    return count_rows_by_spelling(raw_products).agg(
        F.count("*").alias("category_variations")
    )


def build_quality_summary(raw: Datasets[DataFrame]) -> DataFrame:
    """Return all defect counts as ``dataset``, ``metric`` and ``value``, in one scan per export."""

    def unpivot_metrics(counts: DataFrame) -> DataFrame:
        return counts.unpivot([], counts.columns, "metric", "value")

    metrics_by_dataset = Datasets(
        customers=unpivot_metrics(count_email_defects(raw.customers)),
        products=_compute_product_metrics(raw.products),
        transactions=unpivot_metrics(_compute_transaction_metrics(raw.transactions)),
    )
    return union_labelled("dataset", metrics_by_dataset._asdict())


def profile_category_spellings(raw_products: DataFrame) -> DataFrame:
    """Return each category spelling with its standard form, frequency and rank (``place``).

    Both windows stay small: ranks are computed over the distinct frequencies (fewer than sqrt(2n)
    for n rows), and a category has at most as many spellings as its name has case variants.
    """
    counts = count_rows_by_spelling(raw_products)
    higher_frequency_window = Window.orderBy(F.desc("row_count")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = F.zeroifnull(F.sum("count").over(higher_frequency_window)) + 1
    frequency_ranks = (
        counts.groupBy("row_count").count().select("row_count", rank.alias("place"))
    )
    return (
        lookup(counts, frequency_ranks, "row_count", spread_by="spelling")
        .withColumn("category", standard_spelling("spelling"))
        .select(
            "spelling",
            "category",
            F.col("category").isin(*STANDARD_CATEGORIES).alias("recognised"),
            "row_count",
            F.count("*").over(Window.partitionBy("category")).alias("variations"),
            "place",
        )
    )


def profile_date_formats(raw_transactions: DataFrame) -> DataFrame:
    """Count the total, parsed and ambiguous rows for each date pattern, such as ``9999-99-99``.

    Date strings are aggregated first so that each distinct value is parsed only once.
    """
    date_counts = value_counts(
        nullify_missing_values(raw_transactions, ["date"]), "date"
    )
    mask_chars = "9" * len(digits) + "a" * len(ascii_letters)
    is_ambiguous = is_day_month_ambiguous("date", "transaction_date")
    return (
        cleaning.convert_dates(date_counts)
        .groupBy(F.translate("date", digits + ascii_letters, mask_chars).alias("shape"))
        .agg(
            F.sum("row_count").alias("row_count"),
            sum_where(F.col("date_status") == "ok", "row_count").alias("ok_rows"),
            sum_where(is_ambiguous, "row_count").alias("ambiguous_rows"),
            F.min("transaction_date").alias("earliest_date"),
            F.max("transaction_date").alias("latest_date"),
        )
    )


def profile_email_domains(raw_customers: DataFrame) -> DataFrame:
    """Count rows, valid rows, distinct valid emails and rows kept by cleaning, per email domain."""
    email_counts = raw_customers.groupBy("email").agg(F.count("*").alias("exported"))
    cleaned_emails = cleaning.clean_customers(raw_customers).select(
        "email", F.lit(True).alias("is_kept")
    )
    return (
        email_counts.withColumn("is_valid", is_valid_email("email"))
        .unionByName(cleaned_emails, allowMissingColumns=True)
        .groupBy(email_domain("email").alias("email_domain"))
        .agg(
            F.sum("exported").alias("row_count"),
            sum_where(F.col("is_valid"), "exported").alias("valid_rows"),
            F.count_if("is_valid").alias("distinct_valid_emails"),
            F.count_if("is_kept").alias("kept_rows"),
        )
    )


def daily_defects(raw_transactions: DataFrame) -> DataFrame:
    """Count rows and defects per UTC arrival date. A row with several defects counts toward each.

    Supports both batch and streaming input.
    """
    status = F.col("date_status")
    arrival_day = utc_date("received_at")
    parsed_df = cleaning.convert_dates(raw_transactions).withColumn(
        "money", to_number("amount")
    )
    return parsed_df.groupBy(arrival_day.alias("arrival_day")).agg(
        F.count("*").alias("row_count"),
        F.count_if(all_missing(EXPORTS.transactions.columns)).alias("empty_rows"),
        F.count_if(status == "missing").alias("missing_dates"),
        F.count_if(status.isin("invalid", "out_of_range")).alias("bad_dates"),
        F.count_if(F.col("transaction_date") > arrival_day).alias("future_dates"),
        F.count_if(~in_money_range("money")).alias("bad_amounts"),
    )


def flag_defect_spikes(daily_counts: DataFrame) -> DataFrame:
    """Flag days in ``daily_defects`` whose rate of missing or bad dates spikes above the baseline.

    The trailing baseline is built by exploding each day's counts over the next ``BASELINE_DAYS``
    days. Rates are compared by cross-multiplication, so a rate of exactly ``ALERT_FACTOR`` times
    the baseline does not trigger an alert.
    """
    exploded_df = daily_counts.select(
        "arrival_day",
        "row_count",
        (F.col("missing_dates") + F.col("bad_dates")).alias("bad_rows"),
        F.explode(F.sequence(F.lit(0), F.lit(BASELINE_DAYS))).alias("days_later"),
    )
    is_same_day = F.col("days_later") == 0
    counts_with_baseline = exploded_df.groupBy(
        F.date_add("arrival_day", "days_later").alias("arrival_day")
    ).agg(
        sum_where(is_same_day, "row_count").alias("row_count"),
        sum_where(is_same_day, "bad_rows").alias("bad_rows"),
        sum_where(~is_same_day, "row_count").alias("earlier_rows"),
        sum_where(~is_same_day, "bad_rows").alias("earlier_bad"),
    )
    scaled_bad_rate = F.col("bad_rows").cast("decimal(19,0)") * F.col("earlier_rows")
    scaled_baseline_rate = F.col("earlier_bad").cast("decimal(19,0)") * F.col(
        "row_count"
    )
    return counts_with_baseline.filter("row_count > 0").select(
        "arrival_day",
        "row_count",
        "bad_rows",
        F.try_divide("bad_rows", "row_count").alias("bad_rate"),
        F.try_divide("earlier_bad", "earlier_rows").alias("baseline_rate"),
        (scaled_bad_rate > scaled_baseline_rate * ALERT_FACTOR).alias("alert"),
    )


def _date_defect_aggregates(copies: Column) -> list[Column]:
    is_missing_date = is_missing("date")
    return [
        F.zeroifnull(F.sum(copies)).alias("rows"),
        sum_where(is_missing_date, copies).alias("missing_dates"),
        sum_where(is_missing_date | F.col("date").isin(*SUSPECT_DATES), copies).alias(
            "invalid_dates"
        ),
    ]


def _compute_transaction_metrics(raw_transactions: DataFrame) -> DataFrame:
    columns = EXPORTS.transactions.columns
    copies = F.col("count")
    distinct_df = (
        nullify_missing_values(raw_transactions, columns).groupBy(*columns).count()
    )
    duplicate_count = F.zeroifnull(F.sum(copies - 1)).alias("duplicate_rows")
    return distinct_df.agg(*_date_defect_aggregates(copies), duplicate_count)


def _compute_product_metrics(raw_products: DataFrame) -> DataFrame:
    """Count rows, distinct spellings and rows per spelling. Empty input still yields both totals."""
    spelling_counts = (
        nullify_missing_values(raw_products, ["category"]).groupBy("category").count()
    )
    partial_metrics = spelling_counts.selectExpr("""stack(3, 'rows', count,
                    'category_variations', bigint(category IS NOT NULL),
                    'category:' || category, count) AS (metric, value)""")
    default_rows = [
        {"metric": name, "value": 0} for name in ("rows", "category_variations")
    ]
    default_metrics = literal_rows(
        raw_products.sparkSession, default_rows, "metric string, value bigint"
    )
    return (
        partial_metrics.dropna()
        .union(default_metrics)
        .groupBy("metric")
        .agg(F.sum("value").alias("value"))
    )
