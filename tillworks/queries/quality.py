"""Data profiling and data quality reports for the raw exports."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import profile, sketches
from tillworks.operators.rows import nullify_missing_values, union_labelled
from tillworks.plans import cleaning, quality
from tillworks.schema import EXPORTS
from tillworks.sources.snapshot import Snapshot


def _union_export_reports(
    snapshot: Snapshot, build_report: Callable[[DataFrame, Sequence[str]], DataFrame]
) -> DataFrame:
    reports = {
        export.name: build_report(snapshot.raw(export), export.columns)
        for export in EXPORTS
    }
    return union_labelled("dataset", reports)


def quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count invalid and missing emails and dates, category spellings and duplicate transactions."""
    return quality.build_quality_summary(Snapshot(spark, folder).exports())


def missing_markers(spark: SparkSession, folder: str) -> DataFrame:
    """Count the empty fields and missing-value tokens that are read as null, per column."""
    return _union_export_reports(Snapshot(spark, folder), quality.missing_markers)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each export column's missing and distinct counts, lengths and most frequent value."""
    return _union_export_reports(
        Snapshot(spark, folder),
        lambda raw, columns: profile.profile_columns(
            nullify_missing_values(raw, columns), columns
        ),
    )


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a low-cost approximate distinct count for each export column."""
    return _union_export_reports(
        Snapshot(spark, folder),
        lambda raw, columns: sketches.estimate_distinct_counts(
            nullify_missing_values(raw, columns), columns
        ),
    )


def approx_heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: customer and product ids in at least 1% of exported transactions."""
    ids = cleaning.convert_ids(Snapshot(spark, folder).raw(EXPORTS.transactions))
    return sketches.find_heavy_hitters(ids, ["customer_id", "product_id"])


def category_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each category spelling with its frequency and standard form."""
    return quality.profile_category_spellings(
        Snapshot(spark, folder).raw(EXPORTS.products)
    )


def date_shape_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each observed date format with its counts of parsed and ambiguous rows."""
    return quality.profile_date_formats(
        Snapshot(spark, folder).raw(EXPORTS.transactions)
    )


def email_domain_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count valid customer rows and rows retained after cleaning, per email domain."""
    return quality.profile_email_domains(Snapshot(spark, folder).raw(EXPORTS.customers))


def defect_rate_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag days when the date defect rate spikes above the previous four weeks' baseline."""
    daily_defects = quality.daily_defects(
        Snapshot(spark, folder).raw(EXPORTS.transactions)
    )
    return quality.flag_defect_spikes(daily_defects)


def count_bad_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Count customer rows with a missing or denylisted email."""
    return quality.count_email_defects(Snapshot(spark, folder).raw(EXPORTS.customers))


def count_bad_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Count transaction rows with a missing or known suspect date."""
    return quality.count_date_defects(Snapshot(spark, folder).raw(EXPORTS.transactions))


def count_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Count transaction rows that are exact duplicates of an earlier row."""
    return quality.count_duplicate_transactions(
        Snapshot(spark, folder).raw(EXPORTS.transactions)
    )


def spelling_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows per category spelling, sorted by descending frequency."""
    counts = quality.count_rows_by_spelling(
        Snapshot(spark, folder).raw(EXPORTS.products)
    )
    return counts.orderBy(["row_count", "spelling"], ascending=[False, True])


def count_category_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct category spellings."""
    return quality.count_distinct_spellings(
        Snapshot(spark, folder).raw(EXPORTS.products)
    )
