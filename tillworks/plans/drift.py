"""Detect drift between a new transaction export and the store, to block well-formed but bad data.

Amounts in the wrong unit, a stuck clock or mixed-up product IDs pass row-level validation. They
show up in the distributions of amounts, dates and categories across the loadable rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.columns import sum_where
from tillworks.operators.joins import lookup
from tillworks.operators.rows import literal_rows
from tillworks.operators.running import with_running_aggregates
from tillworks.plans import cleaning
from tillworks.plans.sales import with_category
from tillworks.schema import PRODUCTS, TRANSACTIONS, Datasets
from tillworks.sources.csv_files import land_exports
from tillworks.sources.scratch import materialize, create_scratch_folder
from tillworks.sources.store import Store

DRIFT_THRESHOLD = 0.15
DRIFT_COLUMNS = ("amount", "transaction_date", "category")

_VALUE_COLUMNS = ["column_name", "number", "text"]


class DriftedExport(ValueError):
    """Raised when an export has drifted too far from the stored data to be loaded."""


def check_export_drift(
    store: Store, paths: Datasets[str], limit: float = DRIFT_THRESHOLD
) -> DataFrame:
    """Run ``measure_drift`` on the CSV exports at ``paths`` without modifying any table."""
    with create_scratch_folder(store.spark, "landing") as landing:
        return _measure_export_drift(
            store, land_exports(store.spark, paths, landing.path), limit
        )


def raise_on_drift(store: Store, raw: Datasets[DataFrame], limit: float) -> None:
    """Raise ``DriftedExport`` if the exports fail the drift check."""
    drifted_df = (
        _measure_export_drift(store, raw, limit)
        .filter("drifted")
        .select("column_name", "distance")
    )
    if distances := dict(drifted_df.collect()):
        raise DriftedExport(
            f"The transactions are over {limit} from the stored ones: {distances}"
        )


def measure_drift(
    store: Store,
    raw: Datasets[DataFrame],
    limit: float = DRIFT_THRESHOLD,
    expected: Sequence[str] = (),
) -> DataFrame:
    """Compute the ``distance`` from the stored distribution for each ``feed`` and drift column.

    Amounts and dates use the Kolmogorov-Smirnov statistic, and categories use total variation
    distance. ``drifted`` is true if the distance exceeds ``limit``, or if the feed has no loadable
    rows and the store is not empty. Any drifted column sets the feed's ``status`` to ``FAIL``.
    Feeds listed in ``expected`` are reported even if they have no rows.
    """
    new_rows = F.col("new_rows")
    old_rows = F.col("old_rows")
    counts_df = materialize(_value_counts(store, raw))
    stored_count = (
        counts_df.filter("feed IS NULL AND column_name = 'amount'")
        .agg(F.sum("rows"))
        .first()[0]
    )

    expected_df = literal_rows(
        store.spark, [{"feed": feed} for feed in expected], "feed string"
    )
    feeds_df = raw.transactions.select("feed").union(expected_df).distinct()
    feed_columns_df = feeds_df.withColumn(
        "column_name", F.explode(F.lit(list(DRIFT_COLUMNS)))
    )
    has_drifted = F.coalesce(F.round("distance", 9) > limit, old_rows > 0)
    feed_failed = F.bool_or("drifted").over(Window.partitionBy("feed"))
    return materialize(
        feed_columns_df.join(
            _compute_distances(counts_df), ["feed", "column_name"], "left"
        )
        .withColumns(
            {"new_rows": F.zeroifnull(new_rows), "old_rows": F.lit(stored_count or 0)}
        )
        .select("feed", "column_name", new_rows, old_rows.cast("bigint"), "distance")
        .withColumn("drifted", has_drifted)
        .withColumn("status", F.when(feed_failed, "FAIL").otherwise("PASS"))
    )


def _measure_export_drift(
    store: Store, raw: Datasets[DataFrame], limit: float
) -> DataFrame:
    feed_df = raw.transactions.withColumn("feed", F.lit(TRANSACTIONS.name))
    return measure_drift(
        store, raw._replace(transactions=feed_df), limit, [TRANSACTIONS.name]
    )


def _value_counts(store: Store, raw: Datasets[DataFrame]) -> DataFrame:
    """Count ``rows`` per feed, drift column and value. Stored data has a null ``feed``."""
    customers = cleaning.clean_customers(raw.customers)
    products = materialize(cleaning.clean_products(raw.products))
    incoming_df = cleaning.loadable_transactions(
        raw.transactions, customers, products, within=["feed"]
    )
    stored_df = with_category(
        store.read_or_empty(TRANSACTIONS), store.read_or_empty(PRODUCTS)
    )
    combined_df = with_category(materialize(incoming_df), products).select(
        "feed", *DRIFT_COLUMNS
    )
    combined_df = combined_df.unionByName(
        stored_df.select(*DRIFT_COLUMNS), allowMissingColumns=True
    )
    unpivoted_df = combined_df.selectExpr(
        "feed",
        """stack(3, 'amount', amount, '',
                    'transaction_date', double(unix_date(transaction_date)), '',
                    'category', double(category IS NULL), coalesce(category, ''))
           AS (column_name, number, text)""",
    )
    return unpivoted_df.groupBy("feed", *_VALUE_COLUMNS).agg(F.count("*").alias("rows"))


def _compute_distances(counts_df: DataFrame) -> DataFrame:
    """Compute the distance from the stored baseline for each feed and column.

    The largest CDF gap occurs at or just before one of the feed's own values, and only categories
    present in the feed can be overrepresented. This avoids cross joining stored values with feeds.
    """
    order_cols = _VALUE_COLUMNS[1:]
    group_cols = _VALUE_COLUMNS[:1]
    stored_df = counts_df.groupBy(_VALUE_COLUMNS).agg(
        sum_where(F.isnull("feed"), "rows").alias("old")
    )
    baseline_df = with_running_aggregates(
        materialize(stored_df), order_cols, group_cols, ["old"]
    ).drop("position", "group_size")
    incoming_df = with_running_aggregates(
        counts_df.filter("feed IS NOT NULL"),
        order_cols,
        ["feed", *group_cols],
        ["rows"],
    )
    joined_df = lookup(
        incoming_df.withColumn("value", F.struct(*_VALUE_COLUMNS)),
        baseline_df.withColumn("value", F.struct(*_VALUE_COLUMNS)).drop(
            *_VALUE_COLUMNS
        ),
        "value",
        spread_by="feed",
        sample_from=counts_df.select(F.struct(*_VALUE_COLUMNS).alias("value")),
    )
    freq_diff = F.col("rows") / F.col("total_rows") - F.try_divide("old", "total_old")
    cdf_diff = F.col("running_rows") / F.col("total_rows") - F.try_divide(
        "running_old", "total_old"
    )
    distance = F.when(
        F.col("column_name") == "category", F.sum((freq_diff + F.abs(freq_diff)) / 2)
    )
    return joined_df.groupBy("feed", "column_name").agg(
        F.sum("rows").alias("new_rows"),
        distance.otherwise(
            F.max(F.greatest(F.abs(cdf_diff), F.abs(cdf_diff - freq_diff)))
        ).alias("distance"),
    )
