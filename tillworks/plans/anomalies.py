"""Report suspicious transactions that pass the cleaning rules. No rows are deleted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import first_match
from tillworks.functions.money import COMPARISON_SCALE
from tillworks.operators.joins import lookup
from tillworks.operators.running import with_running_aggregates
from tillworks.sources.scratch import materialize

OUTLIER_FACTOR = 10


def find_near_duplicates(transactions: DataFrame) -> DataFrame:
    """Find transactions with the same customer, product and amount but different IDs.

    Each is paired only with its predecessor, so a group of n yields n - 1 rows, not all pairs.
    """
    match_cols = ["customer_id", "product_id", "amount"]
    order_cols = ["transaction_date", "transaction_id"]
    df = transactions.select(*match_cols, *order_cols)
    duplicates_df = with_running_aggregates(
        df, order_cols, match_cols, lags=order_cols
    ).filter("position > 1")
    return duplicates_df.select(
        "transaction_id",
        *match_cols,
        F.col("previous_transaction_id").alias("previous_id"),
        F.datediff("transaction_date", "previous_transaction_date").alias("days_apart"),
        "group_size",
    )


def compute_median_amounts(transactions: DataFrame) -> DataFrame:
    """Compute each product's exact ``lower_median`` and ``upper_median`` (equal for odd counts).

    Counts the rows per distinct amount, then locates the medians from the cumulative count.
    """
    counts_df = transactions.groupBy("product_id", "amount").agg(
        F.count("*").alias("sales")
    )
    running_df = with_running_aggregates(
        materialize(counts_df), ["amount"], ["product_id"], sums=["sales"]
    )
    medians_df = running_df.filter(
        "total_sales BETWEEN 2 * (running_sales - sales) AND 2 * running_sales"
    )
    return medians_df.groupBy("product_id").agg(
        F.min("amount").alias("lower_median"), F.max("amount").alias("upper_median")
    )


def find_amount_outliers(transactions: DataFrame) -> DataFrame:
    """Find amounts over ten times or under a tenth of the product's median.

    These suggest a misplaced decimal point. The comparison uses decimal arithmetic, so exactly ten
    times the median is not flagged.
    """

    def to_decimal(name: str) -> Column:
        return F.col(name).cast(f"decimal(14,{COMPARISON_SCALE})")

    medians_df = compute_median_amounts(transactions).select(
        "product_id",
        ((F.col("lower_median") + F.col("upper_median")) / 2).alias("median_amount"),
        (to_decimal("lower_median") + to_decimal("upper_median")).alias("twice_median"),
    )
    twice_amount = to_decimal("amount") * 2
    twice_median = F.col("twice_median")
    direction = first_match(
        {
            "high": twice_amount > twice_median * OUTLIER_FACTOR,
            "low": twice_amount * OUTLIER_FACTOR < twice_median,
        }
    )
    df = transactions.select("transaction_id", "product_id", "amount")
    return (
        lookup(df, materialize(medians_df), "product_id", spread_by="transaction_id")
        .select(*df.columns, "median_amount", direction.alias("direction"))
        .filter("direction IS NOT NULL")
    )
