"""Predict each customer's probability of buying again within a year using logistic regression.

Training features are computed as of one year before the cutoff, and labels come from the year that
follows. The model is then applied to features as of the cutoff, so data on or after the cutoff
cannot leak into the predictions.
"""

from datetime import date
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.sources.scratch import materialize, materialized

FEATURES = ("recency_days", "tenure_days", "purchases", "purchases_last_year")

# Examples whose log-transformed features match to this many decimals are merged into one weighted
# example, so the cost of each optimizer iteration barely grows with the customer count.
POOLED_DECIMALS = 1


def predict_repeat_purchases(
    customers: DataFrame, transactions: DataFrame, cutoff: date
) -> DataFrame:
    """Return each stored customer's ``probability`` at the cutoff and ``bought_again`` outcome."""
    cutoff_date = F.lit(cutoff)
    histories = materialize(
        transactions.groupBy("customer_id")
        .agg(
            _aggregate_purchase_features(F.add_months(cutoff_date, -12)).alias("past"),
            _aggregate_purchase_features(cutoff_date).alias("present"),
            F.bool_or(_in_year_before(F.add_months(cutoff_date, 12))).alias(
                "bought_again"
            ),
        )
        .filter("present.purchases > 0")
        .join(customers, "customer_id", "left_semi")
    )
    probability = 1 / (1 + F.exp(-_fit_log_odds(histories)))
    return histories.select(
        "customer_id",
        "present.recency_days",
        "bought_again",
        probability.alias("probability"),
    )


def _in_year_before(end_date: Column) -> Column:
    return F.col("transaction_date").between(
        F.add_months(end_date, -12), F.date_sub(end_date, 1)
    )


def _aggregate_purchase_features(end_date: Column) -> Column:
    """Return an aggregate that computes ``FEATURES`` from purchases before ``end_date``."""
    purchase_date = F.when(
        F.col("transaction_date") < end_date, F.col("transaction_date")
    )
    return F.struct(
        F.datediff(end_date, F.max(purchase_date)).alias("recency_days"),
        F.datediff(end_date, F.min(purchase_date)).alias("tenure_days"),
        F.count(purchase_date).alias("purchases"),
        F.count_if(_in_year_before(end_date)).alias("purchases_last_year"),
    )


def _fit_log_odds(histories: DataFrame) -> Column:
    """Fit the model and return its log-odds over ``present``, or a constant if a class is absent."""
    features = F.array(
        *(F.round(F.log1p(f"past.{name}"), POOLED_DECIMALS) for name in FEATURES)
    )
    label = (F.col("present.purchases_last_year") > 0).cast("int")
    weighted_examples = (
        histories.filter("past.purchases > 0")
        .groupBy(features.alias("point"), label.alias("label"))
        .agg(F.count("*").alias("customers"))
    )
    with materialized(histories.sparkSession, weighted_examples) as examples:
        class_counts = dict(examples.groupBy("label").sum("customers").collect())
        if len(class_counts) < 2:
            return F.lit(
                log((class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 1))
            )
        estimator = LogisticRegression(weightCol="customers", regParam=0.001, tol=1e-4)
        model = estimator.fit(examples.withColumn("features", array_to_vector("point")))
    weights = zip(FEATURES, model.coefficients.toArray().tolist())
    return (
        sum(F.log1p(f"present.{name}") * weight for name, weight in weights)
        + model.intercept
    )
