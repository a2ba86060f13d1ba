"""Segment customers by recency, frequency and monetary value (RFM) using k-means."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import ColumnOrName
from tillworks.functions.money import money_sum
from tillworks.session import run_concurrently
from tillworks.sources.scratch import materialize

FEATURES = ("recency_days", "transaction_count", "total_amount")

# Width, in standard deviations, of the grid cells that customers are binned into before clustering.
CELL_WIDTH = 0.05
RESTARTS = 4

# Round means to this many decimals so that floating-point summation order cannot change the result.
_DECIMALS = 9


def compute_rfm_features(
    customers: DataFrame, transactions: DataFrame, cutoff: date
) -> DataFrame:
    """Compute ``FEATURES`` for each stored customer with a purchase before ``cutoff``."""
    return (
        transactions.filter(F.col("transaction_date") < cutoff)
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(cutoff), F.max("transaction_date")).alias("recency_days"),
            F.count("*").alias("transaction_count"),
            money_sum("amount").alias("total_amount"),
        )
        .join(customers, "customer_id", "left_semi")
    )


def segment_customers(
    rfm: DataFrame, num_segments: int = 5, seed: int = 42
) -> DataFrame:
    """Assign each customer a ``segment``, numbered from 1 in ascending order of typical spend.

    Features are log-transformed and standardised. K-means runs on weighted grid cells, whose number
    barely grows with the customer count, so iterations are cheap. The best of several restarts is
    kept, and each customer is assigned to the nearest cluster centre.
    """
    rfm = materialize(rfm)
    features = _standardise_features(rfm)

    def distance_to_centre(segment: int, centre: Sequence[float]) -> Column:
        distance = sum(
            (feature - coordinate) ** 2 for feature, coordinate in zip(features, centre)
        )
        return F.struct(distance.alias("distance"), F.lit(segment).alias("segment"))

    centres = _fit_cluster_centres(rfm, features, num_segments, seed) or [
        [0.0] * len(features)
    ]
    ranked_centres = enumerate(
        sorted(centres, key=lambda centre: centre[::-1]), start=1
    )
    nearest = F.array_min(
        F.array(
            *(distance_to_centre(segment, centre) for segment, centre in ranked_centres)
        )
    )
    return rfm.withColumn("segment", nearest["segment"])


def _standardise_features(rfm: DataFrame) -> list[Column]:
    """Return the z-score of each log-transformed feature, or 0 for a constant feature."""
    log_features = [F.log1p(feature) for feature in FEATURES]
    moments = rfm.agg(
        *(
            F.array(F.round(F.avg(x), _DECIMALS), F.round(F.stddev_pop(x), _DECIMALS))
            for x in log_features
        )
    ).first()
    return [
        (log_feature - mean) / stddev if stddev else F.lit(0.0)
        for log_feature, (mean, stddev) in zip(log_features, moments)
    ]


def _fit_cluster_centres(
    rfm: DataFrame, features: Sequence[Column], k: int, seed: int
) -> list[list[float]]:
    def aggregate_cells(*cell_keys: ColumnOrName) -> DataFrame:
        centroid = F.array(
            *(F.round(F.avg(feature), _DECIMALS) for feature in features)
        )
        cells = rfm.groupBy(F.struct(*cell_keys).alias("cell")).agg(
            centroid.alias("features"), F.count("*").alias("customers")
        )
        return materialize(cells.drop("cell").orderBy("features"))

    cells = aggregate_cells(*(F.floor(feature / CELL_WIDTH) for feature in features))
    if cells.count() <= k:
        cells = aggregate_cells(*FEATURES)
        first_cells = cells.take(k + 1)
        if len(first_cells) <= k:
            return [cell.features for cell in first_cells]

    points = cells.withColumn("features", array_to_vector("features"))

    def fit_kmeans(restart_seed: int) -> KMeansModel:
        estimator = KMeans(
            k=k, weightCol="customers", seed=restart_seed, maxIter=100, tol=0.002
        )
        return estimator.fit(points)

    models = run_concurrently(
        rfm.sparkSession, fit_kmeans, range(seed, seed + RESTARTS)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centre.tolist() for centre in best_model.clusterCenters()]
