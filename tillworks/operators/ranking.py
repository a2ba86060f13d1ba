"""Top-N selection and random sampling per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.columns import ColumnOrName
from tillworks.functions.draws import RandomSampler


def top_per_group(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    place: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their row number in the column ``place``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the
    ``row_number`` limit in each task before the shuffle, so no task receives an entire large group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return rows.withColumn(place, row_number).filter(F.col(place) <= limit)


def sample_per_group(
    rows: DataFrame, group_col: str, row_id: str, limit: int, seed: int
) -> DataFrame:
    """Uniformly sample up to ``limit`` rows per group. The result is independent of partitioning."""
    random_key = RandomSampler(seed, row_id).uniform("sample")
    return top_per_group(
        rows, [group_col], [random_key, row_id], limit, place="_place"
    ).drop("_place")
