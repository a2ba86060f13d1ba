"""Many-to-one joins that use salting to handle skewed join keys."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.skew import HotKeys, find_hot_keys
from tillworks.session import can_broadcast


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: str,
    sample_from: DataFrame | None = None,
    hot_keys: Callable[[], HotKeys] | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with few rows per key, with the same result as ``join``.

    Spark broadcasts a table within the session's broadcast threshold, so ``rows`` is not shuffled.
    Otherwise both sides shuffle: hot keys are salted with a hash of the row id ``spread_by``, and
    only their lookup rows are replicated. Pass ``sample_from`` if a DataFrame with similar keys is
    cheaper to scan than ``rows``, or pass ``hot_keys`` from ``make_hot_key_finders``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how} join")
    if can_broadcast(table):
        return rows.join(table, key, how)
    skewed_keys = hot_keys() if hot_keys else find_hot_keys(sample_from or rows, key)
    if not skewed_keys:
        return rows.join(table, key, how)

    table_key = F.col(key).try_cast(rows.schema[key].dataType)
    salted = rows.withColumn("_piece", skewed_keys.piece(key, row_id=spread_by))
    replicated = table.withColumn(
        "_piece", F.explode(F.sequence(F.lit(0), skewed_keys.pieces(table_key) - 1))
    )
    return salted.join(replicated, [key, "_piece"], how).drop("_piece")
