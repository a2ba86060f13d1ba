"""Test generic operators against brute-force results and check partition balance under key skew."""

import random
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, rows_of
from tillworks.operators.components import connected_components, build_star_edges
from tillworks.operators.dedup import keep_first, mark_duplicates
from tillworks.operators.joins import lookup
from tillworks.operators.merge import diff_rows, merge_scd2, upsert_rows
from tillworks.operators.ranking import sample_per_group
from tillworks.operators.running import number_rows, with_running_aggregates
from tillworks.operators.sketches import (
    estimate_distinct_counts,
    find_heavy_hitters,
    estimate_quantiles,
)
from tillworks.operators.skew import make_hot_key_finders
from tillworks.session import configured, can_broadcast
from tillworks.sources.scratch import materialize


def create_skewed_df(spark, num_rows: int, hot_key_sql: str = "'hot'"):
    """Create a DataFrame in which one third of the rows share a single hot key."""
    key_expr = f"CASE WHEN id % 3 = 0 THEN {hot_key_sql} WHEN id % 50 != 1 THEN string(id % 997) END AS key"
    return spark.range(num_rows).selectExpr(
        "id AS row_no", key_expr, "pmod(hash(id), 5) AS value"
    )


def largest_partition_share(df) -> float:
    sizes = Counter(
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(sizes.values()) / sizes.total()


def test_keep_first_and_mark_duplicates_respect_order_column(spark, no_broadcasts):
    df = create_skewed_df(spark, 3000).repartition(5)
    first_row_by_key = {}
    for row_no, key, value in sorted(map(tuple, df.collect())):
        if value > 0:
            first_row_by_key.setdefault((key, value), row_no)

    deduped_df = keep_first(df.filter("value > 0"), ["key", "value"])
    assert_rows_equal(
        deduped_df, [(row_no, *keys) for keys, row_no in first_row_by_key.items()]
    )

    marked_rows = mark_duplicates(
        df, ["key", "value"], "beaten_by", among=df.value > 0
    ).collect()
    assert len(marked_rows) == 3000
    for row in marked_rows:
        first_row_no = first_row_by_key.get((row.key, row.value))
        assert row.beaten_by == (None if first_row_no == row.row_no else first_row_no)


def test_deduplication_distributes_hot_key_across_partitions(spark, no_broadcasts):
    df = create_skewed_df(spark, 90_000)
    with configured(spark, {"spark.sql.shuffle.partitions": "32"}):
        marked_df = mark_duplicates(df, ["key"], "beaten_by", among=df.row_no > 0)
        assert largest_partition_share(marked_df) < 0.06
    counts_df = marked_df.filter("key = 'hot'").groupBy("beaten_by").count()
    assert_rows_equal(counts_df, [(None, 2), (3, 29_998)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_standard_join(spark, no_broadcasts, how):
    df = create_skewed_df(spark, 9000)
    lookup_rows = [
        ("hot", 1),
        ("hot", 2),
        (None, 3),
        *((str(key), key) for key in range(500)),
    ]
    lookup_df = spark.createDataFrame(lookup_rows, "key string, detail int")
    joined_df = lookup(df, lookup_df, "key", how, spread_by="row_no")
    assert joined_df.columns == df.join(lookup_df, "key", how).columns
    assert_rows_equal(joined_df, rows_of(df.join(lookup_df, "key", how)))


@pytest.mark.parametrize("hot", ["'7'", "NULL"])
def test_lookup_distributes_hot_key_across_partitions(spark, no_broadcasts, hot):
    df = create_skewed_df(spark, 90_000, hot)
    lookup_df = spark.range(997).selectExpr("string(id) AS key", "id")
    with configured(spark, {"spark.sql.shuffle.partitions": "32"}):
        assert largest_partition_share(df.join(lookup_df, "key", "left")) > 0.33
        joined_df = lookup(df, lookup_df, "key", "left", spread_by="row_no")
        assert largest_partition_share(joined_df) < 0.06


def test_shared_sample_detects_only_hot_values_for_each_key(spark):
    finders = make_hot_key_finders(
        create_skewed_df(spark, 2_000_000), ["key"], ["value"], ["row_no"]
    )
    assert [sum(map(len, finder().by_pieces.values())) for finder in finders] == [
        1,
        5,
        0,
    ]


def test_lookup_matches_hot_keys_of_different_integer_types(spark, no_broadcasts):
    df = spark.range(9000).selectExpr("id", "int(id % 2) AS key")
    assert lookup(df, spark.range(2).toDF("key"), "key", spread_by="id").count() == 9000


def test_can_broadcast_requires_known_small_size(spark):
    small_df = materialize(spark.range(1000).toDF("key"))
    assert can_broadcast(small_df)
    assert not can_broadcast(spark.range(10**9))
    assert not can_broadcast(spark.createDataFrame([(1,)], "size_unknown int"))


@pytest.mark.parametrize("group_by", [[], ["key"], ["key", "value"]])
def test_running_aggregates_match_window_functions(spark, group_by):
    df = create_skewed_df(spark, 6000).selectExpr(
        "*", "row_no % 7 AS day", "nullif(value, 2) AS gappy"
    )
    partition_clause = f"PARTITION BY {', '.join(group_by)}" if group_by else ""
    over_clause = f"OVER ({partition_clause} ORDER BY day, row_no)"
    expected_df = df.selectExpr(
        "*",
        f"row_number() {over_clause}",
        f"count(*) OVER ({partition_clause})",
        f"sum(value) {over_clause}",
        f"sum(value) OVER ({partition_clause})",
        f"lag(gappy) {over_clause}",
    )
    assert_rows_equal(
        with_running_aggregates(df, ["day", "row_no"], group_by, ["value"], ["gappy"]),
        rows_of(expected_df),
    )


@pytest.mark.parametrize("group_by", [[], ["key"]])
def test_running_aggregates_split_large_group_across_partitions(
    spark, no_broadcasts, group_by
):
    with configured(spark, {"spark.sql.shuffle.partitions": "32"}):
        assert (
            largest_partition_share(
                with_running_aggregates(
                    create_skewed_df(spark, 90_000), ["row_no"], group_by
                )
            )
            < 0.08
        )


@pytest.mark.parametrize("count", [0, 1, 20, 21])
def test_number_rows_around_first_range_boundary(spark, count):
    numbered_df = number_rows(
        spark.range(count).selectExpr("-3 * id AS id"), ["id"], "place"
    )
    assert_rows_equal(numbered_df, [(-3 * n, count - n) for n in range(count)])


@pytest.mark.parametrize("remnant_edges", [0, 100_000])
def test_connected_components_match_brute_force(spark, remnant_edges):
    rng = random.Random(3)
    chain_edges = [(n, n + 1) for n in range(60)]
    star_edges = [(100, n) for n in range(101, 400)]
    random_edges = [
        (rng.randrange(500, 800), rng.randrange(500, 800)) for _ in range(200)
    ]
    edges = [*chain_edges, *star_edges, *random_edges, (900, 900), (1, 0)]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))

    actual_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), remnant_edges
    )
    assert_rows_equal(
        actual_df,
        [(node, min(members), len(members)) for node, members in components.items()],
    )


def test_star_edges_are_linear_and_skip_oversized_groups(spark):
    group_sizes = {"alone": 1, "at the limit": 3, "over it": 4}
    members = [
        (name, 10 * size + n) for name, size in group_sizes.items() for n in range(size)
    ]
    edges_df = build_star_edges(
        spark.createDataFrame(members, "name string, node int"), "name", "node", 3
    )
    assert_rows_equal(edges_df, [(31, 30), (32, 30)])


def test_upsert_replaces_rows_matching_any_unique_key(spark):
    target_df = spark.createDataFrame(
        [(1, "a"), (2, "b"), (3, "c")], "id int, code string"
    )
    updates_df = spark.createDataFrame([(1, "b")], target_df.schema)
    assert_rows_equal(
        upsert_rows(target_df, updates_df, ["id", "code"]), [(1, "b"), (3, "c")]
    )


def test_diff_rows_distinguishes_null_values_from_missing_rows(spark):
    old_df = spark.createDataFrame(
        [(1, None), (2, "x"), (3, "x"), (4, None)], "id int, a string"
    )
    new_rows = [(2, None), (3, "x"), (4, None), (5, None), (None, "x")]
    new_df = spark.createDataFrame(new_rows, old_df.schema)
    expected = [("1", "removed", None), ("2", "changed", "a"), ("5", "added", None)]
    assert_rows_equal(diff_rows(old_df, new_df, "id", ["a"]), expected)


def test_merge_scd2_closes_and_opens_versions_and_is_idempotent(spark):
    def january(day: int) -> datetime:
        return datetime(2027, 1, day)

    daily_snapshots = [
        [(1, "same"), (2, "x"), (3, None)],
        [(1, "same"), (2, None), (4, None)],
        *2 * [[(1, "same"), (2, None), (3, None), (4, None)]],
    ]
    schema = "id int, a string"
    history_df = spark.createDataFrame(
        [], f"{schema}, valid_from timestamp, valid_to timestamp"
    )
    for day, rows in enumerate(daily_snapshots, start=1):
        current_df = spark.createDataFrame(rows, schema)
        effective_at = january(day).replace(tzinfo=UTC)
        history_df = materialize(merge_scd2(history_df, current_df, "id", effective_at))
    assert_rows_equal(
        history_df,
        [
            (1, "same", january(1), None),
            (2, "x", january(1), january(2)),
            (2, None, january(2), None),
            (3, None, january(1), january(2)),
            (3, None, january(3), None),
            (4, None, january(2), None),
        ],
    )


@pytest.mark.parametrize("count", [0, 3])
def test_sketches_handle_empty_partitions(spark, no_broadcasts, count):
    df = spark.range(0, count, 1, 16).selectExpr("'k' AS key", "double(id) AS amount")
    assert_rows_equal(
        estimate_distinct_counts(df, ["key"]), [("key", count, min(count, 1))]
    )
    assert_rows_equal(
        find_heavy_hitters(df, ["key"]), [("key", "k", 3, 3)] if count else []
    )
    assert_rows_equal(
        estimate_quantiles(df, "key", "amount", [50]),
        [("k", 3, 50, 1.0)] if count else [],
    )


def test_sample_per_group_is_uniform_and_deterministic(spark):
    df = spark.range(5030).selectExpr("id", "id < 5000 AS large")
    sample = rows_of(sample_per_group(df, "large", "id", 100, seed=1))
    assert Counter(is_large for _, is_large in sample) == {True: 100, False: 30}
    assert 25 <= sum(row_id < 2500 for row_id, _ in sample) <= 75
    assert sample == rows_of(
        sample_per_group(df.repartition(3), "large", "id", 100, seed=1)
    )
    assert sample != rows_of(sample_per_group(df, "large", "id", 100, seed=2))
