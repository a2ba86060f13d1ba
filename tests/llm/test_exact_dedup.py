"""Tests for exact deduplication against a pure-Python reference that groups by normalised text."""

import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, random_text
from tillworks.llm import exact_dedup, queries
from tillworks.llm.exact_dedup import (
    DedupRule,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tillworks.llm.ranges import RangeBounds

HOT_KEY_ROWS = [(n, "a copy" + " " * (n % 7)) for n in range(100, 700)]
SHARED_PREFIX_ROWS = [
    (n, random_text(0, 20) + f" ends in {n % 450}") for n in range(700, 1300)
]


def brute_force(rows, prefer_longest) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        sort_key = (
            -len(text or "") if prefer_longest else 0,
            doc_id is None,
            doc_id or 0,
        )
        groups[re.sub(r"[ \t-\r]", "", text or "")].append((sort_key, doc_id))
    return [
        (
            doc_id,
            min(group)[1],
            len(group),
            rank == 0,
            sha256(content.encode()).hexdigest(),
        )
        for content, group in groups.items()
        for rank, (_, doc_id) in enumerate(sorted(group))
    ]


def test_sample_report_matches_brute_force(spark, sample_folder, sample_rows):
    assert_rows_equal(
        queries.exact_copies(spark, sample_folder), brute_force(sample_rows, True)
    )


@pytest.mark.parametrize("prefer_longest", [False, True])
def test_deduplicates_edge_cases_and_hot_key_across_ranges(
    spark, no_broadcasts, prefer_longest
):
    rows = EDGE_CASE_ROWS + HOT_KEY_ROWS + SHARED_PREFIX_ROWS
    docs = corpus(spark, rows)
    rule = DedupRule(prefer_longest=prefer_longest)
    expected = brute_force(rows, prefer_longest)
    assert_rows_equal(find_exact_duplicates(docs, rule), expected)

    deduped_df = drop_exact_duplicates(docs, rule)
    assert deduped_df.columns == docs.columns
    assert_rows_equal(
        deduped_df.select("doc_id"), [row[:1] for row in expected if row[3]]
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "hash_bytes", lambda content: F.lit(b"always the same")
    )
    assert_rows_equal(
        find_exact_duplicates(corpus(spark, SHARED_PREFIX_ROWS)),
        brute_force(SHARED_PREFIX_ROWS, False),
    )


def test_supports_custom_normalisation(spark):
    docs = corpus(spark, [(2, "Ab"), (1, "aB"), (3, "a b")])
    assert_rows_equal(
        drop_exact_duplicates(docs, DedupRule(F.lower)).select("doc_id"), [(1,), (3,)]
    )


def test_empty_input_returns_empty_output(spark):
    assert find_exact_duplicates(corpus(spark, [])).isEmpty()
    assert drop_exact_duplicates(corpus(spark, [])).isEmpty()


def test_range_partitioning_preserves_key_order_and_splits_hot_key(spark):
    df = spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, '5', string(id)) AS key")
    key = F.col("key").cast("binary")
    range_id = RangeBounds.sample(df, key, F.col("id")).range_of(key, F.col("id"))
    range_stats = sorted(
        df.groupBy(range_id).agg(F.min("key"), F.max("key"), F.count("*")).collect()
    )
    bounds = [bound for _, *min_max, _ in range_stats for bound in min_max]
    assert bounds == sorted(bounds)
    assert max(row_count for *_, row_count in range_stats) < 1500


def test_range_bounds_appear_once_in_query_plan(spark, monkeypatch, capsys):
    bounds = RangeBounds(bytes(range(80)))
    monkeypatch.setattr(RangeBounds, "sample", lambda *_, salt: bounds)
    exact_dedup._range_partition_and_sort(
        corpus(spark, HOT_KEY_ROWS).repartition(2), DedupRule()
    ).explain()
    assert capsys.readouterr().out.count(bounds.joined.hex().upper()) == 1
