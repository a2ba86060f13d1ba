"""Tests for near deduplication against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, corpus, random_text
from tillworks.llm import near_dedup, queries
from tillworks.llm.minhash import SIGNATURE_VALUE, MinHashConfig
from tillworks.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tillworks.llm.tasks import map_batches, map_groups


def brute_force(rows, shingle_size: int, threshold: str) -> list[tuple]:
    def build_shingles(text):
        words = tuple((text or "").encode().lower().split())
        return {
            words[i : i + shingle_size]
            for i in range(max(len(words) - shingle_size + 1, 1))
        } - {()}

    shingle_sets = [(doc_id, build_shingles(text)) for doc_id, text in rows]
    min_jaccard = Fraction(threshold)
    component = {doc_id: doc_id for doc_id, _ in rows}
    eligible = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    for (left_id, left), (right_id, right) in combinations(eligible, 2):
        if not left.isdisjoint(right) and len(left & right) >= min_jaccard * len(
            left | right
        ):
            low, high = sorted((component[left_id], component[right_id]))
            component = {
                node: low if root == high else root for node, root in component.items()
            }
    return [
        (doc_id, len(shingles), component[doc_id], component[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    ]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.random()}"
    return " ".join(words)


def test_sample_report_matches_brute_force(spark, sample_folder, sample_rows):
    assert_rows_equal(
        queries.near_copies(spark, sample_folder), brute_force(sample_rows, 3, "0.85")
    )


def test_handles_edge_cases_transitive_matches_and_threshold_boundary(spark):
    words = random_text(20, 400).split()
    chain = [
        (100 + step, " ".join(words[10 * step : 10 * step + 104])) for step in range(25)
    ]
    at_threshold = [(200, random_text(21, 104)), (201, random_text(21, 84))]
    below_threshold = [(300, random_text(22, 104)), (301, random_text(22, 83))]
    suffix_edits = [
        (400, LONG_TEXT + " the end"),
        (401, LONG_TEXT[:200_000] + random_text(23, 9000)),
    ]
    rows = (
        EDGE_CASE_ROWS
        + chain
        + at_threshold
        + below_threshold
        + suffix_edits
        + [(500, random_text(4, 60))]
    )
    expected = brute_force(rows, 5, "0.8")
    assert {row[0] for row in expected if not row[3]} == {
        5,
        *range(101, 125),
        201,
        400,
        500,
    }

    docs = corpus(spark, rows)
    assert_rows_equal(find_near_duplicates(docs), expected)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows_equal(
        deduped_df.select("doc_id"), [*{row[:1] for row in expected if row[3]}, (None,)]
    )


def test_splitting_large_bucket_into_tiles_preserves_all_matches(spark, no_broadcasts):
    rng = random.Random(3)
    base_text = random_text(30, 150)
    texts = [apply_random_edits(base_text, rng.randint(1, 7), rng) for _ in range(300)]
    texts += [apply_random_edits(text, 1, rng) for text in texts[::3]]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    expected = brute_force(rows, 3, "0.85")
    assert 50 < sum(row[3] for row in expected) < 300
    actual_df = find_near_duplicates(
        corpus(spark, rows), MinHashConfig(3, 0.85), block_documents=16
    )
    assert_rows_equal(actual_df, expected)


def test_templated_documents_avoid_all_pairs_comparison(spark, monkeypatch):
    """Documents with a short suffix match only the bare template, exactly at the threshold. Those
    with a long suffix match only an injected near duplicate. One ID appears in both groups.
    """
    template = random_text(40, 104)
    short_rows = [(n, f"{template} {random_text(n, 25)}") for n in range(1000, 1200)]
    long_rows = [(n, f"{template} {random_text(n, 30)}") for n in range(1199, 1400)]
    rows = [
        *short_rows,
        *long_rows,
        (2000, template),
        (2001, long_rows[-1][1] + " twin"),
    ]
    expected = brute_force(rows, 5, "0.8")
    assert sum(row[3] for row in expected) == 201

    tile_row_counts = []

    def spy_map_groups(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return map_groups(tiles_df, *args)

    monkeypatch.setattr(near_dedup, "map_groups", spy_map_groups)
    assert_rows_equal(
        find_near_duplicates(corpus(spark, rows), block_documents=8), expected
    )
    assert tile_row_counts[-1] < 2 * len(rows)


@pytest.mark.parametrize(("batch_bytes", "most_rows"), [(2**21, 12_000), (1, 48_000)])
def test_shared_shingles_are_counted_once_per_batch(
    spark, monkeypatch, batch_bytes, most_rows
):
    """The texts have 47,960 shingles (8,160 distinct). Batch boundaries must not drop matches."""
    template = random_text(50, 204)
    rows = [(n, f"{template} {random_text(n, 40)}") for n in range(1000, 1199)] + [
        (2000, template)
    ]
    shingle_row_counts = []

    def spy_map_batches(texts_df, func, schema):
        if "shingle long" not in schema:
            return map_batches(texts_df, func, schema)
        shingles_df = map_batches(texts_df, func, schema, batch_bytes)
        shingle_row_counts.append(shingles_df.count())
        return shingles_df

    monkeypatch.setattr(near_dedup, "map_batches", spy_map_batches)
    actual_df = find_near_duplicates(corpus(spark, rows), block_documents=8)
    assert_rows_equal(actual_df, brute_force(rows, 5, "0.8"))
    assert 0 < sum(shingle_row_counts) <= most_rows


def test_empty_input_returns_empty_output(spark):
    assert drop_near_duplicates(corpus(spark, [])).isEmpty()


def test_pruning_bounds_match_beta_posterior():
    config = MinHashConfig(threshold=0.8, miss_probability=0.016)
    grid = np.linspace(0, 1, 200_001)

    def mass_above_threshold(matches: int, num_compared: int) -> float:
        density = grid**matches * (1 - grid) ** (num_compared - matches)
        return density[grid >= 0.8].sum() / density.sum()

    for num_compared, min_matches in config.fewest_matches.items():
        assert mass_above_threshold(min_matches - 1, num_compared) < 0.001
        assert mass_above_threshold(min_matches, num_compared) >= 0.001


@pytest.mark.parametrize(("shared", "fewest", "most"), [(80, 0.98, 1), (60, 0, 0.02)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    shared, fewest, most
):
    config = MinHashConfig(shingle_words=1, threshold=0.8, miss_probability=0.01)

    def is_pair_retained(seed: int) -> bool:
        pair = [
            config.sketch(random_text(seed, num_words).encode())[2]
            for num_words in (100, shared)
        ]
        signatures = np.frombuffer(b"".join(pair), SIGNATURE_VALUE).reshape(2, -1)
        candidate_pairs = np.argwhere(np.triu(config.share_a_band(signatures), 1))
        return len(config.prune(signatures, candidate_pairs)) == 1

    assert fewest <= np.mean([is_pair_retained(seed) for seed in range(500)]) <= most


def test_rejects_unachievable_miss_probability():
    with pytest.raises(ValueError, match="cannot reach"):
        MinHashConfig(threshold=0.05, hashes=32)
