"""Test substring deduplication and the FM-index against brute-force reference implementations."""

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal, sort_rows
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, corpus, random_text
from tillworks.llm import queries, substring_dedup
from tillworks.llm.anchors import segment_texts
from tillworks.llm.fm_index import FmIndex, WaveletTree
from tillworks.llm.substring_dedup import remove_repeated_passages


def brute_force(rows, window: int) -> list[tuple]:
    """Return the ID, word count, removed word count and remaining words for each row."""
    tokenized = [
        (doc_id, tuple((text or "").encode().split())) for doc_id, text in rows
    ]

    def get_ngrams(words):
        return [words[i : i + window] for i in range(len(words) - window + 1)]

    counts = Counter(ngram for _, words in tokenized for ngram in get_ngrams(words))
    expected = []
    for doc_id, words in tokenized:
        starts = [i for i, ngram in enumerate(get_ngrams(words)) if counts[ngram] > 1]
        removed = {pos for start in starts for pos in range(start, start + window)}
        remaining = [word for pos, word in enumerate(words) if pos not in removed]
        expected.append((doc_id, len(words), len(removed), remaining))
    return expected


def assert_matches_brute_force(spark, rows, window: int, **options) -> None:
    result = remove_repeated_passages(corpus(spark, rows), window, **options).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, row.text.encode().split())
        for row in result
    ]
    assert sort_rows(actual) == sort_rows(brute_force(rows, window))


def test_report_matches_brute_force_on_sample(spark, sample_folder, sample_rows):
    expected = [
        (*fields, sha256(b" ".join(remaining)).hexdigest())
        for *fields, remaining in brute_force(sample_rows, 35)
    ]
    assert_rows_equal(queries.repeated_passages(spark, sample_folder), expected)


def test_handles_edge_case_rows_and_passages_near_window_length(spark, no_broadcasts):
    boundary_rows = [
        (
            100 + 10 * length + copy,
            f"{random_text(copy + 10, 9)} {random_text(length, length)} end{copy}",
        )
        for length in (34, 35, 36)
        for copy in range(2)
    ]
    intra_doc_duplicates = [
        (20, f"{random_text(40, 40)} and {random_text(40, 40)}"),
        (21, "a b c " * 13),
    ]
    rows = (
        EDGE_CASE_ROWS
        + boundary_rows
        + intra_doc_duplicates
        + [(22, "o " * 35), (23, LONG_TEXT[-700:])]
    )
    assert_matches_brute_force(spark, rows, 35, shard_words=500)


@pytest.mark.parametrize("window", [1, 9])
def test_handles_small_vocabulary_with_many_shards_and_hot_anchors(
    spark, monkeypatch, window
):
    monkeypatch.setattr(substring_dedup, "SAMPLED_SHARE", 0.5)
    rng = random.Random(window)
    rows = [(n, " ".join(rng.choices("abcd", k=rng.randrange(80)))) for n in range(300)]
    assert_matches_brute_force(
        spark, [*rows, (300, "a unique b")], window, shard_words=4000
    )


def test_preserves_whitespace_around_removed_passage(spark):
    rows = [(1, " keep\tthis a b\nc\n\nand this "), (2, "a  b c")]
    result = (
        remove_repeated_passages(corpus(spark, rows), window=3).sort("doc_id").collect()
    )
    assert [(row.text, row.spans) for row in result] == [
        (" keep\tthis \n\nand this ", [(2, 5)]),
        ("", [(0, 3)]),
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_passages(corpus(spark, [])).isEmpty()


def test_hot_anchor_windows_are_redistributed():
    texts = [
        f"{random_text(n, 20)} {random_text(0, 30)} {random_text(n + 500, 20)}".encode()
        for n in range(1, 500)
    ]
    baseline = segment_texts(texts, 35, np.empty(0, int))
    hot_anchors = [
        anchor for anchor, count in Counter(baseline.anchor).items() if count > 1
    ]
    assert hot_anchors
    assert (
        max(Counter(segment_texts(texts, 35, np.array(hot_anchors)).anchor).values())
        == 1
    )


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.text("abc", min_size=1, max_size=12), st.booleans()), min_size=1
    ),
    st.text("abcz", max_size=15),
    st.sampled_from([1, 2]),
)
def test_matching_statistics_agree_with_naive_search(entries, query, min_count):
    def encode(text: str) -> np.ndarray:
        return np.array([ord(char) - 96 for char in text], int)

    def count_matches(substring: str) -> int:
        return sum(
            (1 + is_duplicated) * text.startswith(substring, pos)
            for text, is_duplicated in entries
            for pos in range(len(text))
        )

    texts, is_duplicated = zip(*entries)
    index = FmIndex(
        encode("".join(texts)), np.array([*map(len, texts)]), np.array(is_duplicated)
    )
    ends = np.arange(len(query) + 1)
    actual = index.matching_statistics(
        encode(query), np.zeros_like(ends), ends, min_count
    )
    assert actual.tolist() == [
        sum(count_matches(query[start:end]) >= min_count for start in range(end))
        for end in ends
    ]


def test_wavelet_tree_size_is_close_to_entropy():
    symbols = np.minimum(np.random.default_rng(0).zipf(1.5, 100_000), 60_000)
    probs = np.unique(symbols, return_counts=True)[1] / len(symbols)
    entropy = -(probs * np.log2(probs)).sum()
    counter_overhead = 1.5
    assert (
        WaveletTree(symbols).bits.nbytes * 8 / len(symbols)
        < (entropy + 2) * counter_overhead
        < 16
    )
