"""Exact substring deduplication using one compressed FM-index per shard.

Querying every shard with every document would take quadratic time. Instead, the corpus is sharded
by content, and each document segment is searched only in the shard that can contain its matches:

1. Split documents into overlapping segments such that identical windows get the same anchor. Only
   numeric metadata is shuffled here. A segment with a unique anchor has no matches and is skipped.
2. Deduplicate and count segments by anchor and digest, and send the words of one copy to the
   anchor's shard. Even a passage that occurs in a third of all documents is indexed only once.
3. Build each shard's index and run backward search over its segments. Intervals whose matching
   statistic reaches the window length are joined back to every copy of the segment.
"""

import re
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.anchors import segment_texts
from tillworks.llm.corpus import WORD_PATTERN, select_id_and_text
from tillworks.llm.fm_index import FmIndex, ragged_range
from tillworks.llm.tasks import map_batches, map_groups, to_utf8_bytes
from tillworks.operators.joins import lookup
from tillworks.sources.scratch import materialize, create_scratch_folder

WORDS_PER_SHARD = 300_000

# An anchor is hot if its distinct segments would fill half a shard. The hottest are estimated from
# a sample of documents. Sampling affects only shard assignment, never which duplicates are found.
SAMPLED_SHARE = 0.02
MAX_HOT_ANCHORS = 1 << 18

_DOC_FIELD = "doc struct<doc_id: long, text_hash: int>"
_VARIANT_FIELD = "variant struct<anchor: long, digest: long>"
_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "spans array<struct<start: long, end: long>>"
)
_WORD_PATTERN = re.compile(WORD_PATTERN.encode())


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, shard_words: int = WORDS_PER_SHARD
) -> DataFrame:
    """Remove repeated passages from each document.

    Returns ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed`` and ``spans`` per row.

    A word is removed if it is part of ``window`` consecutive words that also occur at another
    position in any document. All occurrences are removed, and matching uses the original text.
    ``spans`` holds the removed intervals as zero-based, end-exclusive word offsets. Surrounding
    whitespace and all other text are preserved.

    Null text is treated as empty, and text shorter than a window is unchanged. Every row counts as
    an occurrence, including duplicates and rows with no id. Empty input returns an empty result.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    doc_key = F.struct("doc_id", F.hash("text").alias("text_hash"))
    texts = select_id_and_text(docs).select(doc_key.alias("doc"), "text")

    with create_scratch_folder(docs.sparkSession, "segments") as folder:
        hot_anchors = _find_hot_anchors(texts, window, shard_words)
        segments = materialize(
            _split_into_segments(texts, window, hot_anchors), folder / "all"
        )
        candidates = materialize(_filter_shared_anchor_segments(segments))

    # Both joins with the texts are in one plan, which lets Spark shuffle the texts only once.
    shards = _assign_shards(candidates, texts, shard_words)
    matches = map_groups(
        shards,
        "shard",
        partial(_find_repeated_intervals, window),
        f"{_VARIANT_FIELD}, first int, last int",
    )
    span = F.array(F.col("start") + F.col("first"), F.col("start") + F.col("last"))
    matched_segments = lookup(candidates, matches, "variant", spread_by="doc")
    spans = matched_segments.groupBy("doc").agg(
        F.sort_array(F.collect_set(span)).alias("spans")
    )
    texts_with_spans = texts.join(spans, "doc", "left").select(
        "doc.doc_id", "text", "spans"
    )
    return map_batches(texts_with_spans, _remove_spans_batch, _RESULT_SCHEMA)


def _split_into_segments(
    texts: DataFrame, window: int, hot_anchors: np.ndarray
) -> DataFrame:
    def segment_batch(batch: pa.RecordBatch) -> tuple:
        row_indices, *columns = segment_texts(
            to_utf8_bytes(batch["text"]), window, hot_anchors
        )
        return batch["doc"].take(row_indices), *columns

    return map_batches(
        texts,
        segment_batch,
        f"{_DOC_FIELD}, start int, length int, anchor long, digest long",
    )


def _find_hot_anchors(texts: DataFrame, window: int, shard_words: int) -> np.ndarray:
    sampled = _split_into_segments(
        texts.sample(SAMPLED_SHARE, seed=0), window, np.empty(0, int)
    )
    variants = sampled.select("anchor", "digest", "length").distinct()
    sizes = variants.groupBy("anchor").agg(
        (F.sum("length") / SAMPLED_SHARE).alias("words")
    )
    hot_anchors = sizes.filter(F.col("words") > shard_words / 2).orderBy(
        F.desc("words"), "anchor"
    )
    return hot_anchors.limit(MAX_HOT_ANCHORS).toArrow()["anchor"].to_numpy()


def _filter_shared_anchor_segments(segments: DataFrame) -> DataFrame:
    shared_anchors = (
        segments.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    return lookup(
        segments, shared_anchors, "anchor", "left_semi", spread_by="doc"
    ).select(F.struct("anchor", "digest").alias("variant"), "doc", "start", "length")


def _assign_shards(
    candidates: DataFrame, texts: DataFrame, shard_words: int
) -> DataFrame:
    """Return each distinct segment with its ``words``, ``copied`` duplicate flag and ``shard``."""
    variants = candidates.groupBy("variant").agg(
        (F.count("*") > 1).alias("copied"),
        F.min(F.struct("doc", "start", "length")).alias("first"),
    )
    variants = materialize(variants.select("variant", "copied", "first.*"))
    n_shards = ceil((variants.agg(F.sum("length")).first()[0] or 1) / shard_words)

    variants_by_doc = variants.groupBy("doc").agg(
        F.collect_list(F.struct("variant", "copied", "start", "length")).alias("wanted")
    )
    sources = texts.join(variants_by_doc, "doc").select("text", "wanted")
    segments = map_batches(
        sources,
        _extract_segment_texts,
        f"{_VARIANT_FIELD}, copied boolean, words binary",
    )
    return segments.withColumn(
        "shard", F.pmod(F.xxhash64("variant.anchor"), F.lit(n_shards))
    )


def _extract_segment_texts(batch: pa.RecordBatch) -> tuple:
    variant, is_duplicated, starts, lengths = batch["wanted"].flatten().flatten()
    words = [text.split() for text in to_utf8_bytes(batch["text"])]
    row_indices = np.repeat(
        np.arange(len(batch)), batch["wanted"].value_lengths()
    ).tolist()
    slices = zip(row_indices, starts.to_pylist(), lengths.to_pylist())
    return (
        variant,
        is_duplicated,
        [b" ".join(words[row][start : start + n]) for row, start, n in slices],
    )


def _find_repeated_intervals(window: int, shard: pa.Table) -> tuple:
    """Find maximal repeated intervals of at least ``window`` words in each segment of a shard."""
    words = pc.split_pattern(shard["words"].combine_chunks(), b" ")
    symbols = words.flatten().dictionary_encode().indices.to_numpy() + 1
    lengths = words.value_lengths().to_numpy().astype(int)
    starts = np.cumsum(lengths) - lengths
    index = FmIndex(symbols, lengths, shard["copied"].to_numpy())

    # If a whole segment matches, so does every prefix of it. Only the remaining segments need a
    # backward search from the end of each window.
    is_full_match = (
        index.matching_statistics(symbols, starts, starts + lengths, occurrences=2)
        == lengths
    )
    segment_ids = np.repeat(np.arange(len(shard)), lengths - window + 1)
    ends = ragged_range(starts + window, lengths - window + 1)
    match_lengths = ends - starts[segment_ids]
    needs_search = ~is_full_match[segment_ids]
    match_lengths[needs_search] = index.matching_statistics(
        symbols, starts[segment_ids[needs_search]], ends[needs_search], occurrences=2
    )

    match_starts = ends - match_lengths
    is_maximal = (match_lengths >= window) & (
        match_starts != np.append(match_starts[1:], -1)
    )
    segment_ids, offsets = segment_ids[is_maximal], starts[segment_ids[is_maximal]]
    return (
        shard["variant"].take(segment_ids),
        match_starts[is_maximal] - offsets,
        ends[is_maximal] - offsets,
    )


def _remove_spans_batch(batch: pa.RecordBatch) -> tuple:
    return batch["doc_id"], *zip(
        *map(_remove_spans, to_utf8_bytes(batch["text"]), batch["spans"].to_pylist())
    )


def _remove_spans(text: bytes, intervals: list[list[int]] | None) -> tuple:
    if not intervals:
        return text, len(text.split()), 0, []
    spans: list[tuple[int, int]] = []
    for start, end in intervals:
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(spans[-1][1], end))
        else:
            spans.append((start, end))

    word_spans = [match.span() for match in _WORD_PATTERN.finditer(text)]
    bounds = [
        0,
        *(
            pos
            for start, end in spans
            for pos in (word_spans[start][0], word_spans[end - 1][1])
        ),
        None,
    ]
    remaining_text = b"".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
    return (
        remaining_text,
        len(word_spans),
        sum(end - start for start, end in spans),
        spans,
    )
