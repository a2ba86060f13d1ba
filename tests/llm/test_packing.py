"""Round-trip tests for packing: pieces must reconstruct each document and fill sequences without gaps."""

from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_ROWS, corpus, random_text
from tillworks.llm import packing, queries, recipe
from tillworks.llm.packing import (
    PackingConfig,
    WindowPacker,
    Piece,
    assemble_sequences,
    pack_documents,
)
from tillworks.llm.token_cache import TOKEN_IDS_TYPE, TokenCache
from tillworks.llm.tokenizer_file import TokenizerFile


@pytest.fixture(scope="module")
def ids_of(vocabularies):
    tokenizer = Tokenizer.from_file(str(vocabularies / "word_bpe_49k.json"))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def sequence_lengths(pieces) -> list[int]:
    length_by_sequence = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset == length_by_sequence[piece.sequence_id] and piece.length > 0
        )
        length_by_sequence[piece.sequence_id] += piece.length
    return sorted(length_by_sequence.values())


def packed_lengths(lengths: list[int], layout: PackingConfig) -> tuple[list, list]:
    packer = WindowPacker(layout)
    emitted = list(
        packer.pack(Piece(0, 0, n, memoryview(bytes(4 * n))) for n in lengths)
    )
    groups = emitted, packer.leftovers()
    return tuple(
        [[piece.length for piece in window] for window in group] for group in groups
    )


def test_sample_report_packs_all_tokens_with_bounded_padding(
    spark, sample_folder, sample_rows, ids_of
):
    pieces = (
        queries.packed_pieces(spark, sample_folder).sort("doc_id", "start").collect()
    )
    ids_by_doc = {doc_id: np.array(ids_of(text), "<u4") for doc_id, text in sample_rows}
    packed_counts = Counter()
    for piece in pieces:
        ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids),
        )
        assert piece.ids_crc32 == crc32(ids[piece.start :][: piece.length])
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}

    lengths = sequence_lengths(pieces)
    assert lengths[1] >= 4096 - 16 and lengths[-1] <= 4096
    assert len(pieces) < 1.15 * len(ids_by_doc)


def test_packs_edge_cases_across_multiple_merge_passes(spark, ids_of, monkeypatch):
    monkeypatch.setattr(packing, "MERGE_FAN_IN", 2)
    rows = EDGE_CASE_ROWS + [(100 + n, random_text(n, n % 23)) for n in range(200)]
    config = PackingConfig(length=128, open_windows=3, max_padding=1)
    packed_df = pack_documents(
        corpus(spark, rows).repartition(12), recipe.load_word_tokenizer(), 2, config
    )
    pieces = packed_df.collect()
    actual = Counter()
    expected = Counter()
    for piece in pieces:
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        actual.update(
            (piece.doc_id, *indexed_token)
            for indexed_token in enumerate(ids, piece.start)
        )
    for doc_id, text in rows:
        expected.update(
            (doc_id, *indexed_token) for indexed_token in enumerate(ids_of(text))
        )
    assert actual == expected
    assert set(sequence_lengths(pieces)[1:]) <= {127, 128}

    expected_sequences = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        expected_sequences[piece.sequence_id] += piece.ids
    sequences = assemble_sequences(packed_df, pad_id=7, layout=config).collect()
    assert {
        row.sequence_id: row.ids[: 4 * row.n_tokens] for row in sequences
    } == expected_sequences


def test_pads_sequences_unless_length_is_power_of_two(spark):
    rows = [(n, 0, n, bytes(4 * n)) for n in (3, 4, 8)]
    pieces_df = spark.createDataFrame(
        rows, "sequence_id long, offset long, length long, ids binary"
    )
    sequences = (
        assemble_sequences(pieces_df, 7, PackingConfig(length=8))
        .sort("sequence_id")
        .collect()
    )
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in sequences]
    assert ids == [[0, 0, 0, 7, 7, 7, 7, 7], [0] * 4, [0] * 8]


def test_empty_input_returns_empty_output(spark):
    assert pack_documents(corpus(spark, []), recipe.load_word_tokenizer(), 2).isEmpty()


def test_uses_best_fit_and_evicts_fullest_window():
    config = PackingConfig(length=10, open_windows=2, max_padding=10)
    assert packed_lengths([5, 7, 2, 6, 4], config) == ([[7, 2], [6, 4]], [[5]])
    assert packed_lengths([23], config) == ([[10], [10]], [[3]])


def test_splits_document_to_stay_within_max_padding():
    config = PackingConfig(length=10, open_windows=2, max_padding=1)
    assert packed_lengths([6, 7, 5], config) == ([[7, 3]], [[6, 2]])


def test_whitespace_preserving_tokenizer_encodes_whole_texts(vocabularies):
    path = vocabularies / "byte_bpe_50k.json"
    texts = ["Two  words\n", ""]
    expected = [
        encoding.ids for encoding in map(Tokenizer.from_file(str(path)).encode, texts)
    ]
    assert TokenizerFile.from_file(path).encode(pa.array(texts)).to_pylist() == expected
    with pytest.raises(ValueError, match="white space"):
        TokenizerFile.from_file(path, drops_white_space=True).encode(pa.array(texts))


@pytest.mark.parametrize(("max_bytes", "encodings"), [(1 << 20, 3), (1, 4)])
def test_token_cache_reencodes_only_after_eviction(max_bytes, encodings):
    cache_misses = []

    def encode(strings: list[str]) -> pa.ListArray:
        cache_misses.extend(strings)
        return pa.array([[*text.encode()] for text in strings], TOKEN_IDS_TYPE)

    cache = TokenCache(encode, max_bytes)
    assert cache.concatenated_ids(pa.array([["c", "ab", "c"], []])).to_pylist() == [
        [*b"cabc"],
        [],
    ]
    assert cache.concatenated_ids(pa.array([["d"], ["c"]])).to_pylist() == [
        [*b"d"],
        [*b"c"],
    ]
    assert len(cache_misses) == encodings
