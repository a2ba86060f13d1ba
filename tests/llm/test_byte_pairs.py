"""Tests for byte-level BPE: parity with ``tiktoken`` and encode/decode round trips."""

import random
from base64 import b64decode
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken

from tests.compare import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_ROWS, corpus
from tillworks.llm import queries, recipe
from tillworks.llm.byte_pairs import BytePairEncoding, decode_ids, encode_texts
from tillworks.llm.rank_queue import RankQueue, merge_pairs


def build_tiktoken_encoder(encoding: BytePairEncoding):
    lines = map(bytes.split, encoding.rank_file.splitlines())
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=encoding.pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_sample_report_matches_tiktoken(spark, sample_folder, sample_rows):
    encode = build_tiktoken_encoder(recipe.load_byte_pair_encoding())
    expected = []
    for doc_id, text in sample_rows:
        ids = encode(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert_rows_equal(queries.byte_pair_round_trip(spark, sample_folder), expected)


def test_round_trips_edge_cases_and_empty_input(spark):
    encoding = recipe.load_byte_pair_encoding()
    encode = build_tiktoken_encoder(encoding)
    decoded_df = decode_ids(
        encode_texts(corpus(spark, EDGE_CASE_ROWS), encoding), encoding
    )
    assert_rows_equal(
        decoded_df,
        [
            (doc_id, encode(text or ""), (text or "").encode())
            for doc_id, text in EDGE_CASE_ROWS
        ],
    )
    assert decode_ids(encode_texts(corpus(spark, []), encoding), encoding).isEmpty()


def test_invalid_token_ids_decode_to_null(spark):
    id_lists = [None, [], [64], [64, None], [-1], [50_256]]
    encoded_df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id int, ids array<long>"
    )
    decoded_df = decode_ids(encoded_df, recipe.load_byte_pair_encoding()).select(
        "doc_id", "decoded"
    )
    assert_rows_equal(decoded_df, enumerate([b"", b"", b"a", None, None, None]))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_matches_tiktoken_on_random_texts_and_long_pre_tokens(vocabularies, name):
    rng = random.Random(4)
    fragments = [*"ab e'sl \n\t\r019!.=-é漢😀\0\x1c\x1f\x85\xa0\u2028\u0301\u3000²Ⅷ"]
    fragments += ["'re", "'LL", "the"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(2000)]
    texts += [
        "".join(rng.choices("etaoinshr", k=50_000)),
        "=" * 20_001,
        " " * 9000 + "a",
    ]
    encoding = BytePairEncoding.from_file(vocabularies / name)
    assert encoding.encode(pa.array(texts)).to_pylist() == [
        *map(build_tiktoken_encoder(encoding), texts)
    ]


def test_handles_merges_that_create_lower_rank_pairs():
    rng = random.Random(5)
    for _ in range(200):
        tokens = {bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(14)}
        tokens = [bytes([byte]) for byte in range(256)] + rng.sample(
            sorted(tokens), len(tokens)
        )
        ranks = {token: rank for rank, token in enumerate(tokens)}
        reference = tiktoken.Encoding(
            "test", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
        )
        words = [bytes(rng.choices(b"ab", k=rng.randint(1, 30))) for _ in range(10)]
        expected = [reference.encode_ordinary(word.decode()) for word in words]
        assert merge_pairs(words, ranks, [*map(len, tokens)]) == expected


def test_rank_queue_orders_by_rank_then_position():
    rng = random.Random(6)
    queue = RankQueue(300_000)
    pending = []

    def push_random_entry() -> None:
        pending.append(
            (rng.choice([0, 63, 64, 4095, 4096, 262_144, 299_999]), rng.randrange(99))
        )
        queue.push(*pending[-1])

    for _ in range(300):
        push_random_entry()
    for entry in queue:
        assert entry == min(pending)
        pending.remove(entry)
        if rng.random() < 0.8:
            push_random_entry()
    assert not pending
