"""Byte-level BPE encoding and decoding from a rank file, matching the output of ``tiktoken``.

Text is pre-tokenized with a regex, and ``rank_queue.merge_pairs`` merges each pre-token
independently. Special tokens are not supported and are encoded as ordinary text. Decoding returns
exactly the UTF-8 bytes that were encoded.
"""

from __future__ import annotations

from base64 import b64decode
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.corpus import select_id_and_text
from tillworks.llm.rank_queue import merge_pairs
from tillworks.llm.tasks import map_batches
from tillworks.llm.token_cache import (
    TOKEN_IDS_TYPE,
    TOKENIZER_BATCH_BYTES,
    TokenCache,
    build_list_array,
)

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_DECODED_SCHEMA = "doc_id long, ids array<int>, decoded binary"


@dataclass(frozen=True)
class BytePairEncoding:
    """BPE encoding whose rank file is serialized with each task and parsed once per worker."""

    rank_file: bytes = field(repr=False)
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> BytePairEncoding:
        """Load a rank file. Each line holds a base64 token and its rank, which is also its id."""
        return cls(Path(path).read_bytes(), pattern)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        codec = _get_codec(self)
        pre_tokens = [
            pa.array([codec.split(text)], pa.list_(pa.string()))
            for text in texts.to_pylist()
        ]
        return codec.cache.concatenated_ids(pa.concat_arrays(pre_tokens))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        tokens = _get_codec(self).tokens
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(tokens))
        )
        token_bytes = tokens.take(pc.if_else(in_range, flat_ids, None))
        return pc.binary_join(
            build_list_array(token_bytes, ids.value_lengths().to_numpy()), b""
        )


def encode_texts(docs_df: DataFrame, encoding: BytePairEncoding) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of the full text for every row, including duplicates.

    Null or empty text produces an empty list. An empty input produces an empty result.
    """
    return map_batches(
        select_id_and_text(docs_df),
        lambda batch: (batch["doc_id"], encoding.encode(batch["text"])),
        "doc_id long, ids array<int>",
        TOKENIZER_BATCH_BYTES,
    )


def encode_and_decode(docs_df: DataFrame, encoding: BytePairEncoding) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_ids`` in one Python worker per task instead of two."""

    def round_trip(batch: pa.RecordBatch) -> tuple:
        ids = encoding.encode(batch["text"])
        return batch["doc_id"], ids, encoding.decode(ids)

    return map_batches(
        select_id_and_text(docs_df), round_trip, _DECODED_SCHEMA, TOKENIZER_BATCH_BYTES
    )


def decode_ids(encoded_df: DataFrame, encoding: BytePairEncoding) -> DataFrame:
    """Decode each row's token ids, returning ``doc_id``, ``ids`` and the ``decoded`` bytes.

    The result is binary because a partial token sequence may end inside a multi-byte character. A
    null list is treated as empty. A list containing a null or an unknown id decodes to null.
    """
    ids = F.coalesce(F.col("ids").cast("array<int>"), F.array())
    return map_batches(
        encoded_df.select(F.col("doc_id").cast("long"), ids.alias("ids")),
        lambda batch: (*batch.columns, encoding.decode(batch["ids"])),
        _DECODED_SCHEMA,
    )


class _BpeCodec:
    def __init__(self, encoding: BytePairEncoding):
        fields = encoding.rank_file.split()
        self._ranks = dict(
            zip(map(b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
        )
        if not all(bytes([byte]) in self._ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        tokens_by_rank = {rank: token for token, rank in self._ranks.items()}
        self.tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        self._lengths = pc.binary_length(self.tokens).to_pylist()
        self.split = regex.compile(encoding.pattern).findall
        self.cache = TokenCache(self._merge)

    def _merge(self, pre_tokens: list[str]) -> pa.ListArray:
        pre_token_bytes = [pre_token.encode() for pre_token in pre_tokens]
        return pa.array(
            merge_pairs(pre_token_bytes, self._ranks, self._lengths), TOKEN_IDS_TYPE
        )


_get_codec = lru_cache(maxsize=1)(_BpeCodec)
