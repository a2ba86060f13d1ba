"""Encode text as token ids using a JSON tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillworks.llm.token_cache import TOKEN_IDS_TYPE, TokenCache, build_list_array


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a tokenizer file, serialised with each task and parsed once per worker.

    Set ``drops_white_space`` if the tokenizer splits on whitespace and discards it. Text can then
    be encoded word by word, so each distinct word only needs to be encoded once.
    """

    definition: str = field(repr=False)
    drops_white_space: bool = False

    @classmethod
    def from_file(
        cls, path: str | Path, drops_white_space: bool = False
    ) -> TokenizerFile:
        return cls(Path(path).read_text(encoding="utf-8"), drops_white_space)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without added special tokens, truncation or padding."""
        return _load_encoder(self)(texts)


@lru_cache(maxsize=1)
def _load_encoder(file: TokenizerFile) -> Callable[[pa.Array], pa.ListArray]:
    tokenizer = Tokenizer.from_str(file.definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_text(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    def encode_words(words: list[str]) -> pa.ListArray:
        encoded = tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(np.array(encoded.word_ids, int), minlength=len(words))
        return build_list_array(pa.array(encoded.ids, pa.int32()), lengths)

    if not file.drops_white_space:
        return lambda texts: pa.concat_arrays(
            [pa.array([encode_text(t.as_py())], TOKEN_IDS_TYPE) for t in texts]
        )
    if encode_text(" One,\ttwo  3\r\n") != encode_text("One,") + encode_text(
        "two"
    ) + encode_text("3"):
        raise ValueError("This tokenizer does not drop white space")
    cache = TokenCache(encode_words)
    return lambda texts: cache.concatenated_ids(pc.ascii_split_whitespace(texts))
