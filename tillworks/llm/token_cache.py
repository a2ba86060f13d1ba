"""A size-bounded cache of token ids for short strings, since most words in a corpus repeat."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOKEN_IDS_TYPE = pa.list_(pa.int32())

# Each batch scans the whole cache once, so use larger batches than usual to amortise that cost.
TOKENIZER_BATCH_BYTES = 8 << 20

CACHE_BYTES = 48 << 20
_STRINGS_PER_BATCH = 4096


def build_list_array(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


class TokenCache:
    """Caches strings and token ids in two Arrow arrays, cleared once they exceed ``max_bytes``."""

    def __init__(
        self, encode: Callable[[list[str]], pa.ListArray], max_bytes: int = CACHE_BYTES
    ):
        self._encode = encode
        self._max_bytes = max_bytes
        self._forget()

    def concatenated_ids(self, string_lists: pa.ListArray) -> pa.ListArray:
        """Return the token ids for each list of strings, concatenated in order."""
        dict_encoded = string_lists.flatten().cast(pa.string()).dictionary_encode()
        slots = self._slots(dict_encoded.dictionary)
        ids = self._ids.take(slots).take(dict_encoded.indices)
        list_offsets = np.append(0, np.cumsum(string_lists.value_lengths().to_numpy()))
        return pa.ListArray.from_arrays(ids.offsets.take(list_offsets), ids.values)

    def _slots(self, unique_strings: pa.Array) -> np.ndarray:
        """Return the cache index of each string, encoding and inserting any cache misses."""
        if self._strings.nbytes + self._ids.nbytes > self._max_bytes:
            self._forget()
        input_indices = (
            pc.index_in(self._strings, value_set=unique_strings)
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        slots = np.full(len(unique_strings), -1)
        slots[input_indices[hits]] = hits

        misses = unique_strings.filter(slots < 0)
        slots[slots < 0] = len(self._strings) + np.arange(len(misses))
        encoded = [
            self._encode(misses[start : start + _STRINGS_PER_BATCH].to_pylist())
            for start in range(0, len(misses), _STRINGS_PER_BATCH)
        ]
        self._ids = pa.concat_arrays([self._ids, *encoded])
        self._strings = pa.concat_arrays([self._strings, misses])
        return slots

    def _forget(self) -> None:
        self._strings, self._ids = pa.array([], pa.string()), pa.array(
            [], TOKEN_IDS_TYPE
        )
