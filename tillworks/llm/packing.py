"""Pack documents into training sequences with bounded-space best-fit bin packing.

Each task tokenises its own partition and keeps a fixed number of windows (bins) open. A document
goes into the window it fits most tightly. If none fits and the open-window limit is reached, the
fullest window is emitted. This bounds memory and avoids shuffling most token ids. Only windows
still open at the end of a partition are shuffled, then repacked by progressively fewer tasks.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from itertools import count, islice
from math import ceil
from operator import attrgetter
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.corpus import select_id_and_text
from tillworks.llm.tasks import map_partitions
from tillworks.llm.token_cache import TOKENIZER_BATCH_BYTES
from tillworks.sources.scratch import materialize

# Token ids are stored as little-endian uint32 so they can be memory-mapped.
TOKEN_ID_BYTES = 4

# Approximate number of upstream tasks whose leftovers feed one merge task.
MERGE_FAN_IN = 8

_PIECES_SCHEMA = (
    "doc_id long, start long, doc_tokens long, ids binary, "
    "length long, sequence_id long, offset long"
)
_ROW_BATCH_SIZE = 512


class Encoder(Protocol):
    def encode(self, texts: pa.Array) -> pa.ListArray: ...


@dataclass(frozen=True)
class PackingConfig:
    """Packing limits: ``length`` tokens per sequence, and ``max_padding`` in all but the last.

    A document is split only if it is longer than a sequence, or to fill a window that would
    otherwise exceed ``max_padding``. Set ``max_padding=length`` to disable the latter.
    """

    length: int = 4096
    open_windows: int = 64
    max_padding: int = 16

    def __post_init__(self) -> None:
        if self.length < 1 or self.open_windows < 1 or self.max_padding < 0:
            raise ValueError(f"Nothing can be packed into {self}")


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at token offset ``start``."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: memoryview

    @property
    def length(self) -> int:
        return len(self.ids) // TOKEN_ID_BYTES

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        head = self.ids[: length * TOKEN_ID_BYTES]
        tail = self.ids[length * TOKEN_ID_BYTES :]
        return self._replace(ids=head), self._replace(
            ids=tail, start=self.start + length
        )


@dataclass
class _Window:
    room: int
    pieces: list[Piece] = field(default_factory=list)


_FREE_SPACE_KEY = attrgetter("room")


class WindowPacker:
    """Best-fit packer for one task. Open windows are sorted by ascending free space."""

    def __init__(self, layout: PackingConfig):
        self._layout = layout
        self._windows: list[_Window] = []

    def pack(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Pack the pieces and yield each completed sequence. Call ``leftovers`` for the rest."""
        for piece in pieces:
            while piece.length > self._layout.length:
                head, piece = piece.cut(self._layout.length)
                yield [head]
            yield from self._place(piece)
        # A window that is 99% full gains too little from merging to be worth a shuffle.
        flush_threshold = min(self._layout.max_padding, self._layout.length // 100)
        while self._windows and self._windows[0].room <= flush_threshold:
            yield self._windows.pop(0).pieces

    def leftovers(self) -> list[list[Piece]]:
        return [window.pieces for window in self._windows]

    def _place(self, piece: Piece) -> Iterator[list[Piece]]:
        windows = self._windows
        if (
            len(windows) == self._layout.open_windows
            and windows[-1].room < piece.length
        ):
            fullest = windows.pop(0)
            if fullest.room > self._layout.max_padding:
                head, piece = piece.cut(fullest.room)
                fullest.pieces.append(head)
            yield fullest.pieces

        best_index = bisect_left(windows, piece.length, key=_FREE_SPACE_KEY)
        window = (
            windows.pop(best_index)
            if best_index < len(windows)
            else _Window(self._layout.length)
        )
        window.pieces.append(piece)
        window.room -= piece.length
        if window.room:
            insort(windows, window, key=_FREE_SPACE_KEY)
        else:
            yield window.pieces


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    eos_id: int,
    layout: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Pack documents and return one row per piece, with its ``doc_id``, ``start``, ``length`` and
    ``ids``, the document length ``doc_tokens``, and its assigned ``sequence_id`` and ``offset``.

    ``eos_id`` is appended to each document, so a null or empty text yields only that token. Every
    row is packed, including duplicates and null ids, and each token belongs to exactly one piece.
    Sequence ids are unique but not consecutive. Empty input produces an empty result.

    Each pass is materialized to shared storage, so executor loss cannot change the assignments.
    """

    def encode_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        return _pack_task(
            _encode_documents(batches, encoder, eos_id), layout, 0, last=False
        )

    passes = [
        materialize(
            map_partitions(
                select_id_and_text(docs),
                encode_and_pack,
                _PIECES_SCHEMA,
                TOKENIZER_BATCH_BYTES,
            )
        )
    ]
    while True:
        unassigned = passes[-1].filter(F.col("sequence_id").isNull())
        num_tokens = unassigned.agg(F.sum("length")).first()[0]
        if not num_tokens:
            return reduce(DataFrame.union, passes).filter(
                F.col("sequence_id").isNotNull()
            )
        num_tasks = ceil(
            num_tokens / (MERGE_FAN_IN * layout.open_windows * layout.length)
        )
        longest_first = unassigned.repartition(num_tasks).sortWithinPartitions(
            F.desc("length"), "doc_id", "start"
        )
        merge = partial(
            _merge_task, layout=layout, number=len(passes), last=num_tasks == 1
        )
        passes.append(materialize(map_partitions(longest_first, merge, _PIECES_SCHEMA)))


def assemble_sequences(
    pieces: DataFrame, pad_id: int, layout: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, unpadded length ``n_tokens`` and the
    start ``offsets`` of its pieces, which a trainer uses to build the attention mask.

    A sequence is padded to the full length, unless its own length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded = F.rpad(
        ids,
        layout.length * TOKEN_ID_BYTES,
        F.lit(pad_id.to_bytes(TOKEN_ID_BYTES, "little")),
    )
    return sequences.select(
        "sequence_id",
        F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
    )


def _encode_documents(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, eos_id: int
) -> Iterator[Piece]:
    eos_bytes = eos_id.to_bytes(TOKEN_ID_BYTES, "little")
    for batch in batches:
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        ):
            token_bytes = ids.values.to_numpy().astype("<u4").tobytes() + eos_bytes
            yield Piece(doc_id, 0, len(ids) + 1, memoryview(token_bytes))


def _merge_task(
    batches: Iterable[pa.RecordBatch], layout: PackingConfig, number: int, last: bool
) -> Iterator[Sequence]:
    rows = (row for batch in batches for row in batch.to_pylist())
    pieces = (
        Piece(r["doc_id"], r["start"], r["doc_tokens"], memoryview(r["ids"]))
        for r in rows
    )
    return _pack_task(pieces, layout, number, last)


def _pack_task(
    pieces: Iterable[Piece], layout: PackingConfig, number: int, last: bool
) -> Iterator[Sequence]:
    """Pack a partition in pass ``number`` and yield batches. Leftovers get a null sequence id."""
    sequence_ids = count(number << 56 | TaskContext.get().partitionId() << 32)

    def generate_rows() -> Iterator[tuple]:
        for is_complete, sequence in _pack_sequences(pieces, layout, last):
            sequence_id = next(sequence_ids) if is_complete else None
            offset = 0
            for piece in sequence:
                yield *piece._replace(
                    ids=bytes(piece.ids)
                ), piece.length, sequence_id, offset
                offset += piece.length

    rows = generate_rows()
    while batch := list(islice(rows, _ROW_BATCH_SIZE)):
        yield list(zip(*batch))


def _pack_sequences(
    pieces: Iterable[Piece], layout: PackingConfig, last: bool
) -> Iterator[tuple[bool, list[Piece]]]:
    """Yield ``(is_complete, pieces)``. The final task repacks leftovers with one open window."""
    packer = WindowPacker(layout)
    yield from ((True, sequence) for sequence in packer.pack(pieces))
    if last:
        remaining = [piece for window in packer.leftovers() for piece in window]
        packer = WindowPacker(replace(layout, open_windows=1))
        yield from ((True, sequence) for sequence in packer.pack(remaining))
    yield from ((last, sequence) for sequence in packer.leftovers())
