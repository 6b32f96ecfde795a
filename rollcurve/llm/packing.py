"""Pack documents into training sequences using sum-of-squares bin packing (Csirik et al., 2006).

Each input partition is tokenised and packed independently as a stream. No shuffle is needed, a skewed
source stays distributed across its input files, and a failed task can simply be retried.
"""

import os
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rollcurve.llm.rows import to_record_batches, to_spark_schema
from rollcurve.llm.text import select_id_and_text, split_batches, to_utf8_bytes
from rollcurve.llm.tokens import FastBpeEncoder

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
BYTES_PER_TOKEN_ID = 4

_CHUNKS_SCHEMA = pa.schema(
    dict.fromkeys(
        ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"), pa.int64()
    )
    | {"ids": pa.binary()}
)
_NO_WINDOW_SENTINEL = 1 << 40


class Piece(NamedTuple):
    """A contiguous chunk of one document's token ids, beginning at token offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // BYTES_PER_TOKEN_ID

    def part(self, offset: int, length: int) -> "Piece":
        ids = self.ids[
            offset * BYTES_PER_TOKEN_ID : (offset + length) * BYTES_PER_TOKEN_ID
        ]
        return Piece(self.doc_id, self.doc_tokens, self.start + offset, ids)


class SumOfSquaresPacker:
    """Online bin packer that tracks partially filled windows of ``capacity`` tokens by fill level.

    Each chunk is placed to minimise the sum of squared window counts per level. This keeps gaps of
    every size available, so later chunks can fill windows exactly. Ties go to the fullest window.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.open_windows = 0
        self._windows: list[list[list[Piece]]] = [[] for _ in range(capacity + 1)]
        # Change in the sum of squares when a window leaves or enters each level. Empty and full windows are excluded.
        self._leaving = np.full(capacity + 1, _NO_WINDOW_SENTINEL)
        self._entering = np.ones(capacity + 1, np.int64)
        self._leaving[0] = self._entering[capacity] = 0

    def best_level(self, length: int) -> int:
        """Return the fill level of the best window for a chunk of ``length`` tokens, or 0 to open a new one."""
        max_level = self.capacity - length
        return max_level - int(
            (self._leaving[: max_level + 1] + self._entering[length:])[::-1].argmin()
        )

    def place(self, chunk: Piece) -> list[Piece] | None:
        """Add ``chunk`` to a window, and return that window if it is now full."""
        level = self.best_level(chunk.length)
        window = self._take(level) if level else []
        window.append(chunk)
        if level + chunk.length == self.capacity:
            return window
        self._windows[level + chunk.length].append(window)
        self._recount(level + chunk.length, +1)
        return None

    def drain(self, top_up: bool) -> Iterator[list[Piece]]:
        """Flush all open windows.

        With ``top_up``, the emptiest windows are split to fill the fullest, leaving at most one partially filled.
        """
        windows = [
            self._take(level)
            for level in range(self.capacity)
            for _ in range(len(self._windows[level]))
        ]
        source_index = 0
        while source_index < len(windows):
            window = windows.pop()
            gap = self.capacity - sum(chunk.length for chunk in window)
            while top_up and gap and source_index < len(windows):
                source_window = windows[source_index]
                chunk = source_window.pop()
                window.append(chunk.part(0, gap))
                if chunk.length > gap:
                    source_window.append(chunk.part(gap, chunk.length))
                gap -= window[-1].length
                source_index += not source_window
            yield window

    def _take(self, level: int) -> list[Piece]:
        window = self._windows[level].pop()
        self._recount(level, -1)
        return window

    def _recount(self, level: int, delta: int) -> None:
        self.open_windows += delta
        count = len(self._windows[level])
        self._leaving[level] = 1 - 2 * count if count else _NO_WINDOW_SENTINEL
        self._entering[level] = 1 + 2 * count


def pack_windows(
    documents: Iterable[Piece], capacity: int, top_up: bool, max_open_windows: int
) -> Iterator[list[Piece]]:
    """Pack a stream of whole documents into windows. Only documents longer than a window are split up front."""
    packer = SumOfSquaresPacker(capacity)
    for document in documents:
        for start in range(0, document.length, capacity):
            if window := packer.place(document.part(start, capacity)):
                yield window
        if packer.open_windows > max_open_windows:
            yield from packer.drain(top_up)
    yield from packer.drain(top_up)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 1024,
    end_id: int = 0,
    top_up: bool = True,
    max_open_windows: int = 8192,
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and pack the result into sequences of at most ``capacity`` tokens.

    Returns one row per chunk with ``doc_id``, its ``start`` in the document, ``length``, ``doc_tokens``,
    ``sequence_id``, its ``offset`` in that sequence, and ``ids`` as little-endian 32-bit integers.
    Sequence ids are unique but not consecutive. ``tokenizer_path`` defaults to a byte-level BPE
    tokenizer in ``$TOKENIZER_DIR``.

    Windows are flushed at the end of a partition or when more than ``max_open_windows`` are open. With
    ``top_up``, flushing splits a few more documents to eliminate almost all padding; without it, a document
    that fits in a window is never split.

    A null or empty text becomes the single token ``end_id``. A long text spans as many sequences as it
    needs. Duplicate rows and rows with a null id are packed normally. Empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    path = (
        Path(tokenizer_path)
        if tokenizer_path
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    # Workers retain broadcast values between tasks, so an encoder stored here is reused along with its cache.
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"json": path.read_text(encoding="utf-8")}
    )
    end_id_bytes = end_id.to_bytes(BYTES_PER_TOKEN_ID, "little")

    def tokenize_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        if "encoder" not in tokenizer_broadcast.value:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer_broadcast.value["encoder"] = FastBpeEncoder(
                tokenizer_broadcast.value["json"]
            )
        for batch in split_batches(batches):
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(),
                tokenizer_broadcast.value["encoder"].encode(
                    to_utf8_bytes(batch["text"])
                ),
            ):
                yield Piece(doc_id, len(ids) + 1, 0, ids.tobytes() + end_id_bytes)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        windows = pack_windows(
            tokenize_documents(batches), capacity, top_up, max_open_windows
        )
        for sequence_id, window in enumerate(
            windows, TaskContext.get().partitionId() << 32
        ):
            offset = 0
            for chunk in window:
                yield chunk.doc_id, chunk.start, chunk.length, chunk.doc_tokens, sequence_id, offset, chunk.ids
                offset += chunk.length

    # Sort deterministically so that a retried task produces the same sequences.
    sorted_docs = select_id_and_text(docs).sortWithinPartitions("doc_id", "text")
    return sorted_docs.mapInArrow(
        lambda batches: to_record_batches(pack_partition(batches), _CHUNKS_SCHEMA),
        to_spark_schema(_CHUNKS_SCHEMA),
    )


def assemble_sequences(
    chunks: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Aggregate ``pack_documents`` output into one row per sequence, with padded ``ids`` and chunk ``lengths``."""
    sorted_chunks = expr(
        "sort_array(collect_list(struct(offset, length, ids))) AS parts"
    )
    pad_literal = f"X'{pad_id.to_bytes(BYTES_PER_TOKEN_ID, 'little').hex()}'"
    concat_ids_sql = "aggregate(parts.ids, X'', (head, tail) -> concat(head, tail))"
    sequences = chunks.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.selectExpr(
        "sequence_id",
        f"rpad({concat_ids_sql}, {capacity * BYTES_PER_TOKEN_ID}, {pad_literal}) AS ids",
        "parts.length AS lengths",
    )
