"""Vectorized word tokenization and hashing for batches of texts, using flat NumPy arrays."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

WHITE_SPACE = b" \t\n\v\f\r"
# ``bytes.translate`` tables that map word bytes to 1 and separators to 0.
NON_SPACE_TABLE = bytes(byte not in WHITE_SPACE for byte in range(256))
ALPHANUMERIC_TABLE = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))

# Small enough for a batch's arrays to fit in the CPU cache.
TARGET_BATCH_BYTES = 1 << 19

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_SPAN_THRESHOLD = 32


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that the operators expect."""
    return docs.selectExpr("BIGINT(doc_id) AS doc_id", "STRING(text) AS text")


def with_text_version(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, and add a ``version`` hash to distinguish texts that share an id."""
    return select_id_and_text(docs).selectExpr("*", "hash(text) AS version")


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``TARGET_BATCH_BYTES`` of text. A single row is never split."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64) + 1
        )
        boundaries = [
            *find_run_starts(sizes_to_offsets(sizes)[:-1] // TARGET_BATCH_BYTES),
            len(batch),
        ]
        for start, stop in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, stop - start)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating nulls as empty."""
    return [
        text or b""
        for text in texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    ]


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the indices where any of ``keys`` differs from its previous element, including index 0."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(changed)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + size - 1`` into one index array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_list_array(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def hash_spans(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span of ``data``.

    Spans are read eight bytes at a time, so ``data`` needs seven bytes of padding after the last span.
    """
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = mix64(
        uint64_view[starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip")
        ^ sizes.astype(np.uint64) * _HASH_MULTIPLIER
    )
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _LONG_SPAN_THRESHOLD, 8):
        remaining = sizes[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS.take(remaining, mode="clip")
        )
        pending = pending[remaining > 8]
    for span_idx in pending:
        hashes[span_idx] = xxhash.xxh3_64_intdigest(
            data[starts[span_idx] : starts[span_idx] + sizes[span_idx]]
        )
    return hashes


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the polynomial hash of each sliding window of ``window_size`` values by repeated doubling.

    Returns one hash per start position. Windows that extend past the end of the array are truncated.
    """
    window_hashes, current_size = hashes, 1
    for bit in f"{window_size:b}"[1:]:
        window_hashes = _combine_hashes(window_hashes, current_size, window_hashes)
        current_size *= 2
        if bit == "1":
            window_hashes = _combine_hashes(window_hashes, current_size, hashes)
            current_size += 1
    return window_hashes


def _combine_hashes(
    left_hashes: np.ndarray, left_size: int, right_hashes: np.ndarray
) -> np.ndarray:
    combined = left_hashes.copy()
    combined[:-left_size] += right_hashes[left_size:] * pow(
        _HASH_MULTIPLIER, left_size, 1 << 64
    )
    return combined


def join_texts(texts: Sequence[bytes]) -> tuple[bytes, np.ndarray]:
    """Return the texts as one newline-padded buffer, and their start offsets followed by an end sentinel."""
    return (
        b"\n".join([b"", *texts, b"\n" * 7]),
        sizes_to_offsets([len(text) + 1 for text in texts]) + 1,
    )


class TokenizedTexts:
    """A batch of texts split into words. Word ``i`` is ``data[starts[i]:ends[i]]``.

    Text ``t`` starts at byte ``text_starts[t]`` and has ``counts[t]`` words, starting at word index ``bounds[t]``.
    """

    def __init__(
        self,
        texts: Sequence[bytes],
        word_byte_table: bytes = NON_SPACE_TABLE,
        lower_case: bool = False,
    ):
        data, self.text_starts = join_texts(texts)
        self.data = data.lower() if lower_case else data
        is_word_byte = np.frombuffer(self.data.translate(word_byte_table), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = boundaries[::2] + 1
        self.ends = boundaries[1::2] + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends - self.starts)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def windows(self, window_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start of every ``window_size``-word sliding window within a text, and the count per text."""
        counts = np.maximum(self.counts - window_size + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), counts

    def code_points(self) -> np.ndarray:
        """Return the length of each word in code points."""
        continuation_offsets = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) & 0xC0 == 0x80
        )
        word_indices = np.searchsorted(self.starts, continuation_offsets) - 1
        return (
            self.ends
            - self.starts
            - np.bincount(word_indices, minlength=len(self.starts))
        )

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer ``values`` for each text."""
        return np.diff(sizes_to_offsets(values)[self.bounds])


def hash_words(words: Iterable[str]) -> np.ndarray:
    """Hash ``words`` the same way as ``TokenizedTexts.hashes``."""
    data, starts = join_texts([word.encode() for word in words])
    return hash_spans(data, starts[:-1], np.diff(starts) - 1)


class HashIndex:
    """A lookup index over a small array of hashes. A bitmap prefilter rejects most misses before the binary search."""

    _SHIFT = 64 - 18

    def __init__(self, keys: np.ndarray):
        self._order = np.argsort(keys, kind="stable")
        self._sorted = keys[self._order]
        self._present = np.zeros(1 << 64 - self._SHIFT, bool)
        self._present[keys >> self._SHIFT] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the ``hashes`` that match a key, and the indices of the matching keys."""
        candidates = np.flatnonzero(
            self._present[(hashes >> self._SHIFT).view(np.int64)]
        )
        ranks = np.searchsorted(self._sorted, hashes[candidates]).clip(
            max=len(self._sorted) - 1
        )
        is_match = self._sorted[ranks] == hashes[candidates]
        return candidates[is_match], self._order[ranks[is_match]]
