"""Encoding texts to token ids, with a cache of previously encoded words."""

import json
from collections.abc import Sequence
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from rollcurve.llm.text import hash_spans, sizes_to_offsets, concat_ranges

_SLOT_BITS = 22
_POOL_IDS = 1 << 23
_ENCODE_BATCH_SIZE = 2000

# Byte class flags. _VISIBLE excludes the four UTF-8 lead bytes that can start a whitespace character.
_SPACE, _LETTER, _PAUSE, _VISIBLE = 1, 2, 4, 8
_BYTE_CLASS_TABLE = bytes(
    _SPACE * (byte == 0x20)
    | _LETTER * bytes([byte]).isalpha()
    | _PAUSE * (byte in b".,;:!?\n")
    | _VISIBLE * (byte > 0x20 and byte not in b"\xc2\xe1\xe2\xe3")
    for byte in range(256)
)


class FastBpeEncoder:
    """A caching encoder that matches ``Tokenizer.encode(text, add_special_tokens=False)`` but is several times faster.

    Byte-level BPE never merges across the start of a word or into trailing punctuation. Texts are split
    into chunks at those boundaries, and only chunks that miss a fixed-size cache go to the tokenizer.
    Texts are encoded without splitting if they contain an added token or the tokenizer is of another type.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        self._can_cut = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not (
                pre_tokenizer.get("add_prefix_space")
                or config.get("normalizer")
                or config["model"].get("dropout")
            )
        )
        self._added_tokens = [
            token["content"].encode() for token in config.get("added_tokens", [])
        ]
        self._keys = np.zeros(1 << _SLOT_BITS, np.uint64)
        # Pool location of each cache slot's token ids: offset in the high 32 bits, count in the low 32 bits.
        self._places = np.zeros(1 << _SLOT_BITS, np.int64)
        self._pool = np.empty(_POOL_IDS, "<u4")
        self._used = 0

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the token ids of each UTF-8 text."""
        data = b"".join([*texts, bytes(8)])
        text_starts = sizes_to_offsets([len(text) for text in texts])
        boundaries = self._cuts(data, texts, text_starts)
        locations = self._look_up(data, boundaries[:-1], np.diff(boundaries))
        token_counts = locations & 0xFFFFFFFF
        token_ids = self._pool[concat_ranges(locations >> 32, token_counts)]
        if self._used > _POOL_IDS:
            self._keys[:] = 0
            self._pool, self._used = np.empty(_POOL_IDS, "<u4"), 0
        return np.split(
            token_ids,
            sizes_to_offsets(token_counts)[
                np.searchsorted(boundaries, text_starts[1:-1])
            ],
        )

    def _cuts(
        self, data: bytes, texts: Sequence[bytes], text_starts: np.ndarray
    ) -> np.ndarray:
        """Return the start offset of each chunk, followed by the end offset of the last."""
        is_boundary = np.zeros(text_starts[-1] + 1, bool)
        if self._can_cut:
            byte_classes = np.frombuffer(data.translate(_BYTE_CLASS_TABLE), np.uint8)[
                : len(is_boundary)
            ]
            is_boundary[:-1] = (byte_classes[:-1] == _SPACE) & (
                byte_classes[1:] >= _VISIBLE
            )
            is_boundary[text_starts[1:] - 1] = False
            is_boundary[1:] |= (byte_classes[:-1] & _LETTER != 0) & (
                byte_classes[1:] & _PAUSE != 0
            )
            for token in filter(data.__contains__, self._added_tokens):
                for text_idx in (
                    text_idx for text_idx, text in enumerate(texts) if token in text
                ):
                    is_boundary[text_starts[text_idx] : text_starts[text_idx + 1]] = (
                        False
                    )
        is_boundary[text_starts] = True
        return np.flatnonzero(is_boundary)

    def _look_up(
        self, data: bytes, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        keys = hash_spans(data, starts, sizes)
        slots = (keys >> 64 - _SLOT_BITS).view(np.int64)
        locations = self._places[slots]
        misses = np.flatnonzero(self._keys[slots] != keys)
        _, first_indices, inverse = np.unique(
            keys[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]
        spans = zip(
            starts[unique_misses].tolist(),
            (starts[unique_misses] + sizes[unique_misses]).tolist(),
        )
        new_locations = self._learn(
            [data[start:stop].decode(errors="replace") for start, stop in spans]
        )
        locations[misses] = new_locations[inverse]
        self._keys[slots[unique_misses]] = keys[unique_misses]
        is_cached = self._keys[slots[unique_misses]] == keys[unique_misses]
        self._places[slots[unique_misses[is_cached]]] = new_locations[is_cached]
        return locations

    def _learn(self, chunks: list[str]) -> np.ndarray:
        """Encode ``chunks``, append their token ids to the pool, and return their packed pool locations."""
        encoded = [
            encoding.ids
            for start in range(0, len(chunks), _ENCODE_BATCH_SIZE)
            for encoding in self._tokenizer.encode_batch_fast(
                chunks[start : start + _ENCODE_BATCH_SIZE], add_special_tokens=False
            )
        ]
        offsets = self._used + sizes_to_offsets(
            [len(token_ids) for token_ids in encoded]
        )
        if offsets[-1] > len(self._pool):
            self._pool = np.append(
                self._pool, np.empty(offsets[-1] - len(self._pool), "<u4")
            )
        self._pool[self._used : offsets[-1]] = np.fromiter(
            chain.from_iterable(encoded), "<u4"
        )
        self._used = offsets[-1]
        return offsets[:-1] << 32 | np.diff(offsets)
