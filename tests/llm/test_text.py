"""Test vectorised word splitting and hashing against a regex-based reference."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from rollcurve.llm.text import (
    TARGET_BATCH_BYTES,
    HashIndex,
    TokenizedTexts,
    hash_words,
    split_batches,
    rolling_hashes,
)
from tests.llm.corpora import split_words


@given(st.lists(st.text("ab \n\té😀\0", max_size=90), max_size=5))
def test_words_lengths_and_hashes_match_reference(texts):
    tokenized = TokenizedTexts([text.encode() for text in texts])
    expected = [word for text in texts for word in split_words(text)]
    assert [
        tokenized.data[start:end].decode()
        for start, end in zip(tokenized.starts, tokenized.ends)
    ] == expected
    assert list(tokenized.counts) == [len(split_words(text)) for text in texts]
    assert list(tokenized.code_points()) == list(map(len, expected))
    assert list(tokenized.hashes()) == list(hash_words(expected))
    assert len(set(tokenized.hashes())) == len(set(expected))


def test_word_hash_depends_on_every_byte():
    words = [
        "a" * prefix_len + "b" + "a" * suffix_len
        for prefix_len in range(45)
        for suffix_len in range(45)
    ]
    assert len(set(hash_words(words))) == len(words)


@given(st.lists(st.sampled_from("abc"), max_size=60), st.integers(1, 40))
def test_rolling_hashes_are_equal_iff_windows_are_equal(letters, width):
    windows = [tuple(letters[start : start + width]) for start in range(len(letters))]
    hashes = rolling_hashes(hash_words(letters), width)
    assert len(set(zip(windows, hashes))) == len(set(windows)) == len(set(hashes))


def test_split_batches_keeps_rows_intact():
    texts = [
        None,
        "a" * 3 * TARGET_BATCH_BYTES,
        *["b" * (TARGET_BATCH_BYTES // 3)] * 7,
        "",
    ]
    batch = pa.record_batch({"text": texts})
    sub_batches = list(split_batches([batch.slice(0, 0), batch]))
    assert (
        len(sub_batches) > 2
        and [
            text for sub_batch in sub_batches for text in sub_batch["text"].to_pylist()
        ]
        == texts
    )


def test_hash_index_matches_only_indexed_keys():
    query_positions, key_positions = HashIndex(hash_words(["b", "a"])).find(
        hash_words(["a", "c", "b", "a"])
    )
    assert (list(query_positions), list(key_positions)) == ([0, 2, 3], [1, 0, 1])
    assert not len(HashIndex(np.empty(0, np.uint64)).find(hash_words(["a"]))[0])
