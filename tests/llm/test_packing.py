"""Test sequence packing: lossless round trips of token IDs and the sum-of-squares bin-packing heuristic."""

import os
import random
import zlib
from collections import Counter
from itertools import groupby
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rollcurve.llm import queries, tokens
from rollcurve.llm.packing import (
    DEFAULT_TOKENIZER,
    Piece,
    SumOfSquaresPacker,
    assemble_sequences,
    pack_windows,
    pack_documents,
)
from rollcurve.llm.tokens import FastBpeEncoder
from tests.compare import to_sorted_rows
from tests.llm.corpora import documents, generate_text, read_table_rows

FRAGMENTS = [
    *" \n\t.,!?'a7éß中😀\u00a0\u2003\u3000\x85\x1c\x7f\0",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


def read_tokenizer_json(filename: str = DEFAULT_TOKENIZER) -> str:
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer_json())


@pytest.fixture(scope="module")
def encoder() -> FastBpeEncoder:
    return FastBpeEncoder(read_tokenizer_json())


def assert_encodings_match(
    encoder: FastBpeEncoder, tokenizer: Tokenizer, texts: list[str]
) -> None:
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids.tolist() for ids in encoder.encode([text.encode() for text in texts])
    ] == expected


def piece_of(length: int) -> Piece:
    return Piece(0, length, 0, bytes(4 * length))


def get_sequence_lengths(packed_df) -> list[int]:
    lengths = []
    for _, pieces in groupby(
        to_sorted_rows(packed_df, "sequence_id", "offset", "length"), lambda row: row[0]
    ):
        lengths.append(0)
        for _, offset, length in pieces:
            assert offset == lengths[-1] and length > 0
            lengths[-1] += length
    return lengths


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_cached_chunk_encoding_matches_full_text_encoding(encoder, tokenizer, samples):
    assert_encodings_match(encoder, tokenizer, samples)


def test_encoder_matches_tokenizer_after_cache_overflow(tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "_SLOT_BITS", 4)
    monkeypatch.setattr(tokens, "_POOL_IDS", 300)
    encoder = FastBpeEncoder(read_tokenizer_json())
    for seed in range(20):
        assert_encodings_match(encoder, tokenizer, [generate_text(seed, 10 * seed, 30)])


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_json = read_tokenizer_json("word_bpe_49k.json")
    assert_encodings_match(
        FastBpeEncoder(tokenizer_json),
        Tokenizer.from_str(tokenizer_json),
        ["It's a  Test, really.", "", "é!"],
    )


def test_each_placement_minimizes_sum_of_squares():
    rng, packer, level_counts = random.Random(0), SumOfSquaresPacker(20), Counter()
    for _ in range(500):
        length = rng.randint(1, 20)
        feasible_levels = [
            level for level in {0, *level_counts} if level + length <= 20
        ]
        candidates = {
            level: level_counts - Counter([level]) + Counter([level + length])
            for level in feasible_levels
        }
        costs = {
            level: sum(n * n for fill, n in counts.items() if fill < 20)
            for level, counts in candidates.items()
        }
        best_level = min(candidates, key=lambda level: (costs[level], -level))
        assert packer.best_level(length) == best_level
        assert bool(packer.place(piece_of(length))) == (best_level + length == 20)
        level_counts = candidates[best_level] - Counter([20])


def test_packing_without_top_up_has_high_utilization_and_no_splits():
    lengths = [random.Random(seed).randint(1, 100) for seed in range(5000)]
    windows = list(
        pack_windows(map(piece_of, lengths), 128, top_up=False, max_open_windows=1000)
    )
    assert sum(map(len, windows)) == len(lengths)
    assert sum(lengths) / (128 * len(windows)) > 0.99


def test_open_windows_stay_bounded_when_no_two_pieces_fit_together():
    pieces = iter([piece_of(70)] * 1000)
    next(pack_windows(pieces, 128, top_up=True, max_open_windows=10))
    assert len(list(pieces)) == 1000 - 11


@pytest.mark.parametrize("top_up", [False, True])
def test_packed_pieces_reconstruct_every_document(docs, texts, tokenizer, top_up):
    packed_df = pack_documents(
        docs, capacity=100, end_id=7, top_up=top_up, max_open_windows=20
    ).cache()
    ids_by_doc = {doc_id: [] for doc_id in texts}
    for doc_id, start, ids in to_sorted_rows(packed_df, "doc_id", "start", "ids"):
        assert start == len(ids_by_doc[doc_id])
        ids_by_doc[doc_id] += np.frombuffer(ids, "<u4").tolist()
    assert ids_by_doc == {
        i: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        for i, text in texts.items()
    }
    assert max(get_sequence_lengths(packed_df)) == 100
    packed_df.unpersist()


def test_query_pads_at_most_one_sequence(spark, tiny, tokenizer):
    packed_df = queries.packed_sequences(spark, tiny.root)
    texts = read_table_rows(tiny.root, "documents", "doc_id", "text")
    ids_by_doc = {
        i: np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        for i, text in texts
    }
    for row in packed_df.collect():
        assert row.doc_tokens == len(ids_by_doc[row.doc_id])
        assert row.ids_crc32 == zlib.crc32(
            ids_by_doc[row.doc_id][row.start : row.start + row.length]
        )
    lengths = get_sequence_lengths(packed_df)
    assert (
        sum(lengths) == sum(map(len, ids_by_doc.values()))
        and lengths.count(1024) >= len(lengths) - 1
    )


def test_packs_and_assembles_duplicate_rows_and_null_ids(spark):
    packed_df = pack_documents(
        documents(spark, [(1, "a"), (1, "a"), (None, None)]).coalesce(1), capacity=8
    )
    ((_, ids, lengths),) = assemble_sequences(packed_df, capacity=8, pad_id=9).collect()
    assert (np.frombuffer(ids, "<u4").tolist(), lengths) == (
        [0, 64, 0, 64, 0, 9, 9, 9],
        [1, 2, 2],
    )


def test_empty_table_returns_no_rows(no_docs):
    assert pack_documents(no_docs).isEmpty()
