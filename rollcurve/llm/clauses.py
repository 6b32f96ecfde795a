"""Split texts into clauses and match them against the abuse grammar."""

import re
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from rollcurve.llm.abuse_grammar import (
    WORDS_BY_CLASS,
    HARM,
    INSULT,
    MATCH,
    QUOTE,
    WORD_CLASSES,
    build_abuse_grammar,
)
from rollcurve.llm.text import (
    ALPHANUMERIC_TABLE,
    HashIndex,
    TokenizedTexts,
    hash_spans,
    hash_words,
)

STEM_WILDCARD = "*"

_CLAUSE_DELIMITER_TABLE = bytes(byte in b".,;:!?\n" for byte in range(256))
# ASCII replacements for Unicode punctuation.
_PUNCTUATION_TO_ASCII = {
    "“": '"',
    "”": '"',
    "„": '"',
    "«": '"',
    "»": '"',
    "’": "'",
    "‘": "'",
    "…": ".",
    "—": ",",
    "–": ",",
}
_PUNCTUATION_TO_ASCII |= {"¡": "!", "¿": "?", "\u00a0": " "}


class Clause(NamedTuple):
    """A clause from the text at index ``row``, with the weight factors of each match."""

    row: int
    text: bytes
    matches: tuple[tuple[str, ...], ...]


def tokenize_normalized(texts: Sequence[bytes]) -> TokenizedTexts:
    """Tokenize ``texts`` into lowercase words, excluding punctuation."""
    return TokenizedTexts(
        [text.lower() if text.isascii() else _normalize_text(text) for text in texts],
        ALPHANUMERIC_TABLE,
    )


def _normalize_text(text: bytes) -> bytes:
    normalized = text.decode(errors="replace").lower()
    for char, replacement in _PUNCTUATION_TO_ASCII.items():
        normalized = normalized.replace(char, replacement)
    return normalized.encode()


def hash_stems(
    tokens: TokenizedTexts, stem_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of tokens with at least ``stem_length`` bytes, and hashes of their prefixes of that length."""
    token_indices = np.flatnonzero(tokens.ends - tokens.starts >= stem_length)
    return token_indices, hash_spans(
        tokens.data,
        tokens.starts[token_indices],
        np.full(len(token_indices), stem_length),
    )


class ClauseMatcher:
    """Matches clauses against the abuse grammar. ``insults`` extends the lexicon with words or stems ending in '*'."""

    def __init__(self, insults: Iterable[str] = ()):
        class_by_word = {
            word: word_class
            for word_class, words in WORDS_BY_CLASS.items()
            for word in words.split()
        }
        stems_by_length: dict[int, list[str]] = {}
        for term in insults:
            if term.endswith(STEM_WILDCARD):
                stems_by_length.setdefault(len(term.encode()) - 1, []).append(term[:-1])
            else:
                class_by_word[term] = INSULT
        self._words = HashIndex(hash_words(class_by_word))
        self._classes = np.array(
            [WORD_CLASSES.index(word_class) for word_class in class_by_word.values()],
            np.uint8,
        )
        self._stems = {
            stem_length: HashIndex(hash_words(stems))
            for stem_length, stems in stems_by_length.items()
        }
        self._grammar = build_abuse_grammar()

    def word_classes(self, tokens: TokenizedTexts) -> np.ndarray:
        """Return each token's class as an index into ``WORD_CLASSES``."""
        class_ids = np.zeros(len(tokens.starts), np.uint8)
        for stem_length, stem_lookup in self._stems.items():
            token_indices, stem_hashes = hash_stems(tokens, stem_length)
            class_ids[token_indices[stem_lookup.find(stem_hashes)[0]]] = (
                WORD_CLASSES.index(INSULT)
            )
        matched_tokens, lexicon_indices = self._words.find(tokens.hashes())
        class_ids[matched_tokens] = self._classes[lexicon_indices]
        return class_ids

    def clauses(self, tokens: TokenizedTexts) -> Iterator[Clause]:
        """Yield clauses that match the grammar. Only clauses with an insult or harm word can match."""
        class_ids = self.word_classes(tokens)
        trigger_indices = np.flatnonzero(
            (class_ids == WORD_CLASSES.index(INSULT))
            | (class_ids == WORD_CLASSES.index(HARM))
        )
        delimiter_offsets = np.flatnonzero(
            np.frombuffer(tokens.data.translate(_CLAUSE_DELIMITER_TABLE), bool)
        )
        end_delimiters = np.unique(
            np.searchsorted(delimiter_offsets, tokens.starts[trigger_indices])
        )
        clause_starts, clause_stops = (
            np.searchsorted(tokens.starts, delimiter_offsets[indices])
            for indices in (end_delimiters - 1, end_delimiters)
        )
        row_indices = np.searchsorted(tokens.bounds, clause_starts, "right") - 1
        quoted_mask = _quoted_word_mask(tokens)
        for row, start, stop in zip(
            row_indices.tolist(), clause_starts.tolist(), clause_stops.tolist()
        ):
            arcs = self._grammar.run(
                _iter_clause_symbols(
                    class_ids[start:stop].tolist(), quoted_mask[start:stop].tolist()
                )
            )
            if matches := tuple(arc.factors for arc in arcs if arc.output == MATCH):
                yield Clause(
                    row,
                    tokens.data[tokens.starts[start] : tokens.ends[stop - 1]],
                    matches,
                )


def _quoted_word_mask(tokens: TokenizedTexts) -> np.ndarray:
    """Return a boolean mask of the tokens enclosed in double quotes on a single line."""
    quoted_mask = np.zeros(len(tokens.starts), bool)
    for quote_match in re.finditer(rb'"[^"\n]*"', tokens.data):
        quoted_mask[slice(*np.searchsorted(tokens.starts, quote_match.span()))] = True
    return quoted_mask


def _iter_clause_symbols(
    class_ids: list[int], quoted_mask: list[bool]
) -> Iterator[str]:
    """Yield a clause's word classes, inserting ``QUOTE`` wherever a quotation begins or ends."""
    was_quoted = False
    for class_id, is_quoted in zip(class_ids, quoted_mask):
        if is_quoted != was_quoted:
            yield QUOTE
        was_quoted = is_quoted
        yield WORD_CLASSES[class_id]
