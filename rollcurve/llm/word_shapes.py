"""Tokenization and word-shape features for PII tagging."""

import re
from collections.abc import Mapping, Sequence

import numpy as np

from rollcurve.llm.personal_patterns import (
    extract_digits,
    is_card_number,
    is_ip_address,
)
from rollcurve.llm.text import (
    ALPHANUMERIC_TABLE,
    HashIndex,
    TokenizedTexts,
    hash_spans,
    hash_words,
)

# Context words that introduce, or are part of, a type of entity. Words in the same string share a feature ID.
CUE_WORDS = (
    "mr mrs ms miss dr prof herr frau monsieur madame señor señora",
    "dear regards sincerely signed",
    "name patient customer",
    "call phone tel telephone mobile fax",
    "token key secret password passwd apikey api_key bearer",
    "ssn passport",
    "street road avenue lane drive boulevard",
    "card visa mastercard",
    "order invoice version isbn commit checksum page",
    "is",
    "at",
    "dot",
    "com org net",
)
# Characters that get their own feature ID when they appear immediately before or after a token.
DELIMITER_CHARS = b' \n.,:="()[]+'

# Maps each feature to the relative token offsets it is extracted from.
_FEATURE_TEMPLATES = {
    "form": (-1, 0, 1),
    "outline": (0,),
    "cue": (-2, -1, 0, 1, 2),
    "before": (0, 1),
    "after": (-1, 0),
}
_WORD_CASE_TYPES = ("lower", "title", "upper", "initial")
_OFF_THE_LINE, _UNKNOWN = 0, 1

_CONNECTOR_TABLE = np.array([byte in b".-_@+%/" for byte in range(256)])
_DELIMITER_IDS = np.array(
    [DELIMITER_CHARS.find(byte) + 2 for byte in range(256)], np.int32
)
_LETTERS = re.compile(r"[^\W\d_]+")
_DIGITS = re.compile("[0-9]+")


def _classify_token(token: str) -> str:
    """Return the category of a token that contains digits or internal punctuation."""
    num_digits = len(extract_digits(token))
    if "@" in token:
        return "mail" if "." in token.rpartition("@")[2] else "handle"
    if not num_digits:
        return "title" if token[0].isupper() else "lower"
    if _LETTERS.search(token):
        return f"mixed {min(len(token) // 8, 3)}"
    return (
        "ip"
        if is_ip_address(token)
        else "luhn" if is_card_number(token) else f"number {min(num_digits, 12)}"
    )


def _token_shape(token: str) -> str:
    """Return the word-shape feature, e.g. 'outline 3-2-4' for '123-45-6789' and 'outline a2' for 'ab12'."""
    shape = _LETTERS.sub(
        "a", _DIGITS.sub(lambda match: str(min(len(match[0]), 9)), token)
    )
    return f"outline {shape}" if len(shape) <= 7 else "outline long"


class Tokens:
    """The tokens of a batch of texts: alphanumeric runs, optionally joined by single connectors as in 'a.b@c.org'.

    Each line is one sequence; ``lengths`` holds the token count of each line that has tokens.
    """

    def __init__(self, texts: Sequence[bytes]):
        words = TokenizedTexts(texts, ALPHANUMERIC_TABLE)
        self.data = words.data
        self.text_starts = words.text_starts
        self.bytes = np.frombuffer(self.data, np.uint8)
        merge_idx = np.flatnonzero(
            (words.starts[1:] - words.ends[:-1] == 1)
            & _CONNECTOR_TABLE[self.bytes[words.ends[:-1]]]
        )
        self.starts = np.delete(words.starts, merge_idx + 1)
        self.ends = np.delete(words.ends, merge_idx)
        self.line_bounds = np.unique(
            np.searchsorted(self.starts, np.flatnonzero(self.bytes == ord("\n")))
        )
        self.lengths = np.diff(self.line_bounds)
        non_alpha_offsets = np.append(
            np.flatnonzero(self.bytes - ord("0") < 10), words.ends[merge_idx]
        )
        self.unusual = np.unique(
            np.searchsorted(self.starts, non_alpha_offsets, "right") - 1
        )
        decoded_tokens = [
            self.data[self.starts[i] : self.ends[i]].decode(errors="replace")
            for i in self.unusual
        ]
        self.forms = list(map(_classify_token, decoded_tokens))
        self.outlines = list(map(_token_shape, decoded_tokens))

    def shapes(self) -> dict[str, int]:
        """Build a vocabulary that maps the case types and each shape in this batch to an ID."""
        names = [
            *_WORD_CASE_TYPES,
            *sorted({*self.forms, *self.outlines}.difference(_WORD_CASE_TYPES)),
        ]
        return {name: shape_id for shape_id, name in enumerate(names, _UNKNOWN + 1)}

    def features(self, shape_ids: Mapping[str, int]) -> tuple[np.ndarray, int]:
        """Return a (template, token) matrix of feature IDs and the size of the feature space."""
        values = self._values(shape_ids)
        ids_per_template = (
            max(len(shape_ids), len(CUE_WORDS), len(DELIMITER_CHARS)) + _UNKNOWN + 1
        )
        templates = [
            (name, offset)
            for name, offsets in _FEATURE_TEMPLATES.items()
            for offset in offsets
        ]
        features = np.empty((len(templates), len(self.starts)), np.int64)
        for template_idx, (name, offset) in enumerate(templates):
            features[template_idx] = np.roll(values[name], -offset)
            for step in range(abs(offset)):
                boundary_idx = (
                    self.line_bounds[:-1] + step
                    if offset < 0
                    else self.line_bounds[1:] - 1 - step
                )
                features[template_idx, boundary_idx[self.lengths > step]] = (
                    _OFF_THE_LINE
                )
            features[template_idx] += template_idx * ids_per_template
        return features, len(templates) * ids_per_template

    def _values(self, shape_ids: Mapping[str, int]) -> dict[str, np.ndarray]:
        first_char_bytes = 1 + (self.bytes[self.starts] >= 0xC0)
        is_single_char = self.ends - self.starts == first_char_bytes
        case = self._is_capital(self.starts) * (
            1 + self._is_capital(self.starts + first_char_bytes) + 2 * is_single_char
        )
        form, outline, cue = case + _UNKNOWN + 1, *np.full(
            (2, len(self.starts)), _UNKNOWN
        )
        form[self.unusual] = [shape_ids.get(name, _UNKNOWN) for name in self.forms]
        outline[self.unusual] = [
            shape_ids.get(name, _UNKNOWN) for name in self.outlines
        ]
        cue_ids = {
            word: cue_id
            for cue_id, group in enumerate(CUE_WORDS, _UNKNOWN + 1)
            for word in group.split()
        }
        hashes = hash_spans(self.data.lower(), self.starts, self.ends - self.starts)
        token_idx, cue_word_idx = HashIndex(hash_words(cue_ids)).find(hashes)
        cue[token_idx] = np.array(list(cue_ids.values()))[cue_word_idx]
        before = _DELIMITER_IDS[self.bytes[self.starts - 1]]
        after = _DELIMITER_IDS[self.bytes[self.ends]]
        return {
            "form": form,
            "outline": outline,
            "cue": cue,
            "before": before,
            "after": after,
        }

    def _is_capital(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Return whether the character at each of ``byte_offsets`` is in the range A to Z or À to Þ."""
        lead_bytes = self.bytes[byte_offsets]
        return (lead_bytes - ord("A") < 26) | (lead_bytes == 0xC3) & (
            self.bytes[byte_offsets + 1] < 0x9F
        )
