"""Extract the main text of web pages by maximum subsequence segmentation (Pasternack and Roth, 2009).

Words have positive scores and tags have negative scores. The magnitude depends on how often tokens of that
kind occur inside the article on labeled pages. A linear scan then finds the highest-scoring contiguous region.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from rollcurve.llm.html_tokens import (
    ARTICLE,
    BLOCK_TAGS,
    FURNITURE,
    INSET,
    OUTSIDE,
    PLAIN,
    Token,
    tokenize,
)
from rollcurve.llm.rows import sample_by_hash, to_record_batches, to_spark_schema
from rollcurve.llm.text import split_batches, to_utf8_bytes

# Tags that typically appear in body text.
PROSE_TAGS = frozenset(
    "b blockquote br code em h1 h2 h3 h4 h5 h6 i p pre span strong sub sup u".split()
)
_KNOWN_TAGS = BLOCK_TAGS | PROSE_TAGS | {"a", "img"}

# Mixing weight of the prior. It is fixed regardless of training set size, to handle unseen layouts.
_PRIOR_PROBABILITY = 0.2
_TOKEN_COUNTS_SCHEMA = pa.schema(
    {
        "is_word": pa.bool_(),
        "zone": pa.string(),
        "name": pa.string(),
        "inside": pa.int64(),
        "total": pa.int64(),
    }
)

# (is_word, zone, name), where name is the tag itself or, for text, the enclosing element.
TokenKind = tuple[bool, str, str]


@dataclass(frozen=True)
class TokenWeights:
    """Token weights derived from (inside article, total) counts per token kind on labeled pages."""

    counts: Mapping[TokenKind, tuple[int, int]] = field(default_factory=dict)

    def weight(self, kind: TokenKind) -> float:
        """Return -log(1 - p) for a word and log(p) for a tag, where p is the probability of being in the article."""
        prior = _prior_probability(*kind)
        inside, total = self.counts.get(kind, (0, 0))
        probability = _PRIOR_PROBABILITY * prior + (1 - _PRIOR_PROBABILITY) * (
            inside + prior
        ) / (total + 1)
        return -math.log1p(-probability) if kind[0] else math.log(probability)


def _prior_probability(is_word: bool, zone: str, tag: str) -> float:
    if zone == ARTICLE or zone == INSET and not is_word:
        return 0.99
    if zone != PLAIN:
        return 0.001
    if is_word:
        return 0.05 if tag == "a" else 0.6
    return 0.8 if tag in PROSE_TAGS else 0.3


def find_max_subarray(scores: Sequence[float]) -> range:
    """Return the index range with the largest positive sum (Kadane's algorithm), taking the earliest end on ties."""
    best_range = range(0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for position, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = position, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_range = range(start, position + 1)
            best_sum = running_sum
    return best_range


def fit_token_weights(
    pages: DataFrame, label: str | None = None, max_pages: int = 2000
) -> TokenWeights:
    """Fit token weights on a sample of at most ``max_pages`` pages from ``pages`` (page_id, html).

    ``label`` is the column containing each page's ground-truth main text. If omitted, labels are derived
    from article markup. Pages with such markup are also counted with it masked, which trains the weights
    for pages that have none. Unlabeled pages are skipped.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside_counts, total_counts = Counter(), Counter()
        for batch in split_batches(batches, "html"):
            for page, main_text in zip(
                _decode_pages(batch["html"]), batch["main_text"].to_pylist()
            ):
                for kind, count, is_inside in _label_tokens(tokenize(page), main_text):
                    inside_counts[kind] += count * is_inside
                    total_counts[kind] += count
        return to_record_batches(
            (
                (*kind, inside_counts[kind], count)
                for kind, count in total_counts.items()
            ),
            _TOKEN_COUNTS_SCHEMA,
        )

    label_col = col(label) if label else lit(None)
    labeled = pages.select(
        "page_id",
        col("html").cast("string"),
        label_col.cast("string").alias("main_text"),
    )
    labeled = labeled.filter("main_text IS NOT NULL") if label else labeled
    sampled_ids = sample_by_hash(labeled.select("page_id"), "page_id", max_pages)
    sample = labeled.join(broadcast(sampled_ids), "page_id", "semi")
    counts = (
        sample.mapInArrow(count_tokens, to_spark_schema(_TOKEN_COUNTS_SCHEMA))
        .groupBy("is_word", "zone", "name")
        .sum("inside", "total")
    )
    return TokenWeights({tuple(row[:3]): tuple(row[3:]) for row in counts.collect()})


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Extract the main text from each page's ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    The text consists of the blocks in the highest-scoring region, excluding boilerplate. Whitespace is
    collapsed within each block, and blocks are separated by a blank line. Long or malformed pages are
    parsed in full. Null, empty and boilerplate-only pages produce empty text. Rows are processed
    independently, so duplicate rows and null IDs or URLs are preserved. Empty input produces no rows.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight_fn = cache(weights.weight)
        for batch in split_batches(batches, "html"):
            texts = pa.array(
                [
                    _extract_page_text(tokenize(page), weight_fn)
                    for page in _decode_pages(batch["html"])
                ],
                pa.string(),
            )
            yield pa.record_batch(
                {"page_id": batch["page_id"], "url": batch["url"], "text": texts}
            )

    typed_pages = pages.selectExpr(
        "BIGINT(page_id) AS page_id", "STRING(url) AS url", "STRING(html) AS html"
    )
    extracted = typed_pages.mapInArrow(
        extract_batches, "page_id BIGINT, url STRING, text STRING"
    )
    return extracted.selectExpr("*", "BIGINT(length(text)) AS n_chars")


def _decode_pages(pages: pa.Array) -> list[str]:
    return [page.decode(errors="replace") for page in to_utf8_bytes(pages)]


def _token_kind_and_count(token: Token) -> tuple[TokenKind, int]:
    is_word = token.text is not None
    kind = is_word, token.zone, token.name if token.name in _KNOWN_TAGS else "other"
    return kind, len(token.text.split()) if is_word else 1


def _extract_block_texts(tokens: Sequence[Token]) -> dict[int, str]:
    """Map each block ID to its whitespace-normalized text, excluding boilerplate and blank blocks."""
    text_tokens = (
        token for token in tokens if token.text and token.zone not in (FURNITURE, INSET)
    )
    raw_texts = {
        block: "".join(token.text for token in group)
        for block, group in groupby(text_tokens, lambda token: token.block)
    }
    return {
        block: " ".join(text.split())
        for block, text in raw_texts.items()
        if not text.isspace()
    }


def _extract_page_text(
    tokens: Sequence[Token], weight_fn: Callable[[TokenKind], float]
) -> str:
    region = find_max_subarray(
        [weight_fn(kind) * count for kind, count in map(_token_kind_and_count, tokens)]
    )
    if not region:
        return ""
    first_block = tokens[region[0]].block
    last_block = tokens[region[-1]].block
    return "\n\n".join(
        text
        for block, text in _extract_block_texts(tokens).items()
        if first_block <= block <= last_block
    )


def _label_tokens(
    tokens: Sequence[Token], main_text: str | None
) -> Iterator[tuple[TokenKind, int, bool]]:
    """Yield each token's kind, its count, and whether it is article text or a tag within the article's span."""
    if main_text is None:
        article_blocks = {
            token.block for token in tokens if token.text and token.zone == ARTICLE
        }
    else:
        paragraphs = {
            " ".join(paragraph.split()) for paragraph in main_text.split("\n\n")
        }
        article_blocks = {
            block
            for block, text in _extract_block_texts(tokens).items()
            if text in paragraphs
        }
    if not article_blocks:
        return
    first_block = min(article_blocks)
    last_block = max(article_blocks)
    for token in tokens:
        (is_word, zone, tag), count = _token_kind_and_count(token)
        is_content = token.block in article_blocks and zone not in (FURNITURE, INSET)
        is_inside = is_content if is_word else first_block <= token.block <= last_block
        yield (is_word, zone, tag), count, is_inside
        if zone in (ARTICLE, OUTSIDE):
            yield (is_word, PLAIN, tag), count, is_inside
