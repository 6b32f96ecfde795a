"""Small synthetic corpora and text helpers for the tests."""

import hashlib
import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "version row n_words kept score hub leader block start end lines dropped place slot shard count".split()

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, num_words: int, vocab_size: int = 50_000) -> str:
    rng = random.Random(seed)
    return " ".join(
        f"{rng.choice(['w', 'Wé', 'longerword'])}{rng.randrange(vocab_size)}"
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "one",
    "ONE",
    "one two",
    " One\ttwo\n",
    "two one",
    "É é",
    "é é",
    "no\u00a0break\u2003space\x85next \x1cfile \0 nul\0 nul",
    "𝔘𝔫𝔦 😀 中文 " * 30,
    "x" * 5000,
    "x" * 4999 + "y",
    "again " * 200,
    "#*$%&|<> a|b\r\nsame line with a return\r\nsame line with a return\r\nsame line with a return",
    generate_text(1, 60_000),
]


def generate_overlapping_texts(seed: int = 0) -> list[str]:
    """Generate near-duplicate clusters with varying edit counts, plus texts built from a shared pool of passages."""
    rng, texts = random.Random(seed), []
    for cluster_id in range(12):
        words = generate_text(
            100 + cluster_id, rng.choice([8, 40, 150]), rng.choice([6, 5000])
        ).split()
        for _ in range(rng.choice([1, 3, 25])):
            variant = list(words)
            for _ in range(rng.choice([0, 1, 1, 2, 4])):
                pos = rng.randrange(len(variant))
                variant[pos : pos + 1] = rng.choice(
                    [[], [f"edit{rng.randrange(3)}"], [variant[pos].upper()]]
                )
            texts.append(
                "".join(
                    word + ("\n" if i % 9 == 8 else " ")
                    for i, word in enumerate(variant)
                )
            )
            words = variant if rng.random() < 0.3 and len(variant) > 6 else words
    passages = [generate_text(200 + i, rng.randint(1, 50)) for i in range(60)]
    texts += [
        rng.choice(["\n", " ", " \n\t"]).join(
            rng.choices(passages, k=rng.randint(1, 4))
        )
        for _ in range(60)
    ]
    return texts


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a three-partition DataFrame from (doc_id, text) ``rows``, with extra columns to expose name collisions."""
    rows = list(rows)
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.table(
        [[doc_id for doc_id, _ in rows], [text for _, text in rows]], schema=schema
    )
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))
    )


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def sha256(text: str | None) -> str:
    return hashlib.sha256((text or "").encode()).hexdigest()
