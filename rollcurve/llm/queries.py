"""Queries that run each corpus operator with its production settings, given a session and a folder of tables.

Where an operator returns texts or ids, the query returns their digests instead.
"""

from pyspark.sql import DataFrame, SparkSession

from rollcurve.llm.decontamination import find_contamination
from rollcurve.llm.main_text import extract_main_text, fit_token_weights
from rollcurve.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from rollcurve.llm.packing import pack_documents
from rollcurve.llm.personal_data import Tagger, detect_pii
from rollcurve.llm.personal_examples import generate_labelled_examples
from rollcurve.llm.personal_patterns import PATTERN_KINDS
from rollcurve.llm.repeated_lines import remove_repeated_lines
from rollcurve.llm.repeated_passages import remove_repeated_passages
from rollcurve.llm.repetition import compute_repetition_metrics
from rollcurve.llm.sharding import make_shard_names, write_shards
from rollcurve.llm.toxicity import ToxicityModel, score_toxicity
from rollcurve.llm.toxicity_training import fit_toxicity
from rollcurve.session import new_scratch_path

NUM_SHARDS = 64
# Selects the 20% of documents whose labels are held out from training.
HOLDOUT_CONDITION = "crc32(STRING(doc_id)) % 5 = 0"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def train_toxicity_model(docs: DataFrame, folder: str) -> ToxicityModel:
    """Train a toxicity model on ``docs`` using the labels in ``folder``, excluding the holdout set."""
    return fit_toxicity(
        docs,
        read_table(docs.sparkSession, folder, "labels").filter(
            f"NOT ({HOLDOUT_CONDITION})"
        ),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents transitively by a Jaccard similarity of at least 0.85 on three-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, folder, "documents"),
        SimilarityConfig(shingle_words=3, threshold=0.85),
    )


def repetition_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the filter."""
    leading_columns = "doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept"
    metrics = compute_repetition_metrics(read_table(spark, folder, "documents"))
    return metrics.selectExpr(
        *leading_columns.split(", "),
        "array_join(failed_rules, ',') AS failed_rules",
        f"* EXCEPT ({leading_columns}, failed_rules)",
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each chunk."""
    return compute_chunk_checksums(
        pack_documents(read_table(spark, folder, "documents"))
    ).drop("ids")


def compute_chunk_checksums(chunks: DataFrame) -> DataFrame:
    """Add a CRC32 checksum of the token ids to each chunk from ``pack_documents``."""
    return chunks.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    docs = read_table(spark, folder, "documents")
    return score_toxicity(docs, train_toxicity_model(docs, folder)).selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        "INT(score >= 0.5) AS predicted",
        "n_clauses",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and summarise the matching benchmark items."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "BIGINT(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate passages of at least 35 words, and return counts and a digest of the remaining text."""
    cleaned = remove_repeated_passages(
        read_table(spark, folder, "documents"), min_words=35, keep_spacing=False
    )
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, folder, "pages")
    return extract_main_text(pages, fit_token_weights(pages))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate long lines shared by three or more documents, and return counts and a digest of the remaining text."""
    cleaned = remove_repeated_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents to shards, then read back each document's shard and slot."""
    sharded_docs = write_shards(
        read_table(spark, folder, "documents"),
        new_scratch_path(spark),
        make_shard_names(NUM_SHARDS),
    )
    return sharded_docs.selectExpr(
        "doc_id", "shard", "slot", "sha2(coalesce(text, ''), 256) AS text_sha256"
    )


def pii_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern-matched spans."""

    def format_spans_sql(spans_column: str) -> str:
        return f"array_join(transform({spans_column}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    detections = detect_pii(
        read_table(spark, folder, "documents"),
        Tagger.train(generate_labelled_examples()),
    )
    return detections.selectExpr(
        "*", "filter(spans, span -> span.by_pattern) AS base"
    ).selectExpr(
        "doc_id",
        *(
            f"BIGINT(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in PATTERN_KINDS
        ),
        f"sha2({format_spans_sql('base')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )
