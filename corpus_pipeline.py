"""Pipeline that cleans raw documents and packs them into training sequences.

Every stage takes a Spark session, the previous stage's output, and the input table directory. Each
result is materialized to shared storage, so losing an executor only reruns tasks of the current
stage. All stages except the last preserve their input columns, regardless of column names, and
every stage accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from rollcurve.llm.decontamination import drop_contaminated
from rollcurve.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from rollcurve.llm.packing import pack_documents
from rollcurve.llm.queries import (
    compute_chunk_checksums,
    read_table,
    train_toxicity_model,
)
from rollcurve.llm.repeated_lines import remove_repeated_lines
from rollcurve.llm.toxicity import drop_toxic
from rollcurve.session import build_session, materialize, scratch_scope


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are kept; duplicate rows get the same result."""
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated across many documents, and update ``n_chars`` for the modified texts.

    All rows are kept, including duplicates, rows with a null ID and rows left empty. Null texts stay null.
    """
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField(
            "n_chars",
            when(col("n_dropped") > 0, text_length).otherwise(col("row.n_chars")),
        )
    return remove_repeated_lines(docs).select(updated_row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest ID per cluster.

    Documents with no words or a null ID are never clustered and are always kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that consist of at least 5% benchmark passages. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1,024-token sequences. A null or empty text yields only the end-of-document token."""
    return compute_chunk_checksums(pack_documents(docs))


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    options = parser.parse_args(argv)
    spark = build_session()
    with scratch_scope(spark):
        run(spark, options.tables).write.parquet(options.output)


if __name__ == "__main__":
    main()
