"""Test the pipeline end to end on a synthetic corpus with one case per stage."""

import pytest

import corpus_pipeline
from rollcurve.session import materialize
from tests.compare import to_sorted_rows
from tests.llm.corpora import documents, generate_text

FOOTER = "this footer stands under many documents"
BENCHMARK_ITEM = generate_text(1, 20)
DOCUMENT_ROWS = [
    (1, f"{generate_text(2, 60)}. You are an idiot. I will hurt you."),
    (2, f"{generate_text(3, 100)}\n{FOOTER}"),
    (3, f"{generate_text(3, 99)}\n{FOOTER}"),
    (4, f"{generate_text(4, 60)} {BENCHMARK_ITEM}\n{FOOTER}"),
    *[(5, f"{generate_text(5, 20_000)}\n{FOOTER}")] * 2,
    (6, None),
    (7, ""),
    (None, "no id"),
]


@pytest.fixture
def folder(spark, tmp_path) -> str:
    benchmark_df = spark.createDataFrame(
        [(0, BENCHMARK_ITEM), (None, None)], "item_id BIGINT, text STRING"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(2, None)], "doc_id BIGINT, toxic INT").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    return str(tmp_path)


def test_each_stage_cleans_documents_and_preserves_schema(spark, folder):
    docs = documents(spark, DOCUMENT_ROWS).selectExpr(
        "*", "BIGINT(length(text)) AS n_chars", "STRING(NULL) AS lang"
    )
    input_dtypes, doc_ids_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
        assert docs.dtypes == input_dtypes
        doc_ids_by_stage[name] = [
            doc_id for (doc_id,) in to_sorted_rows(docs, "doc_id")
        ]
    assert doc_ids_by_stage == {
        "toxicity": [None, 2, 3, 4, 5, 5, 6, 7],
        "line_dedup": [None, 2, 3, 4, 5, 5, 6, 7],
        "near_dedup": [None, 2, 4, 5, 6, 7],
        "decontamination": [None, 2, 5, 6, 7],
    }
    assert to_sorted_rows(docs.filter(f"contains(text, '{FOOTER}')"), "doc_id") == [
        (5,)
    ]
    assert docs.filter("NOT n_chars <=> length(text) OR row != 'extra'").isEmpty()


@pytest.mark.parametrize(
    ("rows", "packed_ids"), [(DOCUMENT_ROWS, {None, 2, 5, 6, 7}), ([], set())]
)
def test_pipeline_packs_remaining_documents(spark, folder, rows, packed_ids):
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    corpus_pipeline.main([folder, f"{folder}/packed"])
    assert {
        row.doc_id for row in spark.read.parquet(f"{folder}/packed").collect()
    } == packed_ids
