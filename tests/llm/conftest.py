import pytest
from pyspark.sql import DataFrame

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_overlapping_texts


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Edge-case and heavily overlapping texts, keyed by non-sequential document IDs."""
    return {
        index * 7919 % 1009 - 300: text
        for index, text in enumerate([*EDGE_CASE_TEXTS, *generate_overlapping_texts()])
    }


@pytest.fixture(scope="session")
def docs(spark, texts) -> DataFrame:
    return documents(spark, texts.items())


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return documents(spark, [])
