"""Fixtures for the exported corpus at the scale factor used by the tests."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from lakeward.llm.corpus import read_table


@pytest.fixture(scope="session")
def corpus(given_tables: Path) -> str:
    return str(given_tables / "sf0.01")


@pytest.fixture(scope="session")
def corpus_docs(spark: SparkSession, corpus: str) -> DataFrame:
    return read_table(spark, corpus, "documents")


@pytest.fixture(scope="session")
def corpus_texts(corpus_docs: DataFrame) -> dict[int, str]:
    """Return the document texts keyed by ``doc_id``, in ascending id order."""
    return dict(corpus_docs.select("doc_id", "text").orderBy("doc_id").collect())
