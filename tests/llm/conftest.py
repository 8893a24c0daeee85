"""Fixtures that provide the edge-case corpus as a list and as a DataFrame."""

import pytest

from tests.llm.corpus import odd_documents, create_documents_df


@pytest.fixture(scope="session")
def documents():
    return odd_documents()


@pytest.fixture(scope="session")
def docs(spark, documents):
    return create_documents_df(spark, documents)
