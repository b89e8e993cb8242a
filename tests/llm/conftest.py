from collections.abc import Callable
from functools import cache

import pytest
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from fleetvitals.llm.queries import load_standard_tokenizer
from fleetvitals.llm.tokens import TokenModel
from fleetvitals.sources.tables import table_path
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def sample_corpus(sample_fleet) -> str:
    """Return a data folder with a thousand documents, some of them labelled, and a few hundred pages."""
    return sample_fleet


@pytest.fixture(scope="session")
def odd_documents(spark, tmp_path_factory) -> DataFrame:
    """Return documents with nulls in every field, empty and very long texts, duplicate IDs and rows, and conflicting column names."""
    path = str(tmp_path_factory.mktemp("odd") / "documents")
    with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS)).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_documents(spark, tmp_path_factory) -> DataFrame:
    path = str(tmp_path_factory.mktemp("none") / "documents")
    documents(spark, []).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def token_model() -> TokenModel:
    return load_standard_tokenizer()


@pytest.fixture(scope="session")
def plain_ids(token_model) -> Callable[[str | None], tuple[int, ...]]:
    """Return a reference encoder that tokenizes a whole text in one call and appends the end-of-text token ID."""
    tokenizer = Tokenizer.from_str(token_model.definition)
    return cache(
        lambda text: (
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            token_model.end_id,
        )
    )


@pytest.fixture
def ask_corpus(spark, tmp_path_factory):
    """Return a function that writes the given DataFrames as tables in a new data folder and runs a query on it."""

    def run_query(query, **tables: DataFrame) -> DataFrame:
        folder = str(tmp_path_factory.mktemp("corpus"))
        for name, df in tables.items():
            df.write.parquet(table_path(folder, name))
        return query(spark, folder)

    return run_query
