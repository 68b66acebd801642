"""DataFrame and tokenizer fixtures for the corpus operator tests."""

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    DOCUMENTS_SCHEMA,
    generate_edge_case_rows,
)
from tillscope.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tillscope.llm.tokenizer import tokenizer_path


@pytest.fixture(scope="session")
def numbered(frame):
    """Return a factory that creates documents from texts, with sequential IDs starting at 0."""
    return lambda texts: frame(list(enumerate(texts)), DOCUMENTS_SCHEMA)


@pytest.fixture(scope="session")
def awkward(frame) -> DataFrame:
    docs = frame(generate_edge_case_rows(), DOCUMENTS_SCHEMA).repartition(3)
    return docs.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


@pytest.fixture(scope="session")
def no_docs(frame) -> DataFrame:
    return frame([], DOCUMENTS_SCHEMA)


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return tokenizer_path(WORD_TOKENIZER)


@pytest.fixture(scope="session", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def any_tokenizer(request) -> str:
    return tokenizer_path(request.param)


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that computes reference token IDs with the `tokenizers` library."""
    tokenizer_cache = {}

    def encode(path: str, text: str | None) -> list[int]:
        if path not in tokenizer_cache:
            tokenizer_cache[path] = Tokenizer.from_file(path)
        return tokenizer_cache[path].encode(text or "", add_special_tokens=False).ids

    return encode


@pytest.fixture(scope="session")
def documents_sql():
    """Return a function that runs a DuckDB query against a folder's documents table."""

    def run_query(folder: str, sql: str) -> pa.Table:
        with duckdb.connect() as connection:
            connection.execute(
                f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'"
            )
            return pa.table(connection.sql(sql))

    return run_query
