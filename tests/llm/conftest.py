"""Dataset fixtures for the corpus query tests."""

import os
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from fareline.workspace import create_local_df
from tests.llm.corpora import DOCUMENT_SCHEMA, make_edge_case_rows


class Corpus:
    """Reads a corpus directory with PyArrow and DuckDB, independently of Spark."""

    def __init__(self, data_dir):
        self.folder = str(data_dir)
        self.documents = self.rows("documents")
        self.texts = {row["doc_id"]: row["text"] for row in self.documents}

    def rows(self, table_name):
        return pq.read_table(f"{self.folder}/{table_name}.parquet").to_pylist()

    def sql(self, statement):
        connection = duckdb.connect()
        connection.execute(
            f"CREATE VIEW documents AS FROM '{self.folder}/documents.parquet'"
        )
        return connection.sql(statement).to_arrow_table()


@pytest.fixture(scope="session")
def write_corpus(spark, tmp_path_factory):
    def write(documents, labels=(), benchmark=()):
        data_dir = tmp_path_factory.mktemp("corpus")
        tables = {
            "documents": documents,
            "labels": create_local_df(spark, labels, "doc_id bigint, quality int"),
            "benchmark": create_local_df(
                spark, benchmark, "item_id bigint, text string"
            ),
        }
        for table_name, df in tables.items():
            pq.write_table(df.toArrow(), data_dir / f"{table_name}.parquet")
        return Corpus(data_dir)

    return write


@pytest.fixture(scope="session")
def sample():
    return Corpus(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd(spark, write_corpus):
    rows = make_edge_case_rows()
    labels = [(row[0], None if row[1] is None else int("." in row[1])) for row in rows]
    benchmark = [(0, rows[-1][1][:150]), (1, None), (2, ""), (None, "one")]
    return write_corpus(
        create_local_df(spark, rows, DOCUMENT_SCHEMA), labels, benchmark
    )


@pytest.fixture(params=["sample", "odd"])
def corpus(request):
    return request.getfixturevalue(request.param)
