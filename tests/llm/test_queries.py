"""Shared tests for corpus queries: parity with reference SQL, empty tables and dirty data."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import lit

from fareline.llm import queries, queries_sql, staging
from fareline.llm.corpus import read_documents
from tests.llm.corpora import CLASHING_NAMES, make_documents_df
from tests.support import assert_same_rows

SQL_BY_QUERY = {
    queries.host_quality: queries_sql.HOST_VERDICTS,
    queries.line_dedup: queries_sql.TEXTS_WITHOUT_COMMON_LINES,
    queries.near_dedup: queries_sql.NEAR_DUPLICATE_CLASSES,
}

# Row-wise queries return one row per input row; ID-keyed queries return one per distinct doc_id.
ROW_WISE_QUERIES = [
    queries.host_quality,
    queries.shard_placement,
    queries.quality_scores,
]
ID_KEYED_QUERIES = [
    queries.passage_dedup,
    queries.licence_scan,
    queries.benchmark_contamination,
    queries.line_dedup,
    queries.near_dedup,
    queries.language_model_scores,
    queries.source_mix,
]


def parametrize_queries(query_fns):
    return pytest.mark.parametrize("query", query_fns, ids=lambda query: query.__name__)


def run_all_queries(spark, corpus):
    with ThreadPoolExecutor(5) as pool:
        return {
            query: pool.submit(
                lambda query: query(spark, corpus.folder).toArrow(), query
            )
            for query in ROW_WISE_QUERIES + ID_KEYED_QUERIES
        }


@pytest.fixture(scope="module")
def on_odd(spark, odd):
    return run_all_queries(spark, odd)


@pytest.fixture(scope="module")
def on_empty(spark, write_corpus):
    return run_all_queries(spark, write_corpus(make_documents_df(spark, [])))


@pytest.fixture(scope="module")
def unruly(spark, odd, write_corpus):
    """Extend the edge-case corpus with duplicates, null texts, null IDs and conflicting column names."""
    docs_df = read_documents(spark, odd.folder)
    nulled_dfs = (docs_df.withColumn(name, lit(None)) for name in ("text", "doc_id"))
    dirty_df = docs_df.union(docs_df).union(next(nulled_dfs)).union(next(nulled_dfs))
    other_tables = (
        [tuple(row.values()) for row in odd.rows(name)]
        for name in ("labels", "benchmark")
    )
    return write_corpus(
        dirty_df.withColumns(dict.fromkeys(CLASHING_NAMES, lit("x"))), *other_tables
    )


@pytest.fixture(scope="module")
def on_unruly(spark, unruly):
    with pytest.MonkeyPatch.context() as patch:
        # Disable broadcast joins to also exercise the join strategy used for a large corpus.
        patch.setattr(staging, "BROADCAST_BYTE_LIMIT", -1)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        futures = run_all_queries(spark, unruly)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    return futures


@parametrize_queries(SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, corpus, query):
    actual = query(spark, corpus.folder).toArrow()
    expected = corpus.sql(SQL_BY_QUERY[query])
    assert actual.schema.names == expected.schema.names
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


@parametrize_queries(ROW_WISE_QUERIES + ID_KEYED_QUERIES)
def test_empty_input_returns_no_rows_with_same_schema(on_empty, on_odd, query):
    actual = on_empty[query].result()
    baseline = on_odd[query].result()
    assert actual.num_rows == 0
    assert (actual.schema.names, actual.schema.types) == (
        baseline.schema.names,
        baseline.schema.types,
    )


@parametrize_queries(ID_KEYED_QUERIES)
def test_id_keyed_queries_ignore_duplicate_ids_null_ids_and_extra_columns(
    odd, on_unruly, on_odd, query
):
    actual = on_unruly[query].result()
    assert sorted(actual["doc_id"].to_pylist()) == sorted(odd.texts)
    assert_same_rows(actual.to_pylist(), on_odd[query].result().to_pylist())


@parametrize_queries(ROW_WISE_QUERIES)
def test_row_wise_queries_preserve_duplicate_rows_and_null_ids(
    unruly, on_unruly, on_odd, query
):
    actual = on_unruly[query].result()
    assert Counter(actual["doc_id"].to_pylist()) == Counter(
        r["doc_id"] for r in unruly.documents
    )
    assert actual.schema.types == on_odd[query].result().schema.types
