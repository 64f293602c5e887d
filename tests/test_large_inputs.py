"""Tests for large-input code paths, triggered by lowering their size thresholds."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import expr

from fareline.models import online
from fareline.models.moments import Moments
from fareline.models.online import refit_at_every_row
from fareline.models.stages import fit_pipeline
from fareline.operators import dictionary, lookup, running
from fareline.operators.cleaning import filter_valid_fares
from fareline.operators.running import Span
from fareline.plans import publish
from fareline.queries import (
    encoding,
    encoding_sql,
    layers,
    layers_sql,
    monitoring,
    monitoring_sql,
    regression,
    regression_sql,
    runs,
    runs_sql,
    streams,
    streams_sql,
)
from fareline.session import temporary_defaults
from fareline.sources import folders
from fareline.sources.catalog import read_table
from fareline.sources.topics import FolderTopic
from fareline.workspace import partition_count, create_local_df
from tests import brute_force as brute
from tests.support import assert_same_rows, collect_records

SQL_BY_QUERY = {
    encoding.label_frequency_index: encoding_sql.PRICE_LABELS,
    encoding.frequency_code_shift: encoding_sql.CODE_SHIFTS,
    encoding.dictionary_merge: encoding_sql.MERGED_DICTIONARY,
    encoding.code_conflict_audit: encoding_sql.CODE_CONFLICTS,
    layers.bronze_layer: layers_sql.BRONZE_TABLE,
    layers.csv_scan_inferred: layers_sql.INFERRED_TYPES,
    layers.silver_upsert: layers_sql.CURRENT_FARES,
    monitoring.feature_drift: monitoring_sql.DISTRIBUTION_DISTANCES,
    monitoring.prediction_series: monitoring_sql.PREDICTION_SERIES,
    monitoring.price_histogram: monitoring_sql.PRICE_HISTOGRAMS,
    regression.route_models: regression_sql.ROUTE_MODELS,
    runs.run_config_comparison: runs_sql.CONFIG_COMPARISON,
    streams.stream_flight_trends: streams_sql.FLIGHT_TRENDS,
}


@pytest.fixture
def built(open_tables):
    return open_tables("built")


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_BYTE_LIMIT", 0)
    monkeypatch.setattr(dictionary, "CONSTANT_LIMIT", dictionary.Size(0, 0))
    monkeypatch.setattr(running, "WINDOW_ROW_LIMIT", 0)
    monkeypatch.setattr(folders, "PART_LINES", 50)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_large_input_paths_match_reference_sql(query, spark, built, nothing_is_small):
    expected = built.sql(SQL_BY_QUERY[query]).to_pylist()
    assert_same_rows(collect_records(query(spark, str(built.folder))), expected)


@pytest.mark.parametrize("task_bytes", [0, 1 << 20], ids=["sorted", "hashed"])
def test_salted_join_splits_hot_keys_and_preserves_rows(
    spark, nothing_is_small, monkeypatch, task_bytes
):
    monkeypatch.setattr(lookup, "TASK_BYTE_LIMIT", task_bytes)
    skewed_df = spark.range(0, 6000, 1, 8).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS k"
    )
    lookup_df = spark.range(3000).selectExpr("id AS k", "-id AS v")
    joined_df = (
        lookup.Lookup.of(lookup_df, ["k"])
        .attach(skewed_df)
        .selectExpr("*", "spark_partition_id() AS task")
    )
    rows = collect_records(joined_df)
    assert len(rows) == 6000
    assert all(
        r["v"] == (-r["k"] if r["k"] is not None and r["k"] < 3000 else None)
        for r in rows
    )
    for hot_key in (7, None):
        assert len({row["task"] for row in rows if row["k"] == hot_key}) > 1


def test_restores_large_csv_in_even_parts_despite_line_number_gaps(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(folders, "PART_LINES", 100)
    lines_df = spark.range(400).selectExpr(
        "'large.csv' AS file_name",
        "1 + id * 1000000 AS line_no",
        "string(id) AS line_text",
    )
    folder = folders.restore_csv_files(lines_df, str(tmp_path / "restored"))
    parts = [path.read_text().splitlines() for path in tmp_path.rglob("part-*.txt")]
    assert len(parts) == 4 and all(
        part[0] == "0" and 60 < len(part) < 140 for part in parts
    )
    rows = collect_records(folders.read_csv_files(spark, folder, ["value"]))
    assert_same_rows(rows, [("large.csv", str(number)) for number in range(1, 400)])


def test_multiple_large_dictionaries_match_reference_encoding(
    spark, built, nothing_is_small
):
    df = read_table(spark, str(built.folder), "fares")
    outputs = {"airline": "airline_indexed", "flight": "flight_indexed"}
    encoded_df = dictionary.build_frequency_dictionary(df, list(outputs)).encode(
        df, outputs, True
    )
    expected = (
        built.sql(encoding_sql.FREQUENCY_CODED_FARES).select([0, 1, 2]).to_pylist()
    )
    assert_same_rows(
        collect_records(encoded_df.select("row_index", *outputs.values())), expected
    )


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_totals_across_multiple_block_levels(spark, monkeypatch, inclusive):
    monkeypatch.setattr(running, "BLOCK_BITS", 3)
    rng = random.Random(2)
    positions = sorted(rng.sample(range(-300, 300), 200))
    rows = [
        ("hot" if rng.random() < 0.7 else "cold", p, rng.randrange(-9, 9))
        for p in positions
    ]
    rows.insert(0, ("hot", None, 1000))
    df = create_local_df(spark, rows, "key string, place bigint, total bigint")
    totals_df = running.compute_running_totals(
        df, "place", {"total": "sum"}, Span(-300, 300), ["key"], inclusive
    )
    expected = []
    for key in ("hot", "cold"):
        group = [row for row in rows if row[0] == key]
        sums = list(itertools.accumulate(row[2] for row in group))
        expected += [
            (key, r[1], s) for r, s in zip(group, sums if inclusive else [None, *sums])
        ]
    assert_same_rows(collect_records(totals_df), expected)


def test_only_high_volume_flights_are_split_into_blocks(spark, built, monkeypatch):
    monkeypatch.setattr(running, "BLOCK_BITS", 4)
    offers_df = spark.range(90).selectExpr(
        "id", "IF(id % 3 = 0, 'busy', string(id % 7)) AS flight"
    )
    flagged_df, is_long = running.flag_long_sequences(
        offers_df, Span(0, 89), ["flight"]
    )
    assert {row["flight"] for row in collect_records(flagged_df.filter(is_long))} == {
        "busy"
    }
    trends = collect_records(streams.stream_flight_trends(spark, str(built.folder)))
    assert max(row["n"] for row in trends) > 2 * 2**4
    assert_same_rows(trends, built.sql(streams_sql.FLIGHT_TRENDS).to_pylist())


def test_rolling_mean_spans_block_boundaries(spark, monkeypatch):
    monkeypatch.setattr(running, "BLOCK_BITS", 3)
    df = spark.range(1, 41).selectExpr("id AS seq_no", "double(id * id) AS value")
    means_df = running.with_rolling_mean(df, "seq_no", "value", "mean", 5).select(
        "seq_no", "mean"
    )
    expected = [
        (n, float(np.mean(np.arange(max(n - 4, 1), n + 1) ** 2))) for n in range(1, 41)
    ]
    assert_same_rows(collect_records(means_df), expected)


@pytest.mark.parametrize("predict_first", [False, True])
def test_refitting_with_constant_and_collinear_features(
    spark, monkeypatch, predict_first
):
    monkeypatch.setattr(online, "BLOCK_ROWS", 6)
    rng = np.random.default_rng(5)
    x = np.column_stack(
        [1e9 + rng.integers(0, 9, 90), np.full(90, 0.1), rng.normal(size=90)]
    )
    x[:25, 2], x[40:, 1] = 3 * (x[:25, 0] - 1e9), rng.normal(size=50)
    y = rng.normal(size=90) + x[:, 2]
    rows = [
        (3 * i, *sample) for i, sample in enumerate(np.column_stack([x, y]).tolist())
    ]
    df = create_local_df(
        spark, rows, "place bigint, a double, b double, c double, y double"
    )
    initial_moments = Moments.empty("abcy", dict(zip("abcy", rows[0][1:])))
    fitted_df = refit_at_every_row(
        df, "place", len(rows), initial_moments, predict_first
    )
    for i, row in enumerate(collect_records(fitted_df.orderBy("place"))):
        n_fitted = i + (not predict_first)
        assert row["n_fitted"] == n_fitted
        if predict_first and i <= 40:
            assert row["fitted"] is None
        else:
            shifted = x - x[0]
            expected = brute.fit_least_squares(shifted[:n_fitted], y[:n_fitted])(
                shifted[i]
            )
            assert row["fitted"] == pytest.approx(expected, abs=1e-7)


@pytest.mark.parametrize(
    "place", ["id * 100000", "IF(id < 2500, id, id * 1000000000000L)"]
)
def test_offset_gaps_do_not_affect_block_sizes_or_predictions(
    spark, monkeypatch, place
):
    monkeypatch.setattr(online, "BLOCK_ROWS", 500)
    df = spark.range(3000).selectExpr(
        "id", f"{place} AS place", "sin(id) AS x", "id % 7 AS y"
    )
    block_expr = running.range_id_expr(
        "place", online.compute_block_ends(df, "place", 3000)
    )
    block_sizes = [
        row["count"] for row in df.groupBy(expr(block_expr)).count().collect()
    ]
    assert block_sizes == pytest.approx([500] * 6, rel=0.1)
    dense, sparse = (
        collect_records(refit_at_every_row(df, order_col, 3000, Moments.empty("xy")))
        for order_col in ("id", "place")
    )
    assert_same_rows(sparse, dense)


def test_pipeline_trains_on_multiple_splits_of_single_partition_input(spark, built):
    fares_df = filter_valid_fares(
        read_table(spark, str(built.folder), "fares")
    ).coalesce(1)
    with temporary_defaults(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        summary = (
            fit_pipeline(fares_df, LinearRegression(labelCol="price"))
            .stages[-1]
            .summary
        )
        assert partition_count(summary.predictions) > 1
        assert summary.numInstances == fares_df.count()


def test_publishing_large_sample_limits_messages_per_task(
    spark, built, tmp_path, monkeypatch
):
    def publish_and_collect(topic_name):
        topic = FolderTopic(str(tmp_path / topic_name))
        publish.publish_fares(
            read_table(spark, str(built.folder), "fares"), topic, 6000, seed=5
        )
        return collect_records(
            topic.read(spark).select("*", "_metadata.file_name").drop("sent_at")
        )

    baseline = publish_and_collect("at_once")
    monkeypatch.setattr(publish, "TASK_DRAWS", 400)
    bounded = publish_and_collect("bounded")
    assert max(Counter(message["file_name"] for message in bounded).values()) <= 500
    assert len({message["msg_offset"] for message in bounded}) == len(bounded)
    actual, expected = (
        Counter((m["msg_key"], m["payload"]) for m in run)
        for run in (bounded, baseline)
    )
    assert actual == expected
