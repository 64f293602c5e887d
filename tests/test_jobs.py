"""Integration tests that run jobs on real folders, mostly via the CLI, and check their output."""

import csv
import json
import os
import re
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from fareline import cli
from fareline.cli import get_all_queries, main
from fareline.models.price_model import PriceModel
from fareline.operators import cleaning, run_logs
from fareline.plans import batch_regression
from fareline.plans.batch_regression import run_batch_regression
from fareline.plans.deliveries import CurrentFares
from fareline.plans.lakehouse import Lakehouse, train_from_csv
from fareline.plans.retraining import retrain
from fareline.queries import encoding, jobs, layers_sql, regression
from fareline.schema import REPORT_SCHEMA
from fareline.sources import files, messages
from fareline.sources.catalog import read_table, table_path
from fareline.sources.experiments import ExperimentStore
from fareline.sources.folders import read_csv_files, read_numbered_lines
from fareline.sources.tables import SchemaConflictError, overwrite_table
from fareline.sources.topics import FolderTopic
from fareline.streaming.ingest import CsvIngest
from fareline.streaming.monitor import Monitor
from fareline.streaming.summaries import LatestPredictions
from fareline.workspace import cached, create_local_df
from tests.odd_tables import HEADER
from tests.support import assert_same_rows, collect_records

NUM_ROWS = 60


def fare(number):
    price = 1000 + 40 * (number % 9) + 300 * (number % 2)
    categories = [
        f"A{number % 3}",
        f"F{number % 7}",
        "X",
        "Dawn",
        "one",
        "Dusk",
        "Y, Z",
        number % 2,
    ]
    return [number, *categories, 1.5 + number % 5, number % 9, price]


@pytest.fixture
def delivered(tmp_path):
    """Create a folder with a valid CSV file and a much smaller one of synthetic invalid rows."""
    folder = tmp_path / "delivered"
    folder.mkdir()
    with open(folder / "day 1+.csv", "w", newline="") as file:
        csv.writer(file).writerows([HEADER.split(","), *map(fare, range(NUM_ROWS))])
    # The row with no flight uses the same price formula, so the fit is exact on any random split.
    invalid_lines = [
        "70,A0,,X,Dawn,one,Dusk,Y,0,2.5,3,1120",
        "71,A0,F1,X,Dawn,one,Dusk,Y,0,2.5,3,n/a",
    ]
    (folder / "day2.csv").write_text("\n".join([HEADER, "", *invalid_lines]))
    return str(folder)


def run_cli(*args):
    main([str(arg) for arg in args])


def test_regression_results_match_across_layouts(spark, delivered, tmp_path):
    optimized_run, baseline_run = (
        run_batch_regression(
            spark, delivered, str(tmp_path / "log.txt"), optimized, seed=5
        )
        for optimized in (True, False)
    )
    assert len(collect_records(optimized_run.rows)) == NUM_ROWS + 1
    assert_same_rows(
        collect_records(optimized_run.rows), collect_records(baseline_run.rows), 1e-7
    )
    assert optimized_run.errors == pytest.approx(baseline_run.errors)
    formats = [
        {Path(file).suffix for file in result.rows.inputFiles()}
        for result in (optimized_run, baseline_run)
    ]
    assert formats == [{".parquet"}, {".csv"}]


def test_timing_experiment_logs_five_runs_per_layout(spark, open_tables, monkeypatch):
    def fake_run_batch_regression(spark, folder, log, optimized):
        files.append_line(
            spark, log, run_logs.format_log_line(2.0 if optimized else 3.0, 40.0)
        )

    monkeypatch.setattr(
        batch_regression, "run_batch_regression", fake_run_batch_regression
    )
    comparison_df = jobs.layout_timing_experiment(
        spark, str(open_tables("built").folder)
    )
    actual_df = comparison_df.select("optimized", "n_runs", "mean_time", "speedup")
    assert_same_rows(
        collect_records(actual_df), [(True, 5, 2.0, 1.5), (False, 5, 3.0, 1.0)]
    )


def test_regression_appends_to_run_log(spark, delivered, tmp_path):
    log_dir = tmp_path / "logs"
    log_dir.mkdir()
    (log_dir / "nodes_1_opt_False.txt").write_text("Time: 500.0 seconds, RAM: 1.0 Mb.")
    run_cli(
        "compare-layouts",
        delivered,
        log_dir,
        "--repeats",
        1,
        "--output",
        tmp_path / "compared",
    )
    lines = (log_dir / "nodes_1_opt_False.txt").read_text().splitlines()
    assert len(lines) == 2
    assert all(
        re.fullmatch(r"Time: \d+\.\d+ seconds, RAM: \d+\.\d+ Mb\.", line)
        for line in lines
    )
    comparison = collect_records(
        spark.read.parquet(str(tmp_path / "compared")).orderBy("time_rank")
    )
    assert [(row["optimized"], row["n_runs"]) for row in comparison] == [
        (True, 1),
        (False, 2),
    ]

    (log_dir / "zero.txt").touch()
    (log_dir / "_b.txt").write_text("Time: 2.5 seconds, RAM: 1.0 Mb.")
    run_cli("log-report", log_dir, tmp_path / "report")
    means_df = spark.read.parquet(str(tmp_path / "report" / "means")).select(
        "config", "n_runs"
    )
    expected = {"nodes_1_opt_False": 2, "nodes_1_opt_True": 1, "_b": 1, "zero": 0}
    assert dict(means_df.collect()) == expected
    assert spark.read.parquet(str(tmp_path / "report" / "densities")).count() == 2 * 200


def test_regression_quarantines_rows_with_missing_numeric_values(
    spark, delivered, tmp_path, capsys
):
    quarantine_path = tmp_path / "aside"
    run_cli(
        "regress",
        delivered,
        tmp_path / "new" / "log.txt",
        "--target",
        "price",
        "--set-aside",
        quarantine_path,
    )
    assert float(re.search(r"MAE (\S+),", capsys.readouterr().out)[1]) < 1e-6
    assert spark.read.parquet(str(quarantine_path)).select(
        "row_index", "price"
    ).collect() == [(71, None)]


def test_training_twice_leaves_layers_unchanged_and_adds_run(
    spark, delivered, tmp_path
):
    lake = Lakehouse(spark, str(tmp_path / "lake"))
    snapshots = []
    for _ in range(2):
        run_cli("train", delivered, lake.root, tmp_path / "tracking")
        snapshots.append(
            [
                collect_records(lake.read(n))
                for n in ("bronze", "silver", "set_aside", "gold")
            ]
        )
    assert [len(rows) for rows in snapshots[0]] == [
        NUM_ROWS + 2,
        NUM_ROWS + 1,
        1,
        NUM_ROWS,
    ]
    for first, second in zip(*snapshots):
        assert_same_rows(first, second)
    rows_per_file = lake.read("bronze").groupBy("_metadata.file_name").count().collect()
    assert (
        len(rows_per_file) == 4
        and max(n for _, n in rows_per_file) - min(n for _, n in rows_per_file) <= 2
    )

    store = ExperimentStore(spark, str(tmp_path / "tracking"))
    assert [row["experiment"] for row in collect_records(store.experiments())] == [
        "Price_prediction"
    ]
    reports = collect_records(store.reports())
    assert sorted(report["metric"] for report in reports) == [
        "MAE",
        "MAE",
        "MSE",
        "MSE",
    ]
    fares_df = cleaning.filter_valid_fares(
        cleaning.cast_fares(read_csv_files(spark, delivered))
    )
    for run_id in {report["run_id"] for report in reports}:
        predictions = collect_records(
            PriceModel.load(spark, store.model_path(run_id)).predict(fares_df)
        )
        assert [r["prediction"] for r in predictions] == pytest.approx(
            [r["price"] for r in predictions]
        )


def test_seeded_split_is_reproducible_after_gold_rebuild(spark, delivered, tmp_path):
    lake = Lakehouse(spark, str(tmp_path / "lake"))
    store = ExperimentStore(spark, f"{tmp_path}/runs")
    first, second = (
        collect_records(train_from_csv(lake, delivered, store, 7).rows)
        for _ in range(2)
    )
    assert_same_rows(first, second)
    assert {row["is_train"] for row in first} == {True, False}
    run_cli("best-runs", tmp_path / "runs", "--output", tmp_path / "best")
    assert spark.read.parquet(str(tmp_path / "best")).count() == 2


def test_inferred_types_match_spark_for_clean_file(spark, delivered, tmp_path):
    run_cli("infer-types", delivered, "--output", tmp_path / "types")
    inferred_df = spark.read.parquet(str(tmp_path / "types")).filter(
        "file_name = 'day 1+.csv'"
    )
    actual = (
        inferred_df.orderBy("field_no").select("column_name", "inferred_type").collect()
    )
    assert (
        actual
        == spark.read.csv(
            f"{delivered}/day 1+.csv", header=True, inferSchema=True
        ).dtypes
    )


def test_fit_overwrites_saved_model(spark, delivered, tmp_path):
    fares_df = cleaning.cast_fares(read_csv_files(spark, delivered))
    PriceModel.fit(fares_df.filter("row_index < 20")).save(str(tmp_path / "model"))
    run_cli("fit", delivered, tmp_path / "model", "--csv")
    assert PriceModel.load(spark, str(tmp_path / "model")).regression.n == NUM_ROWS
    run_cli(
        "predict",
        delivered,
        tmp_path / "model",
        "--csv",
        "--output",
        tmp_path / "priced",
    )
    predictions_df = spark.read.parquet(str(tmp_path / "priced"))
    assert predictions_df.dropna(subset="prediction").count() == NUM_ROWS + 2


def test_retraining_replaces_model_only_if_improved(spark, delivered, tmp_path):
    model_path = tmp_path / "model"
    fares_path = str(tmp_path / "fares")
    subset_df = cleaning.cast_fares(read_csv_files(spark, delivered)).filter(
        "row_index < 3"
    )
    subset_df.write.parquet(fares_path)
    PriceModel.fit(subset_df).save(str(model_path))
    run_cli("retrain", fares_path, delivered, model_path)
    retrained = PriceModel.load(spark, str(model_path)).regression
    assert retrained.n > 3

    # Inflate the prices so that training on them produces a worse model.
    inflated_df = subset_df.withColumn("price", subset_df.price * 50)
    result = retrain(
        str(model_path),
        inflated_df,
        cleaning.cast_fares(read_csv_files(spark, delivered)),
    )
    assert not result.is_improvement
    assert PriceModel.load(spark, str(model_path)).regression == retrained


def test_overwrite_merges_schema_and_rejects_type_change(spark, tmp_path):
    path = str(tmp_path / "table")
    overwrite_table(
        create_local_df(spark, [("a", "old")], "key string, kept string"), path
    )
    overwrite_table(create_local_df(spark, [(1, "b")], "added int, key string"), path)
    overwrite_table(create_local_df(spark, [(1, "b")], "Added int, KEY string"), path)
    with pytest.raises(SchemaConflictError, match="key from string to int"):
        overwrite_table(create_local_df(spark, [(1,)], "key int"), path)
    assert collect_records(spark.read.parquet(path)) == [
        {"key": "b", "kept": None, "added": 1}
    ]


def test_failed_overwrite_preserves_data_and_schema(spark, tmp_path):
    path = str(tmp_path / "table")
    overwrite_table(
        create_local_df(spark, [(1, "old")], "id bigint, kept string"), path
    )
    failing_df = spark.range(0, 40, 1, 4).filter(
        "assert_true(id != 33, 'bad row') IS NULL"
    )
    with pytest.raises(PySparkException, match="bad row"):
        overwrite_table(failing_df, path)
    assert collect_records(spark.read.parquet(path)) == [{"id": 1, "kept": "old"}]
    overwrite_table(spark.read.parquet(path).selectExpr("id + 1 AS id"), path)
    assert collect_records(spark.read.parquet(path)) == [{"id": 2, "kept": None}]
    assert [entry.name for entry in tmp_path.iterdir()] == ["table"]


def test_required_field_filters_are_pushed_down(spark, open_tables, capsys):
    fares_df = read_table(spark, open_tables("built").folder, "fares")
    cleaning.filter_valid_fares(fares_df).explain("formatted")
    pushed_filters = re.search(r"PushedFilters: (.*)", capsys.readouterr().out)[1]
    assert all(
        f"IsNotNull({name})" in pushed_filters
        for name in ("flight", "destination_city")
    )


def test_cached_dataframe_is_unpersisted_on_error(spark):
    df = spark.range(5).selectExpr("id AS cached_id")
    with pytest.raises(KeyError), cached(df):
        assert df.storageLevel.useMemory
        raise KeyError
    assert not df.storageLevel.useMemory


def test_delta_format_adds_delta_session_config(monkeypatch):
    def fake_build_session(name, settings):
        raise LookupError(settings)

    monkeypatch.setattr(cli, "build_session", fake_build_session)
    with pytest.raises(LookupError, match="DeltaSparkSessionExtension.*DeltaCatalog"):
        run_cli("layers", "input", "root", "--format", "delta")
    with pytest.raises(LookupError, match="^{}$"):
        run_cli("layers", "input", "root")


def test_penalty_search_records_one_run_per_penalty(
    spark, open_tables, monkeypatch, tmp_path
):
    monkeypatch.setattr(regression, "new_folder", lambda spark, label: str(tmp_path))
    scores = collect_records(
        regression.ridge_penalty_search(spark, str(open_tables("built").folder))
    )
    runs = (
        ExperimentStore(spark, str(tmp_path))
        .reports()
        .groupBy("run_id")
        .pivot("metric")
    )
    recorded_df = runs.max("metric_value").select("penalty", "MSE")
    assert len(scores) == 5
    assert_same_rows(
        collect_records(recorded_df),
        [(row["penalty"], row["test_mse"]) for row in scores],
    )


def test_fares_with_null_price_are_reported_as_invalid(spark, open_tables, caplog):
    dataset = open_tables("built")
    encoding.label_frequency_index(spark, str(dataset.folder))
    count, path = re.search(
        r"(\d+) fares have no price; .* in (\S+)", caplog.text
    ).groups()
    null_price_fares = [fare for fare in dataset.rows("fares") if fare["price"] is None]
    assert int(count) == len(null_price_fares) > 0
    assert_same_rows(collect_records(spark.read.parquet(path)), null_price_fares)


def test_price_ranges_job_reports_coverage_per_class(spark, open_tables, tmp_path):
    run_cli("price-ranges", table_path(open_tables("built").folder, "fares"), tmp_path)
    ranges = collect_records(spark.read.parquet(str(tmp_path / "ranges")))
    coverage = collect_records(spark.read.parquet(str(tmp_path / "coverage")))
    assert {row["class"] for row in coverage} == {row["class"] for row in ranges}
    for row in coverage:
        covered_flags = [
            interval["is_covered"]
            for interval in ranges
            if interval["class"] == row["class"]
        ]
        assert row["share"] == (
            None
            if None in covered_flags
            else pytest.approx(sum(covered_flags) / len(covered_flags))
        )


def test_line_numbers_are_continuous_across_file_splits(spark, delivered, tmp_path):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        lines = collect_records(read_numbered_lines(spark, delivered))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = [
        (path.name, line_no, text)
        for path in (tmp_path / "delivered").iterdir()
        for line_no, text in enumerate(path.read_text().splitlines(), 1)
    ]
    assert_same_rows(lines, expected)
    run_cli("quarantine", delivered, tmp_path / "rejected")
    rejected_df = spark.read.parquet(str(tmp_path / "rejected")).drop("line_text")
    assert_same_rows(
        collect_records(rejected_df),
        [("day2.csv", 3, "silver", "flight"), ("day2.csv", 4, "gold", "price")],
    )


def test_merge_is_order_independent_and_idempotent(spark, open_tables, tmp_path):
    dataset = open_tables("built")
    lines_df = read_table(spark, str(dataset.folder), "fare_csv_lines")
    table = CurrentFares(str(tmp_path / "current"))
    for condition in ("file_name >= 'c'", "file_name < 'c'", "file_name < 'c'"):
        table.merge(lines_df.filter(condition))
    assert_same_rows(
        collect_records(table.read(spark)),
        dataset.sql(layers_sql.CURRENT_FARES).to_pylist(),
    )


def test_merge_writes_only_changed_rows(spark, delivered, tmp_path):
    def get_file_mtimes():
        return {path: path.stat().st_mtime_ns for path in table_dir.rglob("*.parquet")}

    table_dir = tmp_path / "current"
    run_cli("upsert", delivered, table_dir)
    for day in (3, 4):
        mtimes_before = get_file_mtimes()
        update_csv = f"{HEADER}\n5,A0,F1,X,Dawn,one,Dusk,Y,0,2.5,3,{day}\n"
        Path(delivered, f"day{day}.csv").write_text(update_csv)
        run_cli("upsert", delivered, table_dir)
        assert mtimes_before.items() < get_file_mtimes().items()
    current_df = CurrentFares(str(table_dir)).read(spark)
    assert [row.price for row in current_df.filter("row_index = 5").collect()] == [4]
    assert (
        spark.read.parquet(str(table_dir)).count()
        == current_df.count() + 2
        == NUM_ROWS + 3
    )


def test_compaction_drops_old_revisions_and_preserves_merge_semantics(
    spark, delivered, tmp_path
):
    def write_update(folder, day):
        folder.mkdir(exist_ok=True)
        update_csv = f"{HEADER}\n5,A0,F1,X,Dawn,one,Dusk,Y,0,2.5,3,{day}\n"
        (folder / f"day{day}.csv").write_text(update_csv)
        return folder

    def get_current_prices():
        return [
            row.price
            for row in CurrentFares(compacted_path)
            .read(spark)
            .filter("row_index = 5")
            .collect()
        ]

    source_path = str(tmp_path / "old")
    compacted_path = str(tmp_path / "new")
    run_cli("upsert", delivered, source_path)
    run_cli("upsert", write_update(tmp_path / "later", 4), source_path)
    run_cli("compact", source_path, compacted_path)
    compacted_df = spark.read.parquet(compacted_path).drop("revision", "segment")
    assert_same_rows(
        collect_records(compacted_df),
        collect_records(CurrentFares(source_path).read(spark)),
    )
    assert spark.read.parquet(source_path).count() == compacted_df.count() + 1

    run_cli("upsert", write_update(tmp_path / "stale", 3), compacted_path)
    assert get_current_prices() == [4]
    run_cli("upsert", write_update(tmp_path / "later", 5), compacted_path)
    assert get_current_prices() == [5]
    with pytest.raises(FileExistsError):
        CurrentFares(source_path).compact_into(spark, compacted_path)


def test_recording_reports_is_idempotent(spark, tmp_path):
    earlier = datetime(2026, 1, 1)
    later = datetime(2026, 2, 1)
    store = ExperimentStore(spark, str(tmp_path))
    reports_df = create_local_df(
        spark, [("r", "e", "MSE", 2.0, later)] * 2, REPORT_SCHEMA
    )
    store.record(reports_df)
    files_before = sorted(tmp_path.rglob("*.parquet"))
    store.record(reports_df)
    assert sorted(tmp_path.rglob("*.parquet")) == files_before
    store.record(
        create_local_df(spark, [("r", "e", "MSE", 3.0, earlier)], REPORT_SCHEMA)
    )
    assert store.reports().count() == 2
    assert_same_rows(collect_records(store.experiments()), [("e", later, True)])


def test_files_are_ingested_exactly_once_regardless_of_age(spark, delivered, tmp_path):
    run_cli("ingest", delivered, tmp_path / "lake")
    late_file = tmp_path / "delivered" / "day3.csv"
    late_file.write_text(f"{HEADER}\n80,A0,F1,X,Dawn,one,Dusk,Y,0,2.5,3,900\n")
    os.utime(late_file, (1e9, 1e9))
    run_cli("ingest", delivered, tmp_path / "lake")
    ingest = CsvIngest(str(tmp_path / "lake"))
    assert ingest.bronze.read(spark).count() == NUM_ROWS + 3
    counts_df = ingest.silver.read(spark).groupBy("file_name").count()
    assert_same_rows(
        collect_records(counts_df),
        [("day 1+.csv", NUM_ROWS), ("day2.csv", 1), ("day3.csv", 1)],
    )


def test_streaming_jobs_consume_upstream_topics(spark, delivered, tmp_path):
    raw, encoded, results, metrics = (
        tmp_path / name for name in ("raw", "encoded", "out", "mse")
    )
    for seed in (1, 2):
        run_cli("publish", delivered, raw, "--csv", "--messages", 100, "--seed", seed)
    offers_df = messages.extract_offers(FolderTopic(str(raw)).read(spark))
    offsets_df = offers_df.select("msg_offset").distinct()
    assert offsets_df.count() == offers_df.count() == pytest.approx(200, abs=60)
    warmup_path = tmp_path / "warmup.csv"
    warmup_path.write_text(f"{HEADER}\n1,0,0,0,0,0,0,0,0,3.75,21,1840\n")
    run_cli("encode", raw, encoded, tmp_path / "encoder")
    run_cli(
        "learn",
        encoded,
        results,
        metrics,
        tmp_path / "model",
        "--warmup",
        warmup_path,
        "--row-number",
    )
    run_cli("monitor", results, metrics, tmp_path / "monitor")
    panel_counts = dict(
        Monitor(str(tmp_path / "monitor"))
        .panels(spark)
        .groupBy("panel")
        .count()
        .collect()
    )
    num_complete = offers_df.dropna().count()
    assert panel_counts == {
        "series": num_complete,
        "mse": num_complete,
        "last": 5,
        "airlines": 3,
        "histogram": 15,
    }
    run_cli("summarise", "latest-predictions", results, tmp_path / "latest")
    assert (
        LatestPredictions(str(tmp_path / "latest")).table.read(spark).count() == 3 * 5
    )
    run_cli(
        "health",
        raw,
        encoded,
        results,
        metrics,
        tmp_path / "health",
        "--output",
        tmp_path / "hours",
    )
    totals_df = (
        spark.read.parquet(str(tmp_path / "hours"))
        .groupBy()
        .sum("n_messages", "n_malformed")
    )
    assert totals_df.first() == (2 * offers_df.count() + 2 * num_complete, 0)


def test_streaming_app_publishes_to_configured_topics(spark, delivered, tmp_path):
    raw, *output_paths = (
        tmp_path / name for name in ("raw", "coded", "priced", "errors")
    )
    run_cli("publish", delivered, raw, "--csv", "--seed", 3)
    options = zip(("--encoded", "--results", "--metrics"), output_paths)
    run_cli(
        "stream", raw, tmp_path / "app", *(arg for option in options for arg in option)
    )
    assert not (tmp_path / "app" / "topics").exists()
    published = [
        collect_records(FolderTopic(str(path)).read(spark)) for path in output_paths
    ]
    assert {message["msg_key"] for topic in published for message in topic} == {"1"}
    results = [json.loads(message["payload"]) for message in published[1]]
    assert results and all(
        result["metric_rmse"] == result["sq_error"] for result in results
    )
    run_cli(
        "audit", raw, *output_paths, tmp_path / "app", "--output", tmp_path / "audit"
    )
    audit_df = spark.read.parquet(str(tmp_path / "audit"))
    counts_by_field = dict(audit_df.select("field", "n_values").collect())
    assert counts_by_field["metric_rmse"] == counts_by_field["MSE"] == len(results)


def test_query_docs_match_docstrings():
    docs = " ".join(
        (Path(__file__).parents[1] / "docs" / "queries.md").read_text().split()
    )
    for name, query in get_all_queries().items():
        description = " ".join(query.__doc__.replace("``", "`").split())
        assert f"### `{name}` {description}" in docs, name


def test_queries_can_be_listed_and_run_by_name(spark, open_tables, capsys):
    run_cli("queries")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_all_queries()
    )
    run_cli("query", "category_counts", open_tables("built").folder)
    assert "Alder" in capsys.readouterr().out
