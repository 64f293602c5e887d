"""Tests for task failures and retries, and for the location of intermediate results."""

import json
from collections import Counter

import pytest
from pyspark import TaskContext

from fareline.operators.splits import split_at_random
from fareline.plans.publish import publish_fares
from fareline.sources.catalog import read_table
from fareline.sources.tables import AppendTable
from fareline.sources.topics import FolderTopic
from fareline.workspace import (
    CHECKPOINT_SETTING,
    materialize_with_aggregates,
    new_folder,
)
from tests.support import assert_same_rows, collect_records


def fail_first_task_attempt(df):
    """Pass rows through unchanged, failing each task's first attempt after it emits all rows."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the executor is gone")

    return df.mapInArrow(yield_then_fail_once, df.schema)


@pytest.fixture
def numbers(spark):
    return spark.range(0, 900, 1, 3)


def test_materialization_aggregates_count_retried_tasks_once(numbers):
    df, metrics = materialize_with_aggregates(
        fail_first_task_attempt(numbers), {"n": "count(*)"}
    )
    assert metrics["n"] == df.count() == 900


def test_segment_excludes_output_of_failed_attempts(spark, numbers, tmp_path):
    table = AppendTable(str(tmp_path), "id bigint")
    table.append(fail_first_task_attempt(numbers), "only")
    assert_same_rows(collect_records(table.read(spark)), collect_records(numbers))
    assert [path.name for path in tmp_path.iterdir()] == ["segment=only"]


def test_random_split_is_deterministic_across_retries(numbers):
    retried_df, baseline_df = (
        split_at_random(df, seed=3)
        for df in (fail_first_task_attempt(numbers), numbers)
    )
    assert_same_rows(collect_records(retried_df), collect_records(baseline_df))


def test_retried_producers_publish_identical_shuffled_messages(
    spark, open_tables, tmp_path
):
    fares_df = read_table(spark, str(open_tables("built").folder), "fares")
    fares_df.repartitionByRange(4, "row_index").write.parquet(str(tmp_path / "fares"))
    stored_df = spark.read.parquet(str(tmp_path / "fares"))
    published = []
    for name, df in {
        "steady": stored_df,
        "retried": fail_first_task_attempt(stored_df),
    }.items():
        topic = FolderTopic(str(tmp_path / name))
        publish_fares(df, topic, expected=2000, seed=11)
        published.append(
            collect_records(topic.read(spark).drop("sent_at").orderBy("msg_offset"))
        )
    baseline, retried = published
    assert baseline == retried
    assert len({message["msg_offset"] for message in baseline}) == len(baseline)
    file_by_row = dict(stored_df.select("row_index", "_metadata.file_name").collect())
    head_counts = Counter(
        file_by_row[json.loads(m["payload"])["Unnamed: 0"]] for m in baseline[:100]
    )
    assert len(head_counts) == 4 and min(head_counts.values()) >= 10


def test_new_folders_are_unique_and_under_checkpoint_dir(spark):
    folder = new_folder(spark, "label")
    base_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert folder.startswith(base_dir.rstrip("/")) and folder != new_folder(
        spark, "label"
    )
