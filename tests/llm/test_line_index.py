"""Tests for incremental updates and levelled compaction of the line index."""

import pyarrow.parquet as pq
import pytest

from fareline.llm import line_index
from fareline.llm.line_index import LineIndex, Run, drop_common_lines
from tests.llm.corpora import index_by_doc_id, make_documents_df


def read_stored_rows(index_dir, run):
    return [
        pq.read_table(path).to_pylist()
        for path in (index_dir / run.name).glob("*.parquet")
    ]


@pytest.mark.parametrize("batches", [1, 3])
def test_drops_line_from_all_documents_at_frequency_threshold(spark, batches):
    texts = ["Menu\nÉté\n\na\na\na", " \tMENU\r\nété\n\nb", "b\n\nmenu\nété\nmenu\n"]
    cleaned = index_by_doc_id(
        drop_common_lines(
            make_documents_df(spark, [*texts, "menu", "menu."]), 3, batches
        )
    )
    assert [tuple(cleaned[doc_id].values()) for doc_id in range(5)] == [
        (6, 1, "Été\n\na\na\na"),
        (4, 1, "été\n\nb"),
        (6, 2, "b\n\nété\n"),
        (1, 1, ""),
        (1, 0, "menu."),
    ]


def test_counts_accumulate_across_batches_restarts_and_compactions(spark, tmp_path):
    def open_index():
        return LineIndex(spark, str(tmp_path), min_documents=4, runs_per_level=2)

    def make_batch(batch_id):
        return make_documents_df(spark, {batch_id: f"footer\nstory {batch_id}"})

    index = open_index()
    for batch_id in (0, 1, 2, 2, 0):
        index.add(make_batch(batch_id), batch_id)
    assert index.runs() == [Run(0, 1, 1), Run(2, 2, 0)]
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        run.name for run in index.runs()
    ]
    assert index_by_doc_id(index.strip(make_batch(2)))[2]["n_dropped"] == 0

    index = open_index()
    for batch_id in (3, 4):
        index.add(make_batch(batch_id), batch_id)
    compacted_run, latest_run = index.runs()
    assert (compacted_run, latest_run) == (Run(0, 3, 2), Run(4, 4, 0))
    assert index_by_doc_id(index.strip(make_batch(4)))[4]["text"] == "story 4"

    # The footer had already reached the threshold, so the last batch stored only its unique line.
    assert sum(map(len, read_stored_rows(tmp_path, latest_run))) == 1
    parts = read_stored_rows(tmp_path, compacted_run)
    assert sorted(row["n_documents"] for part in parts for row in part) == [
        1,
        1,
        1,
        1,
        4,
    ]
    assert all(part == sorted(part, key=lambda row: row["hash"]) for part in parts)


def test_strip_aggregates_counts_only_for_lines_in_batch(spark, tmp_path, monkeypatch):
    index = LineIndex(spark, str(tmp_path), min_documents=501)
    index.add(make_documents_df(spark, [f"footer\nstory {n}" for n in range(500)]), 0)
    latest_df = make_documents_df(spark, {500: "news\nFooter"})
    index.add(latest_df, 1)
    original_summed = line_index._summed
    row_counts = []

    def spy_on_summed(counts):
        row_counts.append(counts.count())
        return original_summed(counts)

    monkeypatch.setattr(line_index, "_summed", spy_on_summed)
    assert index_by_doc_id(index.strip(latest_df))[500]["text"] == "news"
    assert row_counts == [3]
