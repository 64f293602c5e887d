"""Test that the readers drop no rows from edge-case files, in original and restored folders."""

import pytest

from fareline.operators import cleaning
from fareline.plans.deliveries import infer_file_types
from fareline.plans.lakehouse import Lakehouse
from fareline.sources.folders import (
    read_csv_files,
    read_numbered_lines,
    restore_csv_files,
)
from fareline.streaming.ingest import CsvIngest
from fareline.streaming.runner import await_queries
from tests.support import assert_same_rows, collect_records

# Synthetic reader edge cases: unusual headers, whitespace-only lines and special file names.
FILES = {
    "blank header.csv": ["", "1,first", "2,second"],
    "tab header.csv": ["\t", "3,first"],
    "tab line.csv": ["n,name", "4,first", "\t", "  ", "5,second", "n,name"],
    "_b.csv": ["n,name", "6,hidden"],
    "b*.csv": ["n,name", "7,starred"],
    "100%2A+ sure.csv": ["n,name", "8,escaped"],
    "long.csv": ["n,name", *(f"{n},row" for n in range(400))],
    "only header.csv": ["n,name"],
    "zero.csv": [],
}
EXPECTED_ROWS = [
    (name, line.split(",")[0])
    for name, lines in FILES.items()
    for line in lines[1:]
    if line.strip(" ")
]


@pytest.fixture
def real(spark, tmp_path):
    folder = tmp_path / "real"
    (folder / "inner").mkdir(parents=True)
    for name, lines in FILES.items():
        (folder / "inner" / name).write_text("".join(f"{line}\n" for line in lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    yield folder
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.fixture
def restored(spark, real, tmp_path):
    return restore_csv_files(
        read_numbered_lines(spark, str(real)), str(tmp_path / "restored")
    )


@pytest.mark.parametrize("kind", ["real", "restored"])
def test_reads_every_data_line_with_its_source_file_name(spark, request, kind):
    folder = str(request.getfixturevalue(kind))
    assert_same_rows(
        collect_records(read_csv_files(spark, folder, ["n"])), EXPECTED_ROWS
    )
    inferred_df = infer_file_types(spark, folder).filter(
        "column_name = 'n' AND n_values IN (1, 4)"
    )
    assert dict(inferred_df.select("file_name", "inferred_type").collect()) == {
        "tab line.csv": "string",
        "_b.csv": "int",
        "b*.csv": "int",
        "100%2A+ sure.csv": "int",
    }


def test_bronze_row_count_matches_audit(spark, real, tmp_path):
    bronze_df = Lakehouse(spark, str(tmp_path / "lake")).load_bronze(str(real))
    audit = collect_records(
        cleaning.count_rows_by_layer(read_numbered_lines(spark, str(real)))
    )
    assert (
        bronze_df.count() == sum(row["n_bronze"] for row in audit) == len(EXPECTED_ROWS)
    )


def test_streaming_ingest_reads_visible_files_and_warns_about_hidden_file(
    spark, real, tmp_path
):
    ingest = CsvIngest(str(tmp_path / "lake"))
    with pytest.warns(UserWarning, match="_b.csv"):
        await_queries(ingest.start(spark, str(real)))
    bronze_df = ingest.bronze.read(spark).select("file_name", "_c0")
    assert_same_rows(
        collect_records(bronze_df), [row for row in EXPECTED_ROWS if row[0] != "_b.csv"]
    )


def test_hidden_non_data_file_is_skipped_with_warning(spark, real):
    (real / ".upload.part").write_text("n\n9\n")
    (real / "_SUCCESS").touch()
    with pytest.warns(UserWarning, match=r"read: \S*/\.upload\.part$"):
        assert read_csv_files(spark, str(real)).count() == len(EXPECTED_ROWS)
