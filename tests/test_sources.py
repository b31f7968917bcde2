from functools import partial

import pytest

from labelgrove import Outputs
from labelgrove.errors import InputError
from labelgrove.jobs import ingestion
from labelgrove.operators.incremental import sum_per_key
from labelgrove.sources.delimited import read_lines
from labelgrove.sources.tables import Table
from labelgrove.sources.versioned import AppendTable, ChangeTable, SnapshotTable
from tests.helpers import as_tuples, assert_same_rows

KEY_VALUE_SCHEMA = "key int, value string"


def test_schema_validation_reports_all_mismatches(spark, odd_dir):
    with pytest.raises(
        InputError, match="site_id is bigint, not string; column altitude is missing"
    ):
        Table("sites", "site_id string, altitude double, region_name string").read(
            spark, odd_dir
        )


def test_missing_or_unreadable_input_raises_input_error(spark, tmp_path):
    # Synthetic file that is deliberately not valid Parquet.
    (tmp_path / "specimens.parquet").write_text("not a table")
    for input_dir in (tmp_path, tmp_path / "absent"):
        with pytest.raises(InputError, match="cannot read"):
            ingestion.load_dataset(spark, str(input_dir))
    with pytest.raises(InputError, match="cannot read"):
        ingestion.ingest_specimen_files(
            spark, str(tmp_path), deliveries=str(tmp_path / "absent")
        )


def test_lines_are_numbered_across_file_splits(spark, tmp_path, configure):
    configure(
        {"spark.sql.files.maxPartitionBytes": 700, "spark.sql.files.openCostInBytes": 1}
    )
    long_file = [f"line {line_no}\r" if line_no % 7 else "" for line_no in range(400)]
    files = {"big file+1%.csv": long_file, "small.csv": ["a\rb"]}
    for name, lines in files.items():
        (tmp_path / name).write_bytes("".join(line + "\n" for line in lines).encode())
    expected = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    assert_same_rows(read_lines(spark, str(tmp_path)), expected)


def test_ingestion_routes_records_to_labelled_and_quarantine(spark, tmp_path):
    # Synthetic records, some deliberately malformed.
    feature_csv = ",".join(["x", "?", ""] + ["y"] * 19)
    lines = [
        f"{feature_csv},poisonous",
        f"{feature_csv},p\r",
        "",
        "cut,short",
        f"{feature_csv},?",
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "one.csv").write_bytes("\n".join(lines).encode())
    ingestion.ingest_specimen_files(
        spark, str(tmp_path), str(tmp_path / "out"), deliveries=str(tmp_path / "in")
    )

    labelled_df, quarantine_df = (
        spark.read.parquet(str(tmp_path / "out" / name))
        for name in ("labelled", "quarantine")
    )
    assert as_tuples(labelled_df) == [
        ("one.csv", 2, "x", "faltante", "faltante", *["y"] * 19, "p")
    ]
    assert_same_rows(
        quarantine_df,
        [
            ("one.csv", 4, lines[3], "field_count"),
            ("one.csv", 5, lines[4], "no_target"),
        ],
    )


def test_rerun_overwrites_outputs_and_preserves_other_files(
    spark, table, tmp_path, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    (tmp_path / "notes.txt").write_text("mine")
    outputs = Outputs(spark, str(tmp_path))
    outputs.write("pairs", table([(1, "a"), (2, "b")], KEY_VALUE_SCHEMA))
    assert as_tuples(outputs.write("pairs", table([(3, "b")], KEY_VALUE_SCHEMA))) == [
        (3, "b")
    ]
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_uncommitted_version_is_ignored_then_overwritten(spark, table, tmp_path):
    append_table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    append_table.commit(table([(1, "first")], KEY_VALUE_SCHEMA), 0)
    append_table.commit(table([(2, "half written")], KEY_VALUE_SCHEMA), 1)
    (tmp_path / "version=1" / "_SUCCESS").unlink()
    assert (append_table.version(), as_tuples(append_table.read())) == (
        0,
        [(1, "first")],
    )
    append_table.commit(table([(2, "second")], KEY_VALUE_SCHEMA), 1)
    assert_same_rows(append_table.read(), [(1, "first"), (2, "second")])


def test_snapshot_table_removes_only_its_own_old_versions(spark, table, tmp_path):
    SnapshotTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).commit(
        table([(1, "earlier run")], KEY_VALUE_SCHEMA), 0
    )
    snapshot_table = SnapshotTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    for version, value in enumerate("abcd", start=1):
        snapshot_table.commit(table([(1, value)], KEY_VALUE_SCHEMA), version)
    assert [as_tuples(snapshot_table.read(as_of)) for as_of in (None, 3)] == [
        [(1, "d")],
        [(1, "c")],
    ]
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "version=0",
        "version=3",
        "version=4",
    ]


def test_change_table_compacts_periodically_and_commits_idempotently(
    spark, table, tmp_path
):
    change_table = ChangeTable(
        spark, str(tmp_path), "key int, n bigint", partial(sum_per_key, keys=["key"])
    )
    for version in (*range(8), *range(7, 10)):
        change_table.commit(
            table([(version % 2, 10**version)], change_table.schema), version
        )
    assert_same_rows(change_table.read(), [(0, 101010101), (1, 1010101010)])
    assert_same_rows(change_table.read(as_of=8), [(0, 101010101), (1, 10101010)])
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "version=7",
        "version=8",
        "version=9",
    ]
