from collections import Counter
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.compare import row_counter
from tests.frames import create_df
from tidemark.sinks.tables import AppendTable, KeyedTable, ResultTable, SnapshotTable

SCHEMA = "key STRING, n BIGINT"


def test_replace_writes_to_same_path_and_archives_previous_files(spark, folder):
    ResultTable(folder).replace(create_df(spark, [("a", 1), ("b", 2)], SCHEMA))
    Path(folder.path, "notes.txt").write_text("someone else's file")
    previous_files = {file.name for file in Path(folder.path).iterdir()}

    ResultTable(folder).replace(create_df(spark, [("c", 3)], SCHEMA))
    assert (
        row_counter(spark.read.parquet(folder.path)),
        ResultTable(folder).count(),
    ) == (Counter([("c", 3)]), 1)
    assert previous_files == {
        file.name for file in Path(folder.sibling("_superseded").path).glob("*/*")
    }


def test_failed_replace_preserves_previous_result(spark, folder):
    ResultTable(folder).replace(spark.range(1))
    with pytest.raises((PySparkException, Py4JJavaError)):
        ResultTable(folder).replace(
            spark.range(0, 100, 1, 4).selectExpr(
                "if(id < 99, id, raise_error('lost')) AS id"
            )
        )
    with pytest.raises((OSError, Py4JJavaError)), folder.publishing(supersede=True):
        pass
    assert row_counter(spark.read.parquet(folder.path)) == Counter([(0,)])


def test_replace_rejects_existing_non_table_directory(spark, folder):
    folder.write_json("theirs.json", 1)
    with pytest.raises(FileExistsError):
        ResultTable(folder).replace(spark.range(1))


def test_run_expires_only_its_own_old_snapshots(spark, folder):
    SnapshotTable(folder).replace(spark.range(1), 0)
    table = SnapshotTable(folder)
    for version in range(5):
        table.replace(spark.range(version), version)
    assert (table.versions(), table.read().count()) == ([0, 3, 4], 4)


def test_failed_upsert_leaves_previous_version_readable(spark, folder):
    table = KeyedTable(folder, ["key"])
    table.upsert(create_df(spark, [("a", 1)], SCHEMA), 0)
    failing_df = spark.range(0, 100, 1, 4).selectExpr(
        "string(id) AS key", "if(id < 99, id, raise_error('lost')) AS n"
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.upsert(failing_df, 1)
    assert row_counter(table.read()) == Counter([("a", 1)])

    table.upsert(create_df(spark, [("a", 2)], SCHEMA), 1)
    assert row_counter(table.read()) == Counter([("a", 2)])


def test_append_is_idempotent_per_version(spark, folder):
    for version, rows in [
        (0, []),
        (1, [("a", 1), ("a", 1)]),
        (1, [("x", 9)]),
        (2, [("b", 2)]),
    ]:
        AppendTable(folder, ["key"]).append(create_df(spark, rows, SCHEMA), version)
    expected = Counter([("a", 1), ("a", 1), ("b", 2)])
    assert (
        row_counter(AppendTable(folder, ["key"]).read()),
        AppendTable(folder).count(),
    ) == (expected, 3)
    assert row_counter(spark.read.parquet(folder.path), "key", "n") == expected


def test_empty_partitioned_table_preserves_schema(spark, folder):
    table = ResultTable(folder, ["key"])
    table.replace(create_df(spark, [], SCHEMA))
    assert (table.read().dtypes, table.read().count()) == (
        [("key", "string"), ("n", "bigint")],
        0,
    )


def test_accumulate_writes_only_deltas_and_preserves_totals_after_compaction(
    spark, folder
):
    expected = Counter()
    for version in range(KeyedTable.FULL_EVERY + 2):
        increments = [
            (None, 1),
            (f"only {version}", 5),
            (["even", "odd"][version % 2], version),
        ]
        for _ in range(2):
            KeyedTable(folder, ["key"]).accumulate(
                create_df(spark, increments, SCHEMA), {"n": F.sum}, version
            )
        expected.update(dict(increments))
    table = KeyedTable(folder, ["key"])
    assert row_counter(table.read()) == Counter(expected.items())
    assert spark.read.parquet(table.location(table.newest_version()).path).count() == 3
    assert row_counter(
        table.lookup(create_df(spark, [(None, 0), ("only 5", 0)], SCHEMA), 3)
    ) == Counter([(None, 4)])


def test_keyed_table_requires_consecutive_versions(spark, folder):
    with pytest.raises(ValueError, match="needs version 1"):
        KeyedTable(folder, ["key"]).upsert(create_df(spark, [], SCHEMA), 2)


def test_reading_missing_table_raises_file_not_found(folder):
    with pytest.raises(FileNotFoundError):
        SnapshotTable(folder).read()


def test_publishing_does_not_overwrite_concurrent_write(folder):
    with pytest.raises(
        OSError, match="another run"
    ), folder.publishing() as staging_folder:
        staging_folder.write_json("who.json", "mine")
        folder.write_json("who.json", "theirs")
    assert folder.read_json("who.json") == "theirs"
