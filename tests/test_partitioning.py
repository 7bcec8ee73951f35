from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import model
from tests.compare import row_counter
from tests.frames import read_text_lines, write_feeds
from tidemark.jobs.placement import batch as jobs
from tidemark.operators.parsing import split_tokens
from tidemark.sources.tables import load_table

SENSORS = [
    "hot" if seq % 3 == 0 else [None, "", f"s{seq % 997}"][min(seq % 50, 2)]
    for seq in range(9000)
]
SKEWED_ROWS = [(seq, sensor, None, 1) for seq, sensor in enumerate(SENSORS)]


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("skewed"), readings=SKEWED_ROWS)


def read_partitions(output_dir: Path) -> dict[int, list[tuple]]:
    """Read each partition directory without Spark and return the rows by partition ID."""
    partitions = {}
    for partition_dir in output_dir.glob("rows/partition_id=*"):
        rows = pq.read_table(partition_dir, partitioning=None).to_pylist()
        partitions[int(partition_dir.name.split("=")[1])] = [
            tuple(row.values()) for row in rows
        ]
    return partitions


def test_partition_trace_preserves_all_tokens(spark, data_dir, tmp_path):
    rows = jobs.partition_trace(spark, data_dir, str(tmp_path)).collect()
    lines = load_table(spark, data_dir, "text_lines").collect()
    expected_tokens = [
        (seq, pos, token)
        for seq, line in lines
        for pos, token in enumerate(model.tokens(line or ""))
    ]
    assert Counter(row[:3] for row in rows) == Counter(expected_tokens)
    assert len({(row.token, row.key_partition) for row in rows}) == len(
        {row.token for row in rows}
    )
    assert {row.key_partition for row in rows} == {0, 1, 2, 3}
    assert all(
        abs(size - len(rows) / 4) <= 8
        for size in Counter(row.rebalance_partition for row in rows).values()
    )
    expected_lines = [
        f"{token}: rebalance -> subtask {rebalance_partition}, keyBy -> subtask {key_partition}"
        for _, _, token, rebalance_partition, key_partition in rows
    ]
    assert Counter(read_text_lines(tmp_path / "lines")) == Counter(expected_lines)


def test_rebalance_writes_each_row_once_to_equal_sized_partitions(
    spark, skewed_dir, tmp_path
):
    sizes = dict(jobs.rebalance_readings(spark, skewed_dir, str(tmp_path)).collect())
    partitions = read_partitions(tmp_path)
    assert (
        sizes
        == {partition_id: len(rows) for partition_id, rows in partitions.items()}
        == dict.fromkeys(range(8), 1125)
    )
    assert Counter(row for rows in partitions.values() for row in rows) == Counter(
        SKEWED_ROWS
    )


def test_clustering_keeps_each_sensor_in_one_partition(spark, skewed_dir, tmp_path):
    reported_rows = row_counter(
        jobs.cluster_by_sensor(spark, skewed_dir, str(tmp_path))
    )
    partitions = read_partitions(tmp_path)
    row_counts = Counter(
        (row[1], partition_id)
        for partition_id, rows in partitions.items()
        for row in rows
    )
    assert reported_rows == Counter(
        (*sensor_partition, n) for sensor_partition, n in row_counts.items()
    )
    assert len(row_counts) == len({row[1] for row in SKEWED_ROWS}) and set(
        partitions
    ) == set(range(8))
    assert Counter(row for rows in partitions.values() for row in rows) == Counter(
        SKEWED_ROWS
    )


def test_load_audit_reports_skew_only_for_key_partitioning(spark, skewed_dir):
    rows = jobs.partition_load_audit(spark, skewed_dir).collect()
    rebalance_stats, key_stats = (
        [row for row in rows if row.strategy == strategy]
        for strategy in ("rebalance", "key")
    )
    assert [row.n for row in rebalance_stats] == [1125] * 8 and max(
        row.top_sensor_rows for row in rebalance_stats
    ) == 375
    assert (
        sum(row.n for row in key_stats) == 9000
        and max(row.top_sensor_rows for row in key_stats) == 3000
    )
    assert sum(row.n_sensors for row in key_stats) == len(
        {row[1] for row in SKEWED_ROWS}
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.partition_trace,
        jobs.rebalance_readings,
        jobs.cluster_by_sensor,
        jobs.partition_load_audit,
        jobs.balanced_key_assignment,
    ],
)
def test_rejects_partition_count_below_one(spark, data_dir, job):
    with pytest.raises(ValueError, match="partition count"):
        job(spark, data_dir, partitions=0)
