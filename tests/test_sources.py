import gzip
import random
from collections import Counter
from types import SimpleNamespace

import pytest

from tests import model
from tests.compare import row_counter
from tests.frames import create_readings_df, write_feeds
from tidemark.jobs.accounts.batch import running_average_batch
from tidemark.jobs.ingest.batch import ingest_text_files
from tidemark.session import get_shared_folder
from tidemark.sources.lines import lines_from_string, read_text_files
from tidemark.sources.streams import replay_in_order, stream_table
from tidemark.sources.tables import load_text_table


def collect_micro_batches(stream_df, checkpoint_dir) -> list[list[int]]:
    batches = []
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: batches.append(
            sorted(row.seq for row in batch_df.collect())
        )
    )
    writer.option("checkpointLocation", str(checkpoint_dir)).trigger(
        availableNow=True
    ).start().awaitTermination()
    return batches


def test_lines_are_numbered_by_file_name_then_position(spark, tmp_path):
    input_dir = tmp_path / "delivery"
    input_dir.mkdir()
    (input_dir / "b.txt").write_bytes(
        "  padded \r\nsame\rsame\n\n\xa0\t\nno   break".encode()
    )
    (input_dir / "a b.txt").write_text("first\n")
    (input_dir / "a!b.txt").write_text("second\n")
    (input_dir / "a+b.txt").write_text("third\n")
    (input_dir / "c.txt").write_text("")
    (input_dir / "d.txt.gz").write_bytes(gzip.compress(b"last\n"))
    expected = [
        "first",
        "second",
        "third",
        "  padded ",
        "same",
        "same",
        "no   break",
        "last",
    ]
    assert row_counter(ingest_text_files(spark, str(input_dir))) == Counter(
        enumerate(expected, 1)
    )


def test_line_order_is_preserved_across_file_splits(spark, tmp_path):
    (tmp_path / "big.txt").write_text(
        "".join(f"{number}\n\n" for number in range(1, 20_001))
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    lines_df = read_text_files(session, str(tmp_path))
    assert tuple(
        lines_df.selectExpr("count(*)", "count_if(string(seq) = line)").first()
    ) == (20_000, 20_000)


def test_job_falls_back_to_text_files_when_table_is_missing(spark, tmp_path):
    (tmp_path / "pair_lines").mkdir()
    (tmp_path / "pair_lines" / "1.txt").write_text("a,1\n")
    (tmp_path / "pair_lines" / "2.txt").write_text("a,10\nb,5\na,100\n")
    assert row_counter(running_average_batch(spark, str(tmp_path)), "total") == Counter(
        [(1,), (11,), (5,), (111,)]
    )


def test_inline_text_is_split_on_all_line_endings(spark):
    assert row_counter(lines_from_string(spark, "a\r\n\n b \rc")) == Counter(
        [(1, "a"), (2, " b "), (3, "c")]
    )


def test_replay_delivers_rows_exactly_once_in_order(tmp_path, folder):
    readings = model.random_feed(4, 500)
    data_dir = write_feeds(tmp_path / "data", readings=sorted(readings, key=hash))
    batches = collect_micro_batches(
        replay_in_order(data_dir, "readings", folder, min_batches=4),
        tmp_path / "checkpoint",
    )
    assert len(batches) == 4
    assert [seq for batch in batches for seq in batch] == [
        reading.seq for reading in readings
    ]
    assert (
        collect_micro_batches(
            replay_in_order(data_dir, "readings", folder, min_batches=4),
            tmp_path / "checkpoint",
        )
        == []
    )


def test_replay_splits_duplicates_across_batches_and_rejects_source_change(
    tmp_path, folder
):
    data_dir = write_feeds(
        tmp_path / "data",
        pair_deliveries=[(1, "a", 1), *[(2, "a", 1)] * 900, (3, "a", 1)],
    )
    first_batch, second_batch = collect_micro_batches(
        replay_in_order(data_dir, "pair_deliveries", folder), tmp_path / "checkpoint"
    )
    assert (
        first_batch + second_batch == [1, *[2] * 900, 3]
        and 300 < len(first_batch) < 600
    )
    with pytest.raises(ValueError, match="cannot resume"):
        replay_in_order(write_feeds(tmp_path / "other"), "pair_deliveries", folder)


def test_stream_table_reads_multi_file_table_in_place(spark, tmp_path):
    readings = model.random_feed(5, 50)
    create_readings_df(spark, readings).repartition(3).write.parquet(
        str(tmp_path / "readings.parquet")
    )
    stream_df = stream_table(spark, str(tmp_path), "readings")
    assert collect_micro_batches(stream_df, tmp_path / "checkpoint") == [
        [reading.seq for reading in readings]
    ]


def test_single_file_is_loaded_into_multiple_partitions(spark, tmp_path):
    lines = [(seq, random.Random(seq).randbytes(50).hex()) for seq in range(5000)]
    lines_df = load_text_table(
        spark, write_feeds(tmp_path, text_lines=lines), "text_lines"
    )
    assert lines_df.rdd.getNumPartitions() >= min(
        2, spark.sparkContext.defaultParallelism
    )
    assert row_counter(lines_df) == Counter(lines)


def test_shared_folder_uses_session_checkpoint_dir(spark):
    assert get_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
