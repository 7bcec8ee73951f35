import re

import pytest

from tests import model
from tests.frames import read_text_lines
from tidemark.cli import main


def test_long_running_session_keeps_fixed_size_state(
    spark, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr("tidemark.cli.get_session", lambda: spark)
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    expected_line = "WINDOW [0s, 4006s) key=k count=4000 sum=4000 max=1"
    input_dir.mkdir()
    for batch_id, until in enumerate(["idle", "end"]):
        (input_dir / f"{batch_id}.txt").write_text(
            "".join(f"k,{2000 * batch_id + t},1\n" for t in range(2000))
        )
        assert (
            main(
                [
                    "watch",
                    "session",
                    str(input_dir),
                    str(output_dir),
                    "--until",
                    until,
                    "--no-event-times",
                ]
            )
            == 0
        )
        (state,), event_count = spark.read.parquet(
            f"{output_dir}/open/v{batch_id}"
        ).collect(), 2000 * (batch_id + 1)
        assert tuple(state) == ("k", 0, event_count + 6, event_count, event_count, 1)
    assert main(["run", "session", "--files", str(input_dir), "--no-event-times"]) == 0
    assert (
        read_text_lines(output_dir / "lines")
        == capsys.readouterr().out.splitlines()
        == [expected_line]
    )


def test_cli_output_and_exit_codes(spark, data_dir, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr("tidemark.cli.get_session", lambda: spark)
    assert main(["run", "wordcount", "--text", "b a b", "--mode", "BATCH"]) == 0
    assert capsys.readouterr().out == "a -> 1\nb -> 2\n"
    assert main(["list"]) == 0 and "session_replay" in capsys.readouterr().out

    assert (
        main(
            [
                "job",
                "rebalance_readings",
                data_dir,
                "--output",
                str(tmp_path),
                "--set",
                "partitions=2",
            ]
        )
        == 0
    )
    assert len(list(tmp_path.glob("rows/partition_id=*"))) == 2
    assert main(["job", "keyed_sum", data_dir, "--set", "delay=2"]) == 2
    assert main(["run", "session", "--delay", "-1"]) == 2
