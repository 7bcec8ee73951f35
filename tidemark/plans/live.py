"""The eight scenarios as long-running streaming jobs, selected by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tidemark.folder import Folder
from tidemark.operators.parsing import parse_key_values, parse_readings
from tidemark.operators.windows import sliding, tumbling
from tidemark.plans.runner import resolve_settings
from tidemark.plans.scenarios import STREAMING, Settings
from tidemark.sources.lines import number_lines
from tidemark.streaming.job import StreamJob
from tidemark.streaming.keyed import RunningAverageStream, WordCountStream
from tidemark.streaming.progress import FeedProgress
from tidemark.streaming.routing import NumberRoutingStream, PartitionTraceStream
from tidemark.streaming.windows import LateDataStream, SessionStream, WindowStream


class LiveScenario(StreamJob):
    """A streaming job that runs a scenario on `seq` and `line` rows, or on the output of `watch_text_files`.

    Text files have no `seq`, so their lines are numbered by micro-batch, file name and position in the file.
    """

    def __init__(
        self,
        folder: Folder,
        scenario: str,
        parallelism: int | None = None,
        delay: int | None = None,
        event_times: bool = True,
    ) -> None:
        settings = resolve_settings(
            scenario, STREAMING, parallelism, delay, event_times
        )
        self.job, self.parse = _create_job_and_parser(folder, scenario, settings)
        super().__init__(folder, **self.job.settings)
        self.line_numbers = FeedProgress(folder / "line-numbers")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if "seq" not in batch.columns:
            batch = number_lines(batch, self.line_numbers.before(batch_id).seq or 0)
            self.line_numbers.advance(batch, batch_id)
        self.job.accept(
            self.job.transform(self.parse(batch) if self.parse else batch), batch_id
        )

    def finish(self) -> None:
        self.job.finish()

    def result(self) -> DataFrame:
        return self.job.result()


def _create_job_and_parser(
    folder: Folder, scenario: str, settings: Settings
) -> tuple[StreamJob, Callable[[DataFrame], DataFrame] | None]:
    window_options = {"delay": settings.delay, "event_times": settings.event_times}
    return {
        "wordcount": (WordCountStream(folder), None),
        "partitioning": (PartitionTraceStream(folder, settings.parallelism), None),
        "tumbling": (
            WindowStream(folder, tumbling(), **window_options),
            parse_readings,
        ),
        "sliding": (WindowStream(folder, sliding(), **window_options), parse_readings),
        "session": (SessionStream(folder, **window_options), parse_readings),
        "late-data": (LateDataStream(folder, **window_options), parse_readings),
        "keyed-state": (RunningAverageStream(folder), parse_key_values),
        "side-outputs": (NumberRoutingStream(folder), None),
    }[scenario]
