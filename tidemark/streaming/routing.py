"""Streaming jobs that route input to one subfolder per `route` in a single pass, or to partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.arguments import require_delay, require_partitions
from tidemark.folder import Folder
from tidemark.functions.render import format_partition_assignment, format_routed_number
from tidemark.operators.lateness import is_closed
from tidemark.operators.parsing import validate_reading_lines, split_tokens
from tidemark.operators.partitioning import trace_partitions
from tidemark.operators.routing import route_numbers
from tidemark.operators.watermarks import DEFAULT_DELAY
from tidemark.operators.windows import tumbling
from tidemark.session import cached
from tidemark.streaming.job import AppendJob
from tidemark.streaming.progress import FeedProgress


class NumberRoutingStream(AppendJob):
    """Stateless job that routes each token to 'valid', 'negative' or 'invalid'."""

    partition_by = ("route",)

    def transform(self, stream: DataFrame) -> DataFrame:
        return route_numbers(split_tokens(stream)).withColumn(
            "result_line", format_routed_number()
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.output.append(batch, batch_id, F.col("result_line"))


class TriageStream(AppendJob):
    """Routes each reading line, in `seq` order, to 'on_time', 'late' or 'invalid'.

    Valid readings include their watermark. Invalid rows keep the raw `line` and the rejection `reason` instead.
    """

    partition_by = ("route",)

    def __init__(
        self, folder: Folder, size: int = 10, delay: int = DEFAULT_DELAY
    ) -> None:
        super().__init__(folder, size=size, delay=delay)
        self.windows = tumbling(size)
        self.delay = require_delay(delay)
        self.progress = FeedProgress(folder / "progress")

    def transform(self, stream: DataFrame) -> DataFrame:
        return validate_reading_lines(stream).withColumn(
            "line", F.expr("if(reason IS NULL, NULL, line)")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        route = (
            F.when(F.isnotnull("reason"), "invalid")
            .when(is_closed(), "late")
            .otherwise("on_time")
        )
        watermark = F.expr("if(reason IS NULL, watermark, NULL) AS watermark")
        with cached(batch) as lines:
            watermarked, _ = self.progress.watermarked(lines, batch_id, self.delay)
            routed = self.windows.assign(watermarked).select(
                "seq",
                route.alias("route"),
                "sensor",
                "t",
                "val",
                watermark,
                "line",
                "reason",
            )
            self.output.append(routed, batch_id)


class PartitionTraceStream(AppendJob):
    """Records each token's partition assignments. A key maps to the same partition in every batch."""

    def __init__(self, folder: Folder, partitions: int) -> None:
        super().__init__(folder, partitions=partitions)
        self.partitions = require_partitions(partitions)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.output.append(
            trace_partitions(split_tokens(batch), "token", self.partitions),
            batch_id,
            format_partition_assignment(),
        )
