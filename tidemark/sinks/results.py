"""Write job results as Parquet rows and text lines, and log their counts."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from tidemark.folder import Folder
from tidemark.sinks.tables import AppendTable, ResultTable

PREVIEW_ROWS = 1000

log = logging.getLogger(__name__)


def write_rows(
    df: DataFrame, folder: Folder, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table in `folder` and return the stored rows."""
    table = ResultTable(folder, partition_by)
    table.replace(df)
    log.info("%d results in %s", table.count(), folder)
    return table.read()


def write_lines(
    df: DataFrame, line_col: Column, folder: Folder, compression: str | None = None
) -> ResultTable:
    """Overwrite `folder` with UTF-8 text, one `line_col` value per row. `compression` is a codec such as 'gzip'."""
    table = ResultTable(folder, file_format="text")
    table.replace(df.select(line_col.alias("value")), compression)
    log.info("%d result lines in %s", table.count(), folder)
    return table


def write_results(
    df: DataFrame,
    output: Folder,
    line_col: Column | None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write `df` to `output/rows` and export `line_col`, if given, to `output/lines`, computing `df` only once."""
    stored_df = write_rows(df, output / "rows", partition_by)
    if line_col is not None:
        write_lines(stored_df, line_col, output / "lines")
    return stored_df


class ResultLog:
    """Streaming counterpart of `write_results` that appends one version per micro-batch to `rows` and `lines`."""

    def __init__(self, output: Folder, partition_by: Sequence[str] = ()) -> None:
        self.rows = AppendTable(output / "rows", partition_by)
        self.lines = AppendTable(output / "lines", file_format="text")

    def append(
        self, df: DataFrame, batch_id: int, line_col: Column | None = None
    ) -> None:
        stored_df = self.rows.append(df, batch_id)
        if line_col is not None:
            self.lines.append(stored_df.select(line_col.alias("value")), batch_id)

    def read(self) -> DataFrame:
        log.info("%d results in %s", self.rows.count(), self.rows.folder)
        return self.rows.read()
