"""Ingest landed files into the raw tables. Each file is either loaded exactly once or rejected in full."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.skew import join_lookup
from tallyloom.runtime import cached
from tallyloom.schemas import REJECTED_FILES
from tallyloom.sources import change_files, settlement_files
from tallyloom.sources.appended import AppendOnlyTable
from tallyloom.sources.inbox import get_rejected_files
from tallyloom.sources.tables import raw_table
from tallyloom.streaming.job import StreamJob, for_each_batch

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FileKind:
    """Defines how one kind of file is scanned, split into lines, validated and converted to raw rows."""

    name: str
    raw_table: str
    scan: Callable[..., DataFrame]
    lines: Callable[[DataFrame], DataFrame]
    inspect: Callable[[DataFrame], DataFrame]
    raw_rows: Callable[[DataFrame], DataFrame]


CHANGE_FILES = FileKind(
    name=change_files.FILE_KIND,
    raw_table="cdc_events",
    scan=change_files.scan_change_files,
    lines=change_files.split_records,
    inspect=change_files.inspect_records,
    raw_rows=change_files.as_raw_events,
)

SETTLEMENT_FILES = FileKind(
    name=settlement_files.FILE_KIND,
    raw_table="settlements",
    scan=settlement_files.scan_settlement_files,
    lines=settlement_files.number_lines,
    inspect=settlement_files.parse_lines,
    raw_rows=settlement_files.as_raw_settlements,
)


class Loader:
    """Loads one kind of file into its raw table in `data_dir`, and records rejected files in a table alongside it."""

    def __init__(self, spark: SparkSession, kind: FileKind, data_dir: str):
        self.spark = spark
        self.kind = kind
        self.data_dir = data_dir
        self.rows = raw_table(spark, data_dir, kind.raw_table)
        self.rejected = AppendOnlyTable(
            spark, f"{data_dir}/rejected_{kind.name}_files", REJECTED_FILES
        )

    def watching(self, inbox_dir: str, checkpoint: str) -> StreamJob:
        """Build a streaming job that loads every unprocessed file under `inbox_dir`."""
        return for_each_batch(
            self.kind.scan(self.spark, inbox_dir, streaming=True), self.load, checkpoint
        )

    def load(self, files_df: DataFrame, label: str | None = None) -> None:
        """Load one batch of scanned files, unless a batch with this `label` has already been loaded."""
        kind = self.kind
        with cached(kind.lines(files_df)) as lines_df, cached(
            get_rejected_files(kind.inspect(lines_df), kind.name)
        ) as rejected_df:
            valid_df = lines_df
            if rejected_count := rejected_df.count():
                log.warning(
                    "Rejected %d %s files; %s says why",
                    rejected_count,
                    kind.name,
                    self.rejected.path,
                )
                self.rejected.append(rejected_df, label)
                valid_df = join_lookup(
                    lines_df,
                    rejected_df.select("file_name"),
                    ["file_name"],
                    "left_anti",
                )
            self.rows.append(kind.raw_rows(valid_df), label)
