"""Reconcile broker messages against the raw table and backfill missed landing files."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.models.staging import parse_cdc_records
from tallyloom.runtime import materialize
from tallyloom.schemas import TEXT, layout
from tallyloom.sources.appended import AppendOnlyTable
from tallyloom.sources.broker import OFFSET_COLUMNS, get_message_skip_reasons
from tallyloom.sources.inbox import list_files
from tallyloom.sources.landing import with_offset_columns
from tallyloom.sources.named_files import read_files
from tallyloom.streaming.ingest import Loader

log = logging.getLogger(__name__)


class LoadAudit:
    """Compares the broker's `messages` with the rows that `loader` has ingested from `landing_dir`.

    Run it only when the loader has caught up and stopped, otherwise pending files are reported as missed.
    The `missed_files` table records the name of every recovered file.
    """

    def __init__(self, messages: DataFrame, landing_dir: str, loader: Loader):
        self._fates = materialize(get_message_skip_reasons(messages))
        self._landing = landing_dir
        self._loader = loader
        self.missed_files = AppendOnlyTable(
            loader.spark, f"{loader.data_dir}/missed_files", layout(file_name=TEXT)
        )

    def recover(self) -> int:
        """Record and load only the files whose messages are missing from the raw table, and return the file count."""
        loaded = with_offset_columns(self._loader.rows.read())
        unmatched = self._fates.filter("skipped_as IS NULL").join(
            loaded, list(OFFSET_COLUMNS), "left_anti"
        )
        first_rows = list_files(self._loader.spark, self._landing).withColumn(
            "file_row_number", F.lit(1)
        )
        missed = materialize(
            with_offset_columns(first_rows)
            .join(unmatched, list(OFFSET_COLUMNS), "left_semi")
            .select("file_name")
        )
        if file_count := missed.count():
            log.warning(
                "Recovering %d missed files; %s lists them",
                file_count,
                self.missed_files.path,
            )
            self.missed_files.append(missed)
            # File names are prefixed with the landing directory's name, so resolve them against its parent.
            files = read_files(missed.toDF("path"), f"{self._landing}/..")
            self._loader.load(files.toDF("file_name", "body"))
        return file_count

    def outcomes(self) -> DataFrame:
        """Return each message with its raw row, if any, and outcome: a skip reason, 'loaded', 'recovered' or 'lost'."""
        recovered = (
            self.missed_files.read().distinct().withColumn("was_missed", F.lit(True))
        )
        loaded = with_offset_columns(
            parse_cdc_records(self._loader.rows.read(), layout())
        ).join(recovered, "file_name", "left")
        status_expr = "CASE WHEN was_missed THEN 'recovered' WHEN file_name IS NULL THEN 'lost' ELSE 'loaded' END"
        return self._fates.join(loaded, list(OFFSET_COLUMNS), "left").selectExpr(
            *OFFSET_COLUMNS,
            f"coalesce(skipped_as, {status_expr}) AS outcome",
            "file_name",
            "file_row_number",
            "cdc_lsn",
        )
