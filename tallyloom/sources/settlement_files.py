"""Read and write the processor's settlement files: CSV with a header and seven fields per line."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.functions.parsing import parse_as
from tallyloom.functions.times import to_utc_ntz
from tallyloom.operators.records import with_csv_fields
from tallyloom.operators.skew import join_lookup
from tallyloom.runtime import materialize
from tallyloom.schemas import SETTLEMENT_LINE, TEXT
from tallyloom.sources.folders import clear_stale_day_partitions, daily_overwrite_writer
from tallyloom.sources.inbox import scan_text

FILE_KIND = "settlement"
LINES_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"


def scan_settlement_files(
    spark: SparkSession, root: str, streaming: bool = False
) -> DataFrame:
    """Read the files under `root` as unnumbered lines. Large files are split across tasks."""
    return scan_text(spark, root, streaming, whole_files=False)


def number_lines(scanned: DataFrame) -> DataFrame:
    """Assign each line a 1-based `line_no` within its file, without shuffling the whole file to one task.

    Row IDs are consecutive within an input split, so each split only needs the number of lines before it.
    The IDs are checkpointed because a rescan could produce different splits after the cluster is resized.
    """
    split_keys = ["file_name", "block_start"]
    indexed_df = materialize(
        scanned.withColumn("row_id", F.monotonically_increasing_id())
    )
    splits_df = indexed_df.groupBy(*split_keys).agg(
        F.max("row_id").alias("last_id"), F.count("*").alias("lines")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block_start")
    )
    offsets_df = splits_df.select(
        *split_keys, (last_line_no - F.col("last_id")).alias("shift")
    )
    return join_lookup(indexed_df, offsets_df, split_keys, "inner").selectExpr(
        "file_name",
        "row_id + shift AS line_no",
        r"regexp_replace(value, '\r\\z', '') AS line",
    )


def split_lines(files_df: DataFrame) -> DataFrame:
    """Split files, given as `file_name` and `body`, into numbered lines."""
    lines_df = files_df.select("file_name", F.posexplode(F.split("body", r"\r?\n")))
    return lines_df.selectExpr("file_name", "pos + 1L AS line_no", "col AS line")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into typed columns by position, and add a rejection `reason` (null if valid).

    Each file's first line (the header) and empty lines are skipped. Empty fields become null; text is left unchanged.
    """
    columns = SETTLEMENT_LINE.names
    fields_df = with_csv_fields(
        lines.filter("line_no > 1 AND line != ''"), "line", columns, "fields"
    )
    typed_df = fields_df.withColumns(
        {
            field.name: parse_as(
                F.expr(f"nullif(fields.{field.name}, '')"), field.dataType
            )
            for field in SETTLEMENT_LINE
        }
    )
    has_bad_value = " OR ".join(
        f"(fields.{field.name} != '' AND {field.name} IS NULL)"
        for field in SETTLEMENT_LINE
        if field.dataType != TEXT
    )
    reason = f"CASE WHEN fields IS NULL THEN 'field_count' WHEN {has_bad_value} THEN 'bad_value' END AS reason"
    return typed_df.selectExpr(*columns, "file_name", "line_no", reason)


def as_raw_settlements(lines: DataFrame) -> DataFrame:
    """Convert numbered lines to typed raw table rows, with `loaded_at` set to the current timestamp."""
    return parse_lines(lines).select(
        *SETTLEMENT_LINE.names, "file_name", F.current_timestamp().alias("loaded_at")
    )


def write_settlements(
    lines: DataFrame, root: str, batch_date: date | None = None
) -> None:
    """Export the lines for one `batch_date`, or for all dates, as CSV in `dt=<batch date>` partitions.

    Only the requested dates are overwritten. A date that no longer has any lines is left with just the header.
    """
    utc_df = lines.select(*SETTLEMENT_LINE.names).withColumn(
        "settled_at", to_utc_ntz("settled_at")
    )
    output_df = utc_df.withColumn("dt", F.col("batch_date"))
    clear_stale_day_partitions(
        output_df, root, batch_date, ",".join(SETTLEMENT_LINE.names)
    )
    writer = daily_overwrite_writer(output_df, "dt").option(
        "maxRecordsPerFile", LINES_PER_FILE
    )
    writer.options(timestampNTZFormat=_UTC_FORMAT, **_CSV_OPTIONS).csv(root)


def read_settlements(spark: SparkSession, root: str) -> DataFrame:
    """Read the output of `write_settlements`. A malformed line fails the job."""
    reader = spark.read.schema(SETTLEMENT_LINE).options(
        mode="FAILFAST", multiLine=True, **_CSV_OPTIONS
    )
    return reader.csv(root).select(*SETTLEMENT_LINE.names)
