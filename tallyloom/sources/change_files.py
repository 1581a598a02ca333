"""Landed CDC files: one JSON record per line, from any topic and with any fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.records import with_json_validity
from tallyloom.sources.inbox import scan_text

FILE_KIND = "cdc"


def scan_change_files(
    spark: SparkSession, root: str, streaming: bool = False
) -> DataFrame:
    """Read the files under `root` as `file_name` and `body`.

    The landing writer limits file size, so each file can be read whole and its lines numbered without a shuffle.
    """
    return scan_text(spark, root, streaming, whole_files=True).selectExpr(
        "file_name", "value AS body"
    )


def split_records(files: DataFrame) -> DataFrame:
    """Split each file into one `record` per non-blank line.

    `line_no` counts all lines in the file and `file_row_number` counts only records. Both are 1-based.
    """
    lines = r"transform(split(body, '\r?\n'), (record, at) -> named_struct('record', record, 'line_no', at + 1))"
    numbered = files.selectExpr(
        "file_name", f"posexplode(filter({lines}, line -> trim(line.record) != ''))"
    )
    return numbered.selectExpr(
        "col.record", "file_name", "pos + 1L AS file_row_number", "col.line_no"
    )


def inspect_records(records: DataFrame) -> DataFrame:
    """Validate each record and add a rejection `reason`, which is null for valid records."""
    validated = with_json_validity(records, "record", "_valid")
    return validated.withColumn(
        "reason", F.expr("CASE WHEN NOT _valid THEN 'invalid_json' END")
    ).drop("_valid")


def as_raw_events(records: DataFrame) -> DataFrame:
    """Convert records to raw table rows with the current load time. JSON stays unparsed, so no field can fail a load."""
    return records.select(
        "record",
        "file_name",
        "file_row_number",
        F.current_timestamp().alias("loaded_at"),
    )
