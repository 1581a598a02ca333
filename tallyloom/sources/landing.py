"""The landing zone: flat JSON Lines records, partitioned by topic, UTC date and hour."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, TimestampType

from tallyloom.functions.times import to_utc_ntz
from tallyloom.schemas import TOPIC_PREFIX
from tallyloom.sources.inbox import percent_encode, scan_text, percent_decode
from tallyloom.sources.stored import VersionLog

PARTITION_COLUMNS = ("topic", "dt", "hr")
RECORDS_PER_FILE = 1_000

_PARTITION_PATH_PATTERN = r"^[^/]*/(?:topic=)?([^/]*)/dt=([^/]*)/hr=([^/]*)/"
_OFFSET_FILE_PATTERN = r"^(.+)\+(\d+)\+(\d+)\.json\z"
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
}


def snapshot_as_changes(
    df: DataFrame, table: str, lsn: int, snapshot_ts: datetime
) -> DataFrame:
    """Convert a table snapshot to flat CDC records with operation 'r', each with its `topic` and `record_ts`."""
    cdc_metadata = {
        "__op": "r",
        "__table": table,
        "__lsn": lsn,
        "__source_ts_ms": round(snapshot_ts.timestamp() * 1000),
        "__deleted": "false",
    }
    fields = [_serialize_field(field).alias(field.name) for field in df.schema]
    record = F.struct(
        *fields, *[F.lit(value).alias(name) for name, value in cdc_metadata.items()]
    )
    return df.select(
        F.lit(TOPIC_PREFIX + table).alias("topic"),
        F.lit(snapshot_ts).alias("record_ts"),
        F.to_json(record, _JSON_OPTIONS).alias("record"),
    )


def _serialize_field(field: StructField) -> Column:
    """Cast decimals to strings so readers do not parse money as floats, and convert timestamps to UTC."""
    if isinstance(field.dataType, DecimalType):
        return F.col(field.name).cast("string")
    return (
        to_utc_ntz(field.name)
        if isinstance(field.dataType, TimestampType)
        else F.col(field.name)
    )


def with_partition_columns(records_df: DataFrame) -> DataFrame:
    """Add the `dt` and `hr` partition columns, derived from `record_ts` in UTC."""
    utc_ts = to_utc_ntz("record_ts")
    return records_df.withColumns(
        {"dt": utc_ts.cast("date"), "hr": F.lpad(F.hour(utc_ts).cast("string"), 2, "0")}
    )


def write_landing(
    records_df: DataFrame, root: str, records_per_file: int = RECORDS_PER_FILE
) -> str:
    """Write a batch of records under `root`, unless one is already committed, and return the output folder.

    Each attempt writes to its own folder, so partial output from a failed attempt is never read. There is no
    shuffle, so a high-volume hour stays distributed across tasks.
    """
    version_log = VersionLog(records_df.sparkSession, root)
    if not version_log.exists():
        writer = (
            with_partition_columns(records_df)
            .select("record", *PARTITION_COLUMNS)
            .write.partitionBy(*PARTITION_COLUMNS)
        )
        version_log.add(
            writer.format("text").option("maxRecordsPerFile", records_per_file)
        )
    return f"{root}/{version_log.newest()}"


def as_offset_files(
    records_df: DataFrame, records_per_file: int, batch_label: str | None = None
) -> DataFrame:
    """Group unwrapped messages into files (`path`, `body`), named so that each line's offset can be derived.

    Each file is `<topic>/dt=<date>/hr=<hour>/<topic>+<partition>+<first offset>.json` and holds consecutive offsets.
    With a `batch_label`, the nth copy of a message goes to the hour's `<batch_label>.<n>` subfolder; without one,
    the input must have no duplicates. Offsets are split into blocks first to avoid skew from a hot partition.
    """
    block_keys = ["topic", "partition_no", "block"]
    file_keys = [*block_keys, "dt", "hr", "copy"]
    runs_df = (
        with_partition_columns(records_df)
        .withColumn(
            "block", F.expr(f"log_offset - pmod(log_offset, {records_per_file})")
        )
        .repartition(*block_keys)
        .withColumn(
            "copy",
            F.row_number().over(
                Window.partitionBy(*block_keys, "log_offset").orderBy("record")
            ),
        )
        .withColumn(
            "run",
            F.col("log_offset")
            - F.row_number().over(Window.partitionBy(*file_keys).orderBy("log_offset")),
        )
    )
    lines = F.sort_array(F.collect_list(F.struct("log_offset", "record")))["record"]
    files_df = runs_df.groupBy(*file_keys, "run").agg(
        F.min("log_offset").alias("first"), lines.alias("lines")
    )

    topic = percent_encode(F.col("topic"))
    subfolder = (
        F.concat(F.lit(f"{batch_label}."), "copy", F.lit("/"))
        if batch_label
        else F.lit("")
    )
    path_parts = [
        topic,
        F.col("dt").cast("string"),
        "hr",
        subfolder,
        topic,
        "partition_no",
        "first",
    ]
    path = F.format_string("%s/dt=%s/hr=%s/%s%s+%d+%010d.json", *path_parts)
    return files_df.select(
        path.alias("path"), F.concat_ws("\n", "lines", F.lit("")).alias("body")
    )


def with_offset_columns(raw_df: DataFrame) -> DataFrame:
    """Add `topic`, `partition_no` and `log_offset`, derived from `file_name` and `file_row_number`.

    The last two are null if the file name does not encode a starting offset.
    """
    basename = F.substring_index("file_name", "/", -1)
    topic, partition_no, first_offset = (
        F.regexp_extract(basename, _OFFSET_FILE_PATTERN, group) for group in (1, 2, 3)
    )
    return raw_df.withColumns(
        {
            "topic": percent_decode(topic),
            "partition_no": partition_no.try_cast("int"),
            "log_offset": F.try_add(
                first_offset.try_cast("long"), F.expr("file_row_number - 1")
            ),
        }
    )


def read_landing(spark: SparkSession, root: str) -> DataFrame:
    """Read every `record` under `root`, with `topic`, `dt` and `hr` parsed from its partition path."""
    topic, day, hour = (
        F.regexp_extract("file_name", _PARTITION_PATH_PATTERN, group)
        for group in (1, 2, 3)
    )
    lines_df = scan_text(spark, root, streaming=False, whole_files=False)
    return lines_df.select(
        F.col("value").alias("record"),
        percent_decode(topic).alias("topic"),
        day.try_cast("date").alias("dt"),
        hour.try_cast("int").alias("hr"),
    )
