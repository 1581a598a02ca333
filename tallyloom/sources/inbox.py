"""Helpers for the inbox, a landing directory of files to load, and for rejecting files with invalid lines."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.skew import join_lookup
from tallyloom.schemas import TEXT, layout
from tallyloom.sources.folders import Folder, file_stream_reader
from tallyloom.sources.named_files import write_files

# Load a large backlog in batches of this many files to limit reprocessing after a failure.
FILES_PER_BATCH = 50_000

# Spark's default file open cost is 4 MB, so each task gets only a few files, however small they are.
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "64k"}

# `restore_files` stores each file name percent-encoded, as `name=<name>.txt`. Long names span nested directories.
# An inbox may also contain deliveries where each file has a `file_name=<name>` parent directory.
_RESTORED_NAME_PATTERN = (
    r"^[^/]*/delivery=[^/]*/(?:\d+/name=(.*)\.txt|file_name=([^/]*)/[^/]*)$"
)
_NAME_SEPARATOR = "/name="
_NAME_PART_LENGTH = 200
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Few enough directories for Spark to list them without launching a job.
_FOLDERS_PER_DELIVERY = 32


def restore_files(bodies: DataFrame, root: str) -> None:
    """Write rows of `file_name` and `body` as files in the inbox at `root`, skipping names that already exist.

    The files are committed atomically. Rows with the same name are concatenated into one file.
    """
    spark = bodies.sparkSession
    inbox = Folder(bodies.sparkSession, root)
    new_bodies = bodies.selectExpr(
        f"coalesce(nullif(file_name, ''), '{_HIVE_DEFAULT_PARTITION}') AS file_name",
        "coalesce(body, '') AS body",
    )
    if inbox.matches("[!._]*"):
        new_bodies = join_lookup(
            new_bodies, list_files(spark, root).distinct(), ["file_name"], "left_anti"
        )
        if new_bodies.isEmpty():
            return
    files = new_bodies.groupBy("file_name").agg(
        F.concat_ws("\n", F.collect_list("body"), F.lit("")).alias("body")
    )
    with inbox.adding(f"delivery={uuid.uuid4().hex}") as staging_path:
        write_files(
            files.withColumn("path", _restored_path(F.col("file_name"))), staging_path
        )


def _restored_path(name: Column) -> Column:
    parts = F.regexp_replace(
        percent_encode(name), f"(.{{{_NAME_PART_LENGTH}}})(?=.)", f"$1{_NAME_SEPARATOR}"
    )
    return F.format_string(
        "%d/name=%s.txt", F.pmod(F.xxhash64(name), F.lit(_FOLDERS_PER_DELIVERY)), parts
    )


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List the `file_name` of every file under `root`, in the same format as `scan_text`, without opening any."""
    folder = Folder(spark, root)
    folder.create()
    files = spark.read.load(root, "binaryFile", recursiveFileLookup=True)
    return files.select(
        _file_name(F.col("_metadata.file_path"), folder.absolute_path()).alias(
            "file_name"
        )
    )


def scan_text(
    spark: SparkSession, root: str, streaming: bool, whole_files: bool
) -> DataFrame:
    """Recursively read the files under `root`, with one `value` per file or per line.

    `file_name` starts with the base name of `root`, as in `cdc/<topic>/...`. `block_start` is the offset of
    the input split that a line came from.
    """
    folder = Folder(spark, root)
    folder.create()
    reader = (
        file_stream_reader(spark, _SMALL_FILE_SETTINGS).option(
            "maxFilesPerTrigger", FILES_PER_BATCH
        )
        if streaming
        else spark.read
    )
    text = reader.schema(layout(value=TEXT)).text(
        root, wholetext=whole_files, lineSep="\n", recursiveFileLookup=True
    )
    return text.select(
        _file_name(F.col("_metadata.file_path"), folder.absolute_path()).alias(
            "file_name"
        ),
        F.col("_metadata.file_block_start").alias("block_start"),
        "value",
    )


def _file_name(uri: Column, root: str) -> Column:
    path = percent_decode(F.regexp_replace(uri, r"^[^:/]+:(//[^/]*)?", ""))
    relative_path = F.substr(path, F.lit(root.rindex("/") + 2))
    original_name = percent_decode(
        F.replace(
            F.regexp_replace(relative_path, _RESTORED_NAME_PATTERN, "$1$2"),
            F.lit(_NAME_SEPARATOR),
        )
    )
    return F.when(relative_path.rlike(_RESTORED_NAME_PATTERN), original_name).otherwise(
        relative_path
    )


def percent_encode(text: Column) -> Column:
    """Percent-encode text so that it is safe to use as a literal name in any path or glob pattern."""
    return F.replace(
        F.replace(F.url_encode(text), F.lit("+"), F.lit("%20")),
        F.lit("*"),
        F.lit("%2A"),
    )


def percent_decode(text: Column) -> Column:
    """Percent-decode text, leaving it unchanged if malformed. A plus sign is literal in paths, unlike query strings."""
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def get_rejected_files(lines: DataFrame, file_kind: str) -> DataFrame:
    """Return one row per file with invalid lines. `lines` has `file_name`, `line_no` and `reason` (null if valid)."""
    bad_line_no = F.when(F.isnotnull("reason"), F.col("line_no").cast("long"))
    by_reason = lines.groupBy("file_name", "reason").agg(
        F.count("*").alias("lines"), F.min(bad_line_no).alias("first")
    )
    file_stats = by_reason.groupBy("file_name").agg(
        F.sum("lines").alias("line_count"),
        F.expr("sum(lines) FILTER (WHERE reason IS NOT NULL) AS bad_lines"),
        F.min("first").alias("first_bad_line"),
        F.min_by("reason", "first").alias("reason"),
    )
    return file_stats.filter("bad_lines > 0").select(
        F.lit(file_kind).alias("file_kind"), "*"
    )
