"""The input tables in a data directory. Each is a Parquet file or folder named `<table_name>.parquet`."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom import schemas
from tallyloom.functions.times import to_utc_date
from tallyloom.sources.appended import AppendOnlyTable

TABLES = {
    "cdc_events": schemas.CDC_EVENTS,
    "settlements": schemas.SETTLEMENTS,
    "refund_records": schemas.REFUND_RECORDS,
    "change_messages": schemas.CHANGE_MESSAGES,
    "cdc_files": schemas.FILE_BODIES,
    "settlement_files": schemas.FILE_BODIES,
    "source_accounts": schemas.ACCOUNTS,
    "source_transactions": schemas.TRANSACTIONS,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table_name}.parquet"


def raw_table(spark: SparkSession, data_dir: str, table_name: str) -> AppendOnlyTable:
    """Return an input table as an append-only load target. The CDC log is partitioned by `topic` and `load_date`."""
    partition_columns = _change_partitions() if table_name == "cdc_events" else None
    return AppendOnlyTable(
        spark, table_path(data_dir, table_name), TABLES[table_name], partition_columns
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema, followed by its partition columns if a loader wrote it."""
    table = raw_table(spark, data_dir, table_name)
    if table.exists():
        return table.read()
    return (
        spark.read.schema(TABLES[table_name])
        .parquet(table.path)
        .select(*TABLES[table_name].names)
    )


def _change_partitions() -> dict[str, Column]:
    """Return the CDC partition columns. `topic` lists the path's captured topics: usually one, but possibly zero or many."""
    topics = F.regexp_extract_all(
        "file_name", F.lit(f"{re.escape(schemas.TOPIC_PREFIX)}[^/]*(?=/)"), 0
    )
    return {
        "topic": F.array_join(topics, ","),
        "load_date": to_utc_date("loaded_at").cast("string"),
    }
