"""Bootstrap a change log from an initial snapshot of the source tables."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyloom.models.staging import SOURCE_TABLES, parse_cdc_records
from tallyloom.schemas import TEXT
from tallyloom.sources.landing import read_landing, snapshot_as_changes, write_landing


def land_snapshot(
    extracts: Mapping[str, DataFrame], lsn: int, taken_at: datetime, root: str
) -> str:
    """Write the extracts, keyed by table name, as CDC records and return the snapshot directory.

    The write is skipped if `root` already contains a complete snapshot.
    """
    change_dfs = [
        snapshot_as_changes(df, table, lsn, taken_at) for table, df in extracts.items()
    ]
    return write_landing(reduce(DataFrame.unionByName, change_dfs), root)


def read_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Parse the snapshot records of both tables into a combined schema, with nulls for columns a table lacks."""
    fields = {
        field.name: field for schema in SOURCE_TABLES.values() for field in schema
    }
    parsed_df = parse_cdc_records(
        read_landing(spark, root),
        StructType(list(fields.values())).add("__table", TEXT),
    )
    return parsed_df.selectExpr(
        "__table AS source_table",
        "coalesce(transaction_id, CAST(account_id AS STRING)) AS row_key",
        "account_id",
        "customer_name",
        "email",
        "country",
        "tier",
        "amount",
        "currency",
        "merchant_category",
        "status",
        "created_at",
        "updated_at",
        "cdc_op",
        "cdc_lsn",
        "cdc_source_ts",
        "is_deleted",
    )
