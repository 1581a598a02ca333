"""Parse raw tables into typed rows without shuffling or deduplicating. Supports batch and streaming input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from tallyloom.functions.parsing import parse_as
from tallyloom.functions.times import (
    MICROS_PER_MILLI,
    clock_from_millis,
    ntz_to_micros,
    to_utc_ntz,
    floor_to_units,
)
from tallyloom.operators.changes import DELIVERY_ORDER
from tallyloom.operators.records import string_schema, with_json_object
from tallyloom.schemas import ACCOUNTS, TIMESTAMP, TOPIC_PREFIX, TRANSACTIONS
from tallyloom.sources.broker import parse_envelopes

SOURCE_TABLES = {"transactions": TRANSACTIONS, "accounts": ACCOUNTS}
PRIMARY_KEYS = {"transactions": "transaction_id", "accounts": "account_id"}

_CDC_FIELDS = ("__op", "__lsn", "__source_ts_ms", "__deleted")


def in_topic(table: str) -> Column:
    """Check whether a raw row landed under a table's topic. The file path takes precedence over `__table`."""
    return F.col("file_name").contains(f"{TOPIC_PREFIX}{table}/")


def topic_from_file_name() -> Column:
    """Extract the topic from a `<topic>` or `topic=<topic>` directory in `file_name`; null if there is no directory."""
    return F.expr("regexp_replace(get(split(file_name, '/', 3), 1), '^topic=', '')")


def filter_by_topic(raw_df: DataFrame, table: str) -> DataFrame:
    """Filter raw rows to one source table, pruning partitions if the input is partitioned by `topic`."""
    if "topic" in raw_df.columns:
        raw_df = raw_df.filter(
            F.concat("topic", F.lit(",")).contains(f"{TOPIC_PREFIX}{table},")
        )
    return raw_df.filter(in_topic(table))


def with_source_table(raw_df: DataFrame) -> DataFrame:
    """Select the raw rows of both source tables in a single scan and add `source_table`."""
    matching_tables = F.array(
        *[F.when(in_topic(table), table) for table in SOURCE_TABLES]
    )
    return raw_df.withColumn("source_table", F.explode(matching_tables)).filter(
        "source_table IS NOT NULL"
    )


def parse_record_field(struct_column: str, field: StructField) -> Column:
    """Parse a string field of `struct_column` as its declared type, with timestamps as TIMESTAMP_NTZ in UTC."""
    data_type = TimestampNTZType() if field.dataType == TIMESTAMP else field.dataType
    return parse_as(F.col(f"{struct_column}.{field.name}"), data_type).alias(field.name)


def parse_cdc_records(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Replace the JSON `record` column with the columns in `schema` and four CDC metadata columns.

    Missing or malformed fields are null, as are all fields of a record that is not a JSON object.
    """
    return with_json_object(
        raw_df, "record", string_schema([*schema.names, *_CDC_FIELDS]), "fields"
    ).select(
        *[parse_record_field("fields", field) for field in schema],
        F.expr("fields.__op AS cdc_op"),
        F.expr("try_cast(fields.__lsn AS BIGINT) AS cdc_lsn"),
        clock_from_millis(F.expr("try_cast(fields.__source_ts_ms AS BIGINT)")).alias(
            "cdc_source_ts"
        ),
        F.expr("lower(fields.__deleted) <=> 'true' AS is_deleted"),
        *[name for name in raw_df.columns if name != "record"],
    )


def stage_accounts(raw_df: DataFrame, schema: StructType = ACCOUNTS) -> DataFrame:
    """Return one typed row per account CDC record."""
    return parse_cdc_records(
        filter_by_topic(raw_df, "accounts").select("record", *DELIVERY_ORDER), schema
    )


def stage_transactions(
    raw_df: DataFrame, schema: StructType = TRANSACTIONS
) -> DataFrame:
    """Return one typed row per transaction CDC record. Pass a wider `schema` to pick up new upstream fields."""
    parsed_df = parse_cdc_records(
        filter_by_topic(raw_df, "transactions").select("record", *DELIVERY_ORDER),
        schema,
    )
    return parsed_df.withColumn("currency", F.upper("currency"))


def stage_settlements(raw_df: DataFrame) -> DataFrame:
    """Normalise settlement lines for matching. Duplicates are kept because they may be real double payments."""
    return raw_df.withColumns(
        {"currency": F.upper("currency"), "settled_at": to_utc_ntz("settled_at")}
    )


def dedupe_settlement_lines(settlements_df: DataFrame) -> DataFrame:
    """Drop lineage columns and deduplicate settlement lines, so a reloaded file is not double counted."""
    return settlements_df.drop("file_name", "loaded_at").distinct()


def build_staging_models(
    raw_events_df: DataFrame, raw_settlements_df: DataFrame
) -> dict[str, DataFrame]:
    """Return the three staging models, keyed by name."""
    return {
        "stage_accounts": stage_accounts(raw_events_df),
        "stage_transactions": stage_transactions(raw_events_df),
        "stage_settlements": stage_settlements(raw_settlements_df),
    }


def stage_extract(extract_df: DataFrame) -> DataFrame:
    """Normalise a source table extract to match its staged CDC records."""
    utc_df = extract_df.withColumns(
        {name: to_utc_ntz(name) for name in ("created_at", "updated_at")}
    )
    return (
        utc_df.withColumn("currency", F.upper("currency"))
        if "currency" in extract_df.columns
        else utc_df
    )


def stage_deliveries(raw_df: DataFrame) -> DataFrame:
    """Return `source_table`, `row_key` and CDC metadata for the deliveries of both tables, without the payload."""
    key_schema = StructType(
        [SOURCE_TABLES[table][key] for table, key in PRIMARY_KEYS.items()]
    )
    row_key = F.expr(
        "if(source_table = 'transactions', transaction_id, CAST(account_id AS STRING))"
    )
    return (
        parse_cdc_records(with_source_table(raw_df), key_schema)
        .withColumn("row_key", row_key)
        .drop(*key_schema.names)
    )


def load_delay_millis() -> Column:
    """Return a staged change's commit-to-load latency in whole milliseconds. Clock skew can make it negative."""
    return floor_to_units(
        F.unix_micros("loaded_at") - ntz_to_micros(F.col("cdc_source_ts")),
        MICROS_PER_MILLI,
    )


def stage_transaction_messages(messages_df: DataFrame) -> DataFrame:
    """Parse broker messages into typed transaction changes, including the previous amount and status.

    Messages are deduplicated by partition and offset.
    """
    dedupe_keys = ["partition_no", "log_offset"]
    topic_df = messages_df.filter(F.col("topic") == f"{TOPIC_PREFIX}transactions")
    parsed_df = parse_envelopes(topic_df, string_schema(TRANSACTIONS.names)).select(
        *dedupe_keys,
        *[parse_record_field("image", field) for field in TRANSACTIONS],
        F.expr("envelope.op AS cdc_op"),
        F.expr("try_cast(envelope.source.lsn AS BIGINT) AS cdc_lsn"),
        clock_from_millis(F.expr("try_cast(envelope.source.ts_ms AS BIGINT)")).alias(
            "cdc_source_ts"
        ),
        "is_deleted",
        parse_record_field("envelope.before", TRANSACTIONS["amount"]).alias(
            "before_amount"
        ),
        F.expr("envelope.before.status AS before_status"),
    )
    return parsed_df.withColumn("currency", F.upper("currency")).dropDuplicates(
        dedupe_keys
    )
