"""CDC feed audits for schema drift and for duplicate, out-of-order or missing changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, VariantType

from tallyloom.functions.labels import concat_matching_labels
from tallyloom.functions.times import to_utc_date
from tallyloom.models.staging import (
    PRIMARY_KEYS,
    stage_deliveries,
    topic_from_file_name,
    with_source_table,
)
from tallyloom.operators.changes import (
    DELIVERY_ORDER,
    get_latest_records,
    filter_valid_changes,
)
from tallyloom.operators.ordered import with_window_measures, lag, running_min
from tallyloom.operators.records import with_json_object
from tallyloom.operators.skew import join_lookup
from tallyloom.runtime import materialize
from tallyloom.schemas import TEXT
from tallyloom.sources.landing import with_offset_columns

# Maps the first character of a JSON value to its type. Any other character indicates a number.
_JSON_TYPES = {
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
    "{": "object",
    "[": "array",
}

# Match values that can be masked without changing a record's field names, types or validity. In JSON, a quote
# that follows a letter or digit always closes a string, so these patterns never match inside one.
_PLAIN_STRING_VALUE = r'"(?<=\w"): ?"[^"\\\x00-\x1f]*+"'
_LEADING_DIGITS = r'"(?<=\w"): ?-?[1-9]\d*+'

_OFFSETS_PER_BLOCK = 4_096


def field_drift(raw_events: DataFrame) -> DataFrame:
    """Return the frequency and first and last load times of each top-level field and JSON type per topic.

    Masking values reduces the records to a few templates, so they are counted by template and only those are parsed.
    """
    template = F.regexp_replace(
        F.regexp_replace("record", _PLAIN_STRING_VALUE, '":""'), _LEADING_DIGITS, '":1'
    )
    templates = raw_events.groupBy(
        F.array(topic_from_file_name()).alias("topic"), template.alias("outline")
    ).agg(
        F.count("*").alias("records"),
        F.min("loaded_at").alias("first"),
        F.max("loaded_at").alias("last"),
    )
    parsed = with_json_object(
        templates, "outline", MapType(TEXT, VariantType()), "fields"
    ).filter("fields IS NOT NULL")
    when_clauses = " ".join(
        f"WHEN '{first_char}' THEN '{name}'" for first_char, name in _JSON_TYPES.items()
    )
    type_expr = f"CASE left(coalesce(to_json(field.value), 'null'), 1) {when_clauses} ELSE 'number' END"
    fields_expr = f"transform(map_entries(fields), field -> struct(field.key AS field_name, {type_expr} AS json_type))"
    record_schemas = materialize(
        parsed.withColumn("fields", F.array_distinct(F.expr(fields_expr))).drop(
            "outline"
        )
    )

    field_stats = (
        record_schemas.select("*", F.inline("fields"))
        .groupBy("topic", "field_name", "json_type")
        .agg(
            F.sum("records").alias("record_count"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
    )
    topic_counts = record_schemas.groupBy("topic").agg(
        F.sum("records").alias("topic_records")
    )
    # The topic is wrapped in an array to make the join null-safe.
    return join_lookup(field_stats, topic_counts, ["topic"]).selectExpr(
        "topic[0] AS topic",
        "field_name",
        "json_type",
        "record_count",
        "record_count / topic_records AS record_share",
        "first AS first_loaded_at",
        "last AS last_loaded_at",
    )


def delivery_audit(raw_events: DataFrame) -> DataFrame:
    """Count total, invalid, new, duplicate and out-of-order deliveries per table and load date."""
    # A change's arrival time is that of its first delivery. Invalid rows are aggregated per table and load date.
    is_valid = F.expr("row_key IS NOT NULL AND cdc_lsn IS NOT NULL")
    arrivals = (
        stage_deliveries(raw_events)
        .groupBy(
            "source_table",
            F.when(is_valid, F.col("row_key")).alias("row_key"),
            F.when(is_valid, F.bitwise_not("cdc_lsn")).alias("newest_first"),
            F.when(~is_valid, to_utc_date("loaded_at")).alias("invalid_on"),
        )
        .agg(
            F.min("loaded_at").alias("loaded_at"),
            F.count_if(~is_valid).alias("invalid"),
        )
    )
    windowed = with_window_measures(
        arrivals,
        ["source_table", "row_key"],
        ["newest_first"],
        first_arrival=running_min("loaded_at"),
    )
    changes = windowed.selectExpr(
        "source_table",
        "loaded_at",
        "invalid",
        "invalid = 0 AS is_new",
        "invalid = 0 AND first_arrival < loaded_at AS is_overtaken",
    )
    # Delivery counts don't need the payload, so this second scan reads two small columns and skips parsing.
    deliveries = with_source_table(raw_events).selectExpr(
        "source_table", "loaded_at", "true AS is_delivery", "0 AS invalid"
    )
    daily_counts = (
        changes.unionByName(deliveries, allowMissingColumns=True)
        .groupBy("source_table", to_utc_date("loaded_at").alias("load_date"))
        .agg(
            F.count_if("is_delivery").alias("deliveries"),
            F.sum("invalid").alias("invalid"),
            F.count_if("is_new").alias("new_changes"),
            F.count_if("is_overtaken").alias("out_of_order"),
        )
    )
    count_exprs = [
        "deliveries",
        "invalid",
        "new_changes",
        "deliveries - invalid - new_changes AS redeliveries",
    ]
    return daily_counts.selectExpr(
        "source_table", "load_date", *count_exprs, "out_of_order"
    )


def conflicting_deliveries(changes: DataFrame, table_name: str) -> DataFrame:
    """Find a table's staged changes that were delivered with conflicting payloads, and list the differing columns."""
    key_cols = [PRIMARY_KEYS[table_name], "cdc_lsn"]
    payload_cols = [
        name for name in changes.columns if name not in (*key_cols, *DELIVERY_ORDER)
    ]
    variants = (
        filter_valid_changes(changes, key_cols[:1])
        .groupBy(*key_cols, *payload_cols)
        .agg(F.count("*").alias("deliveries"), F.max("file_name").alias("file_name"))
    )
    diff_exprs = {
        name: F.expr(
            f"min({name}) != max({name}) OR count({name}) NOT IN (0, count(*))"
        )
        for name in payload_cols
    }
    variant_stats = variants.groupBy(
        F.col(key_cols[0]).cast("string").alias("row_key"), "cdc_lsn"
    ).agg(
        F.sum("deliveries").alias("deliveries"),
        F.count("*").alias("variants"),
        concat_matching_labels(diff_exprs).alias("differing_columns"),
        F.max("file_name").alias("winning_file_name"),
    )
    return variant_stats.filter("variants > 1").select(
        F.lit(table_name).alias("source_table"), "*"
    )


def landing_offset_gaps(raw_events: DataFrame) -> DataFrame:
    """Find ranges of missing broker offsets between those present in the raw table.

    Offsets are bucketed into fixed-width blocks, so the window only has to process block boundaries.
    """
    offsets = with_offset_columns(raw_events).withColumnRenamed("log_offset", "offset")
    partition_cols = ["topic", "partition_no"]
    blocks = (
        offsets.groupBy(
            *partition_cols, F.expr(f"offset div {_OFFSETS_PER_BLOCK} AS block")
        )
        .agg(
            F.expr(
                "sort_array(collect_set(offset) FILTER (WHERE partition_no IS NOT NULL)) AS present"
            )
        )
        .filter("array_size(present) > 0")
        .selectExpr(
            *partition_cols,
            "block",
            "filter(present, (offset, at) -> NOT get(present, at - 1) <=> offset - 1) AS run_starts",
            "filter(present, (offset, at) -> NOT get(present, at + 1) <=> offset + 1) AS run_ends",
        )
    )
    windowed = with_window_measures(
        blocks, partition_cols, ["block"], end_before=lag(F.element_at("run_ends", -1))
    )
    runs = windowed.select("*", F.posexplode("run_starts").alias("at", "run_start"))
    previous_run_end = "coalesce(get(run_ends, at - 1), end_before)"
    gaps = runs.selectExpr(
        *partition_cols,
        f"{previous_run_end} + 1 AS gap_start",
        "run_start - 1 AS gap_end",
    )
    return gaps.withColumn("missing_count", F.expr("gap_end - gap_start + 1")).filter(
        "missing_count > 0"
    )


def before_image_gaps(messages: DataFrame) -> DataFrame:
    """Find parsed messages whose before image differs from the previous after image, indicating a lost change."""
    key = ["transaction_id"]
    payload_cols = ["cdc_op", "amount", "status", "before_amount", "before_status"]
    changes = get_latest_records(
        filter_valid_changes(messages, key),
        [*key, "cdc_lsn"],
        ["partition_no", "log_offset"],
    )
    windowed = with_window_measures(
        changes.select(*key, "cdc_lsn", *payload_cols),
        key,
        ["cdc_lsn"],
        previous_lsn=lag("cdc_lsn"),
        previous_amount=lag("amount"),
        previous_status=lag("status"),
    )
    return (
        windowed.filter("cdc_op IN ('u', 'd') AND previous_lsn IS NOT NULL")
        .filter(
            "before_amount IS DISTINCT FROM previous_amount OR before_status IS DISTINCT FROM previous_status"
        )
        .select(
            *key,
            "cdc_lsn",
            "previous_lsn",
            "previous_amount",
            "before_amount",
            "previous_status",
            "before_status",
        )
    )
