"""Builders for synthetic input rows. Unspecified fields use default values."""

import json
from collections.abc import Iterable
from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyloom import schemas
from tallyloom.runtime import create_summary_df

_ROW_NUMBERS = count(1)


def day(day_of_month: int) -> date:
    return date(2026, 3, day_of_month)


def naive_datetime(day_of_month: int, *time_of_day: int) -> datetime:
    return datetime(2026, 3, day_of_month, *time_of_day)


def utc_datetime(day_of_month: int, *time_of_day: int) -> datetime:
    return naive_datetime(day_of_month, *time_of_day).replace(tzinfo=UTC)


def money(text: str | None) -> Decimal | None:
    return None if text is None else Decimal(text)


def build_raw_row(
    table: str, record: str | None, loaded: datetime = utc_datetime(1), file: str = "a"
) -> dict:
    file_name = f"cdc/{schemas.TOPIC_PREFIX}{table}/{file}.json"
    return {
        "record": record,
        "file_name": file_name,
        "file_row_number": next(_ROW_NUMBERS),
        "loaded_at": loaded,
    }


def build_cdc_event(
    table: str,
    lsn: int | None,
    committed: datetime | None = utc_datetime(1),
    deleted: bool = False,
    loaded: datetime = utc_datetime(1),
    file: str = "a",
    **fields: object,
) -> dict:
    cdc_metadata = {
        "__op": "d" if deleted else "u",
        "__lsn": lsn,
        "__source_ts_ms": committed and round(committed.timestamp() * 1000),
        "__deleted": str(deleted).lower(),
    }
    return build_raw_row(
        table,
        json.dumps({**fields, **cdc_metadata}, default=datetime.isoformat),
        loaded,
        file,
    )


def transaction(
    transaction_id: str | None, lsn: int | None = 1, **overrides: object
) -> dict:
    defaults = {
        "account_id": 1,
        "amount": "10.00",
        "currency": "USD",
        "status": "succeeded",
        "merchant_category": "market",
        "created_at": utc_datetime(8, 12),
        "updated_at": utc_datetime(8, 12),
    }
    return build_cdc_event(
        "transactions", lsn, transaction_id=transaction_id, **{**defaults, **overrides}
    )


def account(account_id: int | None, lsn: int | None = 1, **overrides: object) -> dict:
    defaults = {
        "customer_name": "Ada",
        "email": f"{account_id}@x.invalid",
        "country": "US",
        "tier": "standard",
        "status": "active",
        "created_at": utc_datetime(1),
        "updated_at": utc_datetime(1),
    }
    return build_cdc_event(
        "accounts", lsn, account_id=account_id, **{**defaults, **overrides}
    )


def line(
    transaction_id: str | None, amount: str | None = "10.00", **overrides: object
) -> dict:
    defaults = {
        "settlement_id": f"s{next(_ROW_NUMBERS)}",
        "currency": "USD",
        "fee": Decimal("0.59"),
        "settled_at": utc_datetime(9, 2),
        "batch_date": day(8),
        "file_name": "settlements/a.csv",
        "loaded_at": utc_datetime(9, 3),
    }
    return {
        **defaults,
        "transaction_id": transaction_id,
        "amount": money(amount),
        **overrides,
    }


def message(
    offset: int,
    value: dict | str | None,
    topic: str = "payments.public.transactions",
    **overrides,
) -> dict:
    payload = json.dumps(value) if isinstance(value, dict) else value
    defaults = {
        "topic": topic,
        "partition_no": 0,
        "log_offset": offset,
        "record_ts": utc_datetime(8, 2, 30),
    }
    return {**defaults, "message_value": payload, **overrides}


def create_events_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_summary_df(spark, list(rows), schemas.CDC_EVENTS)


def create_settlements_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_summary_df(spark, list(rows), schemas.SETTLEMENTS)


def frame(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return create_summary_df(
        spark, [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
