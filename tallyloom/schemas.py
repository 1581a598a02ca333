"""Schemas and allowed values for the payments data."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
LONG = LongType()
DATE = DateType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(12, 2)
MONEY_TOTAL = DecimalType(22, 2)

# A table's CDC topic is this prefix followed by the table name.
TOPIC_PREFIX = "payments.public."

# The values that the source database and the change feed allow.
OPERATIONS = ("r", "c", "u", "d")
TIERS = ("standard", "plus", "business")
ACCOUNT_STATUSES = ("active", "frozen", "closed")
INACTIVE_STATUSES = ("frozen", "closed")
TRANSACTION_STATUSES = ("pending", "succeeded", "failed", "refunded")
CAPTURED_STATUSES = ("succeeded", "refunded")


def layout(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ACCOUNTS = layout(
    account_id=LONG,
    customer_name=TEXT,
    email=TEXT,
    country=TEXT,
    tier=TEXT,
    status=TEXT,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
)

TRANSACTIONS = layout(
    transaction_id=TEXT,
    account_id=LONG,
    amount=MONEY,
    currency=TEXT,
    status=TEXT,
    merchant_category=TEXT,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
)

CHANGE_MESSAGES = layout(
    topic=TEXT,
    partition_no=IntegerType(),
    log_offset=LONG,
    message_key=TEXT,
    message_value=TEXT,
    record_ts=TIMESTAMP,
)

CDC_EVENTS = layout(
    record=TEXT, file_name=TEXT, file_row_number=LONG, loaded_at=TIMESTAMP
)

# The processor's CSV columns, in file order.
SETTLEMENT_LINE = layout(
    settlement_id=TEXT,
    transaction_id=TEXT,
    amount=MONEY,
    currency=TEXT,
    fee=MONEY,
    settled_at=TIMESTAMP,
    batch_date=DATE,
)

SETTLEMENTS = StructType(
    [*SETTLEMENT_LINE, *layout(file_name=TEXT, loaded_at=TIMESTAMP)]
)

REFUND_RECORDS = layout(
    refund_id=LONG,
    transaction_id=TEXT,
    amount=MONEY,
    currency=TEXT,
    batch_date=DATE,
    file_name=TEXT,
    loaded_at=TIMESTAMP,
)

FILE_BODIES = layout(file_name=TEXT, body=TEXT, arrived_at=TIMESTAMP)

REJECTED_FILES = layout(
    file_kind=TEXT,
    file_name=TEXT,
    line_count=LONG,
    bad_lines=LONG,
    first_bad_line=LONG,
    reason=TEXT,
)

RECONCILIATION = layout(
    transaction_id=TEXT,
    account_id=LONG,
    ledger_status=TEXT,
    currency=TEXT,
    ledger_amount=MONEY,
    settled_amount=MONEY,
    settlement_count=LONG,
    transaction_date=DATE,
    batch_date=DATE,
    business_date=DATE,
    break_type=TEXT,
    is_break=BooleanType(),
    amount_at_risk=MONEY,
)
