"""Generate a small payments dataset full of edge cases: ties, nulls, duplicates, erratic timestamps and hot keys.

All names, addresses and corrupted records are synthetic test data.
"""

import csv
import io
import json
import random
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyloom.period import EXTRACT_LSN
from tallyloom.schemas import SETTLEMENT_LINE, TOPIC_PREFIX
from tallyloom.sources.tables import TABLES, table_path

PRICES = ["5.00", "5.00", "5.00", "10.00", "10.00", "0.01", "19.99", "2.50", "1234.56"]
CURRENCIES = ["USD", "USD", "USD", "USD", "usd", "EUR", " usd", ""]
STATUSES = (
    ["succeeded"] * 5 + ["refunded"] * 2 + ["pending", "pending", "failed", "Succeeded"]
)
NUM_TRANSACTIONS = 400
NUM_ACCOUNTS = 40


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[dict]]) -> Path:
    """Write all input tables to a data directory. Tables missing from `tables` are written empty."""
    for name in TABLES:
        write_rows(Path(table_path(str(data_dir), name)), name, tables.get(name, []))
    return data_dir


def write_rows(path: Path, table: str, rows: Sequence[dict]) -> None:
    """Write one Parquet file with the schema of an input table."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table])), path
    )


class EdgeCaseDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self) -> dict[str, list[dict]]:
        events = [self.raw_event(number) for number in range(2_000)]
        lines = [self.raw_line() for _ in range(450)]
        messages = [self.message(offset) for offset in range(300)]
        reloaded_lines = [
            {**line, "loaded_at": self.moment()}
            for line in self.random.sample(lines, 30)
        ]
        events[0]["loaded_at"] = lines[0]["loaded_at"] = datetime(
            2026, 3, 29, 6, tzinfo=UTC
        )
        return {
            "cdc_events": events + self.random.sample(events, 60),
            "settlements": lines + reloaded_lines + self.random.sample(lines, 10),
            "change_messages": messages + self.random.sample(messages, 10),
            "cdc_files": [self.change_file(number) for number in range(20)],
            "settlement_files": [self.settlement_file(number) for number in range(20)],
            "source_accounts": [
                self.stored(self.account(number)) for number in range(NUM_ACCOUNTS - 3)
            ],
            "source_transactions": [
                self.stored(self.transaction(number)) for number in range(20, 1_500)
            ],
            "refund_records": [self.refund() for _ in range(120)] * 2,
        }

    def sometimes(self, probability: float) -> bool:
        return self.random.random() < probability

    def moment(self) -> datetime:
        """Return a random timestamp, biased towards the last week and times at or near business rule cutoffs."""
        day = self.random.randint(self.pick([1, 21]), 29)
        offset_micros = self.pick(
            [0, 0, 1, -1, 1_000, 1_800_000_000, self.random.randrange(3_600_000_000)]
        )
        return datetime(
            2026, 3, day, self.pick([0, 2, 5, 6, 6, 7, 18]), tzinfo=UTC
        ) + timedelta(microseconds=offset_micros)

    def time_text(self) -> str:
        tz = timezone(timedelta(minutes=self.pick([0, 0, 330, -480])))
        return self.moment().astimezone(tz).isoformat()

    def skewed(self, num_keys: int) -> int:
        return 0 if self.sometimes(1 / 3) else self.random.randrange(num_keys)

    def account(self, number: int) -> dict:
        return {
            "account_id": 2**33 + number,
            "customer_name": self.pick(["Ada", "ada", 'Zoë "Z"\t', ""]),
            "email": self.pick(
                [f"u{number}@x.invalid"] * 25 + [f" U{number + 1}@X.invalid", "", " "]
            ),
            "country": self.pick(["US", "US", "NA"]),
            "tier": self.pick(["standard"] * 4 + ["plus", "gold"]),
            "status": self.pick(["active"] * 4 + ["frozen", "closed", "dormant"]),
            "created_at": self.time_text(),
            "updated_at": self.time_text(),
        }

    def transaction(self, number: int) -> dict:
        return {
            "transaction_id": f"tx-{number}",
            "account_id": 2**33 + self.skewed(NUM_ACCOUNTS + 3),
            "amount": self.pick(PRICES),
            "currency": self.pick(CURRENCIES),
            "status": self.pick(STATUSES),
            "merchant_category": self.pick(["market", "tickets, events", ""]),
            "created_at": (
                self.time_text()
                if number < NUM_TRANSACTIONS
                else "2026-03-21T23:59:59.999999Z"
            ),
            "updated_at": self.time_text(),
        }

    def stored(self, row: dict) -> dict:
        timestamps = {
            name: datetime.fromisoformat(row[name])
            for name in ("created_at", "updated_at")
        }
        return {**row, **timestamps, "amount": Decimal(row.get("amount", 0))}

    def damaged(self, fields: dict) -> dict:
        edge_case_values = {
            "amount": ["n/a", "1,5", "-5.00", "0", "4.995", 5.005, "99999999999"],
            "account_id": ["unknown", str(fields.get("account_id"))],
            "created_at": ["never", "2026-03-08T02:30:00", "2026-02-30T00:00:00Z"],
            "__deleted": ["TRUE", True, "yes"],
        }
        retained_fields = {
            name: value for name, value in fields.items() if not self.sometimes(0.02)
        }
        return {
            name: (
                self.pick([None, *edge_case_values.get(name, [])])
                if self.sometimes(0.05)
                else retained_fields[name]
            )
            for name in retained_fields
        }

    def image(self, table: str) -> dict:
        if table == "accounts":
            return self.account(self.skewed(NUM_ACCOUNTS))
        return self.transaction(self.skewed(NUM_TRANSACTIONS))

    def table(self) -> str:
        return self.pick(
            ["transactions"] * 13 + ["accounts"] * 6 + ["transactions_archive"]
        )

    def position(self) -> dict:
        return {
            "lsn": EXTRACT_LSN + self.random.randint(-60, 60),
            "ts_ms": int(self.moment().timestamp() * 1000),
        }

    def record(self, table: str) -> str:
        operation = self.pick("rcuuuuuudx")
        position = self.position()
        extra_fields = {
            "__op": operation,
            "__table": table,
            "__lsn": position["lsn"],
            "__source_ts_ms": position["ts_ms"],
            "__deleted": str(operation == "d").lower(),
            "channel": self.pick(["web", "app"]),
            self.pick(["extra", ":12", 'a":"b']): self.pick(
                [{"a": [1]}, [], True, 1.5, -3, 0, '":', "x\\"]
            ),
        }
        separators = self.pick([(",", ":"), (", ", ": ")])
        return json.dumps(
            self.damaged({**self.image(table), **extra_fields}), separators=separators
        )

    def landed_name(self, table: str, first_offset: int) -> str:
        topic = TOPIC_PREFIX + table
        return f"cdc/{topic}/dt=2026-03-03/hr=00/{topic}+{self.pick([0, 0, 0, 1])}+{first_offset:010d}.json"

    def raw_event(self, number: int) -> dict:
        table = self.table()
        record = self.record(table)
        return {
            "record": (
                self.pick([None, "[]", "null", "", record[:40], record * 2])
                if self.sometimes(0.02)
                else record
            ),
            "file_name": (
                f"stray{number}"
                if self.sometimes(0.01)
                else self.landed_name(table, 3_000 + number // 5 * 5)
            ),
            "file_row_number": number % 5 + 1,
            "loaded_at": self.moment(),
        }

    def message(self, offset: int) -> dict:
        table = self.table()
        operation = self.pick("cuuudt")
        envelope = {
            "before": (
                self.damaged(self.image(table))
                if operation in "ud"
                else self.pick([None, "none", []])
            ),
            "after": (
                self.damaged(self.image(table))
                if operation in "cu"
                else self.pick([None, 7])
            ),
            "source": self.damaged(
                {"table": table, **self.position(), "lsn": EXTRACT_LSN + offset - 50}
            ),
            "op": operation,
        }
        value = json.dumps(self.damaged(envelope))
        return {
            "topic": self.pick(
                [TOPIC_PREFIX] * 18 + ["payments_public_", f"trial.{TOPIC_PREFIX}"]
            )
            + table,
            "partition_no": offset % 2,
            "log_offset": offset // 2,
            "message_value": (
                self.pick([None, value[:-1], f"[{value}]"])
                if self.sometimes(0.05)
                else value
            ),
            "record_ts": datetime(2026, 3, 29, 22, tzinfo=UTC)
            + timedelta(minutes=offset),
        }

    def line(self) -> dict:
        number = (
            self.skewed(NUM_TRANSACTIONS + 100)
            if self.sometimes(0.3)
            else self.random.randrange(NUM_TRANSACTIONS + 100)
        )
        fields = {
            "settlement_id": f"s{self.random.randrange(3_000)}",
            "transaction_id": self.pick(
                [f"tx-{number}"] * 20 + [f" TX{number}", " - ", 'see "note", page 2']
            ),
            "amount": Decimal(self.pick([*PRICES, "-5.00", "-10.00"])),
            "currency": self.pick(CURRENCIES),
            "fee": Decimal(self.pick(["0.44", "0.45", "0.59", "0.16"])),
            "settled_at": self.moment(),
            "batch_date": self.moment().date(),
        }
        return {
            name: None if self.sometimes(0.04) else value
            for name, value in fields.items()
        }

    def raw_line(self) -> dict:
        return {
            **self.line(),
            "file_name": f"settlements/{self.pick('abc')}.csv",
            "loaded_at": self.moment(),
        }

    def refund(self) -> dict:
        return {
            **self.raw_line(),
            "refund_id": self.pick([None, *range(2**33, 2**33 + 200)]),
        }

    def body(self, lines: list[str]) -> str:
        line_ending = self.pick(["\n", "\r\n"])
        return line_ending.join(lines) + self.pick([line_ending, ""])

    def change_file(self, number: int) -> dict:
        table = self.table()
        lines = [self.record(table) for _ in range(self.random.randrange(12))]
        lines.insert(
            len(lines) // 2,
            self.pick(["", "  ", "7", "null", '{"a":1} x', '{"cut":', "", ""]),
        )
        return {
            "file_name": self.landed_name(table, number),
            "body": self.body(lines),
            "arrived_at": self.moment(),
        }

    def settlement_file(self, number: int) -> dict:
        buffer = io.StringIO()
        writer = csv.writer(
            buffer, quoting=self.pick([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        )
        writer.writerows(
            [
                SETTLEMENT_LINE.names,
                *(self.line().values() for _ in range(self.random.randrange(8))),
            ]
        )
        lines = buffer.getvalue().splitlines()
        edge_case_line = self.pick(
            ["", "", ",,,,,,", " ", "a,b,,,,,,", 'a,b,"1,5",,,,', ",,,,,,2026-02-30"]
        )
        lines.insert(len(lines) // 2, edge_case_line)
        name = self.pick(["batch", "_late", "a b+c%20#", "../up", "naïve:[1]"])
        return {
            "file_name": f"settlements/{name}{number}.csv",
            "body": self.body(lines),
            "arrived_at": self.moment(),
        }
