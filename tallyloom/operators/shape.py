"""Schema contracts that validate the columns, types and not-null constraints of tables with downstream consumers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class SchemaDrift:
    """The differences between a table and its schema contract."""

    missing: tuple[str, ...] = ()
    extra: tuple[str, ...] = ()
    retyped: tuple[str, ...] = ()
    with_nulls: tuple[str, ...] = ()
    null_rows: int = 0

    def __bool__(self) -> bool:
        return bool(self.missing or self.extra or self.retyped or self.null_rows)

    def __str__(self) -> str:
        violations = {
            "missing columns": self.missing,
            "extra columns": self.extra,
            "retyped columns": self.retyped,
            f"nulls in {self.null_rows} rows": self.with_nulls,
        }
        return "; ".join(
            f"{violation}: {', '.join(columns)}"
            for violation, columns in violations.items()
            if columns
        )


class SchemaContractError(Exception):
    """Raised when a table violates its schema contract. The message lists the offending columns."""

    def __init__(self, drift: SchemaDrift):
        super().__init__(drift)
        self.drift = drift


@dataclass(frozen=True)
class SchemaContract:
    """The exact column names and types a table must have, and the columns that must not be null."""

    schema: StructType
    required: tuple[str, ...] = ()

    def drift(self, df: DataFrame) -> SchemaDrift:
        """Compare `df` against the contract. Counting nulls takes one scan of the required columns."""
        expected = {field.name: field.dataType for field in self.schema}
        actual = {field.name: field.dataType for field in df.schema}
        null_checks = {
            name: f"`{name}` IS NULL" for name in self.required if name in actual
        }
        any_null = " OR ".join(null_checks.values()) or "false"
        null_rows, *null_counts = df.selectExpr(
            *[f"count_if({check})" for check in (any_null, *null_checks.values())]
        ).first()
        return SchemaDrift(
            missing=tuple(name for name in expected if name not in actual),
            extra=tuple(name for name in actual if name not in expected),
            retyped=tuple(
                name
                for name in expected
                if name in actual and actual[name] != expected[name]
            ),
            with_nulls=tuple(
                name
                for name, count in zip(null_checks, null_counts, strict=True)
                if count
            ),
            null_rows=null_rows,
        )

    def enforce(self, df: DataFrame) -> DataFrame:
        """Return `df` unchanged, or raise `SchemaContractError`. Columns are never cast, added or dropped to conform."""
        drift = self.drift(df)
        if drift:
            raise SchemaContractError(drift)
        return df
