"""Data quality checks. Each check can return its violations, and `run_checks` counts failures for a whole suite."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.skew import join_lookup


@dataclass(frozen=True)
class RowCheck:
    """A check evaluated independently for each row. Row checks on the same table share a scan."""

    name: str
    column: str
    broken: Column

    def offenders(self, df: DataFrame) -> DataFrame:
        """Return the rows that fail the check."""
        return df.filter(self.broken)


class ValueCheck(RowCheck):
    """A check that reads only its own column (none for '*'), so it can be evaluated once per distinct value."""


@dataclass(frozen=True)
class TableCheck:
    """A check across multiple rows or tables. Each row returned by `offenders` counts as one failure."""

    name: str
    column: str
    offenders: Callable[[DataFrame], DataFrame]


class UniqueCheck(TableCheck):
    """A uniqueness check whose row counts per value are reused to evaluate the column's `ValueCheck`s."""


Check = RowCheck | TableCheck


def not_null(column: str, name: str = "not_null") -> RowCheck:
    """Check that the column is not null. Empty strings pass."""
    return ValueCheck(name, column, F.isnull(column))


def accepted_values(
    column: str, values: Sequence[str], name: str = "accepted_values"
) -> RowCheck:
    """Check that the column exactly matches one of `values`. Nulls pass."""
    return ValueCheck(name, column, ~F.col(column).isin(*values))


def positive(column: str) -> RowCheck:
    """Check that the column is greater than zero. Nulls pass."""
    return ValueCheck("positive", column, F.col(column) <= 0)


def unique(column: str) -> TableCheck:
    """Check that non-null values are unique. Violations are the duplicate values, with their `count`."""
    return UniqueCheck("unique", column, lambda df: _find_duplicates(df, column))


def one_current(key: str, current_flag: str = "is_current") -> TableCheck:
    """Check that each key in a history table has at most one current version."""
    return TableCheck(
        "one_current",
        key,
        lambda df: _find_duplicates(df.filter(F.col(current_flag)), key),
    )


def relationships(column: str, parent_df: DataFrame) -> TableCheck:
    """Check referential integrity: every non-null value must exist in the same column of `parent_df`."""

    def find_orphans(df: DataFrame) -> DataFrame:
        unmatched_df = join_lookup(
            df.dropna(subset=[column]),
            parent_df.select(column).distinct(),
            [column],
            "left_anti",
        )
        return unmatched_df.select(*df.columns)

    return TableCheck("relationship", column, find_orphans)


def _find_duplicates(
    df: DataFrame, column: str, rules: Sequence[RowCheck] = ()
) -> DataFrame:
    """Return values that are duplicated or violate any of `rules`, with their `count`."""
    return (
        df.groupBy(column)
        .count()
        .filter(_is_duplicate(column) | _violates_any_rule(rules))
    )


def _is_duplicate(column: str) -> Column:
    return F.isnotnull(column) & (F.col("count") > 1)


def _violates_any_rule(rules: Sequence[RowCheck]) -> Column:
    return reduce(or_, [rule.broken for rule in rules], F.lit(False))


def find_rule_violations(df: DataFrame, rules: Sequence[RowCheck]) -> DataFrame:
    """Return each row once per violated rule, adding the rule's column as `column_name` and its name as `rule`."""
    violations = [
        F.when(
            rule.broken,
            F.struct(
                F.lit(rule.column).alias("column_name"), F.lit(rule.name).alias("rule")
            ),
        )
        for rule in rules
    ]
    return df.select("*", F.inline(F.array_compact(F.array(*violations))))


def run_checks(model: str, df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Run a model's checks and return one row each: `model`, `check_name`, `column_name`, `failures` and `passed`."""
    unique_check = next(
        (check for check in checks if isinstance(check, UniqueCheck)), None
    )

    def is_key_value_check(check: Check) -> bool:
        return (
            unique_check is not None
            and isinstance(check, ValueCheck)
            and check.column in (unique_check.column, "*")
        )

    row_checks = [
        check
        for check in checks
        if isinstance(check, RowCheck) and not is_key_value_check(check)
    ]
    count_dfs = [_count_row_failures(df, row_checks)] if row_checks else []
    count_dfs += (
        [
            _count_key_failures(
                df, unique_check, list(filter(is_key_value_check, checks))
            )
        ]
        if unique_check
        else []
    )
    count_dfs += [
        check.offenders(df).agg(
            F.array(_check_result_struct(check, F.count("*"))).alias("outcomes")
        )
        for check in checks
        if isinstance(check, TableCheck) and check is not unique_check
    ]
    results_df = reduce(DataFrame.unionByName, count_dfs).select(
        F.lit(model).alias("model"), F.inline("outcomes")
    )
    return results_df.withColumn("passed", F.expr("failures = 0"))


def _count_row_failures(df: DataFrame, rules: Sequence[RowCheck]) -> DataFrame:
    """Count failures per rule. The filter only serves to skip Parquet row groups and pages with no violations."""
    results = [_check_result_struct(rule, F.count_if(rule.broken)) for rule in rules]
    return df.filter(_violates_any_rule(rules)).agg(F.array(*results).alias("outcomes"))


def _count_key_failures(
    df: DataFrame, unique_check: UniqueCheck, rules: Sequence[RowCheck]
) -> DataFrame:
    results = [
        _check_result_struct(
            rule, F.coalesce(F.sum(F.when(rule.broken, F.col("count"))), F.lit(0))
        )
        for rule in rules
    ]
    unique_result = _check_result_struct(
        unique_check, F.count_if(_is_duplicate(unique_check.column))
    )
    return _find_duplicates(df, unique_check.column, rules).agg(
        F.array(*results, unique_result).alias("outcomes")
    )


def _check_result_struct(check: Check, failures: Column) -> Column:
    return F.struct(
        F.lit(check.name).alias("check_name"),
        F.lit(check.column).alias("column_name"),
        failures.alias("failures"),
    )
