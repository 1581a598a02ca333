"""Helpers shared by the tests."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources.tables import TABLES, table_path

# Force the large-input plans: a key with a dozen rows counts as skewed, and broadcast joins are disabled.
LARGE_DATA_SETTINGS = {
    "spark.tallyloom.smallInputBytes": "0",
    "spark.tallyloom.broadcastBytes": "0",
    "spark.tallyloom.sliceRows": "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def collect_multiset(data: DataFrame | pa.Table, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, with timestamps in UTC and floats rounded to 12 significant digits."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    column_values = [table[name].to_pylist() for name in columns or table.column_names]
    return Counter(
        tuple(
            float(f"{value:.12g}") if isinstance(value, float) else value
            for value in row
        )
        for row in zip(*column_values, strict=True)
    )


def collect_as_map(df: DataFrame, *columns: str) -> dict:
    """Collect two columns into a dictionary keyed by the first, which must be unique."""
    pairs = list(collect_multiset(df, *columns).elements())
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, key: str) -> dict:
    """Collect rows into a dictionary indexed by the `key` column, which must be unique."""
    records = collect_records(df)
    records_by_key = {row[key]: row for row in records}
    assert len(records_by_key) == len(records)
    return records_by_key


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    """Run a SQL statement in DuckDB, with the input tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{table_path(str(data_dir), name)}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, column order, types and rows match, ignoring row order."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema}\n!=\n{expected.schema}"
    actual_rows = collect_multiset(actual)
    expected_rows = collect_multiset(expected)
    assert (
        actual_rows == expected_rows
    ), f"surplus {list(actual_rows - expected_rows)[:3]}, lacking {list(expected_rows - actual_rows)[:3]}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def simulate_executor_loss(spark: SparkSession) -> None:
    """Discard all shuffle outputs and cached blocks, as if all executors had been replaced."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Delete the latest commit to simulate a crash after a batch is written, so that a restart replays the batch."""
    commits_dir = checkpoint_dir / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
