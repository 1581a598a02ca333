"""Track reconciliation changes and breaks across daily runs."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.models.ledger import KEY
from tallyloom.models.positions import reconcile_runs
from tallyloom.models.scorecard import daily_scorecard
from tallyloom.operators.merge import diff_by_key
from tallyloom.sources.folders import daily_overwrite_writer
from tallyloom.sources.keyed import KeyedTable
from tallyloom.sources.stored import StoredTable

_SCORECARD_SCHEMA = """business_date date, transactions bigint, breaks bigint, break_rate double,
                       amount_at_risk decimal(22, 2), run_date date"""


def update_reconciliation(
    table: KeyedTable, delta_root: str, new_recon: DataFrame, as_of: date
) -> DataFrame:
    """Update the stored reconciliation to match `new_recon` and return the changed rows.

    Each day's delta is written under `delta_root` before it is applied, so a retry returns the same rows
    and leaves the table in the same state.
    """
    label = as_of.isoformat()
    delta = StoredTable(table.spark, f"{delta_root}/{label}").replace(
        diff_by_key(table.read(), new_recon, KEY), label
    )
    table.upsert(delta.select(*KEY, "new.*"), label, remove_if=F.isnull("break_type"))
    diff_cols = [
        f"{side}.{name} AS {side}_{name}"
        for name in ("break_type", "amount_at_risk")
        for side in ("old", "new")
    ]
    return delta.selectExpr(*KEY, "change_kind", *diff_cols)


def store_run_scorecards(
    path: str, changes: DataFrame, lines: DataFrame, first_run: date, last_run: date
) -> None:
    """Write the scorecard as of each daily run in the range, overwriting only those `run_date` partitions."""
    scorecards = daily_scorecard(
        reconcile_runs(changes, lines, first_run, last_run), within=["run_date"]
    )
    daily_overwrite_writer(scorecards, "run_date").parquet(path)


def read_restatements(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored scorecards and add each business date's change in breaks since the previous day's run."""
    previous_run = (
        Window.partitionBy("business_date")
        .orderBy(F.unix_date("run_date"))
        .rangeBetween(-1, -1)
    )
    breaks_change = (F.col("breaks") - F.sum("breaks").over(previous_run)).alias(
        "breaks_change"
    )
    scorecards = spark.read.schema(_SCORECARD_SCHEMA).parquet(path)
    return scorecards.select(
        "run_date", *scorecards.drop("run_date").columns, breaks_change
    )


def update_break_register(
    register: KeyedTable,
    changes: DataFrame,
    lines: DataFrame,
    first_run: date,
    last_run: date,
) -> None:
    """Upsert the breaks from all unprocessed daily runs up to `last_run` into the register.

    An empty register starts at `first_run`. Entries can be re-aggregated, so any number of runs takes one pass.
    """
    processed_runs = [date.fromisoformat(label) for label in register.labels()]
    start_date = (
        max(processed_runs) + timedelta(days=1) if processed_runs else first_run
    )
    if start_date > last_run:
        return

    breaks = reconcile_runs(changes, lines, start_date, last_run).filter("is_break")
    entries = breaks.selectExpr(
        *KEY,
        "run_date AS first_seen",
        "run_date AS last_seen",
        "1 AS runs_open",
        "break_type AS first_break_type",
        "break_type AS last_break_type",
        "amount_at_risk",
    )
    if processed_runs:
        entries = entries.unionByName(register.read().select(*entries.columns))
    merged = entries.groupBy(*KEY).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("runs_open").cast("int").alias("runs_open"),
        F.min_by("first_break_type", "first_seen").alias("first_break_type"),
        F.max_by("last_break_type", "last_seen").alias("last_break_type"),
        F.max_by("amount_at_risk", "last_seen").alias("amount_at_risk"),
    )
    derived_cols = {
        "cleared_on": F.when(F.col("last_seen") < last_run, F.date_add("last_seen", 1)),
        "reopened": F.expr("runs_open <= datediff(last_seen, first_seen)"),
    }
    # Skip entries that cleared before these runs and did not reopen; their stored rows are already up to date.
    updates = merged.filter(F.col("last_seen") >= start_date - timedelta(days=1))
    register.upsert(updates.withColumns(derived_cols), label=last_run.isoformat())
