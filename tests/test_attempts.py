"""Test incremental staging of the change log across attempts of the daily job."""

from pathlib import Path

from tallyloom.models.books import ModelBuilder
from tallyloom.plans.attempts import DailyRunJob
from tallyloom.sources.tables import raw_table
from tests.builders import (
    account,
    day,
    create_events_df,
    utc_datetime,
    line,
    create_settlements_df,
    transaction,
)
from tests.support import assert_same_rows, collect_multiset


def test_attempt_stages_only_changed_days_and_reads_data_as_of_run_time(
    spark, tmp_path
):
    data_dir = f"{tmp_path}/data"
    run_days = range(9, 13)
    settlement_lines = [
        line("kept", batch_date=day(run_day - 1), loaded_at=utc_datetime(run_day, 3))
        for run_day in run_days
    ]
    raw_table(spark, data_dir, "settlements").append(
        create_settlements_df(spark, settlement_lines)
    )
    changes = [
        *[
            account(run_day, loaded=utc_datetime(run_day, 5, 50))
            for run_day in run_days
        ],
        transaction("kept", loaded=utc_datetime(2)),
        transaction("deleted", 1, loaded=utc_datetime(2)),
        transaction("deleted", 3, deleted=True, loaded=utc_datetime(10, 23)),
        transaction("deleted", 2, loaded=utc_datetime(11, 6)),
        transaction("never seen", loaded=utc_datetime(12, 6, 1)),
    ]
    cdc_table = raw_table(spark, data_dir, "cdc_events")
    cdc_table.append(create_events_df(spark, changes))

    def run_and_collect_staged(run_day: int) -> set:
        job = DailyRunJob(spark, data_dir, f"{tmp_path}/job")
        now = utc_datetime(run_day, 6)
        job.attempt(day(run_day), now)
        assert_same_rows(
            job.scorecard(day(run_day)).read(),
            ModelBuilder(spark, data_dir, now).scorecard(day(run_day)),
        )
        latest_path = Path(job.changes.path, job.changes.newest())
        staged_df = spark.read.schema("transaction_id string, cdc_lsn long").parquet(
            str(latest_path)
        )
        return set(collect_multiset(staged_df, "transaction_id", "cdc_lsn"))

    assert run_and_collect_staged(10) == {("kept", 1), ("deleted", 1)}
    assert run_and_collect_staged(11) == {("deleted", 2), ("deleted", 3)}
    cdc_table.append(
        create_events_df(spark, [transaction("late", loaded=utc_datetime(4))])
    )
    assert run_and_collect_staged(12) == {("late", 1)}
    assert run_and_collect_staged(9) == set()
