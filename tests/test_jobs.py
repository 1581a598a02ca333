"""Tests for stateful jobs: status reporting, failure recovery and idempotency."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tallyloom.models import queries as model_queries
from tallyloom.models.accounts import current_accounts
from tallyloom.models.books import ModelBuilder
from tallyloom.models.ledger import KEY, current_transactions
from tallyloom.models.staging import stage_accounts, stage_transactions
from tallyloom.period import EXTRACT_LSN, WEEK_START
from tallyloom.plain_sql import prepend_dependency_ctes, statement
from tallyloom.plans import catch_up as catching_up
from tallyloom.plans import environments, queries
from tallyloom.plans.attempts import DailyRunJob
from tallyloom.plans.back_out import back_out_reloads
from tallyloom.plans.compaction import compact_change_log
from tallyloom.plans.daily_run import RunFailed, run_daily
from tallyloom.plans.ledger_merge import ledger_table, merge_recent_transactions
from tallyloom.plans.warehouse import ChecksFailed, Warehouse
from tallyloom.sources.replay import stream_table
from tallyloom.sources.stored import StoredTable
from tallyloom.sources.tables import raw_table
from tests.builders import (
    account,
    day,
    create_events_df,
    utc_datetime,
    line,
    message,
    build_raw_row,
    create_settlements_df,
    transaction,
)
from tests.odd_data import write_rows, write_tables
from tests.support import assert_same_rows, collect_multiset, run_sql

VALID_CHANGES = [
    account(1),
    transaction("t1"),
    transaction("t2", loaded=utc_datetime(9, 5, 45)),
]
VALID_LINES = [line("t1"), line("t2")]


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, f"{tmp_path}/warehouse")


def test_daily_run_passes_on_valid_data_and_is_idempotent(spark, warehouse):
    def run():
        reopened = Warehouse(spark, warehouse.root)
        outcome = run_daily(
            reopened,
            create_events_df(spark, VALID_CHANGES),
            create_settlements_df(spark, VALID_LINES),
            day(9),
        )
        return outcome, {
            name: collect_multiset(df) for name, df in reopened.stored_models().items()
        }

    outcome, models = run()
    assert (
        outcome.first_failure,
        outcome.failed_checks,
        outcome.transactions,
        outcome.gate,
    ) == (None, 0, 2, "pass")
    assert collect_multiset(warehouse.releases.read(), "released") == {(True,): 9}
    assert collect_multiset(warehouse.check_results.read(), "passed") == {(True,): 23}
    assert spark.table("current_accounts").count() == 1
    assert run() == (outcome, models)


@pytest.mark.parametrize(
    ("changes", "lines", "stage"),
    [
        (VALID_CHANGES, [line("t1", batch_date=day(7))], "arrival"),
        (VALID_CHANGES[:2], VALID_LINES, "freshness"),
    ],
)
def test_missing_batch_or_stale_sources_prevent_build(
    spark, warehouse, changes, lines, stage
):
    with pytest.raises(RunFailed, match=stage) as exc_info:
        run_daily(
            warehouse,
            create_events_df(spark, changes),
            create_settlements_df(spark, lines),
            day(9),
        )
    assert exc_info.value.outcome.gate is None
    assert not warehouse.transactions.exists()


def test_high_break_rate_fails_run_and_reports_rate_and_amount(spark, warehouse):
    with pytest.raises(
        RunFailed, match="'gate'; the break rate is 50.00% with 10.00 at risk"
    ):
        run_daily(
            warehouse,
            create_events_df(spark, VALID_CHANGES),
            create_settlements_df(spark, VALID_LINES[:1]),
            day(9),
        )


def test_failed_check_blocks_only_downstream_models(spark, warehouse):
    with pytest.raises(
        ChecksFailed, match=r"unique on stage_settlements.settlement_id \(2\)"
    ):
        warehouse.build(
            create_events_df(spark, VALID_CHANGES),
            create_settlements_df(spark, VALID_LINES * 2),
            day(9),
        )
    unreleased_df = warehouse.releases.read().filter("NOT released")
    assert set(collect_multiset(unreleased_df, "model", "blocked", "row_count")) == {
        ("stage_settlements", False, 4),
        ("reconcile_ledger", True, 2),
        ("daily_scorecard", True, 1),
    }


def test_initial_build_parses_each_change_once_and_clears_cache(spark, warehouse):
    # Synthetic data: every event is duplicated, and some lack a key, an LSN or a complete record.
    invalid_events = [
        transaction(None),
        transaction("t3", None),
        build_raw_row("transactions", None),
        build_raw_row("accounts", "{"),
    ]
    changes = (VALID_CHANGES + invalid_events) * 2
    parse_count = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def count_parses(record):
        parse_count.add(1)
        return record

    raw_df = StoredTable(spark, f"{warehouse.root}/raw").replace(
        create_events_df(spark, changes)
    )
    with pytest.raises(ChecksFailed) as exc_info:
        warehouse.build(
            raw_df.withColumn("record", count_parses("record")),
            create_settlements_df(spark, VALID_LINES),
            day(9),
        )
    assert {
        (check.model, check.column_name): check.failures
        for check in exc_info.value.report.failed
    } == {
        ("stage_accounts", "account_id"): 2,
        ("stage_accounts", "cdc_lsn"): 2,
        ("stage_transactions", "transaction_id"): 4,
        ("stage_transactions", "cdc_lsn"): 4,
    }
    assert collect_multiset(warehouse.transactions.read(), *KEY) == {
        ("t1",): 1,
        ("t2",): 1,
    }
    assert not any(
        map(spark.catalog.isCached, ("stage_accounts", "stage_transactions"))
    )
    assert parse_count.value == len(changes)


def test_merge_respects_lookback_window_and_ignores_stale_updates(spark, warehouse):
    initial_events = [transaction("t1", 5, deleted=True, loaded=utc_datetime(8, 12))]
    late_events = [
        transaction("t1", 4, loaded=utc_datetime(8, 13)),
        transaction("inside", 1, loaded=utc_datetime(8, 11, 0, 1)),
        transaction("outside", 1, loaded=utc_datetime(8, 11)),
    ]
    for events in (
        initial_events,
        initial_events + late_events,
        initial_events + late_events,
    ):
        merge_recent_transactions(
            warehouse.transactions, create_events_df(spark, events)
        )
    assert collect_multiset(
        warehouse.transactions.read(), "transaction_id", "is_deleted"
    ) == {("t1", True): 1, ("inside", False): 1}


def test_catch_up_resumes_after_failure_then_processes_only_new_data(
    spark, warehouse, tmp_path, monkeypatch
):
    def write_file(name: str, text: str) -> None:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)

    def run():
        messages_df = stream_table(spark, f"{tmp_path}/broker", "change_messages")
        backlog = catching_up.Backlog(messages_df, f"{tmp_path}/cdc", f"{tmp_path}/csv")
        loaded_dfs = create_events_df(
            spark, [transaction("t1", 1, status="pending")]
        ), create_settlements_df(spark, [line("t1")])
        return collect_multiset(
            catching_up.catch_up(warehouse, *loaded_dfs, backlog, day(10)),
            "matched",
            "breaks",
        )

    def raise_connection_error(*_args):
        raise ConnectionError("stopped for the test")

    after_image = {
        "transaction_id": "t1",
        "amount": "10.00",
        "status": "succeeded",
        "created_at": "2026-03-08T12:00:00Z",
    }
    write_rows(
        tmp_path / "broker/1.parquet",
        "change_messages",
        [message(1, {"after": after_image, "source": {"lsn": 2}})],
    )
    write_file("cdc/payments.public.transactions/1.json", transaction("t2")["record"])
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(catching_up, "merge_new_loads", raise_connection_error)
        run()
    assert run() == {(1, 1): 1}

    merge_labels = warehouse.transactions.labels()
    write_file(
        "csv/1.csv", "header\ns9,t2,10.00,USD,0.59,2026-03-09T02:00:00Z,2026-03-08"
    )
    assert run() == {(2, 0): 1}
    assert warehouse.transactions.labels() == merge_labels


def test_catch_up_rewrites_ledger_once_and_prefers_earlier_source_on_lsn_tie(
    spark, tmp_path, warehouse
):
    lsns_by_key = {
        "stored": (2, 2, 2),
        "file": (1, 2, 2),
        "message": (1, 2, 3),
        "skips": (2, 1, 3),
        "stale": (3, 1, 2),
    }
    stored_events = [
        transaction(key, lsns[0], amount="1.00") for key, lsns in lsns_by_key.items()
    ]
    cdc_file = tmp_path / "cdc/payments.public.transactions/1.json"
    cdc_file.parent.mkdir(parents=True)
    cdc_file.write_text(
        "\n".join(
            transaction(key, lsns[1], amount="2.00")["record"]
            for key, lsns in lsns_by_key.items()
        )
    )
    messages = [
        message(
            offset,
            {
                "after": {"transaction_id": key, "amount": "3.00"},
                "source": {"lsn": lsns[2]},
            },
        )
        for offset, (key, lsns) in enumerate(lsns_by_key.items())
    ]
    write_rows(tmp_path / "broker/1.parquet", "change_messages", messages)
    stream_df = stream_table(spark, f"{tmp_path}/broker", "change_messages")
    backlog = catching_up.Backlog(stream_df, f"{tmp_path}/cdc", f"{tmp_path}/csv")
    catching_up.catch_up(
        warehouse,
        create_events_df(spark, stored_events),
        create_settlements_df(spark, []),
        backlog,
        day(10),
    )
    expected = {
        ("stored", 1): 1,
        ("file", 2): 1,
        ("message", 3): 1,
        ("skips", 3): 1,
        ("stale", 1): 1,
    }
    assert collect_multiset(warehouse.transactions.read(), *KEY, "amount") == expected
    assert len(warehouse.transactions.complete()) == 2


def test_end_to_end_pipeline_is_idempotent(spark, odd_dir, tmp_path):
    first, second = (
        collect_multiset(
            queries.broker_to_scorecard(spark, odd_dir, target=str(tmp_path))
        )
        for _ in range(2)
    )
    assert first == second


@pytest.mark.parametrize(
    "job", [queries.break_register, queries.snapshot_accounts_polled]
)
def test_multi_day_job_is_resumable_and_idempotent(spark, odd_dir, tmp_path, job):
    for days in (0, 1, 4, 6, 6, 3):
        result_df = job(
            spark,
            odd_dir,
            last_run=WEEK_START + timedelta(days=days),
            target=str(tmp_path),
        )
    assert_same_rows(result_df, run_sql(statement(job.__name__), odd_dir))


def test_rerun_overwrites_only_its_scorecard_partition(spark, odd_dir, tmp_path):
    queries.scorecard_restatements(spark, odd_dir, target=str(tmp_path))
    files_before = set(tmp_path.rglob("*.parquet"))
    rerun_df = queries.scorecard_restatements(
        spark, odd_dir, day(25), day(25), str(tmp_path)
    )
    assert {
        file.parent.name for file in files_before - set(tmp_path.rglob("*.parquet"))
    } == {"run_date=2026-03-25"}
    assert_same_rows(rerun_df, run_sql(statement("scorecard_restatements"), odd_dir))


def test_applying_delta_updates_reconciliation_idempotently(spark, tmp_path):
    changes = [
        transaction("untouched"),
        transaction("added", loaded=utc_datetime(29)),
        transaction("changed", created_at=utc_datetime(28, 1)),
        transaction("removed"),
        transaction("removed", 2, deleted=True, loaded=utc_datetime(29)),
    ]
    data_dir = str(write_tables(tmp_path / "data", {"cdc_events": changes}))
    for _ in range(2):
        delta_df = queries.reconciliation_delta(spark, data_dir, target=str(tmp_path))
        assert collect_multiset(delta_df, *KEY, "change_kind") == {
            (kind, kind): 1 for kind in ("added", "changed", "removed")
        }
        stored_df = ledger_table(spark, f"{tmp_path}/handed_over").read()
        assert_same_rows(stored_df, run_sql(statement("reconcile_ledger"), data_dir))


def test_compaction_preserves_current_state_and_is_idempotent(spark, odd_dir, tmp_path):
    raw_df = ModelBuilder(spark, odd_dir).raw_events()
    compacted = StoredTable(spark, f"{tmp_path}/compacted")
    quarantine = StoredTable(spark, f"{tmp_path}/leftovers")
    compact_change_log(raw_df, EXTRACT_LSN, compacted, quarantine)
    first_pass_df = compacted.read()
    assert collect_multiset(first_pass_df) + collect_multiset(
        quarantine.read()
    ) < collect_multiset(raw_df)
    valid_rows_sql = "-- uses: staged_deliveries\nFROM staged_deliveries WHERE row_key IS NOT NULL AND cdc_lsn IS NOT NULL"
    assert (
        quarantine.read().count()
        == raw_df.count()
        - run_sql(prepend_dependency_ctes(valid_rows_sql), odd_dir).num_rows
    )
    assert_same_rows(
        current_transactions(stage_transactions(first_pass_df)),
        current_transactions(stage_transactions(raw_df)),
    )
    assert_same_rows(
        current_accounts(stage_accounts(first_pass_df)),
        current_accounts(stage_accounts(raw_df)),
    )

    compact_change_log(first_pass_df, EXTRACT_LSN, compacted, quarantine)
    assert_same_rows(compacted.read(), first_pass_df)


def test_lag_days_propagates_to_every_job(spark, tmp_path):
    changes = [
        account(1),
        transaction("due", created_at=utc_datetime(7, 12)),
        transaction("recent", loaded=utc_datetime(9, 6)),
    ]
    tables = {"cdc_events": changes, "settlements": [line("due", batch_date=day(7))]}
    data_dir = str(write_tables(tmp_path / "data", tables))
    expected = {(day(7), 0, 0): 1, (day(8), 1, 0): 1}
    columns = ("business_date", "awaiting_settlement", "missing_settlement")
    assert (
        collect_multiset(
            model_queries.daily_scorecard(spark, data_dir, day(9), lag_days=2), *columns
        )
        == expected
    )
    queries.build_warehouse(
        spark, data_dir, day(9), lag_days=2, target=f"{tmp_path}/built"
    )
    assert (
        collect_multiset(
            Warehouse(spark, f"{tmp_path}/built").scorecard.read(), *columns
        )
        == expected
    )
    outcome_df = queries.daily_reconciliation_run(spark, data_dir, day(9), lag_days=2)
    assert collect_multiset(outcome_df, "batch_date", "first_failure") == {
        (day(7), None): 1
    }


def test_retry_passes_after_stale_feed_recovers(spark, warehouse):
    changes_df = create_events_df(
        spark, [*VALID_CHANGES[:2], transaction("t2", loaded=utc_datetime(9, 7, 50))]
    )
    with pytest.raises(RunFailed, match="freshness"):
        run_daily(
            warehouse, changes_df, create_settlements_df(spark, VALID_LINES), day(9)
        )
    assert (
        run_daily(
            warehouse,
            changes_df,
            create_settlements_df(spark, VALID_LINES),
            day(9),
            now=utc_datetime(9, 8),
        ).gate
        == "pass"
    )


def test_attempts_are_logged_once_and_alert_clears_on_success(spark, tmp_path):
    changes = [transaction("t1"), transaction("t2", loaded=utc_datetime(9, 7, 50))]
    data_dir = str(
        write_tables(
            tmp_path / "data", {"cdc_events": changes, "settlements": VALID_LINES}
        )
    )
    job = DailyRunJob(spark, data_dir, str(tmp_path))
    outcomes = [
        job.attempt(day(9), utc_datetime(9, hour))["outcome"] for hour in (2, 6, 6, 2)
    ]
    assert outcomes == ["no_batch", "stale", "stale", "no_batch"]
    assert collect_multiset(job.alerts.read()) == {(day(9), "stale", None, None): 1}
    assert not job.scorecard(day(9)).exists()

    resumed_job = DailyRunJob(spark, data_dir, str(tmp_path))
    assert (
        resumed_job.attempt(day(9), utc_datetime(9, 8))["outcome"]
        == resumed_job.attempt(day(9))["outcome"]
        == "pass"
    )
    assert sorted(
        collect_multiset(resumed_job.log.read(), "attempt", "transactions").elements()
    ) == [(1, None), (2, None), (3, 2)]
    assert (
        resumed_job.alerts.read().isEmpty() and resumed_job.scorecard(day(9)).exists()
    )


def test_views_reflect_raw_data_and_tables_are_isolated_per_environment(
    spark, tmp_path
):
    location = str(tmp_path)
    raw_table(spark, environments.raw_folder(location), "settlements").append(
        create_settlements_df(spark, [])
    )
    raw_events = raw_table(spark, environments.raw_folder(location), "cdc_events")
    raw_events.append(create_events_df(spark, [transaction("t1")]))
    environments.publish_environment(spark, location, "prod", day(9))
    raw_events.append(create_events_df(spark, [transaction("t2")]))
    environments.publish_environment(spark, location, "dev", day(9), lag_days=2)

    def describe_models(env_name: str) -> set:
        models_df = environments.describe_environment(
            spark.newSession(), location, env_name
        )
        selected_df = models_df.filter(
            "model IN ('stage_transactions', 'reconcile_ledger')"
        )
        return set(
            collect_multiset(
                selected_df, "kind", "lag_days", "row_count", "awaiting", "missing"
            )
        )

    assert describe_models("prod") == {
        ("view", 1, 2, None, None),
        ("table", 1, 1, 0, 1),
    }
    assert describe_models("dev") == {("view", 2, 2, None, None), ("table", 2, 2, 2, 0)}


def test_back_out_keeps_first_load_including_duplicates_and_is_idempotent(
    spark, tmp_path
):
    first_load = [line("t1"), line(None, None, settlement_id=None)] * 2
    reloads = [
        {**first_load[0], "file_name": "settlements/b.csv"},
        {**first_load[1], "loaded_at": utc_datetime(10)},
    ]
    repaired = StoredTable(spark, f"{tmp_path}/repaired")
    quarantine = StoredTable(spark, f"{tmp_path}/quarantine")
    for _ in range(2):
        back_out_reloads(
            create_settlements_df(spark, reloads + first_load), repaired, quarantine
        )
    assert_same_rows(repaired.read(), create_settlements_df(spark, first_load))
    assert_same_rows(quarantine.read(), create_settlements_df(spark, reloads))
    back_out_reloads(repaired.read(), repaired, quarantine)
    assert quarantine.read().isEmpty()
