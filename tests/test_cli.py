import json

import pytest

from tallyloom.catalog import all_queries
from tallyloom.cli import main
from tests.builders import message
from tests.odd_data import write_rows
from tests.support import collect_multiset, settings


@pytest.fixture(autouse=True)
def own_time_zone(spark):
    """Restore the time zone after each test, since the CLI reuses the shared SparkSession and sets it to UTC."""
    with settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        yield


def test_lists_all_queries_with_descriptions(capsys):
    assert main(["list"]) == 0
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _description in entries] == list(all_queries())


def test_failed_run_returns_exit_code_one_and_logs_failed_stage(
    odd_dir, tmp_path, caplog
):
    assert (
        main(
            [
                "daily",
                "--data",
                odd_dir,
                "--target",
                str(tmp_path),
                "--date",
                "2026-06-01",
            ]
        )
        == 1
    )
    assert "failed at stage 'arrival'" in caplog.text


def test_commands_run_end_to_end_from_messages_to_scorecard(spark, tmp_path, capsys):
    def run_cli(command: str) -> None:
        assert main([arg.replace("@", f"{tmp_path}/") for arg in command.split()]) == 0

    transaction_row = {
        "transaction_id": "t1",
        "account_id": 1,
        "amount": 5,
        "status": "succeeded",
        "created_at": "2026-03-08",
    }
    account_row = {"account_id": 1, "updated_at": "2026-03-01"}
    messages = [
        message(
            1,
            {"op": "c", "after": account_row, "source": {"lsn": 1}},
            topic="payments.public.accounts",
        ),
        message(2, {"op": "c", "after": transaction_row, "source": {"lsn": 2}}),
    ]
    write_rows(tmp_path / "broker/1.parquet", "change_messages", messages)
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv/1.csv").write_text(
        "header\ns1,t1,4.50,USD,0.43,2026-03-09T02:00:00Z,2026-03-08\n"
    )

    run_cli("land --messages @broker --target @landing")
    run_cli("load cdc --inbox @landing/cdc --checkpoint @loaded/cdc --data @data")
    run_cli("load settlement --inbox @csv --checkpoint @loaded/csv --data @data")
    run_cli("build --data @data --target @warehouse --date 2026-03-09")
    assert set(json.loads(capsys.readouterr().out).values()) == {1}
    run_cli("query daily_scorecard as_of=2026-03-09 --data @data --output @scorecard")
    assert collect_multiset(
        spark.read.parquet(f"{tmp_path}/scorecard"), "amount_mismatch", "amount_at_risk"
    ) == {(1, 0.5): 1}
    run_cli("maintain open_breaks --data @data --target @live --date 2026-03-09")
    assert collect_multiset(
        spark.read.parquet(f"{tmp_path}/live/open_breaks/updates"), "break_type"
    ) == {("AMOUNT_MISMATCH",): 1}

    join_sql = "SELECT break_type FROM reconcile_ledger JOIN stage_transactions USING (transaction_id)"
    assert main(["sql", join_sql, "--target", f"{tmp_path}/warehouse"]) == 0
    assert "AMOUNT_MISMATCH" in capsys.readouterr().out
    run_cli("audit --messages @broker --inbox @landing/cdc --data @data")
    assert json.loads(capsys.readouterr().out) == {"loaded": 2}
    with pytest.raises(SystemExit, match="1"):
        run_cli("attempt --data @data --target @attempts --date 2026-03-09")
    assert json.loads(capsys.readouterr().out)["outcome"] == "too_high"
