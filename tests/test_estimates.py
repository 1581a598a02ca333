"""Tests that validate estimates against exact results, brute-force solutions and holdout data."""

import random
from datetime import timedelta
from decimal import Decimal
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tallyloom.estimates import queries
from tallyloom.estimates.forecast import forecast_volumes
from tallyloom.estimates.risk import RiskModel
from tallyloom.operators.line_fit import fit_lines
from tallyloom.plain_sql import prepend_dependency_ctes, statement
from tests.builders import day, frame, line, money, create_settlements_df, transaction
from tests.odd_data import write_tables
from tests.support import (
    assert_same_rows,
    collect_multiset,
    collect_by_key,
    collect_as_map,
    collect_records,
    run_sql,
)


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, data_root, odd_dir) -> str:
    return odd_dir if request.param == "odd" else str(data_root / "sf0.1")


def test_approx_active_accounts_are_within_five_percent(spark, data_dir):
    staged_pdf = (
        run_sql(statement("stage_transactions"), data_dir)
        .to_pandas()
        .dropna(subset=["account_id", "created_at"])
    )
    activity_dates = staged_pdf.created_at.dt.date
    estimates = collect_by_key(
        queries.approx_active_accounts(spark, data_dir), "activity_date"
    )
    assert estimates.keys() == set(activity_dates)
    for end_date, row in estimates.items():
        assert row["deliveries"] == (activity_dates == end_date).sum()
        for column, lookback_days in {
            "day_accounts": 0,
            "week_accounts": 6,
            "to_date_accounts": 999,
        }.items():
            exact_count = staged_pdf.account_id[
                activity_dates.between(
                    end_date - timedelta(days=lookback_days), end_date
                )
            ].nunique()
            assert row[column] == pytest.approx(exact_count, rel=0.05, abs=2)


def test_delay_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    reference_sql = prepend_dependency_ctes("""-- uses: staged_deliveries
        SELECT source_table, CAST(loaded_at AS DATE) AS load_date,
               list_sort(list(epoch_us(loaded_at) // 1000 - epoch_ms(cdc_source_ts))) AS delays
        FROM staged_deliveries WHERE cdc_source_ts IS NOT NULL GROUP BY ALL""")
    groups = {
        (row["source_table"], row["load_date"]): row["delays"]
        for row in run_sql(reference_sql, data_dir).to_pylist()
    }
    for row in collect_records(queries.approx_load_delay(spark, data_dir)):
        delays = groups.pop((row["source_table"], row["load_date"]))
        assert (row["deliveries"], row["max_ms"]) == (len(delays), delays[-1])
        for column, quantile in {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}.items():
            ranks = [
                rank for rank, delay in enumerate(delays, 1) if delay == row[column]
            ]
            assert (
                min(abs(rank - quantile * len(delays)) for rank in ranks)
                <= 0.002 * len(delays) + 1
            )
    assert not groups


def test_orphan_screen_finds_ids_missing_from_cdc_log(spark, data_dir):
    reference_sql = prepend_dependency_ctes("""-- uses: stage_transactions
        SELECT transaction_id, count(*) AS line_count, CAST(sum(amount) AS DECIMAL(22, 2)) AS settled_amount,
               min(batch_date) AS first_batch_date
        FROM settlements ANTI JOIN stage_transactions USING (transaction_id)
        WHERE transaction_id IS NOT NULL GROUP BY ALL""")
    assert_same_rows(
        queries.approx_orphan_screen(spark, data_dir), run_sql(reference_sql, data_dir)
    )


def compute_min_fit_error(points: np.ndarray) -> float:
    """Return the minimum mean absolute error of a linear fit, found by brute force.

    At least one optimal line passes through two of the points, so checking every pair is sufficient.
    """
    x, y = points.T
    pairs = [
        (a, b) for a, b in combinations(np.unique(points, axis=0), 2) if a[0] != b[0]
    ]
    return min(
        np.abs(y - a[1] - (b[1] - a[1]) / (b[0] - a[0]) * (x - a[0])).mean()
        for a, b in pairs
    )


@pytest.mark.usefixtures("either_size")
def test_linear_fit_error_is_within_tolerance_of_optimum(spark):
    rng = random.Random(6)

    def sample_points(fee_fn) -> list[tuple[float, float]]:
        amounts = [round(rng.lognormvariate(3, 2), 2) for _ in range(120)]
        return [(amount, round(fee_fn(amount), 2)) for amount in amounts]

    groups = {
        "strays": sample_points(
            lambda amount: 0.029 * amount + 0.3 + rng.choice([0] * 8 + [50, -3])
        ),
        "two prices": sample_points(
            lambda amount: rng.choice([0.029 * amount + 0.3, 0.05 * amount])
        ),
        "noise": sample_points(lambda amount: rng.uniform(-1_000, 1_000)),
        "leverage": [*sample_points(lambda amount: 0.03 * amount), (9e8, 1.0)],
        "steep": [(100.0, 0.0), (100.01, 5_000.0)] * 3 + [(100.01, 7.0)],
    }
    rows = [(name, *point) for name, points in groups.items() for point in points] + [
        ("one amount", 5.0, 1.0)
    ] * 2
    fits = collect_by_key(
        fit_lines(
            frame(spark, "key string, x double, y double", rows),
            ["key"],
            "x",
            "y",
            0.002,
        ),
        "key",
    )
    assert fits.keys() == groups.keys()
    for name, fit in fits.items():
        points = np.array(groups[name])
        error = np.abs(
            points[:, 1] - fit["slope"] * points[:, 0] - fit["intercept"]
        ).mean()
        assert (fit["points"], fit["mean_abs_error"]) == (
            len(points),
            pytest.approx(error),
        )
        assert error <= compute_min_fit_error(points) + 0.002


def test_fee_schedule_fit_is_near_optimal_on_edge_case_data(spark, odd_dir):
    reference_sql = """SELECT upper(currency) AS currency, CAST(date_trunc('week', batch_date) AS DATE) AS week_start,
                      list([CAST(amount AS DOUBLE), fee]) AS points
               FROM settlements
               WHERE amount > 0 AND fee IS NOT NULL AND currency IS NOT NULL AND batch_date IS NOT NULL
               GROUP BY ALL HAVING min(amount) < max(amount)"""
    groups = {
        (row["currency"], row["week_start"]): row["points"]
        for row in run_sql(reference_sql, odd_dir).to_pylist()
    }
    for fit in collect_records(queries.fee_schedule_fit(spark, odd_dir)):
        points = np.array(groups.pop((fit["currency"], fit["week_start"])))
        assert fit["line_count"] == len(points)
        assert fit["mean_abs_error"] == pytest.approx(
            compute_min_fit_error(points), abs=0.002
        )
    assert not groups


def test_forecast_outperforms_seasonal_naive_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    volumes_sql = "SELECT upper(currency), batch_date, count(DISTINCT settlement_id) FROM settlements GROUP BY ALL"
    actual = {
        (currency, date): volume
        for currency, date, volume in collect_multiset(run_sql(volumes_sql, data_dir))
    }
    forecast = list(
        collect_multiset(queries.settlement_volume_forecast(spark, data_dir))
    )
    assert all(
        volume == actual[currency, date] for currency, date, volume, _ in forecast
    )
    naive_error = sum(
        abs(volume - actual[currency, date - timedelta(days=7)])
        for currency, date, volume, _ in forecast
    )
    assert (
        sum(abs(volume - predicted) for _, _, volume, predicted in forecast)
        < naive_error
    )


def test_forecast_captures_weekly_seasonality_and_ignores_duplicates_outlier_dates_and_future_data(
    spark,
):
    history_lines = [
        line("t", batch_date=day(day_number))
        for day_number in range(1, 22)
        for _ in range(40 if day_number % 7 else 0)
    ]
    future_lines = [
        line("t", batch_date=day(22), currency=currency) for currency in ("USD", "EUR")
    ]
    clean_forecast, noisy_forecast = (
        collect_by_key(
            forecast_volumes(create_settlements_df(spark, lines), day(22)), "batch_date"
        )
        for lines in (
            history_lines,
            history_lines * 2
            + future_lines
            + [line("t", batch_date=day(1) - timedelta(days=400))],
        )
    )
    predicted = [
        clean_forecast[day(day_number)]["expected_lines"]
        for day_number in range(22, 29)
    ]
    assert predicted == pytest.approx([40] * 6 + [0], abs=1)
    assert predicted == pytest.approx(
        [
            noisy_forecast[day(day_number)]["expected_lines"]
            for day_number in range(22, 29)
        ]
    )
    assert noisy_forecast[day(22)]["actual_lines"] == 1


def test_forecast_uses_long_term_history(spark):
    def build_history(weeks: int) -> list[dict]:
        """Build settlement lines with no volume every seventh day, except in two of the last three weeks."""
        active_day_offsets = [
            days_ago
            for days_ago in range(1, 7 * weeks + 1)
            if days_ago % 7 != 1 or days_ago in (8, 15)
        ]
        return [
            line("t", batch_date=day(22) - timedelta(days=days_ago))
            for days_ago in active_day_offsets
            for _ in range(20)
        ]

    short_history_forecast, long_history_forecast = (
        collect_by_key(
            forecast_volumes(create_settlements_df(spark, build_history(n)), day(22)),
            "batch_date",
        )
        for n in (3, 9)
    )
    assert (
        short_history_forecast[day(28)]["expected_lines"]
        > 10
        > 1
        > long_history_forecast[day(28)]["expected_lines"]
    )


def compute_auc(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_risk_model_outperforms_category_rate_baseline_on_holdout(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_sql = prepend_dependency_ctes("""-- uses: reconcile_ledger
        SELECT transaction_id, merchant_category, is_break, business_date < DATE '2026-03-22' AS is_past
        FROM reconcile_ledger JOIN current_transactions USING (transaction_id)
        WHERE ledger_status IN ('succeeded', 'refunded')""")
    labels_pdf = run_sql(labels_sql, data_dir).to_pandas()
    scored_pdf = queries.break_risk_model(spark, data_dir).toPandas()
    assert sorted(scored_pdf.transaction_id) == sorted(
        labels_pdf.transaction_id[~labels_pdf.is_past]
    )
    assert scored_pdf.break_probability.between(0, 1).all()

    eval_pdf = scored_pdf[scored_pdf.break_type != "AWAITING_SETTLEMENT"].merge(
        labels_pdf
    )
    baseline_scores = eval_pdf.merchant_category.map(
        labels_pdf[labels_pdf.is_past].groupby("merchant_category").is_break.mean()
    ).fillna(0)
    assert compute_auc(eval_pdf.break_probability, eval_pdf.is_break) > compute_auc(
        baseline_scores, eval_pdf.is_break
    )


def test_saved_risk_model_scores_null_and_unseen_features_at_base_rate(spark, tmp_path):
    feature_schema = "merchant_category string, ledger_currency string, ledger_amount decimal(12,2), account_id long"
    training_rows = [("risky", "USD", money("5"), 1, i % 2 == 0) for i in range(100)]
    training_rows += [("calm", None, money("-5"), None, False)] * 400
    RiskModel(spark, str(tmp_path)).train(
        frame(spark, f"{feature_schema}, is_break boolean", training_rows)
    )
    features_df = frame(
        spark,
        feature_schema,
        [
            (category, None, None, None)
            for category in ("risky", "calm", "unseen", None)
        ],
    )
    scores = collect_as_map(
        RiskModel(spark, str(tmp_path)).score(features_df),
        "merchant_category",
        "break_probability",
    )
    assert scores["calm"] < scores["unseen"] == scores[None] < scores["risky"]
    assert scores[None] == pytest.approx(0.1, abs=0.01)


def test_flags_injected_anomalies_but_not_global_fee_change(spark, tmp_path):
    payments = {f"usual {i}": (f"{10 + i}.00", {}) for i in range(30)}
    payments |= {
        "amount": ("9000.00", {}),
        "currency": ("20.00", {"currency": "EUR"}),
        "timing": ("20.00", {"batch_date": day(12)}),
        "fee": ("20.00", {"fee": money("3.00")}),
    }
    lines = [
        line(
            txn_id,
            amount,
            **{"fee": round(money(amount) * Decimal("0.05"), 2), **overrides},
        )
        for txn_id, (amount, overrides) in payments.items()
    ]
    changes = [
        transaction(txn_id, amount=amount) for txn_id, (amount, _) in payments.items()
    ]
    data_dir = str(
        write_tables(tmp_path, {"cdc_events": changes, "settlements": lines})
    )
    anomalies = collect_multiset(
        queries.unusual_settlements(spark, data_dir), "transaction_id", "reasons"
    )
    assert anomalies == {
        (reason, reason): 1 for reason in ("amount", "currency", "timing", "fee")
    }
