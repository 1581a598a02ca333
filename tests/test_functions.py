from datetime import datetime
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyloom.functions.money import agreed_fee, cast_money
from tallyloom.functions.numbers import uniform_draw
from tallyloom.functions.parsing import parse_clock, parse_date, parse_instant
from tallyloom.functions.times import (
    clock_from_millis,
    first_visible_run_date,
    hour_start,
    make_utc_timestamp,
    floor_to_units,
)
from tests.builders import naive_datetime, day, frame, utc_datetime
from tests.support import collect_multiset, collect_as_map, settings


def apply_column_function(spark, column_fn, data_type: str, inputs) -> dict:
    df = frame(spark, f"value {data_type}", [(value,) for value in inputs])
    return collect_as_map(df.select("value", column_fn(F.col("value")).alias("result")))


def test_parsed_timestamps_are_normalized_to_utc(spark):
    expected = {
        "2026-03-08T23:30:00-05:00": naive_datetime(9, 4, 30),
        "2026-03-08T02:30:00.000001Z": naive_datetime(8, 2, 30, 0, 1),
        "2026-03-08T08:00:00+0530": naive_datetime(8, 2, 30),
        "2026-03-08T08:00+01": naive_datetime(8, 7),
        "2026-03-08 02:30:00": naive_datetime(8, 2, 30),
        "2026-03-08": naive_datetime(8),
        **dict.fromkeys(
            [
                "2026",
                "12:30",
                "now",
                "never",
                "",
                "2026-02-30T00:00:00Z",
                "2026-03-08T25:00:00Z",
                None,
            ]
        ),
    }
    assert apply_column_function(spark, parse_clock, "string", expected) == expected


def test_parse_instant_requires_offset_and_parse_date_requires_iso_format(spark):
    expected_instants = {
        "2026-03-08T02:30:00Z": utc_datetime(8, 2, 30),
        "2026-03-08T02:30:00": None,
    }
    expected_dates = {
        "2026-03-08": day(8),
        "2026-3-8": None,
        "2026-03-08T00": None,
        "2026-02-29": None,
    }
    assert (
        apply_column_function(spark, parse_instant, "string", expected_instants)
        == expected_instants
    )
    assert (
        apply_column_function(spark, parse_date, "string", expected_dates)
        == expected_dates
    )


def test_timestamp_arithmetic_ignores_session_time_zone_dst_gap(spark):
    assert apply_column_function(
        spark, hour_start, "timestamp_ntz", [naive_datetime(8, 2, 59)]
    ) == {naive_datetime(8, 2, 59): naive_datetime(8, 2)}
    assert apply_column_function(
        spark, lambda value: make_utc_timestamp(value, 2), "date", [day(8)]
    ) == {day(8): utc_datetime(8, 2)}


def test_out_of_range_epoch_millis_return_null(spark):
    expected = {-1: datetime(1969, 12, 31, 23, 59, 59, 999_000), 2**63 - 1: None}
    assert apply_column_function(spark, clock_from_millis, "long", expected) == expected


def test_floor_to_units_rounds_toward_negative_infinity(spark):
    expected = {1_999: 1, 0: 0, -1: -1, -1_000: -1}
    assert (
        apply_column_function(
            spark, lambda value: floor_to_units(value, 1_000), "long", expected
        )
        == expected
    )


def test_first_visible_run_date_uses_inclusive_run_start_cutoff(spark):
    expected = {
        utc_datetime(10, 6): day(10),
        utc_datetime(10, 6, 0, 0, 1): day(11),
        utc_datetime(1): day(9),
    }
    assert (
        apply_column_function(
            spark,
            lambda value: first_visible_run_date(value, day(9)),
            "timestamp",
            expected,
        )
        == expected
    )


def test_fee_uses_half_even_rounding(spark):
    amounts = [Decimal(cents) / 100 for cents in range(-4_000, 4_000, 25)]
    fees = apply_column_function(spark, agreed_fee, "decimal(12,2)", amounts)
    assert fees[Decimal(5)] == Decimal("0.44")
    assert all(
        fee * 100 == (amount * 29 / 10 + 30).to_integral(ROUND_HALF_EVEN)
        for amount, fee in fees.items()
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_cast_money_raises_on_overflow(spark, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        PySparkException, match="overflows"
    ):
        frame(spark, "sum decimal(22,2)", [(Decimal(10**10),)]).select(
            cast_money(F.col("sum"))
        ).collect()


def test_random_draws_are_uniform_and_independent_of_partitioning(spark):
    random_col = uniform_draw(7, "test", F.col("id").cast("string")).alias("draw")
    single_partition_rows, multi_partition_rows = (
        collect_multiset(
            spark.range(4_000, numPartitions=num_partitions).select("id", random_col)
        )
        for num_partitions in (1, 7)
    )
    assert single_partition_rows == multi_partition_rows
    assert sum(value < 0.25 for _, value in single_partition_rows) == pytest.approx(
        1_000, abs=100
    )
