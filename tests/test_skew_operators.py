"""Test skew-aware operators against reference implementations, on both small-input and large-input plans."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyloom.operators import ordered
from tallyloom.operators.components import connected_components
from tallyloom.operators.ordered import (
    with_window_measures,
    lead,
    position,
    lag,
    running_max,
    running_min,
    running_sum,
)
from tallyloom.operators.quantiles import exact_percentiles
from tallyloom.operators.ranges import repeat_rows
from tallyloom.operators.skew import MAX_PROBE_ROWS, hot_keys, join_lookup
from tallyloom.operators.timeline import as_of_join, flatten_versions
from tests.builders import naive_datetime, frame
from tests.support import (
    assert_same_rows,
    collect_multiset,
    collect_as_map,
    collect_records,
    settings,
)

SKEW_SETTINGS = {
    "spark.tallyloom.sliceRows": "500",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def compute_max_partition_share(df, *required_columns: str) -> float:
    """Return the largest partition's share of rows. Required columns are aggregated so Catalyst cannot prune them."""
    partition_stats_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), *map(F.max, required_columns)
    )
    row_counts = [
        partition["rows"] for partition in collect_records(partition_stats_df)
    ]
    return max(row_counts) / sum(row_counts)


def create_skewed_df(spark):
    return spark.range(100_000).selectExpr("if(id % 2 = 0, 0, id) AS key", "id")


@pytest.mark.usefixtures("either_size")
def test_window_measures_match_native_window_functions(spark):
    choice = random.Random(1).choice
    keys = ["hot"] * 8 + [None] * 4 + list("abcdefgh")
    values = [None, None, *range(-3, 4)]
    rows = [
        (choice(keys), choice([None, "x", "y"]), i, choice(values)) for i in range(400)
    ]
    df = frame(
        spark, "key string, major string, minor int, value int", rows
    ).repartition(5)
    window = Window.partitionBy("key").orderBy("major", "minor")
    measures = {
        "place": (position(), F.row_number().over(window).cast("long")),
        "before": (lag("value"), F.lag("value").over(window)),
        "after": (lead("value"), F.lead("value").over(window)),
        "total": (running_sum("value"), F.sum("value").over(window)),
        "least": (running_min("value"), F.min("value").over(window)),
        "most": (running_max("value"), F.max("value").over(window)),
    }
    assert_same_rows(
        with_window_measures(
            df,
            ["key"],
            ["major", "minor"],
            **{name: pair[0] for name, pair in measures.items()},
        ),
        df.withColumns({name: pair[1] for name, pair in measures.items()}),
    )


@pytest.mark.usefixtures("as_if_large")
def test_window_distributes_hot_key_across_partitions(spark):
    with settings(spark, SKEW_SETTINGS):
        assert (
            compute_max_partition_share(
                with_window_measures(
                    create_skewed_df(spark), ["key"], ["id"], place=position()
                ),
                "place",
            )
            < 0.25
        )


@pytest.mark.usefixtures("as_if_large")
def test_chained_windows_detect_hot_keys_once(spark, monkeypatch):
    hot_keys_calls = []
    monkeypatch.setattr(
        ordered, "hot_keys", lambda *args: hot_keys_calls.append(1) or hot_keys(*args)
    )
    steps = {"place": position()}, {"total": running_sum("place")}
    with settings(spark, SKEW_SETTINGS):
        result_df = ordered.with_chained_window_measures(
            create_skewed_df(spark), ["key"], ["id"], *steps
        )
    assert result_df.filter("total = place * (place + 1) / 2").count() == 100_000
    assert len(hot_keys_calls) == 1


@pytest.mark.usefixtures("as_if_large")
def test_row_number_and_lag_are_correct_across_thousands_of_slices(spark):
    numbered_df = with_window_measures(
        create_skewed_df(spark), ["key"], ["id"], place=position(), before=lag("id")
    ).filter("key = 0")
    assert (
        numbered_df.filter(
            "place = id / 2 + 1 AND before <=> nullif(id - 2, -2)"
        ).count()
        == 50_000
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("key", ["key", "nullif(key, 0) AS key"])
def test_join_lookup_distributes_hot_key_even_with_null_key_and_identical_rows(
    spark, key
):
    lookup_df = spark.range(100_000).selectExpr("id AS key", "string(id) AS name")
    with settings(spark, SKEW_SETTINGS):
        assert (
            compute_max_partition_share(
                join_lookup(
                    create_skewed_df(spark).selectExpr(key), lookup_df, ["key"]
                ),
                "name",
            )
            < 0.25
        )


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_sample_size_is_bounded(spark):
    hot_keys_df = hot_keys(spark.range(300_000).selectExpr("id % 2 AS key"), ["key"])
    assert hot_keys_df.count() == 2
    assert hot_keys_df.agg(F.sum("_hits")).first()[0] == pytest.approx(
        MAX_PROBE_ROWS / 2, rel=0.05
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_matches_native_join(spark, how, broadcast_bytes):
    facts_df = frame(
        spark,
        "key int, fact int",
        zip([1] * 60 + [2] * 60 + [None] * 60 + [3, 4], range(182)),
    )
    lookup_df = frame(
        spark,
        "key int, name string",
        [(1, "hot"), (3, "cold"), (5, "unused"), (None, "nobody")],
    )
    with settings(spark, {"spark.tallyloom.broadcastBytes": broadcast_bytes}):
        assert_same_rows(
            join_lookup(facts_df, lookup_df, ["key"], how),
            facts_df.join(lookup_df, "key", how),
        )


@pytest.mark.usefixtures("either_size")
def test_as_of_join_selects_highest_priority_valid_version(spark):
    choice = random.Random(2).choice
    timestamps = [None] * 3 + [
        naive_datetime(1) + timedelta(hours=hours) for hours in range(150)
    ]
    keys = [1] * 20 + [2, 3, 4]
    versions = [
        (choice(keys), priority, choice(timestamps), choice(timestamps))
        for priority in range(1_400)
    ]
    versions += [
        (1, 2_000 + i, timestamps[i], timestamps[i + 1]) for i in range(3, 150, 3)
    ]
    facts = [
        (fact_id, choice([*keys, None, 9]), choice(timestamps))
        for fact_id in range(500)
    ]

    def get_expected_priority(key, as_of):
        candidates = [
            version
            for version in versions
            if version[0] == key and as_of and version[2] and version[2] <= as_of
        ]
        return max(
            (
                priority
                for _, priority, _, valid_to in candidates
                if valid_to is None or valid_to > as_of
            ),
            default=None,
        )

    history_df = frame(
        spark,
        "key int, priority int, valid_from timestamp_ntz, valid_to timestamp_ntz",
        versions,
    )
    intervals_df = flatten_versions(history_df, ["key"], "priority")
    result_df = as_of_join(
        frame(spark, "id int, key int, at timestamp_ntz", facts),
        intervals_df,
        ["key"],
        "at",
        "id",
    )
    assert collect_multiset(result_df) == Counter(
        (fact_id, key, as_of, get_expected_priority(key, as_of))
        for fact_id, key, as_of in facts
    )


@pytest.mark.usefixtures("either_size")
def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain_nodes = random.Random(3).sample(range(100, 160), 60)
    star_edges = [(1_000, node) for node in range(950, 1_050)]
    edges = [*zip(chain_nodes, chain_nodes[1:]), *star_edges, (5, 4), (4, 5), (7, 7)]
    roots = collect_as_map(
        connected_components(frame(spark, "a long, b long", edges), "a", "b")
    )
    assert roots == {5: 4} | dict.fromkeys(range(101, 160), 100) | dict.fromkeys(
        range(951, 1_050), 950
    )


@pytest.mark.usefixtures("either_size")
def test_percentiles_are_exact(spark):
    choice = random.Random(4).choice
    rows = [
        (choice(["a"] * 5 + [None, "b"]), choice([None, *range(-20, 60)]))
        for _ in range(500)
    ] + [("c", None)]
    values_by_key = defaultdict(list)
    for key, value in rows:
        values_by_key[key] += [] if value is None else [value]
    expected = Counter(
        (
            key,
            *(
                sorted(values)[math.ceil(len(values) * percentile / 100) - 1]
                for percentile in (50, 95)
            ),
        )
        for key, values in values_by_key.items()
        if values
    )
    result_df = exact_percentiles(
        frame(spark, "key string, value int", rows),
        ["key"],
        "value",
        median=50,
        tail=95,
    )
    assert collect_multiset(result_df) == expected


def test_rows_are_repeated_across_block_boundaries(spark):
    counts = [("a", 2_049), ("b", 1), ("c", 0), ("d", None)]
    repeated_df = repeat_rows(
        frame(spark, "key string, times long", counts), "times", "number"
    )
    assert collect_multiset(repeated_df, "key", "number") == Counter(
        [("b", 1), *(("a", number) for number in range(1, 2_050))]
    )
