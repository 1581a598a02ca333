import math
import random

from tallyloom.operators.quantiles import exact_percentiles
from tests.builders import frame
from tests.support import collect_by_key

PERCENTILES = {"least": 0, "low": 1, "median": 50, "high": 90, "most": 100}


def assert_nearest_ranks(spark, data_type: str, groups: dict) -> None:
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = frame(spark, f"name string, count {data_type}", [*rows, ("all unknown", None)])
    actual = collect_by_key(
        exact_percentiles(df, ["name"], "count", **PERCENTILES), "name"
    )
    assert actual.keys() == groups.keys()
    for name, values in groups.items():
        ranks = [
            max(-(-len(values) * percent // 100), 1) for percent in PERCENTILES.values()
        ]
        assert [actual[name][column] for column in PERCENTILES] == [
            sorted(values)[rank - 1] for rank in ranks
        ]


def test_percentiles_are_exact_regardless_of_bucket_distribution(spark, either_size):
    rng = random.Random(1)
    groups = {
        "spread": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-20, 300) for _ in range(300)
        ],
        "one band": [1_000 + rng.random() / 100 for _ in range(400)],
        "rank ends a band": [1.0] * 50 + [1e6] * 50,
        "extremes": [-math.inf, -1e-9, -0.0, 0.0, 1e-9, math.inf],
        None: [7.5],
    }
    assert_nearest_ranks(spark, "double", groups)


def test_percentiles_are_exact_for_integers_beyond_double_precision(spark):
    assert_nearest_ranks(
        spark,
        "long",
        {"huge": [2**63 - 1 - offset for offset in range(20)] + [-(2**63)]},
    )
