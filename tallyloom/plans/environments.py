"""Persistent warehouse environments whose models can be queried by name from any later Spark session.

A *location* holds one pair of raw tables in `raw`, and a warehouse for each environment in `environments/<name>`.
"""

import re
from collections.abc import Mapping
from contextlib import suppress
from dataclasses import asdict, dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tallyloom.models.books import ModelBuilder
from tallyloom.models.reconciliation import AWAITING, MISSING, SETTLEMENT_LAG_DAYS
from tallyloom.plans.warehouse import ChecksFailed, Warehouse, build_views
from tallyloom.runtime import run_concurrently, create_summary_df
from tallyloom.schemas import DATE, TEXT, layout

_SETTINGS_SCHEMA = layout(data_dir=TEXT, as_of=DATE, lag_days=IntegerType())

# SQL expressions for the (awaiting, missing) counts in the two models that track unsettled transactions.
_UNSETTLED_COUNT_EXPRS = {
    "reconcile_ledger": (
        f"count_if(break_type = '{AWAITING}')",
        f"count_if(break_type = '{MISSING}')",
    ),
    "daily_scorecard": (
        "coalesce(sum(awaiting_settlement), 0)",
        "coalesce(sum(missing_settlement), 0)",
    ),
}


@dataclass(frozen=True)
class Settings:
    """The input directory and parameters of a warehouse build."""

    data_dir: str
    as_of: date
    lag_days: int = SETTLEMENT_LAG_DAYS

    def store_in(self, warehouse: Warehouse) -> None:
        """Save the settings in the warehouse so that its views can be recreated from the raw tables."""
        warehouse.settings.replace(
            create_summary_df(warehouse.spark, [asdict(self)], _SETTINGS_SCHEMA)
        )

    @classmethod
    def stored_in(cls, warehouse: Warehouse) -> "Settings":
        """Load the settings of the warehouse's last build."""
        return cls(**warehouse.settings.read().first().asDict())


def raw_folder(location: str) -> str:
    """Return the raw data directory shared by a location's environments."""
    return f"{location}/raw"


def environment(spark: SparkSession, location: str, name: str) -> Warehouse:
    """Return the warehouse for the named environment."""
    if not re.fullmatch(r"\w+", name):
        raise ValueError(
            f"An environment's name may hold only letters, digits and '_', unlike {name!r}."
        )
    return Warehouse(spark, f"{location}/environments/{name}")


def publish_environment(
    spark: SparkSession,
    location: str,
    name: str,
    as_of: date,
    lag_days: int = SETTLEMENT_LAG_DAYS,
    twin: Warehouse | None = None,
) -> Warehouse:
    """Build one environment from the location's raw tables.

    Failed checks are recorded in `releases` but do not block publishing. A new environment reuses the outputs of
    `twin`, if given (see `Warehouse.build_like`). An existing environment is updated from its own state.
    """
    warehouse = environment(spark, location, name)
    builder = ModelBuilder(spark, raw_folder(location))
    with suppress(ChecksFailed):
        if twin and warehouse.is_new():
            warehouse.build_like(twin, as_of, lag_days)
        else:
            warehouse.build(
                builder.raw_events(), builder.raw_settlements(), as_of, lag_days
            )
    Settings(builder.data_dir, as_of, lag_days).store_in(warehouse)
    return warehouse


def publish_together(
    spark: SparkSession, location: str, as_of: date, env_lags: Mapping[str, int]
) -> None:
    """Build the environments in `env_lags`, parsing and matching the raw rows only once for all new environments."""
    builds = {
        name: partial(publish_environment, spark, location, name, as_of, env_lags[name])
        for name in env_lags
    }
    new_envs = [
        name for name in env_lags if environment(spark, location, name).is_new()
    ]
    source_warehouse = builds.pop(new_envs[0])() if len(new_envs) > 1 else None
    run_concurrently(
        spark, *[partial(build, source_warehouse) for build in builds.values()]
    )


def register_models(warehouse: Warehouse) -> dict[str, str]:
    """Register each model of a built warehouse as a temp view, and return its type ('view' or 'table') by name.

    View models reflect the current raw tables, while table models reflect the last build.
    """
    views = build_views(
        ModelBuilder(warehouse.spark, Settings.stored_in(warehouse).data_dir).staged()
    )
    tables = warehouse.stored_models()
    for name, df in (views | tables).items():
        df.createOrReplaceTempView(name)
    return dict.fromkeys(views, "view") | dict.fromkeys(tables, "table")


def describe_environment(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Query each model of an environment by name for its row count, maximum LSN and unsettled transaction counts."""
    warehouse = environment(spark, location, name)
    lag_days = Settings.stored_in(warehouse).lag_days

    def describe_model(model: str, kind: str) -> DataFrame:
        df = spark.table(model)
        awaiting, missing = _UNSETTLED_COUNT_EXPRS.get(model, ("NULL", "NULL"))
        max_lsn = "max(cdc_lsn)" if "cdc_lsn" in df.columns else "NULL"
        metric_exprs = {
            "row_count": "count(*)",
            "max_lsn": max_lsn,
            "awaiting": awaiting,
            "missing": missing,
        }
        metadata = {
            "environment": name,
            "model": model,
            "kind": kind,
            "lag_days": lag_days,
        }
        return df.select(
            *[F.lit(value).alias(column) for column, value in metadata.items()],
            *[
                F.expr(expr).cast("long").alias(column)
                for column, expr in metric_exprs.items()
            ],
        )

    return reduce(
        DataFrame.unionByName,
        [describe_model(*model) for model in register_models(warehouse).items()],
    )
