"""Incremental staging of transaction changes, so that later runs parse only newly loaded data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tallyloom.models.ledger import KEY
from tallyloom.models.staging import stage_transactions
from tallyloom.operators.changes import get_current_state
from tallyloom.schemas import layout
from tallyloom.sources.partitioned import PartitionedTable

_SECONDS_PER_DAY = 86_400


class StagedChanges(PartitionedTable):
    """A table at `path` with the latest change per transaction and UTC load day."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, layout(load_day=IntegerType()))

    def refreshed(self, raw_events: DataFrame) -> DataFrame:
        """Refresh stale partitions and return the staged changes.

        The result yields the same current transactions as staging all of `raw_events`, which must be the rows of an
        append-only raw table up to some load time cutoff. A partition is restaged when its row count or latest load
        time changes, so rows may arrive arbitrarily late and the cutoff may also move backwards.
        """
        load_day = F.floor(F.unix_seconds("loaded_at") / _SECONDS_PER_DAY).cast("int")
        hashes_df = raw_events.groupBy(load_day).agg(
            F.xxhash64(F.count("*"), F.max("loaded_at"))
        )
        new_hashes = {str(day): day_hash for day, day_hash in hashes_df.collect()}
        stored_hashes = self.layout().settings if self.exists() else {}
        stale_days = [
            int(day)
            for day in new_hashes | stored_hashes
            if new_hashes.get(day) != stored_hashes.get(day)
        ]
        if stale_days or not self.exists():
            # Unlike the filter on load days, this lower bound can be pushed down to skip old row groups.
            start_ts = F.timestamp_seconds(
                F.lit(min(stale_days, default=0) * _SECONDS_PER_DAY)
            )
            staged = stage_transactions(
                raw_events.filter(
                    (F.col("loaded_at") >= start_ts) & load_day.isin(stale_days)
                )
            )
            latest = get_current_state(
                staged.withColumn("load_day", load_day),
                [*KEY, "load_day"],
                keep_deletes=True,
            )
            self.rewrite(
                latest, [f"load_day={day}" for day in stale_days], **new_hashes
            )
        return self.read()
