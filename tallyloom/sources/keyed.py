"""A stored table with one row per key, where a merge rewrites only the affected partitions."""

from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tallyloom.operators.merge import overwrite_rows
from tallyloom.runtime import cached, get_tuning_value
from tallyloom.schemas import TEXT, layout
from tallyloom.sources.partitioned import PartitionedTable

_PARTITION_SCHEMA = layout(section=TEXT, bucket=IntegerType())
_PARTITION_PATH_EXPR = "concat('section=', section, '/bucket=', bucket)"


class KeyedTable(PartitionedTable):
    """A table at `path`, partitioned by the SQL expression `section` and by a hash bucket of `keys`.

    Choose a section in which changes cluster, such as a month. A write with an already committed `label` is a no-op.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], section: str
    ):
        super().__init__(spark, path, _PARTITION_SCHEMA)
        self.keys = list(keys)
        self._section = section

    def replace(self, rows: DataFrame, label: str | None = None) -> None:
        """Overwrite the whole table with `rows`, using the session's configured bucket count."""
        if label not in self.labels():
            buckets = get_tuning_value(self.spark, "buckets")
            all_partitions = self.layout().version_of if self.exists() else ()
            self.rewrite(
                self._placed(rows, buckets), all_partitions, label, buckets=buckets
            )

    def lookup(
        self, wanted: DataFrame, partition_paths: Collection[str] | None = None
    ) -> DataFrame:
        """Return rows whose keys appear in `wanted`, which has the table's schema. Only matching buckets are read."""
        partitions = (
            self._folders_of(wanted) if partition_paths is None else partition_paths
        )
        bucket_ids = {int(partition.rpartition("=")[2]) for partition in partitions}
        candidates_df = (
            self.scan()
            .filter(F.col("bucket").isin(bucket_ids))
            .drop(*_PARTITION_SCHEMA.names)
        )
        keys_df = wanted.select(F.struct(*self.keys).alias("_key"))
        return candidates_df.join(
            keys_df, F.struct(*self.keys) == F.col("_key"), "left_semi"
        )

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        label: str | None = None,
    ) -> None:
        """Rewrite the partitions that contain or receive an updated key with `merge_fn(existing_df, updates_df)`."""
        if label in self.labels():
            return
        if not self.exists():
            self.replace(merge_fn(updates_df.limit(0), updates_df), label)
            return
        manifest = self.layout()
        with cached(updates_df) as rows:
            affected = self._folders_of(rows)
            if manifest.version_of.keys() - affected:
                # An update can move a row to another section, so look up its previous partition by key.
                affected |= self._folders_of(self.lookup(rows, affected))
            existing_df = (
                self.scan()
                .filter(F.expr(_PARTITION_PATH_EXPR).isin(affected))
                .drop(*_PARTITION_SCHEMA.names)
            )
            self.rewrite(
                self._placed(merge_fn(existing_df, rows), **manifest.settings),
                affected,
                label,
                **manifest.settings,
            )

    def upsert(
        self, rows: DataFrame, label: str | None = None, remove_if: Column | None = None
    ) -> None:
        """Insert or update `rows`, which must be unique by key. A row matching `remove_if` deletes its key."""
        self.merge(
            rows, partial(overwrite_rows, keys=self.keys, remove_if=remove_if), label
        )

    def _placed(self, rows: DataFrame, buckets: int) -> DataFrame:
        section = F.regexp_replace(
            F.expr(f"coalesce(string({self._section}), 'none')"), r"[^\w-]|^$", "_"
        )
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(buckets)).cast("int")
        return rows.withColumns({"section": section, "bucket": bucket})

    def _folders_of(self, rows: DataFrame) -> set[str]:
        partitioned_df = self._placed(rows, **self.layout().settings)
        return {
            partition
            for (partition,) in partitioned_df.selectExpr(_PARTITION_PATH_EXPR)
            .distinct()
            .collect()
        }
