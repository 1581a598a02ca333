"""An append-only Parquet table with atomic loads that can also be read as a stream.

Each load is a directory, `load=<number>-<label>`, which becomes visible only once complete. Loads are periodically
compacted into large files under `_folded`, and the originals are retained. Batch reads use the compacted copies.
Streams and other direct readers of the directory skip names with a leading underscore, so they see each row once.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tallyloom.schemas import TEXT, layout
from tallyloom.sources.folders import Folder
from tallyloom.sources.stored import label_of, next_subfolder_name, number_of

# Compact every four hours at one load per minute.
LOADS_PER_COMPACTION = 240


class AppendOnlyTable:
    """An append-only table at `path`. `partitions` maps partition column names to the string expressions for them."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partitions: Mapping[str, Column] | None = None,
        loads_per_fold: int = LOADS_PER_COMPACTION,
    ):
        self.spark = spark
        self.path = path
        self._schema = schema
        self._partitions = dict(partitions or {})
        self._loads_per_fold = loads_per_fold
        self._loads = Folder(spark, path)
        self._folds = Folder(spark, f"{path}/_folded")

    def exists(self) -> bool:
        """Return whether the table has any loads."""
        return bool(self._loads.matches("load=*"))

    def labels(self) -> list[str]:
        """Return the load labels, oldest first."""
        return [
            label for label in map(label_of, self._loads.matches("load=*")) if label
        ]

    def read(self) -> DataFrame:
        """Read a snapshot of the table, with the partition columns last. Later loads do not affect the result."""
        compactions = self._folds.matches("load=*")
        uncompacted = self._scan(self._loads, self._loads_after(compactions))
        return (
            self._scan(self._folds, compactions).unionByName(uncompacted)
            if compactions
            else uncompacted
        )

    def appended_after(self, label: str | None) -> DataFrame:
        """Return the rows appended after the load with this label, or all rows if `label` is None."""
        if label is None:
            return self.read()
        matching_loads = [
            name for name in self._loads.matches("load=*") if label_of(name) == label
        ]
        return self._scan(self._loads, self._loads_after(matching_loads))

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append a load unless one with this `label` already exists, then compact if enough loads have accumulated."""
        if label not in self.labels():
            self._loads.add_whole(
                next_subfolder_name(self._loads, "load", label), self._writer(df)
            )
        uncompacted_loads = self._loads_after(self._folds.matches("load=*"))
        if len(uncompacted_loads) >= self._loads_per_fold:
            self._folds.add_whole(
                uncompacted_loads[-1],
                self._writer(self._scan(self._loads, uncompacted_loads)),
            )

    def _loads_after(self, names: list[str]) -> list[str]:
        last_load_number = max(map(number_of, names), default=0)
        return [
            name
            for name in self._loads.matches("load=*")
            if number_of(name) > last_load_number
        ]

    def _scan(self, folder: Folder, names: list[str]) -> DataFrame:
        read_schema = StructType(
            [*self._schema, *layout(load=TEXT, **dict.fromkeys(self._partitions, TEXT))]
        )
        reader = self.spark.read.schema(read_schema)
        if names:
            reader = reader.option("basePath", folder.path)
        return reader.parquet(*[f"{folder.path}/{name}" for name in names]).drop("load")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        """Build a Parquet writer. Rebalancing writes one file per small partition and splits large ones across tasks."""
        projected = df.select(*self._schema.names).withColumns(self._partitions)
        rebalanced = (
            projected.hint("rebalance", *self._partitions)
            if self._partitions
            else projected
        )
        return rebalanced.write.format("parquet").partitionBy(*self._partitions)
