"""A versioned table that supports overwriting individual partitions.

Each version contains the partitions it wrote, plus a manifest with the schema and the other partitions' locations:

    <table>/version=000000002/section=2026-03/bucket=1/part-....parquet
    <table>/version=000000002/_layout.json
"""

import json
from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallyloom.schemas import TEXT
from tallyloom.sources.folders import SUCCESS_MARKER_OPTIONS
from tallyloom.sources.stored import VersionLog, label_of, next_subfolder_name

_MANIFEST_FILE = "_layout.json"


class TableManifest(NamedTuple):
    """A table's schema, its stored settings, and a mapping from each partition path to the version containing it."""

    schema: StructType
    settings: Mapping[str, int]
    version_of: Mapping[str, str]


class PartitionedTable(VersionLog):
    """A table at `path` with Hive-style partitions for `partition_schema`. Partition values must not need escaping."""

    def __init__(self, spark: SparkSession, path: str, partition_schema: StructType):
        super().__init__(spark, path)
        self._partitioned_by = partition_schema

    def layout(self) -> TableManifest:
        """Return the manifest of the latest committed version."""
        version = self.newest()
        manifest = json.loads(self._folder.read_text(f"{version}/{_MANIFEST_FILE}"))
        written = {
            folder.partition("/")[2]: version
            for folder in self._partition_folders(version)
        }
        return TableManifest(
            StructType.fromJson(manifest["schema"]),
            manifest["settings"],
            manifest["untouched"] | written,
        )

    def scan(self) -> DataFrame:
        """Read the current snapshot, including partition columns. Later writes do not affect the result."""
        return self._scan(self.layout())

    def read(self) -> DataFrame:
        """Read the current snapshot without the partition columns."""
        return self.scan().drop(*self._partitioned_by.names)

    def read_peak(self, column: str) -> DataFrame:
        """Read a subset that includes every row with the maximum value of `column`, which should mostly increase.

        The most recently written partitions give a lower bound, so the scan can skip row groups using Parquet statistics.
        """
        manifest, df = self.layout(), self.read()
        latest_version = max(manifest.version_of.values(), default=None)
        latest_partitions = {
            name: version
            for name, version in manifest.version_of.items()
            if version == latest_version
        }
        if latest_partitions == manifest.version_of:
            return df
        (lower_bound,) = (
            self._scan(manifest._replace(version_of=latest_partitions))
            .agg(F.max(column))
            .toArrow()[0]
            .to_pylist()
        )
        return df if lower_bound is None else df.filter(F.col(column) >= lower_bound)

    def rewrite(
        self,
        rows: DataFrame,
        partitions: Collection[str],
        label: str | None = None,
        **settings: int,
    ) -> None:
        """Overwrite `partitions` with `rows`. Rows may create new partitions but must not fall in other existing ones."""
        existing_partitions = self.layout().version_of if self.exists() else {}
        untouched = {
            name: version
            for name, version in existing_partitions.items()
            if name not in partitions
        }
        self._write(
            rows.hint("rebalance", *self._partitioned_by.names),
            untouched,
            label,
            settings,
        )

    def copy_from(self, source: "PartitionedTable") -> None:
        """Copy the rows, settings and latest label of an identically partitioned table to new files, without a shuffle."""
        self._write(
            source.scan(), {}, label_of(source.newest()), source.layout().settings
        )

    def superseded_folders(self) -> list[str]:
        """List the partition folders of older versions that the current snapshot no longer references."""
        latest_version = self.newest()
        active_folders = {
            f"{version}/{name}" for name, version in self.layout().version_of.items()
        }
        older_folders = (
            folder
            for folder in self._partition_folders("version=*")
            if folder < latest_version
        )
        return [
            f"{self.path}/{folder}"
            for folder in older_folders
            if folder not in active_folders
        ]

    def _write(
        self,
        rows: DataFrame,
        untouched: Mapping[str, str],
        label: str | None,
        settings: Mapping[str, int],
    ) -> None:
        version = next_subfolder_name(self._folder, "version", label)
        manifest = {
            "schema": rows.schema.jsonValue(),
            "settings": settings,
            "untouched": untouched,
        }
        self._folder.write_text(f"{version}/{_MANIFEST_FILE}", json.dumps(manifest))
        writer = rows.write.partitionBy(*self._partitioned_by.names)
        writer.mode("append").options(**SUCCESS_MARKER_OPTIONS).parquet(
            f"{self.path}/{version}"
        )

    def _scan(self, manifest: TableManifest) -> DataFrame:
        reader = self.spark.read.schema(
            StructType([*manifest.schema, StructField("version", TEXT)])
        )
        folders = [
            f"{self.path}/{version}/{name}"
            for name, version in manifest.version_of.items()
        ]
        return reader.option("basePath", self.path).parquet(*folders).drop("version")

    def _partition_folders(self, version: str) -> list[str]:
        return self._folder.matches(
            "/".join([version, *(f"{name}=*" for name in self._partitioned_by.names)])
        )
