"""Versioned Parquet tables that give readers a consistent snapshot during writes.

Plain Parquet cannot be overwritten atomically, so every write goes to a new `version=<number>-<label>` folder and
is committed only once Spark writes its success marker. A job that fails midway leaves the previous version readable,
and a read is always a plain scan. A table supports one writer at a time, and nothing is ever deleted.
"""

import re

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tallyloom.sources.folders import SUCCESS_MARKER_OPTIONS, SUCCESS_MARKER, Folder


def next_subfolder_name(folder: Folder, prefix: str, label: str | None) -> str:
    """Return the next sequential subfolder name in `folder`, formatted as `<prefix>=<number>-<label>`."""
    if label and not re.fullmatch(r"[\w.-]+", label):
        raise ValueError(
            f"A label may hold only letters, digits, '_', '.' and '-', unlike {label!r}."
        )
    existing_names = folder.matches("[!._]*")
    if any(not name.startswith(f"{prefix}=") for name in existing_names):
        raise FileExistsError(
            f"{folder.path} holds other files, which this table would hide from its readers."
        )
    return f"{prefix}={max(map(number_of, existing_names), default=0) + 1:09d}" + (
        f"-{label}" if label else ""
    )


def number_of(name: str) -> int:
    """Parse the sequence number from a name generated by `next_subfolder_name`."""
    return int(name.partition("=")[2].partition("-")[0])


def label_of(name: str) -> str:
    """Parse the label from a name generated by `next_subfolder_name`, or return an empty string if it has none."""
    return name.partition("-")[2]


class VersionLog:
    """The version history at `path`. A write may have a label, such as a run date, so that a retry can detect it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._folder = Folder(spark, path)

    def complete(self) -> list[str]:
        """Return the folder names of the committed versions, oldest first."""
        return [
            marker.partition("/")[0]
            for marker in self._folder.matches(f"version=*/{SUCCESS_MARKER}")
        ]

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self.complete())

    def labels(self) -> list[str]:
        """Return the labels of the committed versions, oldest first."""
        return [label for label in map(label_of, self.complete()) if label]

    def newest(self) -> str:
        """Return the folder name of the latest committed version."""
        if not (versions := self.complete()):
            raise FileNotFoundError(f"Nothing has been written to {self.path}.")
        return versions[-1]

    def add(self, writer: DataFrameWriter, label: str | None = None) -> str:
        """Write a new version with `writer` and return its path."""
        version_path = (
            f"{self.path}/{next_subfolder_name(self._folder, 'version', label)}"
        )
        writer.options(**SUCCESS_MARKER_OPTIONS).save(version_path)
        return version_path


class StoredTable(VersionLog):
    """A table that is fully overwritten on each write."""

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the result."""
        return self.spark.read.parquet(f"{self.path}/{self.newest()}")

    def replace(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table with `rows`, unless `label` is already committed, and return the table's contents."""
        if label and label in self.labels():
            return self.read()
        return self.spark.read.schema(rows.schema).parquet(
            self.add(rows.write.format("parquet"), label)
        )
