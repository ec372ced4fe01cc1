"""Versioned Parquet and CSV tables that use write-audit-publish to survive interrupted jobs.

An in-place overwrite deletes the old rows before the new ones are committed, and a dynamic
partition overwrite cannot empty a partition. Instead, Spark writes every change to a new
directory, and a JSON manifest then lists the directories that make up the table::

    departures/data/write=<id>/date=2025-01-16/source=pages-2025-01-17/part-*.parquet
    departures/versions/0000000002.json

Readers see the previous version until the manifest is published. Published files are never
modified or deleted, so a job can safely read the rows it is overwriting.
"""

import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from gatehold.functions.delimited import CSV_DIALECT
from gatehold.functions.times import UNDATED, day_label
from gatehold.runtime import create_local_df
from gatehold.sources.folder import Folder, Journal

_CSV_OPTIONS = {
    **CSV_DIALECT,
    "multiLine": True,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "mode": "FAILFAST",
}
# Spark's directory name for a null partition value.
_NULL_LABEL = "__HIVE_DEFAULT_PARTITION__"


class RowCountError(RuntimeError):
    """Raised when the row count read back after a write differs from the expected count."""


@dataclass(frozen=True)
class Layout:
    """A table's name, schema and storage layout.

    Rows are partitioned by the calendar day of ``day_column``, if set, and by the ``source``
    column, if present. This lets a job overwrite one day or load without affecting the others.
    ``optional`` columns default to null when a writer omits them.
    """

    name: str
    schema: StructType
    day_column: str | None = None
    optional: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    format: str = "parquet"
    header: bool = True

    @property
    def options(self) -> dict[str, Any]:
        return {**_CSV_OPTIONS, "header": self.header} if self.format == "csv" else {}

    @property
    def labels(self) -> list[str]:
        """The partition column names.

        Parquet tables partition directly on ``date`` to enable partition pruning. Otherwise a
        ``day`` column is derived, so Parquet files keep their timestamps and CSV files their dates.
        """
        partition_cols = ["source"] if "source" in self.schema.names else []
        if self.day_column:
            use_date_col = self.day_column == "date" and self.format == "parquet"
            partition_cols.insert(0, "date" if use_date_col else "day")
        return partition_cols

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast columns to match the schema, filling missing optional ones with null."""
        missing_cols = set(self.optional) - set(df.columns)
        exprs = {
            name: "NULL" if name in missing_cols else f"`{name}`"
            for name in self.schema.names
        }
        dtypes = {field.name: field.dataType.simpleString() for field in self.schema}
        return df.selectExpr(
            *(f"CAST({exprs[n]} AS {dtypes[n]}) AS `{n}`" for n in dtypes)
        )

    def arrange(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the schema, add partition columns, and sort or rebalance for writing."""
        typed_df = self.conform(df)
        if "day" in self.labels:
            typed_df = typed_df.withColumn("day", day_label(col(self.day_column)))
        if self.sort_by:
            return typed_df.orderBy(*self.labels, *self.sort_by)
        # Unlike repartition, rebalance splits skewed partitions and coalesces small ones.
        return typed_df.hint("rebalance", *self.labels) if self.labels else typed_df


class Part(NamedTuple):
    """A partition directory and its day and source values."""

    folder: str
    day: str | None
    source: str | None

    @classmethod
    def at(cls, directory: str) -> "Part":
        partition_values = dict(
            segment.split("=", 1) for segment in directory.split("/") if "=" in segment
        )
        day = partition_values.get("date", partition_values.get("day"))
        return cls(
            directory,
            UNDATED if day == _NULL_LABEL else day,
            partition_values.get("source"),
        )


class Table:
    """A snapshot of a table at the time it was opened, plus this instance's own writes.

    ``notes`` holds metadata committed with the data, such as which inputs have been loaded.
    Only one writer is supported at a time; committing from a stale snapshot fails.
    """

    def __init__(self, spark: SparkSession, path: str, layout: Layout):
        self.spark = spark
        self.path = path
        self.layout = layout
        self._versions = Journal(spark, f"{path}/versions")
        self.version = self._versions.last_number()
        manifest = self._versions.read(self.version)
        if manifest and manifest["columns"] != layout.schema.simpleString():
            raise ValueError(
                f"{path} was created with other columns: {manifest['columns']}"
            )
        self._parts = [Part.at(directory) for directory in manifest.get("folders", [])]
        self.notes: dict[str, Any] = manifest.get("notes", {})

    def exists(self) -> bool:
        return self.version > 0

    def create(self) -> "Table":
        """Create an empty table with the declared schema if it does not exist."""
        if not self.exists():
            self._publish([], {})
        return self

    def parts(
        self,
        *,
        days: Collection[str] | None = None,
        sources: Collection[str] | None = None,
    ) -> list[Part]:
        """Return the table's partitions, optionally filtered by day and source."""
        return [
            partition
            for partition in self._parts
            if (days is None or partition.day in days)
            and (sources is None or partition.source in sources)
        ]

    def days(self) -> set[str]:
        """Return the days that contain data."""
        return {partition.day for partition in self._parts}

    def days_changed_since(self, version: int) -> set[str]:
        """Return the days with files added or removed since ``version``."""
        previous_partitions = map(
            Part.at, self._versions.read(version).get("folders", [])
        )
        return {
            partition.day
            for partition in set(self._parts).symmetric_difference(previous_partitions)
        }

    @property
    def mark(self) -> dict[str, int]:
        """The marker that a downstream table stores to record which version it has processed."""
        return {self.path: self.version}

    def days_unseen_by(self, downstream: "Table") -> set[str] | None:
        """Return the days changed since ``downstream`` stored this table's ``mark``, or None if unknown."""
        last_version = downstream.notes.get(self.path)
        return (
            None
            if last_version is None or last_version > self.version
            else self.days_changed_since(last_version)
        )

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted directories for a retention job to delete.

        They are safe to delete once all jobs that opened the table earlier have finished.
        """
        unreferenced_dirs = set(self._folders("data/write=*")) - {
            partition.folder for partition in self._parts
        }
        return [f"{self.path}/{directory}" for directory in sorted(unreferenced_dirs)]

    def read(self, partitions: Collection[Part] | None = None) -> DataFrame:
        """Read the whole table or only the given ``partitions``."""
        layout = self.layout
        paths = [
            f"{self.path}/{partition.folder}"
            for partition in (self._parts if partitions is None else partitions)
        ]
        if not paths:
            return create_local_df(self.spark, layout.schema)
        reader = self.spark.read.options(basePath=f"{self.path}/data", **layout.options)
        df = reader.load(paths, layout.format, layout.schema)
        return df.selectExpr(*(f"`{name}`" for name in layout.schema.names))

    def write(
        self,
        df: DataFrame,
        *,
        replacing: Collection[Part] = (),
        expected_rows: int | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> list[Part]:
        """Append ``df`` by column name and drop the ``replacing`` partitions in one atomic commit.

        If ``expected_rows`` is set, the write is committed only if the written row count matches.
        Returns the new partitions.
        """
        new_partitions = self._write_files(df, expected_rows)
        self._publish(
            {*self._parts, *new_partitions} - set(replacing),
            {**self.notes, **(notes or {})},
        )
        return new_partitions

    def overwrite(
        self,
        df: DataFrame,
        *,
        expected_rows: int | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Overwrite all rows and the ``notes`` metadata, then read the table back."""
        self._publish(self._write_files(df, expected_rows), dict(notes or {}))
        return self.read()

    def _write_files(self, df: DataFrame, expected_rows: int | None) -> list[Part]:
        layout = self.layout
        write_dir = f"data/write={self.version + 1:06}-{uuid.uuid4().hex[:12]}"
        writer = (
            layout.arrange(df)
            .write.options(**layout.options)
            .partitionBy(*layout.labels)
        )
        writer.save(f"{self.path}/{write_dir}", layout.format)
        new_partitions = [Part.at(directory) for directory in self._folders(write_dir)]
        if (
            expected_rows is not None
            and (row_count := self.read(new_partitions).count()) != expected_rows
        ):
            raise RowCountError(
                f"{self.path}: {expected_rows} rows offered, {row_count} stored"
            )
        return new_partitions

    def _folders(self, parent_dir: str) -> list[str]:
        pattern = "/".join(
            [parent_dir, *(f"{column}=*" for column in self.layout.labels)]
        )
        return Folder(self.spark, self.path).glob(pattern)

    def _publish(self, partitions: Collection[Part], notes: dict[str, Any]) -> None:
        partitions = sorted(partitions)
        manifest = {
            "columns": self.layout.schema.simpleString(),
            "folders": [partition.folder for partition in partitions],
            "notes": notes,
        }
        self._versions.add(manifest, self.version + 1)
        self.version, self._parts, self.notes = self.version + 1, partitions, notes
