"""The warehouse directory where jobs store tables, quarantined rows, models and reports."""

import logging
import uuid
from collections.abc import Collection
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gatehold.runtime import scratch_folder
from gatehold.schemas import INPUT_TABLES
from gatehold.sources.folder import Journal
from gatehold.sources.inputs import Tables, has_table, read_table, stored_table
from gatehold.sources.layouts import QUARANTINE
from gatehold.sources.table import Layout, Table

log = logging.getLogger("gatehold")

# Value of the source column for a table's seed rows.
SEED = "seed"
# Metadata flag that prevents a table from being seeded twice.
SEEDED = {SEED: True}


class Savable(Protocol):
    def save(self, spark: SparkSession, path: str) -> None: ...


class Warehouse:
    """Storage for all job outputs under ``root``, which defaults to a new shared scratch path."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root or scratch_folder(spark)).rstrip("/")

    def table(self, layout: Layout) -> Table:
        return Table(self.spark, f"{self.root}/{layout.name}", layout)

    def quarantine(self, job: str) -> Table:
        """Open a job's table of rejected rows, with their reject reasons and input locations."""
        return Table(self.spark, f"{self.root}/{QUARANTINE.name}/{job}", QUARANTINE)

    def seeded(self, layout: Layout, tables: Tables) -> Table:
        """Open or create a table, seeding it once from the input table of the same name, if any."""
        table = self.table(layout)
        if self._awaits_seed(table, tables):
            seed_df = read_table(self.spark, tables, layout.name)
            table.write(seed_df.withColumn("source", lit(SEED)), notes=SEEDED)
        return table.create()

    def known_rows(
        self, layout: Layout, tables: Tables, days: Collection[str] | None = None
    ) -> DataFrame:
        """Return the stored rows plus any pending seed rows, without writing to the table."""
        table = self.table(layout)
        stored_df = table.read(table.parts(days=days)).select(
            *INPUT_TABLES[layout.name].names
        )
        if not self._awaits_seed(table, tables):
            return stored_df
        return stored_df.unionByName(
            read_table(self.spark, tables, layout.name, days=days)
        )

    def sole_table(self, layout: Layout, tables: Tables) -> Table | None:
        """Return the single warehouse table that contains all ``known_rows``, if there is one."""
        table = self.table(layout)
        if not self._awaits_seed(table, tables):
            return table
        return None if table.parts() else stored_table(self.spark, tables, layout.name)

    def save_model(self, name: str, model: Savable, **metadata: Any) -> None:
        """Save a model to a new directory, then register it as the current version of ``name``."""
        model_dir = f"models/{name}/{uuid.uuid4().hex[:12]}"
        model.save(self.spark, f"{self.root}/{model_dir}")
        self._model_versions(name).add({"folder": model_dir, **metadata})

    def saved_model(self, name: str) -> dict[str, Any] | None:
        """Return the metadata and ``path`` of the named model's current version, if any."""
        entry = self._model_versions(name).read()
        return {**entry, "path": f"{self.root}/{entry['folder']}"} if entry else None

    def report(self, job: str, **metrics: Any) -> None:
        """Log a run's metrics and save them under ``reports/<job>``."""
        log.info("%s: %s", job, metrics)
        self._reports(job).add(metrics)

    def last_report(self, job: str) -> dict[str, Any]:
        return self._reports(job).read()

    def _model_versions(self, name: str) -> Journal:
        return Journal(self.spark, f"{self.root}/models/{name}/versions")

    def _reports(self, job: str) -> Journal:
        return Journal(self.spark, f"{self.root}/reports/{job}")

    def _awaits_seed(self, table: Table, tables: Tables) -> bool:
        input_is_warehouse_root = (
            isinstance(tables, str) and tables.rstrip("/") == self.root
        )
        if input_is_warehouse_root or table.notes.get(SEED):
            return False
        return has_table(self.spark, tables, table.layout.name)
