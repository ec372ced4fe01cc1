"""Read input tables by name, always with their declared schema.

Jobs take their input as ``Tables``: either a mapping from table names to DataFrames or Parquet
paths, or a directory. Within a directory, a table resolves to the first of these that exists:

- ``<name>/``, a warehouse table or a directory of raw files (see ``files``);
- ``<name>.parquet``, a Parquet file or directory.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gatehold.functions.times import is_on_days
from gatehold.runtime import create_local_df
from gatehold.schemas import DAILY_FEEDS, FILE_LINES, INPUT_TABLES
from gatehold.sources import files
from gatehold.sources.folder import Folder
from gatehold.sources.layouts import STORED_INPUTS
from gatehold.sources.table import Table

Tables = str | Mapping[str, str | DataFrame]


def has_table(spark: SparkSession, tables: Tables, name: str) -> bool:
    """Return whether ``tables`` contains the named table."""
    if isinstance(tables, Mapping):
        return name in tables
    if not Folder(spark, tables).exists():
        raise FileNotFoundError(f"there is no folder of tables at {tables}")
    return any(
        Folder(spark, f"{tables}/{name}{suffix}").exists()
        for suffix in (".parquet", "")
    )


def read_table(
    spark: SparkSession,
    tables: Tables,
    name: str,
    *,
    days: Collection[str] | None = None,
) -> DataFrame:
    """Read an input table. For flight and weather tables, ``days`` limits the scan."""
    schema = INPUT_TABLES[name]
    if isinstance(tables, Mapping) and isinstance(tables[name], DataFrame):
        df = tables[name].select(*schema.names)
    elif table := stored_table(spark, tables, name):
        df = table.read(table.parts(days=days)).select(*schema.names)
    elif (table_dir := _table_folder(spark, tables, name)) and schema == FILE_LINES:
        df = files.read_lines(spark.read, table_dir)
    elif table_dir and name in DAILY_FEEDS:
        df = files.read_documents(spark.read, table_dir, schema)
    else:
        df = spark.read.schema(schema).parquet(_parquet_path(tables, name))
    if days is None:
        return df
    time_field = schema[STORED_INPUTS[name].day_column]
    return df.filter(
        is_on_days(col(time_field.name), time_field.dataType.simpleString(), days)
    )


def read_if_present(spark: SparkSession, tables: Tables, name: str) -> DataFrame:
    """Read an optional input table, returning an empty DataFrame if it is missing."""
    exists = has_table(spark, tables, name)
    return (
        read_table(spark, tables, name)
        if exists
        else create_local_df(spark, INPUT_TABLES[name])
    )


def stored_table(spark: SparkSession, tables: Tables, name: str) -> Table | None:
    """Open the named input as a warehouse table with change tracking; return None if it is not one."""
    if name not in STORED_INPUTS or not (
        table_dir := _table_folder(spark, tables, name)
    ):
        return None
    table = Table(spark, table_dir, STORED_INPUTS[name])
    if not table.exists():
        raise FileNotFoundError(f"{table_dir} holds no published table")
    return table


def input_versions(spark: SparkSession, tables: Tables, *names: str) -> dict | None:
    """Return version markers for detecting input changes, or None if any cannot be determined."""
    versions = {}
    for name in names:
        if isinstance(tables, Mapping) and isinstance(tables[name], DataFrame):
            return None
        path = _parquet_path(tables, name)
        table = stored_table(spark, tables, name)
        if not table and not Folder(spark, path).exists():
            return None
        versions |= table.mark if table else {path: Folder(spark, path).signature()}
    return versions


def read_tables(spark: SparkSession, tables: Tables, *names: str) -> list[DataFrame]:
    """Read multiple input tables in the order given."""
    return [read_table(spark, tables, name) for name in names]


def stream_table(
    spark: SparkSession, tables: Tables, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet table or a directory of raw daily files as a file stream."""
    if isinstance(tables, Mapping) and isinstance(tables[name], DataFrame):
        return tables[name]
    if stored_table(spark, tables, name):
        raise ValueError(
            f"{name} is a warehouse table, whose rows are replaced; it is no stream"
        )
    # By default Spark ignores files over a week older than the newest, such as copied backfills.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if name in DAILY_FEEDS and (table_dir := _table_folder(spark, tables, name)):
        return files.read_documents(reader, table_dir, INPUT_TABLES[name])
    path = _parquet_path(tables, name)
    if Folder(spark, path).is_file():
        # The file source requires a directory or glob, so use a glob that matches only this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.schema(INPUT_TABLES[name]).parquet(path)


def _table_folder(spark: SparkSession, tables: Tables, name: str) -> str | None:
    if isinstance(tables, Mapping) or not Folder(spark, f"{tables}/{name}").exists():
        return None
    return f"{str(tables).rstrip('/')}/{name}"


def _parquet_path(tables: Tables, name: str) -> str:
    return (
        str(tables[name]) if isinstance(tables, Mapping) else f"{tables}/{name}.parquet"
    )
