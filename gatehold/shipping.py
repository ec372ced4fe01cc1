"""Distribute this package to Spark executors."""

import io
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from gatehold.runtime import scratch_folder
from gatehold.sources.folder import Folder

_shipped_contexts = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Zip and ship this package once per application so executors do not need it installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    if sc in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    staging_dir = Folder(spark, scratch_folder(spark))
    archive_name = f"{staging_dir.path.rpartition('/')[2]}.zip"
    staging_dir.publish_bytes(archive_name, buffer.getvalue())
    sc.addPyFile(f"{staging_dir.path}/{archive_name}")
    _shipped_contexts.add(sc)
