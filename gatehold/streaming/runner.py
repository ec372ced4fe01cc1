"""Helpers for running streaming queries with the available-now trigger."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from gatehold.sources.warehouse import Warehouse


def run_available_now(writer: DataStreamWriter, store: Warehouse, job: str) -> None:
    """Process all new data since the job's checkpoint in the warehouse, then stop."""
    checkpoint_path = f"{store.root}/checkpoints/{job}"
    query = writer.trigger(availableNow=True).start(checkpointLocation=checkpoint_path)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def session_with_state_partitions(
    spark: SparkSession, num_partitions: int
) -> SparkSession:
    """Clone the session so that new streams use ``num_partitions`` state store partitions.

    The count cannot change once a stream has a checkpoint. Queries on ``spark`` are not affected.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if key.startswith("spark.sql.") and not spark.conf.isModifiable(key):
            continue
        if session.conf.get(key, None) != value:
            session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    return session
