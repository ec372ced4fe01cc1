"""Test helpers for small synthetic corpora."""

import random

import pyarrow as pa

DOCUMENT_SCHEMA = "doc_id long, text string"


def create_df(spark, rows, schema=DOCUMENT_SCHEMA, num_partitions=3):
    """Create a DataFrame via Arrow so that reading it does not require a Python worker."""
    empty_df = spark.createDataFrame([], schema)
    records = [dict(zip(empty_df.columns, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, empty_df.limit(0).toArrow().schema)
    return spark.createDataFrame(table, empty_df.schema).repartition(num_partitions)


def words(seed, count, alphabet="abcdefghijklmnop"):
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def random_text(seed, count, alphabet="abcdefghijklmnop"):
    return " ".join(words(seed, count, alphabet))


def by_id(result, key="doc_id"):
    rows = result.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def uses_python_worker(result):
    plan = result._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("Python", "Pandas", "Arrow"))
