"""Split raw files into lines and parse them into records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, posexplode

from gatehold.functions.delimited import parse_csv_record, text_lines
from gatehold.operators.shaping import with_pushdown_barrier


def explode_body_lines(files: DataFrame) -> DataFrame:
    """Explode ``body`` into one row per line, numbered from 0. A null body is treated as empty."""
    lines = text_lines(coalesce("body", lit("")))
    return files.select("*", posexplode(lines).alias("line_no", "line")).drop("body")


def filter_data_lines(lines: DataFrame, *, header: bool = True) -> DataFrame:
    """Drop empty lines and, if ``header`` is true, the header line."""
    non_empty = lines.filter(col("line") != "")
    return non_empty.filter(col("line_no") != 0) if header else non_empty


def with_parsed_record(lines: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Parse each CSV line into a ``record`` struct of ``field_names``, or null if malformed."""
    return with_pushdown_barrier(
        lines, record=parse_csv_record(col("line"), field_names)
    )
