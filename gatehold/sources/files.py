"""Read raw CSV and HTML files as input tables.

Partition directories supply the metadata that is missing from the file contents::

    departure_exports/origin=QHUB/2021-11.csv
    staged_flights/origin=QHUB/feed=yesterday/flights_2025-01-16.csv
    weather_payloads/origin=QHUB/feed=today/fetch_date=2025-01-17/request_date=2025-01-17/1.csv
    flight_pages/origin=QHUB/fetch_date=2025-01-17/<percent-encoded page URL>

A file's landing ID is derived from its modification time, so the latest attempt takes precedence.
Streams read each path only once, so land their files in a subdirectory such as ``attempt=2/``.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timezone,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    replace,
    shiftleft,
    to_utc_timestamp,
    try_url_decode,
    unix_millis,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import BinaryType, StructType, TimestampType

from gatehold.runtime import checkpointed
from gatehold.schemas import FILE_LINES, LONG, TEXT, schema

_BINARY_FILE = schema(
    path=TEXT, modificationTime=TimestampType(), length=LONG, content=BinaryType()
)
_PARTITION_COLUMNS = ("origin", "feed", "fetch_date", "request_date")
# The low bits of a landing ID hold a path hash to distinguish files from the same millisecond.
_PATH_BITS = 21


def read_lines(reader: DataFrameReader, input_dir: str) -> DataFrame:
    """Read text files of any size as numbered lines with the ``FILE_LINES`` schema.

    Large files are read in splits. Line numbers are offset by the line count of preceding splits.
    """
    text_df = reader.schema(schema(value=TEXT, origin=TEXT)).text(
        input_dir, lineSep="\n"
    )
    lines_df = checkpointed(
        text_df.select(
            xxhash64("_metadata.file_path").alias("file_id"),
            "origin",
            regexp_replace("value", r"\r\z", "").alias("line"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    line_count = count("*")
    preceding_count = (
        F.sum(line_count).over(Window.partitionBy("file_id").orderBy("split"))
        - line_count
    )
    offsets_df = lines_df.groupBy("file_id", "split").agg(
        (preceding_count - F.min("serial")).alias("shift")
    )
    numbered_df = lines_df.join(offsets_df, ["file_id", "split"]).withColumn(
        "line_no", (col("serial") + col("shift")).cast("int")
    )
    return numbered_df.select(*FILE_LINES.names)


def read_documents(
    reader: DataFrameReader | DataStreamReader, input_dir: str, table_schema: StructType
) -> DataFrame:
    """Read one row per daily file, API response or page, with the ID first and the content last."""
    partition_schema = StructType(
        [field for field in table_schema if field.name in _PARTITION_COLUMNS]
    )
    # Unlike the text source, binaryFile opens a file only if its content column is selected.
    files_df = reader.load(
        input_dir, "binaryFile", schema(_BINARY_FILE, partition_schema)
    )
    # Spark reports a URI-encoded file name, in which a plus sign is literal rather than a space.
    file_name = _percent_decoded(col("_metadata.file_name"))
    landed_at = col("_metadata.file_modification_time")
    path_hash = pmod(xxhash64("_metadata.file_path"), 2**_PATH_BITS)
    derived_cols = {
        table_schema.names[0]: shiftleft(unix_millis(landed_at), _PATH_BITS)
        + path_hash,
        "file_name": file_name,
        "url": _percent_decoded(file_name),
        "landed_at": to_utc_timestamp(landed_at, current_timezone()).cast(
            "timestamp_ntz"
        ),
        table_schema.names[-1]: make_valid_utf8(col("content").cast("string")),
    }
    return files_df.withColumns(derived_cols).select(*table_schema.names)


def _percent_decoded(text: Column) -> Column:
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)
