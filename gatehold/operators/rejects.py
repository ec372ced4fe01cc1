"""Row validation: parsers keep every input line and tag invalid ones with a reject reason.

In addition to its parsed values, a validated row has a ``reject_reason`` (null if accepted),
lineage columns (``landing_id`` and ``line_no``) and, if rejected, the raw ``line``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, when

REJECT_REASON = "reject_reason"


def first_failure_reason(**failures: Column) -> Column:
    """Return the name of the first condition that is true, or null if none is."""
    return coalesce(
        *(when(condition, reason) for reason, condition in failures.items())
    )


def judge(df: DataFrame, **failures: Column) -> DataFrame:
    """Set ``reject_reason`` to the first matching failure, preserving any existing reason."""
    existing_reason = [REJECT_REASON] if REJECT_REASON in df.columns else []
    return df.withColumn(
        REJECT_REASON, coalesce(*existing_reason, first_failure_reason(**failures))
    )


def unreadable(raw_value: Column, parsed_value: Column) -> Column:
    """Check whether a non-null field failed to parse."""
    return raw_value.isNotNull() & parsed_value.isNull()


def nullify_unless_rejected(validated: DataFrame, *columns: str) -> DataFrame:
    """Set ``columns`` to null on accepted rows."""
    is_rejected = col(REJECT_REASON).isNotNull()
    return validated.withColumns(
        {name: when(is_rejected, col(name)) for name in columns}
    )


def deduplicate_accepted(validated: DataFrame) -> DataFrame:
    """Deduplicate accepted rows, ignoring lineage and the raw line, and count their ``copies``."""
    df = nullify_unless_rejected(validated, "landing_id", "line_no", "line")
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def filter_accepted(validated: DataFrame) -> DataFrame:
    return validated.filter(col(REJECT_REASON).isNull()).drop(REJECT_REASON, "line")


def filter_rejected(validated: DataFrame) -> DataFrame:
    return validated.filter(col(REJECT_REASON).isNotNull())
