"""Ordinal encoding of categorical features, fitted once on history for training and scoring."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from gatehold.operators.census import FLIGHT_TEXT_COLUMNS, WEATHER_TEXT_COLUMNS
from gatehold.operators.ranking import with_row_index
from gatehold.operators.shaping import estimate_row_bytes, hint_lookup_by_size
from gatehold.schemas import INT, TEXT, schema

CODEBOOK_SCHEMA = schema(feature=TEXT, value=TEXT, code=INT)

TEXT_FEATURES = (*FLIGHT_TEXT_COLUMNS, *WEATHER_TEXT_COLUMNS)


@dataclass(frozen=True)
class CodeBook:
    """A ``CODEBOOK_SCHEMA`` lookup table, with each feature's cardinality and size in bytes.

    A feature's n values are indexed from 0 in code point order. Null and unseen values map to n.
    """

    codes: DataFrame
    sizes: dict[str, int]
    bytes: dict[str, int]

    @classmethod
    def of(cls, codes: DataFrame) -> "CodeBook":
        """Build a codebook from a lookup table, computing each feature's cardinality and size."""
        stats_df = codes.groupBy("feature").agg(
            count("*"), F.sum(estimate_row_bytes(codes))
        )
        codebook = cls(
            codes, dict.fromkeys(TEXT_FEATURES, 0), dict.fromkeys(TEXT_FEATURES, 0)
        )
        for feature, cardinality, size_bytes in stats_df.collect():
            codebook.sizes[feature], codebook.bytes[feature] = cardinality, size_bytes
        return codebook

    @classmethod
    def fit(cls, values: DataFrame) -> "CodeBook":
        """Assign ordinal codes to distinct (``feature``, ``value``) rows."""
        codebook = cls.of(with_row_index(values, ["feature", "value"]))
        feature_offset = sum(
            when(col("feature") > name, size).otherwise(0)
            for name, size in codebook.sizes.items()
        )
        code = (col("position") - feature_offset).cast("int").alias("code")
        return replace(codebook, codes=codebook.codes.select("feature", "value", code))

    def encode(self, df: DataFrame) -> DataFrame:
        """Add a ``<feature>_code`` column for each categorical feature."""
        for feature in TEXT_FEATURES:
            codes = self.codes.filter(col("feature") == feature).selectExpr(
                f"value AS {feature}", f"code AS {feature}_code"
            )
            df = df.join(
                hint_lookup_by_size(codes, self.bytes[feature]), feature, "left"
            )
        return df.fillna(
            {f"{feature}_code": size for feature, size in self.sizes.items()}
        )


def unpivot_text_features(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot features to non-null (``feature``, ``value``) rows, retaining ``keep`` columns."""
    unpivoted_df = df.unpivot(list(keep), list(features), "feature", "value")
    return unpivoted_df.filter(col("value").isNotNull())
