"""Exact Jaccard similarity joins on a table of ``doc_id`` and ``shingles`` (an array of hashes)."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    max_by,
    row_number,
)

from gatehold.llm.frames import stored


def verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the (``doc_id``, ``other_id``) pairs whose full sets meet the Jaccard threshold."""
    shingles = sets.select("doc_id", "shingles")
    joined = pairs.join(shingles, "doc_id").join(
        shingles.toDF("other_id", "others"), "other_id"
    )
    overlap = F.size(array_intersect("shingles", "others"))
    is_similar = _meets_jaccard_threshold(
        overlap, F.size("shingles") + F.size("others"), threshold
    )
    return joined.filter(is_similar).select("doc_id", "other_id")


def find_cross_component_candidates(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidate pairs with different ``component_id`` values, with no false negatives.

    Uses prefix and positional filtering (Xiao et al., WWW 2008). With shingles ordered by
    ascending frequency, the overlap of two sets is bounded by the number remaining in each from
    their first shared shingle onwards. This prunes documents that only share a passage. Members
    of a shingle's largest component are never paired with each other.
    """
    postings = sets.select(
        "doc_id",
        "component_id",
        F.size("shingles").alias("size"),
        explode("shingles").alias("shingle"),
    )
    component_stats = postings.groupBy("shingle", "component_id").agg(
        count("*").alias("holders"), F.min("size").alias("least_size")
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        F.sum("holders").alias("holders"),
        F.min("least_size").alias("least_size"),
        max_by("component_id", "holders").alias("largest"),
        count("*").alias("components"),
    )
    cross_component_shingles = stored(
        shingle_stats.filter("components > 1").drop("components")
    )

    frequency_window = Window.partitionBy("doc_id").orderBy(desc("holders"), "shingle")
    remaining, size = col("left"), col("size")
    # Similarity is highest against the smallest set that contains all remaining shingles.
    min_size_sum = size + greatest(remaining, col("least_size"))
    prefixes = stored(
        postings.join(cross_component_shingles, "shingle")
        .withColumn("left", row_number().over(frequency_window))
        .filter(_meets_jaccard_threshold(remaining, min_size_sum, threshold))
        .select("shingle", "doc_id", "component_id", "size", "left", "largest")
    )
    probe_prefixes = prefixes.filter("component_id != largest").alias("a")
    max_overlap = least("a.left", "b.left")
    size_sum = col("a.size") + col("b.size")
    pair_order = "b.component_id = a.largest or a.component_id > b.component_id"
    return (
        probe_prefixes.join(prefixes.alias("b"), "shingle")
        .filter(
            expr(pair_order)
            & _meets_jaccard_threshold(max_overlap, size_sum, threshold)
        )
        .select("a.doc_id", col("b.doc_id").alias("other_id"))
        .distinct()
    )


def _meets_jaccard_threshold(
    overlap: Column, size_sum: Column, threshold: Fraction
) -> Column:
    """Check ``overlap / (size_sum - overlap) >= threshold`` using integer arithmetic."""
    numerator, denominator = threshold.as_integer_ratio()
    return (
        overlap.cast("long") * (denominator + numerator)
        >= size_sum.cast("long") * numerator
    )
