"""Generalised suffix array built by distributed prefix doubling, using only the DataFrame API.

A suffix's rank is the number of suffixes that sort before it, which is also its array index. Each
round starts with suffixes ordered by their first ``span`` symbols and breaks ties by the rank
``span`` positions ahead (Manber and Myers, SODA 1990; Larsson and Sadakane, TCS 2007).

A unique symbol cannot be part of a repeat, so it is dropped and terminates the preceding suffixes.
Equal suffixes share a rank, so duplicates collapse to a single row when ranks are computed.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    expr,
    lead,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from gatehold.llm.frames import get_shuffle_partitions, stored, with_prefix_sum

_BLOCKS_PER_PARTITION = 8


@dataclass(frozen=True)
class SuffixArray:
    """The suffixes that start with a repeated symbol, and their ranks after every round.

    In ``levels[span]``, a suffix is ``tied`` if it shares its first ``span`` symbols with another.
    Prefix sums over the array are partitioned into blocks of ``block`` ranks.
    """

    levels: dict[int, DataFrame]
    block: int

    @classmethod
    def build(cls, symbols: DataFrame, key_cols: list[str]) -> "SuffixArray":
        """Build from a materialised table of ``doc_id``, ``position`` and symbol ``key_cols``.

        Other columns are passed through. Documents with no tied suffixes skip later rounds.
        """
        repeated = symbols.groupBy(key_cols).count().filter("count > 1")
        block_id = pmod(
            xxhash64(*key_cols),
            lit(_BLOCKS_PER_PARTITION * get_shuffle_partitions(symbols)),
        )
        alphabet = stored(
            with_prefix_sum(repeated, "count", block=block_id, order=key_cols)
        )
        n_suffixes = alphabet.agg(F.sum("count")).first()[0] or 0
        suffix_array = cls({}, math.isqrt(n_suffixes) + 1)

        run_id = col("position") - row_number().over(_document_window())
        run_end = F.max("position").over(Window.partitionBy("doc_id", "stretch"))
        initial_cols = {
            "length": run_end - col("position") + 1,
            "head": col("total_before"),
            "rank": col("total_before"),
            "tied": lit(True),
            "settled": lit(False),
        }
        ranked = (
            symbols.join(alphabet, key_cols)
            .withColumn("stretch", run_id)
            .withColumns(initial_cols)
        )
        ranked = ranked.drop(*key_cols, "count", "total_before", "stretch")
        span = 1
        while True:
            level = suffix_array.levels[span] = stored(_with_lead_rank(ranked, span))
            if level.filter("tied").isEmpty():
                return suffix_array
            ranked = suffix_array._doubled(level, span)
            span = 2 * span

    @property
    def suffixes(self) -> DataFrame:
        """Rows of ``doc_id``, ``position``, ``length``, final ``rank``, ``head`` (initial rank)."""
        resolved = (level.filter("settled") for level in self.levels.values())
        return reduce(DataFrame.unionByName, resolved).drop(
            "tied", "settled", "ahead", "needed"
        )

    def intervals(self, max_depth: int) -> DataFrame:
        """Return the widest LCP interval around each ``rank`` at every depth up to ``max_depth``.

        An interval contains all occurrences of a right-maximal repeat. Each row has the repeat's
        length (``shared``), its number of ``occurrences`` and its ``earliest`` occurrence.
        """
        entries = self.with_common_prefixes()
        depths = sequence(lit(1), least(lit(max_depth), col("length")))
        is_start = (col("lcp") < col("depth")).cast("int")
        marked = entries.withColumn("depth", explode(depths)).withColumn(
            "opens", is_start
        )
        counted = with_prefix_sum(
            marked,
            "opens",
            within=["depth", "head"],
            block=self._block_of("rank"),
            order=["rank"],
        )
        members = stored(
            counted.withColumn("number", col("total_before") + col("opens"))
        )
        inner_lcp = when(col("opens") == 0, col("lcp")).otherwise(col("length"))
        key_cols = ["depth", "head", "number"]
        interval_stats = members.groupBy(key_cols).agg(
            F.min(inner_lcp).alias("shared"),
            F.sum("copies").alias("occurrences"),
            F.min("earliest").alias("earliest"),
        )
        ranks = members.select("rank", *key_cols)
        return ranks.join(
            stored(interval_stats.filter("occurrences > 1")), key_cols
        ).drop(*key_cols)

    def with_common_prefixes(self) -> DataFrame:
        """Return each distinct suffix with ``lcp``, its common prefix length with the previous one.

        Working from the longest span down, both suffixes advance by the span if they tie at that
        level. Each level runs as a small shuffle job. In a single plan, the driver would start the
        scans and build the broadcasts for all levels at once, and replan them after every stage.
        """
        entries = stored(
            self.suffixes.groupBy("rank", "head", "length").agg(
                count("*").alias("copies"),
                F.min(struct("doc_id", "position")).alias("earliest"),
            )
        )
        prev = entries.select(expr("rank + copies"), "earliest.*").toDF(
            "rank", "a", "a_at"
        )
        curr = (
            entries.filter("rank > head")
            .select("rank", "earliest.*")
            .toDF("rank", "b", "b_at")
        )
        pairs = prev.join(curr, "rank").withColumn("lcp", lit(0))
        for span in sorted(self.levels, reverse=True)[1:]:
            tied = self.levels[span].filter("tied").select("doc_id", "position", "rank")
            tied = tied.hint("merge")
            pairs = pairs.join(tied.toDF("a", "a_at", "a_rank"), ["a", "a_at"], "left")
            pairs = pairs.join(tied.toDF("b", "b_at", "b_rank"), ["b", "b_at"], "left")
            step = when(col("a_rank") == col("b_rank"), span).otherwise(0)
            advanced_cols = (
                (col(name) + step).alias(name) for name in ("a_at", "b_at", "lcp")
            )
            pairs = stored(pairs.select("rank", "a", "b", *advanced_cols))
        return stored(
            entries.join(pairs.select("rank", "lcp"), "rank", "left").fillna({"lcp": 0})
        )

    def _doubled(self, level: DataFrame, span: int) -> DataFrame:
        pair_counts = level.filter("tied").groupBy("rank", "ahead").count()
        rank_offsets = with_prefix_sum(
            pair_counts,
            "count",
            within=["rank"],
            block=self._block_of("ahead"),
            order=["ahead"],
        )
        still_tied = col("tied") & (col("count") > 1) & (col("length") >= 2 * span)
        updates = {
            "rank": col("rank") + coalesce("total_before", lit(0)),
            "tied": still_tied,
            "settled": col("tied") & ~still_tied,
        }
        joined = level.filter("needed").join(rank_offsets, ["rank", "ahead"], "left")
        return joined.withColumns(updates).drop(
            "ahead", "needed", "count", "total_before"
        )

    def _block_of(self, rank_col: str) -> Column:
        return call_function("div", col(rank_col), lit(self.block))


def _document_window() -> Window:
    return Window.partitionBy("doc_id").orderBy("position")


def _with_lead_rank(ranked: DataFrame, span: int) -> DataFrame:
    """Add the rank ``span`` positions ahead (-1 past the end) and flag documents with ties."""
    lead_rank = when(col("length") > span, lead("rank", span).over(_document_window()))
    window = _document_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return ranked.withColumns(
        {"ahead": lead_rank.otherwise(-1), "needed": F.max("tied").over(window)}
    )
