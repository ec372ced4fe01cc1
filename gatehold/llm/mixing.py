"""Mix sources to target weights with hierarchical token budgets, using only the DataFrame API.

Documents are grouped into a hierarchy, such as domain, language, source. Each node splits its token
budget among its children by weight. Budget that a child cannot use is redistributed to its
siblings; only the amount that exceeds their combined capacity goes to the parent's siblings.
Each leaf then samples its documents epoch by epoch, in seeded order, until its budget is met.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    concat_ws,
    count,
    create_map,
    explode,
    expr,
    greatest,
    lag,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from gatehold.llm.frames import (
    broadcast_if_small,
    deduplicate_by_key,
    stored,
    window_prefix_sum,
    unique_column_name,
)


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy: its grouping column and the relative weights of sibling nodes.

    Keys of ``weights`` are node names or, to target a single node, full paths such as ``web/en``.
    Unlisted nodes use ``default``. Nulls map to the empty string. A weight of 0 excludes a node.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if min([self.default, *self.weights.values()]) < 0:
            raise ValueError("weights must not be negative")

    def weight(self, path_cols: Sequence[str]) -> Column:
        """Return the weight of the node identified by ``path_cols``."""
        map_entries = (lit(part) for entry in self.weights.items() for part in entry)
        weight_map = create_map(*map_entries).cast("map<string, double>")
        lookup_keys = (concat_ws("/", *path_cols), col(path_cols[-1]))
        matched_weights = (try_element_at(weight_map, key) for key in lookup_keys)
        return coalesce(*matched_weights, lit(float(self.default)))


@dataclass(frozen=True)
class Mixture:
    """A data mixture, defined by its hierarchy, total token budget and maximum number of epochs.

    The budget is ``total_tokens`` if set, otherwise ``corpus_share`` times the available tokens. If
    the corpus is too small, every document with a nonzero weight is sampled ``max_epochs`` times.
    """

    levels: Sequence[MixtureLevel]
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 4
    seed: int = 0

    def __post_init__(self):
        if not self.levels or self.max_epochs < 1:
            raise ValueError("a mixture needs at least one level and one epoch")

    def budgets(self, docs: DataFrame, token_count: Column) -> DataFrame:
        """Return each leaf's level columns, ``n_docs``, available ``tokens`` and ``budget``."""
        leaves_df = self._leaves(
            self._sizes(deduplicate_by_key(docs, content="doc_id"), token_count)
        )
        column_levels = zip(self._path, self.levels, strict=True)
        return leaves_df.withColumnsRenamed(
            {name: level.column for name, level in column_levels}
        )

    def select(self, docs: DataFrame, token_count: Column) -> DataFrame:
        """Return one row per sampled document and ``epoch``, with ``draw`` and ``tokens_taken``.

        ``draw`` is the document's seeded sort key in that epoch; ties are broken by ``doc_id``.
        Only a leaf's last document can have ``tokens_taken`` below ``token_count``, and it is not
        truncated. Null or negative counts are treated as 0. Null and duplicate ids are handled by
        ``deduplicate_by_key``. Empty input returns no rows.
        """
        docs = deduplicate_by_key(docs, content="doc_id")
        sizes_df = stored(self._sizes(docs, token_count))
        plan_col = unique_column_name(docs, "plan")
        size_col = unique_column_name(docs, "size")
        plans_df = stored(self._plans(sizes_df).select(struct("*").alias(plan_col)))
        plan = col(plan_col)
        join_condition = [
            plan[key] == node
            for key, node in zip(self._path, self._nodes(), strict=True)
        ]

        sort_key = struct(self._draw(plan["epochs"]).alias("draw"), col("doc_id"))
        n_epochs = plan["epochs"] + when(sort_key <= plan["last"], 1).otherwise(0)
        is_last = (col("epoch") == plan["epochs"]) & (sort_key == plan["last"])
        return (
            docs.join(broadcast_if_small(plans_df), join_condition)
            .filter(n_epochs > 0)
            .withColumn(size_col, _non_negative_tokens(token_count))
            .withColumn("epoch", explode(sequence(lit(0), n_epochs - 1)))
            .withColumn("draw", self._draw(col("epoch")))
            .withColumn(
                "tokens_taken",
                when(is_last, plan["last_tokens"]).otherwise(col(size_col)),
            )
            .drop(plan_col, size_col)
        )

    @property
    def _path(self) -> list[str]:
        return [f"node_{depth}" for depth in range(len(self.levels))]

    def _nodes(self) -> list[Column]:
        return [
            coalesce(col(level.column).cast("string"), lit("")) for level in self.levels
        ]

    def _draw(self, epoch: Column) -> Column:
        hash_inputs = (lit(self.seed), epoch, col("doc_id"))
        return xxhash64(*(value.cast("long") for value in hash_inputs))

    def _sizes(self, docs: DataFrame, token_count: Column) -> DataFrame:
        sizes_df = docs.select(
            *self._nodes(), "doc_id", _non_negative_tokens(token_count)
        )
        return sizes_df.toDF(*self._path, "doc_id", "size")

    def _leaves(self, sizes_df: DataFrame) -> DataFrame:
        """Allocate budgets top-down. These DataFrames have one row per node, not per document."""
        path_cols = self._path
        aggregations = (count("*").alias("n_docs"), F.sum("size").alias("tokens"))
        leaves_df = stored(sizes_df.groupBy(path_cols).agg(*aggregations))
        weights = [
            level.weight(path_cols[: depth + 1])
            for depth, level in enumerate(self.levels)
        ]
        is_included = array_min(array(*weights)) > 0
        capacity = F.sum(
            when(is_included, col("tokens") * self.max_epochs).otherwise(0)
        )
        total_budget = self.total_tokens
        if total_budget is None:
            total_budget = round(
                self.corpus_share * (leaves_df.agg(F.sum("tokens")).first()[0] or 0)
            )
        budgets_df = None
        for depth, weight in enumerate(weights):
            parent_cols = path_cols[:depth]
            nodes_df = leaves_df.groupBy(
                *parent_cols, path_cols[depth], weight.alias("weight")
            )
            nodes_df = nodes_df.agg(capacity.alias("capacity")).filter("capacity > 0")
            if budgets_df is None:
                with_parent_budget_df = nodes_df.withColumn(
                    "budget", lit(total_budget).cast("long")
                )
            else:
                with_parent_budget_df = nodes_df.join(budgets_df, parent_cols)
            budgets_df = _allocate_budget(
                with_parent_budget_df, parent_cols, path_cols[depth]
            )
        return leaves_df.join(budgets_df, path_cols, "left").fillna({"budget": 0})

    def _plans(self, sizes_df: DataFrame) -> DataFrame:
        """Return each leaf's full ``epochs`` count and the ``last`` document of its partial epoch.

        A leaf's sort keys are bucketed into about sqrt(n) ranges. Per-range token totals identify
        the range in which the budget runs out, so only that range needs sorting.
        """
        path_cols = self._path
        leaves_df = stored(
            self._leaves(sizes_df)
            .filter("budget > 0")
            .select(
                *path_cols,
                expr("int(budget div tokens)").alias("epochs"),
                expr("budget % tokens").alias("rest"),
                expr("63 - int(log2(n_docs) / 2)").alias("shift"),
            )
        )
        bucketed_df = (
            sizes_df.join(broadcast_if_small(leaves_df), path_cols)
            .withColumn("draw", self._draw(col("epochs")))
            .withColumn("range", expr("shiftright(draw, shift)"))
        )

        def find_budget_cutoff(df: DataFrame, order_by: list[str]) -> DataFrame:
            remaining_df = df.withColumn(
                "rest", col("rest") - window_prefix_sum("size", path_cols, order_by)
            )
            return remaining_df.filter("rest > 0 and rest <= size")

        ranges_df = bucketed_df.groupBy(*path_cols, "range", "rest").agg(
            F.sum("size").alias("size")
        )
        last_range_df = broadcast_if_small(
            stored(find_budget_cutoff(ranges_df, ["range"]).drop("size"))
        )
        candidates_df = bucketed_df.drop("rest").join(
            last_range_df, [*path_cols, "range"]
        )
        last_doc_df = find_budget_cutoff(candidates_df, ["draw", "doc_id"]).select(
            *path_cols,
            struct("draw", "doc_id").alias("last"),
            col("rest").alias("last_tokens"),
        )
        return leaves_df.select(*path_cols, "epochs").join(
            last_doc_df, path_cols, "left"
        )


def word_count(text: Column) -> Column:
    """Estimate the token count without a tokenizer: words plus one end-of-document token."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("long") + 1


def _non_negative_tokens(token_count: Column) -> Column:
    return greatest(token_count.cast("long"), lit(0))


def _allocate_budget(
    nodes_df: DataFrame, parent_cols: list[str], node_col: str
) -> DataFrame:
    """Allocate min(capacity, level * weight) whole tokens of the parent's ``budget`` to each node.

    Uses water-filling: with siblings sorted by capacity per weight, a prefix is saturated and the
    rest share the remaining budget. The water level is the maximum over all such splits.
    """
    sibling_window = Window.partitionBy(*parent_cols)
    order_by = [col("capacity") / col("weight"), col(node_col)]
    descending_window = sibling_window.orderBy(*(key.desc() for key in order_by))
    remaining_budget = col("budget") - window_prefix_sum(
        "capacity", parent_cols, order_by
    )
    levels_df = nodes_df.withColumn(
        "level", remaining_budget / F.sum("weight").over(descending_window)
    )
    reaches_capacity = col("capacity") <= F.max("level").over(sibling_window) * col(
        "weight"
    )

    # Round the running total rather than each share so that the shares add up exactly.
    name_window = sibling_window.orderBy(node_col)
    is_full = col("full")
    cum_weight = col("reach")
    cum_budget = col("mark")
    saturated_tokens = F.sum(when(is_full, col("capacity")).otherwise(0)).over(
        sibling_window
    )
    cum_fraction = try_divide(cum_weight, F.max(cum_weight).over(sibling_window))
    share = least(col("capacity"), cum_budget - lag(cum_budget, 1, 0).over(name_window))
    return (
        levels_df.withColumn("full", reaches_capacity)
        .withColumn(
            "reach",
            F.sum(when(is_full, 0.0).otherwise(col("weight"))).over(name_window),
        )
        .withColumn(
            "mark",
            F.round((col("budget") - saturated_tokens) * cum_fraction).cast("long"),
        )
        .select(
            *parent_cols,
            node_col,
            when(is_full, col("capacity")).otherwise(share).alias("budget"),
        )
    )
