"""Permutation feature importance for fitted tree models."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import rand

from gatehold.models.ensembles import as_trees
from gatehold.models.splits import descend, leaf_of
from gatehold.models.trees import TreeModel
from gatehold.operators.features import FEATURES
from gatehold.shipping import ship_library


def permuted_errors(
    model: TreeModel, test_df: DataFrame, seed: int
) -> tuple[float, dict[str, float]]:
    """Return the baseline MSE on the log label and the MSE with each feature permuted in turn.

    Rows are sorted randomly, then feature values are circularly shifted by one within each batch.
    This permutes all rows with a single shuffle. A tree rescores a row only if its decision path
    splits on the feature and the permuted value differs from the original.
    """
    spark = test_df.sparkSession
    ship_library(spark)
    input_indices = [FEATURES.index(name) for name in model.inputs]
    trees = spark.sparkContext.broadcast(
        as_trees(spark, model.ensemble.stages[0], input_indices)
    )

    def sum_squared_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        masks_by_tree = [_ancestor_feature_masks(tree.nodes) for tree in trees.value]
        sums, n_rows = np.zeros(len(FEATURES) + 1), 0
        for batch in batches:
            original = batch["features"].flatten().to_numpy().reshape(-1, len(FEATURES))
            shifted = np.roll(original, -1, axis=0)
            changed_mask = (shifted != original) @ (1 << np.arange(len(FEATURES)))
            residuals = batch["log_label"].to_numpy()
            deltas = np.zeros((len(sums), len(original)))
            for (nodes, weight), path_masks in zip(trees.value, masks_by_tree):
                values = weight * nodes["value"]
                leaf = leaf_of(nodes, original)
                residuals = residuals - values[leaf]
                rescore_mask = path_masks[leaf] & changed_mask
                for feature in range(len(FEATURES)):
                    if len(idx := np.flatnonzero(rescore_mask & (1 << feature) > 0)):
                        permuted = original.take(idx, axis=0)
                        permuted[:, feature] = shifted[idx, feature]
                        deltas[feature][idx] += (
                            values[leaf_of(nodes, permuted)] - values[leaf[idx]]
                        )
            sums = sums + ((residuals - deltas) ** 2).sum(axis=1)
            n_rows = n_rows + len(original)
        yield pa.record_batch(
            {"variant": range(len(sums)), "sum": sums, "n": [n_rows] * len(sums)}
        )

    shuffled_df = test_df.select("log_label", "features").orderBy(rand(seed))
    partial_sums_df = shuffled_df.mapInArrow(
        sum_squared_errors, "variant long, sum double, n long"
    )
    errors = dict(
        partial_sums_df.groupBy("variant").agg(F.sum("sum") / F.sum("n")).collect()
    )
    return errors[len(FEATURES)], {
        name: errors[index] for index, name in enumerate(FEATURES)
    }


def _ancestor_feature_masks(nodes: np.ndarray) -> np.ndarray:
    """Return a bitmask for each node of the features its ancestors split on."""
    masks = np.zeros(len(nodes), np.int64)
    is_internal = nodes["left"] != np.arange(len(nodes))
    left = nodes["left"][is_internal]
    split_bits = 1 << nodes["feature"][is_internal]
    for _ in range(nodes["depth"].max()):
        masks[left] = masks[left + 1] = masks[is_internal] | split_bits
    return masks
