"""Approximate nearest neighbours by Euclidean distance, using an IVF index and an adaptive scan.

Input rows have ``vec_id`` and ``embedding``. Vectors that are null, all zero, contain null or
non-finite values, or differ from the most common dimension are excluded as candidates and as
queries. Null and duplicate ids are handled by ``deduplicate_by_key``.

Neither side is broadcast. Inverted lists are split into blocks and their queries into batches, both
of bounded size. ``vector_scan`` then scans each block against each query batch for its list.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from gatehold.llm.frames import deduplicate_by_key, stored
from gatehold.llm.vector_scan import Block, nearest_centres, squared_distances
from gatehold.llm.workers import Batches, map_batches

_ROUTES = "first_lists array<int>, later_lists array<int>"
_BLOCKS = "list int, shard long, ids binary, vectors binary, columns array<binary>"
_HITS = "query_id long, vec_id long, score double"
_QUERIES_PER_BATCH = 2048
_ROUTED_AT_ONCE = 512
_TRIAL_QUERIES = 256
_SAMPLE_ROWS_PER_LIST = 16
_LLOYD_ROUNDS = 10


@dataclass(frozen=True)
class VectorIndex:
    """An inverted file (IVF) index that assigns each valid vector to its nearest centre's list."""

    centres: np.ndarray
    list_sizes: np.ndarray
    rotation: np.ndarray
    n_probes: int
    blocks: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        *,
        target_recall: float = 0.97,
        sample_numbers: int = 1 << 21,
        block_numbers: int = 1 << 18,
        column_width: int = 16,
        seed: int = 0,
    ) -> "VectorIndex":
        """Fit centres on a seeded sample of ``sample_numbers`` coordinates, and index all rows.

        A brute-force search of the sample estimates how many lists a query must probe to reach
        ``target_recall``, measured as recall@10. A block holds about ``block_numbers`` coordinates.
        """
        valid_df = _filter_valid_vectors(vectors)
        dim_counts_df = valid_df.groupBy(F.size("embedding").alias("size")).count()
        dim, n_vectors = dim_counts_df.orderBy(desc("count"), "size").first() or (1, 0)
        valid_df = valid_df.filter(F.size("embedding") == dim)
        shuffled_df = valid_df.orderBy(xxhash64(lit(seed), "vec_id"), "vec_id")
        sample = _to_matrix(
            shuffled_df.limit(max(1, sample_numbers // dim)).toArrow()["embedding"], dim
        )
        rng = np.random.default_rng(seed)
        holdout, training = np.split(sample, [min(_TRIAL_QUERIES, len(sample) // 4)])
        n_lists = max(
            1, min(math.isqrt(n_vectors), len(training) // _SAMPLE_ROWS_PER_LIST)
        )
        centres = _k_means(training, n_lists, rng)
        rotation = np.linalg.qr(rng.normal(size=(dim, dim)))[0]

        def assign_lists(batches: Batches) -> Batches:
            for batch in batches:
                list_ids = nearest_centres(_to_matrix(batch["embedding"], dim), centres)
                yield batch.append_column("list", pa.array(list_ids, pa.int32()))

        def build_block(shard_table: pa.Table) -> pa.Table:
            embeddings = _to_matrix(shard_table["embedding"], dim)
            columns = np.split(
                embeddings @ rotation, range(column_width, dim, column_width), axis=1
            )
            block = Block(shard_table["vec_id"].to_numpy(), embeddings, columns)
            packed = {name: [value] for name, value in block.packed().items()}
            return pa.table(
                {
                    "list": shard_table["list"][:1],
                    "shard": shard_table["shard"][:1],
                    **packed,
                }
            )

        assigned_df = stored(
            map_batches(valid_df, assign_lists, f"{valid_df.schema.toDDL()}, list int")
        )
        list_counts_df = stored(assigned_df.groupBy("list").count())
        list_sizes = np.zeros(len(centres), np.int64)
        for list_id, list_size in list_counts_df.collect():
            list_sizes[list_id] = list_size
        shard = pmod(xxhash64("vec_id"), ceil(col("count") * dim / block_numbers))
        # Safe to broadcast: one row per list, and the sample size bounds the number of lists.
        sharded_df = assigned_df.join(broadcast(list_counts_df), "list").withColumn(
            "shard", shard
        )
        blocks_df = sharded_df.groupBy("list", "shard").applyInArrow(
            build_block, _BLOCKS
        )
        n_probes = _estimate_num_probes(holdout, training, centres, target_recall)
        parquet_options = {
            "parquet.page.size.row.check.min": "1",
            "parquet.block.size": str(32 << 20),
        }
        return cls(
            centres,
            list_sizes,
            rotation,
            n_probes,
            stored(blocks_df, **parquet_options),
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        *,
        n_probes: int | None = None,
        epsilon: float = 2.1,
        skip_own_id: bool = True,
    ) -> DataFrame:
        """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id``, ``score``.

        The score is the exact distance, and ties go to the smaller id. A query probes additional
        lists until it has enough candidates, so it returns ``k`` rows unless fewer exist. Its
        nearest lists are scanned first to set a pruning radius for the remaining lists. A larger
        ``epsilon`` makes pruning more conservative.
        """
        routed_df = stored(
            self._routes(_filter_valid_vectors(queries), k, n_probes or self.n_probes)
        )
        first_probes_df = routed_df.withColumns(
            {"list": explode("first_lists"), "radius": lit(math.inf)}
        )
        first_hits_df = stored(
            _top_k(self._scan(first_probes_df, k, epsilon, skip_own_id), k)
        )
        radii_df = first_hits_df.filter(col("rank") == k).select(
            "query_id", col("score").alias("radius")
        )
        later_probes_df = routed_df.join(radii_df, "query_id").withColumn(
            "list", explode("later_lists")
        )
        return _top_k(
            first_hits_df.drop("rank").union(
                self._scan(later_probes_df, k, epsilon, skip_own_id)
            ),
            k,
        )

    def recall(self, queries: DataFrame, k: int = 10) -> float:
        """Return the recall@k of ``search``, or 1 if there are no true neighbours.

        Ground truth comes from scanning every list with approximate pruning disabled.
        """
        exact_df = self.search(queries, k, n_probes=len(self.centres), epsilon=math.inf)
        approximate_df = self.search(queries, k).select(
            "query_id", "vec_id", lit(1).alias("hit")
        )
        joined_df = exact_df.join(approximate_df, ["query_id", "vec_id"], "left")
        n_hits, n_expected = joined_df.agg(F.count("hit"), F.count("*")).first()
        return n_hits / n_expected if n_expected else 1.0

    def _routes(self, queries: DataFrame, k: int, n_probes: int) -> DataFrame:
        centres = self.centres
        list_sizes = self.list_sizes
        dim = centres.shape[1]

        def route_queries(batches: Batches) -> Batches:
            for batch in batches:
                for start in range(0, len(batch), _ROUTED_AT_ONCE):
                    chunk = batch[start : start + _ROUTED_AT_ONCE]
                    distances = squared_distances(
                        _to_matrix(chunk["embedding"], dim), centres
                    )
                    probe_orders = np.argsort(distances, axis=1, kind="stable").astype(
                        np.int32
                    )
                    min_probes = (np.cumsum(list_sizes[probe_orders], axis=1) <= k).sum(
                        axis=1
                    ) + 1
                    splits = list(
                        zip(
                            probe_orders,
                            np.maximum(min_probes, n_probes // 8),
                            strict=True,
                        )
                    )
                    first_lists = pa.array([order[:split] for order, split in splits])
                    later_lists = pa.array(
                        [order[split:n_probes] for order, split in splits],
                        first_lists.type,
                    )
                    chunk = chunk.append_column("first_lists", first_lists)
                    yield chunk.append_column("later_lists", later_lists)

        valid_df = queries.filter(F.size("embedding") == dim).withColumnRenamed(
            "vec_id", "query_id"
        )
        return map_batches(
            valid_df, route_queries, f"{valid_df.schema.toDDL()}, {_ROUTES}"
        )

    def _scan(
        self, probes_df: DataFrame, k: int, epsilon: float, skip_own_id: bool
    ) -> DataFrame:
        rotation = self.rotation

        def scan_block(query_table: pa.Table, block_table: pa.Table) -> pa.Table:
            block = Block.unpack(
                **block_table.select(["ids", "vectors", "columns"]).to_pylist()[0]
            )
            query_ids = query_table["query_id"].to_numpy()
            radii = query_table["radius"].to_numpy()
            queries = _to_matrix(query_table["embedding"], len(rotation))
            excluded_ids = query_ids if skip_own_id else None
            hit_chunks = block.nearest(
                queries, queries @ rotation, excluded_ids, radii, k, epsilon
            )
            empty_chunk = (block.ids[:0], block.ids[:0], np.empty(0))
            query_indices, vec_ids, scores = map(
                np.concatenate, zip(empty_chunk, *hit_chunks, strict=True)
            )
            return pa.table(
                {
                    "query_id": query_ids[query_indices],
                    "vec_id": vec_ids,
                    "score": scores,
                }
            )

        n_batches = ceil(F.count("*") / _QUERIES_PER_BATCH).alias("batches")
        # Safe to broadcast: one row per list.
        batch_counts_df = broadcast(stored(probes_df.groupBy("list").agg(n_batches)))
        queries_df = (
            probes_df.select("list", "query_id", "embedding", "radius")
            .join(batch_counts_df, "list")
            .withColumn("batch", pmod(xxhash64("query_id"), col("batches")))
            .join(stored(self.blocks.select("list", "shard")), "list")
        )
        batch_ids = explode(sequence(lit(0).cast("long"), col("batches") - 1))
        blocks_df = self.blocks.join(
            batch_counts_df.toDF("list", "n"), "list"
        ).withColumnRenamed("n", "batches")
        cogroup_keys = ["list", "shard", "batch"]
        grouped_blocks = blocks_df.withColumn("batch", batch_ids).groupBy(cogroup_keys)
        return (
            queries_df.groupBy(cogroup_keys)
            .cogroup(grouped_blocks)
            .applyInArrow(scan_block, _HITS)
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return valid, deduplicated vectors. Keep float32 for storage and shuffles; tasks upcast it."""
    [(_, input_type)] = vectors.select("embedding").dtypes
    embedding = col("embedding").cast(
        input_type if input_type == "array<float>" else "array<double>"
    )
    typed_df = vectors.select(col("vec_id").cast("long"), embedding)
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    deduplicated_df = deduplicate_by_key(typed_df, "vec_id", "embedding")
    return deduplicated_df.filter(is_finite & exists("embedding", lambda x: x != 0))


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(embeddings), np.float64).reshape(-1, size)


def _top_k(hits_df: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return hits_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _k_means(sample: np.ndarray, count: int, rng: np.random.Generator) -> np.ndarray:
    """Fit up to ``count`` centres. Deduplicate first so copies of a vector seed at most one."""
    points = (
        np.unique(sample, axis=0) if len(sample) else np.zeros((1, sample.shape[1]))
    )
    centres = rng.permutation(points)[:count]
    for _ in range(_LLOYD_ROUNDS):
        labels = nearest_centres(points, centres)
        sums = np.zeros_like(centres)
        sizes = np.bincount(labels, minlength=len(centres))
        np.add.at(sums, labels, points)
        centres = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def _estimate_num_probes(
    holdout: np.ndarray, training: np.ndarray, centres: np.ndarray, recall: float
) -> int:
    """Estimate the number of lists to probe to reach ``recall``.

    The estimate is conservative, as neighbours are further apart in a sample than in the full data.
    """
    if not len(holdout):
        return len(centres)
    list_ids = nearest_centres(training, centres)
    probe_ranks = np.argsort(
        np.argsort(squared_distances(holdout, centres), axis=1), axis=1
    )
    required_ranks, k = [], min(10, len(training))
    for chunk in np.array_split(np.arange(len(holdout)), 8):
        neighbours = np.argpartition(
            squared_distances(holdout[chunk], training), k - 1
        )[:, :k]
        required_ranks.append(probe_ranks[chunk[:, None], list_ids[neighbours]])
    return int(np.quantile(np.concatenate(required_ranks), recall, method="higher")) + 1
