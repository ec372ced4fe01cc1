"""Near-duplicate document detection using MinHash LSH with tensored banding.

Standard banding computes separate minhashes for each of its L hash tables. Here each document gets
two collections of sqrt(L) half keys, and every pair in their cross product is a table key (Andoni
and Indyk, SODA 2006; Christiani, SISAP 2019). A half key that is unique to one document cannot be
part of a collision, so most documents never generate a table key.

Buckets are neither capped nor expanded into all pairs. Members are verified against their bucket's
representative. When a representative's candidates end up in several connected components, an exact
filter finds the edges between them.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    max_by,
    posexplode,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from gatehold.llm.components import connected_components, with_component_id
from gatehold.llm.frames import broadcast_if_small, deduplicate_by_key, stored
from gatehold.llm.hashing import combine_hashes, shingle_set
from gatehold.llm.set_links import (
    find_cross_component_candidates,
    verify_candidate_pairs,
)
from gatehold.llm.workers import Batches, map_batches, chunk_ranges, to_utf8_bytes
from gatehold.runtime import spread

_SHINGLE_BATCH_SIZE = 1024
_TEXT_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class TensoredMinHash:
    """Clusters documents whose word shingle sets have Jaccard similarity of at least ``threshold``.

    Each half key combines ``half_key_hashes`` minhashes. The collections are sized so that a pair
    exactly at the threshold collides in no table with probability at most ``miss_rate``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    half_key_hashes: int = 3
    miss_rate: float = 1e-5
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError("threshold must be in (0, 1] and miss_rate in (0, 1)")

    @property
    def collection_size(self) -> int:
        """Number of half keys in each of the two collections; its square is the table count."""
        mismatch_prob = 1 - self.threshold**self.half_key_hashes
        return (
            math.ceil(math.log(self.miss_rate / 2, mismatch_prob))
            if mismatch_prob
            else 1
        )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

        Each component is identified by its smallest id, and that document is kept. Text shorter
        than a shingle yields one shingle; null text or text without words yields none and matches
        nothing. Text is never truncated. ``deduplicate_by_key`` handles null and duplicate ids.
        """
        return self._groups(deduplicate_by_key(docs.select("doc_id", "text")))

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the document with the smallest id in each of the ``groups``, with all columns."""
        docs = deduplicate_by_key(docs)
        duplicates_df = stored(self._groups(docs).filter("not kept").select("doc_id"))
        return docs.join(
            broadcast_if_small(duplicates_df),
            docs["doc_id"] == duplicates_df["doc_id"],
            "anti",
        )

    def _groups(self, docs: DataFrame) -> DataFrame:
        texts_df = docs.select(
            col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
        )
        signatures_df = stored(self._signatures(spread(texts_df, "doc_id")))
        # Deduplicate identical shingle sets first, so exact copies add no work to the search.
        unique_sets_df = stored(
            signatures_df.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("doc_id"), first("half_keys").alias("half_keys"))
        )
        components_df = self._components(
            stored(self._followers(unique_sets_df)), texts_df
        )
        digest_components_df = with_component_id(unique_sets_df, components_df).select(
            "digest", "component_id"
        )
        component_id = coalesce("component_id", "doc_id")
        return signatures_df.join(digest_components_df, "digest", "left").select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            (component_id == col("doc_id")).alias("kept"),
        )

    def _signatures(self, texts_df: DataFrame) -> DataFrame:
        n_keys = 2 * self.collection_size
        shape = (self.half_key_hashes, n_keys, 1)
        permutations = (
            np.random.default_rng(self.seed).integers(2**64, size=shape, dtype="u8") | 1
        )

        def compute_half_keys(shingles: np.ndarray) -> np.ndarray:
            minhash_matrix = np.full(shape[:2], np.iinfo(np.uint64).max)
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                permuted = permutations * shingles[start : start + _SHINGLE_BATCH_SIZE]
                np.minimum(minhash_matrix, permuted.min(axis=2), out=minhash_matrix)
            keys = np.arange(n_keys, dtype=np.uint64)
            for minhashes in minhash_matrix:
                keys = combine_hashes(keys, minhashes)
            return keys.view(np.int64)

        def compute_signature(text: pa.Scalar) -> tuple[bytes, int, np.ndarray]:
            shingles = shingle_set(text.as_py(), self.shingle_words)
            return (
                xxh3_128_digest(shingles.tobytes()),
                len(shingles),
                compute_half_keys(shingles),
            )

        def compute_batch_signatures(batches: Batches) -> Batches:
            for batch in batches:
                columns = map(
                    pa.array, zip(*map(compute_signature, batch["text"]), strict=True)
                )
                names = ["doc_id", "digest", "n_shingles", "half_keys"]
                yield pa.record_batch([batch["doc_id"], *columns], names)

        schema = "doc_id long, digest binary, n_shingles long, half_keys array<long>"
        return map_batches(texts_df, compute_batch_signatures, schema)

    def _followers(self, signatures_df: DataFrame) -> DataFrame:
        """Pair each ``doc_id`` with the representative (``other_id``) of each bucket it is in."""
        half_keys_df = self._shared_halves(signatures_df)
        # A representative of both half keys also represents their bucket, so clusters need few keys.
        common_representatives = array_intersect("lefts.other_id", "rights.other_id")
        unresolved_rights = F.filter(
            "rights", lambda right: right["other_id"] != col("left.other_id")
        )
        entries_df = (
            half_keys_df.withColumn("left", explode("lefts"))
            .withColumn("right", explode(unresolved_rights))
            .select(xxhash64("left.key", "right.key").alias("key"), "doc_id", "weight")
        )
        bucket_pairs_df = entries_df.join(
            _select_bucket_representatives(entries_df), "key"
        ).select("doc_id", "other_id")
        pairs_df = bucket_pairs_df.union(
            half_keys_df.select("doc_id", explode(common_representatives))
        )
        return pairs_df.filter("doc_id != other_id").distinct()

    def _shared_halves(self, signatures_df: DataFrame) -> DataFrame:
        """Return each document's shared half keys and their representatives, by collection."""
        half_keys_df = signatures_df.select(
            "doc_id", posexplode("half_keys").alias("slot", "key")
        )
        key_counts_df = stored(half_keys_df.groupBy("key").count().filter("count > 1"))
        # A cluster's source document has the most frequent keys and matches most of its members.
        weight = (
            F.sum("count").over(Window.partitionBy("doc_id"))
            + xxhash64("doc_id") / 2.0**64
        )
        shared_keys_df = stored(
            half_keys_df.join(key_counts_df, "key").withColumn("weight", weight)
        )
        half_key = struct("key", "other_id")
        is_left = col("slot") < self.collection_size
        return stored(
            shared_keys_df.join(_select_bucket_representatives(shared_keys_df), "key")
            .groupBy("doc_id", "weight")
            .agg(
                collect_list(when(is_left, half_key)).alias("lefts"),
                collect_list(when(~is_left, half_key)).alias("rights"),
            )
            .filter("size(lefts) > 0 and size(rights) > 0")
        )

    def _components(self, pairs_df: DataFrame, texts_df: DataFrame) -> DataFrame:
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        candidate_ids_df = pairs_df.select(
            explode(array("doc_id", "other_id")).alias("doc_id")
        ).distinct()
        sets_df = stored(
            self._sets(
                texts_df.join(broadcast_if_small(candidate_ids_df), "doc_id", "semi")
            )
        )
        components_df = connected_components(
            verify_candidate_pairs(pairs_df, sets_df, threshold)
        )

        labelled_pairs_df = stored(with_component_id(pairs_df, components_df))
        spans_components = (F.min("component_id") < F.max("component_id")).alias(
            "is_mixed"
        )
        cross_component_df = stored(
            labelled_pairs_df.groupBy("other_id")
            .agg(spans_components)
            .filter("is_mixed")
        )
        unresolved_df = stored(
            labelled_pairs_df.join(cross_component_df, "other_id", "semi")
            .select("doc_id", "component_id")
            .distinct()
        )
        if unresolved_df.isEmpty():
            return components_df
        recheck_df = sets_df.join(broadcast_if_small(unresolved_df), "doc_id")
        new_edges_df = verify_candidate_pairs(
            find_cross_component_candidates(recheck_df, threshold),
            recheck_df,
            threshold,
        )
        return connected_components(components_df.union(new_edges_df))

    def _sets(self, texts_df: DataFrame) -> DataFrame:
        def compute_shingle_sets(batches: Batches) -> Batches:
            for batch in batches:
                byte_lengths = pc.binary_length(batch["text"]).to_numpy()
                for start, stop in chunk_ranges(byte_lengths, _TEXT_BATCH_BYTES):
                    chunk = batch[start:stop]
                    sets = [
                        shingle_set(text.as_py(), self.shingle_words)
                        for text in chunk["text"]
                    ]
                    shingles = [hashes.view(np.int64) for hashes in sets]
                    yield pa.record_batch(
                        {"doc_id": chunk["doc_id"], "shingles": shingles}
                    )

        return map_batches(
            texts_df, compute_shingle_sets, "doc_id long, shingles array<long>"
        )


def _select_bucket_representatives(entries_df: DataFrame) -> DataFrame:
    """Return the highest-weight document as ``other_id`` for each ``key`` shared by two or more."""
    representative = max_by("doc_id", "weight").alias("other_id")
    buckets_df = entries_df.groupBy("key").agg(representative, count("*").alias("size"))
    return stored(buckets_df.filter("size > 1").drop("size"))
