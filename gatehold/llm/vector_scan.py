"""Per-task nearest-neighbour search over a block of vectors using adaptive dimension sampling.

After a random rotation, the first d of D coordinates give a distance estimate whose relative
error shrinks like 1 / sqrt(d). A candidate is pruned as soon as that estimate rejects the
hypothesis that it lies within the query's radius (Gao and Long, SIGMOD 2023). Coordinates are
stored in column blocks, so the remaining dimensions of a pruned candidate are never scanned.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

_MAX_BATCH_ELEMENTS = 1 << 21
# Rotated coordinates are stored as float32, which changes a squared distance by less than 2e-7 of
# the two squared norms' sum. This rounding error must not prune a candidate exactly on the radius.
_TOLERANCE = 5e-7


@dataclass(frozen=True)
class Block:
    """Vectors from one inverted list: IDs, original vectors and rotated column blocks."""

    ids: np.ndarray
    vectors: np.ndarray
    columns: Sequence[np.ndarray]

    def packed(self) -> dict[str, bytes | list[bytes]]:
        """Serialize the fields to bytes.

        Vectors are stored losslessly. Columns are only used for pruning, so they are rounded to
        float32, after scaling by the largest absolute coordinate to avoid overflow.
        """
        with np.errstate(over="ignore"):
            downcast = self.vectors.astype(np.float32)
        scale = np.abs(self.vectors).max()
        return {
            "ids": self.ids.tobytes(),
            "vectors": (
                downcast if (downcast == self.vectors).all() else self.vectors
            ).tobytes(),
            "columns": [
                (column / scale).astype(np.float32).tobytes() for column in self.columns
            ],
        }

    @classmethod
    def unpack(cls, ids: bytes, vectors: bytes, columns: Sequence[bytes]) -> "Block":
        """Deserialize the output of ``packed`` into a float64 block."""
        vector_ids = np.frombuffer(ids, np.int64)

        def to_matrix(buffer: bytes, dtype: type) -> np.ndarray:
            return (
                np.frombuffer(buffer, dtype)
                .astype(np.float64)
                .reshape(len(vector_ids), -1)
            )

        is_float32 = len(vectors) == sum(map(len, columns))
        originals = to_matrix(vectors, np.float32 if is_float32 else np.float64)
        scale = np.abs(originals).max()
        return cls(
            vector_ids,
            originals,
            [to_matrix(col, np.float32) * scale for col in columns],
        )

    def nearest(
        self,
        queries: np.ndarray,
        rotated_queries: np.ndarray,
        exclude_ids: np.ndarray | None,
        radii: np.ndarray,
        k: int,
        epsilon: float,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Find each query's ``k`` nearest neighbours within its radius.

        Yields batches of (query index, neighbour ID, exact distance).
        """
        batch_size = max(1, _MAX_BATCH_ELEMENTS // self.columns[0].size)
        for start in range(0, len(queries), batch_size):
            batch = slice(start, start + batch_size)
            query_idx, vec_idx, sq_dists = self.survivors(
                rotated_queries[batch], radii[batch], epsilon
            )
            query_idx += start
            if exclude_ids is not None:
                not_self = self.ids[vec_idx] != exclude_ids[query_idx]
                query_idx = query_idx[not_self]
                vec_idx = vec_idx[not_self]
                sq_dists = sq_dists[not_self]
            # Compute exact distances only for the top k by rotated distance, including ties.
            dist_matrix = np.full(
                (len(rotated_queries[batch]), max(len(self.ids), k)), np.inf
            )
            dist_matrix[query_idx - start, vec_idx] = sq_dists
            cutoffs = np.partition(dist_matrix, k - 1, axis=1)[:, k - 1] + self._slack(
                rotated_queries[batch]
            )
            within_cutoff = sq_dists <= cutoffs[query_idx - start]
            query_idx = query_idx[within_cutoff]
            vec_idx = vec_idx[within_cutoff]
            distances = self._distances(queries, query_idx, vec_idx)
            ids = self.ids[vec_idx]
            order = np.lexsort((ids, distances, query_idx))
            top_k = order[
                np.arange(len(order)) - np.searchsorted(query_idx, query_idx[order]) < k
            ]
            yield query_idx[top_k], ids[top_k], distances[top_k]

    def survivors(
        self, rotated_queries: np.ndarray, radii: np.ndarray, epsilon: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query index, vector index, squared distance) for the pairs left after pruning."""
        total_dims = rotated_queries.shape[1]
        tolerance = self._slack(rotated_queries)

        def compute_thresholds(scanned_dims: int) -> np.ndarray:
            ratio = min(
                1.0,
                scanned_dims / total_dims * (1 + epsilon / np.sqrt(scanned_dims)) ** 2,
            )
            return ratio * radii**2 + tolerance

        scanned_dims = self.columns[0].shape[1]
        partial_dists = squared_distances(
            rotated_queries[:, :scanned_dims], self.columns[0]
        )
        query_idx, vec_idx = np.nonzero(
            partial_dists <= compute_thresholds(scanned_dims)[:, None]
        )
        sq_dists = partial_dists[query_idx, vec_idx]
        for column in self.columns[1:]:
            diffs = (
                column[vec_idx]
                - rotated_queries[
                    query_idx, scanned_dims : scanned_dims + column.shape[1]
                ]
            )
            sq_dists += np.einsum("ij,ij->i", diffs, diffs)
            scanned_dims += column.shape[1]
            mask = sq_dists <= compute_thresholds(scanned_dims)[query_idx]
            query_idx = query_idx[mask]
            vec_idx = vec_idx[mask]
            sq_dists = sq_dists[mask]
        return query_idx, vec_idx, sq_dists

    def _slack(self, rotated_queries: np.ndarray) -> np.ndarray:
        return _TOLERANCE * (
            _squared_norms(rotated_queries) + _squared_norms(self.vectors).max()
        )

    def _distances(
        self, queries: np.ndarray, query_idx: np.ndarray, vec_idx: np.ndarray
    ) -> np.ndarray:
        """Compute Euclidean distances, summing in coordinate order so equal vectors tie exactly."""
        sq_dists = np.empty(len(query_idx))
        step = max(1, _MAX_BATCH_ELEMENTS // queries.shape[1])
        for i in range(0, len(query_idx), step):
            diffs = (
                queries[query_idx[i : i + step]] - self.vectors[vec_idx[i : i + step]]
            )
            sq_dists[i : i + step] = np.cumsum(diffs * diffs, axis=1)[:, -1]
        return np.sqrt(sq_dists)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances between the rows of ``left`` and ``right``."""
    return _squared_norms(left)[:, None] - 2 * left @ right.T + _squared_norms(right)


def nearest_centres(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each vector."""
    chunks = np.array_split(
        vectors, len(vectors) * len(centroids) // _MAX_BATCH_ELEMENTS + 1
    )
    return np.concatenate(
        [squared_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
    )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
