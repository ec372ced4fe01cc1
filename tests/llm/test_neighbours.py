import math

import numpy as np
import pytest

from gatehold.llm import neighbours, queries
from gatehold.llm.neighbours import VectorIndex
from gatehold.llm.vector_scan import Block
from tests.llm.corpora import create_df

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def distance(a, b):
    total = 0.0
    for x, y in zip(a, b, strict=True):
        total += (x - y) * (x - y)
    return math.sqrt(total)


def brute_force_neighbours(vectors, query_ids, k=10):
    rows = []
    for query_id in query_ids:
        query_vec = vectors[query_id]
        candidates = (
            (distance(query_vec, vec), key)
            for key, vec in vectors.items()
            if key != query_id
        )
        rows += [
            (query_id, rank, key, score)
            for rank, (score, key) in enumerate(sorted(candidates)[:k], 1)
        ]
    return rows


def test_job_meets_recall_target_with_exact_scores(spark, medium_tables):
    embeddings_df = queries.read_corpus_table(spark, medium_tables, "embeddings")
    vectors = dict(embeddings_df.select("vec_id", "embedding").collect())
    expected = brute_force_neighbours(
        vectors, [key for key in vectors if key % 100 == 0]
    )
    actual = queries.nearest_vectors(spark, medium_tables).collect()
    assert len(actual) == len(expected)
    assert all(
        row.score == distance(vectors[row.query_id], vectors[row.vec_id])
        for row in actual
    )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)


def test_skewed_list_is_split_into_blocks_and_ties_break_by_id(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_QUERIES_PER_BATCH", 8)
    rng = np.random.default_rng(0)
    points = rng.normal(size=(30, 40))[np.arange(1500) % 30] + rng.normal(
        0, 0.3, (1500, 40)
    )
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    df = create_df(spark, vectors.items(), VECTOR_SCHEMA)
    index = VectorIndex.build(df, block_numbers=4000)
    query_df = df.filter("vec_id % 25 = 0")
    assert index.list_sizes.sum() == 1500 and index.n_probes < len(index.centres) / 2
    assert max(len(row.ids) for row in index.blocks.select("ids").collect()) < 150 * 8

    expected = brute_force_neighbours(vectors, range(0, 1500, 25))
    exact_df = index.search(query_df, n_probes=len(index.centres), epsilon=math.inf)
    assert sorted(exact_df.collect()) == expected
    assert index.recall(query_df) >= 0.95


def test_distant_candidates_are_pruned_before_reading_all_columns():
    class CountingArray(np.ndarray):
        def __getitem__(self, rows):
            rows_read.append(len(rows))
            return np.asarray(self)[rows]

    rows_read = []
    points = np.random.default_rng(0).normal(size=(1000, 64))
    first, *rest = np.split(points, 4, axis=1)
    block = Block(
        np.arange(1000),
        points,
        [first, *(column.view(CountingArray) for column in rest)],
    )
    _, members, _ = block.survivors(points[:1] + 0.5, np.array([5.0]), epsilon=2.1)
    assert members.tolist() == [0]
    assert rows_read[0] < 100 and rows_read[-1] == 1


@pytest.mark.parametrize(("kind", "size"), [(np.float32, 8), (np.float64, 12)])
def test_block_serialization_is_lossless_and_compact(kind, size):
    points = (
        np.random.default_rng(0).normal(size=(50, 8)).astype(kind).astype(np.float64)
    )
    packed = Block(np.arange(50), points, np.split(points, 2, axis=1)).packed()
    assert (
        len(packed["vectors"]) + sum(map(len, packed["columns"])) == size * points.size
    )
    assert (Block.unpack(**packed).vectors == points).all()


@pytest.mark.parametrize("scale", [1e-100, 1.0, 1e100])
@pytest.mark.parametrize("spread", [1e-9, 1e-6, 1e-3, 1.0])
def test_column_rounding_preserves_neighbours_and_ties(scale, spread):
    rng = np.random.default_rng(0)
    points = scale * (rng.normal(size=32) + spread * rng.integers(2, size=(200, 32)))
    rotated = points @ np.linalg.qr(rng.normal(size=(32, 32)))[0]
    block = Block.unpack(
        **Block(np.arange(200), points, np.split(rotated, 2, axis=1)).packed()
    )
    expected = brute_force_neighbours(dict(enumerate(points.tolist())), range(20))
    radii = np.array([score for _, rank, _, score in expected if rank == 10])
    [actual] = block.nearest(
        points[:20], rotated[:20], np.arange(20), radii, 10, math.inf
    )
    assert list(zip(*actual, strict=True)) == [
        (query_id, key, score) for query_id, _, key, score in expected
    ]


def test_invalid_vectors_are_ignored(spark):
    valid = {1: [1.0, 0.0], 2: [0.0, 1.0], 3: [0.0, -1.0], 4: [3e38, 3e38]}
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [*valid.items(), (2, valid[2]), (None, [1.0, 1.0]), *enumerate(invalid, 10)]
    df = create_df(spark, [(*row, 0) for row in rows], f"{VECTOR_SCHEMA}, list int")
    assert sorted(VectorIndex.build(df).search(df).collect()) == brute_force_neighbours(
        valid, valid
    )


def test_single_vector_or_empty_index_returns_no_neighbours(spark):
    single_df = create_df(spark, [(0, [1.0])], VECTOR_SCHEMA)
    empty_df = create_df(spark, [], VECTOR_SCHEMA)
    assert VectorIndex.build(single_df).search(single_df).collect() == []
    assert VectorIndex.build(empty_df).search(single_df).collect() == []
