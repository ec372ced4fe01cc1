import itertools
import random

from pyspark.sql.functions import col, expr

from gatehold.llm import frames
from gatehold.llm.arrays import cumulative_sums
from gatehold.llm.components import connected_components
from tests.llm.corpora import create_df


def test_deduplicate_by_key_keeps_one_row_per_id(spark):
    rows = [
        (1, "a", 7),
        (1, "b", 0),
        (2, None, 1),
        (2, None, 1),
        (None, "c", 2),
        (3, "d", 3),
    ]
    docs = create_df(spark, rows, "doc_id long, text string, count int")
    assert sorted(frames.deduplicate_by_key(docs).collect()) == [
        (1, "b", 0),
        (2, None, 1),
        (3, "d", 3),
    ]


def test_prefix_sum_accumulates_across_blocks(spark):
    df = create_df(
        spark, [(i % 2, i, i % 7) for i in range(100)], "side int, at int, n int"
    )
    result_df = frames.with_prefix_sum(
        df, "n", within=["side"], block=expr("at div 9"), order=["at"]
    )
    expected = {i: sum(j % 7 for j in range(i % 2, i, 2)) for i in range(100)}
    assert {row.at: row.total_before for row in result_df.collect()} == expected


def test_broadcasts_only_tables_below_size_threshold(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 1000)
    small_df = create_df(spark, [(1, "x")])
    large_df = create_df(spark, [(1, "x" * 1000)])
    assert frames.broadcast_if_small(small_df) is not small_df
    assert frames.broadcast_if_small(large_df) is large_df


def test_cumulative_sums_handles_varying_array_lengths(spark):
    arrays = [list(range(size)) for size in (0, 1, 127, 128, 129, 1000)]
    df = create_df(spark, [(numbers,) for numbers in arrays], "numbers array<int>")
    for numbers, sums in df.select(
        "numbers", cumulative_sums(col("numbers"))
    ).collect():
        assert sums == list(itertools.accumulate(numbers))


def test_connected_components_handles_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(100, 160), 60)
    edges = [
        *itertools.pairwise(chain),
        *((50, leaf) for leaf in range(10, 40)),
        (7, 7),
    ]
    actual = dict(
        connected_components(create_df(spark, edges * 2, "a long, b long")).collect()
    )
    expected = dict.fromkeys(range(101, 160), 100) | dict.fromkeys(
        [*range(11, 40), 50], 10
    )
    assert actual == expected
