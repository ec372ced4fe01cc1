import random
import struct
from collections import Counter

import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from gatehold.llm import frames, queries
from gatehold.llm.mixing import MixtureLevel, Mixture, word_count
from tests.llm.corpora import create_df, uses_python_worker

SCHEMA = "doc_id long, domain string, lang string, source string, size long"
LEVELS = (
    MixtureLevel("domain", {"web": 3}),
    MixtureLevel("lang"),
    MixtureLevel("source"),
)


def budgets(spark, sizes_by_path, total_tokens, levels=LEVELS, max_epochs=1):
    rows = [
        (i, *path.split("/"), size)
        for i, (path, size) in enumerate(sizes_by_path.items())
    ]
    mixture = Mixture(levels, total_tokens, max_epochs=max_epochs)
    leaves = mixture.budgets(create_df(spark, rows, SCHEMA), col("size")).collect()
    budgets_by_path = {
        f"{row.domain}/{row.lang}/{row.source}": row.budget for row in leaves
    }
    return [budgets_by_path[path] for path in sizes_by_path]


def xxhash64_longs(*numbers):
    """Compute Spark's ``xxhash64`` of long values in Python."""
    value = 42
    for number in numbers:
        value = xxh64_intdigest(struct.pack("<q", number), value)
    return value - (value >> 63 << 64)


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [
        pytest.param([999, 999, 999, 999], [150, 150, 300, 200], id="weights multiply"),
        pytest.param(
            [10, 999, 999, 999], [10, 290, 300, 200], id="the other source fills in"
        ),
        pytest.param(
            [10, 20, 999, 999], [10, 20, 570, 200], id="then the other language"
        ),
        pytest.param([10, 20, 30, 999], [10, 20, 30, 740], id="then the other domain"),
        pytest.param([10, 20, 30, 40], [10, 20, 30, 40], id="all are short"),
    ],
)
def test_unused_budget_is_reallocated_at_nearest_level(spark, sizes, expected):
    sizes_by_path = dict(
        zip(["web/en/a", "web/en/b", "web/de/a", "books/en/c"], sizes, strict=True)
    )
    assert budgets(spark, sizes_by_path, 800) == expected


def test_budgets_handle_epochs_zero_weights_and_rounding(spark):
    levels = (
        MixtureLevel("domain"),
        MixtureLevel("lang", {"x/de": 0}),
        MixtureLevel("source"),
    )
    sizes_by_path = {
        "x/en/a": 5,
        "x/de/a": 999,
        "y/de/a": 99,
        "y/de/b": 99,
        "y/de/c": 99,
    }
    assert budgets(spark, sizes_by_path, 110, levels, max_epochs=2) == [
        10,
        0,
        33,
        34,
        33,
    ]


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1])
def test_each_leaf_fills_budget_in_seeded_epoch_order(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)
    paths = [("web", "en", "hot")] * 20
    paths += [("web", "en", "b"), ("web", None, "b"), ("art", "de", None)]
    rows = [(i, *rng.choice(paths), rng.randint(1, 50)) for i in range(900)]
    docs = create_df(spark, rows, SCHEMA)
    mixture = Mixture(LEVELS, 12_001, max_epochs=3, seed=7)

    expected = []
    for leaf in mixture.budgets(docs, col("size")).collect():
        leaf_rows = [
            row for row in rows if tuple(name or "" for name in row[1:4]) == leaf[:3]
        ]
        remaining = leaf.budget
        for epoch in range(3):
            for sort_key, row in sorted(
                (xxhash64_longs(7, epoch, row[0]), row) for row in leaf_rows
            ):
                if remaining > 0:
                    expected.append((*row, epoch, sort_key, min(remaining, row[4])))
                remaining -= row[4]
    result = mixture.select(docs, col("size"))
    assert Counter(map(tuple, result.collect())) == Counter(expected)
    assert sum(row[-1] for row in expected) == 12_001
    assert not uses_python_worker(result)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, None, None),
        (2, "", "a"),
        (3, "w " * 100_000, "a"),
        *[(4, "x y", "b")] * 2,
    ]
    schema = "doc_id long, text string, source string, plan int, epoch int"
    docs = create_df(spark, [(*row, 8, 9) for row in [*rows, (None, "z", "b")]], schema)
    mixture = Mixture([MixtureLevel("source")], max_epochs=1)
    token_count = word_count(col("text"))
    actual = mixture.select(docs, token_count).select(
        "doc_id", "plan", "epoch", "tokens_taken"
    )
    assert sorted(actual.collect()) == [
        (1, 8, 0, 1),
        (2, 8, 0, 1),
        (3, 8, 0, 100_001),
        (4, 8, 0, 3),
    ]
    assert mixture.select(docs.limit(0), token_count).collect() == []


def test_job_matches_configured_domain_weights(spark, medium_tables):
    selected = queries.source_mixture(spark, medium_tables).toPandas()
    shares = (
        selected.groupby("domain")["tokens_taken"].sum()
        / selected["tokens_taken"].sum()
    )
    assert shares.to_dict() == pytest.approx(
        queries.MIXTURE_LEVELS[0].weights, abs=1e-4
    )
    assert selected["epoch"].max() == 3
