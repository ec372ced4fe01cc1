import itertools
import random
from fractions import Fraction

import pytest

from gatehold.llm import frames, queries
from gatehold.llm.near_duplicates import TensoredMinHash
from gatehold.llm.set_links import find_cross_component_candidates
from tests.llm.corpora import by_id, create_df, random_text, words


def brute_force_clusters(rows, threshold_percent):
    shingles = {}
    for doc_id, text in rows:
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - 4, bool(tokens)))
        shingles[doc_id] = {tuple(tokens[start : start + 5]) for start in starts}
    component = {doc_id: doc_id for doc_id in shingles}
    for (left_id, left), (right_id, right) in itertools.combinations(
        shingles.items(), 2
    ):
        if 100 * min(len(left), len(right)) < threshold_percent * max(
            len(left), len(right), 1
        ):
            continue
        overlap = len(left & right)
        if 100 * overlap >= threshold_percent * (len(left) + len(right) - overlap):
            low, high = sorted([component[left_id], component[right_id]])
            component = {
                key: low if value == high else value for key, value in component.items()
            }
    return {
        key: (key, len(shingles[key]), value, key == value)
        for key, value in component.items()
    }


def mutate_tokens(tokens, n_edits, seed):
    rng, tokens = random.Random(seed), list(tokens)
    for i in range(n_edits):
        tokens[rng.randrange(len(tokens))] = f"new{seed}x{i}"
    return " ".join(tokens)


def near_duplicate_corpus():
    base_tokens = words(1, 150)
    sliding_tokens = words(2, 400)
    passage = random_text(3, 90)
    texts = [mutate_tokens(base_tokens, seed % 5, seed) for seed in range(60)]
    texts += [
        " ".join(sliding_tokens[start : start + 120]) for start in range(0, 200, 8)
    ]
    texts += [f"{passage} {random_text(100 + seed, 3 + seed)}" for seed in range(30)]
    texts += [random_text(200 + seed, 60) for seed in range(20)]
    texts += [
        None,
        None,
        "",
        " \n\t",
        "one two",
        "ONE\x0btwo",
        "two one",
        "É a",
        "é a",
        "a\xa0b",
    ]
    texts += [
        "same " * 9,
        "same " * 50,
        random_text(4, 30_000),
        mutate_tokens(words(4, 30_000), 200, 1),
    ]
    ids = random.Random(5).sample(range(-50, 1000), len(texts))
    return list(zip(ids, texts, strict=True))


@pytest.mark.parametrize(("percent", "broadcast_bytes"), [(85, 1 << 20), (80, -1)])
def test_groups_match_brute_force(spark, monkeypatch, percent, broadcast_bytes):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    rows = near_duplicate_corpus()
    actual = by_id(TensoredMinHash(percent / 100).groups(create_df(spark, rows)))
    assert actual == brute_force_clusters(rows, percent)


def test_job_matches_brute_force_on_sample_corpus(spark, small_tables):
    docs = queries.read_corpus_table(spark, small_tables, "documents").select(
        "doc_id", "text"
    )
    actual = by_id(queries.near_duplicate_groups(spark, small_tables))
    assert actual == brute_force_clusters(docs.collect(), 85)


def test_deduplicate_uses_inclusive_threshold_and_handles_edge_case_rows(spark):
    tokens, other_tokens = words(1, 24), words(2, 24)
    rows = [
        (1, " ".join(tokens), False),
        (2, " ".join(tokens[:21]), True),
        (3, " ".join(other_tokens), None),
        (3, " ".join(other_tokens), None),
        (4, " ".join(other_tokens[:20]), False),
        (None, "nameless", True),
        (5, None, False),
    ]
    docs = create_df(spark, rows, "doc_id long, text string, kept boolean")
    deduplicated = TensoredMinHash(0.85).deduplicate(docs).collect()
    assert sorted(deduplicated) == [rows[0], rows[2], rows[4], rows[6]]


def test_handles_empty_input(spark):
    assert TensoredMinHash().groups(create_df(spark, [])).collect() == []


def test_collection_size_meets_false_negative_bound():
    size = TensoredMinHash(0.85).collection_size
    assert size == 13
    assert 1 - (1 - (1 - 0.85**3) ** size) ** 2 <= 1e-5


def test_exact_filter_keeps_all_similar_pairs_and_skips_shared_passages(spark):
    rng = random.Random(0)
    similar_rows = [
        (i, i % 7, rng.sample(range(24), rng.randint(16, 24))) for i in range(60)
    ]
    passage_rows = [
        (i, i, [*range(100, 130), *range(i * 20, i * 20 + 10)]) for i in range(60, 99)
    ]
    df = create_df(
        spark,
        similar_rows + passage_rows,
        "doc_id long, component_id long, shingles array<long>",
    )
    candidates = {
        frozenset(pair)
        for pair in find_cross_component_candidates(df, Fraction(4, 5)).collect()
    }
    expected_pairs = {
        frozenset([a[0], b[0]])
        for a, b in itertools.combinations(similar_rows, 2)
        if a[1] != b[1] and 5 * len({*a[2]} & {*b[2]}) >= 4 * len({*a[2], *b[2]})
    }
    assert expected_pairs and expected_pairs <= candidates
    assert max(map(max, candidates)) < 60
