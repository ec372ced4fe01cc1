import struct

import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from gatehold.llm.syncmers import (
    CHARACTER_PATTERN,
    Syncmers,
    decode_fingerprint,
    likeness,
    with_fingerprints,
)
from tests.llm.corpora import create_df, random_text, uses_python_worker, words


def hash_ngram(tokens):
    """Compute Spark's ``xxhash64`` of an array of token hashes in Python."""
    value = 42
    for token in tokens:
        value = xxh64_intdigest(
            struct.pack("<Q", xxh64_intdigest(token.encode(), 42)), value
        )
    return value - (value >> 63 << 64)


def brute_force_anchors(tokens, k, s):
    anchors, tokens = [], [""] * (k - 1) + tokens
    for i in range(len(tokens) - k + 1):
        smer_hashes = [
            hash_ngram(tokens[start : start + s]) for start in range(i, i + k - s + 1)
        ]
        if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
            anchors.append(i << 32 | hash_ngram(tokens[i : i + k]) & 0xFFFFFFFF)
    return anchors


def anchored_pairs(spark, pairs):
    rows = [(i, *pair) for i, pair in enumerate(pairs)]
    df = create_df(spark, rows, "at int, a string, b string")
    return df.withColumns({side: Syncmers().anchors(col(side)) for side in "ab"})


@pytest.mark.parametrize(
    ("syncmers", "split"),
    [(Syncmers(), str.split), (Syncmers(15, 4, CHARACTER_PATTERN), list)],
)
def test_anchors_match_brute_force_with_bounded_gaps(spark, syncmers, split):
    texts = [random_text(1, 3000), "tie " * 40, random_text(2, 50, "aé😀")]
    result = with_fingerprints(create_df(spark, enumerate(texts)), syncmers)
    for row in result.withColumn(
        "parsed", decode_fingerprint(col("fingerprint"))
    ).collect():
        assert (
            row.anchors
            == row.parsed
            == brute_force_anchors(split(row.text), syncmers.k, syncmers.s)
        )
        positions = [anchor >> 32 for anchor in row.anchors]
        assert (
            max(b - a for a, b in zip([-1, *positions], positions))
            <= syncmers.k - syncmers.s
        )
    assert not uses_python_worker(result)


def test_similarity_reflects_text_overlap(spark):
    text, other = words(1, 900), words(2, 900)
    pairs = [
        (text, text),
        (text, text[:600] + other[:300]),
        (text, other),
        ([], []),
        ([], text),
    ]
    pairs += [(text[:6], text[:4] + other[:2])]
    df = anchored_pairs(spark, [(" ".join(a), " ".join(b)) for a, b in pairs]).orderBy(
        "at"
    )
    similarities = [row[0] for row in df.select(likeness(col("a"), col("b"))).collect()]
    left, right = (
        set(brute_force_anchors(side, Syncmers.k, Syncmers.s)) for side in pairs[-1]
    )
    assert similarities == [1, pytest.approx(0.5, abs=0.05), 0, 1, 0, 2 / 3]
    assert similarities[-1] == len(left & right) / len(left | right)


def test_edited_text_has_nonzero_similarity_at_every_length(spark):
    texts = [words(count, count) for count in range(2, 41)]
    pairs = [(text, text[: len(text) * 2 // 3] + words(0, 2)) for text in texts]
    pairs += [(text, words(0, 9) + text[-4:]) for text in texts[2:]]
    df = anchored_pairs(spark, [(" ".join(a), " ".join(b)) for a, b in pairs])
    assert df.filter(likeness(col("a"), col("b")) == 0).select("at").collect() == []


def test_shared_prefix_does_not_exceed_text_length(spark):
    df = anchored_pairs(
        spark, [("one", "one"), ("one two", "one three"), ("one", "two")]
    )
    actual = sorted(Syncmers().shared_passages(df, ["at"], "a", "b").collect())
    assert actual == [(0, 0, 0, 1, 1), (1, 0, 0, 1, 1)]


def test_moved_passage_is_located_in_both_texts(spark):
    passage = random_text(1, 100)
    pair = (
        f"{random_text(2, 30)} {passage} {random_text(3, 50)}",
        f"{random_text(4, 200)} {passage}",
    )
    df = anchored_pairs(spark, [pair, (passage, None)])
    (actual,) = Syncmers().shared_passages(df, ["at"], "a", "b").collect()
    assert actual.right_start - actual.left_start == 170
    assert 30 <= actual.left_start < 36 and 90 <= actual.n_tokens <= 100


def test_handles_edge_case_rows_and_conflicting_column(spark):
    long_text = random_text(5, 100_000)
    rows = [
        (1, None, 0),
        (2, " \n", 0),
        (3, "short", 0),
        (None, long_text, 0),
        (None, long_text, None),
    ]
    docs = create_df(spark, rows, "doc_id long, text string, anchors int")
    fingerprints = [
        row.fingerprint for row in with_fingerprints(docs).orderBy("doc_id").collect()
    ]
    assert fingerprints[0] == fingerprints[1] and fingerprints[0].count(".") > 25_000
    assert fingerprints[2] == fingerprints[3] == "" != fingerprints[4]
    assert with_fingerprints(create_df(spark, [])).collect() == []
