import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from gatehold.llm import queries
from gatehold.llm.quality import NaiveBayesSVM, NGramHasher
from tests.llm.corpora import by_id, create_df, random_text, words

LABELLED_SCHEMA = "text string, label int"


def junk(seed):
    """Generate synthetic, deliberately corrupted text."""
    tokens = words(seed, 40)
    return ["!! ".join(tokens).upper(), " | ".join(tokens), f"{tokens[0]} " * 40][
        seed % 3
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(random_text(seed, 10 + seed), 1) for seed in range(150)]
    rows += [(junk(seed), 0) for seed in range(60)]
    rows += [rows[0], (None, 0), ("unlabelled", None), ("mislabelled", 7)]
    return NaiveBayesSVM(max_examples=100).fit(create_df(spark, rows, LABELLED_SCHEMA))


def test_model_separates_unseen_junk_from_clean_text(model):
    assert all(
        model.score(random_text(seed, 50).encode()) > 0.7 for seed in range(500, 530)
    )
    assert all(model.score(junk(seed).encode()) < 0.5 for seed in range(500, 530))


def test_handles_edge_case_rows_and_conflicting_column(spark, model):
    trailing_junk = random_text(1, 30) + " " + " ".join(map(junk, range(60)))
    texts = [None, "", " \n", random_text(2, 200_000), trailing_junk]
    rows = [(i, text, "old") for i, text in enumerate(texts)] + [
        (None, random_text(3, 9), None)
    ] * 2
    docs = create_df(spark, rows, "doc_id long, text string, score string")
    scores = [row.score for row in model.with_scores(docs).orderBy("doc_id").collect()]
    assert scores[0] == scores[1] > 0.7 and scores[2:5] == [0, 0, 0]
    assert 0 < scores[6] < 0.5 < scores[5] <= 1
    assert model.keep(docs, 0.5).count() == 3
    assert model.with_scores(create_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("rows", "good"), [([], True), ([("a", 1)], True), ([("a", 0)], False)]
)
def test_fit_handles_fewer_than_two_classes(spark, rows, good):
    assert (
        NaiveBayesSVM().fit(create_df(spark, rows, LABELLED_SCHEMA)).score(b"any text")
        > 0.7
    ) == good


def test_solver_minimizes_regularized_hinge_loss():
    rng = np.random.default_rng(0)
    ratios = rng.normal(size=12)
    indicators = rng.random((80, 12)) < 0.5
    indicators[:, 0] = True
    features = (
        indicators * ratios / np.linalg.norm(indicators * ratios, axis=1, keepdims=True)
    )
    labels = np.sign(features.sum(axis=1) + rng.normal(size=80))
    svm = NaiveBayesSVM(max_passes=2000, tolerance=1e-6)
    fitted = np.append(
        *svm._descend([np.flatnonzero(row) for row in indicators], labels, ratios)
    )

    def loss(weights):
        margins = labels * (features @ weights[:-1] + weights[-1])
        return weights @ weights / 2 + np.maximum(0, 1 - margins).sum()

    assert all(
        loss(fitted) <= loss(fitted + step) for step in rng.normal(0, 0.01, (500, 13))
    )


def test_indicator_features_ignore_term_frequency():
    assert (
        NGramHasher().indicators(b"a b " * 5).tolist()
        == NGramHasher().indicators(b"a b " * 99).tolist()
    )


def test_predicts_held_out_labels_without_leakage(spark, medium_tables, tmp_path):
    scores = by_id(queries.quality_scores(spark, medium_tables))
    labels = queries.read_corpus_table(spark, medium_tables, "labels")
    held_out_ids = {
        doc_id for doc_id in scores if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert held_out_ids == {doc_id for doc_id, row in scores.items() if row.held_out}
    for quality in (0, 1):
        doc_ids = [
            row.doc_id for row in labels.filter(col("quality") == quality).collect()
        ]
        assert (
            np.mean(
                [
                    scores[key].predicted == quality
                    for key in doc_ids
                    if key in held_out_ids
                ]
            )
            >= 0.9
        )

    flipped = when(col("doc_id").isin(held_out_ids), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels.withColumn("quality", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    docs = queries.read_corpus_table(spark, medium_tables, "documents")
    docs.select("doc_id", "text").repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert by_id(queries.quality_scores(spark, str(tmp_path))) == scores
