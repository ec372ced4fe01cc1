import pytest

import corpus_pipeline
from gatehold.llm.frames import stored
from tests.llm.corpora import by_id, create_df, random_text
from tests.llm.test_quality import junk

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_SCHEMA = (
    "score string, domain int, n_removed_lines string, label string, ids int"
)


@pytest.fixture
def tables(spark, tmp_path):
    labels = [(i, int(i < 100)) for i in range(140)] + [(1, 1), (None, 0), (200, None)]
    create_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    return str(tmp_path)


def test_each_stage_transforms_previous_stage_output(spark, tables):
    passage = random_text(999, 60)
    texts = {i: random_text(i, 120) for i in range(100)} | {
        i: junk(i) for i in range(100, 150)
    }
    texts |= {200: texts[1], 201: f"{texts[2]} more"}
    texts |= {
        202: f"{passage}\n{random_text(202, 70)}",
        203: f"{random_text(203, 70)}\n{passage}",
    }
    rows = [(i, text, "en", f"src{i % 3}", len(text)) for i, text in texts.items()]
    docs, results = create_df(spark, rows, SCHEMA), []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == list(corpus_pipeline.DOCUMENT_COLUMNS)
        results.append(docs := stored(stage(spark, docs, tables)))

    filtered, exact_deduped, near_deduped, mixed = map(by_id, results[:4])
    assert set(filtered) == {*range(100), 200, 201, 202, 203}
    assert set(filtered) - set(exact_deduped) == {200}
    assert (exact_deduped[203].text, exact_deduped[203].n_chars) == (
        random_text(203, 70),
        len(random_text(203, 70)),
    )
    assert set(exact_deduped) - set(near_deduped) == {201}
    assert (
        mixed.items() <= near_deduped.items()
        and 0.78 < len(mixed) / len(near_deduped) < 0.85
    )
    assert {chunk.doc_id for chunk in docs.collect()} == set(mixed)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, tables, name, stage
):
    rows = [
        (1, random_text(1, 50_000), None, None, None),
        (2, None, "en", "a", 0),
        (3, "", "en", "a", 0),
    ]
    rows += [(4, "twice", "de", "b", 5)] * 2 + [(None, None, None, None, None)]
    docs = create_df(
        spark,
        [(*row, "x", 1, "x", "x", 1) for row in rows],
        f"{SCHEMA}, {CONFLICTING_SCHEMA}",
    )
    expected = {"quality_classifier": {1, 4}, "packing": {None, 1, 2, 3, 4}}.get(
        name, {1, 2, 3, 4}
    )
    assert {row.doc_id for row in stage(spark, docs, tables).collect()} == expected


def test_handles_empty_input(spark, tables):
    create_df(spark, [], SCHEMA).write.parquet(f"{tables}/documents.parquet")
    assert corpus_pipeline.run(spark, tables).collect() == []
