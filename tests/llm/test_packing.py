import numpy as np
import pytest

from gatehold.llm import queries
from gatehold.llm.packing import assemble_sequences, pack_documents
from gatehold.llm.tokens import ID
from tests.llm.corpora import create_df, random_text
from tests.llm.test_token_files import reference_ids


@pytest.fixture(scope="module")
def vocabulary():
    return queries.packing_vocabulary()


def brute_force_packing(rows, vocabulary, seq_length):
    chunks, position = [], 0
    for (doc_id, _), ids in zip(
        rows, reference_ids(vocabulary, [row[1] for row in rows]), strict=True
    ):
        start, doc_offset = 0, position
        while start < len(ids):
            chunk = ids[start : start + seq_length - position % seq_length]
            content = (len(chunk), np.array(chunk, ID).tobytes(), len(ids))
            chunks.append(
                (doc_id, start, *content, *divmod(position, seq_length), doc_offset)
            )
            start = start + len(chunk)
            position = position + len(chunk)
    return chunks


def test_chunks_match_sequential_packing(spark, vocabulary, many_partitions):
    rows = [
        (None, "nameless"),
        (1, None),
        (2, ""),
        (3, random_text(0, 20_000)),
        *[(4, "again")] * 2,
    ]
    rows += [(i, random_text(i, i)) for i in range(5, 90)]
    docs = create_df(
        spark, [(*row, -1) for row in rows], "doc_id long, text string, offset int"
    )
    chunks = pack_documents(docs, vocabulary, 96, order_by=["doc_id"]).orderBy(
        "sequence_id", "offset"
    )
    assert chunks.collect() == brute_force_packing(rows, vocabulary, 96)


def test_unordered_packing_includes_each_token_exactly_once(spark, vocabulary):
    rows = [(i, random_text(i, 10 + i)) for i in range(40)]
    sequences = sorted(
        assemble_sequences(
            pack_documents(create_df(spark, rows), vocabulary, 100), 100, pad_id=7
        ).collect()
    )
    ids_by_doc = {doc_id: [] for doc_id, _ in rows}
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, ID).tolist()
        assert ids[sequence.n_tokens :] == [7] * (100 - sequence.n_tokens)
        for chunk in sequence.boundaries:
            assert chunk.start == len(ids_by_doc[chunk.doc_id])
            ids_by_doc[chunk.doc_id] += ids[chunk.offset : chunk.offset + chunk.length]
    assert {sequence.n_tokens for sequence in sequences[:-1]} == {100}
    assert list(ids_by_doc.values()) == reference_ids(
        vocabulary, [text for _, text in rows]
    )


def test_power_of_two_length_is_not_padded(spark, vocabulary):
    (sequence,) = assemble_sequences(
        pack_documents(create_df(spark, [(i, "") for i in range(4)]), vocabulary)
    ).collect()
    assert np.frombuffer(sequence.ids, ID).tolist() == [1, 1, 1, 1]


def test_handles_empty_input(spark, vocabulary):
    assert pack_documents(create_df(spark, []), vocabulary).collect() == []


def test_job_fills_all_sequences_except_last(spark, small_tables):
    chunks = queries.packed_sequences(spark, small_tables).toPandas()
    assert set(chunks.groupby("sequence_id")["length"].sum().iloc[:-1]) == {2048}
    per_document = chunks.groupby("doc_id")
    assert (
        len(per_document)
        == queries.read_corpus_table(spark, small_tables, "documents").count()
    )
    assert per_document["length"].sum().equals(per_document["doc_tokens"].max())
