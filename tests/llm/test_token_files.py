import json
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gatehold.llm import pfor, queries, tokens
from gatehold.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from gatehold.llm.tokens import ID, Vocabulary
from tests.llm.corpora import by_id, create_df, random_text


def reference_ids(vocabulary, texts):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    )
    return [[*encoding.ids, vocabulary.end_id] for encoding in encodings]


def memoized_ids(vocabulary, texts):
    table = pa.table(
        {"doc_id": range(len(texts)), "text": [text.encode() for text in texts]}
    )
    return [
        doc_tokens.tolist()
        for _, counts, ids in vocabulary.encode(table.to_batches(97))
        for doc_tokens in np.split(ids, np.cumsum(counts)[:-1])
    ]


def edge_case_texts():
    parts = [" ", " ", "\n", "\n", "\t", "\r", "\xa0", "\x85", "\x1c", "\x00", ".", ","]
    parts += ["\N{EM SPACE}", "\N{IDEOGRAPHIC SPACE}", "\N{COMBINING ACUTE ACCENT}"]
    parts += [
        "word",
        "Σ",
        "İ",
        "'s",
        "'",
        "12",
        "!",
        "é",
        "😀",
        "漢",
        "<|endoftext|>",
        "<",
    ]
    rng = random.Random(0)
    return ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(6000)]


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_encoding_matches_reference_tokenizer(monkeypatch, file):
    monkeypatch.setattr(tokens, "_MEMO_BYTES", 20_000)
    vocabulary = Vocabulary.load(file, 1)
    texts = edge_case_texts()
    assert memoized_ids(vocabulary, texts) == reference_ids(vocabulary, texts)
    assert memoized_ids(vocabulary, ["", ""]) == [[1], [1]]


def test_context_dependent_tokenizer_encodes_whole_texts():
    definition = json.loads(Vocabulary.load("byte_bpe_50k.json", 1).definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    vocabulary = Vocabulary(json.dumps(definition), 1)
    texts = edge_case_texts()[:500]
    assert memoized_ids(vocabulary, texts) == reference_ids(vocabulary, texts)


@settings(deadline=None, database=None)
@given(
    st.lists(st.one_of(st.integers(0, 9), st.integers(0, 2**32 - 1)), max_size=60),
    st.integers(1, 12),
    st.sampled_from([1, 50, 90, 100]),
    st.integers(0, 400),
    st.integers(0, 800),
)
def test_pfor_encoding_round_trips(numbers, copies, percentile, start, stop):
    segment = pfor.encode(np.array(numbers * copies, ID), percentile)
    assert pfor.decode(segment).tolist() == numbers * copies
    assert pfor.decode(segment, start, stop).tolist() == (numbers * copies)[start:stop]


def test_pfor_stores_outlier_as_exception_without_increasing_bit_width():
    values = 5_000_000 + np.arange(128, dtype=ID) % 8
    baseline_size = len(pfor.encode(values))
    values[77] += 1 << 26
    assert baseline_size == 8 + 4 + 7 + 128 * 3 // 8
    assert len(pfor.encode(values)) == baseline_size + 1 + 3
    with pytest.raises(ValueError, match="not a segment"):
        pfor.decode(b"12345678")


def test_token_files_store_edge_case_rows_in_id_order(spark, tmp_path):
    vocabulary = Vocabulary.load("word_bpe_49k.json", 1)
    path = str(tmp_path / "tokens")
    texts = {-4: None, 2: "", 3: random_text(0, 60_000), 2**62: "É 😀"}
    texts |= {i: random_text(i, i) for i in range(10, 70)}
    rows = [
        (doc_id, text, 0)
        for doc_id, text in [*texts.items(), (10, texts[10]), (None, "x")]
    ]
    docs = create_df(spark, rows, "doc_id long, text string, start int")
    write_token_files(docs, path, vocabulary, segment_tokens=500)

    actual = by_id(read_token_files(spark, path))
    stream = []
    assert sorted(actual) == sorted(texts)
    for doc_id, ids in zip(
        sorted(texts), reference_ids(vocabulary, map(texts.get, sorted(texts)))
    ):
        assert actual[doc_id] == (
            doc_id,
            len(stream),
            len(ids),
            np.array(ids, ID).tobytes(),
        )
        stream += ids
    token_range = slice(len(stream) - 9000, len(stream) - 77)
    chunks = sorted(
        read_token_range(spark, path, token_range.start, token_range.stop).collect()
    )
    assert (
        b"".join(chunk.ids for chunk in chunks)
        == np.array(stream[token_range], ID).tobytes()
    )


def test_handles_empty_input(spark, tmp_path):
    write_token_files(
        create_df(spark, []),
        f"{tmp_path}/none",
        Vocabulary.load("word_bpe_49k.json", 1),
    )
    assert read_token_files(spark, f"{tmp_path}/none").collect() == []
    assert read_token_range(spark, f"{tmp_path}/none", 0, 10).collect() == []


def test_job_offsets_are_contiguous_across_partitions(
    spark, medium_tables, many_partitions
):
    docs = sorted(
        queries.read_corpus_table(spark, medium_tables, "documents").collect()
    )
    expected = reference_ids(
        Vocabulary.load("word_bpe_49k.json", 1), [doc.text for doc in docs]
    )
    actual = by_id(queries.token_file_round_trip(spark, medium_tables))
    start = 0
    for doc, ids in zip(docs, expected, strict=True):
        assert actual[doc.doc_id][1:] == (
            start,
            len(ids),
            zlib.crc32(np.array(ids, ID)),
        )
        start += len(ids)
