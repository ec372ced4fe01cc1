"""Tokenize documents and compute their offsets in the corpus token stream.

Token IDs are serialized between Spark and Python as little-endian unsigned 32-bit integers.
"""

import functools
import itertools
import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gatehold.llm.frames import window_prefix_sum
from gatehold.llm.workers import Batches, chunk_ranges

ID = np.dtype("<u4")

_TEXT_BYTES_AT_ONCE = 4 << 20
_WORDS_AT_ONCE = 4096
_MEMO_BYTES = 64 << 20
_MEMO_PAGE_BYTES = 1 << 20
_MEMO = pa.schema({"word": pa.binary(), "ids": pa.list_(pa.uint32())})
_TEXT_BYTES_PER_SLICE = 256 << 10
# Sample words and separators, combined to detect tokenizers that depend on cross-word context.
_TRIAL_WORDS = ("The", "it's", "1234", "end.", "(é", "--")
_TRIAL_GAPS = (" ", "  ", "   ", "\n", "\n\n", "\n\n\n", " \n", "\n ", "\r\n", "\t ")


@dataclass(frozen=True)
class Vocabulary:
    """A serialized ``tokenizers`` tokenizer and its end-of-document token ID."""

    definition: str = field(repr=False)
    end_id: int

    @classmethod
    def load(
        cls, filename: str, end_id: int, folder: str | None = None
    ) -> "Vocabulary":
        """Read a tokenizer file from ``folder``, which defaults to ``$TOKENIZER_DIR``.

        The contents are serialized with each task, so executors do not need the file.
        """
        path = Path(folder or os.environ.get("TOKENIZER_DIR", "."), filename)
        return cls(path.read_text(encoding="utf-8"), end_id)

    def encode(
        self, batches: Batches
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield document IDs, token counts and flattened token IDs per chunk. Runs in a task."""
        encoder = _get_encoder(self.definition)
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_numpy()
            for start, stop in chunk_ranges(sizes, _TEXT_BYTES_AT_ONCE):
                ids, offsets = encoder.encode(batch["text"][start:stop])
                terminated_ids = np.insert(ids, offsets[1:], self.end_id).astype(
                    ID, copy=False
                )
                yield batch["doc_id"][start:stop], np.diff(offsets) + 1, terminated_ids


def compute_part_offsets(df: DataFrame) -> DataFrame:
    """Compute the token stream offset of each ``part``, with one row per non-empty partition."""
    totals = df.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    return totals.withColumn(
        "part_start", window_prefix_sum("part_tokens", (), ["part"])
    )


def split_ids_by_document(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Split flattened token IDs into one binary value per document."""
    offsets = np.concatenate([[0], np.cumsum(counts)]) * ID.itemsize
    return _to_binary_array(ids.astype(ID, copy=False), offsets)


class _CachingEncoder:
    """Tokenizer wrapper that caches token IDs per distinct word without changing the output.

    Texts are split before each space or newline that is followed by a visible character. Word-level
    and byte-level tokenizers never merge across these boundaries. If a tokenizer does so on a
    sample text, the encoder falls back to tokenizing whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._pages: list[pa.RecordBatch] = []
        # Mask of leading bytes that cannot start whitespace or a special token.
        self._opens_word = np.arange(256) > ord(" ")
        self._opens_word[[0xC2, 0xE1, 0xE2, 0xE3]] = False
        special_tokens = list(self._tokenizer.get_added_tokens_decoder().values())
        self._opens_word[[token.content.encode()[0] for token in special_tokens]] = (
            False
        )
        spans_whitespace = any(
            t.rstrip or t.content.split() != [t.content] for t in special_tokens
        )
        if spans_whitespace or not self._passes_trial():
            self._opens_word[:] = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and the ``len(texts) + 1`` offsets delimiting texts."""
        ranges = chunk_ranges(pc.binary_length(texts).to_numpy(), _TEXT_BYTES_PER_SLICE)
        slices, word_counts = zip(
            *(self._words_of(texts[start:stop]) for start, stop in ranges)
        )
        words = pa.chunked_array(slices).dictionary_encode().combine_chunks()
        del slices
        ids_by_word = self._ids_of(words.dictionary)
        word_start = 0
        id_chunks = []
        lengths = [[0]]
        for counts in word_counts:
            word_offsets = np.concatenate([[0], np.cumsum(counts)])
            ids = ids_by_word.take(
                words.indices[word_start : word_start + word_offsets[-1]]
            )
            id_chunks.append(ids.flatten().to_numpy())
            lengths.append(np.diff(ids.offsets.to_numpy()[word_offsets]))
            word_start += word_offsets[-1]
        return np.concatenate(id_chunks), np.concatenate(lengths).cumsum()

    def _words_of(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into words and return the flattened words and the word count per text."""
        sizes = pc.binary_length(texts).to_numpy()
        text_offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
        separator_idx = np.flatnonzero(
            (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[separator_idx] = self._opens_word[data[separator_idx + 1]]
        is_boundary[text_offsets[1:] - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return _to_binary_array(data, word_offsets), np.diff(
            np.searchsorted(word_offsets, text_offsets)
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        cache = pa.Table.from_batches(self._pages, _MEMO)
        hits = pa.table(
            {"ids": cache["ids"], "at": pc.index_in(cache["word"], words)}
        ).drop_null()
        indices = np.full(len(words), -1)
        indices[hits["at"].to_numpy()] = np.arange(len(hits))
        misses = words.filter(indices < 0)
        indices[indices < 0] = len(hits) + np.arange(len(misses))
        # Release the memory Arrow retains from its hash tables before the tokenizer allocates more.
        pa.default_memory_pool().release_unused()
        ids = hits["ids"].chunks
        for start in range(0, len(misses), _WORDS_AT_ONCE):
            word_batch = misses.take(
                np.arange(start, min(start + _WORDS_AT_ONCE, len(misses)))
            )
            ids.append(self._tokenize(word_batch))
            self._remember(pa.record_batch([word_batch, ids[-1]], schema=_MEMO))
        return (
            pa.chunked_array(ids, _MEMO.field("ids").type)
            .combine_chunks()
            .take(indices)
        )

    def _remember(self, entries: pa.RecordBatch) -> None:
        """Add entries to the cache, which is paged to avoid copying it in full."""
        if self._pages and self._pages[-1].nbytes < _MEMO_PAGE_BYTES:
            last_page = pa.Table.from_batches([self._pages.pop(), entries])
            (entries,) = last_page.combine_chunks().to_batches()
        self._pages.append(entries)
        cumulative_bytes = np.cumsum(
            [page.get_total_buffer_size() for page in self._pages]
        )
        if cumulative_bytes[-1] > _MEMO_BYTES:
            # Evict the newest pages, since frequent words tend to be cached early.
            del self._pages[cumulative_bytes.searchsorted(_MEMO_BYTES * 3 // 4) :]

    def _tokenize(self, words: pa.Array) -> pa.Array:
        texts = [word.decode(errors="replace") for word in words.to_pylist()]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array(
            [encoding.ids for encoding in encodings], _MEMO.field("ids").type
        )

    def _passes_trial(self) -> bool:
        cases = itertools.product(_TRIAL_WORDS, _TRIAL_GAPS, _TRIAL_WORDS)
        sample_text = pa.array([" ".join(map("".join, cases)).encode()])
        return (
            self.encode(sample_text)[0].tolist()
            == self._tokenize(sample_text)[0].as_py()
        )


@functools.lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    """Return one encoder per Python worker, so its cache is reused across tasks.

    Tokenizer parallelism is disabled by default because each task has one core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _CachingEncoder(definition)


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
