"""Tests that tokenization uses little memory beyond its word cache."""

import tracemalloc

import pyarrow as pa

from gatehold.llm.tokens import Vocabulary, _CachingEncoder

# Defined at module level because the pool must outlive the buffers that reference it.
COUNTING_POOL = pa.proxy_memory_pool(pa.system_memory_pool())


def new_encoder():
    return _CachingEncoder(Vocabulary.load("byte_bpe_50k.json", 1).definition)


def test_cache_miss_does_not_copy_cache():
    encoder = new_encoder()
    original_pool = pa.default_memory_pool()
    encoder.encode(pa.array([f" word{i}".encode() for i in range(200_000)]))
    pa.set_memory_pool(COUNTING_POOL)
    try:
        encoder.encode(pa.array([b"another word7"]))
    finally:
        pa.set_memory_pool(original_pool)
    assert COUNTING_POOL.max_memory() < 3 << 20


def test_peak_memory_is_proportional_to_input_size():
    encoder = new_encoder()
    texts = pa.array([b"the flight left on time " * 80] * 2000)
    tracemalloc.start()
    try:
        encoder.encode(texts)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 2 * texts.nbytes
