"""64-bit hashes of words and n-grams, deterministic across machines."""

import numpy as np
from xxhash import xxh3_64_intdigest

# Constants from the SplitMix64 generator.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def word_hashes(text: bytes) -> np.ndarray:
    """Hash each word after lowercasing ASCII letters and splitting on ASCII whitespace."""
    words = text.lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    mixed = left * _STEP + right
    mixed ^= mixed >> 30
    mixed *= _MULTIPLIER
    return mixed


def ngram_hashes(hashes: np.ndarray, max_n: int) -> list[np.ndarray]:
    """Return the n-gram hashes for each n from 1 to ``max_n``, capped at the input length."""
    ngrams = [hashes]
    for length in range(1, min(max_n, len(hashes))):
        ngrams.append(combine_hashes(ngrams[-1][:-1], hashes[length:]))
    return ngrams


def shingle_set(text: bytes, shingle_size: int) -> np.ndarray:
    """Return sorted, distinct word shingle hashes. Fewer than ``shingle_size`` words yield one."""
    return distinct(ngram_hashes(word_hashes(text), shingle_size)[-1])


def distinct(values: np.ndarray) -> np.ndarray:
    """Return sorted unique values. Several times faster than ``np.unique`` on short arrays."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]
