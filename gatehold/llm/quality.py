"""Text quality classifier: a support vector machine on naive Bayes features (NBSVM).

Each text is represented as a set of hashed n-grams, scaled by their log-count ratios between high-
and low-quality texts (Wang and Manning, ACL 2012). A linear hinge-loss model is then fitted by
dual coordinate descent (Hsieh et al., ICML 2008). Each text is scored independently.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from statistics import fmean

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, octet_length, pmod, xxhash64

from gatehold.llm.frames import stored
from gatehold.llm.hashing import combine_hashes, distinct, ngram_hashes, word_hashes
from gatehold.llm.workers import (
    Batches,
    map_batches,
    ship_library,
    aggregate_counts,
    to_utf8_bytes,
)

# Maps each byte to its class: lowercase, uppercase, digit or non-ASCII. Punctuation maps to itself.
_BYTE_CLASS = np.arange(256, dtype=np.uint64)
_BYTE_CLASS[ord("a") : ord("z") + 1] = ord("a")
_BYTE_CLASS[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASS[ord("0") : ord("9") + 1] = ord("0")
_BYTE_CLASS[128:] = 128
# Prior slope and offset for converting margins to scores, before calibration on held-out examples.
_PRIOR_SIGMOID = (3.0, 0.0)
_CHUNK_BYTES = 1 << 14


@dataclass(frozen=True)
class NGramHasher:
    """Hashes word n-grams and word-shape n-grams into ``2**bits`` features.

    A shape encodes the classes of a word's first and last bytes, and whether it repeats the
    previous word. Shapes detect all-caps text, menus and keyword stuffing even in unseen words.
    """

    words: int = 2
    shapes: int = 3
    bits: int = 19

    def indicators(self, text: bytes) -> np.ndarray:
        """Return the distinct indices of the features present in the text."""
        words = word_hashes(text)
        data = np.frombuffer(b" " + text + b" ", np.uint8)
        is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
        first_byte_classes = _BYTE_CLASS[data[boundaries[::2] + 1]]
        first_byte_classes[1:][words[1:] == words[:-1]] += 256
        shapes = combine_hashes(first_byte_classes, _BYTE_CLASS[data[boundaries[1::2]]])
        hashes = np.concatenate(
            ngram_hashes(words, self.words) + ngram_hashes(shapes, self.shapes)
        )
        return distinct((hashes >> (64 - self.bits)).astype(np.int32))


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. Its size depends on ``ngrams.bits``, not on the corpus."""

    ngrams: NGramHasher
    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    sigmoid: tuple[float, float] = _PRIOR_SIGMOID

    def margin(self, features: np.ndarray) -> float:
        return float(
            (self.weights[features] * _l2_normalize(self.ratios, features)).sum()
            + self.bias
        )

    def score(self, text: bytes) -> float:
        """Return the probability that the text is high quality, or 0 if it has no words.

        A very long text would saturate the hashed feature space, so it is split into equal-sized
        chunks whose margins are averaged.
        """
        chunk_features = map(self.ngrams.indicators, _split_into_chunks(text))
        margins = [
            self.margin(features) for features in chunk_features if len(features)
        ]
        slope, offset = self.sigmoid
        return float(_sigmoid(slope * fmean(margins) + offset)) if margins else 0.0

    def with_scores(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column computed from the full text. Null text is treated as empty."""
        return docs.withColumn("score", self._scorer(docs)(to_utf8_bytes("text")))

    def keep(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Return the rows whose text scores at least ``min_score``."""
        return docs.where(self._scorer(docs)(to_utf8_bytes("text")) >= min_score)

    def _scorer(self, docs: DataFrame):
        ship_library(docs.sparkSession)

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            return pa.array([self.score(text.as_py()) for text in texts], pa.float64())

        return quality


@dataclass(frozen=True)
class NaiveBayesSVM:
    """Estimator that fits a ``QualityModel``.

    One in ``calibrate_every`` texts is held out for probability calibration. Log-count ratios are
    computed over all remaining texts. Coordinate descent and calibration use a seeded sample of at
    most ``max_examples`` texts and ``max_sample_bytes`` bytes, with each class capped at half.
    """

    ngrams: NGramHasher = NGramHasher()
    smoothing: float = 1.0
    cost: float = 1.0
    max_passes: int = 30
    tolerance: float = 0.05
    max_examples: int = 20_000
    max_sample_bytes: int = 24 << 20
    calibrate_every: int = 8
    seed: int = 0

    def fit(self, labelled_docs: DataFrame) -> QualityModel:
        """Fit on ``text`` and ``label`` (1 is high quality, 0 is low), ignoring other labels.

        Duplicate texts all count towards the ratios but are deduplicated in the sample. If a class
        is missing, every text with words scores near 1, or near 0 if only negatives were seen.
        """
        examples = labelled_docs.where(col("label").isin(0, 1)).select(
            to_utf8_bytes("text").alias("text"),
            col("label").cast("int"),
            xxhash64(lit(self.seed), to_utf8_bytes("text")).alias("draw"),
        )
        examples = stored(examples)
        is_held_out = pmod("draw", lit(self.calibrate_every)) == 0
        ratios, class_sizes = self._ratios(examples.where(~is_held_out))
        features, labels, hashes = self._sample(examples)
        signs = 2.0 * labels - 1
        holdout_mask = hashes % self.calibrate_every == 0
        if len(set(labels[~holdout_mask])) < 2:
            bias = -1.0 if len(labels) and not labels.any() else 1.0
            return QualityModel(self.ngrams, ratios, np.zeros_like(ratios), bias)

        train_features = [features[i] for i in np.flatnonzero(~holdout_mask)]
        weights, bias = self._descend(train_features, signs[~holdout_mask], ratios)
        uncalibrated = QualityModel(self.ngrams, ratios, weights, bias)
        margins = np.array(
            [uncalibrated.margin(features[i]) for i in np.flatnonzero(holdout_mask)]
        )
        # The sample is balanced, so reweight it to the true class distribution for calibration.
        class_weights = (
            class_sizes / class_sizes.sum() / np.bincount(labels) * len(labels)
        )
        sigmoid = _fit_sigmoid(
            margins, labels[holdout_mask], class_weights[labels[holdout_mask]]
        )
        return QualityModel(self.ngrams, ratios, weights, bias, sigmoid)

    def _ratios(self, examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-count ratio of each feature and the number of texts in each class."""

        def count_features(batch: pa.RecordBatch, counts: np.ndarray) -> None:
            for text, label in zip(
                batch["text"], batch["label"].to_pylist(), strict=True
            ):
                counts[label][self.ngrams.indicators(text.as_py())] += 1
                counts[label, -1] += 1

        counts = aggregate_counts(
            examples, (2, 2**self.ngrams.bits + 1), count_features
        )
        totals = counts[:, :-1].sum(axis=1, keepdims=True) + 1
        # Smooth in proportion to the class totals so that unseen features get a log ratio of 0.
        frequencies = counts[:, :-1] / totals + self.smoothing / totals.min()
        return np.log(frequencies[1] / frequencies[0]).astype(np.float32), counts[:, -1]

    def _sample(
        self, examples: DataFrame
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return features, labels and hashes of the texts with the lowest ``draw`` per class."""
        sizes = examples.select(
            "label", "draw", octet_length("text").alias("size")
        ).distinct()
        per_class = [
            sizes.where(col("label") == label)
            .orderBy("draw")
            .limit(self.max_examples // 2)
            for label in (0, 1)
        ]
        candidates = per_class[0].union(per_class[1]).toPandas().sort_values("draw")
        max_class_bytes = self.max_sample_bytes // 2
        selected = candidates[candidates["size"] <= max_class_bytes]
        selected = selected[
            selected.groupby("label")["size"].cumsum() <= max_class_bytes
        ]
        is_sampled = lit(False)
        for label, max_hash in selected.groupby("label")["draw"].max().items():
            is_sampled |= (col("label") == int(label)) & (col("draw") <= int(max_hash))

        def featurize(batches: Batches) -> Batches:
            for batch in batches:
                encoded = [
                    self.ngrams.indicators(text.as_py()).tobytes()
                    for text in batch["text"]
                ]
                yield batch.select(["label", "draw"]).append_column(
                    "features", pa.array(encoded)
                )

        texts = examples.where(
            is_sampled & (octet_length("text") <= max_class_bytes)
        ).distinct()
        sample = map_batches(
            texts, featurize, "label int, draw long, features binary"
        ).toArrow()
        labels = sample["label"].to_numpy()
        hashes = sample["draw"].to_numpy()
        features = [
            np.frombuffer(value.as_buffer(), np.int32) for value in sample["features"]
        ]
        order = np.lexsort((labels, hashes))
        return [features[i] for i in order], labels[order], hashes[order]

    def _descend(
        self, features: Sequence[np.ndarray], signs: np.ndarray, ratios: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Run dual coordinate descent on the hinge loss. The bias is a constant feature of 1."""
        weights = np.zeros(len(ratios))
        bias = 0.0
        duals = np.zeros(len(signs))
        rng = np.random.default_rng(self.seed)
        for _ in range(self.max_passes):
            max_gradient = 0.0
            for i in rng.permutation(len(signs)):
                values = _l2_normalize(ratios, features[i])
                gradient = signs[i] * (weights[features[i]] @ values + bias) - 1
                dual = min(
                    max(duals[i] - gradient / (values @ values + 1), 0.0), self.cost
                )
                if dual != duals[i]:
                    step = (dual - duals[i]) * signs[i]
                    weights[features[i]] += step * values
                    bias += step
                    duals[i], max_gradient = dual, max(max_gradient, abs(gradient))
            if max_gradient < self.tolerance:
                break
        return weights.astype(np.float32), float(bias)


def _split_into_chunks(text: bytes) -> Iterator[bytes]:
    n_chunks = len(text) // _CHUNK_BYTES + 1
    bounds = (len(text) * i // n_chunks for i in range(n_chunks + 1))
    return (text[start:stop] for start, stop in pairwise(bounds))


def _l2_normalize(ratios: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Scale a text's ratios to unit L2 norm so that long texts do not outweigh short ones."""
    values = ratios[features].astype(np.float64)
    return values / (np.sqrt((values * values).sum()) or 1.0)


def _sigmoid(value: np.ndarray | float) -> np.ndarray:
    return (1 + np.tanh(value / 2)) / 2


def _fit_sigmoid(
    margins: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling, regularised towards the prior to avoid overfitting small samples."""
    inputs = np.column_stack([margins, np.ones(len(margins))])
    # Use an upper bound on the Hessian so that updates never overshoot.
    inverse_hessian = np.linalg.inv(
        inputs.T @ (inputs * weights[:, None]) / 4 + np.eye(2)
    )
    params = prior = np.array(_PRIOR_SIGMOID)
    for _ in range(1000):
        errors = weights * (_sigmoid(inputs @ params) - labels)
        params = params - inverse_hessian @ (inputs.T @ errors + params - prior)
    return float(params[0]), float(params[1])
