"""Language identification of web pages by Bayesian fusion of text, markup and URL signals.

    P(language | page)  ~  P(text | language) * P(declared | language) * P(language | host)

The text likelihood is naive Bayes on byte trigrams. The other two terms are estimated from the
input pages by aggregating the text predictions as soft votes. Priors are smoothed hierarchically:
host towards domain, domain towards suffix, and suffix towards the whole crawl. Long text dominates
the posterior; for short or empty text, the declared language and host prior determine the result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    array_repeat,
    broadcast,
    coalesce,
    col,
    element_at,
    exp,
    greatest,
    lit,
    log,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    transform,
    when,
    zip_with,
)

from gatehold.llm.arrays import let
from gatehold.llm.frames import broadcast_if_small, stored
from gatehold.llm.workers import Batches, map_batches, aggregate_counts, to_utf8_bytes

UNDETERMINED = "und"

_BUCKET_BITS = 16
_MAX_LANGUAGES = 256
_TRIGRAM_BATCH_SIZE = 1 << 16
_URL_LEVELS = ("suffix", "domain", "host")
_TAG_NAME_END = r"(?![^\s/>])"
# Match comments, scripts and styles. If unclosed, the match extends to the end of the page.
_NON_TEXT_PATTERN = (
    rf"(?is)<!--.*?(?:-->|\z)|<(script|style){_TAG_NAME_END}.*?(?:</\1\s*>|\z)"
)
_UNTIL_SAME_TAG = rf"(?:[^<]++|<(?!/?\1{_TAG_NAME_END}))*+"
# Match closed boilerplate elements, allowing one level of same-tag nesting, then any other tag or
# entity. If an element has no matching end tag, only its start tag is removed.
_BOILERPLATE_PATTERN = (
    rf"(?i)<(nav|footer|aside){_TAG_NAME_END}{_UNTIL_SAME_TAG}"
    rf"(?:<\1{_UNTIL_SAME_TAG}</\1\s*>{_UNTIL_SAME_TAG})*+</\1\s*>"
    r"|<[/!?a-z][^<>]*+>|&#?\w{1,8};"
)
_DECLARED_LANG_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)
_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*)"
# Match the top-level domain, or a two-label country-code suffix such as co.uk.
_SUFFIX = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+)"


@dataclass(frozen=True)
class TextModel:
    """Log probabilities of hashed byte trigrams, one column per language."""

    languages: Sequence[str]
    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, smoothing: float = 0.01) -> "TextModel":
        """Fit the model on trigram counts from all rows with a ``text`` and a ``lang``.

        ``smoothing`` is the fraction of each language's probability mass distributed uniformly.
        """
        labeled_df = docs.filter(col("lang").isNotNull()).select(
            "lang", to_utf8_bytes("text").alias("text")
        )
        language_rows = labeled_df.select("lang").distinct().take(_MAX_LANGUAGES + 1)
        if len(language_rows) > _MAX_LANGUAGES:
            raise ValueError(f"a text model holds at most {_MAX_LANGUAGES} languages")
        language_index = {name: i for i, (name,) in enumerate(sorted(language_rows))}

        def count_trigrams(batch: pa.RecordBatch, counts: np.ndarray) -> None:
            for language, text in zip(
                batch["lang"].to_pylist(), batch["text"], strict=True
            ):
                np.add.at(
                    counts[language_index[language]], _hash_trigrams(text.as_py()), 1
                )

        counts = aggregate_counts(
            labeled_df, (len(language_index), 1 << _BUCKET_BITS), count_trigrams
        )
        frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        smoothed = (1 - smoothing) * frequencies + smoothing / (1 << _BUCKET_BITS)
        return cls(
            list(language_index), np.ascontiguousarray(np.log(smoothed).T, np.float32)
        )

    def log_likelihoods(self, text: bytes) -> np.ndarray:
        """Return per-language log-likelihoods, divided by 3 as each byte is in three trigrams."""
        trigrams = _hash_trigrams(b" ".join(text.split()))
        total = np.zeros(len(self.languages))
        for start in range(0, len(trigrams), _TRIGRAM_BATCH_SIZE):
            log_probs = self.log_probabilities.take(
                trigrams[start : start + _TRIGRAM_BATCH_SIZE], axis=0
            )
            total += log_probs.sum(axis=0, dtype=np.float64)
        return total / 3


@dataclass(frozen=True)
class LanguageFusion:
    """Language classifier that combines text likelihoods with declared language and URL priors.

    ``prior_pages`` is the pseudo-count, in pages, given to the parent prior at each URL level.
    ``declared_trust`` is the prior probability that a declared language is correct, weighted by
    the same pseudo-count.
    """

    prior_pages: float = 5.0
    declared_trust: float = 0.9

    def identify(self, pages: DataFrame, model: TextModel) -> DataFrame:
        """Predict ``lang`` and ``confidence`` for each row of ``page_id``, ``url`` and ``html``.

        ``host``, ``declared_lang`` and ``text_lang`` report the underlying signals. Values that are
        null, empty or unknown to the model are ignored. Pages are not truncated or deduplicated,
        and ties are broken alphabetically. A model with no languages predicts ``und``.
        """
        signals_df = _extract_language_signals(pages, model)
        n_languages = len(model.languages)
        output_cols = [
            "page_id",
            nullif("host", lit("")).alias("host"),
            "declared_lang",
        ]
        if not n_languages:
            defaults = {
                "text_lang": lit(None).cast("string"),
                "lang": lit(UNDETERMINED),
            }
            return signals_df.select(output_cols).withColumns(
                {**defaults, "confidence": lit(0.0)}
            )

        def argmax_language(scores: Column) -> Column:
            position = array_position(scores, array_max(scores))
            return element_at(lit(list(model.languages)), position.cast("int"))

        has_text_signal = array_max("text") > array_min("text")
        zero_vector = array_repeat(lit(0.0), n_languages)
        vote = when(has_text_signal, _softmax(col("text"))).otherwise(zero_vector)
        signals_df = stored(signals_df.withColumn("vote", vote))
        joined_df = signals_df.join(
            broadcast_if_small(_aggregate_url_votes(signals_df, n_languages)), "host"
        )
        # Safe to broadcast: there is at most one row per model language.
        declarations_df = broadcast(self._declarations(signals_df, model.languages))
        joined_df = joined_df.join(declarations_df, "declared_lang", "left")
        declared_probs = coalesce("declared", array_repeat(lit(1.0), n_languages))
        metadata_scores = zip_with(
            self._host_prior(n_languages), declared_probs, lambda a, b: log(a * b)
        )
        posterior = _softmax(zip_with("text", metadata_scores, lambda a, b: a + b))
        return joined_df.withColumn("posterior", posterior).select(
            *output_cols,
            when(has_text_signal, argmax_language(col("text"))).alias("text_lang"),
            argmax_language(col("posterior")).alias("lang"),
            F.round(array_max("posterior"), 6).alias("confidence"),
        )

    def _host_prior(self, n_languages: int) -> Column:
        """Compute the leave-one-out host prior, with Dirichlet smoothing from crawl to host."""

        def update_prior(prior: Column, level: str) -> Column:
            votes = zip_with(
                f"{level}_votes", "vote", lambda a, b: greatest(a - b, lit(0.0))
            )
            return _normalize_weights(
                zip_with(votes, prior, lambda n, prob: n + self.prior_pages * prob)
            )

        prior = crawl_prior = update_prior(
            array_repeat(lit(1 / n_languages), n_languages), "crawl"
        )
        for level in _URL_LEVELS:
            prior = update_prior(prior, level)
        return when(col("host") == "", crawl_prior).otherwise(prior)

    def _declarations(
        self, signals_df: DataFrame, languages: Sequence[str]
    ) -> DataFrame:
        """Estimate P(declared | language) for each observed ``declared_lang`` in ``languages``."""
        n_languages = len(languages)
        declared_df = signals_df.filter(col("declared_lang").isin(list(languages)))
        votes_df = declared_df.groupBy("declared_lang").agg(
            _sum_vectors("vote", n_languages).alias("votes")
        )
        totals = lit(votes_df.agg(_sum_vectors("votes", n_languages)).first()[0])
        mismatch_prob = (1 - self.declared_trust) / max(n_languages - 1, 1)

        def estimate_likelihood(language: Column, index: Column) -> Column:
            prior = when(language == col("declared_lang"), self.declared_trust)
            smoothed_count = col("votes")[index] + self.prior_pages * prior.otherwise(
                mismatch_prob
            )
            return smoothed_count / (totals[index] + self.prior_pages)

        likelihoods = transform(lit(list(languages)), estimate_likelihood)
        return votes_df.select("declared_lang", likelihoods.alias("declared"))


def _extract_language_signals(pages: DataFrame, model: TextModel) -> DataFrame:
    """Extract each page's host, declared language and text log-likelihoods in the scan stage."""

    def score_batches(batches: Batches) -> Batches:
        for batch in batches:
            scores = [model.log_likelihoods(text.as_py()) for text in batch["text"]]
            likelihoods = pa.array(scores, pa.list_(pa.float64()))
            yield batch.drop_columns("text").append_column("text", likelihoods)

    host = rtrim(regexp_extract(lower("url"), _HOST, 1), lit("."))
    declared_langs = (
        nullif(regexp_extract("html", pattern, 1), lit(""))
        for pattern in _DECLARED_LANG_PATTERNS
    )
    content = regexp_replace(
        regexp_replace("html", _NON_TEXT_PATTERN, " "), _BOILERPLATE_PATTERN, " "
    )
    parsed_df = pages.select(
        col("page_id").cast("long"),
        coalesce(host, lit("")).alias("host"),
        lower(coalesce(*declared_langs)).alias("declared_lang"),
        to_utf8_bytes(content).alias("text"),
    )
    schema = "page_id long, host string, declared_lang string, text array<double>"
    return map_batches(parsed_df, score_batches, schema)


def _aggregate_url_votes(signals_df: DataFrame, n_languages: int) -> DataFrame:
    """Return one row per ``host`` with vote totals at the host, domain, suffix and crawl levels."""
    level_cols = {
        "domain": regexp_extract("host", rf"(?:^|\.)((?:[^.]+\.)?{_SUFFIX})$", 1),
        "suffix": regexp_extract("host", rf"(?:^|\.)({_SUFFIX})$", 1),
    }
    host_votes_df = signals_df.groupBy("host").agg(
        _sum_vectors("vote", n_languages).alias("host_votes")
    )
    votes_df = hosts_df = stored(host_votes_df.withColumns(level_cols))
    total = _sum_vectors("host_votes", n_languages)
    for level in level_cols:
        level_votes_df = stored(
            hosts_df.groupBy(level).agg(total.alias(f"{level}_votes"))
        )
        votes_df = votes_df.join(broadcast_if_small(level_votes_df), level)
    return stored(
        votes_df.drop(*level_cols).withColumn(
            "crawl_votes", lit(hosts_df.agg(total).first()[0])
        )
    )


def _hash_trigrams(text: bytes) -> np.ndarray:
    data = np.frombuffer(b" " + text.lower() + b" ", np.uint8).astype(np.uint32)
    codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    return codes * np.uint32(0x9E3779B1) >> (32 - _BUCKET_BITS)


def _sum_vectors(vector_col: str, size: int) -> Column:
    return array(*(coalesce(F.sum(col(vector_col)[i]), lit(0.0)) for i in range(size)))


def _normalize_weights(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = aggregate(values, lit(0.0), lambda a, b: a + b)
        return let(
            total, lambda denominator: transform(values, lambda x: x / denominator)
        )

    return let(weights, divide_by_sum)


def _softmax(log_weights: Column) -> Column:
    def exponentiate(logits: Column) -> Column:
        return let(
            array_max(logits),
            lambda max_logit: transform(logits, lambda x: exp(x - max_logit)),
        )

    return _normalize_weights(let(log_weights, exponentiate))
