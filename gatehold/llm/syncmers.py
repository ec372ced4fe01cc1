"""Document fingerprints from closed syncmers (Edgar, PeerJ 2021), using only Spark built-ins.

A k-mer is a run of ``k`` tokens. It is a closed syncmer if its minimum-hash s-mer (run of ``s``
tokens) is its first or last. Selection depends only on the k-mer, so a passage has the same anchors
at any position, and any ``2k - s - 1`` consecutive tokens contain at least one.

Each text is left-padded with ``k - 1`` empty tokens so that a k-mer ends at every real token. The
first k-mer is always closed, so short texts need no special handling, even with a single token.

An anchor packs the position of the k-mer's last token and 32 bits of its hash into one long. Texts
are processed independently and in full, so equal texts have equal anchors. Null or blank texts have
no anchors.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_repeat,
    array_union,
    coalesce,
    col,
    concat,
    conv,
    count,
    count_if,
    explode,
    greatest,
    lag,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from gatehold.llm.arrays import indices, let

# Matches words, split every 24 characters. In scripts without spaces, each character is a token.
WORD_PATTERN = r"[^\s\x{0E00}-\x{0EFF}\x{3040}-\x{9FFF}]{1,24}|\S"
CHARACTER_PATTERN = "(?s)."

_HASH_BITS = 32


@dataclass(frozen=True)
class Syncmers:
    """Selects about 2 in ``k - s + 1`` k-mers as anchors. ``token`` is the regex for one token."""

    k: int = 3
    s: int = 1
    token: str = WORD_PATTERN

    def __post_init__(self):
        if not 0 < self.s < self.k:
            raise ValueError("s must be positive and less than k")

    def anchors(self, text: Column) -> Column:
        """Return a text's anchors. A first or last s-mer that ties for the minimum qualifies."""

        def select_anchors(tokens: Column) -> Column:
            def hash_ngram(start: Column, length: int) -> Column:
                return xxhash64(
                    tokens[start], *(tokens[start + i] for i in range(1, length))
                )

            n_tokens = size(tokens)
            smers = transform(
                indices(n_tokens - self.s + 1), lambda i: hash_ngram(i, self.s)
            )
            starts = let(smers, lambda hashes: self._closed(hashes, n_tokens))
            return transform(starts, lambda i: _pack_anchor(i, hash_ngram(i, self.k)))

        raw_tokens = regexp_extract_all(coalesce(text, lit("")), lit(self.token), 0)
        padded = concat(array_repeat(lit(""), self.k - 1), raw_tokens)
        return let(transform(padded, lambda token: xxhash64(token)), select_anchors)

    def shared_passages(
        self, pairs: DataFrame, keys: Sequence[str], left: str, right: str
    ) -> DataFrame:
        """Locate the passages shared by each row's ``left`` and ``right`` anchor arrays.

        Nearby matching anchors with the same position offset form a passage. The result has
        ``keys``, ``left_start``, ``right_start``, ``n_tokens`` and ``n_anchors``. Anchors that
        occur more than once in a text are ambiguous and are ignored.
        """
        anchor = col("anchor")
        position = shiftright("anchor", _HASH_BITS)
        anchor_arrays = pairs.select(
            struct(*keys).alias("pair"),
            posexplode(F.array(left, right)).alias("side", "all"),
        )
        side_positions = [when(col("side") == side, position) for side in (0, 1)]
        unique_pos = [
            when(F.min(pos) == F.max(pos), F.min(pos)) for pos in side_positions
        ]
        matches = (
            anchor_arrays.select("pair", "side", explode("all").alias("anchor"))
            .groupBy("pair", _anchor_hash(anchor))
            .agg(
                unique_pos[0].alias("at"),
                (unique_pos[1] - unique_pos[0]).alias("shift"),
            )
            .filter(col("shift").isNotNull())
        )
        window = Window.partitionBy("pair", "shift").orderBy("at")
        has_gap = col("at") - lag("at").over(window) > self.k
        numbered = matches.withColumn("apart", has_gap).withColumn(
            "passage", count_if("apart").over(window)
        )
        start = greatest(F.min("at") - self.k + 1, lit(0))
        passages = numbered.groupBy("pair", "shift", "passage").agg(
            start.alias("left_start"),
            (start + col("shift")).alias("right_start"),
            (F.max("at") - start + 1).alias("n_tokens"),
            count("*").alias("n_anchors"),
        )
        return passages.select(
            "pair.*", "left_start", "right_start", "n_tokens", "n_anchors"
        )

    def _closed(self, smers: Column, n_tokens: Column) -> Column:
        """Return closed syncmer start positions, computing sliding minima in log(k) passes."""
        width = self.k - self.s + 1
        span = 1
        minima = smers
        while span < width:
            step = min(span, width - span)
            minima = _min_with_lead(minima, step)
            span = span + step
        is_closed = zip_with(
            minima, _min_with_lead(smers, width - 1), lambda a, b: a == b
        )
        starts = indices(n_tokens - self.k + 1)
        return let(is_closed, lambda flags: F.filter(starts, lambda i: flags[i]))


def with_fingerprints(
    docs: DataFrame, syncmers: Syncmers = Syncmers(), prefix: str = ""
) -> DataFrame:
    """Add the ``anchors`` of each row's ``text`` and their string encoding, ``fingerprint``.

    ``prefix`` is prepended to all three column names so that a row can hold several texts.
    """
    anchors_col = f"{prefix}anchors"
    with_anchors = docs.withColumn(anchors_col, syncmers.anchors(col(f"{prefix}text")))
    return with_anchors.withColumn(
        f"{prefix}fingerprint", encode_fingerprint(col(anchors_col))
    )


def compare_anchors(docs: DataFrame, *others: str) -> DataFrame:
    """Compare ``anchors`` with each ``<other>_anchors``: add ``near_`` and ``in_place_<other>``."""
    metrics = {"near": likeness, "in_place": share_in_place}
    return docs.withColumns(
        {
            f"{name}_{other}": metric(col("anchors"), col(f"{other}_anchors"))
            for name, metric in metrics.items()
            for other in others
        }
    )


def encode_fingerprint(anchors: Column) -> Column:
    """Encode anchors as dot-separated hexadecimal numbers."""
    return array_join(transform(anchors, lambda anchor: F.hex(anchor)), ".")


def decode_fingerprint(fingerprint: Column) -> Column:
    """Decode a fingerprint string into its anchors."""
    hex_values = regexp_extract_all(fingerprint, lit("[0-9A-F]+"), 0)
    return transform(hex_values, lambda value: conv(value, 16, 10).cast("long"))


def likeness(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two texts' anchor hashes, or 1 if neither has anchors."""

    def jaccard(sets: Column) -> Column:
        common = size(array_intersect(sets[0], sets[1]))
        return coalesce(
            try_divide(common, size(array_union(sets[0], sets[1]))), lit(1.0)
        )

    return let(
        F.array(transform(left, _anchor_hash), transform(right, _anchor_hash)), jaccard
    )


def share_in_place(left: Column, right: Column) -> Column:
    """Return the fraction of ``left`` anchors at the same position in ``right``.

    Returns 1 if ``left`` is empty.
    """
    common = size(array_intersect(left, right))
    return coalesce(try_divide(common, size(left)), lit(1.0))


def _min_with_lead(values: Column, step: int) -> Column:
    def pairwise_min(array: Column) -> Column:
        shifted = F.slice(array, step + 1, size(array))
        return zip_with(array, shifted, lambda a, b: least(a, b))

    return let(values, pairwise_min)


def _pack_anchor(position: Column, kmer_hash: Column) -> Column:
    return shiftleft(position.cast("long"), _HASH_BITS).bitwiseOR(
        _anchor_hash(kmer_hash)
    )


def _anchor_hash(anchor: Column) -> Column:
    return anchor.bitwiseAND((1 << _HASH_BITS) - 1)
