"""Detect and redact personal data (PII) in text, using only built-in Spark functions.

A regular expression finds candidate spans, a validator (Luhn, mod-97, a range check) accepts or
rejects them, and context words raise or lower the score. Offsets are zero-based code points, end
exclusive. Null or empty text has no spans. Rows are processed independently, so duplicate rows get
identical results, and runtime is linear in the length of the text.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    explode,
    forall,
    greatest,
    least,
    left,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from gatehold.llm.arrays import let, cumulative_sums

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"
_CONTEXT_CHARS = 40
_CONTEXT_WEIGHT = 0.35
# Words suggesting that a nearby number or address is not personal data.
_NEGATIVE_CONTEXT_WORDS = (
    "example",
    "sample",
    "dummy",
    "version",
    "order",
    "invoice",
    "serial",
    "isbn",
)
# Country codes by IBAN length (ISO 13616).
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE RS",
    23: "AE IL",
    24: "CZ ES RO SA SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC",
    28: "CY HU PL",
    29: "BR UA",
    31: "MT",
}


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of personal data.

    ``pattern`` finds leftmost, non-overlapping matches in text that matches ``marker``, a cheaper
    prefilter regex. A match that fails ``confirm`` is discarded entirely. ``score`` is the base
    confidence before ``context`` adjustments. If ``certain`` is set, spans are reported at any score.
    """

    kind: str
    pattern: str
    marker: str
    confirm: Callable[[Column], Column]
    score: float
    context: tuple[str, ...]
    certain: bool = False


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string ends in a valid Luhn check digit."""

    def compute_term(digit: Column, index: Column) -> Column:
        value = F.ascii(digit) - ord("0")
        return (
            when(index % 2 == 0, value)
            .when(value < 5, 2 * value)
            .otherwise(2 * value - 9)
        )

    terms = transform(split(reverse(digits), ""), compute_term)
    return aggregate(terms, lit(0), lambda total, value: total + value) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Check whether an IBAN, with or without spaces, has valid check digits (ISO 7064)."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = conv(char, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    rotated = regexp_replace(replace(account, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _make_card_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    def is_valid_card(digits: Column) -> Column:
        return when(
            F.length(digits).between(min_digits, max_digits), passes_luhn(digits)
        )

    return lambda match: let(_extract_digits(match), is_valid_card)


def _is_ipv4_address(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _iban_pattern() -> str:
    country_patterns = "|".join(
        f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES.items()
    )
    return f"(?=[A-Z]{{2}}[0-9])(?<![A-Za-z0-9])(?:{country_patterns})(?![A-Za-z0-9])"


# Possessive quantifiers and lookbehinds prevent quadratic backtracking and stack overflows on long
# runs of letters or digits.
_DIGIT_RUN = r"[0-9](?:[ -]?[0-9]){12,}+"
_CARD_CONTEXT_WORDS = (
    "card",
    "visa",
    "mastercard",
    "amex",
    "credit",
    "debit",
    "payment",
)
_PHONE_CONTEXT_WORDS = ("phone", "tel", "telephone", "call", "mobile", "cell", "fax")
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        marker="@",
        confirm=lambda match: lit(True),
        score=0.85,
        context=("email", "mail", "mailto", "contact"),
        certain=True,
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        marker=r"\.[0-9]",
        confirm=_is_ipv4_address,
        score=0.6,
        context=("ip", "host", "server", "client", "address", "login"),
        certain=True,
    ),
    Recognizer(
        "card",
        _DIGIT_RUN,
        marker="[0-9]",
        confirm=_make_card_validator(16, 19),
        score=0.8,
        context=_CARD_CONTEXT_WORDS,
        certain=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        marker=r"\+[0-9]",
        confirm=lambda match: F.length(_extract_digits(match)).between(8, 15),
        score=0.7,
        context=_PHONE_CONTEXT_WORDS,
        certain=True,
    ),
    Recognizer(
        "iban",
        _iban_pattern(),
        marker="[A-Z][0-9]{2}",
        confirm=passes_mod_97,
        score=0.9,
        context=("iban", "account", "bank", "transfer"),
    ),
    Recognizer(
        "short_card",
        _DIGIT_RUN,
        marker="[0-9]",
        confirm=_make_card_validator(13, 15),
        score=0.35,
        context=_CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        marker="-[0-9]",
        confirm=lambda match: ~match.rlike("^(000|666|9)|-00-|-0000"),
        score=0.35,
        context=("ssn", "social security", "taxpayer"),
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+][ .-]?)(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        marker="[0-9]{4}",
        confirm=lambda match: _extract_digits(match).rlike("^[2-9]..[2-9]"),
        score=0.35,
        context=_PHONE_CONTEXT_WORDS,
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``redacted_text`` and ``spans`` (kind, start, end, score), in recognizer then start order."""
    text = col("text")
    spans = concat(
        *(_find_spans(text, recognizer, min_score) for recognizer in recognizers)
    )
    # Use a generator so spans are computed once, however often later filters and lambdas use them.
    with_spans_df = docs.drop("spans").withColumn("spans", explode(array(spans)))
    return with_spans_df.withColumn("redacted_text", redact(text, col("spans")))


def redact(text: Column, spans: Column) -> Column:
    """Replace each region of ``text`` covered by ``spans`` with ``[REDACTED]``."""

    def slice_text(characters: Column, start: Column, end: Column) -> Column:
        return when(
            start <= end, array_join(F.slice(characters, start + 1, end - start), "")
        )

    # With starts and ends sorted separately, text is kept where the nth end precedes the next start.
    ends = concat(array(lit(0)), sort_array(spans["end"]))
    starts = concat(sort_array(spans["start"]), array(F.length(text)))
    unredacted_segments = let(
        split(text, ""),
        lambda characters: zip_with(
            ends, starts, lambda a, b: slice_text(characters, a, b)
        ),
    )
    return when(
        size(spans) > 0, array_join(unredacted_segments, "[REDACTED]")
    ).otherwise(text)


def _find_spans(text: Column, recognizer: Recognizer, min_score: float) -> Column:
    """Find spans, deriving offsets from match and gap lengths since Spark does not return them."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            score = _score_match(recognizer, gaps[index], gaps[index + 1])
            return struct(
                lit(recognizer.kind).alias("kind"),
                (end - F.length(matches[index])).alias("start"),
                end.alias("end"),
                when(recognizer.confirm(matches[index]), score).alias("score"),
            )

        offset_deltas = transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        threshold = 0.0 if recognizer.certain else min_score
        return F.filter(
            transform(cumulative_sums(offset_deltas), build_span),
            lambda span: span["score"] >= threshold,
        )

    def matches_to_spans(matches: Column) -> Column:
        gaps = split(text, recognizer.pattern)
        return when(
            size(matches) > 0,
            let(gaps, lambda bound_gaps: build_spans(matches, bound_gaps)),
        )

    candidates = regexp_extract_all(text, lit(recognizer.pattern), 0)
    spans = when(text.rlike(recognizer.marker), let(candidates, matches_to_spans))
    return coalesce(spans, array().cast(_SPANS_TYPE))


def _score_match(
    recognizer: Recognizer, text_before: Column, text_after: Column
) -> Column:
    context_size = lit(_CONTEXT_CHARS)
    context = concat_ws(
        " ", right(text_before, context_size), left(text_after, context_size)
    )

    def contains_any(words: Sequence[str]) -> Column:
        return context.rlike(rf"(?i)\b(?:{'|'.join(words) or '(?!)'})\b").cast("int")

    adjustment = _CONTEXT_WEIGHT * (
        contains_any(recognizer.context) - contains_any(_NEGATIVE_CONTEXT_WORDS)
    )
    return F.round(
        greatest(lit(0.0), least(lit(1.0), recognizer.score + adjustment)), 2
    )
