"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from gatehold.llm import queries
from gatehold.llm.personal_data import find_personal_data
from tests.llm.corpora import by_id, create_df, uses_python_worker


def digits(match):
    return [int(digit) for digit in re.sub("[^0-9]", "", match)]


def is_card(match):
    reversed_digits = digits(match)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 16 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 8 <= len(digits(match)) <= 15),
}


def brute_force_spans(text):
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match.group())
    ]


def collect_spans(spark, *texts):
    rows_by_id = by_id(find_personal_data(create_df(spark, enumerate(texts))))
    return [
        [
            (span.kind, text[span.start : span.end], span.score)
            for span in rows_by_id[doc_id].spans
        ]
        for doc_id, text in enumerate(texts)
    ]


def test_job_matches_reference_regex_rules(spark, tmp_path):
    parts = [
        "a@b.c",
        "_d@e.f",
        "@",
        ".",
        "-",
        " ",
        "  ",
        "+",
        "+49 (30) 1234-567",
        "1.2.3.4",
    ]
    parts += ["0000000000007", "4111 1111 1111 1111", "4111111111111112"]
    parts += ["256", "9", "😀é", "\n", "x", ")"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(1500)]
    rows = list(enumerate([*texts, None, "", "a@b.c 😀 " * 700]))
    create_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result = queries.personal_data_spans(spark, str(tmp_path))
    rows_by_id = by_id(result)
    for doc_id, text in rows:
        expected, row = brute_force_spans(text), rows_by_id[doc_id]
        assert row.spans.startswith(",".join(expected)), text
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        ), text
        for kind in REFERENCE_RULES:
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)
    assert not uses_python_worker(result)


def test_matches_are_validated_by_checksum_and_context(spark):
    assert collect_spans(
        spark,
        "pay BE68 5390 0754 7034 BIC now",
        "GB82WEST12345698765432 but not GB83WEST12345698765432",
        "Amex 3782 822463 10005",
        "weighs 3782 822463 10005",
        "SSN 123-45-6789, or ssn 666-45-6789",
        "call (212) 555-0147",
        "call +1 (212) 555-0147",
    ) == [
        [("iban", "BE68 5390 0754 7034", 0.9)],
        [("iban", "GB82WEST12345698765432", 0.9)],
        [("short_card", "3782 822463 10005", 0.7)],
        [],
        [("ssn", "123-45-6789", 0.7)],
        [("local_phone", "(212) 555-0147", 0.7)],
        [("phone", "+1 (212) 555-0147", 1.0)],
    ]


def test_context_adjusts_ip_score_without_dropping_span(spark):
    distant_context = "server" + " " * 50 + "10.0.0.1"
    spans = collect_spans(spark, "server 10.0.0.1", distant_context, "version 10.0.0.1")
    assert [score for ((_, _, score),) in spans] == [0.95, 0.6, 0.25]


def test_long_repetitive_inputs_do_not_hang_or_overflow(spark):
    texts = [
        "7" * 300_000 + ".1",
        "a" * 300_000 + " @",
        "1 " * 150_000,
        "a@b" + ".c" * 100_000,
    ]
    assert [len(spans) for spans in collect_spans(spark, *texts)] == [0, 0, 0, 1]


def test_redaction_handles_overlaps_edge_case_rows_and_conflicting_column(spark):
    rows = [(1, "😀 me@10.0.0.1 or a@b.c", 0)] * 2 + [
        (None, None, 0),
        (2, "clean", None),
    ]
    result = find_personal_data(
        create_df(spark, rows, "doc_id long, text string, spans int")
    )
    texts = [row.redacted_text for row in result.orderBy("doc_id").collect()]
    assert texts == [None, *["😀 [REDACTED] or [REDACTED]"] * 2, "clean"]
    assert find_personal_data(create_df(spark, [])).collect() == []
