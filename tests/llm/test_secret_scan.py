"""Tests for secret detection and redaction. All credentials in this module are fake."""

import random
import string

import pytest
from pyspark.sql import functions as F

from airtally.llm.secret_scan import CLASSES, find_secrets, max_window_entropy, redact
from tests.llm import brute_force
from tests.llm.building import EDGE_CASE_TEXTS, documents, get_executed_plan

FAKE_SECRET = "q7Zp2LxV9mRt4KwB8nYc3HdF"


def run_secret_scan(spark, texts, **options) -> list[tuple[list[tuple], str]]:
    text_col = F.col("text")
    scanned_df = documents(spark, enumerate(texts)).withColumn(
        "secrets", find_secrets(text_col, **options)
    )
    result_df = scanned_df.select(
        "doc_id", "secrets", redact(text_col, F.col("secrets"))
    )
    assert not any(
        node in get_executed_plan(result_df)
        for node in ("Python", "Pandas", "Arrow", "Exchange")
    )
    return [
        (list(map(tuple, spans)), redacted)
        for _, spans, redacted in sorted(result_df.collect())
    ]


def test_max_window_entropy_matches_brute_force(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("abcdef"[: 1 + n % 6], k=1 + n % 40)) for n in range(200)
    ]
    entropy_col = max_window_entropy(F.col("text"), "abcdef", 8)
    entropy_df = documents(spark, enumerate(texts)).select("doc_id", entropy_col)
    expected = [brute_force.peak_entropy(text, 8) for text in texts]
    assert [entropy for _, entropy in sorted(entropy_df.collect())] == pytest.approx(
        expected, abs=1e-6
    )


def test_rule_spans_match_reference_regex_and_all_spans_are_redacted(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "Secret",
        "API_KEY",
        "=",
        ": ",
        '"',
        " ",
        "AKIA",
        "AB12CD3",
        "0a1b2c3d",
        FAKE_SECRET,
    ]
    fragments += ["\U0001f600", "\ufeff", "\n", "toKen"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(500)]
    texts += [
        *EDGE_CASE_TEXTS,
        'token=secret: "abcdefghijklmnop"',
        "é 0123456789abcdef " * 20_000,
    ]
    detected_kinds = set()
    for text, (spans, redacted) in zip(texts, run_secret_scan(spark, texts)):
        assert [
            span for span in spans if "entropy" not in span[0]
        ] == brute_force.find_rule_spans(text)
        detected_kinds |= {kind for kind, _, _ in spans}
        secret_positions = {pos for _, start, end in spans for pos in range(start, end)}
        expected = (
            (
                char
                if pos not in secret_positions
                else "[SECRET]" * (pos - 1 not in secret_positions)
            )
            for pos, char in enumerate(text or "")
        )
        assert redacted == (text and "".join(expected))
    assert detected_kinds >= {
        "assign",
        "access",
        "hex",
        "entropy_hex",
        "entropy_base64",
    }


def test_entropy_scan_detects_key_even_with_low_entropy_padding(spark):
    padded_secret = "a" * 200 + FAKE_SECRET + "a" * 200
    assert run_secret_scan(
        spark, [f"é {FAKE_SECRET}.", padded_secret, "a1" * 50 + "Z"], rules=()
    ) == [
        ([("entropy_base64", 2, 26)], "é [SECRET]."),
        ([("entropy_base64", 0, 424)], "[SECRET]"),
        ([], "a1" * 50 + "Z"),
    ]


def test_entropy_scan_has_high_recall_on_random_keys(spark):
    rng = random.Random(2)
    alphabets = [
        string.hexdigits[:16],
        *(char_class.alphabet for char_class in CLASSES[1:]),
    ]
    keys = ["".join(rng.choices(alphabets[n % 3], k=32)) for n in range(600)]
    assert (
        sum(
            redacted == "[SECRET]"
            for _, redacted in run_secret_scan(spark, keys, rules=())
        )
        >= 585
    )


def test_allowlist_suppresses_false_positives_but_not_rule_matches(spark):
    false_positives = [
        "subdermatoglyphicjumbowaxfez",
        "docs/Quick-Start/how_to_fly/v2",
        "findQuickBrownJumpsByZone",
        "3f2b8c1e-9d47-4a60-b5e2-7c0d1f6a9e38",
        f"sha256-{FAKE_SECRET}",
    ]
    assert all(
        spans for spans, _ in run_secret_scan(spark, false_positives, allowed=())
    )
    detected_spans = [
        spans
        for spans, _ in run_secret_scan(
            spark, [*false_positives, "password = example-placeholder"]
        )
    ]
    assert detected_spans == [[]] * len(false_positives) + [[("assign", 0, 30)]]


def test_handles_empty_input(spark):
    assert run_secret_scan(spark, []) == []
