"""Detect and redact credentials using only built-in column functions.

Regex rules detect secrets with a known format. Sliding-window entropy detects the rest: a string is
flagged if any window has entropy close to that of a random string from its character class.
"""

import codecs
import math
import operator
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtally.llm.columns import let, running


@dataclass(frozen=True)
class Rule:
    """A detection rule defined by a Java regex, which must not match the empty string.

    Matches are leftmost and non-overlapping. The full match is reported if capture group ``group``
    has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An entropy threshold for runs of characters from ``alphabet``.

    A run is flagged if any ``window`` consecutive characters have at least ``min_bits`` of entropy
    per character.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# About 95% of random windows from each class meet its threshold.
CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 3.0),
    CharacterClass("entropy_base32", string.ascii_uppercase + "234567", 20, 3.5),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 20, 3.8
    ),
)
# Known false positives: high-entropy strings that are not secrets.
ALLOWLIST_PATTERNS = (
    # Numbers and lowercase, uppercase or capitalized words, alone or joined into names and paths.
    r"^(?:(?:[0-9]++|[A-Z]?+[a-z]++[0-9]*+|[A-Z]++[0-9]*+)?+(?:[+/_-]|$))++$",
    # Camel-case identifiers.
    r"^[a-z]*+(?:[A-Z][a-z]{2,}+|By|Id|In|Of|On|To)++[0-9]*+$",
    # UUIDs and subresource integrity hashes.
    r"(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^sha(?:1|256|384|512)-",
    # Placeholders and sequential digits or letters.
    r"(?i)example|placeholder|changeme|0123456789|abcdefghij",
)

_UNITS_PER_BIT = 2**24


def _build_run_pattern(alphabet: str, min_length: int) -> str:
    return f"[{re.escape(alphabet)}]{{{min_length},}}"


def _find_matches(text: Column, pattern: str) -> Column:
    """Return ``start, end, text`` for each match, using cumulative gap and match lengths."""

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        ends = F.when(F.size(matches) > 0, running(lengths, operator.add)).otherwise(
            F.array()
        )
        return F.zip_with(
            matches,
            ends,
            lambda match, end: F.struct(
                (end - F.length(match)).alias("start"),
                end.alias("end"),
                match.alias("text"),
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def max_window_entropy(run: Column, alphabet: str, window: int) -> Column:
    """Return the maximum sliding-window Shannon entropy of a run of ``alphabet`` characters.

    Entropy, in bits per character, is ``log2(window) - sum(c * log2(c)) / window`` over a window's
    character counts. Each step updates two counts and adjusts the sum, which is stored in fixed
    point to avoid floating-point drift. Returns null if the run is shorter than the window.
    """
    terms = [round(n * math.log2(n or 1) * _UNITS_PER_BIT) for n in range(window + 1)]
    deltas = F.lit([curr - prev for prev, curr in zip(terms, terms[1:])]).cast(
        "array<bigint>"
    )

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def find_min_total(symbols: Column) -> Column:
        def slide_window(state: Column, i: Column) -> Column:
            incoming = symbols[i]
            outgoing = F.coalesce(F.get(symbols, i - window), F.lit(-1))
            loss = F.coalesce(
                F.get(deltas, F.get(state.counts, outgoing) - 1), F.lit(0)
            )
            delta = F.when(incoming == outgoing, 0).otherwise(
                deltas[state.counts[incoming]] - loss
            )
            counts = F.transform(
                state.counts,
                lambda n, sym: n
                + (sym == incoming).cast("int")
                - (sym == outgoing).cast("int"),
            )
            total = state.total + delta
            return make_state(
                counts, total, F.when(i >= window - 1, F.least(state.least, total))
            )

        initial_state = make_state(
            F.array_repeat(F.lit(0), len(alphabet)),
            F.lit(0).cast("long"),
            F.lit(None).cast("long"),
        )
        return F.aggregate(
            F.transform(symbols, lambda _, i: i), initial_state, slide_window
        ).least

    symbols = F.transform(
        F.split(run, ""), lambda char: F.instr(F.lit(alphabet), char) - 1
    )
    return math.log2(window) - let(symbols, find_min_total) / (window * _UNITS_PER_BIT)


def _matches_to_spans(
    matches: Column, kind: str, order: int, offset: Column | int = 0
) -> Column:
    return F.transform(
        matches,
        lambda match: F.struct(
            (match.start + offset).alias("start"),
            F.lit(order).alias("order"),
            (match.end + offset).alias("end"),
            F.lit(kind).alias("kind"),
        ),
    )


def _find_rule_spans(text: Column, rule: Rule, order: int) -> Column:
    def has_min_length(match: Column) -> Column:
        group = (
            F.regexp_extract(match.text, rule.pattern, rule.group)
            if rule.group
            else match.text
        )
        return F.length(group) >= rule.min_length

    return _matches_to_spans(
        F.filter(_find_matches(text, rule.pattern), has_min_length), rule.kind, order
    )


def _find_entropy_spans(
    text: Column,
    classes: Sequence[CharacterClass],
    allowed: Sequence[str],
    first_order: int,
) -> Column:
    """Scan the text once for candidate runs, then check each for high entropy in every class."""

    def is_not_allowlisted(match: Column) -> Column:
        return ~match.text.rlike(
            "|".join(f"(?:{pattern})" for pattern in allowed) or "(?!)"
        )

    def scan_class(candidate: Column, order: int, char_class: CharacterClass) -> Column:
        def is_likely_secret(run: Column) -> Column:
            entropy = max_window_entropy(
                run.text, char_class.alphabet, char_class.window
            )
            return is_not_allowlisted(run) & (entropy >= char_class.min_bits)

        runs = _find_matches(
            candidate.text, _build_run_pattern(char_class.alphabet, char_class.window)
        )
        return _matches_to_spans(
            F.filter(runs, is_likely_secret), char_class.kind, order, candidate.start
        )

    def scan_all_classes(candidate: Column) -> Column:
        return F.concat(
            *(scan_class(candidate, *args) for args in enumerate(classes, first_order))
        )

    alphabet = "".join(
        sorted({char for char_class in classes for char in char_class.alphabet})
    )
    candidates = _find_matches(
        text, _build_run_pattern(alphabet, min(c.window for c in classes))
    )
    return F.flatten(
        F.transform(F.filter(candidates, is_not_allowlisted), scan_all_classes)
    )


def find_secrets(
    text: Column,
    rules: Sequence[Rule] = RULES,
    classes: Sequence[CharacterClass] = CLASSES,
    allowed: Sequence[str] = ALLOWLIST_PATTERNS,
) -> Column:
    """Return all secrets detected in ``text`` as an array of ``kind, start, end`` structs.

    Offsets are zero-based code point positions, and ``end`` is exclusive. Spans are sorted by
    start, with ties broken by rule and class order. Spans of different kinds may overlap. A
    high-entropy run is reported in full so that no part of a key is left unredacted. The
    ``allowed`` regexes suppress entropy matches but never rule matches. Null or empty text returns
    an empty array.

    This is a column expression, so it needs no shuffle and is independent of other columns and rows.
    """
    if not rules and not classes:
        raise ValueError("give at least one rule or character class")

    def scan(full_text: Column) -> Column:
        span_arrays = [
            _find_rule_spans(full_text, rule, order) for order, rule in enumerate(rules)
        ]
        if classes:
            span_arrays.append(
                _find_entropy_spans(full_text, classes, allowed, len(rules))
            )
        return F.transform(
            F.sort_array(F.concat(*span_arrays)),
            lambda span: F.struct(
                *(span[name].alias(name) for name in ("kind", "start", "end"))
            ),
        )

    return let(F.coalesce(text, F.lit("")), scan)


def redact(text: Column, secrets: Column, marker: str = "[SECRET]") -> Column:
    """Replace the spans in ``secrets`` with ``marker``, merging overlapping or adjacent spans.

    Other text and nulls are preserved. The text is sliced as UTF-32, whose fixed width avoids
    scanning from the start of the string to find each offset.
    """

    def slice_utf32(utf32: Column, start: Column, end: Column) -> Column:
        code_units = F.substring(utf32, 4 * start + 1, 4 * (end - start))
        return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), code_units), "UTF-32")

    def rebuild(spans: Column, utf32: Column, max_ends: Column) -> Column:
        def redact_span(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            segment = F.concat(slice_utf32(utf32, prev_end, span.start), F.lit(marker))
            return F.when((i == 0) | (span.start > prev_end), segment)

        suffix = slice_utf32(
            utf32, F.element_at(max_ends, -1), F.shiftright(F.length(utf32), 2)
        )
        return F.concat(F.array_join(F.transform(spans, redact_span), ""), suffix)

    def replace_spans(spans: Column) -> Column:
        max_ends = running(spans.end, F.greatest)
        utf32 = F.encode(F.make_valid_utf8(text), "UTF-32")
        redacted = let(
            utf32, lambda data: let(max_ends, lambda ends: rebuild(spans, data, ends))
        )
        return F.when(F.size(spans) > 0, redacted).otherwise(text)

    return let(secrets, replace_spans)
