"""Brute-force reference implementations of the corpus operators."""

import hashlib
import math
import os
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

from tokenizers import Tokenizer


@cache
def tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(text: str | None, name: str = "byte_bpe_50k.json") -> list[int]:
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, 0]


def reference_warc_listing(pages) -> list[tuple]:
    """Return (id, length, digest, record type, original id) for each (id, html) pair."""
    pages = [(page_id, (html or "").encode()) for page_id, html in pages]
    listing = []
    for page_id, payload in pages:
        matching_ids = [
            other_id
            for other_id, other_payload in pages
            if other_payload == payload and other_id is not None
        ]
        original_id = (
            max(matching_ids, default=None) if len(payload) >= 1000 else page_id
        )
        record_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        listing.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record_fields)
        )
    return listing


def shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def jaccard_groups(docs, width: int, threshold_pct: int) -> list[tuple]:
    """Return (id, shingle count, min id in its connected component) for each (id, text) pair."""
    shingle_sets = [shingles(text, width) for _, text in docs]
    groups = [{row} for row in range(len(docs))]
    for a, b in combinations(range(len(docs)), 2):
        min_size, max_size = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        if (
            min_size
            and 100 * min_size >= threshold_pct * max_size
            and groups[a] is not groups[b]
        ):
            overlap = len(shingle_sets[a] & shingle_sets[b])
            if 100 * overlap >= threshold_pct * (min_size + max_size - overlap):
                merged = groups[a] | groups[b]
                for row in merged:
                    groups[row] = merged
    member_ids = [
        [docs[row][0] for row in group if docs[row][0] is not None] for group in groups
    ]
    return [
        (docs[n][0], len(shingle_sets[n]), min(member_ids[n], default=None))
        for n in range(len(docs))
    ]


def find_best_fuzzy_match(pattern, text) -> tuple[int, int]:
    """Return the minimum edit distance to any substring and its earliest end, using full DP."""
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, symbol in enumerate(text, 1):
        previous, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            substitution_cost = previous[row] + (pattern_symbol != symbol)
            column.append(min(substitution_cost, previous[row + 1] + 1, column[-1] + 1))
        best = min(best, (column[-1], end))
    return best


def phrases(sample: bytes, text: bytes) -> int:
    """Count the phrases in a greedy longest-match parse of the text against the sample."""
    count = start = 0
    while start < len(text):
        stop = start + 1
        while stop < len(text) and text[start : stop + 1] in sample:
            stop += 1
        count, start = count + 1, stop
    return count


def peak_entropy(text: str, window_size: int) -> float | None:
    window_counts = (
        Counter(text[i : i + window_size]).values()
        for i in range(len(text) - window_size + 1)
    )
    entropies = (
        -sum(n / window_size * math.log2(n / window_size) for n in counts)
        for counts in window_counts
    )
    return max(entropies, default=None)


def find_rule_spans(text: str | None) -> list[tuple[str, int, int]]:
    name = "(password|passwd|secret|token|api_?key)"
    rules = [
        ("assign", rf"""(?ai){name}["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def conversation_digests(rows) -> list[tuple]:
    """Return (id, turn count, turns digest, replies length, replies digest) per conversation."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        replies = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests.append(
            (conv_id, len(turns), sha256(transcript), len(replies), sha256(replies))
        )
    return digests
