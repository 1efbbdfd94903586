import math
import random
from collections import Counter

import numpy as np
import pytest

from airtally.llm import importance
from airtally.llm.importance import kth_largest, resample, find_best_threshold
from tests.llm.building import (
    documents,
    get_executed_plan,
    table,
    collect_sorted_tuples,
    words,
)

VOCABULARY = words("vocabulary", 60)


def make_sentence(seed: int, count: int = 40) -> list[str]:
    return random.Random(seed).choices(VOCABULARY, k=count)


def labels(spark, pairs):
    return table(
        spark, "labels", [(doc_id, quality, None) for doc_id, quality in pairs]
    )


def test_weights_match_ngram_log_likelihood_ratio(spark):
    texts = ["red green", "red blue green", "blue , " * 200]

    def extract_ngrams(text):
        tokens = text.split()
        return [*tokens, *zip(tokens, [*tokens[1:], None])]

    raw_counts = Counter(sum(map(extract_ngrams, texts), []))
    target_counts = Counter(extract_ngrams(texts[0]))

    def log_ratio(ngram):
        return math.log(
            (target_counts[ngram] + 100)
            / (raw_counts[ngram] * target_counts.total() / raw_counts.total() + 100)
        )

    scored_df = resample(
        documents(spark, enumerate(texts)), labels(spark, [(0, 1)]), 1
    ).verdicts
    length_normalizers = (1, 1, 400 / 128)
    expected = [
        sum(map(log_ratio, extract_ngrams(text))) / n
        for text, n in zip(texts, length_normalizers)
    ]
    weights = [
        weight for _, weight in collect_sorted_tuples(scored_df, "doc_id", "log_weight")
    ]
    assert weights == pytest.approx(expected, abs=1e-4)


def test_drops_unlabelled_low_quality_text_and_keeps_clean_text(spark):
    # Synthetic low-quality text: all caps, repeated words and navigation menus.
    corruptions = [
        lambda tokens: "!! ".join(tokens).upper(),
        lambda tokens: " ".join(word for word in tokens for _ in range(3)),
        " | ".join,
    ]
    clean_docs = [(n, " ".join(make_sentence(n))) for n in range(300)]
    clean_docs += [
        clean_docs[0],
        (None, " ".join(make_sentence(-1))),
        (999, " ".join(make_sentence(-2, 3_000))),
    ]
    low_quality_docs = [
        (n, corruptions[n % 3](make_sentence(n))) for n in range(300, 420)
    ]
    low_quality_docs += [
        (0, " | ".join(make_sentence(0))),
        (500, None),
        (501, ""),
        (502, " \n"),
    ]
    label_rows = [(n, int(n < 300)) for n in range(2, 420, 2)] + [
        (None, 1),
        (3, None),
        (2, 1),
        (888, 0),
    ]
    docs_df = documents(spark, clean_docs + low_quality_docs)
    result = resample(docs_df, labels(spark, label_rows), max_labels=150)
    assert collect_sorted_tuples(result.kept) == collect_sorted_tuples(
        documents(spark, clean_docs)
    )
    assert Counter(row.keep for row in result.verdicts.collect()) == {
        True: 303,
        False: 124,
    }
    assert "Exchange" not in get_executed_plan(result.kept)


def test_samples_exactly_k_documents_in_proportion_to_weight(spark):
    docs_df = documents(
        spark, [(n, "rare" if n % 2 else "liked") for n in range(6_000)]
    )
    labels_df = labels(spark, [(n, 1) for n in range(0, 4_000, 2)])
    scored_pdf = (
        resample(docs_df, labels_df, 600).verdicts.toPandas().sort_values("doc_id")
    )
    sampled_pdf = scored_pdf[scored_pdf["keep"]]
    assert set(sampled_pdf["doc_id"]) == set(
        scored_pdf.nlargest(600, "sample_key")["doc_id"]
    )
    odds = math.exp(scored_pdf["log_weight"].iloc[0] - scored_pdf["log_weight"].iloc[1])
    assert odds > 2
    assert (sampled_pdf["doc_id"] % 2 == 0).mean() == pytest.approx(
        odds / (1 + odds), abs=0.05
    )


def test_kth_largest_is_exact_across_ranges_and_ties(spark, monkeypatch):
    monkeypatch.setattr(importance, "KEYS_PER_RANGE", 100)
    values = sorted(
        [*np.random.default_rng(0).normal(size=600).tolist(), *[0.25] * 300]
    )[::-1]
    df = spark.createDataFrame(
        [(value,) for value in [*values, None]], "x double"
    ).coalesce(2)
    for k in (1, 400, 900):
        assert kth_largest(df, "x", k) == values[k - 1]
    assert (kth_largest(df, "x", 0), kth_largest(df, "x", 901)) == (math.inf, -math.inf)


def test_best_threshold_is_midpoint_and_requires_both_classes():
    weights = np.array([-9.0, -5.0, 1.0, 2.0, 3.0])
    assert (
        find_best_threshold(weights, np.array([False, False, True, False, True])) == -2
    )
    for label in (True, False):
        assert find_best_threshold(weights, np.full(5, label)) == -math.inf


@pytest.mark.parametrize("pairs", [[], [(1, "some text"), (2, "more text " * 200_000)]])
def test_keeps_all_documents_when_labels_are_empty(spark, pairs):
    result = resample(documents(spark, pairs), labels(spark, []))
    assert result.kept.count() == result.verdicts.count() == len(pairs)
