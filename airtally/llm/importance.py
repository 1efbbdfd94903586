"""Select high-quality documents by importance resampling (Xie, Santurkar, Ma and Liang, 2023).

Two bag-of-n-grams models are fitted, one to text known to be good and one to the whole corpus. A
document's importance weight is the ratio of its likelihoods. Adding Gumbel noise to the log weights
and taking the top k samples k documents without replacement, in proportion to their weights.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.chance import deterministic_exponential
from airtally.llm.arrays import lengths_to_offsets, slice_text_batches
from airtally.llm.columns import id_column, clean_text_column
from airtally.llm.shuffling import KeyRanges
from airtally.llm.words import HASH_MULTIPLIER, WORDS_AND_PUNCTUATION, hash_words
from airtally.sources.folders import materialize

# Pseudocount added to every bucket of both models. Without it, a text that is merely absent from a
# small target set would be penalised for each of its rare n-grams.
SMOOTHING = 100
# Log weights of longer texts are normalised to this many tokens, so that documents are ranked by
# quality rather than length.
EXAMPLE_TOKENS = 128
KEYS_PER_RANGE = 20_000

# Log ratios are fixed-point integers, so weights are reproducible across batches and machines.
_UNITS_PER_NAT = 2**20


def _extract_hashed_features(
    texts: pa.Array, bucket_bits: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the unigram and bigram hash buckets at each token position, and the row offsets.

    Tokens are words and runs of punctuation. Case is preserved because it is a strong quality
    signal. All bigrams of a repeated token share a bucket, so repetition is detected for any word.
    """
    tokens, offsets = hash_words(texts, WORDS_AND_PUNCTUATION)
    next_tokens = np.append(tokens, np.uint64(0))
    next_tokens[offsets] = 0
    ngram_hashes = (
        tokens,
        np.where(
            tokens == next_tokens[1:],
            HASH_MULTIPLIER,
            tokens * HASH_MULTIPLIER + next_tokens[1:],
        ),
    )
    return [
        (hashes >> (64 - bucket_bits)).view(np.int64) for hashes in ngram_hashes
    ], offsets


def _compute_log_ratios(texts: DataFrame, bucket_bits: int) -> np.ndarray:
    """Compute each bucket's log probability ratio between the ``is_target`` texts and all texts."""
    num_buckets = 2**bucket_bits

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw_counts, target_counts = np.zeros((2, num_buckets), np.int64)
        for batch in slice_text_batches(batches):
            features, offsets = _extract_hashed_features(batch["text"], bucket_bits)
            target_mask = np.repeat(np.asarray(batch["is_target"]), np.diff(offsets))
            for bucket_ids in features:
                raw_counts += np.bincount(bucket_ids, minlength=num_buckets)
                target_counts += np.bincount(
                    bucket_ids[target_mask], minlength=num_buckets
                )
        nonzero = np.flatnonzero(raw_counts)
        yield pa.record_batch(
            {
                "bucket": nonzero,
                "raw": raw_counts[nonzero],
                "target": target_counts[nonzero],
            }
        )

    totals = (
        texts.mapInArrow(count_features, "bucket bigint, raw bigint, target bigint")
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toArrow()
    )
    raw_counts, target_counts = (
        np.bincount(totals["bucket"], totals[name], num_buckets)
        for name in ("raw", "target")
    )
    scaled_raw_counts = raw_counts * target_counts.sum() / max(raw_counts.sum(), 1)
    ratios = (target_counts + SMOOTHING) / (scaled_raw_counts + SMOOTHING)
    return np.rint(np.log(ratios) * _UNITS_PER_NAT).astype(np.int64)


def _log_weight(log_ratios: np.ndarray, bucket_bits: int) -> Column:
    """Return the log importance weight of ``text``, or null if it has no tokens."""

    @F.arrow_udf("double")
    def compute_log_weights(texts: pa.Array) -> pa.Array:
        weights = [pa.array([], pa.float64())]
        for batch in slice_text_batches([pa.record_batch({"text": texts})]):
            (unigrams, bigrams), offsets = _extract_hashed_features(
                batch["text"], bucket_bits
            )
            totals = np.diff(
                lengths_to_offsets(log_ratios[unigrams] + log_ratios[bigrams])[offsets]
            )
            length_norms = np.maximum(np.diff(offsets) / EXAMPLE_TOKENS, 1)
            weights.append(
                pa.array(
                    totals / length_norms / _UNITS_PER_NAT, mask=np.diff(offsets) == 0
                )
            )
        return pa.concat_arrays(weights)

    return compute_log_weights(clean_text_column())


def find_best_threshold(weights: np.ndarray, is_good: np.ndarray) -> float:
    """Return the lowest threshold, midway between two weights, that minimises misclassifications."""
    unique_weights, weight_idx = np.unique(weights, return_inverse=True)
    rejection_gain = np.bincount(weight_idx, np.where(is_good, -1, 1))
    split_idx = int(np.argmax(lengths_to_offsets(rejection_gain.astype(np.int64)[:-1])))
    if split_idx == 0 or not is_good.any():
        return -math.inf
    return float(unique_weights[split_idx - 1] + unique_weights[split_idx]) / 2


def kth_largest(df: DataFrame, name: str, k: int) -> float:
    """Return the exact ``k``-th largest value of a column.

    Returns ``inf`` if ``k < 1`` and ``-inf`` if ``k`` exceeds the number of values. Values are
    counted per key range, and only the range that contains the result is sorted.
    """
    if k < 1:
        return math.inf
    values = df.select(name).dropna()
    range_id_col = KeyRanges.balanced(values, name, F.lit(1), KEYS_PER_RANGE).part(name)
    for range_id, range_size in sorted(
        values.groupBy(range_id_col.alias("part")).count().collect(), reverse=True
    ):
        if k <= range_size:
            value_counts = (
                values.filter(range_id_col == range_id).groupBy(name).count().toArrow()
            )
            value_counts = value_counts.sort_by([(name, "descending")])
            return value_counts[name][
                int(np.searchsorted(np.cumsum(value_counts["count"]), k))
            ].as_py()
        k -= range_size
    return -math.inf


@dataclass(frozen=True)
class ResamplingResult:
    """The result of ``resample``.

    ``verdicts`` has ``doc_id, log_weight, sample_key, keep`` for every row. ``kept`` has the
    selected rows with all their columns; it recomputes the weights to avoid shuffling text.
    """

    verdicts: DataFrame
    kept: DataFrame


def resample(
    documents: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    *,
    max_labels: int = 50_000,
    bucket_bits: int = 14,
    seed: int = 0,
) -> ResamplingResult:
    """Sample ``k`` documents (``doc_id, text``), favouring those similar to the ones labelled good.

    ``labels`` has ``doc_id, quality``, where 1 is good. At most ``max_labels`` labels are used,
    selected by hash; the raw model and the ranking cover all documents. ``k`` defaults to the number
    of documents whose weight reaches the threshold that best separates the labelled documents.
    Sampling then acts as a filter, which keeps every text if the labels lack good or bad examples.

    Null or blank texts have a null weight and are never sampled. The noise is derived from id, text
    and ``seed``, so retries are deterministic. Duplicate rows tie and are kept or dropped together,
    even if that exceeds ``k``. Null labels are skipped, and an id with several labels is good only
    if all of them are. Rows with a null id are scored like any other. Other columns are passed
    through, and empty input produces empty results.
    """
    texts = documents.select(id_column("doc_id"), clean_text_column().alias("text"))
    valid_labels = labels.select(
        id_column("doc_id"), (F.col("quality") == 1).alias("is_good")
    ).dropna()
    label_sample = valid_labels.groupBy("doc_id").agg(F.min("is_good").alias("is_good"))
    label_sample = label_sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_labels
    )
    label_sample = F.broadcast(materialize(label_sample))

    is_target = F.coalesce("is_good", F.lit(False)).alias("is_target")
    training_texts = texts.join(label_sample, "doc_id", "left").select(
        "text", is_target
    )
    log_weight = _log_weight(
        _compute_log_ratios(training_texts, bucket_bits), bucket_bits
    )
    gumbel_noise = -F.log(
        deterministic_exponential(F.col("doc_id").cast("long"), "text", F.lit(seed))
    )
    scores = materialize(
        documents.select(
            id_column("doc_id"),
            log_weight.alias("log_weight"),
            gumbel_noise.alias("gumbel"),
        )
    ).selectExpr("doc_id", "log_weight", "log_weight + gumbel AS sample_key")

    if k is None:
        grouped_scores = (
            scores.join(label_sample, "doc_id").dropna().groupBy("doc_id", "is_good")
        )
        labelled_scores = grouped_scores.agg(
            F.min("log_weight").alias("weight")
        ).toArrow()
        threshold = find_best_threshold(
            labelled_scores["weight"].to_numpy(), labelled_scores["is_good"].to_numpy()
        )
        k = scores.filter(F.col("log_weight") >= threshold).count()
    min_sample_key = kth_largest(scores, "sample_key", k)
    is_selected = F.coalesce(F.col("sample_key") >= min_sample_key, F.lit(False))
    return ResamplingResult(
        verdicts=scores.withColumn("keep", is_selected),
        kept=documents.filter(log_weight + gumbel_noise >= min_sample_key),
    )
