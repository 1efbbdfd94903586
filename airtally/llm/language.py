"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

Each text is greedily parsed into the longest phrases found in a language's training sample. The
cost of a phrase in bits is the logarithm of the sample length, which normalizes for sample size.
The language with the lowest total cost is predicted.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.llm.arrays import flatten_bytes, lengths_to_offsets, slice_text_batches
from airtally.llm.columns import id_column, clean_text_column
from airtally.llm.suffix_automaton import PADDING_BYTE, build_transitions, count_phrases
from airtally.llm.words import normalize_texts

UNDETERMINED = "und"
# Parsing is vectorized over lanes of this many bytes; phrases cannot cross lane boundaries.
LANE_BYTES = 512
EXCERPT_CHARS = 256
# Maximum total sample size across all languages, which bounds the size of the broadcast model.
MODEL_CHARS = 2**22

_PREDICTIONS = "doc_id bigint, lang_pred string, score double, bits_per_byte double"
_BYTES_AT_ONCE = 8 * 2**20
_SPACE = ord(" ")
_LETTERS_ONLY = bytes(
    byte if byte >= 0x80 or chr(byte) in string.ascii_lowercase else _SPACE
    for byte in range(256)
)


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase UTF-8 bytes and offsets, collapsing separators after a word to one space."""
    data, offsets = flatten_bytes(normalize_texts(texts))
    data = np.frombuffer(data.tobytes().translate(_LETTERS_ONLY), np.uint8)
    follows_boundary = np.concatenate([[True], data == _SPACE])
    follows_boundary[offsets] = True
    is_extra_space = (data == _SPACE) & follows_boundary[:-1]
    return data[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


def _split_into_lanes(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as padded columns of ``LANE_BYTES``, plus each text's column offset."""
    lane_offsets = lengths_to_offsets(-(-np.diff(offsets) // LANE_BYTES))
    padded = np.full(lane_offsets[-1] * LANE_BYTES, PADDING_BYTE, np.uint8)
    for dest_start, start, stop in zip(lane_offsets * LANE_BYTES, offsets, offsets[1:]):
        padded[dest_start : dest_start + stop - start] = symbols[start:stop]
    return np.ascontiguousarray(padded.reshape(-1, LANE_BYTES).T), lane_offsets


def _build_automaton(excerpts: pa.Table) -> pa.Table:
    """Build a language's suffix automaton, padding between excerpts so no phrase spans two."""
    symbols, offsets = _normalize_texts(
        excerpts.sort_by("slot")["text"].combine_chunks()
    )
    transitions = build_transitions(
        np.insert(symbols, offsets[1:], PADDING_BYTE).tobytes()
    ).tobytes()
    return pa.table(
        {"lang": excerpts["lang"][:1], "size": [len(symbols)], "moves": [transitions]}
    )


def _predict(
    texts: pa.Array, automata: list[tuple[str, int, np.ndarray]]
) -> dict[str, pa.Array]:
    symbols, offsets = _normalize_texts(texts)
    lanes, lane_offsets = _split_into_lanes(symbols, offsets)
    bits = np.full((len(automata) + 2, len(texts)), np.inf)
    for lang_index, (_, sample_size, transitions) in enumerate(automata):
        phrase_counts = np.diff(
            lengths_to_offsets(count_phrases(transitions, lanes))[lane_offsets]
        )
        bits[lang_index] = np.maximum(phrase_counts, 1) * np.log2(sample_size + 256)
    best, second_best = np.sort(bits, axis=0)[:2]
    has_prediction = np.asarray(pc.match_substring_regex(texts, r"\pL")) & np.isfinite(
        best
    )
    labels = pa.array([*(lang for lang, _, _ in automata), UNDETERMINED])
    return {
        "lang_pred": labels.take(
            np.where(has_prediction, bits.argmin(axis=0), len(automata))
        ),
        "score": 1
        - np.divide(best, second_best, out=np.ones(len(texts)), where=has_prediction),
        "bits_per_byte": pa.array(
            best / np.maximum(np.diff(offsets), 1), mask=~has_prediction
        ),
    }


def _has_letter(name: str) -> Column:
    return F.col(name).rlike(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    """Holds each language's label, sample size in bytes and suffix automaton, sorted by label."""

    automata: list[tuple[str, int, np.ndarray]]

    @classmethod
    def fit(
        cls, training_data: DataFrame, sample_chars: int = 2**16
    ) -> "LanguageModel":
        """Fit on ``text, lang`` rows, sampling at most ``sample_chars`` characters per language.

        Texts are split into excerpts and hashed into a fixed number of slots, each of which keeps
        the excerpt with the smallest hash. The sample therefore depends only on the texts and has
        no duplicate excerpts. Samples shrink if their total size would exceed ``MODEL_CHARS``.
        Rows with a null language or no letters are ignored.
        """
        labeled = training_data.select(F.col("lang").cast("string"), "text").dropna(
            subset="lang"
        )
        num_languages = labeled.select("lang").distinct().count()
        num_slots = (
            min(sample_chars, MODEL_CHARS // max(num_languages, 1)) // EXCERPT_CHARS
        )
        if num_slots < 1:
            raise ValueError(
                f"each of {num_languages} languages needs {EXCERPT_CHARS} characters"
            )
        chunks = F.regexp_extract_all(
            clean_text_column(), F.lit(f"(?s).{{1,{EXCERPT_CHARS}}}"), 0
        )
        excerpts = labeled.select("lang", F.explode(chunks).alias("text")).filter(
            _has_letter("text")
        )
        sample = (
            excerpts.withColumn("hash", F.xxhash64("text"))
            .groupBy("lang", F.pmod("hash", F.lit(num_slots)).alias("slot"))
            .agg(F.min_by("text", "hash").alias("text"))
        )
        automata = sample.groupBy("lang").applyInArrow(
            _build_automaton, "lang string, size bigint, moves binary"
        )
        return cls(
            [
                (lang, sample_size, np.frombuffer(transitions, "<i4").reshape(-1, 3))
                for lang, sample_size, transitions in sorted(automata.collect())
            ]
        )

    def predict(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id, lang_pred, score, bits_per_byte`` per row, using only its full ``text``.

        ``score`` is the fraction of bits saved relative to the second-best language. It is 0 on a
        tie, which is broken by label order, and 1 if the model has only one language. A text that
        is null or has no letters gets ``und`` with score 0, as does every text if the model is
        empty. Null and duplicate ids pass through, other columns are ignored, and no shuffle is
        needed.
        """
        broadcast_automata = documents.sparkSession.sparkContext.broadcast(
            self.automata
        )

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_text_batches(batches, _BYTES_AT_ONCE):
                predictions = _predict(batch["text"], broadcast_automata.value)
                yield pa.record_batch({"doc_id": batch["doc_id"], **predictions})

        texts = documents.select(id_column("doc_id"), clean_text_column().alias("text"))
        return texts.mapInArrow(predict_batches, _PREDICTIONS)
