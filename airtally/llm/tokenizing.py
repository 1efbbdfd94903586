"""Tokenize text with the ``tokenizers`` library, caching the token ids of each distinct word."""

import json
import os
import string
from array import array
from collections.abc import Callable, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from airtally.llm.arrays import flatten_bytes, lengths_to_offsets, iter_row_ranges
from airtally.llm.words import hash_spans

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MEMO_BYTES = 24 * 2**20
TEXT_BYTES_AT_ONCE = 2 * 2**20

# _VISIBLE marks bytes that cannot start a whitespace character in UTF-8.
_LETTER = 1
_OTHER_ASCII = 2
_BLANK = 4
_VISIBLE = 8
_TRAITS = bytes(
    (_LETTER if chr(byte) in string.ascii_letters else _OTHER_ASCII * (byte < 0x80))
    | _BLANK * (byte in b" \t\n\r")
    | _VISIBLE * (byte > 0x20 and byte not in b"\xc2\xe1\xe2\xe3")
    for byte in range(256)
)
# Only match letters up to the Cyrillic block, where all Unicode versions in use agree.
_PLAIN_WORD = r"^ ?[^\PL\x{500}-\x{10FFFF}]+$"
# A byte-level model maps printable bytes to themselves and the rest to code points from U+0100.
_UNPRINTABLE = np.array(
    [byte == 0x20 or not chr(byte).isprintable() for byte in range(256)]
)
_BYTE_SYMBOLS = np.where(
    _UNPRINTABLE, 255 + np.cumsum(_UNPRINTABLE), np.arange(256)
).astype("<u4")


def _uses_standard_pretokenizer(config: dict) -> bool:
    """Return whether standard byte-level pre-tokenization is the only preprocessing step."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(token.get("rstrip") for token in config.get("added_tokens", []))
    )


def _find_word_boundaries(
    data: np.ndarray, offsets: np.ndarray, added: Sequence[str]
) -> np.ndarray:
    """Return a mask of the adjacent byte pairs that the tokenizer is guaranteed to split.

    Boundaries fall between a letter and a non-letter ASCII byte, and before the last whitespace
    character preceding a word. Unless that character is a space, a boundary also follows it. Bytes
    in ``added`` tokens never trigger a split.
    """
    raw = bytearray(data)
    flags = np.frombuffer(raw.translate(_TRAITS), np.uint8)
    for token in map(str.encode, added):
        pos = -1
        while (pos := raw.find(token, pos + 1)) >= 0:
            flags[pos : pos + len(token)] = 0
    flags[offsets[offsets < len(data)]] &= ~np.uint8(_VISIBLE)
    is_boundary = (flags[:-1] & _LETTER > 0) & (flags[1:] & _OTHER_ASCII > 0)
    precedes_word = (flags[1:-1] & _BLANK > 0) & (flags[2:] & _VISIBLE > 0)
    is_boundary[:-1] |= precedes_word
    is_boundary[1:] |= precedes_word & (data[1:-1] != ord(" "))
    return is_boundary


class Encoder:
    """A caching encoder equivalent to ``Tokenizer.encode(text, add_special_tokens=False)``.

    Texts are split into pieces only where the tokenizer would also split them. A text with no known
    safe boundary stays a single piece. Token ids are cached for up to ``memo_bytes`` of piece text,
    which makes encoding several times faster.
    """

    def __init__(self, definition: str, memo_bytes: int = MEMO_BYTES):
        config = json.loads(definition)
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_count = max(self._tokenizer.get_vocab().values()) + 1
        self._cuts_words = _uses_standard_pretokenizer(config)
        self._added = [token["content"] for token in config.get("added_tokens", [])]
        self._memo_bytes = memo_bytes
        self._slot_bits = (memo_bytes // 4 + 1).bit_length()
        self._forget()

    def encode(
        self, texts: pa.Array | pa.ChunkedArray, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, appending ``end_id`` to each, and return the ids and offsets."""
        ids, lengths = [], []
        for start, stop in iter_row_ranges(flatten_bytes(texts)[1], TEXT_BYTES_AT_ONCE):
            pieces, piece_offsets = self._cut(texts[start:stop])
            ids_by_piece = self._look_up(pieces.dictionary).take(pieces.indices)
            offsets = ids_by_piece.offsets.to_numpy()[piece_offsets]
            ids.append(
                np.insert(ids_by_piece.flatten().to_numpy(), offsets[1:], end_id)
            )
            lengths.append(np.diff(offsets) + 1)
        return np.concatenate(ids, dtype="<u4"), lengths_to_offsets(
            np.concatenate(lengths)
        )

    def count(self, texts: pa.Array | pa.ChunkedArray, end_id: int) -> np.ndarray:
        """Count each token id that ``encode`` would return, without materializing the sequence."""
        pieces, _ = self._cut(texts)
        ids = self._look_up(pieces.dictionary)
        weights = np.repeat(np.bincount(pieces.indices), ids.value_lengths())
        counts = np.bincount(ids.flatten(), weights, end_id + 1).astype(np.int64)
        counts[end_id] += len(texts)
        return counts

    def _cut(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts, returning dictionary-encoded pieces and each text's offset into them."""
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts_words:
            is_boundary[1:-1] = _find_word_boundaries(data, offsets, self._added)
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary).astype(np.int32)
        pieces = pa.StringArray.from_buffers(
            len(bounds) - 1, *map(pa.py_buffer, (bounds, data))
        )
        return pieces.dictionary_encode(), np.searchsorted(
            bounds, offsets.astype(np.int32)
        )

    def _forget(self) -> None:
        """Reset the cache to hold only the empty piece, with every hash slot pointing to it."""
        self._slots = np.zeros(2**self._slot_bits, np.int32)
        self._text, self._text_offsets = array("B"), array("i", [0, 0])
        self._ids, self._id_offsets = array("I"), array("i", [0, 0])

    def _look_up(self, distinct_pieces: pa.Array) -> pa.ListArray:
        """Return token ids for distinct pieces, comparing cached text to detect hash collisions."""
        if len(self._text) > self._memo_bytes:
            self._forget()
        data, offsets = flatten_bytes(distinct_pieces)
        slots = hash_spans(data, offsets[:-1], np.diff(offsets)) >> (
            64 - self._slot_bits
        )
        cache_indices = self._slots[slots]
        num_cached = len(self._text_offsets) - 1
        buffers = map(pa.py_buffer, (self._text_offsets, self._text))
        cached_pieces = pa.StringArray.from_buffers(num_cached, *buffers).take(
            cache_indices
        )
        misses = np.flatnonzero(pc.not_equal(cached_pieces, distinct_pieces))
        self._learn(distinct_pieces.take(misses))
        self._slots[slots[misses]] = cache_indices[misses] = num_cached + np.arange(
            len(misses)
        )
        ids = pa.ListArray.from_arrays(
            np.asarray(self._id_offsets), np.asarray(self._ids)
        )
        return ids.take(cache_indices)

    def _learn(self, pieces: pa.Array) -> None:
        """Tokenize and cache pieces. Plain words skip the pre-tokenizer, which never splits them."""
        data, offsets = flatten_bytes(pieces)
        byte_level_text = _BYTE_SYMBOLS[data].tobytes().decode("utf-32-le")
        plain_mask = (
            np.asarray(pc.match_substring_regex(pieces, _PLAIN_WORD)) & self._cuts_words
        )
        for token in self._added:
            plain_mask &= ~np.asarray(pc.match_substring(pieces, token))
        tokenize = self._tokenizer.model.tokenize
        ids = self._ids
        for (start, stop), is_plain in zip(
            pairwise(offsets.tolist()), plain_mask.tolist()
        ):
            if is_plain:
                ids.fromlist(
                    [token.id for token in tokenize(byte_level_text[start:stop])]
                )
            else:
                text = data[start:stop].tobytes().decode()
                ids.fromlist(self._tokenizer.encode(text, add_special_tokens=False).ids)
            self._id_offsets.append(len(ids))
        self._text_offsets.fromlist((len(self._text) + offsets[1:]).tolist())
        self._text.frombytes(data)


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str | None = None, memo_bytes: int = MEMO_BYTES
) -> Callable[[], Encoder]:
    """Broadcast a tokenizer file and return a getter for the lazily created per-worker encoder.

    The file defaults to ``DEFAULT_TOKENIZER`` in the ``$TOKENIZER_DIR`` directory.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    broadcast = spark.sparkContext.broadcast(
        {"definition": path.read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        # Workers reuse their copy of a broadcast across tasks, so the encoder's cache persists too.
        worker_state = broadcast.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(worker_state["definition"], memo_bytes)
        return worker_state["encoder"]

    return get_encoder
