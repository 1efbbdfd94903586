import os
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from airtally.llm import stream_vbyte, tokenizing
from airtally.llm.token_files import read_token_files, write_token_files
from airtally.llm.tokenizing import Encoder
from tests.llm.brute_force import reference_token_ids
from tests.llm.building import EDGE_CASE_TEXTS, documents, make_random_text

EDGE_CASE_FRAGMENTS = [
    *" \n\r\t\x1c'sStl.1é \u0085  \u3000中\U0001f600",
    "\n\n",
    "'ll",
    "<|endoftext|>",
]


def make_encoder(name: str, **options) -> Encoder:
    return Encoder(
        Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8"), **options
    )


def encode_to_lists(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts), 0)
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return make_encoder("byte_bpe_50k.json")


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    expected = [reference_token_ids(text) for text in texts]
    assert encode_to_lists(encoder, texts) == expected
    assert np.array_equal(
        encoder.count(pa.array(texts), 0), np.bincount(np.concatenate(expected))
    )


@pytest.mark.parametrize(
    "unit", ["12,5\n", "7\t8\r\n", "中文。\n\n", "some words <|endoftext|>\n\n"]
)
def test_long_text_is_split_before_tokenization(monkeypatch, unit):
    encoder = make_encoder("byte_bpe_50k.json")
    tokenizer_inputs = []
    original_learn = encoder._learn

    def learn_spy(pieces):
        tokenizer_inputs.extend(pieces.to_pylist())
        original_learn(pieces)

    monkeypatch.setattr(encoder, "_learn", learn_spy)
    assert encode_to_lists(encoder, [unit * 2_000]) == [
        reference_token_ids(unit * 2_000)
    ]
    assert sum(map(len, tokenizer_inputs)) < 100


def test_trailing_whitespace_does_not_leak_into_next_text(encoder):
    texts = ["a\n\n", "b\n\n", "", "c\n\n<|endoftext|>\n\nd"]
    assert encode_to_lists(encoder, texts) == [
        reference_token_ids(text) for text in texts
    ]


def test_full_cache_does_not_affect_encoding(monkeypatch):
    encoder = make_encoder("byte_bpe_50k.json", memo_bytes=2_000)
    monkeypatch.setattr(tokenizing, "TEXT_BYTES_AT_ONCE", 1_000)
    texts = [make_random_text(n % 7, 150) for n in range(30)]
    assert encode_to_lists(encoder, texts) == [
        reference_token_ids(text) for text in texts
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    name = "word_bpe_49k.json"
    texts = [*EDGE_CASE_TEXTS[1:], make_random_text(1, 50)]
    assert encode_to_lists(make_encoder(name), texts) == [
        reference_token_ids(text, name) for text in texts
    ]


def test_stream_vbyte_layout():
    control, data = stream_vbyte.encode(np.array([1, 256, 65536, 2**24, 255]))
    assert control.tolist() == [0b11100100, 0]
    assert data.tolist() == [1, 0, 1, 0, 0, 1, 0, 0, 0, 1, 255, 0, 0, 0]


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1)))
def test_stream_vbyte_round_trip(numbers):
    encoded = stream_vbyte.encode(np.array(numbers, np.uint32))
    assert stream_vbyte.decode(*encoded, len(numbers)).tolist() == numbers


def test_round_trip_preserves_document_order_and_offsets(spark, tmp_path):
    docs = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS, -3),
        *[(50, "again"), (50, "again"), (50, "other")],
        *((n, make_random_text(n % 9, 200)) for n in range(100, 160)),
        (2**62, make_random_text("long", 40_000)),
    ]
    output_dir = f"{tmp_path}/tokens"
    manifest_df = write_token_files(
        documents(spark, docs[::-1]), output_dir, range_bytes=20_000
    )
    assert manifest_df.count() > 2
    expected = [reference_token_ids(text) for _, text in docs]
    rows = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in docs]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in rows] == expected
    assert [row.start + row.n_tokens for row in rows] == list(
        accumulate(map(len, expected))
    )

    token_counts = Counter(token for ids in expected for token in ids)
    vocabulary = (
        spark.read.parquet(f"{output_dir}/vocabulary").orderBy("rank").collect()
    )
    expected_vocabulary = sorted(
        token_counts.items(), key=lambda pair: (-pair[1], pair[0])
    )
    assert [(row.token_id, row.uses) for row in vocabulary] == expected_vocabulary

    # Truncate a token file to check that the reader rejects it.
    path = Path(output_dir, manifest_df.first().file)
    path.write_bytes(path.read_bytes()[:-1])
    with pytest.raises(PythonException, match="cut short"):
        read_token_files(spark, output_dir).collect()


def test_handles_empty_input(spark, tmp_path):
    assert write_token_files(documents(spark, []), f"{tmp_path}/tokens").count() == 0
    assert read_token_files(spark, f"{tmp_path}/tokens").count() == 0
