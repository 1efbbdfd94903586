from collections import defaultdict
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from airtally.llm.packing import best_two_fit, explode_pieces, pack_documents
from tests.llm.brute_force import reference_token_ids
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    collect_sorted_tuples,
)


def packed_lengths(lengths: list[int], capacity: int) -> list[list[int]]:
    return [
        [lengths[index] for index in indices]
        for indices in best_two_fit(lengths, capacity)
    ]


def test_pair_swap_uses_fewer_bins_than_greedy_packing():
    assert packed_lengths([5, 4, 4, 3, 2, 2], 10) == [[5, 3, 2], [4, 4, 2]]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 30), max_size=25))
def test_best_two_fit_matches_brute_force_pair_search(lengths):
    remaining, expected = sorted(lengths), []
    while remaining:
        current_bin = []
        for length in remaining[::-1]:
            if sum(current_bin) + length <= 30:
                current_bin.append(remaining.pop(remaining.index(length)))
        free_space = 30 - sum(current_bin[:-1])
        if pairs := [
            pair
            for pair in combinations(remaining, 2)
            if current_bin[-1] < sum(pair) <= free_space
        ]:
            remaining = sorted([*remaining, current_bin.pop()])
            current_bin += [
                remaining.pop(remaining.index(length))
                for length in max(pairs, key=sum)[::-1]
            ]
        expected.append(current_bin)
    assert packed_lengths(lengths, 30) == expected
    assert sorted(sum(best_two_fit(lengths, 30), [])) == list(range(len(lengths)))


def test_packing_is_lossless_efficient_and_deterministic(spark):
    boundary_texts = [" a" * (size - 1) for size in (63, 64, 65, 128)]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        make_random_text("long", 5_000),
        *(make_random_text(n, n % 30) for n in range(300)),
    ]
    options = {"capacity": 64, "pool_bytes": 30_000}
    packed_df = pack_documents(documents(spark, enumerate(texts)), **options).cache()
    sequences = packed_df.collect()
    pieces_by_doc = defaultdict(dict)
    for sequence in sequences:
        ids, offset = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for piece in sequence.pieces:
            assert piece.offset == offset
            offset += piece.length
            pieces_by_doc[piece.doc_id][piece.piece] = (
                piece.start,
                ids[piece.offset : offset],
            )
        assert offset == len(ids) <= 64
    for doc_id, text in enumerate(texts):
        ids = reference_token_ids(text)
        ends = range(len(ids), 0, -64)[::-1]
        expected = [(max(end - 64, 0), ids[max(end - 64, 0) : end]) for end in ends]
        assert pieces_by_doc[doc_id] == dict(enumerate(expected))
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert (
        len(sequences)
        < 1.02 * sum(len(reference_token_ids(text)) for text in texts) / 64
    )

    shuffled_df = documents(spark, list(enumerate(texts))[::-1]).repartition(5)
    assert collect_sorted_tuples(
        pack_documents(shuffled_df, **options)
    ) == collect_sorted_tuples(packed_df)
    packed_df.unpersist()


def test_packs_duplicate_rows_and_null_ids(spark):
    rows = [(7, "one two three")] * 500 + [(None, None)] * 2
    pieces_df = explode_pieces(
        pack_documents(documents(spark, rows), capacity=8, pool_bytes=2_000)
    )
    pieces = pieces_df.collect()
    assert (
        sorted((row.length, row.doc_id) for row in pieces)
        == [(1, None)] * 2 + [(4, 7)] * 500
    )
    assert len({(row.sequence_id, row.offset) for row in pieces}) == len(rows)


def test_handles_empty_input(spark):
    assert explode_pieces(pack_documents(documents(spark, []))).count() == 0
