"""Suffix automaton construction (Blumer et al., 1985) and greedy cross-parsing.

The automaton for a sample text accepts exactly its substrings. Following transitions until none
exists finds the longest match, and the mismatched symbol starts the next phrase.
"""

import numpy as np

# Pads each lane past the end of its text.
PADDING_BYTE = 0


def build_transitions(sample: bytes) -> np.ndarray:
    """Build a suffix automaton as ``state, symbol, next`` rows. State 0 is the initial state."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0
    for symbol in sample:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][symbol]
        if lengths[target] > lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
            suffix_links[target] = suffix_links[last] = clone
    rows = [
        (state, *edge)
        for state, edges in enumerate(transitions)
        for edge in edges.items()
    ]
    return np.array(rows, "<i4").reshape(-1, 3)


def count_phrases(transitions: np.ndarray, lanes: np.ndarray) -> np.ndarray:
    """Count the phrases in the greedy longest-match parse of each byte column in ``lanes``.

    A symbol missing from the sample counts as its own phrase. Each step advances all lanes with one
    vectorized table lookup. Table entries pack the next state's row offset with a start-of-phrase
    flag in bit 0.
    """
    state, symbol, target = transitions[transitions[:, 1] != PADDING_BYTE].T
    alphabet = np.flatnonzero(np.bincount(symbol))
    padding_col = len(alphabet)
    unknown_col = len(alphabet) + 1
    width = len(alphabet) + 2
    byte_to_col = np.full(256, unknown_col, np.uint8)
    byte_to_col[alphabet], byte_to_col[PADDING_BYTE] = (
        np.arange(len(alphabet)),
        padding_col,
    )

    entries = 2 * width * target + (state == 0)
    from_start = state == 0
    restart_row = np.zeros(width, np.int32)
    restart_row[byte_to_col[symbol[from_start]]], restart_row[unknown_col] = (
        entries[from_start],
        1,
    )
    table = np.tile(restart_row, transitions[:, 2].max(initial=0) + 1)
    table[width * state + byte_to_col[symbol]] = entries

    row_offsets, phrase_counts = np.zeros((2, lanes.shape[1]), np.int32)
    columns = np.frombuffer(lanes.tobytes().translate(byte_to_col.tobytes()), np.uint8)
    for column in columns.reshape(lanes.shape):
        step_entries = table.take(row_offsets + column)
        phrase_counts += step_entries & 1
        row_offsets = step_entries >> 1
    return phrase_counts
