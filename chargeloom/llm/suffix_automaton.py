"""Suffix automata as dense transition tables, and vectorized cross-parsing against them."""

from typing import NamedTuple

import numpy as np

from chargeloom.llm.batches import Ragged, ragged_arange

# Texts are split into segments of this length and parsed in lockstep. Phrases never span segments.
SEGMENT_BYTES = 512


class PhraseParser(NamedTuple):
    """An automaton that greedily splits text into the longest phrases that occur in a sample.

    ``moves[state, symbols[byte]]`` is the next state. States below the number of symbols mean that
    a phrase has just started with that symbol. Symbol 0 represents all bytes not in the sample.
    """

    symbols: np.ndarray
    moves: np.ndarray


def build_parser(sample: bytes) -> PhraseParser:
    """Build the ``PhraseParser`` for ``sample``, with at most about two states per byte."""
    alphabet = sorted(set(sample))
    num_symbols = len(alphabet) + 1
    symbols = np.zeros(256, np.int64)
    symbols[alphabet] = range(1, num_symbols)

    automaton = _build_suffix_automaton(symbols[list(sample)].tolist())
    phrase_start_states = [
        {},
        *(automaton[automaton[0][symbol]] for symbol in range(1, num_symbols)),
    ]
    states = phrase_start_states + automaton
    transitions = np.tile(
        np.arange(num_symbols, dtype=np.min_scalar_type(len(states))), (len(states), 1)
    )
    for state, outgoing in enumerate(states):
        for symbol, target in outgoing.items():
            transitions[state, symbol] = num_symbols + target
    return PhraseParser(symbols, transitions)


def count_phrases(texts: Ragged, parsers: list[PhraseParser]) -> np.ndarray:
    """Count the longest-match phrases in each byte string (row) under each parser (column)."""
    segment_counts = -(-texts.sizes // SEGMENT_BYTES)
    text_indices = np.repeat(np.arange(len(texts)), segment_counts)
    starts = texts.bounds[text_indices] + ragged_arange(segment_counts) * SEGMENT_BYTES
    lengths = np.minimum(texts.bounds[text_indices + 1] - starts, SEGMENT_BYTES)
    longest_first = np.argsort(-lengths, kind="stable")
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    starts, text_indices = starts[longest_first], text_indices[longest_first]
    bytes_by_step = [
        texts.values[starts[:count] + step] for step, count in enumerate(active_counts)
    ]

    result = np.zeros((len(texts), len(parsers)), np.int64)
    for column, (symbols, transitions) in enumerate(parsers):
        num_symbols = np.int64(transitions.shape[1])
        table = transitions.ravel()
        states, phrase_counts = np.zeros((2, len(starts)), np.int32)
        for step_bytes in bytes_by_step:
            states = table.take(
                states[: len(step_bytes)] * num_symbols + symbols.take(step_bytes)
            )
            phrase_counts[: len(step_bytes)] += states < num_symbols
        result[:, column] = np.bincount(text_indices, phrase_counts, len(texts))
    return result


def _build_suffix_automaton(text: list[int]) -> list[dict[int, int]]:
    """Return the transitions of the minimal suffix automaton of ``text`` (Blumer et al., 1985)."""
    transitions = [{}]
    suffix_links = [-1]
    depths = [0]
    last = 0

    def add_state(outgoing: dict[int, int], suffix_link: int, depth: int) -> int:
        transitions.append(outgoing)
        suffix_links.append(suffix_link)
        depths.append(depth)
        return len(transitions) - 1

    for symbol in text:
        state = last
        last = add_state({}, 0, depths[last] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = transitions[state][symbol]
        if depths[target] == depths[state] + 1:
            suffix_links[last] = target
            continue
        clone = add_state(
            dict(transitions[target]), suffix_links[target], depths[state] + 1
        )
        suffix_links[target] = suffix_links[last] = clone
        while state >= 0 and transitions[state].get(symbol) == target:
            transitions[state][symbol] = clone
            state = suffix_links[state]
    return transitions
