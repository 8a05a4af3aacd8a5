r"""Regex-free pre-tokenisation for byte-level BPE.

The splits match those of the standard GPT-2 pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point gets a character class that encodes up to two characters of lookahead. Each class defines
a transition function of a small finite automaton. Function composition is associative, so a parallel prefix
scan finds the state at every character of a whole batch in a logarithmic number of array operations.
"""

import functools
import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from faturix.functions.text import WHITESPACE
from faturix.llm.arrays import (
    Words,
    binary_array,
    lengths_to_offsets,
    decode_code_points,
    flatten_bytes,
)

# Character classes. The last whitespace before non-whitespace is LAST_SPACE, or LEADING_BLANK if it is U+0020.
(
    LETTER,
    NUMBER,
    OTHER,
    SPACE,
    LAST_SPACE,
    LEADING_BLANK,
    SHORT_APOSTROPHE,
    LONG_APOSTROPHE,
) = _CLASSES = range(8)
# Automaton states. The first four are inside a run of the character class with the same value.
(
    IN_LETTERS,
    IN_NUMBERS,
    IN_OTHERS,
    IN_SPACES,
    BETWEEN,
    AFTER_BLANK,
    ONE_TO_GO,
    TWO_TO_GO,
) = _STATES = range(8)

# Suffixes that form a single pre-token with a preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_RUN_STATE_BY_CLASS = {
    LETTER: IN_LETTERS,
    NUMBER: IN_NUMBERS,
    OTHER: IN_OTHERS,
    SPACE: IN_SPACES,
}
_START_STATE_BY_CLASS = {
    **_RUN_STATE_BY_CLASS,
    LAST_SPACE: BETWEEN,
    LEADING_BLANK: AFTER_BLANK,
    SHORT_APOSTROPHE: ONE_TO_GO,
    LONG_APOSTROPHE: TWO_TO_GO,
}


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the state after a character of ``char_class``, and whether that character starts a pre-token."""
    if state == TWO_TO_GO:
        return ONE_TO_GO, False
    if state == ONE_TO_GO:
        return BETWEEN, False
    run_state = (
        IN_OTHERS
        if char_class in (SHORT_APOSTROPHE, LONG_APOSTROPHE)
        else _RUN_STATE_BY_CLASS.get(char_class)
    )
    if run_state is not None and state in (run_state, AFTER_BLANK):
        return run_state, False
    return _START_STATE_BY_CLASS[char_class], True


class _Automaton(NamedTuple):
    """Lookup tables over all compositions of the transition functions. Class ``k`` has function id ``k``."""

    then: np.ndarray
    restart: int
    state_after: np.ndarray
    opens: np.ndarray


@functools.cache
def _build_automaton() -> _Automaton:
    def compose(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    generators = [
        tuple(_transition(state, char_class)[0] for state in _STATES)
        for char_class in _CLASSES
    ]
    generators.append((BETWEEN,) * len(_STATES))
    functions = list(generators)
    for function in functions:
        functions.extend(
            {compose(function, generator) for generator in generators} - set(functions)
        )
    func_ids = {function: index for index, function in enumerate(functions)}
    return _Automaton(
        then=np.array(
            [
                [func_ids[compose(first, second)] for second in functions]
                for first in functions
            ],
            np.uint16,
        ),
        restart=len(_CLASSES),
        state_after=np.array([function[BETWEEN] for function in functions], np.uint8),
        opens=np.array(
            [
                [_transition(state, char_class)[1] for char_class in _CLASSES]
                for state in _STATES
            ]
        ),
    )


@functools.cache
def _build_class_table() -> np.ndarray:
    """Map every code point to its character class without lookahead, using Arrow's Unicode tables."""
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    utf8 = np.frombuffer(str(code_points, "utf-32-le").encode(), np.uint8)
    characters = binary_array(utf8, _character_offsets(utf8)).cast(pa.string())
    table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    table[code_points[pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)]] = (
        LETTER
    )
    table[
        code_points[pc.utf8_is_numeric(characters).to_numpy(zero_copy_only=False)]
    ] = NUMBER
    table[list(map(ord, WHITESPACE))] = SPACE
    return table


def _character_offsets(utf8: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero((utf8 & 0xC0) != 0x80), len(utf8))


def _classify(code_points: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the character class of each code point. Lookahead never crosses a text boundary."""
    classes = _build_class_table()[code_points]
    same_text = np.ones(len(code_points) + 1, bool)
    same_text[text_offsets] = False

    last_spaces = np.flatnonzero(
        (classes[:-1] == SPACE) & (classes[1:] != SPACE) & same_text[1:-1]
    )
    classes[last_spaces] = np.where(
        code_points[last_spaces] == ord(" "), LEADING_BLANK, LAST_SPACE
    )

    apostrophes = np.flatnonzero(code_points == ord("'"))
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for lookahead, letter in enumerate(contraction, 1):
            matches = matches[same_text[matches + lookahead]]
            matches = matches[code_points[matches + lookahead] == ord(letter)]
        classes[matches] = (
            SHORT_APOSTROPHE if len(contraction) == 1 else LONG_APOSTROPHE
        )
    return classes


def _prefix_scan(func_ids: np.ndarray, composition_table: np.ndarray) -> np.ndarray:
    """Compute the inclusive prefix scan of ``func_ids`` under composition by recursing on adjacent pairs."""
    if len(func_ids) < 2:
        return func_ids
    prefixes = func_ids.copy()
    prefixes[1::2] = _prefix_scan(
        composition_table[func_ids[:-1:2], func_ids[1::2]], composition_table
    )
    prefixes[2::2] = composition_table[prefixes[1:-1:2], func_ids[2::2]]
    return prefixes


def pretokenize(texts: pa.Array) -> Words:
    """Split non-null ``texts`` into byte-string pre-tokens. Concatenating them in order restores each text."""
    automaton = _build_automaton()
    utf8, _ = flatten_bytes(texts)
    text_offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    classes = _classify(decode_code_points(utf8), text_offsets)

    text_starts = text_offsets[text_offsets < len(classes)]
    func_ids = classes.astype(np.uint16)
    func_ids[text_starts] = automaton.then[automaton.restart, classes[text_starts]]
    states = automaton.state_after[_prefix_scan(func_ids, automaton.then)]

    is_boundary = np.ones(len(classes) + 1, bool)
    is_boundary[1:-1] = automaton.opens[states[:-1], classes[1:]]
    is_boundary[text_offsets] = True
    pretoken_offsets = np.flatnonzero(is_boundary)
    pretokens = binary_array(utf8, _character_offsets(utf8)[pretoken_offsets])
    return Words.encode(pretokens, np.searchsorted(pretoken_offsets, text_offsets))
