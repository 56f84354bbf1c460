r"""Pre-tokenize texts into pieces for byte-level BPE, without using a regular expression.

BPE merges only within a piece. The pieces are the matches of the standard pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a class that encodes the pattern's limited lookahead, and each class
maps to one transition function of a small finite automaton. Function composition is associative, so
a vectorized prefix scan computes the state at every code point of a block at once.
"""

from enum import IntEnum

import numpy as np
import pyarrow.compute as pc

from wardway.llm.arrays import Ragged
from wardway.llm.texts import character_table
from wardway.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Suffixes that follow the apostrophe in English contractions.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# The ASCII information separators, which Arrow treats as whitespace but Unicode does not.
_SEPARATORS = slice(0x1C, 0x20)


class Symbol(IntEnum):
    """The class of a code point. ``LAST_*`` classes are whitespace followed by non-whitespace."""

    OTHER = 0
    LETTER = 1
    NUMBER = 2
    BLANK = 3
    LAST_BLANK = 4
    LAST_SPACE = 5
    SHORT_CONTRACTION = 6
    LONG_CONTRACTION = 7


class State(IntEnum):
    """The automaton state, which determines the symbols that can extend the current piece."""

    CLOSED = 0
    OTHERS = 1
    LETTERS = 2
    NUMBERS = 3
    BLANKS = 4
    AFTER_SPACE = 5
    ONE_MORE = 6
    TWO_MORE = 7


_START_STATES = {
    Symbol.OTHER: State.OTHERS,
    Symbol.LETTER: State.LETTERS,
    Symbol.NUMBER: State.NUMBERS,
    Symbol.BLANK: State.BLANKS,
    Symbol.LAST_BLANK: State.CLOSED,
    Symbol.LAST_SPACE: State.AFTER_SPACE,
    Symbol.SHORT_CONTRACTION: State.ONE_MORE,
    Symbol.LONG_CONTRACTION: State.TWO_MORE,
}
_PUNCTUATION = dict.fromkeys(
    (Symbol.OTHER, Symbol.SHORT_CONTRACTION, Symbol.LONG_CONTRACTION), State.OTHERS
)
_CONTINUE_TRANSITIONS = {
    State.CLOSED: {},
    State.OTHERS: _PUNCTUATION,
    State.LETTERS: {Symbol.LETTER: State.LETTERS},
    State.NUMBERS: {Symbol.NUMBER: State.NUMBERS},
    State.BLANKS: {Symbol.BLANK: State.BLANKS},
    State.AFTER_SPACE: {
        Symbol.LETTER: State.LETTERS,
        Symbol.NUMBER: State.NUMBERS,
        **_PUNCTUATION,
    },
    State.ONE_MORE: {Symbol.LETTER: State.CLOSED},
    State.TWO_MORE: {Symbol.LETTER: State.ONE_MORE},
}


class Pretokenizer:
    """A table-driven automaton that finds piece boundaries.

    A text's first symbol uses an alternate id, which treats the previous state as CLOSED.
    """

    def __init__(self):
        self._classes = _class_table()
        rules = [
            [
                (_CONTINUE_TRANSITIONS[State.CLOSED if is_first else state], symbol)
                for state in State
            ]
            for is_first in (False, True)
            for symbol in Symbol
        ]
        self._cuts = np.array(
            [[symbol not in allowed for allowed, symbol in row] for row in rules]
        )
        transitions = [
            tuple(allowed.get(symbol, _START_STATES[symbol]) for allowed, symbol in row)
            for row in rules
        ]
        functions, self._composed = _transition_closure(transitions)
        self._function_of = np.array(
            [functions.index(transition) for transition in transitions], np.uint8
        )
        self._outcome = np.array(
            [function[State.CLOSED] for function in functions], np.uint8
        )

    def piece_starts(self, code_points: Ragged) -> np.ndarray:
        """Return the start offset of each piece in a block of code points."""
        symbols = self._symbols(code_points)
        prev_states = np.zeros(len(symbols), np.uint8)
        prev_states[1:] = self._outcome.take(
            self._scan(self._function_of.take(symbols))[:-1]
        )
        return np.flatnonzero(
            self._cuts.take(symbols * np.uint8(len(State)) + prev_states)
        )

    def _symbols(self, code_points: Ragged) -> np.ndarray:
        values = code_points.values
        non_empty = code_points.sizes > 0
        symbols = self._classes.take(values)
        is_last_blank = symbols == Symbol.BLANK.value
        is_last_blank[:-1] &= ~is_last_blank[1:]
        is_last_blank[code_points.bounds[1:][non_empty] - 1] = False
        symbols += is_last_blank
        symbols += is_last_blank & (values == ord(" "))
        apostrophes = np.flatnonzero(values == ord("'"))
        n_remaining = (
            code_points.bounds[code_points.owners_at(apostrophes) + 1] - apostrophes - 1
        )
        for suffix in CONTRACTIONS:
            matches = apostrophes[n_remaining >= len(suffix)]
            for offset, letter in enumerate(suffix, 1):
                matches = matches[values[matches + offset] == ord(letter)]
            symbols[matches] = Symbol.SHORT_CONTRACTION + len(suffix) - 1
        symbols[code_points.bounds[:-1][non_empty]] += len(Symbol)
        return symbols

    def _scan(self, functions: np.ndarray) -> np.ndarray:
        """Compose every prefix: recursively scan composed pairs, then fill in the even indices."""
        if len(functions) < 2:
            return functions
        prefixes = functions.copy()
        prefixes[1::2] = self._scan(self._compose(functions[:-1:2], functions[1::2]))
        prefixes[2::2] = self._compose(prefixes[1:-1:2], functions[2::2])
        return prefixes

    def _compose(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self._composed.take(first * np.uint16(len(self._composed)) + second)


def _class_table() -> np.ndarray:
    predicates = {
        Symbol.LETTER: pc.utf8_is_alpha,
        Symbol.NUMBER: pc.utf8_is_numeric,
        Symbol.BLANK: pc.utf8_is_space,
    }
    classes = sum(
        character_table(predicate).to_numpy(zero_copy_only=False) * np.uint8(symbol)
        for symbol, predicate in predicates.items()
    )
    classes[_SEPARATORS] = Symbol.OTHER
    return classes


def _transition_closure(transitions: list[tuple]) -> tuple[list[tuple], np.ndarray]:
    """Return the closure of ``transitions`` under composition, and its composition table."""

    def compose(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    functions = list(dict.fromkeys(transitions))
    for function in functions:
        candidates = dict.fromkeys(
            compose(function, transition) for transition in transitions
        )
        functions += [
            candidate for candidate in candidates if candidate not in functions
        ]
    table = [[functions.index(compose(a, b)) for b in functions] for a in functions]
    return functions, np.array(table, np.uint8)
