"""Utilities for processing blocks of texts as arrays of bytes, code points and word hashes."""

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardway.llm.arrays import (
    Ragged,
    offsets_from_sizes,
    span_mask,
    differs_from_previous,
    hash_spans,
    find_true_runs,
)
from wardway.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Small enough for a block's arrays to fit in the CPU cache.
BLOCK_BYTES = 1 << 18


@dataclass(frozen=True)
class Words:
    """The word hashes of each text, with each word's start and end offsets within the block."""

    hashes: Ragged
    starts: np.ndarray
    ends: np.ndarray


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Return slices that divide texts into blocks of about ``block_bytes``. No text is split."""
    starts = Ragged.from_binary(texts).bounds[:-1]
    block_starts = np.flatnonzero(differs_from_previous(starts // block_bytes)).tolist()
    return (slice(start, end) for start, end in pairwise([*block_starts, len(texts)]))


def append_newlines(texts: pa.Array) -> pa.Array:
    """Append a newline to each text so that words cannot span adjacent texts."""
    empty = pa.scalar("", texts.type)
    newline = pa.scalar("\n", texts.type)
    return pc.binary_join_element_wise(texts, empty, newline)


def code_points(texts: pa.Array) -> Ragged:
    """Return the Unicode code points of each text."""
    strings = texts.to_pylist()
    points = np.frombuffer("".join(strings).encode("utf-32-le"), np.int32)
    return Ragged(
        points,
        offsets_from_sizes(np.fromiter(map(len, strings), np.int64, len(strings))),
    )


def character_table(function: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """Apply an Arrow string function to every code point, replacing surrogates with '?'."""
    points = np.arange(sys.maxunicode + 1, dtype="<u4")
    points[0xD800:0xE000] = ord("?")
    data = np.frombuffer(points.tobytes().decode("utf-32-le").encode(), np.uint8)
    offsets = np.append(np.flatnonzero(~is_continuation(data)), len(data))
    return function(Ragged(data, offsets).to_binary().cast(pa.string()))


def case_folding_table(
    is_word_char: Callable[[pa.Array], pa.Array] = pc.utf8_is_alnum,
) -> np.ndarray:
    """Map each code point to its lowercase form if it satisfies ``is_word_char``, or else to 0."""
    lowercased = Ragged.from_binary(character_table(pc.utf8_lower)).values.tobytes()
    points = np.frombuffer(lowercased.decode().encode("utf-32-le"), np.uint32)
    return points * character_table(is_word_char).to_numpy(zero_copy_only=False)


def is_continuation(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


def in_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes in the ASCII range ``first`` to ``last``, inclusive."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def split_on_whitespace(data: Ragged, lower_ascii: bool = False) -> Words:
    """Split the bytes of newline-terminated texts on ASCII whitespace and hash each word."""
    values = data.values
    if lower_ascii:
        values = values | (in_range(values, "A", "Z").view(np.uint8) * np.uint8(0x20))
    starts, ends = find_true_runs((values != ord(" ")) & ~in_range(values, "\t", "\r"))
    hashes = Ragged(
        hash_spans(values, starts, ends), np.searchsorted(starts, data.bounds)
    )
    return Words(hashes, starts, ends)


def remove_words(data: Ragged, words: Words, drop_mask: np.ndarray) -> pa.Array:
    """Remove the masked words and their trailing whitespace from newline-terminated texts."""
    word_indices = np.flatnonzero(drop_mask)
    terminators = data.bounds[1:] - 1
    next_starts = np.append(words.starts, len(data.values))[word_indices + 1]
    ends = np.minimum(next_starts, terminators[words.hashes.owners_at(word_indices)])
    is_removed = span_mask(len(data.values), words.starts[word_indices], ends)
    is_removed[terminators] = True
    offsets = data.bounds - offsets_from_sizes(data.sums(is_removed))
    return Ragged(data.values[~is_removed], offsets).to_binary().view(pa.string())
