"""Find and collapse periodic runs: word sequences that repeat consecutively in a text.

A run is a span of words that repeats with some minimal period and cannot be extended in either
direction. Every run has a Lyndon root: a single period that is the longest Lyndon word starting at
its position, under the alphabet order or its reverse (Bannai et al., "The 'Runs' Theorem", 2017).
A text of n words therefore has only 2n candidates. Each is extended forwards using a suffix tree of
the text and backwards using one of the reversed text, in constant time regardless of its period.

Building the suffix trees word by word is the expensive step, so each span of words that provably
cannot be in a long enough run is first replaced by a single separator. This prefilter does not
change the result, and lets most texts skip the trees. Documents are processed independently,
without a shuffle.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardway.llm import frames
from wardway.llm.arrays import (
    Ragged,
    RollingHash,
    span_mask,
    differs_from_previous,
    mix64,
    window_starts,
)
from wardway.llm.suffix_tree import SuffixTree
from wardway.llm.texts import split_on_whitespace, append_newlines, remove_words
from wardway.session import pickle_module_by_value

pickle_module_by_value(__name__)

_FIELDS = "n_words long, runs array<struct<start:long, length:long, period:long>>, collapsed string"


@dataclass(frozen=True)
class RunLimits:
    """The minimum number of ``words`` and of full periods (``repeats``) for a run to qualify."""

    words: int = 6
    repeats: int = 4

    def __post_init__(self):
        if self.repeats < 2:
            raise ValueError("a run needs at least two periods")


def collapse_runs(docs: DataFrame, limits: RunLimits = RunLimits()) -> DataFrame:
    """Add ``n_words``, all ``runs`` sorted by start and period, and the ``collapsed`` text.

    Words are split on ASCII whitespace, compared without normalization and indexed from 0. A run's
    ``start``, ``length`` and ``period`` are measured in words; runs may overlap and nest. The
    collapsed text omits every word past the first period of any run, along with its trailing
    whitespace. A null or empty text has no runs and collapses to an empty string. Texts are never
    truncated, and memory use is proportional to their repetitive part.
    """
    return frames.annotate(docs, partial(_collapse_block, limits), _FIELDS)


def find_periodic_runs(symbols: np.ndarray, limits: RunLimits) -> np.ndarray:
    """Return the start, length and period of each run in a sequence of positive integers."""
    size = len(symbols)
    forward_tree = SuffixTree(symbols)
    reverse_tree = SuffixTree(symbols[::-1])
    # The longest Lyndon word at a position ends where the next smaller suffix starts.
    ends = np.concatenate(
        [_next_smaller(forward_tree.ranks), _next_smaller(-forward_tree.ranks)]
    )
    starts = np.flatnonzero(ends) % (size + 1)
    ends = ends[ends > 0]
    periods = ends - starts
    left_extensions = reverse_tree.common_extensions(size - starts, size - ends)
    lengths = left_extensions + periods + forward_tree.common_extensions(starts, ends)
    meets_limits = lengths >= np.maximum(limits.words, limits.repeats * periods)
    runs = np.stack([starts - left_extensions, periods, lengths], axis=1)[meets_limits]
    return np.unique(runs, axis=0)[:, [0, 2, 1]]


def _next_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of the next smaller value for each element, or 0 if there is none."""
    value_list = values.tolist()
    result = [0] * len(values)
    stack = []
    for index, value in enumerate(value_list):
        while stack and value_list[stack[-1]] > value:
            result[stack.pop()] = index
        stack.append(index)
    return np.array(result)


def _run_candidate_mask(words: Ragged, limits: RunLimits) -> np.ndarray:
    """Mark the words covered by a short window that occurs more than once in the same text.

    A run matches itself when shifted by its period, so such windows cover it. The window width is
    the minimum length a qualifying run can have beyond its first period.
    """
    min_run_length = max(limits.words, limits.repeats)
    width = min_run_length - min_run_length // limits.repeats
    positions = window_starts(words, width)
    hashes = RollingHash(words.values).windows(width)[positions.values]
    hashes += mix64(positions.owners().view(np.uint64))
    order = np.argsort(hashes)
    is_repeat = ~differs_from_previous(hashes[order])
    starts = positions.values[order[is_repeat | np.roll(is_repeat, -1)]]
    return span_mask(len(words.values), starts, starts + width)


def _collapse_block(limits: RunLimits, block: pa.Array) -> dict:
    data = Ragged.from_binary(append_newlines(block))
    words = split_on_whitespace(data)
    content = data.values.tobytes()
    is_candidate = _run_candidate_mask(words.hashes, limits)
    candidates = Ragged(np.arange(len(is_candidate)), words.hashes.bounds).at(
        np.flatnonzero(is_candidate)
    )
    runs = [[] for _ in range(len(block))]
    drop_spans = [np.zeros((2, 0), np.int64)]
    for row in np.flatnonzero(candidates.sizes >= limits.words).tolist():
        positions, word_ids = candidates[row], {}
        spans = zip(words.starts[positions].tolist(), words.ends[positions].tolist())
        symbols = [
            word_ids.setdefault(content[start:end], len(word_ids) + 1)
            for start, end in spans
        ]
        gaps = np.flatnonzero(np.diff(positions) > 1) + 1
        separators = len(word_ids) + 1 + np.arange(len(gaps))
        starts, lengths, periods = find_periodic_runs(
            np.insert(symbols, gaps, separators), limits
        ).T
        starts = np.insert(positions, gaps, -1)[starts]
        drop_spans.append(np.stack([starts + periods, starts + lengths]))
        starts -= words.hashes.bounds[row]
        runs[row] = list(zip(starts.tolist(), lengths.tolist(), periods.tolist()))
    drop_mask = span_mask(len(is_candidate), *np.concatenate(drop_spans, axis=1))
    collapsed = remove_words(data, words, drop_mask)
    return {"n_words": words.hashes.sizes, "runs": runs, "collapsed": collapsed}
