"""Test the array helpers against plain Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_TEXTS, split_words
from wardway.llm.arrays import HashLookup, Ragged, RollingHash, hash_spans, mix64
from wardway.llm.texts import split_on_whitespace, append_newlines, text_blocks


@settings(deadline=None)
@given(st.lists(st.text("ab\x00", max_size=20).map(str.encode), min_size=1))
def test_span_hashes_match_iff_spans_are_equal(spans):
    data = Ragged.from_binary(pa.array(spans))
    hashes = hash_spans(data.values, data.bounds[:-1], data.bounds[1:]).tolist()
    assert len(set(zip(spans, hashes))) == len(set(spans)) == len(set(hashes))


@settings(deadline=None)
@given(st.lists(st.integers(1, 3), max_size=40), st.integers(1, 6))
def test_rolling_hashes_match_iff_windows_are_equal(values, window_size):
    hashes = (
        RollingHash(mix64(np.array(values, np.uint64))).windows(window_size).tolist()
    )
    windows = [
        tuple(values[i : i + window_size]) for i in range(len(values) - window_size + 1)
    ]
    assert len(hashes) == len(windows)
    assert len(set(zip(windows, hashes))) == len(set(windows)) == len(set(hashes))


def test_whitespace_split_respects_text_boundaries():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    words = split_on_whitespace(Ragged.from_binary(append_newlines(pa.array(texts))))
    assert words.hashes.sizes.tolist() == [len(split_words(text)) for text in texts]


def test_blocks_cover_every_text_once():
    texts = pa.array(["ab", "", "c" * 50, "d", "", "e" * 7, "f"])
    chunks = [texts[block].to_pylist() for block in text_blocks(texts, 8)]
    assert len(chunks) > 1 and sum(chunks, []) == texts.to_pylist()
    assert not list(text_blocks(texts[:0]))


def test_tally_counts_values_per_row():
    distinct, counts = Ragged(np.array([2, 1, 2, 2, 3]), np.array([0, 3, 3, 5])).tally()
    assert [distinct[row].tolist() for row in range(3)] == [[1, 2], [], [2, 3]]
    assert counts.tolist() == [1, 2, 1, 1]


def test_lookup_returns_first_match_for_duplicate_hashes():
    lookup = HashLookup(np.array([3, 3, 2**63], np.uint64))
    query_indices, match_indices = lookup.find(
        np.array([2**63, 4, 3, 2**64 - 1], np.uint64)
    )
    assert (query_indices.tolist(), match_indices.tolist()) == ([0, 2], [2, 0])
