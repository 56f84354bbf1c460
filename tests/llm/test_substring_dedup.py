"""Tests for seed-and-extend substring deduplication against a brute-force window comparison."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests import support
from tests.llm import corpora
from tests.llm.corpora import make_documents, random_text
from wardway.llm import first_holders, substring_dedup
from wardway.llm.winnowing import Seeds, WinnowingConfig


def expected_repeats(rows, window_size):
    """Yield each row's merged (start, end, source id) spans of windows seen under a lower id."""
    tokenized_docs = [
        (2**63 - 1 if doc_id is None else doc_id, corpora.split_words(text))
        for doc_id, text in rows
    ]
    min_id_by_window = {}
    for doc_id, words in sorted(tokenized_docs):
        for start in range(len(words) - window_size + 1):
            min_id_by_window.setdefault(
                tuple(words[start : start + window_size]), doc_id
            )
    for doc_id, words in tokenized_docs:
        spans = []
        for start in range(len(words) - window_size + 1):
            source_id = min_id_by_window[tuple(words[start : start + window_size])]
            if source_id < doc_id and spans and start < spans[-1][1]:
                spans[-1] = (
                    spans[-1][0],
                    start + window_size,
                    min(source_id, spans[-1][2]),
                )
            elif source_id < doc_id:
                spans.append((start, start + window_size, source_id))
        yield spans


def assert_matches_reference(spark, rows, winnowing, block_bytes):
    docs = corpora.with_conflicting_columns(
        make_documents(spark, rows), "repeats", "block", "n_words", "text_hash"
    )
    repeats_df = substring_dedup.find_repeats(docs, winnowing, block_bytes)
    spans_by_doc = dict(zip(rows, expected_repeats(rows, winnowing.min_words)))
    expected_cleaned = []
    for doc_id, text in rows:
        words = corpora.split_words(text)
        removed_positions = {
            pos
            for start, end, _ in spans_by_doc[doc_id, text]
            for pos in range(start, end)
        }
        retained_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        expected_cleaned.append(
            (doc_id, len(words), len(removed_positions), retained_words, "mine")
        )
    actual_repeats = [
        (row.doc_id, list(map(tuple, row.repeats))) for row in repeats_df.collect()
    ]
    support.assert_same_rows(
        [row for row in actual_repeats if row[0] != 2**63 - 1],
        [(doc_id, spans) for (doc_id, _), spans in spans_by_doc.items() if spans],
    )
    cleaned_rows = substring_dedup.cut_repeats(docs, repeats_df).collect()
    support.assert_same_rows(
        [
            (r.doc_id, r.n_words, r.n_removed, corpora.split_words(r.text), r.repeats)
            for r in cleaned_rows
        ],
        expected_cleaned,
    )


def test_matches_reference_on_duplicate_passages_and_edge_cases(spark):
    words = [f"w{number}" for number in range(60)]
    texts = [
        " ".join(words[:40]),
        " ".join(words[5:17]),
        " ".join(words[5:18]),
        "\n".join(words[20:]),
    ]
    texts += [
        " ".join(words).upper(),
        " ".join(words[35:] + words[:20]),
        "echo " * 40,
        "echo " * 12,
    ]
    texts += [
        f"{random_text(seed, 30)} {random_text(0, 55)}\t{random_text(-seed - 99, 9)}"
        for seed in range(1, 60)
    ]
    texts += [
        random_text(70, 60_000),
        random_text(70, 60_000).replace(" ba ", " edit "),
        "echo " * 20_000,
    ]
    rows = [
        *enumerate(texts + corpora.EDGE_CASE_TEXTS * 2),
        (-4, random_text(80, 20)),
        (900, random_text(80, 30)),
    ]
    rows += [
        (None, texts[0]),
        *[(None, random_text(81, 20))] * 2,
        *[(901, random_text(82, 20))] * 2,
    ]
    rows += [(901, random_text(82, 25)), *[(902, random_text(82, 30))] * 2]
    assert_matches_reference(spark, rows, WinnowingConfig(), block_bytes=50_000)


@pytest.mark.parametrize(
    "winnowing", [WinnowingConfig(), WinnowingConfig(9, 1), WinnowingConfig(11, 11)]
)
def test_matches_reference_with_high_frequency_anchors(spark, winnowing):
    rng = random.Random(0)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randrange(70)))) for n in range(150)]
    assert_matches_reference(spark, rows, winnowing, block_bytes=1000)


def test_passage_removal_preserves_surrounding_whitespace(spark):
    rows = [
        (1, random_text(1, 13)),
        (2, f" Title\n\n{random_text(1, 13)}\nThe  end\n"),
        (3, None),
    ]
    cleaned_df = substring_dedup.remove_repeated_passages(make_documents(spark, rows))
    texts = [row.text for row in sorted(cleaned_df.collect())]
    assert texts == [rows[0][1], " Title\n\nThe  end\n", ""]


def test_handles_empty_input_and_shuffles_texts_once(spark, monkeypatch):
    empty_df = substring_dedup.remove_repeated_passages(make_documents(spark, []))
    assert empty_df.isEmpty() and empty_df.columns == [
        "doc_id",
        "text",
        "n_words",
        "n_removed",
    ]

    plans = []
    original_materialize = substring_dedup.materialize

    def materialize_spy(df):
        df.collect()
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_materialize(df)

    monkeypatch.setattr(substring_dedup, "materialize", materialize_spy)
    substring_dedup.find_repeats(
        make_documents(spark, [(1, random_text(1, 20)), (2, random_text(1, 20))])
    )
    final_plan = plans[0].split("== Initial Plan ==")[0]
    assert len(re.findall(r"ReusedExchange \[[^\]]*text#", final_plan)) == 2


def test_seed_density_is_about_one_fifth_and_every_window_has_a_seed():
    seeds = Seeds(
        pa.array([random_text(1, 20_000), "too short", random_text(2, 13)]),
        WinnowingConfig(),
    )
    assert 0.2 < len(seeds.places) / 20_000 < 0.25
    offsets = seeds.places[seeds.windows.owners()] - seeds.windows.values
    assert len(offsets) == 20_000 - 12 + 1 and set(offsets) == set(range(8))


def test_block_emits_at_most_two_candidates_for_a_hot_key():
    records = np.zeros(1002, first_holders.KEY_DTYPE + first_holders.HOLDER_DTYPE)
    records["key"][:1000], records["doc_id"][:1000] = 7, np.arange(1000, 0, -1)
    candidates = first_holders.select_candidates(records, records["doc_id"])
    assert candidates[["key", "doc_id"]].tolist() == [(0, 0), (7, 1), (7, 1)]


def test_first_occurrence_lookup_excludes_self_matches():
    record_dtype = np.dtype(first_holders.KEY_DTYPE + first_holders.HOLDER_DTYPE)
    # One list of (key, doc_id) pairs per block.
    pairs_by_block = [[(7, 1), (8, 1), (8, 4), (9, 1)], [(7, 2), (8, 2)], [(7, 3)]]
    candidate_batches = []
    for block_id, pairs in enumerate(pairs_by_block):
        records = np.array([(*pair, 0, 0) for pair in pairs], record_dtype)
        candidates = first_holders.select_candidates(records, records["doc_id"])
        candidate_batches += (
            first_holders.Blocks(1, 1).offers(block_id, candidates).to_batches()
        )
    matches_by_block = {
        row["block"]: np.frombuffer(row["records"], record_dtype)[
            ["key", "doc_id"]
        ].tolist()
        for row in first_holders._resolve_first_holders(
            record_dtype, iter(candidate_batches)
        ).to_pylist()
    }
    assert matches_by_block == {0: [(8, 1)], 1: [(7, 1), (8, 1)], 2: [(7, 1)]}


def test_matches_later_anchor_occurrence_in_source_document(spark):
    rows = []
    for n in range(40):
        first = f"a{n} b{n} pivot{n} c{n} d{n}"
        second = f"e{n} f{n} pivot{n} g{n} h{n}"
        rows += [(2 * n, f"{first} {second}"), (2 * n + 1, f"f{n} pivot{n} g{n}")]
    assert_matches_reference(spark, rows, WinnowingConfig(3, 1), block_bytes=200)
