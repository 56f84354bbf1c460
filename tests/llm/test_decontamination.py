"""Test that greedy string tiling matches a brute-force search and detects reordered passages."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import support
from tests.llm import corpora
from tests.llm.corpora import make_documents, random_text
from wardway.llm import decontamination, frames, jobs
from wardway.llm.arrays import mix64
from wardway.llm.seed_join import candidate_pairs
from wardway.operators.relational import create_local_df

ITEM = [f"q{i}" for i in range(40)]


def brute_force_tiles(item, text, min_match):
    item, text, tiles = list(item), list(text), []

    def get_match_length(item_start, text_start):
        pairs = zip([*item[item_start:], None], [*text[text_start:], None])
        return next(
            length for length, (a, b) in enumerate(pairs) if a is None or a != b
        )

    while True:
        matches = [
            (i, j, get_match_length(i, j))
            for i in range(len(item))
            for j in range(len(text))
        ]
        item_start, text_start, length = max(
            matches, key=lambda match: match[2], default=(0, 0, 0)
        )
        if length < min_match:
            return tiles
        tiles.append((item_start, text_start, length))
        item[item_start : item_start + length] = text[
            text_start : text_start + length
        ] = [None] * length


def expected_leaks(docs, benchmark, min_match=4, min_coverage=0.5):
    """Yield leaks by tiling each document against each item. Assumes space-delimited scripts."""
    for doc_id, text in set(docs):
        doc_words = re.findall(r"[^\W_]+", (text or "").lower())
        normalized_text = f" {' '.join(doc_words)} "
        for item_id, item_text in set(benchmark):
            item_words = re.findall(r"[^\W_]+", (item_text or "").lower())
            seed_len = min(min_match, len(item_words))
            seeds = (
                " ".join(item_words[i : i + seed_len])
                for i in range(len(item_words) - seed_len + 1)
            )
            if item_words and any(f" {seed} " in normalized_text for seed in seeds):
                coverage = sum(
                    tile[2]
                    for tile in brute_force_tiles(item_words, doc_words, seed_len)
                ) / len(item_words)
                if coverage >= min_coverage:
                    yield doc_id, item_id, coverage


def make_passage(*spans):
    return " between ".join(" ".join(ITEM[start:end]) for start, end in spans)


def items(spark, rows):
    return create_local_df(spark, rows, "item_id long, text string")


@settings(deadline=None, max_examples=300)
@given(*[st.lists(st.integers(1, 3), max_size=25)] * 2, st.integers(1, 4))
def test_tiling_matches_brute_force(item, text, min_match):
    hashed = [mix64(np.array(words, np.uint64)) for words in (item, text)]
    tiles = decontamination.greedy_tiles(*hashed, min_match)
    assert tiles == brute_force_tiles(item, text, min_match)


@pytest.mark.parametrize("filter_bytes", [1 << 20, 8])
def test_coverage_of_injected_passages(spark, filter_bytes):
    cases = [
        (1, f"{random_text(1, 50_000)} {make_passage((0, 40))}", 1.0),
        (2, make_passage((30, 40), (0, 12), (24, 30), (12, 24)), 1.0),
        (3, make_passage((0, 40)).upper().replace(" ", ",\n"), 1.0),
        (4, make_passage((0, 20)), 0.5),
        (4, make_passage((0, 20)), 0.5),
        (4, make_passage((0, 19)), 0.0),
        (5, make_passage(*[(0, 12)] * 5), 0.0),
        (6, make_passage(*[(start, start + 3) for start in range(0, 39, 3)]), 0.0),
        (7, "ho " * 4, 0.0),
        (8, "ho " * 30_000, 1.0),
        (9, "Not too short, this.", 1.0),
        (10, "short too", 0.0),
        (11, "前言：地球到月球的平均距离是多少公里？答案如下", 1.0),
        (12, "平均距离是多少公里，从地球到月球的", 1.0),
        (13, "地球和月球之间的距离", 0.0),
        (14, "คำถามเมืองหลวงของประเทศไทยคืออะไรครับ", 1.0),
        (15, "ประเทศลาว อะไร เมืองเก่า หลวงพ่อ", 0.0),
        (None, make_passage((5, 35)), 0.75),
        *[(20, text, 0.0) for text in corpora.EDGE_CASE_TEXTS],
    ]
    docs = make_documents(spark, [case[:2] for case in cases])
    docs = corpora.with_conflicting_columns(
        docs, "coverage", "item_id", "key", "leaked"
    )
    item_rows = [(1, make_passage((0, 40)))] * 2 + [
        (None, "ho " * 12),
        (3, None),
        (4, "too short"),
    ]
    item_rows += [
        (5, "地球到月球的平均距离是多少公里？"),
        (6, "เมืองหลวงของประเทศไทยคืออะไร"),
        (7, "?!"),
    ]
    leaks = decontamination.find_leaks(
        docs, items(spark, item_rows), filter_bytes=filter_bytes
    )
    support.assert_same_rows(
        support.collect_rows(decontamination.contamination_report(docs, leaks)),
        [
            (doc_id, coverage > 0, coverage, int(coverage > 0))
            for doc_id, _, coverage in cases
        ],
    )
    support.assert_same_rows(
        support.collect_rows(decontamination.drop_contaminated(docs, leaks)),
        [
            (doc_id, text, *["mine"] * 4)
            for doc_id, text, coverage in cases
            if not coverage
        ],
    )


def test_finds_all_leaks_with_frequent_seeds_and_shuffle_joins(spark, monkeypatch):
    rng = random.Random(0)
    doc_rows = [
        (n, " ".join(rng.choices("abcd", [6, 3, 1, 1], k=n % 40))) for n in range(240)
    ]
    item_rows = [
        (n, " ".join(rng.choices("abcd", [3, 2, 1, 1], k=2 + n))) for n in range(24)
    ]
    monkeypatch.setattr(frames, "MOST_BROADCAST_ROWS", 0)
    monkeypatch.setattr(frames, "LEAST_PART_ROWS", 1)
    leaks = decontamination.find_leaks(
        make_documents(spark, doc_rows), items(spark, item_rows), min_coverage=0.7
    )
    expected = list(expected_leaks(doc_rows, item_rows, min_coverage=0.7))
    assert len(expected) > 100
    support.assert_same_rows(
        support.collect_rows(leaks.drop("text_hash", "tiles")), expected
    )


@pytest.mark.parametrize("size", [1, 40_000])
def test_scan_count_is_constant_and_boilerplate_adds_no_candidates(
    spark, monkeypatch, size
):
    boilerplate = "which of the following is true"
    rows_read = spark.sparkContext.accumulator(0)
    pair_counts = []

    def spy_candidate_pairs(*args):
        pair_counts.append((candidates := candidate_pairs(*args)).count())
        return candidates

    monkeypatch.setattr(decontamination, "candidate_pairs", spy_candidate_pairs)
    words_expr = (
        "array_join(transform(sequence(1, 24), n -> concat('w', id, 'x', n)), ' ')"
    )
    benchmark = spark.range(size).selectExpr(
        "id AS item_id", f"'{boilerplate} ' || {words_expr} AS text"
    )
    rows = [(n, f"{boilerplate} {random_text(n, 30)}") for n in range(99)] + [
        (99, benchmark.first().text)
    ]
    docs = make_documents(spark, rows)
    leaks = decontamination.find_leaks(
        support.with_read_counter(docs, rows_read), benchmark
    )
    assert [(row.doc_id, row.item_id) for row in leaks.collect()] == [(99, 0)]
    assert (rows_read.value, pair_counts) == (2 * len(rows), [1])


def test_tile_offsets_index_original_text(spark):
    text = f"é🙂 {make_passage((25, 40), (0, 10))}!"
    docs = make_documents(spark, [(0, "before"), (1, text)]).coalesce(1)
    (leak,) = decontamination.find_leaks(
        docs, items(spark, [(7, " ".join(ITEM))])
    ).collect()
    actual = [
        (text[tile.start : tile.end], tile.item_word, tile.words) for tile in leak.tiles
    ]
    assert actual == [(make_passage((25, 40)), 25, 15), (make_passage((0, 10)), 0, 10)]


def test_empty_tables_have_no_leaks(spark):
    rows = [(1, make_passage((0, 40)))]
    assert decontamination.find_leaks(
        make_documents(spark, rows), items(spark, [])
    ).isEmpty()
    assert decontamination.find_leaks(
        make_documents(spark, []), items(spark, rows)
    ).isEmpty()


def test_job_flags_sample_documents_that_quote_benchmark_items(spark, sample):
    def extract_8grams(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*(words[offset:] for offset in range(8))))

    item_rows = corpora.read_table_rows(sample, "benchmark")
    item_ngrams = set().union(*(extract_8grams(row["text"]) for row in item_rows))
    expected_ids = {
        doc_id
        for doc_id, text in corpora.read_sample_texts(sample)
        if item_ngrams & extract_8grams(text)
    }
    flagged_rows = [
        row for row in jobs.contamination(spark, sample).collect() if row.contaminated
    ]
    assert expected_ids and {row.doc_id for row in flagged_rows} == expected_ids

    coverages_by_doc = defaultdict(list)
    benchmark = [(row["item_id"], row["text"]) for row in item_rows]
    for doc_id, _, coverage in expected_leaks(
        corpora.read_sample_texts(sample), benchmark
    ):
        coverages_by_doc[doc_id].append(coverage)
    support.assert_same_rows(
        flagged_rows,
        [(doc_id, True, max(c), len(c)) for doc_id, c in coverages_by_doc.items()],
    )
