"""Test that the similarity join finds exactly the same links as a brute-force all-pairs comparison."""

import math
import random
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from tests import support
from tests.llm import corpora
from tests.llm.corpora import make_documents, random_text
from wardway.llm import frames, jaccard_join, jobs, set_sketches, shingles
from wardway.llm.arrays import Ragged, offsets_from_sizes
from wardway.llm.block_product import overlap_counts
from wardway.llm.components import connected_components
from wardway.llm.shingles import Similarity
from wardway.operators.relational import create_local_df


def shingle_set(text, width=5):
    words = corpora.split_words(corpora.ascii_lower(text or ""))
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return frozenset(" ".join(words[start : start + width]) for start in starts)


def brute_force_links(sets, threshold_pct=75):
    for i, j in combinations(range(len(sets)), 2):
        sizes = len(sets[i]), len(sets[j])
        if min(sizes) and 100 * min(sizes) >= threshold_pct * max(sizes):
            overlap = len(sets[i] & sets[j])
            if 100 * overlap >= threshold_pct * (sum(sizes) - overlap):
                yield i, j, overlap


def expected_groups(rows):
    sets = [shingle_set(text) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    link_counts = [0] * len(rows)
    for i, j, _ in brute_force_links(sets):
        link_counts[i] += 1
        link_counts[j] += 1
        for member in (merged := groups[i] | groups[j]):
            groups[member] = merged
    component_ids = [
        min({rows[member][0] for member in group} - {None}, default=None)
        for group in groups
    ]
    return [
        (row[0], len(s), *rest)
        for row, s, *rest in zip(rows, sets, component_ids, link_counts)
    ]


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def tricky():
    """Return rows with a near-duplicate cluster, chains, borderline pairs, boilerplate and edge cases."""
    words = [f"w{i}" for i in range(400)]
    texts = [
        apply_random_edits(random_text(1, 120), seed, seed % 5) for seed in range(70)
    ]
    texts += [" ".join(words[start : start + 60]) for start in range(0, 140, 7)]
    texts += [" ".join(words[250 : 254 + size]) for size in (100, 75, 56, 4, 3, 2, 1)]
    texts += [
        f"{random_text(2, 60)} {random_text(seed, seed - 100)}"
        for seed in range(101, 130)
    ]
    texts += [
        random_text(3, 30_000),
        apply_random_edits(random_text(3, 30_000), 0, 300),
        "ONE\ttwo",
        "É a",
        "é a",
    ]
    texts += corpora.EDGE_CASE_TEXTS * 2
    random.Random(0).shuffle(texts)
    edge_case_id_rows = [
        (None, random_text(1, 120)),
        (None, random_text(7, 40)),
        (None, None),
        (-5, random_text(8, 40)),
    ]
    duplicate_rows = [
        (900, random_text(9, 40)),
        (900, random_text(9, 40)),
        (900, random_text(10, 40)),
        (901, random_text(8, 41)),
    ]
    return [*enumerate(texts), *edge_case_id_rows, *duplicate_rows]


def test_groups_match_brute_force_with_small_blocks(spark, tricky, monkeypatch):
    monkeypatch.setattr(frames, "MOST_BROADCAST_ROWS", 0)
    monkeypatch.setattr(frames, "LEAST_PART_ROWS", 1)
    docs = corpora.with_conflicting_columns(
        make_documents(spark, tricky), "size", "n_links", "node", "open_id"
    )
    config = support.NO_COALESCE_CONF | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with support.configured(spark, config):
        groups = jaccard_join.near_duplicate_groups(docs, block_rows=12)
    support.assert_same_rows(support.collect_rows(groups), expected_groups(tricky))


def test_grouping_without_link_counts_skips_most_block_pairs_in_large_cluster(
    spark, tricky
):
    cluster = [
        (1000 + seed, apply_random_edits(random_text(11, 150), seed, 1 + seed % 2))
        for seed in range(400)
    ]
    outliers = [
        (2000 + seed, apply_random_edits(cluster[seed][1], -seed, 4))
        for seed in range(1, 5)
    ]
    rows = [*tricky, *cluster, *outliers]
    original_summaries = jaccard_join._summaries
    tile_counts = []

    def spy_summaries(tiles, similarity):
        tile_counts.append(tiles.count())
        return original_summaries(tiles, similarity)

    with mock.patch.object(jaccard_join, "_summaries", spy_summaries):
        docs = make_documents(spark, rows)
        groups = jaccard_join.near_duplicate_groups(
            docs, count_links=False, block_rows=8
        )
    support.assert_same_rows(
        support.collect_rows(groups), [row[:3] for row in expected_groups(rows)]
    )
    assert (
        len(tile_counts) == 2 and sum(tile_counts) < math.comb(len(cluster) // 8, 2) / 3
    )


def test_digit_only_texts_generate_tiles_only_for_linked_blocks(spark):
    texts = [
        " ".join(random.Random(seed).choices("012345", k=200)) for seed in range(1500)
    ]
    texts += [
        f"{texts[seed][: 280 + 8 * seed]} {texts[-seed][: 2 * seed]}"
        for seed in range(15)
    ]
    rows = list(enumerate(texts))
    original_summaries = jaccard_join._summaries
    cross_block_counts = []

    def spy_summaries(tiles, similarity):
        cross_block_counts.append(tiles.filter("`right` IS NOT NULL").count())
        return original_summaries(tiles, similarity)

    with mock.patch.object(jaccard_join, "_summaries", spy_summaries):
        groups = jaccard_join.near_duplicate_groups(
            make_documents(spark, rows), block_rows=32
        )
    incidence = np.zeros((len(rows), 6**5), np.float32)
    for row, text in rows:
        incidence[
            row, [int(shingle.replace(" ", ""), 6) for shingle in shingle_set(text)]
        ] = 1
    overlaps = incidence @ incidence.T
    sizes = incidence.sum(axis=1).astype(int)
    adjacency = 4 * overlaps >= 3 * (np.add.outer(sizes, sizes) - overlaps)
    expected = [
        np.arange(len(rows)),
        sizes,
        adjacency.argmax(axis=1),
        adjacency.sum(axis=1) - 1,
    ]
    support.assert_same_rows(
        support.collect_rows(groups), np.transpose(expected).tolist()
    )
    assert 10 < expected[3].sum() < 30 and sum(cross_block_counts) <= 15


@pytest.mark.parametrize("percent", [50, 75, 100])
def test_mixed_width_sketches_have_full_recall_and_few_false_positives(percent):
    sizes = [5, 6, 8, *range(20, 300, 9)]
    texts = [
        apply_random_edits(random_text(size % 3, size), size, n_edits)
        for size in sizes
        for n_edits in (0, 0, 2)
    ]
    sets = shingles.shingle_sets(pa.array(texts), 5)
    sketches = set_sketches.build_sketches(sets).to_binary().to_pylist()
    blocks = [
        {"block": row, "size": [len(sets[row])], "sketch": [sketch]}
        for row, sketch in enumerate(sketches)
    ]
    even, odd = blocks[::2], blocks[1::2]
    tiles = pa.record_batch({"left": [even, odd, odd], "right": [None, None, even]})
    batches = set_sketches.close_blocks(Similarity(5, percent / 100), [tiles])
    candidates = {
        tuple(sorted(pair.values())) for batch in batches for pair in batch.to_pylist()
    }
    reference_sets = list(map(shingle_set, texts))
    assert candidates >= {
        link[:2] for link in brute_force_links(reference_sets, percent)
    }
    assert sum(
        not reference_sets[i] & reference_sets[j] for i, j in candidates
    ) <= 0.05 * len(candidates)


def test_job_matches_brute_force_on_sample_data(spark, sample):
    expected = expected_groups(corpora.read_sample_texts(sample))
    assert any(n_links for *_, n_links in expected)
    groups = jobs.near_duplicates(spark, sample, count_links=True)
    support.assert_same_rows(support.collect_rows(groups), expected)


def test_similar_pairs_with_custom_shingle_width_and_threshold(spark, tricky):
    rows = [row for row in tricky if row[0] is not None]
    min_id_by_set = {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        min_id_by_set.setdefault(shingle_set(text, 3), doc_id)
    sets = list(min_id_by_set)
    ids = list(min_id_by_set.values())
    expected = [
        (ids[i], ids[j], overlap, overlap / len(sets[i] | sets[j]))
        for i, j, overlap in brute_force_links(sets, 60)
    ]
    pairs = jaccard_join.similar_pairs(make_documents(spark, rows), Similarity(3, 0.6))
    support.assert_same_rows(support.collect_rows(pairs), expected)


def test_deduplication_keeps_one_complete_row_per_group(spark):
    text_a, text_b, text_c = (random_text(seed, 80) for seed in range(3))
    retained_rows = [
        (1, text_a + " more"),
        (4, text_b),
        (5, None),
        (6, None),
        (None, text_c),
        (4, "own text"),
    ]
    duplicate_rows = [(2, text_a), (None, text_a), (4, text_b), (7, text_b.upper())]
    docs = corpora.with_conflicting_columns(
        make_documents(spark, duplicate_rows + retained_rows),
        "stays",
        "text_hash",
        "leader",
    )
    deduplicated_df = jaccard_join.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    support.assert_same_rows(
        support.collect_rows(deduplicated_df),
        [(*row, *["mine"] * 3) for row in retained_rows],
    )


def test_empty_table_has_no_groups(spark):
    groups = jaccard_join.near_duplicate_groups(make_documents(spark, []))
    assert groups.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
    assert groups.isEmpty()


@pytest.mark.parametrize("block_bytes", [shingles.TEXT_BYTES_PER_COLUMN_BLOCK, 250])
def test_prefilter_marks_unrelated_docs_unique_despite_shared_line(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(shingles, "TEXT_BYTES_PER_COLUMN_BLOCK", block_bytes)
    rows = [
        (seed, f"{random_text(0, 12)}\n{random_text(seed, 200)}")
        for seed in range(1, 60)
    ]
    prefiltered_df = shingles.prefilter_unique_docs(
        make_documents(spark, [*rows, (99, rows[0][1])]), Similarity()
    )
    assert sorted(
        row.doc_id for row in prefiltered_df.collect() if not row.is_alone
    ) == [1, 99]


def test_overlap_counts_with_sparse_and_dense_columns():
    rng = np.random.default_rng(0)
    left, right = (
        rng.random((n_rows, 6000)) < np.linspace(0, 0.9, 6000) for n_rows in (17, 23)
    )
    sparse = [
        Ragged(np.nonzero(matrix)[1], offsets_from_sizes(matrix.sum(axis=1)))
        for matrix in (left, right)
    ]
    assert np.array_equal(overlap_counts(*sparse), left.astype(int) @ right.T)


def test_connected_components_on_long_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(120), 120)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])]
    edges += [(999, leaf) for leaf in range(500, 600)]
    roots = connected_components(
        create_local_df(spark, edges, "node long, parent long")
    )
    expected = dict.fromkeys(range(1, 120), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )
    support.assert_same_rows(support.collect_rows(roots), expected.items())
