"""Tests for line deduplication against a pure-Python reference implementation."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id

from tests import support
from tests.llm import corpora
from tests.llm.corpora import make_documents
from wardway.llm import frames, jobs, line_dedup
from wardway.session import materialize


def expected_texts(rows, min_documents=10, min_length=1, keep_first=False):
    def normalize(line):
        return corpora.ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    docs_by_line = defaultdict(set)
    first_occurrence = {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0)):
        for position, line in enumerate((text or "").split("\n")):
            docs_by_line[normalize(line)].add((doc_id, text))
            first_occurrence.setdefault(normalize(line), (doc_id, position))
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for position, line in enumerate(lines)
            if len(normalize(line)) < min_length
            or len(docs_by_line[normalize(line)]) < min_documents
            or (keep_first and first_occurrence[normalize(line)] == (doc_id, position))
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


@pytest.fixture(scope="module")
def tricky():
    """Return rows with a hot line, lines at and just below the threshold, and a long document."""
    rows = [(n, f"own {n}\n \tFooter\r\n\nFOOTER" + "\nfooter" * 40) for n in range(60)]
    rows += [
        (n, f"in ten\n{'É' if n % 2 else 'é'}\n footer\nab") for n in range(100, 109)
    ]
    rows += [
        (109, "In Ten\né\nab"),
        (108, "in ten\né\n footer\nab"),
        (109, "other\nfooter"),
    ]
    footer_positions = {0, 63, 64, 127, 700, 2999}
    rows += [
        (
            200,
            "\n".join(
                "footer" if n in footer_positions else f"line {n}" for n in range(3000)
            ),
        )
    ]
    return [*rows, (None, "x\nfooter"), *enumerate(corpora.EDGE_CASE_TEXTS, 300)]


@pytest.mark.parametrize("options", [(10, 1, False), (9, 3, True), (60, 1, False)])
def test_counts_lines_across_partitions(spark, tricky, options):
    docs = corpora.with_conflicting_columns(
        make_documents(spark, tricky), "n_dropped", "line", "slice", "text_hash"
    )
    with support.configured(
        spark, support.NO_COALESCE_CONF | {"spark.sql.shuffle.partitions": "12"}
    ):
        cleaned_df = line_dedup.remove_repeated_lines(docs, *options)
    actual = support.collect_rows(
        cleaned_df.select("doc_id", "n_lines", "n_dropped", "text", "text_hash")
    )
    support.assert_same_rows(
        actual, [(*row, "mine") for row in expected_texts(tricky, *options)]
    )


def test_hot_line_is_balanced_across_partitions_in_a_single_shuffle(spark):
    rows = [(n, f"own {n}\nfooter\nmore {n}") for n in range(3000)]
    docs = make_documents(spark, rows)
    with support.configured(
        spark, support.NO_COALESCE_CONF | {"spark.sql.shuffle.partitions": "12"}
    ):
        lines_df = materialize(line_dedup._hashed_lines(docs, min_length=1))
        counts_df = line_dedup._count_within_parts(line_dedup._salt_hot_bands(lines_df))
        plan = counts_df._jdf.queryExecution().executedPlan().toString()
        partition_sizes = [
            size
            for _, size in counts_df.groupBy(spark_partition_id()).count().collect()
        ]
        cleaned_df = line_dedup.remove_repeated_lines(docs, keep_first=True)
    assert plan.count("rangepartitioning") == 1 and "hashpartitioning(hash" not in plan
    assert max(partition_sizes) < 2 * sum(partition_sizes) / 12
    actual = support.collect_rows(
        cleaned_df.select("doc_id", "n_lines", "n_dropped", "text")
    )
    support.assert_same_rows(actual, expected_texts(rows, keep_first=True))


def test_bitmap_stores_only_words_with_dropped_lines(spark, tricky):
    bitmaps_df = line_dedup.build_keep_bitmaps(make_documents(spark, tricky))
    bitmap_words = [
        tuple(word) for word in bitmaps_df.filter("doc_id = 200").first().keep_bitmap
    ]
    assert bitmap_words == [
        (0, 2**63 - 2),
        (0, 2**63 - 2),
        (8, ~(1 << 60)),
        (35, ~(1 << 55)),
    ]


def test_job_matches_reference_on_sample_data(spark, sample):
    expected = [
        (*id_and_counts, hashlib.sha256(text.encode()).hexdigest())
        for *id_and_counts, text in expected_texts(corpora.read_sample_texts(sample))
    ]
    support.assert_same_rows(
        support.collect_rows(jobs.repeated_lines(spark, sample)), expected
    )


def test_empty_input_returns_empty_output(spark):
    cleaned_df = line_dedup.remove_repeated_lines(make_documents(spark, []))
    assert cleaned_df.isEmpty() and {"n_lines", "n_dropped"} < set(cleaned_df.columns)


def test_duplicate_documents_are_excluded_from_counts_but_still_cleaned(spark):
    rows = [(n, f"own {n}\nfooter" + "\nin nine" * (n < 9)) for n in range(10)]
    rows += [(doc_id, rows[0][1]) for doc_id in [None, *range(10, 40)]]
    docs = make_documents(spark, rows)
    duplicates_df = materialize(
        docs.filter("(doc_id < 10) IS NOT TRUE").select(frames.document_key())
    )
    cleaned_df = line_dedup.apply_bitmaps(
        docs, line_dedup.build_keep_bitmaps(docs, copies=duplicates_df)
    )
    expected = [(doc_id, text.replace("\nfooter", "")) for doc_id, text in rows]
    support.assert_same_rows(
        support.collect_rows(cleaned_df.select("doc_id", "text")), expected
    )
