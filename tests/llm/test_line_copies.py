"""Tests that duplicates are distinguished from shared boilerplate without using Python workers."""

import re

import corpus_pipeline
from tests import support
from tests.llm import corpora
from tests.llm.corpora import make_documents, random_text
from wardway import session
from wardway.llm import line_copies


def test_finds_interleaved_duplicates_and_handles_edge_cases(spark):
    short_text = random_text(1, 60)
    long_text = f"{random_text(1, 60)}\n{random_text(2, 20_000)}"
    # The short text's lines are a subset of the long text's, and their near-duplicates alternate.
    rows = [(n, f"{short_text if n % 2 else long_text}\nedit {n}") for n in range(24)]
    rows += [
        (100 + n, f"{random_text(10 + n, 40)}\n{random_text(3, 12)}") for n in range(30)
    ]
    rows += [
        (None, rows[30][1]),
        (200, rows[30][1]),
        rows[31],
        *enumerate(corpora.EDGE_CASE_TEXTS, 300),
    ]
    docs = corpora.with_conflicting_columns(
        make_documents(spark, rows), "holder", "words", "line", "text_hash"
    )
    actual = support.collect_rows(line_copies.find_later_copies(docs).select("doc_id"))
    support.assert_same_rows(
        actual, [(doc_id,) for doc_id in (*range(2, 24), 200, None)]
    )


def test_line_dedup_stage_uses_no_python_udfs(spark, monkeypatch):
    plans = []
    original_materialize = session._materialize

    def materialize_spy(df, scope):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_materialize(df, scope)

    monkeypatch.setattr(session, "_materialize", materialize_spy)
    rows = [(n, f"{random_text(min(n, 12), 30)}\nfooter") for n in range(30)]
    cleaned_df = corpus_pipeline.remove_repeated_lines(
        spark, make_documents(spark, rows), ""
    )
    actual = support.collect_rows(session.materialize(cleaned_df))
    support.assert_same_rows(
        actual, [(n, text.removesuffix("\nfooter")) for n, text in rows]
    )
    assert len(plans) > 5 and not re.search("Python|InArrow|InPandas", "".join(plans))
