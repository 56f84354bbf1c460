"""Tests that each pipeline stage drops the bad records it targets and preserves clean documents."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from tests.llm import corpora
from tests.llm.corpora import make_documents, random_text
from tests.llm.test_byte_bpe import PATTERN
from tests.llm.test_decontamination import expected_leaks
from tests.llm.test_jaccard_join import shingle_set
from wardway.llm import byte_bpe
from wardway.llm.corpus import BYTE_RANKS, tokenizer_file
from wardway.operators.relational import create_local_df
from wardway.session import materialize

COLUMNS = ", lang string, source string, n_chars long"
FOOTER = random_text(100, 9)
QUESTION = random_text(101, 30)
CLEAN = {seed: random_text(seed, 90) for seed in range(20)} | {
    None: random_text(20, 20_000)
}
BAD_TEXTS_BY_STAGE = {
    "language_id": {30: None, 31: "", 32: "1 2 3", 33: random_text(33, 90, "αβ γδ εζ")},
    "line_dedup": {40: f"{FOOTER}\n"},
    "jaccard_join": {50: CLEAN[1], 51: f"{CLEAN[2]} bade"},
    "decontamination": {60: f"{random_text(60, 50)} {QUESTION}"},
}


def write_tables(spark, data_dir, texts):
    rows = [
        (doc_id, text, "xx" if doc_id in CLEAN else None, None, text and len(text) or 0)
        for doc_id, text in texts
    ]
    docs = corpora.with_conflicting_columns(
        make_documents(spark, rows, COLUMNS), "score", "n_dropped", "row"
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = create_local_df(spark, [(1, QUESTION)], "item_id long, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    texts = [(doc_id, f"{text}\n{FOOTER}") for doc_id, text in CLEAN.items()]
    texts += [
        texts[3],
        *(
            row
            for bad_texts in BAD_TEXTS_BY_STAGE.values()
            for row in bad_texts.items()
        ),
    ]
    return write_tables(spark, tmp_path_factory.mktemp("corpus"), texts)


def test_each_stage_drops_only_its_bad_records(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    schema = docs.dtypes
    expected_ids = {row.doc_id for row in docs.collect()}
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs = materialize(stage(spark, docs, folder))
        expected_ids -= BAD_TEXTS_BY_STAGE[name].keys()
        assert (
            docs.dtypes == schema
            and {row.doc_id for row in docs.collect()} == expected_ids
        ), name
    rows = docs.collect()
    assert len(rows) == len(CLEAN) and {row.doc_id: row.text for row in rows} == CLEAN
    assert all(
        row.n_chars == len(row.text) and row[-3:] == ("mine",) * 3 for row in rows
    )

    ranks = byte_bpe.load_ranks(tokenizer_file(BYTE_RANKS))
    token_by_rank = {rank: token for token, rank in ranks.items()}
    for row in encode(spark, docs, folder).collect():
        text = b"".join(map(token_by_rank.get, np.frombuffer(row.ids, "<u4"))).decode()
        assert row.decodes_to_text and text == CLEAN[row.doc_id]


def min_ids_per_component(texts):
    """Return the minimum id of each connected component of near-duplicate texts, using BFS."""
    unvisited = {doc_id: shingle_set(text) for doc_id, text in sorted(texts.items())}
    min_ids = []
    while unvisited:
        min_ids.append(min(unvisited))
        frontier = [unvisited.pop(min_ids[-1])]
        for shingles in frontier:
            neighbours = [
                doc_id
                for doc_id, other in unvisited.items()
                if len(shingles & other) >= 0.75 * len(shingles | other)
            ]
            frontier += map(unvisited.pop, neighbours)
    return min_ids


def reference_pipeline(texts):
    texts = {
        doc_id: text
        for doc_id, text in texts.items()
        if any(map(str.isalpha, text or ""))
    }
    doc_frequencies = Counter(
        line
        for doc_id in min_ids_per_component(texts)
        for line in {*texts[doc_id].split("\n")}
    )
    for doc_id, text in texts.items():
        texts[doc_id] = "\n".join(
            line for line in text.split("\n") if doc_frequencies[line] < 10
        )
    texts = {
        doc_id: texts[doc_id]
        for doc_id in min_ids_per_component(texts)
        if texts[doc_id]
    }
    contaminated_ids = {
        leak[0] for leak in expected_leaks(texts.items(), [(1, QUESTION)])
    }
    return {
        doc_id: text for doc_id, text in texts.items() if doc_id not in contaminated_ids
    }


def test_keeps_one_intact_document_per_duplicate_group(spark, tmp_path):
    texts = {doc_id: f"{CLEAN[doc_id]}\n{FOOTER}" for doc_id in range(20)}
    texts |= {
        30: None,
        31: "1 2 3",
        40: FOOTER,
        60: f"{random_text(60, 50)}\n{QUESTION}",
    }
    originals = {}
    for group, (size, is_near_duplicate) in enumerate(
        product((9, 10, 1000), (False, True)), 1
    ):
        lines = [random_text(1000 * group + line_index, 15) for line_index in range(8)]
        originals[10_000 * group] = "\n".join(lines)
        for copy_index in range(size):
            edited_lines = list(lines)
            if is_near_duplicate and copy_index:
                edited_lines[copy_index % 8] += f" {random_text(copy_index, 1)}"
            texts[10_000 * group + copy_index] = "\n".join([*edited_lines, FOOTER])
    expected = reference_pipeline(texts)
    assert expected == {doc_id: CLEAN[doc_id] for doc_id in range(20)} | originals

    ranks = byte_bpe.load_ranks(tokenizer_file(BYTE_RANKS))
    reference_encoder = tiktoken.Encoding(
        "own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    rows = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, texts.items())
    ).collect()
    actual = sorted(
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    )
    assert actual == sorted(
        (doc_id, reference_encoder.encode_ordinary(text))
        for doc_id, text in expected.items()
    )


def test_empty_input_returns_empty_output(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, []))
    assert result_df.isEmpty() and result_df.columns[:3] == [
        "doc_id",
        "n_tokens",
        "ids",
    ]
