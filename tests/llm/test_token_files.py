"""Tests that token files store exactly the tokenizer's output, ordered by document id."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests import support
from tests.llm import corpora
from tests.llm.corpora import make_documents
from wardway.llm import jobs, patched_blocks, token_files
from wardway.llm.corpus import WORD_TOKENIZER, tokenizer_file

WORD_TOKENIZER_PATH = tokenizer_file(WORD_TOKENIZER)


def expected_stream(rows):
    tokenizer = Tokenizer.from_file(WORD_TOKENIZER_PATH)
    offset = 0
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        yield doc_id, offset, len(ids), np.array(ids, "<u4").tobytes()
        offset += len(ids)


@settings(deadline=None)
@given(
    st.lists(
        st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1)), min_size=1
    ),
    st.integers(1, 40),
    st.sampled_from([0, 50, 90, 100]),
)
def test_pack_unpack_round_trip(values, repeats, percentile):
    values = np.array(values * repeats + sorted(values) * repeats, np.uint32)
    data, block_offsets = patched_blocks.pack(values, percentile)
    assert np.array_equal(
        patched_blocks.unpack(data, block_offsets)[: len(values)], values
    )
    last_block = values[(len(block_offsets) - 1) * patched_blocks.BLOCK_VALUES :]
    assert np.array_equal(
        patched_blocks.unpack(data, block_offsets[-1:])[: len(last_block)], last_block
    )


def test_outlier_is_stored_in_exception_list():
    values = 1000 + np.arange(128) % 4
    values[5] = 1000 + (0x1234 << 2) + 1
    data, block_offsets = patched_blocks.pack(values)
    header = (1000).to_bytes(4, "little") + bytes([2, 1, 2])
    assert data.tobytes() == header + b"\xaa" * 16 + b"\xcc" * 16 + b"\x05\x34\x12"
    assert block_offsets.tolist() == [0]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_cached_encoder_matches_full_text_encoding(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = token_files.WordEncoder(Tokenizer.from_file(tokenizer_file(name)))
    fragments = [*"' \n\x0b\x1c sΣİé1.", "<|endoftext|>"]

    @settings(deadline=None, max_examples=200)
    @given(
        st.lists(
            st.lists(st.sampled_from(fragments)).map("".join) | st.text(), min_size=1
        )
    )
    def assert_matches_tokenizer(texts):
        ids = encoder.encode(pa.array(["skipped", *texts])[1:])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids[row].tolist() for row in range(len(texts))] == expected

    assert_matches_tokenizer()


@pytest.mark.parametrize("added", [[], ["<sep>"], ["new york"], ["node.js"]])
def test_falls_back_to_full_text_encoding_for_multiword_added_tokens(added):
    tokenizer = Tokenizer.from_file(WORD_TOKENIZER_PATH)
    text = "In New York, node.js<sep> runs"
    tokenizer.add_tokens(added)
    assert token_files.encodes_words_independently(tokenizer) == (
        added in ([], ["<sep>"])
    )
    ids = token_files.WordEncoder(tokenizer).encode(pa.array([text]))
    assert ids[0].tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_edge_cases_round_trip_with_full_and_range_reads(spark, tmp_path):
    rows = [(seed * 7 % 41, corpora.random_text(seed, 50)) for seed in range(41)]
    rows += [
        *enumerate(corpora.EDGE_CASE_TEXTS, 50),
        (-1, corpora.random_text(1, 40_000)),
    ]
    rows += [(None, "no id"), (45, "twice"), (45, "twice")]
    docs = corpora.with_conflicting_columns(
        make_documents(spark, rows), "part", "ids", "text_hash"
    )
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "6"}
    with support.configured(spark, support.NO_COALESCE_CONF | small_batch_conf):
        token_files.write_token_files(
            docs, str(tmp_path), WORD_TOKENIZER_PATH, end_id=2
        )
    expected = list(expected_stream(rows))
    tokens_df = token_files.read_token_files(spark, str(tmp_path))
    support.assert_same_rows(support.collect_rows(tokens_df), expected)

    stream = b"".join(ids for *_, ids in expected)
    for start, end in [
        (130, 131),
        (expected[3][1] - 200, expected[40][1] + 3),
        (10**9, 10**10),
    ]:
        chunks = sorted(
            token_files.read_token_range(spark, str(tmp_path), start, end).collect()
        )
        assert b"".join(chunk.ids for chunk in chunks) == stream[4 * start : 4 * end]
    with pytest.raises(AnalysisException, match="exists"):
        token_files.write_token_files(
            docs, str(tmp_path), WORD_TOKENIZER_PATH, end_id=2
        )


def test_empty_input_writes_empty_stream(spark, tmp_path):
    token_files.write_token_files(
        make_documents(spark, []), str(tmp_path), WORD_TOKENIZER_PATH, end_id=2
    )
    assert token_files.read_token_files(spark, str(tmp_path)).isEmpty()


def test_job_matches_reference_on_sample_data(spark, sample):
    stream = expected_stream(corpora.read_sample_texts(sample))
    expected = [(*metadata, zlib.crc32(ids)) for *metadata, ids in stream]
    support.assert_same_rows(
        support.collect_rows(jobs.token_stream(spark, sample)), expected
    )
