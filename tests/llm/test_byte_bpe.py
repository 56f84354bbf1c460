"""Test that byte-level BPE token ids match tiktoken and decode back to the original bytes."""

import hashlib
import random
import tracemalloc
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, least, lit

from tests import support
from tests.llm import corpora
from tests.llm.corpora import make_documents
from wardway.llm import byte_bpe, jobs
from wardway.llm.arrays import Ragged
from wardway.llm.corpus import BYTE_RANKS, tokenizer_file
from wardway.llm.piece_cache import PieceCache

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.load_ranks(tokenizer_file(BYTE_RANKS))


@pytest.fixture(scope="module")
def codec(ranks):
    return byte_bpe.Codec(ranks)


@pytest.fixture(scope="module")
def library(ranks):
    encoding = tiktoken.Encoding(
        "own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def assert_same_encoding(codec, reference_encode, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert [ids[row].tolist() for row in range(len(texts))] == list(
        map(reference_encode, texts)
    )
    assert codec.decode(ids)[0].to_binary().to_pylist() == [
        text.encode() for text in texts
    ]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.text("''  \n \x1cstrevlmdS1½.é中", max_size=14), min_size=1, max_size=8)
)
def test_contraction_and_whitespace_splitting_matches_tiktoken(codec, library, texts):
    assert_same_encoding(codec, library, texts)


def test_unicode_classification_matches_tiktoken(codec, library):
    code_points = [
        *range(0x3000),
        *range(0x3000, 0xD800, 29),
        *range(0xE000, 0x33500, 13),
    ]
    assert_same_encoding(
        codec, library, [f"a{chr(cp)}'s {chr(cp)}1" for cp in code_points]
    )


def test_long_piece_merges_and_tie_breaking_match_tiktoken(codec, library):
    long_word = corpora.random_text(1, 4000).replace(" ", "")
    runs = [char * size for char in "a .0" for size in (2, 3, 7, 63, 64, 65, 999)]
    assert_same_encoding(
        codec, library, [long_word, corpora.random_text(2, 60_000), *runs]
    )


def test_long_piece_merges_match_tiktoken_when_tokens_outrank_their_parts():
    rng = random.Random(0)
    tokens = [
        bytes(values) for size in (2, 3, 4, 5) for values in product(b"ab", repeat=size)
    ]
    tokens = [bytes([value]) for value in range(256)] + rng.sample(tokens, 45)
    ranks = {token: rank for rank, token in enumerate(tokens)}
    encoding = tiktoken.Encoding(
        "odd", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    texts = ["".join(rng.choices("ab", k=size)) for size in range(60, 400, 7)]
    assert_same_encoding(byte_bpe.Codec(ranks), encoding.encode_ordinary, texts)


def test_long_piece_merge_uses_bounded_memory_per_input_byte(codec):
    piece = corpora.random_text(1, 12_000).replace(" ", "").encode()
    tracemalloc.start()
    codec._merge_singly(piece)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 25 * len(piece)


@pytest.mark.parametrize("bits", [2, 5, 16])
def test_cache_size_does_not_affect_results(bits):
    cache = PieceCache(bits)
    rng = random.Random(0)
    cache_misses = []
    piece_pool = [
        prefix + b"\0" * size for prefix in (b"", b"a", b"b") for size in range(27)
    ]

    def encode_as_bytes(uncached_pieces):
        cache_misses.extend(
            piece for piece in uncached_pieces.to_pylist() if len(piece) < 24
        )
        data = Ragged.from_binary(uncached_pieces)
        return Ragged(data.values.astype(np.uint32), data.bounds)

    for _ in range(200):
        pieces = rng.choices(piece_pool, k=rng.randrange(9))
        ids = cache.encode(
            Ragged.from_binary(pa.array(pieces, pa.binary())), encode_as_bytes
        )
        assert [bytes(ids[row].tolist()) for row in range(len(ids))] == pieces
    assert (len(cache_misses) == len(set(cache_misses))) == (bits == 16)


def test_decode_raises_on_unknown_token_id(ranks):
    incomplete_codec = byte_bpe.Codec(
        {token: rank for token, rank in ranks.items() if rank != 300}
    )
    with pytest.raises(ValueError, match="vocabulary"):
        incomplete_codec.decode(Ragged(np.array([300], np.uint32), np.array([0, 1])))


def test_edge_case_rows_round_trip(spark, ranks, library):
    rows = [*enumerate(corpora.EDGE_CASE_TEXTS), (None, "no id"), (6, "One two")]
    docs = corpora.with_conflicting_columns(
        make_documents(spark, rows), "ids", "N_TOKENS", "record"
    )
    decoded = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    tail_bytes = byte_bpe.token_bytes(least(lit(1), "n_tokens"), col("n_tokens"))
    token_by_id = {rank: token for token, rank in ranks.items()}
    expected = [
        (
            doc_id,
            len(ids),
            (text or "").encode(),
            b"".join(map(token_by_id.get, ids[1:])),
            "mine",
        )
        for doc_id, text in rows
        for ids in [library(text or "")]
    ]
    actual = decoded.select("doc_id", "n_tokens", "decoded", tail_bytes, "record")
    support.assert_same_rows(support.collect_rows(actual), expected)
    assert byte_bpe.encode(make_documents(spark, []), ranks).isEmpty()


def test_invalid_utf8_bytes_become_replacement_characters(spark, ranks):
    # The text is intentionally invalid UTF-8.
    docs = spark.sql("SELECT 1L AS doc_id, string(X'61FF62') AS text")
    assert (
        byte_bpe.encode(docs, ranks, round_trip=True).first().decoded == "a�b".encode()
    )


def test_job_matches_tiktoken_on_sample_data(spark, sample, library):
    def sha256_hex(data):
        return hashlib.sha256(data).hexdigest()

    expected = [
        (doc_id, len(ids), sha256_hex(ids), sha256_hex(text.encode()))
        for doc_id, text in corpora.read_sample_texts(sample)
        for ids in [np.array(library(text), "<u4")]
    ]
    support.assert_same_rows(
        support.collect_rows(jobs.byte_tokens(spark, sample)), expected
    )
