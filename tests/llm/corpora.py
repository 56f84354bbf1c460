"""Helpers for building small test corpora and reading the sample tables as Python rows."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardway.operators.relational import create_local_df

# Synthetic edge cases for text splitting, counting and encoding.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\n\x0b\x0c ",
    "a",
    "One two",
    "12345 67.8 -- !!",
    "Ünï İ ẞ ΣΑΣ KelvinK é ́x",
    "no break line\u0085next\x1cfile　wide",
    "日本語の文 🙂🙂 \U0010ffff ﻿",
    "nul\x00inside and a trailing space ",
    "it's 'tis we'll I'M ''d 'r 've'",
    "line\r\nline\r\n\r\nline\r\n",
    "<|endoftext|> x<|startoftext|>y <|ENDOFTEXT|>",
    "x" * 3000,
]


def random_text(
    seed: int, n_words: int, syllables: str = "ba de ki lo mu ra se ti vo wen an or"
) -> str:
    """Generate a text of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters only."""
    return text.encode().lower().decode()


def make_documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Build a multi-partition DataFrame with ``doc_id``, ``text`` and any ``extra_schema`` columns."""
    return create_local_df(
        spark, rows, "doc_id long, text string" + extra_schema
    ).repartition(3)


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names may collide with an operator's internal or output columns."""
    return docs.withColumns({name: lit("mine") for name in names})


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a sample table as a list of dicts."""
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def read_sample_texts(data_dir: str) -> list[tuple[int, str]]:
    """Return the id and text of every sample document."""
    return [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
