"""Read corpus tables and locate tokenizer vocabulary files."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardway.sources.tables import Inputs, resolve_source

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>",
}
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"


def read_corpus_table(
    spark: SparkSession, inputs: Inputs | str, table: str
) -> DataFrame:
    """Read one of the ``TABLES``, keeping all source columns."""
    source = resolve_source(inputs, table)
    if isinstance(source, str):
        return spark.read.parquet(source)
    return source.load(spark, StructType.fromDDL(TABLES[table]))


def tokenizer_file(filename: str) -> str:
    """Return the local path of a vocabulary file under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)
