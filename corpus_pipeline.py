"""From raw documents to token ids: filter by language, deduplicate, decontaminate and encode.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Every stage except the last preserves its input columns, including those whose names collide with
an operator's output columns. Texts are never truncated. Null and empty texts, null and duplicate
ids, and ties are handled as documented by each stage's underlying operator. Empty input produces
empty output.

Regardless of how many duplicates a text has, one complete document is retained. The same applies
to near duplicates as defined by ``line_copies.find_later_copies``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, when

from wardway.llm import byte_bpe, decontamination, jaccard_join, line_copies, line_dedup
from wardway.llm.corpus import BYTE_RANKS, read_corpus_table, tokenizer_file
from wardway.llm.frames import unused_name
from wardway.llm.language_id import fit_language_model, identify_languages
from wardway.session import scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in ``lang``."""
    model = fit_language_model(docs)
    return _apply_preserving_columns(
        docs, lambda df: identify_languages(df, model).filter("NOT rejected")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines shared by at least ten documents, and drop documents left blank as a result.

    Only the first document in a group of exact or near duplicates is counted; otherwise ten
    duplicates would all lose their content. The duplicates themselves are left to the next stage.
    """

    def deduplicate_lines(df: DataFrame) -> DataFrame:
        bitmaps = line_dedup.build_keep_bitmaps(
            df, copies=line_copies.find_later_copies(df)
        )
        is_unchanged = col("n_dropped") == 0
        cleaned_df = line_dedup.apply_bitmaps(df, bitmaps).filter(
            is_unchanged | col("text").rlike(r"\S")
        )
        if "n_chars" not in df.columns:
            return cleaned_df
        n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
        return cleaned_df.withColumn("n_chars", n_chars)

    return _apply_preserving_columns(docs, deduplicate_lines)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id from each group of exact and near duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak an item from the ``benchmark`` table."""
    leaks = decontamination.find_leaks(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, leaks)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's packed token ``ids``, and whether they decode to its text."""
    ranks = byte_bpe.load_ranks(tokenizer_file(BYTE_RANKS))
    encoded = byte_bpe.encode(docs.select("doc_id", "text"), ranks, round_trip=True)
    decodes_to_text = col("decoded") == coalesce("text", lit("")).cast("binary")
    return encoded.select(
        "doc_id", "n_tokens", "ids", decodes_to_text.alias("decodes_to_text")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("byte_bpe", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on ``documents``, materializing each stage's output as Parquet for the next."""
    return _run_stages(STAGES, spark, sf_dir)


def _run_stages(
    stages: Sequence[tuple[str, Callable]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    """Run and materialize ``stages``, deleting each intermediate result once the next is written."""
    if not stages:
        return read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, stage) = stages
    with scratch_scope(spark) as materialize:
        return materialize(
            stage(spark, _run_stages(upstream_stages, spark, sf_dir), sf_dir)
        )


def _apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` and return only the input columns, protecting them from name collisions."""
    aliases = [
        c if c in ("doc_id", "text", "n_chars") else unused_name("own")
        for c in docs.columns
    ]
    return transform(docs.toDF(*aliases)).select(aliases).toDF(*docs.columns)
