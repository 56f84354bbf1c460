"""Jobs that run each corpus operator on the tables listed in ``corpus.TABLES``.

Text jobs return one row per document. Large outputs, such as texts and token ids, are reported as
digests, so that two runs can be compared without storing both.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from wardway.llm import (
    byte_bpe,
    decontamination,
    hilbert_shards,
    jaccard_join,
    labelled,
    language_id,
    line_dedup,
    quality,
    reports,
    secret_scan,
    substring_dedup,
    token_files,
    toxicity,
    whitening,
)
from wardway.llm.corpus import (
    BYTE_RANKS,
    WORD_TOKENIZER,
    read_corpus_table,
    tokenizer_file,
)
from wardway.llm.periodic_runs import RunLimits
from wardway.llm.shingles import Similarity
from wardway.llm.winnowing import WinnowingConfig
from wardway.sources.sinks import resolve_output_dir
from wardway.sources.tables import Inputs

SHARD_DIMENSIONS = ("lang", "source", "n_chars")


def near_duplicates(
    spark: SparkSession,
    inputs: Inputs | str,
    similarity: Similarity = Similarity(),
    count_links: bool = False,
) -> DataFrame:
    """Group near-duplicate documents by the Jaccard similarity of their word shingle sets."""
    docs = read_corpus_table(spark, inputs, "documents")
    return jaccard_join.near_duplicate_groups(docs, similarity, count_links)


def languages(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Predict every document's language, holding a third out of training for evaluation."""
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_corpus_table(spark, inputs, "documents")
    model = language_id.fit_language_model(docs.filter(~held_out))
    predictions = language_id.identify_languages(docs, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def contamination(
    spark: SparkSession,
    inputs: Inputs | str,
    min_match: int = 4,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Flag documents that contain most of a benchmark item, in any order."""
    docs = read_corpus_table(spark, inputs, "documents")
    benchmark = read_corpus_table(spark, inputs, "benchmark")
    leaks = decontamination.find_leaks(docs, benchmark, min_match, min_coverage)
    return decontamination.contamination_report(docs, leaks)


def quality_verdicts(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Decide which documents to keep, using quality rules and trees fitted to the labels."""
    docs = read_corpus_table(spark, inputs, "documents")
    model = quality.fit_quality_model(docs, read_corpus_table(spark, inputs, "labels"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assessed = quality.assess_quality(docs, model)
    return assessed.select(
        "doc_id", *count_cols, "base_failed", "kept", "quality_score"
    )


def shards(
    spark: SparkSession,
    inputs: Inputs | str,
    count: int = 24,
    output_dir: str | None = None,
) -> DataFrame:
    """Write shards of equal row counts, clustered by language, source and length."""
    docs = read_corpus_table(spark, inputs, "documents")
    output_path = resolve_output_dir(spark, output_dir)
    return hilbert_shards.write_shards(
        docs, output_path, count, SHARD_DIMENSIONS
    ).select(
        "doc_id",
        hilbert_shards.document_size().alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def secrets(
    spark: SparkSession, inputs: Inputs | str, false_discovery_rate: float = 0.01
) -> DataFrame:
    """Report the spans of credentials and random-looking tokens in each document."""
    docs = read_corpus_table(spark, inputs, "documents")
    scanned = secret_scan.find_secrets(
        docs, secret_scan.calibrate(docs, false_discovery_rate)
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    patterns = secret_scan.SECRET_PATTERNS
    return scanned.select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in patterns
        ],
        sha2(format_spans(filter_by_kind(*patterns)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def token_stream(
    spark: SparkSession,
    inputs: Inputs | str,
    tokenizer: str | None = None,
    end_id: int = 2,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as compressed token ids, then read it back and report on each document."""
    docs = read_corpus_table(spark, inputs, "documents")
    output_path = resolve_output_dir(spark, output_dir)
    token_files.write_token_files(
        docs, output_path, tokenizer or tokenizer_file(WORD_TOKENIZER), end_id
    )
    stored = token_files.read_token_files(spark, output_path)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def repeated_lines(
    spark: SparkSession, inputs: Inputs | str, min_documents: int = 10
) -> DataFrame:
    """Remove lines shared by many documents, and report each document's line counts and digest."""
    docs = read_corpus_table(spark, inputs, "documents")
    cleaned = line_dedup.remove_repeated_lines(docs, min_documents)
    digest = sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def byte_tokens(
    spark: SparkSession, inputs: Inputs | str, ranks: str | None = None
) -> DataFrame:
    """Encode every text with byte-level BPE and decode it again."""
    docs = read_corpus_table(spark, inputs, "documents")
    vocabulary = byte_bpe.load_ranks(ranks or tokenizer_file(BYTE_RANKS))
    return byte_bpe.encode(docs, vocabulary, round_trip=True).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(
    spark: SparkSession,
    inputs: Inputs | str,
    sample_per_class: int = 10_000,
    categories: int = 4,
) -> DataFrame:
    """Learn categories from the toxic examples, and score each document by category and overall."""
    docs = read_corpus_table(spark, inputs, "documents")
    labels = read_corpus_table(spark, inputs, "labels")
    sample = labelled.training_sample(docs, labels, ["toxic"], sample_per_class)
    chain = toxicity.discover_chain(sample, "toxic", categories)
    *category_cols, overall_col = (f"{label}_score" for label in chain.links)
    scored = toxicity.score_toxicity(docs, chain)
    return scored.select("doc_id", "toxic", overall_col, "category", *category_cols)


def repeated_passages(
    spark: SparkSession,
    inputs: Inputs | str,
    winnowing: WinnowingConfig = WinnowingConfig(),
) -> DataFrame:
    """Remove passages found in earlier documents, and report each text's word counts and digest."""
    docs = read_corpus_table(spark, inputs, "documents")
    cleaned = substring_dedup.remove_repeated_passages(docs, winnowing)
    digest = reports.words_digest("text").alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def whitened_embeddings(
    spark: SparkSession, inputs: Inputs | str, components: int = 32, scale: int = 64
) -> DataFrame:
    """Project each embedding onto the principal components, scaled to unit variance."""
    embeddings = read_corpus_table(spark, inputs, "embeddings")
    return whitening.component_report(whitening.quantise(embeddings, scale), components)


def looping_texts(
    spark: SparkSession, inputs: Inputs | str, least: RunLimits = RunLimits()
) -> DataFrame:
    """Report the runs of consecutively repeated word sequences in each document."""
    return reports.periodic_run_report(
        read_corpus_table(spark, inputs, "documents"), least
    )
