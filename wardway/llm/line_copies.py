"""Distinguish heavily duplicated texts from boilerplate, so line dedup does not erase every copy.

Only documents with a repeated line are considered. For each such line, a document is compared with
the previous document containing it, so there are no more comparisons than lines, and no document
is a hot key. Similarity is the Jaccard index of their word shingles, estimated with bottom-k
MinHash (Broder, 1997). Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_union,
    asc_nulls_last,
    get,
    greatest,
    lag,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    xxhash64,
)

from wardway.llm import frames, line_dedup
from wardway.llm.frames import DOCUMENT_KEY
from wardway.operators.ordered import with_lead_lag
from wardway.session import materialize, scratch_scope

SHINGLE_WORDS = 5
# An estimate from this many hashes has a standard error below 0.045.
SKETCH_HASHES = 128

# The second pass compares documents that become adjacent once copies of another text are removed.
_PASSES = 2


def find_later_copies(
    docs: DataFrame, min_documents: int = 10, min_similarity: float = 0.5
) -> DataFrame:
    """Return ``doc_id`` and ``text_hash`` for each later duplicate that contains a repeated line.

    For exact duplicates, all but the smallest id are returned, with null ids sorted last. A near
    duplicate is returned if it directly follows another among the documents containing some line,
    which requires a repeated line that few unrelated texts share. Two texts that are each 0.75
    similar to a third are at least 0.5 similar to each other, hence the default. Texts are hashed
    in full. Null and empty texts have no lines and are never returned, and rows with the same id
    and text count as one document.
    """
    spark = docs.sparkSession
    doc_hash = xxhash64(*DOCUMENT_KEY).alias("holder")
    with frames.configured(spark, frames.SHUFFLE_CLEANUP_CONF), scratch_scope(
        spark
    ) as persist:
        occurrences = materialize(
            line_dedup.find_repeated_occurrences(docs, min_documents).select(
                "*", doc_hash
            )
        )
        first_docs = occurrences.groupBy("text_hash").agg(
            F.min("doc_id").alias("doc_id")
        )
        first_keys = frames.broadcast_if_small(materialize(first_docs.select(doc_hash)))
        texts = docs.select(
            *frames.document_key(), frames.sanitized_text().alias("text")
        )
        originals = materialize(
            _minhash_sketches(texts.select(doc_hash, "text").join(first_keys, "holder"))
        )
        for _ in range(_PASSES):
            pairs = _pair_with_earlier(
                occurrences.join(originals, "holder", "semi")
            ).join(originals, "holder")
            pairs = pairs.join(originals.toDF("earlier", "earlier_sketch"), "earlier")
            duplicates = pairs.filter(
                _estimate_jaccard("sketch", "earlier_sketch") >= min_similarity
            )
            originals = materialize(
                originals.join(duplicates.select("holder"), "holder", "anti")
            )
        return persist(
            occurrences.join(originals, "holder", "anti")
            .select(*DOCUMENT_KEY)
            .distinct()
        )


def _minhash_sketches(texts: DataFrame) -> DataFrame:
    """Return each document's bottom-k shingle hashes. A text shorter than a shingle forms one."""
    words = regexp_extract_all(lower("text"), lit(r"[^\x20\x09-\x0D]+"), 0)

    def hash_shingle(start: Column) -> Column:
        return F.hash(
            *[get("words", start + offset) for offset in range(SHINGLE_WORDS)]
        )

    starts = sequence(lit(0), greatest(size("words") - SHINGLE_WORDS, lit(0)))
    sketch = _least(array_distinct(transform(starts, hash_shingle))).alias("sketch")
    return texts.withColumn("words", words).select("holder", sketch).distinct()


def _pair_with_earlier(occurrences: DataFrame) -> DataFrame:
    """Pair each document with the previous one containing the same line, however frequent it is."""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {"earlier": lag("holder").over(window)}

    order = [asc_nulls_last("doc_id"), "text_hash"]
    lagged = with_lead_lag(
        occurrences, ["line"], order, 1, build_lag_columns, frames.LEAST_PART_ROWS
    )
    return lagged.select("holder", "earlier").dropna().distinct()


def _estimate_jaccard(left_col: str, right_col: str) -> Column:
    union_sketch = _least(array_union(left_col, right_col))
    return size(
        array_intersect(union_sketch, array_intersect(left_col, right_col))
    ) / size(union_sketch)


def _least(hashes: Column) -> Column:
    return F.slice(sort_array(hashes), 1, SKETCH_HASHES)
