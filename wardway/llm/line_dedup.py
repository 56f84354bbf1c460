"""Remove lines shared by many documents, such as menus, footers and licence notices.

Line hashes are shuffled once: range-partitioned, then sorted by document and position within each
hash. A single pass over the sorted rows counts first occurrences, and the result is encoded as one
small bitmap per document. To handle skew, a histogram of all hashes first identifies those too
frequent for one task. Their lines are salted by document, and the partial counts are summed
afterwards. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_get,
    broadcast,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    get,
    lag,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode_outer,
    row_number,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from wardway.llm import frames
from wardway.llm.frames import DOCUMENT_KEY
from wardway.operators.relational import lookup_join
from wardway.session import materialize, scratch_scope

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

_HASH_COLUMNS = ("hash_high", "hash_low")
_KEEP_ALL = "-1L"
# Approximate number of histogram bands per range partition, and of salted parts that fill one.
_BANDS_PER_RANGE, _PARTS_PER_RANGE = 16, 4


def remove_repeated_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    keep_first: bool = False,
) -> DataFrame:
    """Find repeated lines with ``build_keep_bitmaps`` and remove them with ``apply_bitmaps``."""
    return apply_bitmaps(
        docs, build_keep_bitmaps(docs, min_documents, min_length, keep_first)
    )


def build_keep_bitmaps(
    docs: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    keep_first: bool = False,
    copies: DataFrame | None = None,
) -> DataFrame:
    """Build a bitmap of the lines to keep for each document that has lines to drop.

    A line's key is the line trimmed of ASCII whitespace, with A-Z lowercased. If a key has at least
    ``min_length`` code points and occurs in at least ``min_documents`` documents, all its lines are
    dropped. With ``keep_first``, its first occurrence by id and position is kept. Rows with the
    same id and text count as one document, and null ids sort first.

    ``copies`` is a materialized table of the ``doc_id`` and ``text_hash`` of duplicate documents.
    These are excluded from the counts and never hold a first occurrence, so a heavily duplicated
    text is not mistaken for boilerplate. Lines repeated across the other documents are still
    dropped from them.

    Returns:
        ``doc_id``, ``text_hash``, ``n_dropped`` and ``keep_bitmap``. The bitmap consists of 64-bit
        words with a 1 for each kept line. Only words containing a 0 are stored, each as ``bits``
        preceded by the number of words ``skipped`` before it.
    """
    spark = docs.sparkSession
    with frames.configured(spark, frames.SHUFFLE_CLEANUP_CONF), scratch_scope(
        spark
    ) as keep:
        lines = _hashed_lines(docs, min_length)
        if copies is None:
            # Materialize first, or salting and range partitioning would re-split and rehash all texts.
            repeated = _find_repeated(materialize(lines), min_documents)
        else:
            repeated = _find_repeated_excluding_copies(lines, min_documents, copies)
        return keep(
            _encode_bitmaps(repeated.filter("NOT is_first") if keep_first else repeated)
        )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter ``text`` to its kept lines, and add ``n_lines`` (before filtering) and ``n_dropped``.

    A null or empty text counts as one empty line and is returned as an empty string.
    """
    words_col = frames.unused_name("words")
    expand_word_sql = (
        f"array_append(array_repeat({_KEEP_ALL}, word.skipped), word.bits)"
    )
    unpacked = expr(f"flatten(transform(keep_bitmap, word -> {expand_word_sql}))")
    # Force a sort-merge join: Spark broadcasts by stored size, and unpacked bitmaps can be far larger.
    unpacked_df = bitmaps.select(
        *DOCUMENT_KEY, "n_dropped", unpacked.alias(words_col)
    ).hint("merge")
    text = frames.sanitized_text()

    def is_kept(_: Column, position: Column) -> Column:
        word = coalesce(get(words_col, shiftright(position, 6)), expr(_KEEP_ALL))
        return bit_get(word, position % 64) == 1

    filtered_text = array_join(F.filter(_split_lines(text), is_kept), "\n")
    return (
        frames.join_on_document_key(docs, unpacked_df)
        .withColumns(
            {
                "n_lines": size(_split_lines(text)).cast("long"),
                "n_dropped": coalesce("n_dropped", lit(0)),
                "text": when(col(words_col).isNull(), text).otherwise(filtered_text),
            }
        )
        .drop(words_col)
    )


def find_repeated_occurrences(
    docs: DataFrame, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """Return the distinct ``doc_id``, ``text_hash`` and ``line`` hash of all repeated lines."""
    repeated = _find_repeated(
        materialize(_hashed_lines(docs, min_length)), min_documents
    )
    return repeated.selectExpr(*DOCUMENT_KEY, "hash_high AS line").distinct()


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _hashed_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return one row per line whose key meets ``min_length``, with a 128-bit hash of the key."""
    split = docs.select(
        *frames.document_key(), _split_lines(frames.sanitized_text()).alias("lines")
    )
    lines = split.select(
        *DOCUMENT_KEY, posexplode_outer("lines").alias("position", "line")
    )
    trimmed = lines.withColumn("line", btrim("line", lit(WHITE_SPACE)))
    # On ASCII text, lower is equivalent to translate and much faster.
    key = when(octet_length("line") == length("line"), lower("line")).otherwise(
        translate("line", UPPER_CASE, UPPER_CASE.lower())
    )
    normalized = trimmed.filter(length("line") >= min_length).withColumn("line", key)
    return normalized.select(
        xxhash64("line").alias("hash_high"),
        xxhash64(lit(1), "line").alias("hash_low"),
        *DOCUMENT_KEY,
        "position",
    )


def _find_repeated(lines: DataFrame, min_documents: int) -> DataFrame:
    """Filter materialized lines to keys meeting ``min_documents``, with one ``is_first`` per key."""
    is_repeated = col("documents") >= min_documents
    partial_counts = _count_within_parts(_salt_hot_bands(lines)).filter(
        is_repeated | col("part").isNotNull()
    )
    return _merge_across_parts(materialize(partial_counts), is_repeated).filter(
        is_repeated
    )


def _find_repeated_excluding_copies(
    lines: DataFrame, min_documents: int, copies: DataFrame
) -> DataFrame:
    copy_flags = frames.broadcast_if_small(
        copies.select(*DOCUMENT_KEY, lit(True).alias("is_copy"))
    )
    flagged = materialize(lookup_join(lines, copy_flags, DOCUMENT_KEY))
    repeated = _find_repeated(
        flagged.filter("is_copy IS NULL").drop("is_copy"), min_documents
    )
    repeated_keys = materialize(repeated.filter("is_first").select(*_HASH_COLUMNS))
    copy_matches = frames.look_up(
        flagged.filter("is_copy"), repeated_keys, list(_HASH_COLUMNS), DOCUMENT_KEY
    )
    return repeated.select(*lines.columns, "is_first").union(
        copy_matches.select(*lines.columns, lit(False))
    )


def _salt_hot_bands(lines: DataFrame) -> DataFrame:
    """Add a ``part`` salt: derived from the document key in hot hash bands, and null elsewhere.

    At most ``_PARTS_PER_RANGE`` bands per range partition can be hot, which bounds the broadcast.
    """
    n_partitions = frames.shuffle_partitions(lines.sparkSession)
    lines_per_part = lines.count() // (n_partitions * _PARTS_PER_RANGE) + 1
    banded = lines.withColumn(
        "band", pmod("hash_high", lit(n_partitions * _BANDS_PER_RANGE))
    )
    salt_counts = banded.groupBy("band").agg(
        ceil(count("*") / lines_per_part).alias("parts")
    )
    joined = banded.join(broadcast(salt_counts.filter("parts > 1")), "band", "left")
    return joined.select(
        *lines.columns, pmod(xxhash64(*DOCUMENT_KEY), "parts").alias("part")
    )


def _count_within_parts(lines: DataFrame) -> DataFrame:
    """Compute ``is_first`` and the distinct ``documents`` count per hash and salt."""
    partition_cols = [*_HASH_COLUMNS, "part"]
    order_cols = [*DOCUMENT_KEY, "position"]
    window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    document_key = struct(*DOCUMENT_KEY)
    flag_cols = {
        "is_first": row_number().over(window) == 1,
        "opens_document": ~document_key.eqNullSafe(lag(document_key).over(window)),
    }
    return (
        lines.repartitionByRange(*partition_cols)
        .sortWithinPartitions(*partition_cols, *order_cols)
        .withColumns(flag_cols)
        .withColumn(
            "documents",
            count_if("opens_document").over(Window.partitionBy(*partition_cols)),
        )
        .drop("opens_document")
    )


def _merge_across_parts(partial_counts: DataFrame, is_repeated: Column) -> DataFrame:
    """Finalize ``is_first`` and ``documents`` for lines whose result depends on other salted parts.

    A part that meets the threshold on its own shuffles only its first line, which avoids a hot key.
    """
    needs_merge = col("part").isNotNull() & (col("is_first") | ~is_repeated)
    hash_window = Window.partitionBy(*_HASH_COLUMNS)
    merged_cols = {
        "is_first": row_number().over(hash_window.orderBy(*DOCUMENT_KEY, "position"))
        == 1,
        "documents": F.sum(when(col("is_first"), col("documents"))).over(hash_window),
    }
    return partial_counts.filter(~needs_merge).union(
        partial_counts.filter(needs_merge).withColumns(merged_cols)
    )


def _encode_bitmaps(dropped_lines: DataFrame) -> DataFrame:
    words = dropped_lines.groupBy(
        *DOCUMENT_KEY, shiftright("position", 6).alias("place")
    ).agg(expr("~bit_or(shiftleft(1L, position % 64))").alias("bits"))
    words_by_doc = words.groupBy(*DOCUMENT_KEY).agg(
        expr("sum(bit_count(~bits))").alias("n_dropped"),
        sort_array(collect_list(struct("place", "bits"))).alias("words"),
    )

    def gap_encode(word: Column, index: Column) -> Column:
        previous = coalesce(get("words", index - 1)["place"], lit(-1))
        return struct(
            (word["place"] - previous - 1).alias("skipped"), word["bits"].alias("bits")
        )

    bitmap = transform("words", gap_encode).alias("keep_bitmap")
    return words_by_doc.select(*DOCUMENT_KEY, "n_dropped", bitmap)
