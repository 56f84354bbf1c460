"""Detect documents that leak benchmark items, even when their passages are reordered.

Texts are compared as tokens: words without case or punctuation, or single letters in scripts that
are written without spaces. ``seed_join`` generates candidate document-item pairs from shared seeds.
If those seeds could cover enough of an item, greedy string tiling computes the actual coverage: the
longest common passage is marked on both sides, then the longest among the remaining unmarked
tokens, and so on.

The corpus is scanned twice regardless of benchmark size: once for its seeds and once for the
candidate texts. No items are collected to the driver.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
)

from wardway.llm import frames
from wardway.llm.arrays import RollingHash, offsets_from_sizes, find
from wardway.llm.frames import DOCUMENT_KEY
from wardway.llm.seed_join import Tokenizer, candidate_pairs
from wardway.session import (
    materialize,
    scratch_scope,
    pickle_module_by_value,
    task_count,
)

pickle_module_by_value(__name__)

_LEAK_FIELDS = (
    "leaks array<struct<item_id:long, coverage:double,"
    " tiles:array<struct<start:int, end:int, item_word:int, words:int>>>>"
)
# Maximum number of candidate items compared with a document in one batch.
_ITEMS_PER_BATCH = 256
_PAIRS_PER_TASK = 50_000


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = 4,
    min_coverage: float = 0.5,
    min_item_tokens: int = 1,
    filter_bytes: int = 32 << 20,
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) that it leaks.

    An item is leaked when non-overlapping common passages of at least ``min_match`` tokens cover at
    least ``min_coverage`` of its tokens. Items shorter than ``min_match`` must match in full. An
    item quoted verbatim is therefore always found, unless it is null or has no letter or digit.
    Ties between equally long passages are broken by position in the item, then in the document.
    Duplicate rows on either side produce a single pair.

    Args:
        min_item_tokens: Increase to skip short items such as 'Yes', which many documents contain.
        filter_bytes: Size limit for the broadcast seed filter. Does not affect the result.

    Returns:
        ``doc_id``, ``text_hash``, ``item_id``, ``coverage`` and the ``tiles``, longest first. Each
        tile has its ``start`` and ``end`` as code point offsets in the document, the index of its
        first token in the item, and its token count.
    """
    if min(min_match, min_item_tokens) < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "matches and items need a token, and the coverage must be in (0, 1]"
        )
    tokenizer = Tokenizer()
    with scratch_scope(docs.sparkSession) as keep_result:
        items = frames.annotate(
            benchmark.select(col("item_id").cast("long"), "text").distinct(),
            partial(tokenizer.describe_items, min_match),
            "tokens binary, n_tokens int, width int, seeds array<long>",
        ).filter(col("n_tokens") >= min_item_tokens)
        items = materialize(
            items.drop("text").withColumn("item", monotonically_increasing_id())
        )
        pairs = candidate_pairs(docs, items, tokenizer, min_coverage, filter_bytes)
        tiled = frames.annotate(
            _join_candidate_texts(pairs, docs),
            partial(_tile_block, tokenizer, min_coverage),
            _LEAK_FIELDS,
            source=struct(frames.sanitized_text().alias("text"), "items"),
        )
        return keep_result(tiled.select(*DOCUMENT_KEY, inline("leaks")).distinct())


def contamination_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, max ``coverage`` (or 0) and ``n_items`` per document."""
    leak_stats = leaks.groupBy(struct(*DOCUMENT_KEY).alias("key")).agg(
        F.max("coverage").alias("coverage"), count("*").alias("n_items")
    )
    keys = docs.select(struct(*frames.document_key()).alias("key"))
    report = keys.join(leak_stats, "key", "left").fillna(0, ["coverage", "n_items"])
    return report.selectExpr(
        "key.doc_id", "n_items > 0 AS contaminated", "coverage", "n_items"
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Filter out documents that have a leak, preserving all columns."""
    leaked_col = frames.unused_name("leaked")
    keys = leaks.select(*DOCUMENT_KEY, lit(True).alias(leaked_col)).distinct()
    flagged = frames.join_on_document_key(docs, frames.broadcast_if_small(keys))
    return flagged.filter(col(leaked_col).isNull()).drop(leaked_col)


def greedy_tiles(
    item: np.ndarray, text: np.ndarray, min_match: int
) -> list[tuple[int, int, int]]:
    """Greedily tile two token hash sequences, returning (item start, text start, length) tuples.

    The longest remaining match length is found by binary search over Karp-Rabin rolling hashes, so
    repetitive texts cost no more than others. Matches are verified token by token before marking.
    """
    seqs = _TilingSequence(item), _TilingSequence(text)
    tiles, max_length = [], min(len(item), len(text))

    def find_matches(length: int) -> Iterator[tuple[int, np.ndarray]]:
        (item_pos, item_hashes), (text_pos, text_hashes) = (
            s.free_windows(length) for s in seqs
        )
        for i in find(np.sort(text_hashes), item_hashes)[0]:
            yield int(item_pos[i]), text_pos[text_hashes == item_hashes[i]]

    while max_length >= min_match:
        length, probe = min_match - 1, max_length
        while length < max_length:
            if next(find_matches(probe), None):
                length = probe
            else:
                max_length = probe - 1
            probe = (length + max_length + 1) // 2
        for item_start, text_starts in (
            find_matches(length) if length >= min_match else ()
        ):
            item_span = slice(item_start, item_start + length)
            for text_start in (
                text_starts.tolist() if seqs[0].is_free(item_span) else ()
            ):
                text_span = slice(text_start, text_start + length)
                if seqs[1].is_free(text_span) and np.array_equal(
                    item[item_span], text[text_span]
                ):
                    seqs[0].marked[item_span] = seqs[1].marked[text_span] = True
                    tiles.append((item_start, text_start, length))
                    break
        max_length = length - 1
    return tiles


class _TilingSequence:
    """A token sequence being tiled, with a mask of the tokens already covered by tiles."""

    def __init__(self, tokens: np.ndarray):
        self.marked = np.zeros(len(tokens), bool)
        self._hashes = RollingHash(tokens)

    def is_free(self, span: slice) -> bool:
        return not self.marked[span].any()

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        marked_cumsum = offsets_from_sizes(self.marked)
        starts = np.flatnonzero(marked_cumsum[length:] == marked_cumsum[:-length])
        return starts, self._hashes.windows(length)[starts]


def _join_candidate_texts(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each candidate document's ``text`` to its candidate ``items``, one row per batch."""
    num_tasks = task_count(docs.sparkSession, pairs.count(), _PAIRS_PER_TASK)
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("item"))
    batches = (
        pairs.withColumn("key", struct(*DOCUMENT_KEY))
        .repartition(num_tasks, "key")
        .withColumn("batch", ceil(row_number / _ITEMS_PER_BATCH))
        .groupBy("key", "batch")
        .agg(collect_list(struct("item_id", "tokens", "width")).alias("items"))
    )
    keys = materialize(pairs.select(struct(*DOCUMENT_KEY).alias("key")).distinct())
    texts = docs.select(struct(*frames.document_key()).alias("key"), "text")
    texts = texts.join(frames.broadcast_if_small(keys), "key", "semi").repartition(
        num_tasks, "key"
    )
    return texts.join(batches.hint("merge"), "key").select("key.*", "text", "items")


def _tile_block(
    tokenizer: Tokenizer, min_coverage: float, block: pa.StructArray
) -> dict:
    texts, batches = block.flatten()
    chars, words = tokenizer.split(texts)

    def find_row_leaks(row: int, items: list[dict]) -> Iterator[tuple]:
        span = slice(*words.hashes.bounds[row : row + 2])
        starts = words.starts[span] - chars.bounds[row]
        ends = words.ends[span] - chars.bounds[row]
        for item in items:
            tokens = np.frombuffer(item["tokens"], np.uint64)
            tiles = greedy_tiles(tokens, words.hashes[row], item["width"])
            coverage = sum(n for _, _, n in tiles) / len(tokens)
            if coverage >= min_coverage:
                matches = [
                    (starts[i], ends[i + n - 1], item_pos, n)
                    for item_pos, i, n in tiles
                ]
                yield item["item_id"], coverage, matches

    return {
        "leaks": [
            list(find_row_leaks(*args)) for args in enumerate(batches.to_pylist())
        ]
    }
