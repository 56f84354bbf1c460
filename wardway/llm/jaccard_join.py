"""Exact Jaccard similarity self-join on the documents' word shingle sets, with no false negatives.

Intersection sizes are the entries of the product of the document-by-shingle incidence matrix with
its transpose. Bounds derived from the set sizes prune most of that product:

1. ``shingles.prefilter_unique_docs`` drops rows with too many unique shingles, which is most rows.
2. Identical rows are deduplicated, and columns with a single entry are dropped.
3. Similar rows are grouped into blocks of bounded size. Two blocks form a tile only if they pass
   the length filter (compatible sizes) and the prefix filter (they share one of their rows' rarest
   columns), as similar rows must.
4. When even the rarest columns are frequent, as in numeric tables, nearly all block pairs pass.
   High-fanout blocks are therefore grouped into packs that compare ``set_sketches`` of their rows,
   and two blocks form a tile only if the sketches cannot rule out all of their row pairs.
5. Each tile accumulates its overlap counts and discards the pairs below the threshold.

A cluster of n near duplicates is split into blocks like any other rows, and its tiles are spread
across tasks. Counting or listing its O(n^2) links (similar pairs) takes O(n^2) tiles. If only the
connected components are needed, O(n) tiles first connect as much of each cluster as they can, and
no further tiles are generated between rows that are already connected.

Shingles are compared by 64-bit hashes. A null text or one without words has an empty set and
matches nothing. Every row is a document, so duplicate rows match each other.
"""

import hashlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    greatest,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    xxhash64,
)

from wardway.llm import block_product, frames, set_sketches
from wardway.llm.arrays import Ragged
from wardway.llm.components import connected_components
from wardway.llm.frames import DOCUMENT_KEY
from wardway.llm.shingles import Similarity, prefilter_unique_docs, shingle_sets
from wardway.llm.texts import text_blocks
from wardway.operators.ordered import with_preceding_aggregate
from wardway.session import materialize, scratch_scope, pickle_module_by_value

pickle_module_by_value(__name__)

BLOCK_ROWS = 512
# A row with more entries than this counts as multiple rows towards the block size.
_ENTRIES_PER_ROW = 512
# An anchor whose rows fill more blocks than this is hot, and worth connecting in a pre-pass.
_HOT_ANCHOR_BLOCKS = 8
# Maximum number of blocks that can share a column and still be paired directly.
_LOW_FANOUT_BLOCKS = 8
# A sketch takes at most a sixteenth of its row's bytes, so a pack is no larger than a full block.
_BLOCKS_PER_PACK = 16
# A stored row can be a whole 2 MB block, so the default batch size of 4,096 rows is too large.
_SPARK_CONF = frames.SHUFFLE_CLEANUP_CONF | {
    "spark.sql.parquet.columnarReaderBatchSize": "64"
}


def near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    count_links: bool = True,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    ``component_id`` is the smallest id in the document's connected component, and is null only if
    all ids in the component are. ``n_links`` counts the other documents that are similar to it, and
    is omitted if ``count_links`` is false. Other columns are not returned.
    """
    with _build_incidence_matrix(
        docs, similarity, block_rows, every_link=count_links
    ) as (matrix, persist):
        unique_docs = matrix.screened.filter("is_alone").selectExpr(
            "doc_id", "size AS n_shingles", "doc_id AS component_id", "0L AS n_links"
        )
        candidate_docs = _grouped_members(matrix, similarity).selectExpr(
            "doc_id", "size", "coalesce(leader.doc_id, doc_id)", "coalesce(n_links, 0)"
        )
        groups = unique_docs.union(candidate_docs)
        return persist(groups if count_links else groups.drop("n_links"))


def similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity(), block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return ``doc_id``, ``other_id``, ``overlap`` and ``jaccard`` for each pair of similar sets.

    Only distinct sets are paired, each represented by the smallest id among its documents.
    ``doc_id`` is the smaller id of the pair.
    """
    with _build_incidence_matrix(docs, similarity, block_rows, every_link=True) as (
        matrix,
        persist,
    ):
        list_links = partial(block_product.list_links, similarity)
        links = frames.map_batches(matrix.tiles, list_links, block_product.LINK_FIELDS)
        for side in ("one", "other"):
            ids = matrix.sets.selectExpr(
                f"node AS {side}", f"first.doc_id AS {side}_id"
            )
            links = links.join(ids, side)
        pairs = links.withColumn("ids", expr("array_sort(array(one_id, other_id))"))
        return persist(
            pairs.selectExpr("ids[0] doc_id", "ids[1] other_id", "overlap", "jaccard")
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Deduplicate documents, keeping the full row with the smallest id in each connected component.

    Null ids sort last, and ties are broken by text hash. Among rows with the same id and text, an
    arbitrary one is kept.
    """
    keep_col = frames.unused_name("stays")
    decisions = _dedup_decisions(docs, similarity, block_rows).withColumnRenamed(
        "stays", keep_col
    )
    flagged = frames.join_on_document_key(docs, frames.broadcast_if_small(decisions))
    deduped = flagged.filter(col(keep_col).isNull())
    if not decisions.filter(keep_col).isEmpty():
        deduped = deduped.union(
            flagged.filter(keep_col).dropDuplicates(["doc_id", "text"])
        )
    return deduped.drop(keep_col)


def _dedup_decisions(
    docs: DataFrame, similarity: Similarity, block_rows: int
) -> DataFrame:
    """Return each ``DOCUMENT_KEY`` with rows to drop. ``stays`` is true if one row is kept."""
    with _build_incidence_matrix(docs, similarity, block_rows, every_link=False) as (
        matrix,
        persist,
    ):
        linked = _grouped_members(matrix, similarity).filter("n_links > 0")
        is_canonical = expr(
            "any(leader.doc_id <=> doc_id AND leader.text_hash = text_hash)"
        )
        decisions = linked.groupBy(*DOCUMENT_KEY).agg(
            is_canonical.alias("stays"), count("*").alias("rows")
        )
        return persist(decisions.filter("rows > 1 OR NOT stays").drop("rows"))


@dataclass(frozen=True)
class _IncidenceMatrix:
    """Prefilter results for all ids, candidate documents, their distinct sets and pending tiles.

    ``done`` holds the tile summaries from the hot-anchor pre-pass, if it ran.
    """

    screened: DataFrame
    members: DataFrame
    sets: DataFrame
    tiles: DataFrame
    done: DataFrame | None


@contextmanager
def _build_incidence_matrix(
    docs: DataFrame, similarity: Similarity, block_rows: int, every_link: bool
) -> Iterator[tuple[_IncidenceMatrix, Callable[[DataFrame], DataFrame]]]:
    """Yield the matrix, built in scratch tables, and a function to persist results beyond them."""
    spark = docs.sparkSession
    with frames.configured(spark, _SPARK_CONF), scratch_scope(spark) as persist:
        prefiltered = materialize(prefilter_unique_docs(docs, similarity))
        members = materialize(_build_members(docs, prefiltered, similarity))
        sets = materialize(_distinct_sets(members))
        with scratch_scope(spark) as persist_to_outer:
            rows = materialize(_rows_with_shared_columns(sets, similarity))
            parts, prepass_summaries = materialize(_parts(rows, block_rows)), None
            hot_anchors = parts.filter(col("parts") > _HOT_ANCHOR_BLOCKS)
            if not every_link and not hot_anchors.isEmpty():
                prepass_summaries = persist_to_outer(
                    _summaries(_spanning_tiles(rows, hot_anchors), similarity)
                )
                rows = materialize(
                    _with_known_groups(rows, prepass_summaries, block_rows)
                )
                parts = materialize(_parts(rows, block_rows))
            blocks = persist_to_outer(
                _with_prefix_columns(_build_blocks(rows, parts, "left"), similarity)
            )
        tiles = _candidate_tiles(blocks, similarity, block_rows)
        yield _IncidenceMatrix(
            prefiltered, members, sets, tiles, prepass_summaries
        ), persist


def _build_members(
    docs: DataFrame, prefiltered: DataFrame, similarity: Similarity
) -> DataFrame:
    candidate_ids = prefiltered.filter("NOT is_alone").selectExpr("doc_id AS open_id")
    rows = docs.select(frames.document_id(), "text")
    rows = rows.join(
        frames.broadcast_if_small(candidate_ids),
        expr("doc_id <=> open_id"),
        "left_semi",
    )
    return frames.map_batches(
        rows.select(*frames.document_key(), frames.sanitized_text().alias("text")),
        partial(_add_shingle_sets, similarity.words),
        "doc_id long, text_hash long, size long, digest binary, sketch binary,"
        " shingles array<long>",
    )


def _add_shingle_sets(
    words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch["text"]):
            sets = shingle_sets(batch["text"][block], words)
            digests = [
                hashlib.sha256(sets[row]).digest()[:16] for row in range(len(sets))
            ]
            shingles = Ragged(sets.values.view(np.int64), sets.bounds).to_list()
            keys = {name: batch[name][block] for name in DOCUMENT_KEY}
            sketches = set_sketches.build_sketches(sets).to_binary()
            metadata = {"size": sets.sizes, "digest": digests, "sketch": sketches}
            yield pa.record_batch(keys | metadata | {"shingles": shingles})


def _distinct_sets(members: DataFrame) -> DataFrame:
    sort_key = struct(col("doc_id").isNull().alias("no_id"), *DOCUMENT_KEY)
    return (
        members.filter("size > 0")
        .groupBy("digest", "size")
        .agg(
            count("*").alias("copies"),
            F.min(sort_key).alias("first"),
            *[any_value(name).alias(name) for name in ("sketch", "shingles")],
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _rows_with_shared_columns(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the rows with enough shared ``columns``, rarest first, and an ``anchor`` blocking key.

    The anchor is the smallest column whose frequency is close to the row's median. This skips both
    one-off edits and boilerplate, so near duplicates usually have the same anchor.
    """
    entries = sets.select("node", explode("shingles").alias("shingle"))
    frequencies = materialize(entries.groupBy("shingle").count().filter("count > 1"))
    ordered = (
        frames.salted_join(
            entries, frequencies, ["shingle"], ["node"], counts=frequencies
        )
        .withColumnRenamed("count", "height")
        # A node has no more entries than its text has words, so there are no hot keys here.
        .repartition("node")
        .groupBy("node")
        .agg(sort_array(collect_list(struct("height", "shingle"))).alias("entries"))
        .selectExpr("*", "entries[size(entries) div 2].height AS middle")
    )
    near_median = (
        "filter(entries, e -> e.height * 2 > middle AND e.height < middle * 2)"
    )
    anchor = f"array_min({near_median}.shingle) AS anchor"
    return (
        ordered.selectExpr(
            "node", "entries.shingle AS columns", anchor, "bigint(NULL) AS known"
        )
        .join(sets.select("node", "copies", "size", "sketch"), "node")
        .filter(f"size(columns) >= {similarity.least_overlap('size')}")
    )


def _parts(rows: DataFrame, block_rows: int) -> DataFrame:
    """Return the anchors whose rows exceed one block, with the number of ``parts`` they need."""
    weight = greatest(size("columns") / _ENTRIES_PER_ROW, lit(1))
    parts = rows.groupBy("anchor").agg(ceil(F.sum(weight) / block_rows).alias("parts"))
    return parts.filter("parts > 1")


def _build_blocks(rows: DataFrame, parts: DataFrame, how: str) -> DataFrame:
    """Group rows into blocks. An inner join keeps only the rows whose anchor is in ``parts``."""
    return (
        rows.join(parts, "anchor", how)
        .withColumn("part", expr("pmod(xxhash64(node), coalesce(parts, 1))"))
        .withColumn("block", xxhash64("anchor", "part"))
        .repartition("block")
        .groupBy("block")
        .agg(
            collect_list(struct("node", "copies", "size", "columns")).alias("rows"),
            collect_list(struct("size", "sketch")).alias("outlines"),
            *[F.min(name).alias(name) for name in ("anchor", "part", "known")],
        )
    )


def _spanning_tiles(rows: DataFrame, hot_anchors: DataFrame) -> DataFrame:
    """Return tiles that connect the blocks of each hot anchor in a binary tree."""
    blocks = materialize(_build_blocks(rows, hot_anchors, "inner"))
    tree_edges = blocks.filter("part > 0").selectExpr(
        "block", "xxhash64(anchor, part div 2)"
    )
    return _join_block_rows(tree_edges, blocks)


def _with_known_groups(
    rows: DataFrame, summaries: DataFrame, block_rows: int
) -> DataFrame:
    """Mark the rows of each large component found so far as ``known`` and block them separately."""
    roots = connected_components(summaries.filter("node != parent"))
    large_components = materialize(
        roots.groupBy("root").count().filter(col("count") >= block_rows)
    )
    marked = rows.join(
        roots.join(large_components, "root", "left_semi"), "node", "left"
    )
    blocking_cols = {"known": col("root"), "anchor": xxhash64("anchor", "root")}
    return marked.withColumns(blocking_cols).drop("root")


def _with_prefix_columns(blocks: DataFrame, similarity: Similarity) -> DataFrame:
    """Add each block's range of set sizes and its columns for prefix filtering.

    If two rows are similar, their rarest shared column is in the smaller row's index prefix
    (``offered``) and in the larger row's probe prefix (``sought``).
    """

    def build_prefix_expr(min_overlap: Callable[[str], str]) -> str:
        length = f"greatest(int(size(r.columns) - {min_overlap('r.size')} + 1), 0)"
        return f"array_distinct(flatten(transform(rows, r -> slice(r.columns, 1, {length}))))"

    return blocks.selectExpr(
        "*",
        "array_min(rows.size) AS smallest",
        "array_max(rows.size) AS largest",
        f"{build_prefix_expr(similarity.least_overlap_with_larger)} AS offered",
        f"{build_prefix_expr(similarity.least_overlap)} AS sought",
    )


def _candidate_tiles(
    blocks: DataFrame, similarity: Similarity, block_rows: int
) -> DataFrame:
    """Return the ``left`` and ``right`` rows of each tile that may hold a link not yet implied."""
    postings = _build_postings(blocks)
    pack_rows = _BLOCKS_PER_PACK * block_rows
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("count"), F.min("block").alias("hub")
    )
    frequent = materialize(shingle_stats.filter(col("count") > _LOW_FANOUT_BLOCKS))
    postings = frames.salted_join(
        postings, frequent, ["shingle"], ["block"], "left", counts=frequent
    )
    pairs = _distinct_pairs(
        _candidate_block_pairs(postings.filter("hub IS NULL"), similarity)
    )

    # Packing only helps if a block's fanout exceeds the number of packs it could be compared with.
    max_fanout = max(_LOW_FANOUT_BLOCKS, blocks.count() // pack_rows)
    endpoints = pairs.selectExpr(
        "explode(array(one, other)) block", "least(one, other) hub", "1 weight"
    )
    endpoints = endpoints.union(
        postings.dropna(subset="hub").select("block", "hub", lit(max_fanout + 1))
    )
    fanouts = endpoints.groupBy("block").agg(
        F.min("hub").alias("hub"), F.sum("weight").alias("weight")
    )
    high_fanout = materialize(fanouts.filter(col("weight") > max_fanout).drop("weight"))
    if not high_fanout.isEmpty():
        packs = materialize(
            _build_sketch_packs(blocks.join(high_fanout, "block"), pack_rows)
        )
        low_fanout_left, low_fanout_right = (
            pairs.join(high_fanout, expr(f"block = {side}"), "anti")
            for side in pairs.columns
        )
        pairs = _distinct_pairs(
            low_fanout_left.union(low_fanout_right).union(
                _similar_block_pairs(packs, similarity)
            )
        )
    return _with_diagonal(pairs, blocks)


def _build_postings(blocks: DataFrame) -> DataFrame:
    """Return a row per block and probe column. ``party`` is the known component, else the block."""
    group_key = "IF(known IS NULL, block, xxhash64('group', known)) AS party"
    columns = "posexplode(array_union(offered, sought)) AS (place, shingle)"
    postings = blocks.selectExpr(
        "block", group_key, "smallest", "largest", "size(offered) few", columns
    )
    return postings.withColumn("is_offered", expr("place < few")).drop("place", "few")


def _candidate_block_pairs(
    postings: DataFrame, similarity: Similarity, by_party: bool = False
) -> DataFrame:
    """Return the block pairs that differ in ``party`` and pass the length and prefix filters.

    ``by_party`` joins on the distinct ``party`` values first, which avoids pairing all the blocks
    within a large component.
    """
    index = postings.filter("is_offered").selectExpr(
        "shingle",
        "block AS one",
        "party AS own_party",
        "smallest AS least",
        "largest AS most",
    )
    if by_party:
        index = index.join(
            materialize(postings.select("shingle", "party").distinct()), "shingle"
        )
    matches = index.join(postings, ["shingle", "party"] if by_party else "shingle")
    length_filter = (
        f"least <= largest AND most >= {similarity.least_overlap('smallest')}"
    )
    return matches.filter(f"own_party != party AND {length_filter}").selectExpr(
        "one", "block other"
    )


def _build_sketch_packs(blocks: DataFrame, pack_rows: int) -> DataFrame:
    """Group the blocks' sketches into packs per known component, ordered by ``hub`` and then size.

    The hub is the smallest block id that a block matches, so packs of unrelated blocks rarely need
    to be compared.
    """
    weights = f"transform(outlines, o -> greatest(o.size, {_ENTRIES_PER_ROW}))"
    weight = expr(f"aggregate({weights}, 0L, (total, each) -> total + each)")
    order = ["known", "hub", "largest", "block"]
    pack_id = f"xxhash64(coalesce(before, 0) div {pack_rows * _ENTRIES_PER_ROW}, known)"
    return (
        with_preceding_aggregate(
            blocks.drop("rows"), [], order, F.sum, weight, "before"
        )
        .withColumn("pack", expr(pack_id))
        .groupBy("pack", "known")
        .agg(
            collect_list(struct("block", "outlines.size", "outlines.sketch")).alias(
                "rows"
            ),
            F.min("smallest").alias("smallest"),
            F.max("largest").alias("largest"),
            *[
                array_distinct(flatten(collect_list(name))).alias(name)
                for name in ("offered", "sought")
            ],
        )
        .withColumnRenamed("pack", "block")
    )


def _similar_block_pairs(packs: DataFrame, similarity: Similarity) -> DataFrame:
    pairs = _distinct_pairs(
        _candidate_block_pairs(_build_postings(packs), similarity, by_party=True)
    )
    tiles = _with_diagonal(pairs, packs)
    compare = partial(set_sketches.close_blocks, similarity)
    return frames.map_batches(tiles, compare, set_sketches.PAIR_FIELDS).filter(
        "one != other"
    )


def _distinct_pairs(pairs: DataFrame) -> DataFrame:
    ordered = pairs.selectExpr(
        "least(one, other) AS a", "greatest(one, other) AS b"
    ).distinct()
    # Assign sides by hash so that a hot anchor's tiles are spread evenly across its blocks.
    keep_order = "pmod(xxhash64(a, b), 2) = 0"
    return materialize(
        ordered.selectExpr(
            f"IF({keep_order}, a, b) one", f"IF({keep_order}, b, a) other"
        )
    )


def _with_diagonal(pairs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return a tile per block pair, plus a diagonal tile per block not known to be connected."""
    diagonal = blocks.filter("size(rows) > 1 AND known IS NULL").selectExpr(
        "rows AS `left`"
    )
    return _join_block_rows(pairs, blocks).unionByName(
        diagonal, allowMissingColumns=True
    )


def _join_block_rows(pairs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Replace pairs of block ids with the ``left`` and ``right`` rows of those blocks."""
    tiles = pairs = pairs.toDF("left_block", "right_block")
    for side in ("left", "right"):
        contents = blocks.selectExpr(f"block AS {side}_block", f"rows AS `{side}`")
        contents = contents.join(pairs, f"{side}_block", "semi")
        # Force a sort-merge join: its shuffle spreads the tiles across tasks even with few pairs.
        tiles = tiles.join(contents.hint("merge"), f"{side}_block")
    return tiles.select("left", "right")


def _summaries(tiles: DataFrame, similarity: Similarity) -> DataFrame:
    summarise = partial(block_product.summarise, similarity)
    return frames.map_batches(tiles, summarise, block_product.SUMMARY_FIELDS)


def _grouped_members(matrix: _IncidenceMatrix, similarity: Similarity) -> DataFrame:
    """Return the members with ``n_links`` and their component's ``leader``, null for empty sets."""
    summaries = materialize(_summaries(matrix.tiles, similarity))
    if matrix.done is not None:
        summaries = summaries.union(matrix.done)
    roots = connected_components(summaries.filter("node != parent"))
    link_counts = summaries.groupBy("node").agg(F.sum("links").alias("links"))
    sets = materialize(
        matrix.sets.join(roots, "node", "left")
        .join(link_counts, "node", "left")
        .selectExpr(
            "digest",
            "first",
            "coalesce(root, node) AS root",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
    )
    canonical_docs = materialize(
        sets.groupBy("root").agg(F.min("first").alias("leader"))
    )
    groups = sets.join(canonical_docs, "root").select("digest", "leader", "n_links")
    return matrix.members.drop("shingles").join(groups, "digest", "left")
