"""Find document and benchmark item pairs whose shared seeds could meet a coverage threshold.

A seed is a token n-gram. A single pass over the corpus prefilters seeds with a size-bounded Bloom
filter, and the remaining seeds are joined to the items' seeds. Seeds with a high document frequency,
such as boilerplate, are excluded from the join whenever the item's other seeds are sufficient.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    collect_set,
    explode,
    expr,
    posexplode,
    sort_array,
    struct,
)

from wardway.llm import frames
from wardway.llm.arrays import (
    Ragged,
    RollingHash,
    hash_spans,
    mix64,
    ragged_arange,
    window_starts,
)
from wardway.llm.frames import DOCUMENT_KEY
from wardway.llm.texts import Words, code_points, case_folding_table, append_newlines
from wardway.session import materialize, pickle_module_by_value

pickle_module_by_value(__name__)

# Scripts written without spaces: (first code point, last code point, approx. letters per word).
UNSPACED_SCRIPTS = {
    "Thai, Lao, Tibetan and Myanmar": (0x0E00, 0x109F, 3),
    "Khmer": (0x1780, 0x17FF, 3),
    "Han, Kana and Yi": (0x2E80, 0xA4CF, 1),
    "Han for compatibility": (0xF900, 0xFAFF, 1),
    "narrow Katakana": (0xFF66, 0xFF9F, 1),
    "rare Han": (0x20000, 0x3FFFF, 1),
}
# Seeds with a document frequency at or below this threshold are always joined.
RARE_SEED_THRESHOLD = 16

# Each seed sets three bits in one Bloom filter word, selected by the hash bits at these offsets.
_BIT_OFFSETS = (46, 52, 58)


class Tokenizer:
    """Splits text into case-folded words without punctuation, and unspaced scripts into letters."""

    def __init__(self):
        self._folding = case_folding_table()
        self._letters_per_word = np.zeros(len(self._folding), np.uint8)
        for first, last, letters_per_word in UNSPACED_SCRIPTS.values():
            self._letters_per_word[first : last + 1] = letters_per_word

    def split(self, block: pa.Array) -> tuple[Ragged, Words]:
        """Return the code points and tokens of each text."""
        chars = code_points(append_newlines(block))
        folded = self._folding.take(chars.values)
        in_token = folded != 0
        is_spaced = in_token & (self._letters_per_word.take(chars.values) == 0)
        has_next = np.append(is_spaced[:-1] & is_spaced[1:], False)
        starts, last_indices = (
            np.flatnonzero(in_token & ~mask)
            for mask in (np.roll(has_next, 1), has_next)
        )
        hashes = hash_spans(folded, starts, last_indices + 1)
        return chars, Words(
            Ragged(hashes, starts.searchsorted(chars.bounds)), starts, last_indices + 1
        )

    def describe_items(self, min_match: int, block: pa.Array) -> dict:
        """Return each item's packed ``tokens``, token count, minimum match width and ``seeds``."""
        chars, words = self.split(block)
        tokens = words.hashes
        weighted_sizes = tokens.sums(
            np.maximum(self._letters_per_word[chars.values[words.starts]], 1)
        )
        widths = np.minimum(
            min_match * weighted_sizes // np.maximum(tokens.sizes, 1), tokens.sizes
        )
        starts = ragged_arange(
            tokens.bounds[:-1], np.where(widths, tokens.sizes - widths + 1, 0)
        )
        ends = starts.values + np.repeat(widths, starts.sizes)
        seeds = mix64(RollingHash(tokens.values).spans(starts.values, ends)).view(
            np.int64
        )
        return {
            "tokens": tokens.to_binary(),
            "n_tokens": tokens.sizes.astype(np.int32),
            "width": widths.astype(np.int32),
            "seeds": Ragged(seeds, starts.bounds).to_list(),
        }


@dataclass(frozen=True)
class SeedFilter:
    """A Bloom filter of seeds. Undersizing it adds false positives but never false negatives."""

    words: np.ndarray

    @staticmethod
    def of(seeds: DataFrame, size_bytes: int) -> "SeedFilter":
        """Build a filter of at most ``size_bytes`` (minimum one word) from the ``seed`` column."""
        words = np.zeros(1 << (size_bytes // 16).bit_length(), np.uint64)
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {offset}) & 63))"
            for offset in _BIT_OFFSETS
        )
        by_word = seeds.groupBy(expr(f"int(seed & {len(words) - 1})"))
        indices, masks = by_word.agg(expr(f"bit_or({mask_sql})")).toArrow().columns
        words[indices.to_numpy()] = masks.to_numpy().view(np.uint64)
        return SeedFilter(words)

    def passing(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of the seeds that the filter might contain."""
        indices = np.arange(len(seeds))
        words = self.words.take(seeds.view(np.int64) & (len(self.words) - 1))
        for offset in map(np.uint64, _BIT_OFFSETS):
            hits = np.flatnonzero(
                words >> (seeds >> offset & np.uint64(63)) & np.uint64(1)
            )
            indices = indices[hits]
            seeds = seeds[hits]
            words = words[hits]
        return indices


def candidate_pairs(
    docs: DataFrame,
    items: DataFrame,
    tokenizer: Tokenizer,
    min_coverage: float,
    filter_bytes: int,
) -> DataFrame:
    """Return the ``DOCUMENT_KEY`` and item columns of every pair that could reach ``min_coverage``.

    ``items`` must be materialized, with a unique ``item`` ID and the ``describe_items`` columns.
    """
    total_tokens, widths = items.agg(F.sum("n_tokens"), collect_set("width")).first()
    item_seeds = items.select(
        "item", "n_tokens", "width", posexplode("seeds").alias("place", "seed")
    )
    bloom_filter = SeedFilter.of(
        item_seeds, min(filter_bytes, 32 * (total_tokens or 0))
    )
    doc_seeds = frames.annotate(
        docs.select(*frames.document_key(), "text"),
        partial(_filter_seeds, tokenizer, widths, bloom_filter),
        "seeds array<long>",
    )
    doc_seeds = materialize(doc_seeds.drop("text").filter("size(seeds) > 0"))
    hits = doc_seeds.select(*DOCUMENT_KEY, explode("seeds").alias("seed"))

    doc_freqs = materialize(hits.groupBy("seed").count())
    item_seed_counts = frames.look_up(item_seeds, doc_freqs, ["seed"], ["item"], "left")
    probes = materialize(_select_probe_seeds(item_seed_counts, min_coverage))
    hits_by_pair = frames.look_up(hits, probes, ["seed"], DOCUMENT_KEY).groupBy(
        *DOCUMENT_KEY, "item"
    )
    pairs = hits_by_pair.agg(
        (F.sum("adds") >= F.min("lacking")).alias("is_enough")
    ).filter("is_enough")
    pairs = materialize(pairs.drop("is_enough"))
    item_details = items.drop("seeds")
    if (total_tokens or 0) <= frames.MOST_BROADCAST_ROWS:
        return pairs.join(broadcast(item_details), "item")
    return frames.salted_join(pairs, item_details, ["item"], DOCUMENT_KEY)


def _filter_seeds(
    tokenizer: Tokenizer, widths: Sequence[int], wanted: SeedFilter, block: pa.Array
) -> dict:
    tokens = tokenizer.split(block)[1].hashes
    rolling_hash = RollingHash(tokens.values)
    positions = [tokens.bounds[:0]]
    seeds = [tokens.values[:0]]
    for width in widths:
        starts = window_starts(tokens, width).values
        hashes = mix64(rolling_hash.windows(width)[starts])
        hits = wanted.passing(hashes)
        positions.append(starts[hits])
        seeds.append(hashes[hits])
    positions = np.concatenate(positions)
    seeds = np.concatenate(seeds).view(np.int64)
    order = np.argsort(positions)
    distinct_seeds, _ = Ragged(
        seeds[order], positions[order].searchsorted(tokens.bounds)
    ).tally()
    return {"seeds": distinct_seeds.to_list()}


def _select_probe_seeds(item_seed_counts: DataFrame, min_coverage: float) -> DataFrame:
    """Select the seeds to use as each item's join keys, given their document frequency ``count``.

    Tokens covered by an item's most frequent seeds are assumed to match in every document, as long
    as they alone fall short of ``min_coverage``. ``lacking`` is the remaining shortfall in tokens,
    and ``adds`` is the number of additional tokens each other seed covers. Items for which the
    whole corpus cannot reach ``min_coverage`` get no probes.
    """
    sorted_seeds = sort_array(collect_list(struct("place", "seed", "count"))).alias(
        "seeds"
    )
    covering_seeds = "slice(seeds, greatest(token - width + 1, 1), least(token, width))"
    max_doc_freqs = (
        f"transform(sequence(1, n_tokens), token -> array_max({covering_seeds}.count))"
    )
    added_coverage = (
        "size(filter(slice(commonest, s.place + 1, width), n -> n <= most))"
    )
    probe = (
        f"named_struct('seed', s.seed, 'adds', IF(s.count > 0, {added_coverage}, 0))"
    )
    return (
        item_seed_counts.fillna({"count": 0})
        .groupBy("item", "n_tokens", "width")
        .agg(sorted_seeds)
        .withColumn(
            "needed", expr(f"int(ceil(n_tokens * {min_coverage * (1 - 1e-12)!r}d))")
        )
        .withColumn("commonest", expr(max_doc_freqs))
        .withColumn("deciding", expr("sort_array(commonest, false)[needed - 1]"))
        .withColumn(
            "most",
            expr(f"IF(deciding > 0, greatest(deciding, {RARE_SEED_THRESHOLD}), -1)"),
        )
        .withColumn("lacking", expr("needed - size(filter(commonest, n -> n > most))"))
        .selectExpr("item", "lacking", f"inline(transform(seeds, s -> {probe}))")
        .filter("adds > 0")
        .groupBy("seed", "item", "lacking")
        .agg(F.sum("adds").alias("adds"))
    )
