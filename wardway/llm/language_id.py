"""Identify the language of each text by the nearest of several centroids per language.

A text is the unit vector of the TF-IDF weights of its hashed letter n-grams. Each language has a
few centroids, found by spherical k-means, so that its registers need not share one average. A text
is rejected if it lies much further from its nearest centroid than training texts of its length do.

Document frequencies and the rejection distances come from all training texts; only the centroids
are fitted on a sample. They are kept sparse, so the model takes at most 256 kB per language by
default, and there may be any number of languages. Prediction is one pass without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardway.llm import frames
from wardway.llm.arrays import Ragged, offsets_from_sizes
from wardway.llm.texts import (
    code_points,
    case_folding_table,
    append_newlines,
    text_blocks,
)
from wardway.session import materialize, scratch_scope, pickle_module_by_value

pickle_module_by_value(__name__)

UNDETERMINED = "und"
LENGTH_BUCKETS = 33
# A longer text is counted in pieces of this many characters.
PIECE_CHARACTERS = 1 << 18

_MULTIPLIER = np.uint32(0x9E3779B1)
_CLUSTER_ROUNDS = 6
_MIN_CLUSTER_SHARE = 0.05
_CENTROIDS_PER_PANEL = 128
_FIELDS = "lang_pred string, score double, rejected boolean"
_VECTOR_FIELDS = "features binary, weights binary"


@dataclass(frozen=True)
class Vectorizer:
    """Turns texts into sparse vectors over ``2 ** bits`` hashed n-grams of one to three letters."""

    folding: np.ndarray
    bits: int
    idf: np.ndarray | None = None

    def counts(self, block: pa.Array) -> tuple[Ragged, np.ndarray, np.ndarray]:
        """Each text's distinct features, their counts, and its number of letters.

        An n-gram is a letter alone, with the character after it, or with both its neighbours.
        Whatever is not a letter counts as one and the same character.
        """
        if pc.max(pc.binary_length(block)).as_py() <= PIECE_CHARACTERS:
            grams = self._grams(code_points(append_newlines(block)))
            return *grams.tally(), grams.sizes // 3
        tallies = [self._count_in_pieces(text.as_py()) for text in block]
        bounds = offsets_from_sizes([len(features) for features, _ in tallies])
        features, counts = map(np.concatenate, zip(*tallies))
        return (
            Ragged(features, bounds),
            counts,
            Ragged(counts, bounds).sums(counts) // 3,
        )

    def vectors(self, block: pa.Array) -> tuple[Ragged, Ragged, np.ndarray]:
        """Each text's features, their weights at unit length, and its number of letters."""
        features, counts, letters = self.counts(block)
        weights = (1 + np.log(counts, dtype=np.float32)) * self.idf.take(
            features.values
        )
        norms = np.sqrt(features.sums(weights * weights), dtype=np.float32)
        weights /= np.repeat(norms, features.sizes)
        return features, Ragged(weights, features.bounds), letters

    def packed_vectors(self, block: pa.Array) -> dict:
        """The same as one binary of features and one of weights per text."""
        features, weights, _ = self.vectors(block)
        return {"features": features.to_binary(), "weights": weights.to_binary()}

    def _grams(self, points: Ragged, margin: int = 0) -> Ragged:
        """The three features of each letter, except those within ``margin`` of the block's ends."""
        folded = self.folding.take(points.values)
        places = np.flatnonzero(folded[margin : len(folded) - margin] != 0) + margin
        letters = Ragged(folded, points.bounds).at(places)
        grams = np.empty((len(places), 3), np.uint32)
        running = np.uint32(0)
        for order, added in enumerate(
            (letters.values, folded[places + 1], folded[places - 1])
        ):
            running = ((running ^ (running >> np.uint32(15))) + added) * _MULTIPLIER
            grams[:, order] = running
        grams >>= np.uint32(32 - self.bits)
        return Ragged(grams.ravel(), letters.bounds * 3)

    def _count_in_pieces(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        totals = np.zeros(1 << self.bits, np.int64)
        for start in range(0, len(text), PIECE_CHARACTERS):
            end = start + PIECE_CHARACTERS
            piece = f"{text[start - 1 : start] or ' '}{text[start:end]}{text[end : end + 1] or ' '}"
            grams = self._grams(code_points(pa.array([piece])), margin=1)
            totals += np.bincount(grams.values, minlength=len(totals))
        return np.flatnonzero(totals).astype(np.uint32), totals[totals > 0]


@dataclass(frozen=True)
class LanguageModel:
    """The language, ``features`` and unit ``weights`` of each centroid, and where rejection starts.

    ``least_scores`` has a row per centroid and a column per doubling of the number of letters.
    """

    vectorizer: Vectorizer
    languages: list[str]
    features: Ragged
    weights: Ragged
    least_scores: np.ndarray

    def __call__(self, block: pa.Array) -> dict:
        features, weights, letters = self.vectorizer.vectors(block)
        length_class = np.frexp(letters)[1]
        # The last column stands for no language, and wins only where there is no other.
        cosines = np.hstack(
            [*self._cosines(features, weights), np.zeros((len(letters), 1))]
        )
        nearest = np.where(letters > 0, cosines.argmax(axis=1), len(self.languages))
        scores = np.clip(cosines.max(axis=1), 0, 1)
        least = np.pad(self.least_scores, ((0, 1), (0, 0)))[nearest, length_class]
        return {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(nearest),
            "score": scores,
            "rejected": (letters == 0) | (scores < least),
            "length_class": length_class,
        }

    def _cosines(self, features: Ragged, weights: Ragged) -> Iterator[np.ndarray]:
        """Multiply by panels of centroids, made dense over just the features of these texts."""
        is_used = np.zeros(1 << self.vectorizer.bits, bool)
        is_used[features.values] = True
        # Row 0 of a panel takes the weights of all other features.
        rows = np.cumsum(is_used) * is_used
        renumbered = Ragged(rows.take(features.values), features.bounds)
        for first in range(0, len(self.languages), _CENTROIDS_PER_PANEL):
            bounds = self.features.bounds[first : first + _CENTROIDS_PER_PANEL + 1]
            entries = slice(bounds[0], bounds[-1])
            columns = np.arange(len(bounds) - 1)
            panel = np.zeros((is_used.sum() + 1, len(columns)), np.float32)
            cells = rows.take(self.features.values[entries]), np.repeat(
                columns, np.diff(bounds)
            )
            panel[cells] = self.weights.values[entries]
            yield _sparse_dot(renumbered, weights, panel)


def fit_language_model(
    labelled: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 2000,
    rejection_ratio: float = 0.5,
    feature_bits: int = 16,
    features_per_centroid: int = 8192,
) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of the rows that have both a language and a letter.

    Every language with one such row is learned.

    Args:
        centroids_per_language: Clusters to look for. Those with under 5% of the texts are dropped.
        sample_per_language: The most distinct texts that one language's centroids are fitted on.
        rejection_ratio: A text is rejected if its cosine is below this share of the mean cosine of
            its language's training texts of about its length.
        feature_bits: The n-grams are hashed to this many bits.
        features_per_centroid: A centroid keeps its heaviest features, up to this many.
    """
    rows = labelled.select(
        col("lang").cast("string"), frames.sanitized_text().alias("text")
    )
    rows = rows.where(col("lang").isNotNull())
    vectorizer = Vectorizer(case_folding_table(pc.utf8_is_alpha), feature_bits)
    cluster = partial(_cluster, centroids_per_language, features_per_centroid)
    with scratch_scope(labelled.sparkSession):
        census = materialize(_scan_keys_and_frequencies(rows, vectorizer))
        usable = census.where("lang IS NOT NULL").select("lang", "text_hash")
        # One row per feature.
        counted = census.where("lang IS NULL").groupBy("feature").sum("texts").toArrow()
        frequencies = np.bincount(
            *(each.to_numpy() for each in counted.columns), 1 << feature_bits
        )
        idf = 1 + np.log((1 + usable.count()) / (1 + frequencies))
        vectorizer = replace(vectorizer, idf=idf.astype(np.float32))

        drawn = materialize(frames.sample_classes(usable, "lang", sample_per_language))
        keyed = rows.withColumn("text_hash", xxhash64("text"))
        sample = keyed.join(
            frames.broadcast_if_small(drawn), usable.columns, "left_semi"
        )
        vectors = frames.annotate(
            sample.dropDuplicates(usable.columns),
            vectorizer.packed_vectors,
            _VECTOR_FIELDS,
        )
        fitted = vectors.select("lang", "text_hash", "features", "weights").groupBy(
            "lang"
        )
        centroids = fitted.applyInArrow(
            lambda own: cluster(own), f"lang string, {_VECTOR_FIELDS}"
        )
        centroids = centroids.toArrow().sort_by(
            [("lang", "ascending"), ("weights", "ascending")]
        )
    least_scores = np.zeros((len(centroids), LENGTH_BUCKETS))
    languages = centroids["lang"].to_pylist()
    model = LanguageModel(
        vectorizer, languages, *_unpack_vectors(centroids), least_scores
    )
    return replace(model, least_scores=rejection_ratio * _mean_scores(rows, model))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its cosine ``score`` and whether the text is ``rejected``.

    Only the text is used. One that is null or has no letter is ``und``, scores 0 and is rejected.
    Any other text gets the nearest language, the first by name in a tie, also if it is rejected. A
    model that learned no language calls such a text ``und`` and does not reject it. A long text is
    counted whole, piece by piece.
    """
    return frames.annotate(docs, model, _FIELDS)


def _scan_keys_and_frequencies(rows: DataFrame, vectorizer: Vectorizer) -> DataFrame:
    """One pass for two kinds of row: the key of each text with a letter, and texts by feature."""
    shipped = frames.broadcast_with_code(rows.sparkSession, vectorizer)
    width = 1 << vectorizer.bits
    fields = StructType.fromDDL("lang string, text_hash long, feature long, texts long")
    schema = to_arrow_schema(fields)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(width, np.int64)
        for batch in batches:
            for block in text_blocks(batch["text"]):
                features, _, letters = shipped.value.counts(batch["text"][block])
                seen += np.bincount(features.values, minlength=width)
                keys = batch[block].drop_columns("text").filter(letters > 0)
                yield pa.record_batch(
                    [*keys.columns, *[[None] * len(keys)] * 2], schema
                )
        features = np.flatnonzero(seen)
        yield pa.record_batch(
            [*[[None] * len(features)] * 2, features, seen[features]], schema
        )

    return frames.map_batches(
        rows.withColumn("text_hash", xxhash64("text")), count, fields
    )


def _cluster(clusters: int, most_features: int, sample: pa.Table) -> pa.Table:
    """Spherical k-means over one language's sample, starting from an even deal of its texts."""
    features, weights = _unpack_vectors(sample.sort_by("text_hash"))
    used, numbers = np.unique(features.values, return_inverse=True)
    features, nearest = (
        Ragged(numbers, features.bounds),
        np.arange(len(features)) % clusters,
    )
    for _ in range(_CLUSTER_ROUNDS):
        cells = np.repeat(nearest * len(used), features.sizes) + features.values
        sums = np.bincount(cells, weights.values, clusters * len(used)).reshape(
            clusters, -1
        )
        counts = np.bincount(nearest, minlength=clusters)
        sums = sums[counts >= min(_MIN_CLUSTER_SHARE * len(features), counts.max())]
        np.put_along_axis(
            sums, np.argsort(-sums, kind="stable")[:, most_features:], 0, axis=1
        )
        centroids = (sums / np.linalg.norm(sums, axis=1, keepdims=True)).astype(
            np.float32
        )
        nearest = _sparse_dot(features, weights, centroids.T.copy()).argmax(axis=1)
    return pa.table(
        {
            "lang": pa.repeat(sample["lang"][0], len(centroids)),
            "features": [used[centroid > 0].tobytes() for centroid in centroids],
            "weights": [centroid[centroid > 0].tobytes() for centroid in centroids],
        }
    )


def _unpack_vectors(vectors: pa.Table) -> tuple[Ragged, Ragged]:
    features, weights = (
        vectors[name].combine_chunks() for name in ("features", "weights")
    )
    return Ragged.from_binary(features, np.uint32), Ragged.from_binary(
        weights, np.float32
    )


def _sparse_dot(features: Ragged, weights: Ragged, matrix: np.ndarray) -> np.ndarray:
    rows = range(len(features))
    return np.array([weights[row] @ matrix.take(features[row], axis=0) for row in rows])


def _mean_scores(rows: DataFrame, model: LanguageModel) -> np.ndarray:
    """The mean cosine of correctly identified training texts, by language and length class.

    A class without texts takes the mean of the next shorter one, or 0.
    """
    scored = frames.annotate(rows, model, f"{_FIELDS}, length_class int").where(
        "lang = lang_pred"
    )
    means = scored.groupBy("lang", "length_class").agg(
        avg(col("score").cast("decimal(7,6)"))
    )
    usual = np.zeros_like(model.least_scores)
    for language, length_class, mean in sorted(means.collect()):
        usual[np.array(model.languages) == language, length_class:] = mean
    return usual
