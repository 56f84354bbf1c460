"""Score documents for multiple toxicity categories with a chain of linear classifiers.

Each classifier in the chain is a logistic regression over term counts and the probabilities from
all earlier classifiers. Training uses out-of-fold predictions for those probabilities, so each
classifier learns how reliable the earlier ones are on unseen documents. The terms of a text are
its words and their stems, which let the model generalize to other forms of a word.

Categories come from label columns or are discovered by clustering the terms of the toxic texts.
Spark selects the vocabulary and counts its terms in a bounded sample. Scoring is a single pass
with no shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    get,
    lit,
    log,
    try_divide,
    when,
    xxhash64,
)

from wardway.llm import frames
from wardway.llm.arrays import HashLookup, Ragged, hash_spans, find_true_runs
from wardway.llm.jaccard_join import near_duplicate_groups
from wardway.llm.linear_links import (
    Design,
    LogisticModel,
    fit_logistic_model,
    predict_out_of_fold,
)
from wardway.llm.term_clusters import cluster_terms, assign_clusters
from wardway.llm.texts import Words, code_points, case_folding_table, append_newlines
from wardway.session import materialize, scratch_scope, pickle_module_by_value

pickle_module_by_value(__name__)

STEM_LENGTH = 6
# Number of top terms used to name a category discovered by clustering.
TERMS_PER_NAME = 3

# Minimum G statistic for a term to count as associated with toxic texts (p is about 1 in 2,000).
_MIN_ASSOCIATION = 12.0


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for fitting a classifier chain.

    Attributes:
        folds: The number of folds for out-of-fold predictions.
        vocabulary_size: The maximum number of terms. Those most associated with toxicity are kept.
        penalty: The L2 penalty on the weights.
    """

    folds: int = 3
    vocabulary_size: int = 4096
    penalty: float = 0.05


@dataclass(frozen=True)
class Vocabulary:
    """The terms used as features, indexed by hash."""

    folding: np.ndarray
    terms: HashLookup

    def count(self, block: pa.Array) -> tuple[Ragged, np.ndarray]:
        """Return the ids and counts of the in-vocabulary terms in each text."""
        hashes = _extract_terms(self.folding, block)[1].hashes
        positions, term_ids = self.terms.find(hashes.values)
        return Ragged(term_ids, hashes.at(positions).bounds).tally()


@dataclass(frozen=True)
class ClassifierChain:
    """One classifier per category, in scoring order, with optional display names."""

    vocabulary: Vocabulary
    links: dict[str, LogisticModel]
    names: Mapping[str, str] = field(default_factory=dict)

    def __call__(self, block: pa.Array) -> dict:
        design = Design.of_terms(
            *self.vocabulary.count(block), len(self.vocabulary.terms.hashes)
        )
        scores = {}
        for category, model in self.links.items():
            scores[f"{category}_score"] = model.probabilities(design)
            design = design.with_column(scores[f"{category}_score"])
        return scores


@dataclass(frozen=True)
class TrainingSet:
    """The term counts, labels, weight and fold for each row of a training sample.

    Exact and near duplicates with the same labels share a total weight of 1; otherwise every word
    of a heavily duplicated toxic text would look toxic. Duplicates also share a fold to prevent
    leakage into the out-of-fold predictions.
    """

    vocabulary: Vocabulary
    spellings: dict[int, str]
    design: Design
    labels: np.ndarray
    weights: np.ndarray
    fold: np.ndarray

    @staticmethod
    def of(
        sample: DataFrame, label_cols: Sequence[str], config: TrainingConfig
    ) -> "TrainingSet":
        """Build a training set from the bounded sample drawn by ``labelled.training_sample``."""
        folding = case_folding_table()
        with scratch_scope(sample.sparkSession):
            weighted_sample = _with_weights(sample, label_cols)
            term_hashes = _select_terms(
                weighted_sample, folding, config.vocabulary_size
            )
            vocabulary = Vocabulary(folding, HashLookup(term_hashes))
            schema = "terms binary, counts binary, spellings array<struct<term:int, text:string>>"
            term_counts = frames.annotate(
                weighted_sample, partial(_pack_term_counts, vocabulary), schema
            )
            table = (
                term_counts.withColumn("key", xxhash64("text", "labels"))
                .drop("text")
                .toArrow()
            )
        table = table.sort_by("key")
        columns = {name: table[name].combine_chunks() for name in table.column_names}
        terms, counts = (
            Ragged.from_binary(columns[name], np.int32) for name in ("terms", "counts")
        )
        return TrainingSet(
            vocabulary,
            {
                entry["term"]: entry["text"]
                for entry in columns["spellings"].flatten().to_pylist()
            },
            Design.of_terms(terms, counts.values, len(term_hashes)),
            columns["labels"].flatten().to_numpy().reshape(-1, len(label_cols)).T,
            columns["weight"].to_numpy(),
            columns["family"].to_numpy() % config.folds,
        )

    def chain(
        self, targets: Mapping[str, np.ndarray], penalty: float
    ) -> ClassifierChain:
        """Fit one classifier per target on the term counts and earlier classifiers' predictions."""
        design, models = self.design, {}
        for category, target in targets.items():
            models[category] = fit_logistic_model(design, target, self.weights, penalty)
            if len(models) < len(targets):
                oof_predictions = predict_out_of_fold(
                    design, target, self.weights, self.fold, penalty
                )
                design = design.with_column(oof_predictions)
        return ClassifierChain(self.vocabulary, models)


def fit_chain(
    sample: DataFrame,
    categories: Sequence[str],
    config: TrainingConfig = TrainingConfig(),
) -> ClassifierChain:
    """Fit one classifier for each binary label column in ``categories``, in the given order."""
    training_set = TrainingSet.of(sample, categories, config)
    return training_set.chain(
        dict(zip(categories, training_set.labels)), config.penalty
    )


def discover_chain(
    sample: DataFrame,
    label_col: str,
    n_categories: int = 4,
    config: TrainingConfig = TrainingConfig(),
) -> ClassifierChain:
    """Discover categories from the binary column ``label_col`` and fit a classifier chain.

    The chain predicts ``category_1``, ``category_2`` and so on, then ``label_col``. An initial
    regression identifies the terms that indicate toxicity. Terms that co-occur in toxic texts form
    a category, named after its most common terms. If there are fewer than ``n_categories``
    clusters, the remaining classifiers are trained on all-negative targets.
    """
    training_set = TrainingSet.of(sample, [label_col], config)
    design, (is_toxic,) = training_set.design, training_set.labels
    initial_model = fit_logistic_model(
        design, is_toxic, training_set.weights, config.penalty
    )
    evidence = design.scaled(
        initial_model.weights[design.columns] * is_toxic[design.rows]
    )
    clusters = cluster_terms(evidence, training_set.weights, n_categories)
    keys = [f"category_{i + 1}" for i in range(n_categories)]
    targets = dict.fromkeys(keys, 0 * is_toxic) | dict(
        zip(keys, assign_clusters(evidence, clusters))
    )
    names = [
        ", ".join(training_set.spellings[term] for term in terms[:TERMS_PER_NAME])
        for terms in clusters
    ]
    chain = training_set.chain(targets | {label_col: is_toxic}, config.penalty)
    return replace(chain, names=dict(zip(keys, names)))


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Add each classifier's probability as ``<key>_score``, a ``toxic`` flag and a ``category``.

    A document is toxic if the final classifier's probability exceeds ``threshold``. Its category is
    the name of the highest-scoring earlier classifier (the first in a tie), or null if it is not
    toxic. A null or empty text scores the same as one with no in-vocabulary terms. A chain fitted
    on an empty sample flags nothing as toxic.
    """
    *category_keys, final_key = chain.links
    scored = frames.annotate(
        docs, chain, ", ".join(f"`{key}_score` double" for key in chain.links)
    )
    scores = array(*[f"`{key}_score`" for key in category_keys]).cast("array<double>")
    names = lit([chain.names.get(key, key) for key in category_keys]).cast(
        "array<string>"
    )
    top_category = get(names, array_position(scores, array_max(scores)).cast("int") - 1)
    is_toxic = col(f"`{final_key}_score`") > threshold
    return scored.withColumns(
        {"toxic": is_toxic, "category": when(is_toxic, top_category)}
    )


def _with_weights(sample: DataFrame, label_cols: Sequence[str]) -> DataFrame:
    """Return each row's ``text``, ``labels``, near-duplicate group (``family``) and ``weight``."""
    labels = array(*label_cols).alias("labels")
    docs = materialize(sample.select(xxhash64("text").alias("doc_id"), "text", labels))
    groups = near_duplicate_groups(docs, count_links=False)
    group_ids = groups.selectExpr("doc_id", "component_id AS family").distinct()
    duplicate_counts = (
        docs.groupBy("doc_id", "labels").count().join(group_ids, "doc_id")
    )
    group_weights = duplicate_counts.groupBy("family", "labels").agg(
        (1 / F.sum("count")).alias("weight")
    )
    doc_weights = materialize(
        duplicate_counts.drop("count").join(
            broadcast(group_weights), ["family", "labels"]
        )
    )
    # Both broadcast tables are bounded by the sample's row count.
    return docs.join(broadcast(doc_weights), ["doc_id", "labels"])


def _select_terms(
    weighted_sample: DataFrame, folding: np.ndarray, max_terms: int
) -> np.ndarray:
    """Return the sorted hashes of the terms most associated with having any positive label.

    Categories are pooled; otherwise a category labelled in only one language would be associated
    with every word of that language.
    """
    # Decimal sums are order-independent, which keeps term selection deterministic.
    weight = col("weight").cast("decimal(8, 7)")
    total_weight = F.sum(weight).cast("double")
    toxic_weight = F.sum(when(array_max("labels") > 0, weight)).cast("double")
    toxic_rate = (
        weighted_sample.agg(try_divide(toxic_weight, total_weight)).first()[0] or 0.0
    )

    def g_contribution(observed: Column, expected_rate: float) -> Column:
        return coalesce(
            2 * observed * log(try_divide(observed, total_weight * expected_rate)),
            lit(0),
        )

    g_statistic = g_contribution(toxic_weight, toxic_rate) + g_contribution(
        total_weight - toxic_weight, 1 - toxic_rate
    )
    doc_terms = frames.annotate(
        weighted_sample, partial(_distinct_terms, folding), "terms array<long>"
    )
    ranked_terms = (
        doc_terms.select("labels", "weight", explode("terms").alias("term"))
        .groupBy("term")
        .agg(
            when(toxic_weight > total_weight * toxic_rate, g_statistic).alias(
                "association"
            )
        )
        .filter(col("association") >= _MIN_ASSOCIATION)
        .orderBy(desc("association"), "term")
    )
    return np.sort(
        np.array([row.term for row in ranked_terms.take(max_terms)], np.int64).view(
            np.uint64
        )
    )


def _extract_terms(folding: np.ndarray, block: pa.Array) -> tuple[np.ndarray, Words]:
    """Return a block's case-folded code points and terms: each word, then its stem if shorter."""
    points = code_points(append_newlines(block))
    folded = folding.take(points.values)
    starts, ends = find_true_runs(folded != 0)
    long_word_indices = np.flatnonzero(ends - starts > STEM_LENGTH)
    ends = np.insert(
        ends, long_word_indices + 1, starts[long_word_indices] + STEM_LENGTH
    )
    starts = np.insert(starts, long_word_indices + 1, starts[long_word_indices])
    hashes = Ragged(
        hash_spans(folded, starts, ends), starts.searchsorted(points.bounds)
    )
    return folded, Words(hashes, starts, ends)


def _distinct_terms(folding: np.ndarray, block: pa.Array) -> dict:
    terms, _ = _extract_terms(folding, block)[1].hashes.tally()
    return {"terms": Ragged(terms.values.view(np.int64), terms.bounds).to_list()}


def _pack_term_counts(vocabulary: Vocabulary, block: pa.Array) -> dict:
    """Pack each text's term ids and counts. The first row also holds the block's term strings."""
    terms, counts = vocabulary.count(block)
    folded, words = _extract_terms(vocabulary.folding, block)
    positions, term_ids = vocabulary.terms.find(words.hashes.values)
    spellings = [
        (
            term_id,
            folded[words.starts[pos] : words.ends[pos]].tobytes().decode("utf-32-le"),
        )
        for term_id, pos in dict(zip(term_ids.tolist(), positions.tolist())).items()
    ]
    return {
        "terms": Ragged(terms.values.astype(np.int32), terms.bounds).to_binary(),
        "counts": Ragged(counts.astype(np.int32), terms.bounds).to_binary(),
        "spellings": [spellings, *[[]] * (len(block) - 1)],
    }
