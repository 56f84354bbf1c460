"""Tests for text quality statistics, boosted tree accuracy and monotonic constraints."""

from collections import Counter

import numpy as np
from pyspark.sql.functions import avg, col

from tests import support
from tests.llm import corpora
from tests.llm.corpora import make_documents, random_text
from wardway.llm import jobs, labelled, quality
from wardway.llm.boosted_trees import BoostingParams, fit_forest
from wardway.llm.corpus import read_corpus_table
from wardway.operators.relational import create_local_df

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def base_counts(text):
    words = corpora.split_words(text)
    lines = [line for line in (text or "").split("\n") if corpora.split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def empty_labels(spark):
    return create_local_df(spark, [], "doc_id long, quality int")


def test_applies_only_base_rules_to_edge_cases_without_labels(spark):
    repeated_text = f"{random_text(1, 15)} x {random_text(1, 15)}"
    texts = [
        *corpora.EDGE_CASE_TEXTS,
        random_text(2, 19),
        random_text(2, 20),
        random_text(2, 20),
        random_text(3, 70_000),
    ]
    texts += [f"{repeated_text} {random_text(4, size)}" for size in (68, 69)]
    texts += ["a " * 8, "a " * 9, "<a>|b\n \n \n<a>|b\n<A>|b\n<a>|b #*$%&!"]
    rows = [*enumerate(texts), (None, "no id"), (None, "no id")]
    docs = corpora.with_conflicting_columns(
        make_documents(spark, rows), "kept", "n_words", "quality"
    ).coalesce(1)
    assessed_df = quality.assess_quality(
        docs, quality.fit_quality_model(docs, empty_labels(spark))
    )
    expected = [
        (doc_id, *base_counts(text), not base_counts(text)[-1]) for doc_id, text in rows
    ]
    support.assert_same_rows(
        support.collect_rows(assessed_df.select("doc_id", *BASE_COLUMNS, "kept")),
        expected,
    )


def test_empty_input_returns_empty_output(spark):
    docs = make_documents(spark, [])
    assert quality.assess_quality(
        docs, quality.fit_quality_model(docs, empty_labels(spark))
    ).isEmpty()


def test_job_counts_match_reference_on_sample_data(spark, sample):
    rows = (
        jobs.quality_verdicts(spark, sample)
        .select("doc_id", *BASE_COLUMNS, "kept")
        .collect()
    )
    expected = [
        (doc_id, *base_counts(text))
        for doc_id, text in corpora.read_sample_texts(sample)
    ]
    support.assert_same_rows([row[:-1] for row in rows], expected)
    outcomes = {(row.base_failed, row.kept) for row in rows}
    assert outcomes == {(True, False), (False, False), (False, True)}


def test_held_out_accuracy_on_sample_data(spark):
    data_dir = support.data_dir("sf0.1")
    is_held_out = col("doc_id") % 3 == 0
    docs, labels_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = quality.fit_quality_model(docs, labels_df.filter(~is_held_out))
    assessed_df = quality.assess_quality(
        docs.join(labels_df.filter(is_held_out), "doc_id"), model
    )
    passed_rules_df = assessed_df.filter("NOT base_failed")
    keep_rate_by_label = dict(
        passed_rules_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rate_by_label[0] < 0.02 and keep_rate_by_label[1] > 0.99


def brute_force_tree(
    features, gradients, hessians, constraints, depth, lower_bound, upper_bound
):
    """Fit a tree to gradients and Hessians by exhaustive search and return per-row leaf values."""

    def fit_leaf(mask):
        gradient = gradients[mask].sum()
        hessian = hessians[mask].sum() + 1
        leaf_value = min(max(-gradient / hessian, lower_bound), upper_bound)
        return leaf_value, gradient * leaf_value + hessian * leaf_value**2 / 2

    leaf_value, best_loss = fit_leaf(slice(None))
    best_split, best_loss = None, best_loss - 1e-9
    for column, direction in zip(features.T, constraints) if depth else ():
        for left_mask in (column <= threshold for threshold in np.unique(column)):
            (left_value, left_loss), (right_value, right_loss) = fit_leaf(
                left_mask
            ), fit_leaf(~left_mask)
            has_min_child_weight = (
                min(hessians[left_mask].sum(), hessians[~left_mask].sum()) >= 0.5
            )
            if (
                has_min_child_weight
                and (right_value - left_value) * direction >= 0
                and left_loss + right_loss < best_loss
            ):
                best_split = (left_mask, direction, (left_value + right_value) / 2)
                best_loss = left_loss + right_loss
    values = np.full(len(features), leaf_value)
    if best_split:
        left_mask, direction, midpoint = best_split
        for child_mask, sign in ((left_mask, direction), (~left_mask, -direction)):
            bounds = midpoint if sign < 0 else lower_bound, (
                midpoint if sign > 0 else upper_bound
            )
            child_data = (
                features[child_mask],
                gradients[child_mask],
                hessians[child_mask],
            )
            values[child_mask] = brute_force_tree(
                *child_data, constraints, depth - 1, *bounds
            )
    return values


def test_boosted_trees_match_brute_force_reference():
    rng = np.random.default_rng(1)
    features = rng.integers(8, size=(600, 3)).astype(float)
    constraints = [1, -1, 0]
    labels = (np.sin(features).sum(axis=1) + rng.normal(size=600) > 0).astype(int)
    margins = np.full(600, np.log((labels.sum() + 1) / (601 - labels.sum())))
    for _ in range(5):
        probabilities = 1 / (1 + np.exp(-margins))
        derivatives = probabilities - labels, probabilities * (1 - probabilities)
        margins += 0.25 * brute_force_tree(
            features, *derivatives, constraints, 3, -99, 99
        )
    forest = fit_forest(features, labels, constraints, BoostingParams(trees=5, depth=3))
    np.testing.assert_allclose(
        forest.probabilities(features), 1 / (1 + np.exp(-margins))
    )


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    signal = features[:, 0] - features[:, 1] + np.sin(12 * features).sum(axis=1) / 2
    labels = (signal > 0).astype(int)

    def compute_score_deltas(model, feature_index):
        grid = np.repeat(features[:50], 40, axis=0)
        grid[:, feature_index] = np.tile(np.linspace(0, 1, 40), 50)
        return np.diff(model.probabilities(grid).reshape(50, 40))

    unconstrained = fit_forest(features, labels, [0, 0, 0])
    constrained = fit_forest(features, labels, [1, -1, 0])
    assert np.mean((unconstrained.probabilities(features) > 0.5) == labels) > 0.95
    assert (
        compute_score_deltas(unconstrained, 0).min() < -0.05
        and compute_score_deltas(constrained, 2).min() < -0.05
    )
    assert (
        compute_score_deltas(constrained, 0).min() >= -1e-12
        and compute_score_deltas(constrained, 1).max() <= 1e-12
    )
    assert (
        compute_score_deltas(constrained, 0).max()
        > 0
        > compute_score_deltas(constrained, 1).min()
    )


def test_training_sample_is_bounded_and_handles_null_and_conflicting_labels(spark):
    rows = [(doc_id, "b") for doc_id in range(300)] + [(0, "a"), (None, "c")]
    label_rows = [
        (0, 0),
        (0, 1),
        (1, None),
        (None, 1),
        (2, 1),
        *((n, 0) for n in range(3, 300)),
    ]
    labels_df = create_local_df(spark, label_rows, "doc_id long, quality int")
    sampled_rows = labelled.training_sample(
        make_documents(spark, rows), labels_df, ["quality"], 20
    ).collect()
    assert sorted(row for row in sampled_rows if row.doc_id < 3) == [
        (0, 1, "a"),
        (2, 1, "b"),
    ]
    assert len(sampled_rows) == 22
