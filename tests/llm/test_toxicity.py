"""Tests for the toxicity classifier chain: held-out accuracy and out-of-fold training.

The abusive words in this file are synthetic or deliberately mild. In the sample tables, some
low-quality documents are labelled toxic even though they no longer contain an abusive word.
Recall is therefore lower over all labelled documents than over the high-quality subset.
"""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests import support
from tests.llm import corpora
from tests.llm.corpora import make_documents, random_text
from wardway.llm import jobs, labelled, linear_links, term_clusters, toxicity
from wardway.llm.corpus import read_corpus_table

CATEGORIES = ["slur", "threat", "toxic"]
COLUMNS = "".join(f", {name} int" for name in CATEGORIES)


def test_distinguishes_categories_and_handles_edge_cases(spark):
    suffixes = [("", 0, 0, 0)] * 3 + [("grubnik", 1, 0, 1), ("smashify", 0, 1, 1)]
    rows = [
        (
            seed,
            f"{random_text(seed, 40)} {suffixes[seed % 5][0]}",
            *suffixes[seed % 5][1:],
        )
        for seed in range(300)
    ]
    train_df = make_documents(spark, [*rows, rows[0], (None, None, 0, 0, 0)], COLUMNS)
    chain = toxicity.fit_chain(train_df, CATEGORIES)
    input_dims = [len(classifier.weights) for classifier in chain.links.values()]
    assert (
        np.diff(input_dims).tolist() == [1, 1]
        and chain.links["toxic"].weights[-2:].min() > 0
    )

    texts = [
        "You GRUBNIK!",
        f"{random_text(999, 60_000)} smashify",
        random_text(998, 60_000),
    ]
    docs = make_documents(spark, enumerate([*texts, *corpora.EDGE_CASE_TEXTS]))
    docs = corpora.with_conflicting_columns(docs, "toxic", "slur_score")
    scored_rows = sorted(toxicity.score_toxicity(docs, chain).collect())
    predictions = [
        (row.slur_score > 0.5, row.threat_score > 0.5, row.toxic) for row in scored_rows
    ]
    assert predictions[:2] == [(True, False, True), (False, True, True)]
    assert set(predictions[2:]) == {(False, False, False)}


def test_out_of_fold_predictions_have_no_label_leakage():
    indices = np.arange(90)
    design = linear_links.Design(indices, indices, np.full(90, 3.0), (90, 90))
    target = indices % 2
    in_sample_scores = linear_links.fit_logistic_model(
        design, target, np.ones(90), 0.01
    ).probabilities(design)
    assert np.array_equal(in_sample_scores > 0.5, target)
    out_of_fold_scores = linear_links.predict_out_of_fold(
        design, target, np.ones(90), indices % 3, 0.01
    )
    assert np.allclose(out_of_fold_scores.std(), 0, atol=1e-6)


def test_logistic_model_matches_projected_gradient_descent():
    rng = np.random.default_rng(0)
    matrix = rng.random((80, 5)) * (rng.random((80, 5)) < 0.5)
    sample_weights = rng.random(80)
    target = rng.random(80) < 0.3 + matrix @ [0.6, 0.4, -0.4, 0, 0.2]
    weights, intercept = np.zeros(5), 0.0
    for _ in range(5000):
        errors = sample_weights * (
            1 / (1 + np.exp(-matrix @ weights - intercept)) - target
        )
        weights = np.maximum(weights - 0.05 * (errors @ matrix + 0.5 * weights), 0)
        intercept -= 0.05 * errors.sum()
    design = linear_links.Design(*np.nonzero(matrix), matrix[matrix > 0], matrix.shape)
    classifier = linear_links.fit_logistic_model(design, target, sample_weights, 0.5)
    np.testing.assert_allclose(
        [*classifier.weights, classifier.intercept], [*weights, intercept], atol=1e-5
    )


def test_clusters_cooccurring_terms_and_allows_multiple_clusters_per_document():
    matrix = np.array(
        [[2, 1, 0, 0, 0]] * 9 + [[0, 0, 1, 3, 0]] * 4 + [[1, 0, 0, 1, 0], [0] * 5]
    )
    design = linear_links.Design(*np.nonzero(matrix), matrix[matrix > 0], matrix.shape)
    clusters = term_clusters.cluster_terms(design, np.ones(15), 2)
    assert [terms.tolist() for terms in clusters] == [[0, 1], [3, 2]]
    memberships = term_clusters.assign_clusters(design, clusters).T.tolist()
    assert memberships == [[True, False]] * 9 + [[False, True]] * 4 + [
        [True] * 2,
        [False] * 2,
    ]


def test_duplicates_share_sample_weight_and_scores_match_reference(spark):
    footer = random_text(0, 12)
    suffixes = ["", "grubnik grubniks", "smashify"]
    texts = [f"{random_text(n + 1, 20)} {suffixes[n % 3]}\n{footer}" for n in range(90)]
    rows = [(n, text, n % 3 % 2, n % 3 // 2) for n, text in enumerate(texts)]
    duplicates = [
        (100 + n, f"{random_text(99, 80)} grubnik {n // 2}", 1, 0) for n in range(8)
    ]
    train_df = make_documents(
        spark, [(*row, max(row[2:])) for row in rows + duplicates], COLUMNS
    )
    training_set = toxicity.TrainingSet.of(
        train_df, CATEGORIES, toxicity.TrainingConfig()
    )
    assert Counter(training_set.weights.tolist()) == {1: 90, 1 / 8: 8}
    assert len(set(training_set.fold[training_set.weights < 1])) == 1

    chain = training_set.chain(dict(zip(CATEGORIES, training_set.labels)), 0.05)
    for row in toxicity.score_toxicity(train_df, chain).collect():
        words = re.findall(r"[^\W_]+", row.text.lower())
        counts = Counter(words + [word[:6] for word in words if len(word) > 6])
        term_frequencies = [
            counts[training_set.spellings[term]]
            for term in range(len(training_set.spellings))
        ]
        features = [1 + math.log(count) if count else 0 for count in term_frequencies]
        for category, classifier in chain.links.items():
            features.append(
                1
                / (
                    1
                    + math.exp(
                        -classifier.intercept - np.dot(features, classifier.weights)
                    )
                )
            )
            assert row[f"{category}_score"] == pytest.approx(features[-1])


def test_untrained_chain_flags_nothing_as_toxic(spark):
    empty_df = make_documents(spark, [], COLUMNS)
    chain = toxicity.discover_chain(empty_df, "toxic")
    assert (
        not toxicity.score_toxicity(make_documents(spark, [(1, "grubnik")]), chain)
        .first()
        .toxic
    )
    assert toxicity.score_toxicity(empty_df, chain).isEmpty()


def test_held_out_accuracy_on_sample_data(spark):
    data_dir = support.data_dir("sf0.1")
    is_held_out = col("doc_id") % 3 == 0
    docs, labels_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    train_df = labelled.training_sample(
        docs, labels_df.filter(~is_held_out), ["toxic"], 10_000
    )
    chain = toxicity.discover_chain(train_df, "toxic")
    # A category may be language-specific, but that language's benign words must not be features.
    assert len(chain.vocabulary.terms.hashes) < 500
    test_df = docs.join(
        labels_df.filter(is_held_out).withColumnRenamed("toxic", "truth"), "doc_id"
    )
    scored_df = toxicity.score_toxicity(test_df, chain)
    rows = scored_df.drop("text").collect()
    assert np.mean([row.toxic for row in rows if not row.truth]) < 0.01
    assert np.mean([row.toxic for row in rows if row.truth and row.quality]) > 0.95

    recall, top_categories = {}, set()
    for language in ("de", "en", "es", "fr"):
        positives = [row for row in rows if row.truth and row.lang == language]
        true_positives = [row for row in positives if row.toxic]
        recall[language] = len(true_positives) / len(positives)
        assert (
            np.mean(
                [
                    max(row[f"{k}_score"] for k in chain.names) > 0.5
                    for row in true_positives
                ]
            )
            > 0.9
        )
        top_categories.add(
            Counter(row.category for row in true_positives).most_common(1)[0][0]
        )
    print("held-out recall:", recall, "categories:", chain.names)
    assert min(recall.values()) >= 0.7 and top_categories == set(
        chain.names.values()
    ), recall


def test_job_scores_every_sample_document(spark, sample):
    label_rows = corpora.read_table_rows(sample, "labels")
    true_labels = {
        row["doc_id"]: row["toxic"]
        for row in label_rows
        if row["quality"] or not row["toxic"]
    }
    rows = jobs.toxicity_scores(spark, sample).collect()
    assert len(rows) == len(corpora.read_sample_texts(sample))
    assert (
        np.mean(
            [
                row.toxic == true_labels[row.doc_id]
                for row in rows
                if row.doc_id in true_labels
            ]
        )
        > 0.97
    )
