"""Tests for language identification: held-out accuracy and rejection of unknown languages."""

import math
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests import support
from tests.llm import corpora
from tests.llm.corpora import make_documents, random_text
from wardway.llm import jobs, language_id

# Syllables for synthetic languages. Language "two" has both a Latin and a Cyrillic variant.
SYLLABLES = [
    ("one", "ba de ki lo mu ra"),
    ("two", "sch ung pf ei tz ach"),
    ("two", "ка ло ми ну ре ст"),
    ("three", "ou eau que ai ille oi"),
]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, random_text(seed, 5 + seed * 7, syllables), language)
        for seed in range(25)
        for language, syllables in SYLLABLES
    ]
    rows += [
        (None, None, "one"),
        (1, "12 34", "digits"),
        (2, random_text(1, 50, "αβ γδ εζ"), None),
    ]
    return language_id.fit_language_model(
        make_documents(spark, rows * 2, ", lang string")
    )


def predict_languages(spark, model, texts):
    docs = corpora.with_conflicting_columns(
        make_documents(spark, enumerate(texts)), "score", "lang_pred"
    )
    return sorted(language_id.identify_languages(docs, model).collect())


def test_identifies_unseen_texts_across_lengths_and_scripts(spark, model):
    cases = [
        (lang, random_text(99, n, syllables))
        for lang, syllables in SYLLABLES
        for n in (3, 40, 60_000)
    ]
    predictions = predict_languages(spark, model, [text.title() for _, text in cases])
    assert [(row.lang_pred, row.rejected) for row in predictions] == [
        (lang, False) for lang, _ in cases
    ]
    assert all(row.score > 0.9 for row in predictions[2::3])


def test_unknown_language_is_rejected_but_still_gets_a_prediction(spark, model):
    for row in predict_languages(
        spark,
        model,
        [random_text(2, 50, "αβ γδ εζ"), random_text(3, 50, "xy wv jy ba")],
    ):
        assert row.rejected and row.lang_pred in {"one", "two", "three"}


def test_handles_edge_case_texts(spark, model):
    for row in predict_languages(spark, model, corpora.EDGE_CASE_TEXTS):
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in {"one", "two", "three"} and 0 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)


def test_breaks_ties_by_language_name(spark):
    rows = [(1, "same words", "b"), (2, "same words", "a")]
    tied_model = language_id.fit_language_model(
        make_documents(spark, rows, ", lang string")
    )
    assert predict_languages(spark, tied_model, ["same words"])[0].lang_pred == "a"


def test_untrained_model_rejects_only_texts_without_letters(spark):
    empty_df = make_documents(spark, [], ", lang string")
    untrained_model = language_id.fit_language_model(empty_df)
    predictions = predict_languages(spark, untrained_model, ["some words", "123"])
    assert [(row.lang_pred, row.rejected) for row in predictions] == [
        ("und", False),
        ("und", True),
    ]
    assert language_id.identify_languages(empty_df, untrained_model).isEmpty()


def feature_counts(text):
    """Count the 16-bit hashes of each letter's unigram, forward bigram and centred trigram."""
    code_points = [ord(char.lower()) * char.isalpha() for char in f" {text} "]
    counts = Counter()
    for prev_code, code, next_code in zip(
        code_points, code_points[1:], code_points[2:]
    ):
        ngram_hash = 0
        for value in (code, next_code, prev_code) if code else ():
            ngram_hash = ((ngram_hash ^ ngram_hash >> 15) + value) * 0x9E3779B1 % 2**32
            counts[ngram_hash >> 16] += 1
    return counts


def test_scores_and_rejections_match_dense_centroid_reference(spark):
    rows = [
        (n, random_text(n, 3 + 9 * n, syllables), lang)
        for lang, syllables in SYLLABLES
        for n in range(6)
    ]
    doc_frequencies = Counter(
        feature for _, text, _ in rows for feature in feature_counts(text)
    )

    def compute_tfidf(text):
        weights = np.zeros(1 << 16)
        for feature, count in feature_counts(text).items():
            idf = 1 + math.log((1 + len(rows)) / (1 + doc_frequencies[feature]))
            weights[feature] = (1 + math.log(count)) * idf
        return weights / np.linalg.norm(weights)

    vector_sums = {
        lang: sum(compute_tfidf(row[1]) for row in rows if row[2] == lang)
        for lang, _ in SYLLABLES
    }

    def find_nearest_centroid(text):
        score, lang = max(
            (compute_tfidf(text) @ s / np.linalg.norm(s), lang)
            for lang, s in vector_sums.items()
        )
        return lang, sum(map(str.isalpha, text)).bit_length(), score

    correct_predictions = [
        nearest
        for _, text, lang in rows
        if (nearest := find_nearest_centroid(text))[0] == lang
    ]
    texts = [
        random_text(77, n, syllables)
        for _, syllables in [*SYLLABLES, (None, "xy ba")]
        for n in (9, 70)
    ]
    model = language_id.fit_language_model(
        make_documents(spark, rows, ", lang string"), 1
    )
    for text, row in zip(texts, predict_languages(spark, model, texts)):
        lang, length_bucket, score = find_nearest_centroid(text)
        bucket_key = max(
            pred[:2]
            for pred in correct_predictions
            if pred[0] == lang and pred[1] <= length_bucket
        )
        mean_score = np.mean(
            [pred[2] for pred in correct_predictions if pred[:2] == bucket_key]
        )
        assert (row.lang_pred, row.rejected) == (lang, score < mean_score / 2)
        assert row.score == pytest.approx(score, abs=1e-5)


def test_learns_300_languages_despite_skew_and_null_texts(spark):
    def make_text(language, seed):
        letters = random.Random(language).sample(range(0x4E00, 0x5E00), 6)
        return random_text(seed, 30, " ".join(map(chr, letters)))

    rows = [
        (n, make_text(language, n), f"l{language}")
        for language in range(300)
        for n in range(2)
    ]
    base_df = make_documents(
        spark, [(n, make_text(300, n), "l300") for n in range(5)], ", lang string"
    )
    duplicated_df = base_df.selectExpr("explode(sequence(1L, 30000L))", "text", "lang")
    invalid_df = spark.range(20_000).selectExpr(
        "id", "IF(id % 2 = 0, NULL, string(id))", "'l7'"
    )
    train_df = (
        make_documents(spark, rows, ", lang string")
        .union(duplicated_df)
        .union(invalid_df)
    )
    model = language_id.fit_language_model(train_df, sample_per_language=50)
    predictions = predict_languages(
        spark, model, [make_text(language, 9) for language in range(301)]
    )
    assert [row.lang_pred for row in predictions if not row.rejected] == [
        f"l{n}" for n in range(301)
    ]
    assert model.weights.values.nbytes < 1 << 20


def test_chunked_feature_counts_are_exact_and_use_bounded_memory(model, monkeypatch):
    texts = ["Ab, cd", random_text(1, 60_000, "é日 ba, K"), "", "12 34" * 400]
    monkeypatch.setattr(language_id, "PIECE_CHARACTERS", 999)
    batch = pa.array(texts)
    tracemalloc.start()
    features, counts, letter_counts = model.vectorizer.counts(batch)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    expected = [pair for text in texts for pair in sorted(feature_counts(text).items())]
    assert list(zip(features.values.tolist(), counts.tolist())) == expected
    assert letter_counts.tolist() == [sum(map(str.isalpha, text)) for text in texts]
    assert peak_bytes < 6 * batch.nbytes


def test_held_out_accuracy_on_sample_data(spark):
    data_dir = support.data_dir("sf0.1")
    true_languages = {
        row["doc_id"]: row["lang"]
        for row in corpora.read_table_rows(data_dir, "documents")
    }
    high_quality_ids = {
        row["doc_id"]
        for row in corpora.read_table_rows(data_dir, "labels")
        if row["quality"]
    }
    rows = jobs.languages(spark, data_dir).collect()
    assert len(rows) == len(true_languages)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    is_correct = [
        row.lang_pred == true_languages[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)
    assert sum(
        row.rejected for row in rows if row.doc_id in high_quality_ids
    ) <= 0.001 * len(high_quality_ids)
