"""Assess document quality with two fixed rules and a boosted tree model over text statistics.

Words are split on ASCII whitespace. The model is fitted on a bounded sample of the labelled
documents; scoring then takes a single pass without a shuffle.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardway.llm import frames, labelled
from wardway.llm.arrays import HashLookup, Ragged, RollingHash, mix64, window_starts
from wardway.llm.boosted_trees import BoostingParams, Forest, fit_forest
from wardway.llm.texts import (
    in_range,
    is_continuation,
    split_on_whitespace,
    append_newlines,
)
from wardway.session import pickle_module_by_value

pickle_module_by_value(__name__)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_word_lines",
    "n_distinct_words",
    "n_capitals",
    "n_digits",
    "n_marks",
)

# Feature name -> (numerator, denominator, monotonic constraint on the score).
FEATURES = {
    "length": ("n_words", None, 1),
    "word_length": ("word_chars", "n_words", 0),
    "line_length": ("n_words", "n_word_lines", 0),
    "variety": ("n_distinct_words", "n_words", 1),
    "symbol_share": ("n_symbols", "word_chars", -1),
    "capital_share": ("n_capitals", "word_chars", -1),
    "digit_share": ("n_digits", "word_chars", 0),
    "mark_share": ("n_marks", "word_chars", 0),
    "repeated_line_share": ("n_dup_lines", "n_word_lines", -1),
    "repeated_word_share": ("n_repeat_words", "n_words", -1),
}

_STATISTIC_FIELDS = ", ".join(f"{name} long" for name in STATISTICS)


def document_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns, computed over the full text. All are 0 if it is null or empty.

    ``word_chars`` counts the code points in words, ``n_symbols`` those in ``SYMBOLS`` and
    ``n_marks`` those that are ASCII punctuation. ``n_dup_lines`` counts the non-blank lines that
    duplicate an earlier line. ``n_repeat_words`` counts the words covered by an 8-gram that occurs
    more than once in the text.
    """
    return frames.annotate(docs, _compute_statistics, _STATISTIC_FIELDS)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_per_class: int = 10_000,
    boosting: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit boosted trees to the 0/1 ``labels.quality``, on up to ``sample_per_class`` rows per class.

    See ``labelled.training_sample`` for how null and conflicting labels are handled. With no
    labels, the model scores every document 0.5.
    """
    sample = labelled.training_sample(docs, labels, ["quality"], sample_per_class)
    statistics_df = document_statistics(sample).select("doc_id", "quality", *STATISTICS)
    table = statistics_df.toArrow().sort_by("doc_id")
    features = feature_matrix({name: table[name].to_numpy() for name in STATISTICS})
    monotonic_constraints = [constraint for _, _, constraint in FEATURES.values()]
    return fit_forest(
        features, table["quality"].to_numpy(), monotonic_constraints, boosting
    )


def assess_quality(
    docs: DataFrame,
    model: Forest,
    min_score: float = 0.5,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Add the ``STATISTICS`` columns, the model's ``quality_score``, ``base_failed`` and ``kept``.

    A document fails the base rules if it has fewer than ``min_words`` words (a null or empty text
    has none) or more than ``max_repeat_percent`` percent of its words are repeated. Any other
    document is kept if it scores at least ``min_score``.
    """
    fields = f"{_STATISTIC_FIELDS}, quality_score double"
    scored = frames.annotate(docs, partial(_score_block, model), fields)
    n_words = col("n_words")
    n_repeated = col("n_repeat_words")
    base_failed = (n_words < min_words) | (
        100 * n_repeated > max_repeat_percent * n_words
    )
    is_kept = ~base_failed & (col("quality_score") >= min_score)
    return scored.withColumns({"base_failed": base_failed, "kept": is_kept})


def feature_matrix(statistics: dict[str, np.ndarray]) -> np.ndarray:
    """Build a matrix with one row per document and one column per entry in ``FEATURES``."""
    columns = [
        statistics[numerator]
        / (np.maximum(statistics[denominator], 1) if denominator else 1)
        for numerator, denominator, _ in FEATURES.values()
    ]
    return np.stack(columns, axis=1)


def _score_block(model: Forest, block: pa.Array) -> dict:
    statistics = _compute_statistics(block)
    return statistics | {
        "quality_score": model.probabilities(feature_matrix(statistics))
    }


def _compute_statistics(block: pa.Array) -> dict[str, np.ndarray]:
    data = Ragged.from_binary(append_newlines(block))
    values = data.values
    words = split_on_whitespace(data)
    hashes = words.hashes

    def count_per_doc(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), data.bounds))

    is_digit = in_range(values, "0", "9")
    is_letter = in_range(values | np.uint8(0x20), "a", "z")
    punctuation = data.at(
        np.flatnonzero(in_range(values, "!", "~") & ~is_letter & ~is_digit)
    )
    lines_by_doc = [
        [
            line
            for line in data[row].tobytes().split(b"\n")
            if line and not line.isspace()
        ]
        for row in range(len(data))
    ]
    return {
        "n_words": hashes.sizes,
        "word_chars": hashes.sums(words.ends - words.starts)
        - count_per_doc(is_continuation(values)),
        "n_symbols": punctuation.sums(np.isin(punctuation.values, list(SYMBOLS))),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_by_doc]
        ),
        "n_repeat_words": _count_repeated_words(hashes),
        "n_word_lines": np.array([len(lines) for lines in lines_by_doc]),
        "n_distinct_words": hashes.tally()[0].sizes,
        "n_capitals": count_per_doc(in_range(values, "A", "Z")),
        "n_digits": count_per_doc(is_digit),
        "n_marks": punctuation.sizes,
    }


def _count_repeated_words(words: Ragged) -> np.ndarray:
    starts = window_starts(words, REPEAT_WINDOW)
    window_hashes = RollingHash(words.values).windows(REPEAT_WINDOW)[starts.values]
    window_hashes += np.repeat(
        mix64(np.arange(len(words), dtype=np.uint64)), starts.sizes
    )
    sorted_hashes = np.sort(window_hashes)
    matches, _ = HashLookup(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    ).find(window_hashes)
    repeat_starts = starts.at(matches)
    # Clip each window at the start of the next repeated window to avoid double-counting overlaps.
    gaps = np.diff(repeat_starts.values, append=len(words.values))
    return repeat_starts.sums(np.minimum(gaps, REPEAT_WINDOW))
