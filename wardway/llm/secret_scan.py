"""Detect and redact credentials using known patterns and randomness tests.

Candidates are long tokens and their long segments, since a key often ends a URL or follows a
prefix. Each goes through two checks. It is discarded if the tests in ``randomness`` show that it is
not random. Otherwise it is reported if the ``ordinary_names`` model rejects it as an ordinary name.

Both checks apply the Benjamini-Hochberg procedure over the whole corpus, stratified by encoding and
length class because statistical power grows with length. To the extent that the model holds,
``false_discovery_rate`` therefore bounds both the expected fraction of keys among discarded tokens
and the expected fraction of names among tokens rejected by the name model.

The corpus is read three times: to train, to calibrate and to scan. Only histograms are shuffled.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wardway.llm import frames
from wardway.llm.arrays import (
    Ragged,
    offsets_from_sizes,
    span_mask,
    ragged_arange,
    find_true_runs,
)
from wardway.llm.ordinary_names import (
    OUTSIDE_STATE,
    SPECIAL_CHARS,
    STATE_OF_BYTE,
    STATES,
    NameModel,
    transition_indices,
)
from wardway.llm.randomness import ENCODINGS, randomness_p_values, infer_encodings
from wardway.llm.texts import is_continuation, append_newlines, text_blocks
from wardway.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Known secret formats: kind -> (regex, minimum length of the last capture group).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]{14,})", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
RANDOM = "random"
KINDS = (*SECRET_PATTERNS, RANDOM)

# P-values are binned on a log scale: level l represents 2 ** (-l / LEVELS_PER_HALVING).
LEVELS_PER_HALVING, TOP_LEVEL = 4, 255

_TESTS = ["patterned", "strange"]
# Default threshold (a p-value of about 1e-6) for strata not seen during calibration.
_UNSEEN_LEVEL = 20 * LEVELS_PER_HALVING
# Separator sets to split on: none, those missing from each base64 variant, and all special chars.
_SEPARATORS = ("", "+/", "-_", SPECIAL_CHARS)
# Log-odds bonus for merging a short segment into an adjacent key, so it is not left unredacted.
PART_BONUS = 4.0


@dataclass(frozen=True)
class Calibration:
    """The trained name model and two level thresholds per encoding and length class.

    A token is considered non-random at or above its ``patterned`` threshold, and not an ordinary
    name at or above its ``strange`` threshold.
    """

    min_length: int
    names: NameModel
    patterned: Mapping[tuple[int, int], int]
    strange: Mapping[tuple[int, int], int]


def calibrate(
    docs: DataFrame, false_discovery_rate: float = 0.01, min_length: int = 20
) -> Calibration:
    """Train the name model on tokens shorter than ``min_length`` and fit thresholds on the rest."""
    texts = docs.select(frames.sanitized_text())
    transitions = frames.map_batches(
        texts, partial(_count_transitions, min_length), "step long, times long"
    )
    transitions, frequencies = (
        col.to_numpy() for col in transitions.groupBy("step").sum("times").toArrow()
    )
    names = NameModel.learned(np.bincount(transitions, frequencies, STATES**2))

    schema = "encoding int, length_class int, patterned int, strange int"
    scores = frames.map_batches(
        texts, partial(_compute_token_levels, min_length, names), schema
    )
    levels = scores.unpivot(["encoding", "length_class"], _TESTS, "test", "level")
    # Safe to collect: at most 256 levels per test, encoding and power-of-two length class.
    histogram = levels.groupBy(*levels.columns).count().collect()
    strata = defaultdict(dict)
    for encoding, length_class, test, level, count in histogram:
        strata[test, (encoding, length_class)][level] = count
    thresholds = {test: {} for test in _TESTS}
    for (test, stratum), counts in strata.items():
        thresholds[test][stratum] = benjamini_hochberg_cutoff(
            counts, false_discovery_rate
        )
    return Calibration(min_length, names, **thresholds)


def benjamini_hochberg_cutoff(
    counts: Mapping[int, int], false_discovery_rate: float
) -> int:
    """Return the lowest level the Benjamini-Hochberg procedure rejects, given counts by level."""
    levels = sorted(counts, reverse=True)
    total = sum(counts.values())
    rejected = [
        level
        for level, rank in zip(levels, accumulate(counts[level] for level in levels))
        if 2 ** (-level / LEVELS_PER_HALVING) <= false_discovery_rate * rank / total
    ]
    return min(rejected, default=TOP_LEVEL + 1)


def find_secrets(
    docs: DataFrame,
    calibration: Calibration | None = None,
    redact_with: str | None = None,
) -> DataFrame:
    """Add a ``secrets`` array of (``kind``, ``start``, ``end``) findings, sorted by start and kind.

    Offsets are zero-based code point positions with exclusive ends. Pattern matches may overlap
    each other; a random token is reported unless another finding covers it. Null or empty text has
    no findings. If ``calibration`` is omitted, it is computed from ``docs``. Setting
    ``redact_with`` also adds a ``redacted`` column, in which that placeholder replaces each finding
    or group of overlapping findings.
    """
    schema = "secrets array<struct<kind:string, start:int, end:int>>"
    if redact_with is not None:
        schema += ", redacted string"
    kernel = partial(_scan_block, calibration or calibrate(docs), redact_with)
    return frames.annotate(docs, kernel, schema)


def _iter_byte_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Ragged]:
    for batch in batches:
        for block in text_blocks(batch[0]):
            yield Ragged.from_binary(append_newlines(batch[0][block]))


def _extract_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Ragged:
    indices = ragged_arange(starts, ends - starts)
    return Ragged(values[indices.values], indices.bounds)


def _count_transitions(
    min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(STATES**2, np.int64)
    for data in _iter_byte_blocks(batches):
        in_token = STATE_OF_BYTE.take(data.values) != OUTSIDE_STATE
        starts, ends = find_true_runs(in_token)
        is_long = ends - starts >= min_length
        in_token &= ~span_mask(len(in_token), starts[is_long], ends[is_long])
        short_tokens = Ragged(
            data.values[in_token], offsets_from_sizes((ends - starts)[~is_long])
        )
        counts += np.bincount(transition_indices(short_tokens), minlength=len(counts))
    yield pa.record_batch({"step": np.flatnonzero(counts), "times": counts[counts > 0]})


def _find_candidate_spans(
    values: np.ndarray, min_length: int, names: NameModel
) -> np.ndarray:
    """Return start and end offsets of the tokens and segments of at least ``min_length`` bytes."""
    starts, ends = find_true_runs(STATE_OF_BYTE.take(values) != OUTSIDE_STATE)
    # Keep only the long tokens, each with its trailing delimiter.
    indices = ragged_arange(
        *(arr[ends - starts >= min_length] for arr in (starts, ends - starts + 1))
    )
    tokens = Ragged(values[indices.values], indices.bounds)
    in_token = STATE_OF_BYTE.take(tokens.values) != OUTSIDE_STATE
    spans = [
        find_true_runs(in_token & ~np.isin(tokens.values, list(seps.encode())))
        for seps in _SEPARATORS
    ]
    starts, ends = np.hstack(
        [*spans, _find_most_random_spans(tokens, *spans[-1], names)]
    )
    long_spans = np.stack([starts, ends])[:, ends - starts >= min_length]
    return indices.values[np.unique(long_spans, axis=1)]


def _find_most_random_spans(
    tokens: Ragged, starts: np.ndarray, ends: np.ndarray, names: NameModel
) -> np.ndarray:
    """Find each token's contiguous segments with the highest log-odds of base64 versus a name.

    This separates a key from the surrounding path even if the key itself contains slashes.
    """
    name_scores = names.log_likelihoods(_extract_spans(tokens.values, starts, ends))
    key_scores = PART_BONUS - np.log(64) * (ends - starts)
    log_odds = Ragged(key_scores - name_scores, starts.searchsorted(tokens.bounds))
    spans = []
    for token_idx in np.flatnonzero(log_odds.sizes > 2).tolist():
        prefix_sums = np.append(0, np.cumsum(log_odds[token_idx]))
        offset = log_odds.bounds[token_idx]
        last = np.argmax(prefix_sums[1:] - np.minimum.accumulate(prefix_sums[:-1]))
        spans.append(
            (starts[offset + prefix_sums[: last + 1].argmin()], ends[offset + last])
        )
    return np.array(spans, np.int64).reshape(-1, 2).T


def _score_tokens(
    data: Ragged, min_length: int, names: NameModel
) -> dict[str, np.ndarray]:
    """Return the byte span, encoding, length class and both test levels for each candidate.

    By Markov's inequality, an ordinary name has a key-to-name likelihood ratio of r or more with
    probability at most 1 / r. This bound is the p-value used for the ``strange`` level.
    """
    starts, ends = _find_candidate_spans(data.values, min_length, names)
    encodings = infer_encodings(_extract_spans(data.values, starts, ends))
    starts, ends, encodings = (arr[encodings >= 0] for arr in (starts, ends, encodings))
    log_p_values = np.zeros((len(_TESTS), len(starts)))
    for encoding_idx, groups in enumerate(ENCODINGS.values()):
        if (mask := encodings == encoding_idx).any():
            tokens = _extract_spans(data.values, starts[mask], ends[mask])
            key_log_likelihoods = -tokens.sizes * np.log(len("".join(groups)))
            log_p_values[0, mask] = np.log(
                np.maximum(randomness_p_values(tokens, groups), 1e-300)
            )
            log_p_values[1, mask] = names.log_likelihoods(tokens) - key_log_likelihoods
    levels = np.clip(
        -LEVELS_PER_HALVING * log_p_values / np.log(2), 0, TOP_LEVEL
    ).astype(np.int32)
    return {
        "start": starts,
        "end": ends,
        "encoding": encodings.astype(np.int32),
        "length_class": np.log2(ends - starts).astype(np.int32),
        **dict(zip(_TESTS, levels)),
    }


def _compute_token_levels(
    min_length: int, names: NameModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for data in _iter_byte_blocks(batches):
        yield pa.record_batch(_score_tokens(data, min_length, names)).drop_columns(
            ["start", "end"]
        )


def _scan_block(calibration: Calibration, mark: str | None, block: pa.Array) -> dict:
    findings = [[] for _ in range(len(block))]
    for kind, (pattern, min_length) in SECRET_PATTERNS.items():
        # Arrow's regex matcher is fast but returns no offsets, so use it only to prefilter rows.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(block, pattern)
        ).to_pylist():
            matches = re.finditer(pattern, block[row].as_py(), re.ASCII)
            findings[row] += [
                (kind, *m.span()) for m in matches if len(m[m.lastindex]) >= min_length
            ]
    for row, start, end in _find_random_tokens(calibration, block):
        findings[row].append((RANDOM, start, end))
    secrets = [list(_drop_covered_findings(row_findings)) for row_findings in findings]
    if mark is None:
        return {"secrets": secrets}
    redacted = [
        mark.join(_iter_unmatched_text(*pair))
        for pair in zip(block.to_pylist(), secrets)
    ]
    return {"secrets": secrets, "redacted": redacted}


def _iter_unmatched_text(
    text: str, findings: list[tuple[str, int, int]]
) -> Iterator[str]:
    max_end = 0
    for _, start, end in findings:
        if start >= max_end:
            yield text[max_end:start]
        max_end = max(max_end, end)
    yield text[max_end:]


def _find_random_tokens(
    calibration: Calibration, block: pa.Array
) -> Iterator[tuple[int, int, int]]:
    data = Ragged.from_binary(append_newlines(block))
    scores = _score_tokens(data, calibration.min_length, calibration.names)
    strata = list(zip(scores["encoding"].tolist(), scores["length_class"].tolist()))
    is_random = scores["patterned"] < [
        calibration.patterned.get(key, _UNSEEN_LEVEL) for key in strata
    ]
    is_random &= scores["strange"] >= [
        calibration.strange.get(key, _UNSEEN_LEVEL) for key in strata
    ]
    starts = scores["start"][is_random]
    ends = scores["end"][is_random]
    rows = data.owners_at(starts)
    continuations = np.flatnonzero(is_continuation(data.values))
    extra_bytes = np.searchsorted(continuations, starts) - np.searchsorted(
        continuations, data.bounds[rows]
    )
    shift = data.bounds[rows] + extra_bytes
    return zip(rows.tolist(), (starts - shift).tolist(), (ends - shift).tolist())


def _drop_covered_findings(
    findings: list[tuple[str, int, int]],
) -> Iterator[tuple[str, int, int]]:
    max_end = 0
    for kind, start, end in sorted(
        findings, key=lambda f: (f[1], KINDS.index(f[0]), -f[2])
    ):
        if kind != RANDOM or end > max_end:
            yield kind, start, end
        max_end = max(max_end, end)
