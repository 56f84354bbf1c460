"""Select anchors from a batch of texts by winnowing, and extend matches around them.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the n-gram with the minimum hash in each
sliding window of words. Adjacent windows usually select the same n-gram, so only about a fifth of
all positions become seeds, yet identical windows always contain the same seed at the same offset.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wardway.llm.arrays import (
    Ragged,
    RollingHash,
    differs_from_previous,
    mix64,
    window_starts,
)
from wardway.llm.texts import split_on_whitespace, append_newlines
from wardway.session import pickle_module_by_value

pickle_module_by_value(__name__)


@dataclass(frozen=True)
class WinnowingConfig:
    """The minimum duplicate span length (``min_words``) and anchor n-gram size (``anchor_words``).

    Shorter anchors produce fewer seeds but more chance matches. The result is the same.
    """

    min_words: int = 13
    anchor_words: int = 6

    def __post_init__(self):
        if not 1 <= self.anchor_words <= self.min_words:
            raise ValueError(
                "an anchor needs a word, and cannot be longer than a repeat"
            )

    @property
    def reach(self) -> int:
        """The maximum number of words in a window on either side of its anchor."""
        return self.min_words - self.anchor_words


class Seeds:
    """The anchor positions selected by winnowing a batch of texts.

    Attributes:
        words: The word hashes of each text. All positions index into the flattened values.
        places: The start position of each seed's anchor, in ascending order.
        anchors: The hash of each seed's anchor.
        windows: For each seed, the start positions of the windows that selected it.
    """

    def __init__(self, texts: pa.Array, config: WinnowingConfig):
        self.words = split_on_whitespace(
            Ragged.from_binary(append_newlines(texts))
        ).hashes
        self._winnowing, self._running = config, RollingHash(self.words.values)
        ngram_hashes = mix64(self._running.windows(config.anchor_words))
        starts = window_starts(self.words, config.min_words).values
        positions = starts + _sliding_argmin(ngram_hashes, config.reach + 1)[starts]
        run_starts = np.flatnonzero(differs_from_previous(positions))
        self.places = positions[run_starts]
        self.anchors = ngram_hashes[positions[run_starts]]
        self.windows = Ragged(starts, np.append(run_starts, len(starts)))

    def flanks(self, positions: np.ndarray) -> np.ndarray:
        """Return 32-bit hashes of the words to the left and right of each anchor, nearest first.

        Positions outside the anchor's text are padded with 0.
        """
        steps = np.arange(self._winnowing.reach)
        indices = positions[:, None, None] + np.stack(
            [~steps, self._winnowing.anchor_words + steps]
        )
        rows = self.words.owners_at(positions)[:, None, None]
        in_bounds = (indices >= self.words.bounds[rows]) & (
            indices < self.words.bounds[rows + 1]
        )
        hashes = self.words.values.take(indices, mode="clip").astype(np.uint32)
        return np.maximum(hashes, 1) * in_bounds

    def extend(
        self, positions: np.ndarray, other_flanks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend anchors in both directions while words match; return the match starts and ends."""
        flanks = self.flanks(positions)
        matches = np.logical_and.accumulate(
            (flanks == other_flanks) & (flanks > 0), axis=2
        )
        left, right = matches.sum(axis=2).T
        return positions - left, positions + self._winnowing.anchor_words + right

    def window_hashes(self, starts: np.ndarray) -> np.ndarray:
        """Return the hash of the full window at each start position."""
        return mix64(self._running.spans(starts, starts + self._winnowing.min_words))


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each ``width``-hash window by high bits; the first offset wins ties."""
    count = max(len(hashes) - width + 1, 0)
    low_mask = np.uint64((1 << width.bit_length()) - 1)
    high_bits = hashes & ~low_mask
    minima = high_bits[:count].copy()
    for offset in range(1, width):
        np.minimum(
            minima, high_bits[offset : offset + count] | np.uint64(offset), out=minima
        )
    return (minima & low_mask).view(np.int64)
