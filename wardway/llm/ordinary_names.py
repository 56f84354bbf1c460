"""Distinguish ordinary words, names and paths from secret keys when randomness tests cannot.

A token of twenty or so characters is often too short for a randomness test to reject. However, a
name is far more likely under a name model than under a uniform distribution, and a key far less
likely. The model is a mixture of three character-level Markov chains: mixed-case names, uppercase
names, and the corpus's own short tokens, which adapt the model to the corpus's languages.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np

from wardway.llm.arrays import Ragged
from wardway.llm.randomness import VOWELS
from wardway.session import pickle_module_by_value

pickle_module_by_value(__name__)

SPECIAL_CHARS = "+/-_"
CHAR_CLASSES = (ascii_lowercase, ascii_uppercase, digits, SPECIAL_CHARS)
# Transition probabilities between character classes in a mixed-case name.
CLASS_TRANSITIONS = (
    (0.86, 0.06, 0.02, 0.06),
    (0.72, 0.21, 0.03, 0.04),
    (0.08, 0.08, 0.66, 0.18),
    (0.62, 0.20, 0.12, 0.06),
)
# Approximate frequencies of a-z per thousand letters in European languages.
LETTER_FREQUENCIES = (
    *(80, 15, 35, 42, 135, 18, 20, 30, 72, 4, 9, 48, 28),
    *(72, 65, 24, 4, 66, 68, 76, 38, 12, 12, 5, 12, 5),
)
# Weight multiplier for transitions between a vowel and a consonant.
ALTERNATION = 2.2

CHARACTERS = "".join(CHAR_CLASSES)
# The start state of a token, also used for every non-token character.
OUTSIDE_STATE = len(CHARACTERS)
STATES = OUTSIDE_STATE + 1
STATE_OF_BYTE = np.array(
    [CHARACTERS.find(chr(code)) % STATES for code in range(256)], np.uint16
)

# Pseudocount: the number of observed transitions from a character needed to outweigh the prior.
_PRIOR_TRANSITIONS = 100


@dataclass(frozen=True)
class NameModel:
    """A mixture of Markov chains, stored as each chain's natural-log transition probabilities."""

    log_chances: np.ndarray

    @staticmethod
    def learned(transition_counts: np.ndarray) -> "NameModel":
        """Fit the model to the transition counts of a corpus's short tokens."""
        prior = _prior_probabilities()
        case_swap = np.append(
            [CHARACTERS.index(char) for char in CHARACTERS.swapcase()], OUTSIDE_STATE
        )
        smoothed = (
            transition_counts.reshape(STATES, STATES) + _PRIOR_TRANSITIONS * prior
        )
        chains = [
            prior,
            prior[case_swap][:, case_swap],
            smoothed / smoothed.sum(axis=1, keepdims=True),
        ]
        return NameModel(np.log(np.maximum(chains, 1e-300)).reshape(len(chains), -1))

    def log_likelihoods(self, tokens: Ragged) -> np.ndarray:
        """Return the log-likelihood of each token, conditional on its length."""
        transitions = transition_indices(tokens)
        chain_scores = [tokens.sums(chain[transitions]) for chain in self.log_chances]
        return np.logaddexp.reduce(chain_scores) - np.log(len(chain_scores))


def transition_indices(tokens: Ragged) -> np.ndarray:
    """Return the flat index of the transition into each byte. Tokens must be non-empty."""
    states = STATE_OF_BYTE.take(tokens.values)
    previous = np.roll(states, 1)
    previous[tokens.bounds[:-1]] = OUTSIDE_STATE
    return previous * np.uint16(STATES) + states


def _prior_probabilities() -> np.ndarray:
    classes = np.repeat(np.arange(len(CHAR_CLASSES)), list(map(len, CHAR_CLASSES)))
    is_vowel = np.array([char.lower() in VOWELS for char in CHARACTERS])
    is_letter = np.array([char.isalpha() for char in CHARACTERS])
    alternates = np.outer(is_letter, is_letter) & (is_vowel[:, None] != is_vowel)
    frequencies = np.append(
        LETTER_FREQUENCIES * 2, np.ones(len(digits + SPECIAL_CHARS))
    )
    weights = frequencies * np.where(alternates, ALTERNATION, 1)
    within_class = weights / (weights @ (classes[:, None] == classes))
    probabilities = np.array(CLASS_TRANSITIONS)[classes][:, classes] * within_class
    # The start state reuses the transition probabilities of a special character.
    return np.pad(np.vstack([probabilities, probabilities[-1]]), ((0, 0), (0, 1)))
