"""Statistical tests of whether strings were drawn at random from an encoding's alphabet."""

import math
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np

from wardway.llm.arrays import Ragged, differs_from_previous
from wardway.session import pickle_module_by_value

pickle_module_by_value(__name__)

VOWELS = "aeiou"
CONSONANTS = "".join(letter for letter in ascii_lowercase if letter not in VOWELS)

# Common key encodings and their character classes, ordered by ascending alphabet size.
ENCODINGS = {
    "decimal": ("01234", "56789"),
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "lower_case": (VOWELS, CONSONANTS),
    "upper_case": (VOWELS.upper(), CONSONANTS.upper()),
    "base32": (ascii_uppercase, "234567"),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "letters": (ascii_uppercase, ascii_lowercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (ascii_uppercase, ascii_lowercase, digits, "+/"),
    "base64url": (ascii_uppercase, ascii_lowercase, digits, "-_"),
}

_ENCODING_MASKS = np.array(
    [
        sum(
            (chr(code) in "".join(groups)) << bit
            for bit, groups in enumerate(ENCODINGS.values())
        )
        for code in range(256)
    ]
)


def infer_encodings(tokens: Ragged) -> np.ndarray:
    """Return the index of the smallest matching encoding per non-empty token, or -1 if none."""
    match_masks = np.bitwise_and.reduceat(
        _ENCODING_MASKS[tokens.values], tokens.bounds[:-1]
    )
    return np.frexp(match_masks & -match_masks)[1] - 1


def randomness_p_values(tokens: Ragged, groups: tuple[str, ...]) -> np.ndarray:
    """Return each token's p-value under the null hypothesis of i.i.d. uniform characters.

    Combines four tests with Simes' method: chi-squared tests on characters and on character
    classes, a runs test on character classes, and a serial correlation test on adjacent characters.
    """
    alphabet = np.frombuffer("".join(groups).encode(), np.uint8)
    byte_to_symbol = np.zeros(256, np.int64)
    byte_to_symbol[alphabet] = np.arange(len(alphabet))
    sizes = np.array([len(group) for group in groups])
    symbols = Ragged(byte_to_symbol[tokens.values], tokens.bounds)
    group_ids = Ragged(
        np.repeat(np.arange(len(groups)), sizes)[symbols.values], tokens.bounds
    )
    p_values = [
        chi_squared(symbols, np.full(len(alphabet), 1 / len(alphabet))),
        chi_squared(group_ids, sizes / len(alphabet)),
        runs_test(group_ids, sizes / len(alphabet)),
        serial_correlation(symbols, len(alphabet)),
    ]
    simes_factors = len(p_values) / np.arange(1, len(p_values) + 1)
    return (np.sort(np.stack(p_values, axis=1)) * simes_factors).min(axis=1)


def chi_squared(rows: Ragged, probs: np.ndarray) -> np.ndarray:
    """Return each row's goodness-of-fit p-value against the symbol probabilities ``probs``.

    Tokens are far too short for the asymptotic distribution, so this uses a chi-squared
    distribution matched to the statistic's exact mean, variance and skewness.
    """
    k = len(probs)
    n = rows.sizes.astype(float)
    inv_sum = (1 / probs).sum()
    counts = np.bincount(
        rows.owners() * k + rows.values, minlength=len(rows) * k
    ).reshape(-1, k)
    statistic = counts**2 @ (1 / probs) / n - n
    variance = 2 * (k - 1) + (inv_sum - k**2 - 2 * k + 2) / n
    third_moment = (
        8 * (k - 1)
        + (22 * inv_sum - 18 * k**2 - 36 * k + 32) / n
        + (
            (probs**-2.0).sum()
            - (3 * k + 22) * inv_sum
            + 2 * k**3
            + 18 * k**2
            + 28 * k
            - 24
        )
        / n**2
    )
    dof = 8 * variance**3 / third_moment**2
    ratio = 1 + (statistic - (k - 1)) * np.sqrt(2 / (dof * variance))
    # Wilson-Hilferty approximation: the cube root of a chi-squared variable is close to normal.
    cbrt_variance = 2 / (9 * dof)
    return _upper_tail((np.cbrt(ratio) - 1 + cbrt_variance) / np.sqrt(cbrt_variance))


def runs_test(rows: Ragged, probs: np.ndarray) -> np.ndarray:
    """Return a two-sided p-value for each row's number of runs, assuming independent draws."""
    changes = differs_from_previous(rows.values)
    changes[rows.bounds[:-1]] = False
    n_pairs, p_same = rows.sizes - 1, (probs**2).sum()
    variance = n_pairs * p_same * (1 - p_same) + 2 * (n_pairs - 1) * (
        (probs**3).sum() - p_same**2
    )
    deviation = np.maximum(np.abs(rows.sums(changes) - n_pairs * (1 - p_same)) - 0.5, 0)
    return 2 * _upper_tail(deviation / np.sqrt(variance))


def serial_correlation(rows: Ragged, alphabet_size: int) -> np.ndarray:
    """Return a two-sided p-value for the lag-1 autocorrelation of each row's symbol indices."""
    z_scores = (rows.values - (alphabet_size - 1) / 2) / math.sqrt(
        (alphabet_size**2 - 1) / 12
    )
    products = z_scores * np.roll(z_scores, 1)
    products[rows.bounds[:-1]] = 0
    return 2 * _upper_tail(np.abs(rows.sums(products)) / np.sqrt(rows.sizes - 1))


def _upper_tail(z_scores: np.ndarray) -> np.ndarray:
    return np.array([math.erfc(z / math.sqrt(2)) / 2 for z in z_scores.tolist()])
