"""Statistical tests that distinguish randomly generated tokens from words, paths and identifiers.

The token's encoding is inferred from its characters. Three statistics are then compared with their expected values
under uniform sampling from that alphabet: Pearson's chi-squared of the symbol counts, the number of character-class
runs (digits, uppercase, lowercase and punctuation), and the serial correlation of the symbol values.
"""

import math
import string
from collections import Counter
from itertools import pairwise
from statistics import NormalDist
from typing import NamedTuple

_ALPHANUMERIC = string.ascii_uppercase + string.ascii_lowercase + string.digits
# Alphabets used to encode keys, smallest first. A token is assigned the first one that contains all its characters.
ENCODINGS = {
    "hex": string.digits + "abcdef",
    "upper_hex": string.digits + "ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "base36": string.digits + string.ascii_lowercase,
    "upper_base36": string.digits + string.ascii_uppercase,
    "base62": _ALPHANUMERIC,
    "base64": _ALPHANUMERIC + "+/",
    "base64url": _ALPHANUMERIC + "-_",
}
_NORMAL = NormalDist()
# One-sided critical value: a test rejects only tokens that are too regular. Overly irregular tokens pass, since
# that is typical of hand-typed keys.
_CRITICAL_Z_SCORE = _NORMAL.inv_cdf(1 - 1e-4)
# Symbol repeat rate and character-class transition rate of ordinary tokens, relative to random tokens.
_ORDINARY_REPEATS, _ORDINARY_CHANGES = 2.5, 0.5


class RandomnessResult(NamedTuple):
    """Z-scores of the randomness tests. Higher scores indicate a more regular token.

    ``p_value`` is the probability that an ordinary token of this length looks at least as random, or 1 if any test
    rejects randomness. Short tokens cannot reach a small p-value because the tests lack statistical power.
    """

    encoding: str
    uniformity: float
    runs: float
    serial_correlation: float
    p_value: float


def run_randomness_tests(token: str) -> RandomnessResult | None:
    """Run all tests on a token. Return None if it matches no encoding or has fewer than two character classes."""
    symbols = set(token)
    encoding = next(
        (name for name, alphabet in ENCODINGS.items() if symbols.issubset(alphabet)),
        None,
    )
    if encoding is None or len(set(map(_character_class, symbols))) < 2:
        return None
    alphabet = ENCODINGS[encoding]
    z_scores = (
        _uniformity_z_score(token, alphabet, 1),
        _runs_z_score(token, alphabet, 1),
        _serial_correlation_z_score(token, alphabet),
    )
    # Stouffer's method. Serial correlation detects counting sequences but is weak on words, so it is used only to reject.
    ordinary_z_score = (
        _uniformity_z_score(token, alphabet, _ORDINARY_REPEATS)
        + _runs_z_score(token, alphabet, _ORDINARY_CHANGES)
    ) / 2**0.5
    return RandomnessResult(
        encoding,
        *z_scores,
        1.0 if max(z_scores) > _CRITICAL_Z_SCORE else _NORMAL.cdf(ordinary_z_score)
    )


def _character_class(symbol: str) -> tuple[bool, bool, bool]:
    return symbol.isdigit(), symbol.isupper(), symbol.islower()


def _uniformity_z_score(token: str, alphabet: str, repeat_factor: float) -> float:
    """Return the chi-squared z-score, assuming symbols repeat at ``repeat_factor`` times the random rate.

    Uses Patnaik's approximation of the noncentral distribution, followed by the Wilson-Hilferty transformation.
    """
    chi_squared = len(alphabet) * sum(
        count**2 for count in Counter(token).values()
    ) / len(token) - len(token)
    dof = len(alphabet) - 1
    noncentrality = (len(token) - 1) * (repeat_factor - 1)
    variance = 2 * (dof + 2 * noncentrality) / (9 * (dof + noncentrality) ** 2)
    return (math.cbrt(chi_squared / (dof + noncentrality)) - 1 + variance) / math.sqrt(
        variance
    )


def _runs_z_score(token: str, alphabet: str, transition_factor: float) -> float:
    """Return the run deficit z-score, assuming the class changes at ``transition_factor`` times the random rate."""
    same_class_prob = sum(
        (size / len(alphabet)) ** 2
        for size in Counter(map(_character_class, alphabet)).values()
    )
    rate = (1 - same_class_prob) * transition_factor
    n_pairs = len(token) - 1
    transitions = sum(
        prev != curr for prev, curr in pairwise(map(_character_class, token))
    )
    return (n_pairs * rate - transitions) / math.sqrt(n_pairs * rate * (1 - rate))


def _serial_correlation_z_score(token: str, alphabet: str) -> float:
    """Return the absolute z-score of the lag-1 autocorrelation of the symbol values."""
    values = [alphabet.index(symbol) for symbol in token]
    mean = sum(values) / len(values)
    covariance = sum((prev - mean) * (curr - mean) for prev, curr in pairwise(values))
    return abs(
        covariance / sum((value - mean) ** 2 for value in values) + 1 / len(values)
    ) * math.sqrt(len(values))
