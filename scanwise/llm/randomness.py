"""Statistical randomness tests that distinguish generated keys from words, names and paths.

A token is interpreted as digits in the smallest encoding whose alphabet contains all its characters.
Generated digits are uniform and independent, so three classic tests (Knuth, "The Art of Computer
Programming", section 3.3.2) find only chance deviation. In natural text the deviation grows with length.
"""

import math
from collections import Counter
from functools import cache
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np

# Encodings and their alphabets, smallest first.
ALPHABETS = {
    "hex": digits + "abcdef",
    "hex_upper": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "base36_upper": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}

# Assumed minimum contribution of each character of natural text to the summed test statistics.
TEXT_DEVIATION_PER_CHARACTER = 0.8


class RandomnessResult(NamedTuple):
    """A token's encoding and the probability that natural text of the same length looks at least as random."""

    encoding: str
    p_value: float


def infer_encoding(token: str) -> str | None:
    """Return the smallest encoding whose alphabet covers the token, or None if there is no match.

    Plain numbers and lowercase, uppercase or capitalized words also return None.
    """
    if token.isdigit() or (
        token.isalpha() and (token[1:].islower() or token.isupper())
    ):
        return None
    token_chars = set(token)
    return next(
        (
            name
            for name, alphabet in ALPHABETS.items()
            if token_chars.issubset(alphabet)
        ),
        None,
    )


def assess_randomness(token: str) -> RandomnessResult | None:
    """Run the randomness tests on an unpadded token. Return None if no encoding matches."""
    encoding = infer_encoding(token)
    if encoding is None:
        return None
    alphabet = ALPHABETS[encoding]
    values = np.fromiter(map(alphabet.index, token), np.int64, len(token))
    chi_squared, dof = pooled_chi_squared(token, alphabet)
    z_scores = (
        max(uniformity_z_score(values, len(alphabet)), 0),
        runs(values, len(alphabet)),
        serial_correlation(values),
    )
    deviation = chi_squared + sum(score**2 for score in z_scores)
    # For natural text the sum is noncentral chi-squared, so its square root is roughly normal with variance 1.
    expected = dof + len(z_scores) - 1 + TEXT_DEVIATION_PER_CHARACTER * len(token)
    return RandomnessResult(
        encoding,
        math.erfc((math.sqrt(expected) - math.sqrt(deviation)) / math.sqrt(2)) / 2,
    )


def uniformity_z_score(values: np.ndarray, base: int) -> float:
    """Return the chi-squared statistic of the digit counts as a z-score (Wilson-Hilferty approximation)."""
    expected = len(values) / base
    variance = 2 / (9 * (base - 1))
    statistic = ((np.bincount(values, minlength=base) - expected) ** 2).sum() / expected
    return ((statistic / (base - 1)) ** (1 / 3) - 1 + variance) / math.sqrt(variance)


def pooled_chi_squared(token: str, alphabet: str) -> tuple[float, int]:
    """Return the chi-squared statistic over character classes and its degrees of freedom.

    Pooling characters into classes gives enough observations per bin even for short tokens.
    """
    observed = Counter(map(_character_class, token))
    class_sizes = Counter(map(_character_class, alphabet))
    expected = {
        char_class: len(token) * size / len(alphabet)
        for char_class, size in class_sizes.items()
    }
    return (
        sum(
            (observed[char_class] - count) ** 2 / count
            for char_class, count in expected.items()
        ),
        len(class_sizes) - 1,
    )


def runs(values: np.ndarray, base: int) -> float:
    """Return the runs test z-score, splitting digits into the lower and upper halves of the alphabet."""
    in_upper_half = values >= base / 2
    n_pairs = len(values) - 1
    return (
        2 * np.count_nonzero(in_upper_half[1:] != in_upper_half[:-1]) - n_pairs
    ) / math.sqrt(n_pairs)


def serial_correlation(values: np.ndarray) -> float:
    """Return the lag-1 autocorrelation as a z-score. A constant sequence is treated as fully correlated."""
    centred = values - values.mean()
    correlation = (
        centred[1:] @ centred[:-1] / (centred @ centred) if centred.any() else 1.0
    )
    return (correlation + 1 / len(values)) * math.sqrt(len(values))


@cache
def _character_class(character: str) -> tuple[bool, bool, bool, bool]:
    return (
        character.isdigit(),
        character.isalpha(),
        character.isupper(),
        character in "aeiouAEIOU",
    )
