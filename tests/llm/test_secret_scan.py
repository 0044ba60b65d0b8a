"""Tests for secret scanning. All keys and passwords are synthetic."""

import random
import re

import numpy as np
import pytest

from scanwise.llm import randomness

_rng = random.Random(3)
_IDENTIFIER_PARTS = "get set user account manager factory request handler default buffer stream reader value index".split()

RANDOM_KEYS = [
    "".join(_rng.choices(randomness.ALPHABETS[encoding], k=length))
    for encoding in ("hex_upper", "base32", "base36", "base62", "base64", "base64url")
    for length in (32, 40, 64)
    for _ in range(10)
]
IDENTIFIERS = [
    *(
        "".join(part.title() for part in _rng.choices(_IDENTIFIER_PARTS, k=5))
        for _ in range(100)
    ),
    *(
        separator.join(_rng.choices(_IDENTIFIER_PARTS, k=5)) + "2"
        for separator in "/_-"
        for _ in range(50)
    ),
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "X1" * 20,
    "2024-01-31T00-00-00-000000Z",
    "Donaudampfschifffahrtsgesellschaft",
    "3141592653589793238462643383279",
]

REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 16),
    ("hex", r"([0-9a-f]+)", 32),
]


@pytest.mark.parametrize("base", [16, 64])
def test_scores_are_standard_normal_for_random_digits(base):
    scores = np.array(
        [
            (
                randomness.uniformity_z_score(digits, base),
                randomness.runs(digits, base),
                randomness.serial_correlation(digits),
            )
            for digits in np.random.default_rng(1).integers(base, size=(3000, 48))
        ]
    )
    assert scores.mean(axis=0) == pytest.approx([0, 0, 0], abs=0.1)
    assert scores.std(axis=0) == pytest.approx([1, 1, 1], abs=0.1)
