"""Secret scanning tests. All credentials are fake test data."""

import base64
import hashlib
import random
import re
import string

import numpy as np
import pytest

from countercheck.llm import queries
from countercheck.llm.randomness import chi_squared_tail, run_randomness_tests

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
ALPHABETS = {
    "hex": "0123456789ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "base36": string.ascii_lowercase + string.digits,
    "base62": string.ascii_letters + string.digits,
}
NON_SECRET_STRINGS = [
    "Donaudampfschifffahrtsgesellschaft",
    "INTERNATIONALIZATIONS",
    "getUserNameFromDatabaseConnection",
    "a-rather-long-hyphenated-phrase",
    "/usr/share/applications/settings",
    "12345678901234567890123",
    "A1A1A1A1A1A1A1A1A1A1A1A1",
    "abcdefghijklmnopqrstuvwxyz0123456789",
]


def find_pattern_spans(text):
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def random_base64_key(seed, num_bytes=24):
    return base64.b64encode(random.Random(seed).randbytes(num_bytes)).decode()


@pytest.mark.parametrize(
    ("statistic", "degrees"), [(3.841, 1), (5.991, 2), (24.996, 15), (82.529, 63)]
)
def test_chi_squared_tail_at_five_percent_critical_values(statistic, degrees):
    assert chi_squared_tail(statistic, degrees) == pytest.approx(0.05, abs=1e-4)


@pytest.mark.parametrize("encoding", ALPHABETS)
def test_random_tokens_pass_randomness_tests_at_expected_rate(encoding):
    rng = random.Random(0)
    results = [
        run_randomness_tests("".join(rng.choices(ALPHABETS[encoding], k=32)))
        for _ in range(2000)
    ]
    assert np.mean([result.encoding == encoding for result in results]) > 0.99
    assert np.mean([result.combined < 0.01 for result in results]) < 0.025


def test_each_randomness_test_detects_its_target_pattern():
    sequential_result = run_randomness_tests(string.digits + string.ascii_lowercase)
    assert (
        sequential_result.uniformity == 1
        and sequential_result.runs < 1e-6
        and sequential_result.serial_correlation < 1e-6
    )
    assert run_randomness_tests("a7a77aa7aaa777a7aa77a7a7").uniformity < 1e-6
