"""Statistical tests of whether a token could be uniformly random in its encoding."""

import math
import string
from collections import Counter
from itertools import pairwise
from typing import NamedTuple

_DIGITS = string.digits
_LOWER = string.ascii_lowercase
_UPPER = string.ascii_uppercase


class Encoding:
    """An alphabet made up of character classes, such as digits and uppercase letters."""

    def __init__(self, name: str, *classes: str):
        self.name = name
        self.values = {symbol: value for value, symbol in enumerate("".join(classes))}
        self.classes = {
            symbol: char_class for char_class in classes for symbol in char_class
        }


# Smallest alphabet first. A token matches the first encoding that contains all of its characters.
_NARROW_ENCODINGS = (
    Encoding("hex", _DIGITS, _LOWER[:6]),
    Encoding("hex", _DIGITS, _UPPER[:6]),
    Encoding("base32", "234567", _UPPER),
    Encoding("base36", _DIGITS, _LOWER),
    Encoding("base36", _DIGITS, _UPPER),
)
_WIDE_ENCODINGS = (
    Encoding("base62", _DIGITS, _UPPER, _LOWER),
    Encoding("base64", _DIGITS + "+/", _UPPER, _LOWER),
    Encoding("base64", _DIGITS + "-_", _UPPER, _LOWER),
)


class RandomnessResult(NamedTuple):
    """P-values under the null hypothesis that a token is random. Words get very small p-values."""

    encoding: str
    uniformity: float
    runs: float
    serial_correlation: float

    @property
    def combined(self) -> float:
        """The Simes combined p-value, which stays valid for positively dependent tests."""
        p_values = sorted(self[1:])
        return min(len(p_values) * p / rank for rank, p in enumerate(p_values, 1))


def infer_encoding(token: str) -> Encoding | None:
    """Return the narrowest encoding that fits the token, or None for numbers and paths.

    An all-letter token is far more likely to be a word than a key that happens to lack digits. It
    is tested against a wide alphabet, where using only one letter case is clearly non-random.
    """
    if token.isdigit():
        return None
    symbols = set(token)
    candidates = (
        _WIDE_ENCODINGS if token.isalpha() else _NARROW_ENCODINGS + _WIDE_ENCODINGS
    )
    return next(
        (encoding for encoding in candidates if symbols <= encoding.values.keys()), None
    )


def run_randomness_tests(token: str) -> RandomnessResult | None:
    """Run all tests on a token of at least three characters. Return None if no encoding fits."""
    encoding = infer_encoding(token)
    if encoding is None:
        return None
    mean = (len(encoding.values) - 1) / 2
    centred = [encoding.values[symbol] - mean for symbol in token]
    variance = (len(encoding.values) ** 2 - 1) / 12
    return RandomnessResult(
        encoding.name,
        _uniformity_test(token, encoding),
        _runs_test(centred),
        _serial_correlation_test(centred, variance),
    )


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Return the chi-squared upper-tail probability for integer degrees of freedom `dof`."""
    x = max(statistic, 1e-300) / 2
    shapes = (i + dof % 2 / 2 for i in range(dof // 2))
    series = sum(math.exp(a * math.log(x) - x - math.lgamma(a + 1)) for a in shapes)
    return min(1.0, series + dof % 2 * math.erfc(math.sqrt(x)))


def _uniformity_test(token: str, encoding: Encoding) -> float:
    """Run Pearson's chi-squared test on both symbol counts and character class counts.

    The class counts are less sparse for short tokens.
    """
    n, n_symbols = len(token), len(encoding.values)
    symbol_counts = Counter(token)
    class_counts = Counter(encoding.classes[char] for char in token)
    symbol_chi2 = sum(count**2 for count in symbol_counts.values()) * n_symbols / n - n
    class_chi2 = (
        sum(count**2 / len(chars) for chars, count in class_counts.items())
        * n_symbols
        / n
        - n
    )
    n_classes = len(set(encoding.classes.values()))
    p_values = chi_squared_tail(symbol_chi2, n_symbols - 1), chi_squared_tail(
        class_chi2, n_classes - 1
    )
    return min(1.0, 2 * min(p_values))


def _runs_test(centred: list[float]) -> float:
    """Test runs above and below the alphabet's midpoint, given a sign change probability of 0.5."""
    sign_changes = sum((left > 0) != (right > 0) for left, right in pairwise(centred))
    n_pairs = len(centred) - 1
    return _two_sided_p_value(
        max(abs(sign_changes - n_pairs / 2) - 0.5, 0) / math.sqrt(n_pairs / 4)
    )


def _serial_correlation_test(centred: list[float], variance: float) -> float:
    product_sum = sum(left * right for left, right in pairwise(centred))
    return _two_sided_p_value(
        abs(product_sum) / (variance * math.sqrt(len(centred) - 1))
    )


def _two_sided_p_value(z_score: float) -> float:
    return math.erfc(z_score / math.sqrt(2))
