"""Tail probabilities for significance tests, evaluated once per tested feature.

The series and continued fractions follow Abramowitz and Stegun, Handbook of Mathematical
Functions, 6.5.29, 6.5.31 and 26.5.8.
"""

import math
from collections.abc import Iterator
from itertools import count

_CONVERGENCE_TOLERANCE = 1e-14
_NEAR_ZERO = 1e-300

# At or above this many degrees of freedom, normal approximations are accurate to 1e-7 and more
# precise than subtracting very large log-gamma values.
_NORMAL_APPROX_MIN_DOF = 1e7


def chi_square_tail(statistic: float, dof: int) -> float:
    """Return P(X >= statistic) for a chi-square distribution, or 1 if ``dof`` is 0."""
    if dof == 0 or statistic <= 0:
        return 1.0
    if dof >= _NORMAL_APPROX_MIN_DOF:
        variance = 2 / (9 * dof)
        return _normal_tail(
            ((statistic / dof) ** (1 / 3) - 1 + variance) / math.sqrt(variance)
        )
    shape, x = dof / 2, statistic / 2
    scale = math.exp(shape * math.log(x) - x - math.lgamma(shape))
    if x > shape + 1:
        terms = ((k * (shape - k), x - shape + 2 * k + 1) for k in count(1))
        return scale / _continued_fraction(x - shape + 1, terms)
    term = series = 1 / shape
    for k in count(1):
        term *= x / (shape + k)
        series += term
        if term < series * _CONVERGENCE_TOLERANCE:
            return max(0.0, 1 - scale * series)


def student_two_tails(statistic: float, dof: float) -> float:
    """Return the two-tailed p-value for Student's t distribution; ``dof`` may be fractional."""
    if dof >= _NORMAL_APPROX_MIN_DOF:
        return 2 * _normal_tail(abs(statistic))
    t_squared = statistic * statistic
    if t_squared < 1:
        # Near 0, ``dof / (dof + t_squared)`` would lose most of the statistic's precision.
        return 1 - _incomplete_beta(t_squared / (dof + t_squared), 0.5, dof / 2)
    return _incomplete_beta(dof / (dof + t_squared), dof / 2, 0.5)


def _normal_tail(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2


def _incomplete_beta(x: float, a: float, b: float) -> float:
    if x <= 0:
        return 0.0
    if x > (a + 1) / (a + b + 2):
        return 1 - _incomplete_beta(1 - x, b, a)

    def generate_terms() -> Iterator[tuple[float, float]]:
        for m in count(0):
            yield -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1)), 1.0
            yield (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2)), 1.0

    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    scale = math.exp(a * math.log(x) + b * math.log1p(-x) - log_beta) / a
    return scale / _continued_fraction(1.0, generate_terms())


def _continued_fraction(b0: float, terms: Iterator[tuple[float, float]]) -> float:
    """Evaluate ``b0 + a1 / (b1 + a2 / (b2 + ...))`` for terms ``(a, b)`` using Lentz's method."""
    value = c = b0
    d = 0.0
    for numerator, denominator in terms:
        c = denominator + numerator / c or _NEAR_ZERO
        d = 1 / (denominator + numerator * d or _NEAR_ZERO)
        value *= c * d
        if not abs(c * d - 1) > _CONVERGENCE_TOLERANCE:
            break
    return value
