"""Upper-tail probabilities of the chi-squared and F distributions.

Test statistics are computed by Spark aggregates; only one number per feature
reaches the driver, where these closed forms turn it into a p-value.  The F
tail uses the regularised incomplete beta function, evaluated by its continued
fraction.
"""

from __future__ import annotations

import math


def chi2_sf_1dof(stat: float) -> float:
    """P(X > stat) for a chi-squared variable with one degree of freedom."""
    if stat is None or math.isnan(stat):
        return float("nan")
    if stat <= 0:
        return 1.0
    return math.erfc(math.sqrt(stat / 2.0))


def _beta_fraction(a: float, b: float, x: float) -> float:
    """1 / (1 + t1 / (1 + t2 / ...)), worked out from its far end with ever more terms until it settles."""

    def term(n: int) -> float:
        m = n // 2
        top = -(a + m) * (a + b + m) if n % 2 else m * (b - m)
        return top * x / ((a + n - 1) * (a + n))

    terms, before, value = 32, 0.0, 1.0
    while abs(value - before) > 1e-15 * abs(value) and terms < 1_000_000:
        before, value = value, 1.0
        for n in range(terms, 0, -1):
            value = 1.0 + term(n) / value
        terms *= 2
    return 1.0 / value


def betainc_regularized(a: float, b: float, x: float) -> float:
    """I_x(a, b), the regularised incomplete beta function."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _beta_fraction(a, b, x) / a
    return 1.0 - math.exp(log_front) * _beta_fraction(b, a, 1.0 - x) / b


def f_sf(stat: float, dfn: float, dfd: float) -> float:
    """P(X > stat) for an F variable with (dfn, dfd) degrees of freedom."""
    if stat is None or math.isnan(stat):
        return float("nan")
    if stat <= 0:
        return 1.0
    if math.isinf(stat):
        return 0.0
    x = dfd / (dfd + dfn * stat)
    return betainc_regularized(dfd / 2.0, dfn / 2.0, x)


def _gamma_q(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x)."""
    if x <= 0:
        return 1.0
    if x < a + 1.0:
        term = total = 1.0 / a
        ap = a
        for _ in range(1000):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        return 1.0 - total * math.exp(-x + a * math.log(x) - math.lgamma(a))
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 1000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def chi2_sf(stat: float, dof: int) -> float:
    """P(X > stat) for a chi-squared variable with ``dof`` degrees of freedom."""
    if stat is None or math.isnan(stat):
        return float("nan")
    if dof == 1:
        return chi2_sf_1dof(stat)
    return _gamma_q(dof / 2.0, stat / 2.0)
