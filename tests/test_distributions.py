"""The incomplete beta function against sums it equals for whole parameters."""

import math

import pytest

from churnlens.functions.distributions import betainc_regularized, f_sf


@pytest.mark.parametrize("a, b", [(1, 1), (2, 5), (7, 3), (40, 60), (300, 20)])
@pytest.mark.parametrize("x", [0.01, 0.3, 0.5, 0.9])
def test_whole_parameters_give_a_binomial_tail(a, b, x):
    n = a + b - 1
    tail = math.fsum(math.comb(n, k) * x**k * (1 - x) ** (n - k) for k in range(a, n + 1))
    assert betainc_regularized(a, b, x) == pytest.approx(tail, rel=1e-9, abs=1e-14)


def test_large_samples_approach_the_normal_tail():
    assert f_sf(3.841458820694124, 1, 1e8) == pytest.approx(0.05, rel=1e-5)
