"""Logistic inference where no finite estimate exists, and tail probabilities, on rows the tests build."""

from __future__ import annotations

import math

import pytest

from paddock.operators.logit import chi2_upper_tail, fit_logit


@pytest.mark.parametrize("rows", [[], [(1.0, 0), (2.0, 0), (3.0, 0)], [(1.0, 1), (2.0, 1)]], ids=["no rows", "only 0", "only 1"])
@pytest.mark.parametrize("intercept", [False, True])
def test_no_finite_maximum_is_not_converged(spark, rows, intercept):
    assert not fit_logit(spark.createDataFrame(rows, "x double, y int"), ["x"], "y", intercept=intercept).converged


def test_chi_square_tails_equal_table_values():
    # Upper 5% points for 1 to 8 degrees of freedom.
    points = (3.841459, 5.991465, 7.814728, 9.487729, 11.070498, 12.591587, 14.067140, 15.507313)
    assert all(math.isclose(chi2_upper_tail(x, dof), 0.05, rel_tol=1e-5) for dof, x in enumerate(points, 1))
    assert chi2_upper_tail(0, 3) == 1 and math.isnan(chi2_upper_tail(1, 0))
