"""The grouped least-squares fit against known answers and against MLlib."""

import math

import pytest

from epiclime.operators.regression import fit_and_evaluate, fit_with_mllib

ONE_MODEL = (("m", "y"),)


def fitted(spark, points, keys=()):
    df = spark.createDataFrame([(float(x), float(y)) for x, y in points], "x double, y double")
    return fit_and_evaluate(df, "x", ONE_MODEL, keys).first()


@pytest.mark.parametrize("points, slope, intercept, rmse, r2", [
    ([(1, 3), (2, 4), (4, 11), (5, 9)], 1.9, 1.05, 1.470544, 0.806704),
    ([(1, 2), (1, 4)], 0.0, 3.0, 1.0, 0.0),
    ([(1, 2), (3, 2)], 0.0, 2.0, 0.0, None),
    ([(2, 5)], 0.0, 5.0, 0.0, None),
])
def test_known_fits(spark, points, slope, intercept, rmse, r2):
    r = fitted(spark, points)
    assert r.n == len(points)
    assert math.isclose(r.slope, slope, abs_tol=1e-6)
    assert math.isclose(r.intercept, intercept, abs_tol=1e-6)
    assert math.isclose(r.rmse, rmse, abs_tol=1e-6)
    if r2 is None:
        assert r.r2 is None
    else:
        assert math.isclose(r.r2, r2, abs_tol=1e-6)


def test_null_and_nan_features_are_left_out(spark):
    df = spark.createDataFrame([(1.0, 3.0), (2.0, 4.0), (None, 50.0), (float("nan"), 60.0)],
                               "x double, y double")
    r = fit_and_evaluate(df, "x", ONE_MODEL).first()
    assert r.n == 2 and math.isclose(r.slope, 1.0) and math.isclose(r.intercept, 2.0)


def test_grouped_fits_are_independent(spark):
    rows = [("a", 1.0, 2.0), ("a", 2.0, 4.0), ("b", 1.0, 1.0), ("b", 3.0, 0.0)]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    got = {r.g: r for r in fit_and_evaluate(df, "x", ONE_MODEL, keys=("g",)).collect()}
    assert math.isclose(got["a"].slope, 2.0) and math.isclose(got["a"].intercept, 0.0)
    assert math.isclose(got["b"].slope, -0.5) and math.isclose(got["b"].intercept, 1.5)


def test_matches_mllib(spark):
    points = [(1.5, 10.0), (2.0, 13.0), (3.5, 14.0), (4.0, 21.0), (7.25, 30.0), (8.0, 29.0)]
    df = spark.createDataFrame(points, "x double, y double")
    ours = fit_and_evaluate(df, "x", ONE_MODEL).first()
    model = fit_with_mllib(df, ["x"], "y").stages[-1]
    assert math.isclose(ours.slope, model.coefficients[0], rel_tol=1e-9)
    assert math.isclose(ours.intercept, model.intercept, rel_tol=1e-9)
    assert math.isclose(ours.rmse, model.summary.rootMeanSquaredError, rel_tol=1e-9)
    assert math.isclose(ours.r2, model.summary.r2, rel_tol=1e-9)
