"""Fits on several features, outbreaks, recovery and filled gaps.  All rows in them are made up."""

import datetime as dt
import random

import numpy as np
import pytest

from epiclime.operators.cleaning import dated_readings, trusted_cases
from epiclime.operators.least_squares import fit_groups
from epiclime.operators.regression import OUTCOME_MODELS, fit_with_mllib
from epiclime.plans import hospital, regional_trends, weather_effects
from epiclime.sources.tables import read_cases, read_weather

DAY = dt.date(2022, 1, 3)  # a Monday
MODELS = (("first", "y"), ("second", "z"))


def rows_of(spark, groups):
    """``region, a, b, y, z`` from lists of (a, b, y, z) by region."""
    rows = [(g, *map(float, r)) for g, values in groups.items() for r in values]
    return spark.createDataFrame(rows, "region string, a double, b double, y double, z double")


def test_grouped_fits_equal_single_ones(spark):
    rng = random.Random(5)
    made = lambda n, at: [(a, b, 3 * a - b + rng.gauss(0, 2), a * b) for a, b in ((rng.gauss(at, 3), rng.gauss(-at, 9)) for _ in range(n))]
    df = rows_of(spark, {"x": made(60, 1), None: made(9, 1000), "y": made(300, -20)}).cache()
    got = {(r.region, r.model_name): r for r in fit_groups(df, ("a", "b"), MODELS, ("region",)).collect()}
    assert len(got) == 6
    for (region, model), r in got.items():
        part = df.where(df.region.eqNullSafe(region))
        fitted = fit_with_mllib(part, ["a", "b"], dict(MODELS)[model]).stages[-1]
        assert [r.intercept, r.slope_a, r.slope_b] == pytest.approx([fitted.intercept, *fitted.coefficients], rel=1e-6)
        assert (r.n, r.rmse, r.r2) == pytest.approx((part.count(), fitted.summary.rootMeanSquaredError, fitted.summary.r2), rel=1e-6)


def test_fits_without_unique_slopes(spark):
    nan = float("nan")
    df = rows_of(spark, {
        "dependent": [(x, 2 * x + 1, x * x, 7) for x in range(5)], "one row": [(1, 2, 3, 4)],
        "exact": [(x, x * x, 5 + 2 * x - 3 * x * x, 7) for x in range(6)] + [(nan, 1, 1, 1)], "no row": [(nan, 1, 1, 1)]})
    got = {(r.region, r.model_name): r for r in fit_groups(df, ("a", "b"), MODELS, ("region",)).collect()}
    assert {region for region, _ in got} == {"dependent", "one row", "exact"}
    line = got["dependent", "first"]  # the line through squares: 4x - 2
    assert (line.intercept, line.slope_a, line.slope_b) == (None, None, None)
    assert line.rmse == pytest.approx((14 / 5) ** 0.5) and line.r2 == pytest.approx(1 - 14 / 174)
    assert got["one row", "first"][2:] == (1, None, None, None, 0.0, None)
    exact, flat = got["exact", "first"], got["exact", "second"]
    assert exact[2:] == pytest.approx((6, 5, 2, -3, 0, 1)) and flat[2:] == (6, 7.0, 0.0, 0.0, 0.0, None)


@pytest.mark.parametrize("inputs", ["sf001", "odd"])
def test_regional_fits_equal_brute_force(spark, inputs, request):
    tables = request.getfixturevalue(inputs)
    readings = {}
    for r in dated_readings(read_weather(spark, tables), regional_trends.WEATHER).collect():
        for name in regional_trends.WEATHER:
            if r[name] is not None and r[name] == r[name]:
                readings.setdefault(r.reading_date, {}).setdefault(name, []).append(r[name])
    cases = trusted_cases(read_cases(spark, tables)).collect()
    first, last = (f(r.infection_date for r in cases) for f in (min, max))
    days = sorted(d for d, means in readings.items() if first <= d <= last and len(means) == 3)
    place = {d: i for i, d in enumerate(days)}
    counts = {}
    for r in cases:
        if r.Region is not None:
            own = counts.setdefault(r.Region.strip(" ").lower(), np.zeros((4, len(days))))
            if r.infection_date in place:
                own[:, place[r.infection_date]] += [r.Patient_ID is not None, r.hospitalized, r.Severity == "High", r.icu]
    x = np.array([[1, *(np.mean(readings[d][name]) for name in regional_trends.WEATHER)] for d in days])
    got = {(r.region, r.model_name): r for r in regional_trends.regional_weather_regressions(spark, tables).collect()}
    assert len(got) == 4 * len(counts)
    for region, targets in counts.items():
        for (model, _), y in zip(OUTCOME_MODELS, targets, strict=True):
            best, r = np.linalg.lstsq(x, y, rcond=None)[0], got[region, model]
            assert r.n == len(days)
            assert [r.intercept, r.slope_tavg, r.slope_prcp, r.slope_wspd] == pytest.approx(best.tolist(), rel=1e-6, abs=1e-9)
            assert r.rmse == pytest.approx(np.sqrt(np.mean((y - x @ best) ** 2)), abs=1e-9)


def weekly(spark, *counts):
    return spark.createDataFrame([("r", DAY + dt.timedelta(7 * i), n) for i, n in enumerate(counts)], "region string, date date, cases long")


def test_weeks_on_the_limit_are_not_high(spark):
    before = [8, 2, 6, 4, 7, 3, 5, 5]  # mean 5 and sample deviation 2: the limit is 9
    high = lambda *more: [r.cases for r in regional_trends.high_weeks(weekly(spark, *before, *more)).collect()]
    assert high(9) == [] and high(10) == [10]
    assert [r.cases for r in regional_trends.high_weeks(weekly(spark, *[5] * 9, 6)).collect()] == [6]  # equal weeks deviate by 0
    assert regional_trends.high_weeks(weekly(spark, *[0] * 8, 4)).count() == 0
    assert regional_trends.high_weeks(weekly(spark, *[0] * 7, 900)).count() == 0


def test_outbreaks_are_runs_with_their_earliest_peak(spark):
    rows = [("p", " North ", str(DAY + dt.timedelta(7 * week + 6))) for week, n in {0: 1, 10: 9, 11: 30, 12: 30, 20: 1}.items() for _ in range(n)]
    rows += [(None, "north", str(DAY)), ("p", None, "2020-01-01"), ("p", "south", "2022")]
    got = regional_trends.outbreaks(spark.createDataFrame(rows, "Patient_ID string, Region string, Date_of_Infection string"))
    week = lambda n: DAY + dt.timedelta(7 * n)
    # Before week 12 the mean is 4.9 and the deviation 10.6, so 30 cases are still high.
    assert [tuple(r) for r in got.collect()] == [("north", week(10), week(12), 69, week(11), 30)]


def test_share_ill_counts_those_not_seen_well(spark):
    rows = [("Yes", 2, 5), ("Yes", 4, 2), ("Yes", 4, 0), ("Yes", 9, 1), (None, 0, 1), ("Yes", -1, 3)]
    times = spark.createDataFrame(rows, "Vaccination_Status string, days int, recovered long").selectExpr("*", "recovered + 1 AS seen")
    got = {(r.Vaccination_Status, r.days): r for r in hospital.shares_still_ill(times.where("days >= 0")).collect()}
    assert set(got) == {("Yes", 2), ("Yes", 4), ("Yes", 9), (None, 0)}
    assert [got["Yes", d].at_risk for d in (2, 9)] == [12, 2]
    assert got["Yes", 9].share_ill == pytest.approx(7 / 12 * (1 - 2 / 6) * 0.5)


@pytest.mark.parametrize("times", [1, 3])
def test_gaps_lie_on_the_line_between_neighbours(spark, times):
    rows = [("a", "2022-01-01", "4", 1), ("a", "2022-01-01", "8", 2), ("a", "2022-01-01", "9", 2), ("a", "2022-01-05", "0.5", 1),
            ("a", "2022-01-03", "NaN", 1), ("a", "2022-01-09", None, 1), ("b", "2022-01-02", "1", 1)]
    weather = spark.createDataFrame(rows * times, "point_id string, date string, tavg string, landed_at int").selectExpr(
        "point_id", "date", "tavg", "timestamp_seconds(landed_at) AS landed_at")
    got = weather_effects.with_gaps_filled(weather_effects.latest_temperatures(weather)).orderBy("point_id", "date").collect()
    assert [(r.point_id, r.date.day, r.tavg, r.measured, r.gap_days) for r in got] == [
        ("a", 1, 8.5, True, 0), ("a", 2, 6.5, False, 3), ("a", 3, 4.5, False, 3), ("a", 4, 2.5, False, 3), ("a", 5, 0.5, True, 0),
        ("b", 2, 1.0, True, 0)]
