"""Operators against brute-force Python on small generated inputs.

The rows are generated for the tests: a handful of keys so that keys repeat,
ties on the ordering columns, nulls, and exact repeated rows.
"""

import collections
import datetime as dt
import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from epiclime.operators.latest import latest_per_key
from epiclime.operators.regression import fit_and_evaluate
from epiclime.plans.quality import exact_duplicates

KEYS = st.sampled_from(["p1", "p2", "p3"])
TIMES = st.sampled_from([dt.datetime(2024, 1, d) for d in (1, 2, 3)])
PATHS = st.sampled_from(["a/x.csv", "b/x.csv", None])
VALUES = st.sampled_from(["High", "Low", None, " High"])

VERSION_ROWS = st.lists(st.tuples(KEYS, TIMES, st.sampled_from(["a/x.csv", "b/x.csv"]), VALUES),
                        min_size=1, max_size=25)


def python_latest(rows):
    """Greatest (landed_at, source_path, value) per key; nulls sort first."""
    def order(r):
        return (r[1], r[2], (r[3] is not None, r[3] or ""))
    best = {}
    for r in rows:
        if r[0] not in best or order(r) > order(best[r[0]]):
            best[r[0]] = r
    return sorted(best.values(), key=lambda r: r[0])


@settings(max_examples=25, deadline=None)
@given(VERSION_ROWS)
def test_latest_per_key_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k string, landed_at timestamp, source_path string, v string")
    got = latest_per_key(df, ["k"], ["landed_at", "source_path"], ["v"]).orderBy("k").collect()
    assert [tuple(r) for r in got] == python_latest(rows)


CASE_ROWS = st.lists(st.tuples(KEYS, VALUES, PATHS), min_size=1, max_size=30)


@settings(max_examples=25, deadline=None)
@given(CASE_ROWS)
def test_exact_duplicates_match_a_counter(spark, rows):
    # The table has the four output columns plus one more that must also match.
    full = [(k, "2021-01-01", p, dt.datetime(2024, 1, 1), v) for k, v, p in rows]
    df = spark.createDataFrame(full, "Patient_ID string, Date_of_Infection string, "
                                     "source_path string, landed_at timestamp, Severity string")
    counts = collections.Counter(full)
    expected = sorted(((r[0], r[1], r[2], r[3], n) for r, n in counts.items() if n > 1),
                      key=repr)
    got = sorted((tuple(r) for r in exact_duplicates(df).collect()), key=repr)
    assert got == expected


POINTS = st.lists(st.tuples(st.sampled_from(["g1", "g2"]),
                            st.integers(-5, 20).map(float),
                            st.integers(0, 500).map(float)),
                  min_size=1, max_size=20)


def numpy_fit(xs, ys):
    x, y = np.array(xs), np.array(ys)
    if np.all(x == x[0]):
        slope, intercept = 0.0, float(y.mean())
    else:
        slope, intercept = np.polyfit(x, y, 1)
    resid = y - (intercept + slope * x)
    sse = float((resid ** 2).sum())
    sst = float(((y - y.mean()) ** 2).sum())
    r2 = None if sst == 0 else 1 - sse / sst
    return float(slope), float(intercept), math.sqrt(sse / len(x)), r2


@settings(max_examples=20, deadline=None)
@given(POINTS)
def test_grouped_fit_matches_numpy(spark, points):
    df = spark.createDataFrame(points, "g string, x double, y double")
    got = {r.g: r for r in fit_and_evaluate(df, "x", (("m", "y"),), keys=("g",)).collect()}
    groups = collections.defaultdict(list)
    for g, x, y in points:
        groups[g].append((x, y))
    assert set(got) == set(groups)
    for g, pts in groups.items():
        slope, intercept, rmse, r2 = numpy_fit([p[0] for p in pts], [p[1] for p in pts])
        r = got[g]
        assert r.n == len(pts)
        assert math.isclose(r.slope, slope, rel_tol=1e-6, abs_tol=1e-6)
        assert math.isclose(r.intercept, intercept, rel_tol=1e-6, abs_tol=1e-6)
        assert math.isclose(r.rmse, rmse, rel_tol=1e-6, abs_tol=1e-6)
        if r2 is None:
            assert r.r2 is None
        else:
            assert math.isclose(r.r2, r2, rel_tol=1e-6, abs_tol=1e-6)
