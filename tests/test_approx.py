"""Approximate queries against exact counts and ranks, and the JSON lookup."""

import json
import math

import pytest
from conftest import duck
from epiclime.plans import quality, regional, serving
from epiclime.plans.oracle import statement

PARSE = r"try_cast(regexp_extract(Date_of_Infection, '(?s)^ *(\d{4}-\d{1,2}-\d{1,2})(?:\D.*)?$', 1) AS DATE)"


@pytest.mark.parametrize("inputs", ["sf001", "odd"])
def test_distinct_patients_by_year_within_five_percent(spark, inputs, request):
    tables = request.getfixturevalue(inputs)
    exact = dict(duck(tables).sql(f"""
        SELECT CAST(year({PARSE}) AS INTEGER), count(DISTINCT nullif(trim(Patient_ID), ''))
        FROM case_records WHERE {PARSE} IS NOT NULL AND nullif(trim(Patient_ID), '') IS NOT NULL
        GROUP BY 1""").fetchall())
    got = {r.year: r.distinct_patients for r in
           quality.approx_distinct_patients_by_year(spark, tables).collect()}
    assert set(got) == set(exact)
    for y, n in exact.items():
        assert abs(got[y] - n) <= 0.05 * n


@pytest.mark.parametrize("inputs", ["sf001", "odd"])
def test_distinct_patients_by_region_within_five_percent(spark, inputs, request):
    tables = request.getfixturevalue(inputs)
    exact = dict(duck(tables).sql("""
        SELECT p.region, count(DISTINCT nullif(trim(c.Patient_ID), ''))
        FROM case_records c JOIN (SELECT DISTINCT region FROM weather_points) p
          ON lower(trim(c.Region)) = lower(p.region)
        WHERE nullif(trim(c.Patient_ID), '') IS NOT NULL GROUP BY 1""").fetchall())
    got = {r.region: r.distinct_patients for r in
           regional.approx_distinct_patients_by_region(spark, tables).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


@pytest.mark.parametrize("inputs", ["sf001", "odd"])
def test_quantiles_within_one_percent_of_rank(spark, inputs, request):
    tables = request.getfixturevalue(inputs)
    values = {}
    for year, t in duck(tables).sql(r"""
        WITH r AS (
            SELECT CAST(year(try_cast(regexp_extract(date, '(?s)^ *(\d{4}-\d{1,2}-\d{1,2})(?:\D.*)?$', 1) AS DATE)) AS INTEGER) AS year,
                   CASE WHEN regexp_matches(tavg, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN try_cast(tavg AS DOUBLE) END AS t
            FROM weather_daily)
        SELECT year, t FROM r WHERE year IS NOT NULL AND t IS NOT NULL AND NOT isnan(t)""").fetchall():
        values.setdefault(year, []).append(t)
    got = {r.year: r for r in quality.approx_tavg_quantiles_by_year(spark, tables).collect()}
    assert set(got) == set(values)
    for year, vs in values.items():
        vs.sort()
        n = len(vs)
        for q, v in ((0.1, got[year].p10), (0.5, got[year].p50), (0.9, got[year].p90)):
            lo = sum(1 for x in vs if x < v)
            hi = sum(1 for x in vs if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_predictions_by_year_filters_one_year(spark, sf001):
    one = serving.predictions_by_year(spark, sf001, year=2022).collect()
    assert [r.year for r in one] == [2022]
    assert serving.predictions_by_year(spark, sf001, year=1900).count() == 0
    assert not math.isnan(json.loads(one[0].json)["total_cases"])
