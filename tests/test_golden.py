"""Small hand-made inputs with known answers.

The case and weather rows below are invented for these tests.  They cover
the rules that are easy to get wrong: exact flag matches, the two severity
rules, null IDs counted only in flag counts, null and invalid readings, a
null region, bad dates and the two rate arithmetics.
"""

import decimal

import pytest
from pyspark.sql import functions as F

from epiclime.functions import band_label, parse_lenient_date, percent_decimal, percent_double
from epiclime.functions import read_number, safe_correlation
from epiclime.operators.outcomes import ANNUAL_RULES, MULTIYEAR_RULES
from epiclime.plans.annual import year_temperature_pairs, yearly_outcomes
from epiclime.plans.summary import regional_year_summary
from epiclime.plans.reports import (
    band_report,
    overall_summary,
    rates_by_year,
    temperature_correlation_report,
)

CASE_ROWS = [
    ("1", "North", "2020-01-01", "High", "Yes", "Yes"),
    ("2", "North", "2020-02-29", "High", "Yes", "No"),
    ("3", "North", "2020-07-01", "Low", "No", "No"),
    ("4", "South", "2020-12-31", "Severe", "Yes", "Yes"),
    ("5", "North", "2021-01-01", "High", "Yes", "No"),
    ("6", "North", "2021-05-05", "Low", "yes", "No"),
    ("7", None, "2021-06-06", "Moderate", None, "No"),
    (None, "South", "2021-07-07", "Severe", "Yes", "Yes"),
    ("9", "South", "2022-03-03", "Low", "No", "No"),
    ("10", "North", "2023-04-04", "High", "Yes", "No"),
    ("11", "South", "2024-05-05", "Low", "No", "No"),
    ("12", "North", None, "High", "Yes", "Yes"),
    ("13", "North", "2022-02-30", "High", "Yes", "Yes"),
]
CASE_SCHEMA = ("Patient_ID string, Region string, Date_of_Infection string, Severity string, "
               "Hospitalized string, ICU_Admission string")
WEATHER_ROWS = [
    ("2020-01-01", "-2.0"), ("2020-07-01", "10.0"), ("2021-01-01", "8.0"), ("2021-01-02", None),
    ("2022-01-01", "15.5"), ("2022-01-02", "16.5"), ("2023-01-01", "n/a"), ("2019-01-01", "5.0"),
    ("not-a-date", "99.0"),
]


@pytest.fixture(scope="module")
def cases(spark):
    return spark.createDataFrame(CASE_ROWS, CASE_SCHEMA)


@pytest.fixture(scope="module")
def weather(spark):
    return spark.createDataFrame(WEATHER_ROWS, "date string, tavg string")


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_annual_table(cases, weather):
    got = yearly_outcomes(cases, weather, ANNUAL_RULES)
    assert rows(got, "year", "total_cases", "hospitalized_cases", "severe_cases", "icu_cases",
                "avg_temp") == [
        (2020, 4, 3, 2, 2, 4.0),
        (2021, 3, 2, 1, 1, 8.0),
        (2022, 1, 0, 0, 0, 16.0),
        (2023, 1, 1, 1, 0, None),
    ]


def test_multiyear_table_drops_years_without_readings(cases, weather):
    got = yearly_outcomes(cases, weather, MULTIYEAR_RULES)
    assert rows(got, "year", "severe_cases", "avg_temp") == [
        (2020, 1, 4.0), (2021, 1, 8.0), (2022, 0, 16.0)]


def test_regional_summary(cases, weather):
    lookup = year_temperature_pairs(yearly_outcomes(cases, weather, MULTIYEAR_RULES))
    got = regional_year_summary(cases, lookup)
    assert rows(got, "year", "Region", "total_cases", "hospitalized", "icu", "pct_hospitalized",
                "pct_icu", "avg_temp") == [
        (2020, "North", 3, 2, 1, 66.67, 33.33, 4.0),
        (2020, "South", 1, 1, 1, 100.0, 100.0, 4.0),
        (2021, "North", 2, 1, 0, 50.0, 0.0, 8.0),
        (2021, "South", 0, 1, 1, None, None, 8.0),
        (2022, "South", 1, 0, 0, 0.0, 0.0, 16.0),
        (2023, "North", 1, 1, 0, 100.0, 0.0, None),
        (2024, "South", 1, 0, 0, 0.0, 0.0, None),
    ]


def test_reports(cases, weather):
    annual = yearly_outcomes(cases, weather, ANNUAL_RULES)
    D = decimal.Decimal
    assert rows(rates_by_year(annual), "year", "hospitalization_rate", "severity_rate") == [
        (2020, D("75.00"), D("50.00")), (2021, D("66.67"), D("33.33")),
        (2022, D("0.00"), D("0.00")), (2023, D("100.00"), D("100.00"))]
    s = overall_summary(annual).first()
    assert tuple(s) == (4, 9, 9.33, 4.0, 16.0, D("60.42"))
    c = temperature_correlation_report(annual).first()
    assert tuple(c) == (-1.0, -1.0, -0.982)
    bands = [tuple(r) for r in band_report(annual).collect()]
    assert bands == [
        ("Frio (<8°C)", 1, 4.0, 3.0, D("75.00")),
        ("Moderado (8-16°C)", 1, 3.0, 2.0, D("66.67")),
        ("Calido (>16°C)", 2, 1.0, 1.0, D("50.00")),
    ]


@pytest.mark.parametrize("text, expected", [
    ("2022-6-1", "2022-06-01"), ("2022-06-21 00:00:00", "2022-06-21"),
    ("2022-06-21T10:00:00", "2022-06-21"), ("2022-06-21junk", "2022-06-21"),
    (" 2022-06-21", "2022-06-21"), ("2022-02-30", None), ("2022-13-01", None),
    ("21/06/2022", None), ("2022", None), ("2022-06", None), ("2022-06-211", None),
    ("22-06-21", None), ("", None), (None, None),
])
def test_lenient_dates(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(
        parse_lenient_date("t").cast("string")).first()[0]
    assert got == expected


@pytest.mark.parametrize("text, expected", [
    ("1.5", 1.5), (" -3.0 ", -3.0), ("NaN", "nan"), ("1,5", None), ("n/a", None),
    ("1.5d", None), ("", None), (None, None), ("1e3", 1000.0),
])
def test_read_number(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(read_number("t")).first()[0]
    if expected == "nan":
        assert got != got
    else:
        assert got == expected


def test_two_rate_arithmetics(spark):
    df = spark.createDataFrame([(23, 160)], "h long, t long")
    r = df.select(percent_double("h", "t"), percent_decimal("h", "t")).first()
    assert r[0] == 14.37 and r[1] == decimal.Decimal("14.38")


def test_correlation_never_throws(spark):
    constant = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    single = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    assert constant.agg(safe_correlation("y", "x")).first()[0] is None
    assert single.agg(safe_correlation("y", "x")).first()[0] is None


def test_bands_put_sixteen_nan_and_null_in_the_warm_band(spark):
    df = spark.createDataFrame([(7.99,), (8.0,), (15.99,), (16.0,), (float("nan"),), (None,)],
                               "t double")
    got = [r[0] for r in df.select(band_label("t")).collect()]
    assert got == ["Frio (<8°C)", "Moderado (8-16°C)", "Moderado (8-16°C)", "Calido (>16°C)",
                   "Calido (>16°C)", "Calido (>16°C)"]
    labelled = df.select(band_label("t", null_label="unknown")).collect()[-1][0]
    assert labelled == "unknown"


def test_nan_reading_makes_the_year_mean_nan(spark, cases):
    weather = spark.createDataFrame([("2020-01-01", "NaN"), ("2020-01-02", "4.0")],
                                    "date string, tavg string")
    got = yearly_outcomes(cases, weather, MULTIYEAR_RULES).where(F.col("year") == 2020).first()
    assert got.avg_temp != got.avg_temp
