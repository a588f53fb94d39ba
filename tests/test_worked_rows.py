"""Jobs on a few invented rows whose results were worked out by hand."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from epiclime.plans import ingest, quality, serving, summary

CASES = ("Patient_ID string, Date_of_Infection string, Vaccination_Status string, Doses_Received string, "
         "Severity string, Hospitalized string, ICU_Admission string, source_path string, landed_at timestamp")
ROWS = [("1", "2021-1-5", "Yes", "2", "High", "Yes", "Yes"), ("2", "2021-03-01", "Yes", "2", "Low", "No", "No"),
        ("3", "2021-04-01", "Yes", "2", "Low", "yes", "No"), (None, "2021-04-02", None, None, "High", "Yes", "No"),
        ("4", "2023-01-01", "No", "2", "Low", "Yes", None), ("5", "soon", "No", "0", "High", "Yes", "Yes")]


@pytest.fixture()
def tables(spark, tmp_path):
    landed = dt.datetime(2024, 1, 1)
    body = lambda *days: json.dumps({"data": [{"date": d, "tavg": t} for d, t in days]})
    spark.createDataFrame([(*r, "a.csv", landed) for r in ROWS], CASES).withColumn(
        "Region", F.lit("North")).write.parquet(f"{tmp_path}/case_records.parquet")
    spark.createDataFrame([("2021-01-01", "10.0"), ("2021-01-02", "12.0"), ("2023-01-01", "8.5"), ("2022", "99")],
                          "date string, tavg string").write.parquet(f"{tmp_path}/weather_daily.parquet")
    spark.createDataFrame(
        [(1, "P", 2021, landed, 200, body(("2021-01-01", 3.0), ("2021-01-02", 5.0), ("2021", 90.0)), None),
         (2, "P", 2023, landed, 500, None, "down")],
        "request_id long, point_id string, year int, requested_at timestamp, http_status int, payload string, "
        "error string").write.parquet(f"{tmp_path}/weather_payloads.parquet")
    return str(tmp_path)


def test_vaccination_outcomes(spark, tables):
    got = {tuple(r) for r in summary.vaccination_outcomes_by_year(spark, tables).collect()}
    assert got == {(2021, "Yes", "2", 3, 1, 1, 33.33, 33.33), (2021, None, None, 0, 1, 0, None, None),
                   (2023, "No", "2", 1, 1, 0, 100.0, 0.0)}


def test_year_over_year_changes(spark, tables):
    got = [tuple(r) for r in serving.year_over_year_changes(spark, tables).orderBy("year").collect()]
    assert got == [(2021, None, 3, None, None, None, None, 11.0, None), (2023, 2021, 1, -2, -1, -2, -1, 8.5, -2.5)]


def test_annual_table_from_api_responses(spark, tables):
    got = ingest.ingested_weather_annual_outcomes(spark, tables).collect()
    assert [tuple(r) for r in got] == [(2021, 3, 2, 2, 1, 4.0)]


def test_catalog_table_without_any_usable_year_is_empty(spark, tables):
    none = spark.read.parquet(f"{tables}/weather_daily.parquet").withColumn("tavg", F.lit("n/a"))
    none.write.parquet(f"{tables}/unusable/weather_daily.parquet")
    spark.read.parquet(f"{tables}/case_records.parquet").write.parquet(f"{tables}/unusable/case_records.parquet")
    got = serving.catalog_annual_table(spark, f"{tables}/unusable", "no_usable_year")
    assert got.count() == 0 and "avg_temp" in got.columns
    full = serving.catalog_annual_table(spark, tables, "no_usable_year")
    assert sorted(r.year for r in full.collect()) == [2021, 2023]
    spark.sql("DROP TABLE no_usable_year")


def test_duplicates_tell_which_column_is_null(spark):
    landed = dt.datetime(2024, 1, 1, 0, 0, 0, 5)
    rows = [("1", "d", None, "x", None, None, None, "a", landed), ("1", "d", "x", None, None, None, None, "a", landed),
            ("1", "d", "x", None, None, None, None, "a", landed),
            ("1", "d", "x", None, None, None, None, "a", landed.replace(microsecond=6))]
    got = quality.exact_duplicates(spark.createDataFrame(rows, CASES)).collect()
    assert [tuple(r) for r in got] == [("1", "d", "a", landed, 2)]


def test_row_digests_are_short_and_differ_as_rows_do(spark):
    landed = dt.datetime(2024, 1, 1)
    rows = [(None,) * 7 + ("a", landed), ("",) + (None,) * 6 + ("a", landed), (None, "") + (None,) * 5 + ("a", landed)]
    cases = spark.createDataFrame(rows + rows[:1], CASES)
    digests = [bytes(r[0]) for r in cases.select(quality.row_digest(cases)).collect()]
    assert {len(d) for d in digests} == {16}
    assert digests[0] == digests[3] and len(set(digests)) == 3
