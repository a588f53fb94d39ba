"""Streaming and incremental jobs on small made-up landings.

Each test writes batches of invented rows into a landing folder, runs the
job, lands more rows, runs it again from its checkpoint, and compares the
stored result with the batch computation over all rows (a brute-force
check that batch boundaries and restarts change nothing).
"""

import datetime as dt
import json

import pytest

from compare import same_rows
from epiclime.operators.outcomes import ANNUAL_RULES, OUTCOME_COLUMNS, outcome_counts
from epiclime.operators.cleaning import dated_cases
from epiclime.operators.versions import read_version
from epiclime.plans.annual import year_temperature_pairs, yearly_outcomes
from epiclime.plans.summary import regional_year_summary
from epiclime.operators.outcomes import MULTIYEAR_RULES
from epiclime.plans.trusted import latest_readings, reading_versions
from epiclime.sources.api import ingest_latest_payloads
from epiclime.streaming import cases as case_streams
from epiclime.streaming import weather as weather_streams
from epiclime.streaming.incremental import refresh_annual

CASE_SCHEMA = ("Patient_ID string, Region string, Date_of_Infection string, Severity string, "
               "Hospitalized string, ICU_Admission string, source_path string, landed_at timestamp")


def ts(s):
    return dt.datetime.fromisoformat(s)


def micros(s):
    """A landing mark for the text timestamp ``s``, as the jobs compute it."""
    from epiclime.operators.marks import to_micros

    return to_micros(ts(s))


# Invented case rows in landing order; the last rows land late for their day.
CASE_BATCHES = [
    [("1", "North", "2021-01-01", "High", "Yes", "Yes", "a.csv", ts("2021-01-02 00:00:00")),
     ("1", "North", "2021-01-01", "High", "Yes", "Yes", "a.csv", ts("2021-01-02 00:00:00")),
     (None, "South", "2021-01-01", "Severe", "Yes", "No", "a.csv", ts("2021-01-02 00:00:00")),
     ("2", "north", "2021-01-05", "Low", "No", "No", "a.csv", ts("2021-01-06 00:00:00"))],
    [("3", "South", "2021-02-01", "High", "yes", "Yes", "b.csv", ts("2021-02-03 00:00:00")),
     ("4", None, "2021-02-01 00:00:00", "Moderate", "Yes", "No", "b.csv", ts("2021-02-03 00:00:00")),
     ("5", "South", "bad", "High", "Yes", "Yes", "b.csv", ts("2021-02-03 00:00:00"))],
    [("6", "North", "2021-01-05", "High", "Yes", "No", "c.csv", ts("2021-03-20 00:00:00")),
     ("7", "North", "2022-01-01", "Low", "Yes", "Yes", "c.csv", ts("2022-01-31 23:59:59")),
     ("8", "South", "2021-12-30", "Low", "Yes", "Yes", "c.csv", ts("2022-01-31 00:00:00"))],
]


def land(spark, rows, schema, folder, i):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/batch={i:03d}")


@pytest.fixture()
def paths(tmp_path):
    return {k: str(tmp_path / k) for k in ("landing", "out", "checkpoint")}


def all_cases(spark):
    return spark.createDataFrame([r for b in CASE_BATCHES for r in b], CASE_SCHEMA)


def test_annual_counts_resume_without_repeats(spark, paths):
    schema = spark.createDataFrame([], CASE_SCHEMA).schema
    land(spark, CASE_BATCHES[0], CASE_SCHEMA, paths["landing"], 0)
    case_streams.stream_annual_counts(spark, paths["landing"], schema, paths["out"],
                                      paths["checkpoint"], 1)
    for i in (1, 2):
        land(spark, CASE_BATCHES[i], CASE_SCHEMA, paths["landing"], i)
    got = case_streams.stream_annual_counts(spark, paths["landing"], schema, paths["out"],
                                            paths["checkpoint"], 1)
    expected = outcome_counts(dated_cases(all_cases(spark)), ["year"], ANNUAL_RULES)
    ok, why = same_rows([tuple(r) for r in got.select("year", *OUTCOME_COLUMNS).collect()],
                        [tuple(r) for r in expected.collect()])
    assert ok, why


def test_daily_counts_ignore_late_rows(spark, paths):
    schema = spark.createDataFrame([], CASE_SCHEMA).schema
    for i, b in enumerate(CASE_BATCHES):
        land(spark, b, CASE_SCHEMA, paths["landing"], i)
    got = {r.date.isoformat(): (r.cases, r.hospitalized) for r in
           case_streams.stream_daily_counts(spark, paths["landing"], schema, paths["out"],
                                            paths["checkpoint"], 1).collect()}
    # 2021-01-05 gets no count from row 6, which landed 74 days later; row 7
    # lands within 30 days of the end of 2022-01-01, row 8 one day too late.
    assert got == {"2021-01-01": (2, 3), "2021-01-05": (1, 0), "2021-02-01": (2, 1),
                   "2022-01-01": (1, 1)}
    closed = {r.date.isoformat() for r in read_version(spark, paths["out"] + "_closed", "date date").collect()}
    assert closed == {"2021-01-01", "2021-01-05", "2021-02-01"}


def test_regional_summary_stream_matches_batch(spark, paths):
    schema = spark.createDataFrame([], CASE_SCHEMA).schema
    weather = spark.createDataFrame([("2021-03-01", "4.5"), ("2022-03-01", "n/a")],
                                    "date string, tavg string")
    land(spark, CASE_BATCHES[0], CASE_SCHEMA, paths["landing"], 0)
    case_streams.stream_regional_summary(spark, paths["landing"], schema, weather, paths["out"],
                                         paths["checkpoint"], 1)
    land(spark, CASE_BATCHES[1], CASE_SCHEMA, paths["landing"], 1)
    land(spark, CASE_BATCHES[2], CASE_SCHEMA, paths["landing"], 2)
    got = case_streams.stream_regional_summary(spark, paths["landing"], schema, weather,
                                               paths["out"], paths["checkpoint"], 1)
    cases = all_cases(spark)
    expected = regional_year_summary(
        cases, year_temperature_pairs(yearly_outcomes(cases, weather, MULTIYEAR_RULES)))
    ok, why = same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])
    assert ok, why


WEATHER_SCHEMA = ("point_id string, date string, tavg string, tmin string, tmax string, "
                  "prcp string, source_path string, landed_at timestamp")
WEATHER_BATCHES = [
    [("P1", "2021-01-01", "1.0", "0.0", "2.0", "0.0", "p1/wx_2021.csv", ts("2022-01-02 00:00:00")),
     ("P1", "2021-01-02", "n/a", None, None, None, "p1/wx_2021.csv", ts("2022-01-02 00:00:00"))],
    [("P1", "2021-01-01", "1.5", "0.5", "2.5", "0.0", "p1/refetch/wx_2021.csv",
      ts("2022-02-01 00:00:00")),
     ("P2", "2021-01-01 00:00:00", "NaN", None, None, None, "p2/wx_2021.csv",
      ts("2022-02-01 00:00:00"))],
    # An older file that lands late must not replace the newer version.
    [("P1", "2021-01-02", "9.9", None, None, None, "p1/wx_2021.csv", ts("2022-01-01 00:00:00"))],
]


def test_latest_readings_stream_matches_batch(spark, paths):
    schema = spark.createDataFrame([], WEATHER_SCHEMA).schema
    for i, b in enumerate(WEATHER_BATCHES):
        land(spark, b, WEATHER_SCHEMA, paths["landing"], i)
        got = weather_streams.stream_latest_readings(spark, paths["landing"], schema,
                                                     paths["out"], paths["checkpoint"], 1)
    rows = spark.createDataFrame([r for b in WEATHER_BATCHES for r in b], WEATHER_SCHEMA)
    expected = latest_readings(reading_versions(rows))
    ok, why = same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])
    assert ok, why


PAYLOAD_SCHEMA = ("request_id bigint, point_id string, year int, requested_at timestamp, "
                  "http_status int, payload string, error string")


def body(days):
    return json.dumps({"meta": {}, "data": [{"date": d, "tavg": t, "tmin": None} for d, t in days]})


PAYLOAD_BATCHES = [
    [(1, "P1", 2021, ts("2022-01-01 00:00:00"), 500, None, "500 Server Error"),
     (2, "P1", 2022, ts("2023-01-01 00:00:00"), 200, body([("2022-01-01", 1.0)]), None)],
    [(3, "P1", 2021, ts("2022-01-02 00:00:00"), 200,
      body([("2021-01-01", 2.0), ("2021-01-02", None)]), None),
     (4, "P2", 2021, ts("2022-01-02 00:00:00"), None, None, "timeout")],
    [(5, "P1", 2022, ts("2023-02-01 00:00:00"), 200,
      body([("2022-01-01", 1.5), ("2022-01-02", 3.0)]), None),
     (6, "P2", 2023, ts("2024-01-01 00:00:00"), 200, body([("2023-01-01", 0.5)]), None)],
    # A newer response for P2 in 2023 holds no day at all: its rows disappear.
    [(7, "P2", 2023, ts("2024-02-01 00:00:00"), 200, body([]), None)],
]


def test_payload_stream_keeps_latest_response(spark, paths):
    schema = spark.createDataFrame([], PAYLOAD_SCHEMA).schema
    for i, b in enumerate(PAYLOAD_BATCHES):
        land(spark, b, PAYLOAD_SCHEMA, paths["landing"], i)
        got = weather_streams.stream_payload_ingest(spark, paths["landing"], schema, paths["out"],
                                                    paths["checkpoint"], 1)
    rows = spark.createDataFrame([r for b in PAYLOAD_BATCHES for r in b], PAYLOAD_SCHEMA)
    expected = ingest_latest_payloads(rows)
    ok, why = same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])
    assert ok, why
    assert sorted(r.request_id for r in got.collect()) == [3, 3, 5, 5]


def test_incremental_refresh_in_steps_equals_one_pass(spark, tmp_path):
    cases = all_cases(spark)
    weather = spark.createDataFrame(
        [("2021-01-01", "1.0", ts("2021-01-02 00:00:00")),
         ("2021-06-01", "3.0", ts("2021-06-02 00:00:00")),
         ("2022-01-01", "NaN", ts("2022-01-02 00:00:00")),
         ("2022-01-02", "n/a", ts("2022-01-03 00:00:00"))],
        "date string, tavg string, landed_at timestamp")
    root = str(tmp_path / "state")
    for cut in ("2021-01-03 00:00:00", "2021-02-03 00:00:00", "2021-12-31 00:00:00"):
        refresh_annual(spark, cases, weather, root, upto=ts(cut))
    refresh_annual(spark, cases, weather, root)
    got = refresh_annual(spark, cases, weather, root)  # nothing new: unchanged
    expected = yearly_outcomes(cases, weather, ANNUAL_RULES)
    ok, why = same_rows([tuple(r) for r in got.select("year", *OUTCOME_COLUMNS, "avg_temp").collect()],
                        [tuple(r) for r in expected.collect()])
    assert ok, why


def test_incremental_run_stopped_before_its_commit_counts_nothing_twice(spark, tmp_path,
                                                                         monkeypatch):
    from epiclime.streaming import incremental

    cases = all_cases(spark)
    weather = spark.createDataFrame(
        [("2021-01-01", "1.0", ts("2021-01-02 00:00:00")),
         ("2022-01-01", "3.0", ts("2022-01-02 00:00:00"))],
        "date string, tavg string, landed_at timestamp")
    root = str(tmp_path / "state")
    refresh_annual(spark, cases, weather, root, upto=ts("2021-02-03 00:00:00"))

    def stop(*args, **kwargs):
        raise RuntimeError("stopped before the commit")

    monkeypatch.setattr(incremental, "commit_mark", stop)
    with pytest.raises(RuntimeError):
        refresh_annual(spark, cases, weather, root)
    monkeypatch.undo()
    got = refresh_annual(spark, cases, weather, root)
    expected = yearly_outcomes(cases, weather, ANNUAL_RULES)
    ok, why = same_rows([tuple(r) for r in got.select("year", *OUTCOME_COLUMNS, "avg_temp").collect()],
                        [tuple(r) for r in expected.collect()])
    assert ok, why


def test_stream_batch_that_fails_after_writing_is_replayed_once(spark, paths, monkeypatch):
    """A batch whose merge wrote but whose commit never happened runs again on restart."""
    schema = spark.createDataFrame([], CASE_SCHEMA).schema
    weather = spark.createDataFrame([("2021-03-01", "4.5")], "date string, tavg string")
    for i, b in enumerate(CASE_BATCHES):
        land(spark, b, CASE_SCHEMA, paths["landing"], i)
    real = case_streams.replace_rows
    calls = {"n": 0}

    def write_then_fail(*args, **kwargs):
        out = real(*args, **kwargs)
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("lost after the write")
        return out

    monkeypatch.setattr(case_streams, "replace_rows", write_then_fail)
    with pytest.raises(Exception):
        case_streams.stream_regional_summary(spark, paths["landing"], schema, weather,
                                             paths["out"], paths["checkpoint"], 1)
    monkeypatch.setattr(case_streams, "replace_rows", real)
    got = case_streams.stream_regional_summary(spark, paths["landing"], schema, weather,
                                               paths["out"], paths["checkpoint"], 1)
    cases = all_cases(spark)
    expected = regional_year_summary(
        cases, year_temperature_pairs(yearly_outcomes(cases, weather, MULTIYEAR_RULES)))
    ok, why = same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])
    assert ok, why


def test_upsert_in_landing_steps_equals_one_pass(spark, tmp_path, monkeypatch):
    """Upserting in steps of landing time (and repeating one) gives the one-pass table."""
    from epiclime.operators import marks
    from epiclime.plans import trusted

    rows = spark.createDataFrame([r for b in WEATHER_BATCHES for r in b], WEATHER_SCHEMA)
    path = str(tmp_path / "readings")
    real_latest = marks.latest_landing
    for cut in ("2022-01-01 12:00:00", "2022-01-15 00:00:00"):
        monkeypatch.setattr(trusted, "latest_landing", lambda *t, cut=cut: micros(cut))
        trusted.upsert_new_rows(spark, rows, path, trusted.reading_versions,
                                trusted.upsert_readings, trusted.READING_COLUMNS)
    monkeypatch.setattr(trusted, "latest_landing", real_latest)
    trusted.upsert_new_rows(spark, rows, path, trusted.reading_versions,
                            trusted.upsert_readings, trusted.READING_COLUMNS)
    got = trusted.upsert_new_rows(spark, rows, path, trusted.reading_versions,
                                  trusted.upsert_readings, trusted.READING_COLUMNS)
    expected = latest_readings(reading_versions(rows))
    ok, why = same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])
    assert ok, why


def test_landing_in_steps_copies_each_row_once(spark, tmp_path, monkeypatch):
    from epiclime.plans import trusted

    cases = all_cases(spark)
    path = str(tmp_path / "landed")
    real_latest = trusted.latest_landing
    monkeypatch.setattr(trusted, "latest_landing", lambda *t: micros("2021-02-03 00:00:00"))
    trusted.land_case_files(cases, path)
    trusted.land_case_files(cases, path)  # nothing new: nothing copied
    monkeypatch.setattr(trusted, "latest_landing", real_latest)
    summary = trusted.land_case_files(cases, path)
    assert spark.read.parquet(path).count() == cases.count()
    got = sorted((r.source_path, r.row_count) for r in summary.collect())
    assert got == [("a.csv", 4), ("b.csv", 3), ("c.csv", 3)]


def test_landing_stopped_before_its_commit_copies_nothing_twice(spark, tmp_path, monkeypatch):
    from epiclime.plans import trusted

    cases = all_cases(spark)
    path = str(tmp_path / "landed")

    def stop(*args, **kwargs):
        raise RuntimeError("stopped before the commit")

    monkeypatch.setattr(trusted, "commit_mark", stop)
    with pytest.raises(RuntimeError):
        trusted.land_case_files(cases, path)
    monkeypatch.undo()
    trusted.land_case_files(cases, path)
    assert spark.read.parquet(path).count() == cases.count()


def test_trusted_table_in_landing_steps_equals_one_pass(spark, tmp_path, monkeypatch):
    from epiclime.operators.cleaning import trusted_cases
    from epiclime.plans import trusted

    cases = all_cases(spark)
    path = str(tmp_path / "trusted_cases")
    real_latest = trusted.latest_landing
    for cut in ("2021-01-03 00:00:00", "2021-03-01 00:00:00"):
        monkeypatch.setattr(trusted, "latest_landing", lambda *t, cut=cut: micros(cut))
        trusted.append_new_rows(cases, path, trusted_cases, ["year"])
    monkeypatch.setattr(trusted, "latest_landing", real_latest)
    stored = trusted.append_new_rows(cases, path, trusted_cases, ["year"])
    got = stored.select(*trusted.TRUSTED_CASE_COLUMNS)
    ok, why = same_rows([tuple(r) for r in got.collect()],
                        [tuple(r) for r in trusted_cases(cases).collect()])
    assert ok, why


def test_streams_over_an_empty_landing_return_empty_tables(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    case_schema = spark.createDataFrame([], CASE_SCHEMA).schema
    weather_schema = spark.createDataFrame([], WEATHER_SCHEMA).schema
    weather = spark.createDataFrame([], "date string, tavg string")
    runs = [
        case_streams.stream_annual_counts(spark, str(landing), case_schema,
                                          str(tmp_path / "a"), str(tmp_path / "ca")),
        case_streams.stream_daily_counts(spark, str(landing), case_schema,
                                         str(tmp_path / "d"), str(tmp_path / "cd")),
        case_streams.stream_regional_summary(spark, str(landing), case_schema, weather,
                                             str(tmp_path / "r"), str(tmp_path / "cr")),
        weather_streams.stream_latest_readings(spark, str(landing), weather_schema,
                                               str(tmp_path / "w"), str(tmp_path / "cw")),
    ]
    assert [df.count() for df in runs] == [0, 0, 0, 0]
