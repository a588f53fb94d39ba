"""Repeated runs: late files, several inputs on one root, and runs stopped midway."""

import datetime as dt

import pytest

from epiclime.operators import marks
from epiclime.plans import trusted
from epiclime.sources.storage import sink_parquet

SCHEMA = ("Patient_ID string, Region string, Date_of_Infection string, Severity string, "
          "Hospitalized string, ICU_Admission string, source_path string, landed_at timestamp")


def rows(path, day, patients):
    """Invented case rows of one file."""
    return [(p, "North", "2021-01-01", "High", "Yes", "No", path, dt.datetime(2021, 2, day)) for p in patients]


@pytest.mark.parametrize("day", [1, 5])
def test_a_file_that_shows_up_late_is_taken(spark, tmp_path, day):
    first = rows("b.csv", 5, "12")
    late = rows("a.csv", day, "3")
    path = str(tmp_path / "landed")
    trusted.land_case_files(spark.createDataFrame(first, SCHEMA), path)
    got = trusted.land_case_files(spark.createDataFrame(first + late, SCHEMA), path)
    assert {(r.source_path, r.row_count) for r in got.collect()} == {("a.csv", 1), ("b.csv", 2)}


def test_two_inputs_on_one_root_keep_apart(spark, tmp_path):
    spark.conf.set("epiclime.zone.root", str(tmp_path / "zones"))
    try:
        for name, patients in (("one", "12"), ("two", "345")):
            spark.createDataFrame(rows("a.csv", 1, patients), SCHEMA).write.parquet(
                str(tmp_path / name / "case_records.parquet"))
            got = trusted.case_latest_version(spark, str(tmp_path / name))
            assert sorted(r.patient_id for r in got.collect()) == list(patients)
    finally:
        spark.conf.unset("epiclime.zone.root")


def test_no_valid_row_gives_an_empty_table(spark, tmp_path):
    bad = [("1", "North", "soon", "High", "Yes", "No", "a.csv", dt.datetime(2021, 2, 1))]
    got = trusted.upsert_new_rows(spark, spark.createDataFrame(bad, SCHEMA), str(tmp_path / "t"),
                                  trusted.patient_versions, trusted.upsert_patients, trusted.PATIENT_COLUMNS)
    assert got.count() == 0


def test_new_rows_are_sought_with_a_pushed_filter(spark, tmp_path):
    from epiclime.operators.marks import new_files, rows_of

    spark.createDataFrame(rows("a.csv", 1, "12"), SCHEMA).write.parquet(str(tmp_path / "in"))
    cases = spark.read.parquet(str(tmp_path / "in"))
    found = rows_of(cases, new_files(cases, str(tmp_path / "marks"), 1 << 60))
    assert "GreaterThanOrEqual(landed_at" in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("short_list", [0, 1, 2, 250_000])
def test_each_row_lands_once_however_long_the_lists_of_files(spark, tmp_path, monkeypatch, short_list):
    monkeypatch.setattr(marks, "SHORT_LIST", short_list, raising=False)
    landings = [rows("a.csv", 2, "12") + rows("b.csv", 6, "34"),
                rows("a.csv", 4, "5") + rows("c.csv", 2, "67") + rows("d.csv", 1, "8"),
                rows("b.csv", 9, "99")]
    so_far = []
    for landing in landings:
        so_far += landing
        trusted.land_case_files(spark.createDataFrame(so_far, SCHEMA), str(tmp_path / "landed"))
        landed = spark.read.parquet(str(tmp_path / "landed")).drop("run")
        assert sorted(tuple(r) for r in landed.collect()) == sorted(so_far)


@pytest.mark.parametrize("short_list", [1, 250_000])
def test_landed_rows_are_not_shuffled(spark, tmp_path, monkeypatch, short_list):
    monkeypatch.setattr(marks, "SHORT_LIST", short_list, raising=False)
    plans = []

    def sink(df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        sink_parquet(df, *args, **kwargs)

    monkeypatch.setattr(trusted, "sink_parquet", sink)
    # Spark's own estimate finds the list of a large table's files too long to send to every task.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        first = rows("a.csv", 1, "12") + rows("b.csv", 3, "3")
        for landing in (first, first + rows("c.csv", 2, "4")):
            trusted.land_case_files(spark.createDataFrame(landing, SCHEMA), str(tmp_path / "landed"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(plans) == 2 and not any("hashpartitioning" in p for p in plans)
