"""Readers, sinks, the catalog and the API fetch, on small local files made up for the tests."""

import csv
import json

import pytest
from pyspark.sql import functions as F

from epiclime.sources.api import (
    fetch_and_store,
    fetch_payloads,
    ingest_latest_payloads,
    request_table,
)
from epiclime.sources.storage import register_table, sink_csv_by_year, sink_parquet
from epiclime.sources.tables import land_csv_uploads, read_csv_dir, sql_over_view


def write_text(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


def test_csv_dir_reads_every_file_and_glob_filters(spark, tmp_path):
    write_text(tmp_path / "raw" / "a.csv", "date,tavg\n2021-01-01,1.0\n")
    write_text(tmp_path / "raw" / "b.txt", "date,tavg\n2021-01-02,2.0\n")
    every = read_csv_dir(spark, str(tmp_path / "raw"))
    only_csv = read_csv_dir(spark, str(tmp_path / "raw"), glob="*.csv")
    assert every.count() == 2 and only_csv.count() == 1
    assert dict(every.dtypes) == {"date": "string", "tavg": "string"}


def test_csv_with_reordered_header_fails(spark, tmp_path):
    write_text(tmp_path / "raw" / "a.csv", "date,tavg\n2021-01-01,1.0\n")
    write_text(tmp_path / "raw" / "b.csv", "tavg,date\n2.0,2021-01-02\n")
    with pytest.raises(Exception):
        read_csv_dir(spark, str(tmp_path / "raw")).collect()


def test_nested_files_with_one_base_name_all_land(spark, tmp_path):
    write_text(tmp_path / "up" / "a" / "part.csv", "Patient_ID\n1\n2\n")
    write_text(tmp_path / "up" / "b" / "part.csv", "Patient_ID\n3\n")
    df = read_csv_dir(spark, str(tmp_path / "up"), recursive=True).withColumn(
        "source_path", F.col("_metadata.file_path"))
    assert df.count() == 3
    assert df.select("source_path").distinct().count() == 2


def test_csv_by_year_replaces_only_years_written(spark, tmp_path):
    out = str(tmp_path / "weather")
    first = spark.createDataFrame([(2020, "a"), (2021, "b")], "year int, v string")
    sink_csv_by_year(first, out)
    sink_csv_by_year(spark.createDataFrame([(2021, "c")], "year int, v string"), out)
    back = spark.read.option("header", True).csv(out)
    assert sorted((r.year, r.v) for r in back.collect()) == [(2020, "a"), (2021, "c")]


def test_catalog_table_reads_stored_rows(spark, tmp_path):
    path = str(tmp_path / "t")
    sink_parquet(spark.createDataFrame([(2020, 1), (2021, 2)], "year int, n long"), path)
    df = register_table(spark, "stored_test_table", path)
    assert sorted(tuple(r) for r in spark.sql("SELECT * FROM stored_test_table").collect()) == [
        (2020, 1), (2021, 2)]
    assert df.count() == 2


def test_catalog_table_sees_every_partition(spark, tmp_path):
    path = str(tmp_path / "by_year")
    sink_parquet(spark.createDataFrame([(2020, 1), (2021, 2)], "year int, n long"), path,
                 partition_by=["year"])
    df = register_table(spark, "stored_by_year", path)
    assert sorted((r.year, r.n) for r in df.collect()) == [(2020, 1), (2021, 2)]


def test_fetch_records_failures_and_keeps_going(spark, sf001, tmp_path):
    points = spark.createDataFrame([("P1", 55.0, 8.0)], "point_id string, lat double, lon double")
    requests = request_table(points, 2021, 2023)
    assert [r.start for r in requests.orderBy("year").collect()] == [
        "2021-01-01", "2022-01-01", "2023-01-01"]

    def fake_fetch(lat, lon, start, end):
        # Made up for the test: 2022 fails, the other years answer with one day.
        if start.startswith("2022"):
            raise TimeoutError("no response")
        return 200, json.dumps({"data": [{"date": start, "tavg": 1.5}]}), None

    assert fetch_payloads(requests, fake_fetch).columns == spark.read.parquet(
        f"{sf001}/weather_payloads.parquet").columns
    fetched = fetch_and_store(requests, fake_fetch, str(tmp_path / "payloads"), partitions=2,
                              pause_seconds=0.01)
    rows = {r.year: r for r in fetched.collect()}
    assert rows[2022].payload is None and "TimeoutError" in rows[2022].error
    assert rows[2021].error is None and rows[2023].http_status == 200
    daily = ingest_latest_payloads(fetched)
    assert sorted((r.year, str(r.date), r.tavg) for r in daily.collect()) == [
        (2021, "2021-01-01", 1.5), (2023, "2023-01-01", 1.5)]


def test_landing_keeps_rows_of_same_named_files(spark, tmp_path):
    write_text(tmp_path / "up" / "site_a" / "cases.csv", "Patient_ID,Region\n1,North\n2,South\n")
    write_text(tmp_path / "up" / "site_b" / "cases.csv", "Patient_ID,Region\n3,North\n")
    write_text(tmp_path / "up" / "site_b" / "notes.txt", "not a case file\n")
    landed = land_csv_uploads(spark, str(tmp_path / "up"), str(tmp_path / "raw"))
    got = sorted((r.Patient_ID, r.source_path.rsplit("/", 2)[-2]) for r in landed.collect())
    assert got == [("1", "site_a"), ("2", "site_a"), ("3", "site_b")]


def test_landing_keeps_line_breaks_in_fields(spark, tmp_path):
    # Made up for the test: notes with line breaks, quotes and commas.
    rows = [("1", 'tired,\nsays "better"\r\nsince Monday'), ("2", "Mild"), ("3", "\n\nnone")]
    (tmp_path / "up" / "site").mkdir(parents=True)
    with open(tmp_path / "up" / "site" / "cases.csv", "w", newline="") as file:
        csv.writer(file).writerows([("Patient_ID", "Symptoms"), *rows])
    for _ in range(2):
        landed = land_csv_uploads(spark, str(tmp_path / "up"), str(tmp_path / "raw"), multi_line=True)
        # Spark's reader turns \r\n inside a field into \n.
        assert sorted((r.Patient_ID, r.Symptoms) for r in landed.collect()) == [(i, text.replace("\r\n", "\n")) for i, text in rows]


def test_sql_over_view(spark):
    df = spark.createDataFrame([(2020, 3), (2021, 5)], "year int, n long")
    got = sql_over_view(df, "yearly_counts", "SELECT sum(n) AS total FROM yearly_counts")
    assert got.first().total == 8


def test_ingest_without_any_successful_response_is_empty(spark, tmp_path):
    from epiclime.plans.ingest import INGEST_COLUMNS, write_weather_rows

    # Made up for the test: one failed request and nothing else.
    payloads = spark.createDataFrame(
        [(1, "P1", 2021, None, 500, None, "500 Server Error")],
        "request_id bigint, point_id string, year int, requested_at timestamp, "
        "http_status int, payload string, error string")
    out = write_weather_rows(ingest_latest_payloads(payloads).select(*INGEST_COLUMNS),
                             str(tmp_path / "weather"))
    assert out.count() == 0 and out.columns == list(INGEST_COLUMNS)


def test_catalog_registration_never_drops_a_managed_table(spark, tmp_path):
    spark.sql("DROP TABLE IF EXISTS managed_keep")
    spark.range(2).write.saveAsTable("managed_keep")
    path = str(tmp_path / "t")
    sink_parquet(spark.range(1), path)
    with pytest.raises(ValueError):
        register_table(spark, "managed_keep", path)
    assert spark.table("managed_keep").count() == 2
    spark.sql("DROP TABLE managed_keep")


def test_catalog_registration_keeps_a_temporary_view(spark, tmp_path):
    path = str(tmp_path / "t")
    sink_parquet(spark.range(1), path)
    spark.range(2).createOrReplaceTempView("view_keep")
    with pytest.raises(ValueError):
        register_table(spark, "view_keep", path)
    assert spark.table("view_keep").count() == 2
    spark.catalog.dropTempView("view_keep")


def test_sink_refuses_to_overwrite_other_files(spark, tmp_path):
    # Made up for the test: a folder of notes that is not a table.
    write_text(tmp_path / "notes" / "readme.txt", "keep me\n")
    with pytest.raises(ValueError):
        sink_parquet(spark.range(1), str(tmp_path / "notes"))
    assert (tmp_path / "notes" / "readme.txt").read_text() == "keep me\n"
    sink_parquet(spark.range(2), str(tmp_path / "fresh"))
    sink_parquet(spark.range(3), str(tmp_path / "fresh"))
    assert spark.read.parquet(str(tmp_path / "fresh")).count() == 3


def test_landing_refuses_to_replace_other_files(spark, tmp_path):
    write_text(tmp_path / "up" / "a" / "cases.csv", "Patient_ID\n1\n")
    # Made up for the test: a folder of notes where the landing should go.
    write_text(tmp_path / "dst" / "notes.csv", "note\nkeep me\n")
    with pytest.raises(ValueError):
        land_csv_uploads(spark, str(tmp_path / "up"), str(tmp_path / "dst"))
    assert (tmp_path / "dst" / "notes.csv").exists()
    first = land_csv_uploads(spark, str(tmp_path / "up"), str(tmp_path / "landed")).count()
    again = land_csv_uploads(spark, str(tmp_path / "up"), str(tmp_path / "landed")).count()
    assert first == again == 1


def test_ingest_rerun_rebuilds_only_the_years_asked_for(spark, tmp_path):
    from epiclime.plans import ingest

    # Made up for the test: two years fetched once, then 2022 fetched again.
    def body(day, t):
        return json.dumps({"data": [{"date": day, "tavg": t}]})

    schema = ("request_id bigint, point_id string, year int, requested_at timestamp, "
              "http_status int, payload string, error string")
    import datetime as dt
    first = [(1, "P1", 2021, dt.datetime(2022, 1, 1), 200, body("2021-01-01", 1.0), None),
             (2, "P1", 2022, dt.datetime(2023, 1, 1), 200, body("2022-01-01", 2.0), None)]
    again = first + [(3, "P1", 2022, dt.datetime(2023, 2, 1), 200, body("2022-01-01", 5.0), None)]
    folder = tmp_path / "tables"
    folder.mkdir()
    spark.createDataFrame(first, schema).write.parquet(str(folder / "weather_payloads.parquet"))
    spark.conf.set("epiclime.zone.root", str(tmp_path / "zones"))
    try:
        one = ingest.weather_fetch_ingest(spark, str(folder))
        assert sorted((r.year, r.tavg) for r in one.collect()) == [(2021, 1.0), (2022, 2.0)]
        spark.createDataFrame(again, schema).write.mode("overwrite").parquet(
            str(folder / "weather_payloads.parquet"))
        two = ingest.weather_fetch_ingest(spark, str(folder))
        assert sorted((r.year, r.tavg, r.request_id) for r in two.collect()) == [
            (2021, 1.0, 1), (2022, 5.0, 3)]
    finally:
        spark.conf.unset("epiclime.zone.root")
