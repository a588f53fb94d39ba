"""Weather API ingest: stored responses to daily rows in the raw weather zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiclime.operators.cleaning import WEATHER_READINGS
from epiclime.operators.outcomes import ANNUAL_RULES
from epiclime.plans.annual import yearly_outcomes
from epiclime.sources.api import fetch_failures, ingest_latest_payloads, latest_successful_requests
from epiclime.sources.storage import (
    shared_dir,
    sink_csv_by_year,
    sink_parquet,
    table_exists,
    zone_path,
    zone_root,
)
from epiclime.sources.tables import read_cases, read_payloads

INGEST_COLUMNS = ("point_id", "year", "date", *WEATHER_READINGS, "request_id")

CSV_SCHEMA = T.StructType(
    [T.StructField("point_id", T.StringType()), T.StructField("date", T.DateType())]
    + [T.StructField(r, T.DoubleType()) for r in WEATHER_READINGS]
    + [T.StructField("request_id", T.LongType()), T.StructField("year", T.IntegerType())]
)


def write_weather_rows(rows: DataFrame, path: str) -> DataFrame:
    """Writes headed CSV per year; only the years present in ``rows`` are replaced.

    Returns what is stored under ``path``, read back with its types.
    """
    sink_csv_by_year(rows, path)
    return read_weather_rows(rows.sparkSession, path, rows)


def read_weather_rows(spark: SparkSession, path: str, empty: DataFrame) -> DataFrame:
    """The daily rows stored as CSV under ``path``, or ``empty`` when none are."""
    try:
        stored = spark.read.schema(CSV_SCHEMA).option("header", True).csv(path)
        stored.inputFiles()
    except Exception:  # no successful response yet, so nothing was written
        return empty.select(*INGEST_COLUMNS)
    return stored.select(*INGEST_COLUMNS)


def weather_fetch_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turns the latest successful API response per point and year into daily rows.

    A run rebuilds only the years in which some point's latest successful
    response is one that no earlier run stored, whenever it was requested, and written as CSV per year under ``raw/weather``
    (other years' files stay as they are).  The failed requests go to
    ``raw/weather_api_failures``.  Returns the stored rows of the chosen
    responses.
    """
    payloads = read_payloads(spark, tables_dir)
    root = zone_root(spark, tables_dir)
    path = zone_path(root, "raw", "weather")
    sink_parquet(fetch_failures(payloads), zone_path(root, "raw", "weather_api_failures"))
    marks_path = f"{path}_request_marks"
    chosen = latest_successful_requests(payloads)
    fresh = payloads.select("request_id", "year").join(chosen, "request_id", "left_semi")
    shared_dir(spark)  # the list of new responses is checkpointed there
    if table_exists(spark, marks_path):
        fresh = fresh.join(spark.read.parquet(marks_path), "request_id", "left_anti")
    fresh = fresh.checkpoint(eager=True)
    # One value per calendar year asked for: a bounded list.
    years = [r.year for r in fresh.select("year").distinct().collect()]
    if years:
        stored = write_weather_rows(ingest_latest_payloads(payloads.where(F.col("year").isin(years))), path)
        fresh.select("request_id").repartition(1).write.mode("append").parquet(marks_path)
    else:
        stored = read_weather_rows(spark, path, ingest_latest_payloads(payloads.limit(0)))
    # A year whose newest responses hold no day keeps its old files (a
    # partition overwrite cannot empty it); serving only the chosen
    # responses' rows keeps those out.
    return stored.join(chosen, "request_id", "left_semi").select(*INGEST_COLUMNS)


def ingested_weather_annual_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The annual table from start to end: API responses to raw files, joined with the case rows.

    The weather side is read from the files that ``weather_fetch_ingest`` keeps.
    """
    weather = weather_fetch_ingest(spark, tables_dir).select(
        F.col("date").cast("string").alias("date"), F.col("tavg").cast("string").alias("tavg"))
    annual = yearly_outcomes(read_cases(spark, tables_dir), weather, ANNUAL_RULES)
    path = zone_path(zone_root(spark, tables_dir), "trusted", "annual_from_api")
    sink_parquet(annual, path)
    return spark.read.schema(annual.schema).parquet(path)


def weather_fetch_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points and years whose requests never returned a successful response."""
    return fetch_failures(read_payloads(spark, tables_dir))


def ingested_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily rows of the latest responses, as a lazy plan (nothing written)."""
    return ingest_latest_payloads(read_payloads(spark, tables_dir)).select(*INGEST_COLUMNS)


__all__ = ["ingested_rows", "ingested_weather_annual_outcomes", "weather_fetch_failures", "weather_fetch_ingest"]
