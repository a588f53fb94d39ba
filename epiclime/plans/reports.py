"""Descriptive reports over the annual table.

The annual table has one row per year, so every report here is a tiny
aggregate; each stored report is written as a single Parquet file.  The
reports restate the rates in two arithmetics on purpose: the regional summary
uses doubles, while these reports use exact decimals (23 of 160 is 14.38 here
and 14.37 in double arithmetic).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiclime.functions import band_label, percent_decimal, read_number, safe_correlation
from epiclime.functions.expressions import exact_percent
from epiclime.operators.cleaning import dated_readings
from epiclime.plans.annual import annual_table
from epiclime.sources.storage import sink_parquet_single_file, zone_path, zone_root
from epiclime.sources.tables import read_weather

REPORT_FOLDER = "descriptive_analysis"


def rates_by_year(annual: DataFrame) -> DataFrame:
    """Counts, temperature to 2 places, and exact hospitalization and severity rates."""
    return annual.select(
        "year",
        "total_cases",
        "hospitalized_cases",
        "severe_cases",
        "icu_cases",
        F.round("avg_temp", 2).alias("avg_temp_celsius"),
        percent_decimal("hospitalized_cases", "total_cases").alias("hospitalization_rate"),
        percent_decimal("severe_cases", "total_cases").alias("severity_rate"),
    )


def overall_summary(annual: DataFrame) -> DataFrame:
    """One row: year count, total cases, mean/min/max temperature and mean rate.

    The temperature statistics are over yearly means and the rate is the
    unweighted mean of yearly rates, rounded only at the end.
    """
    return annual.agg(
        F.count(F.lit(1)).alias("total_years"),
        F.sum("total_cases").cast("bigint").alias("total_cases_all_years"),
        F.round(F.avg("avg_temp"), 2).alias("avg_temperature"),
        F.round(F.min("avg_temp"), 2).alias("min_temperature"),
        F.round(F.max("avg_temp"), 2).alias("max_temperature"),
        F.round(F.avg(exact_percent("hospitalized_cases", "total_cases")), 2)
        .alias("avg_hospitalization_rate"),
    )


def temperature_correlation_report(annual: DataFrame) -> DataFrame:
    """Pearson r of yearly temperature with total, hospitalized and severe counts."""
    return annual.agg(
        F.round(safe_correlation("total_cases", "avg_temp"), 4).alias("temp_cases_correlation"),
        F.round(safe_correlation("hospitalized_cases", "avg_temp"), 4)
        .alias("temp_hospitalization_correlation"),
        F.round(safe_correlation("severe_cases", "avg_temp"), 4)
        .alias("temp_severity_correlation"),
    )


def band_report(annual: DataFrame) -> DataFrame:
    """Years per temperature band with mean cases, hospitalizations and rate.

    Ordered by mean cases, largest first.
    """
    return (
        annual.groupBy(band_label("avg_temp").alias("temperature_category"))
        .agg(
            F.count(F.lit(1)).alias("years_count"),
            F.round(F.avg("total_cases"), 0).alias("avg_cases"),
            F.round(F.avg("hospitalized_cases"), 0).alias("avg_hospitalizations"),
            F.round(F.avg(exact_percent("hospitalized_cases", "total_cases")), 2)
            .alias("avg_hospitalization_rate"),
        )
        .orderBy(F.desc("avg_cases"), "temperature_category")
    )


def year_bands(annual: DataFrame) -> DataFrame:
    """Each year's mean temperature with its band label."""
    return annual.select("year", "avg_temp", band_label("avg_temp").alias("temperature_category"))


def _stored_report(spark: SparkSession, tables_dir: str, name: str, df: DataFrame) -> DataFrame:
    path = zone_path(zone_root(spark, tables_dir), "refined", REPORT_FOLDER, name)
    sink_parquet_single_file(df, path)
    return spark.read.parquet(path)


def yearly_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores ``basic_stats_by_year`` and returns it ordered by year."""
    report = rates_by_year(annual_table(spark, tables_dir))
    return _stored_report(spark, tables_dir, "basic_stats_by_year", report).orderBy("year")


def summary_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores and returns the one-row summary of the annual table."""
    report = overall_summary(annual_table(spark, tables_dir))
    return _stored_report(spark, tables_dir, "summary_statistics", report)


def temperature_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores and returns the temperature correlations of the annual table."""
    report = temperature_correlation_report(annual_table(spark, tables_dir))
    return _stored_report(spark, tables_dir, "correlations", report)


def temperature_band_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores and returns the temperature band report, largest mean cases first."""
    report = band_report(annual_table(spark, tables_dir))
    stored = _stored_report(spark, tables_dir, "temperature_analysis", report)
    return stored.orderBy(F.desc("avg_cases"), "temperature_category")


def yearly_temperature_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each year's mean temperature with its band label."""
    return year_bands(annual_table(spark, tables_dir))


def as_long_form(reports: dict[str, DataFrame]) -> DataFrame:
    """Several stored tables as ``(report, row_json)`` rows, one per stored row."""
    parts = [
        df.select(F.lit(name).alias("report"),
                  F.to_json(F.struct(*[F.col(c) for c in df.columns]),
                            {"ignoreNullFields": "false"}).alias("row_json"))
        for name, df in reports.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def descriptive_reports(spark: SparkSession, tables_dir: str,
                        annual: DataFrame | None = None) -> DataFrame:
    """Runs and stores the four descriptive reports over the annual table.

    ``annual`` is the stored annual table when a refresh has just written it;
    by default the annual table is computed from the raw tables.  It is cached
    for the four reports; each report is stored as one file.  Returns every
    stored row as ``(report, row_json)``.
    """
    annual = (annual if annual is not None else annual_table(spark, tables_dir)).persist()
    try:
        stored = {
            "basic_stats_by_year": _stored_report(spark, tables_dir, "basic_stats_by_year",
                                                  rates_by_year(annual)),
            "summary_statistics": _stored_report(spark, tables_dir, "summary_statistics",
                                                 overall_summary(annual)),
            "correlations": _stored_report(spark, tables_dir, "correlations",
                                           temperature_correlation_report(annual)),
            "temperature_analysis": _stored_report(spark, tables_dir, "temperature_analysis",
                                                   band_report(annual)),
        }
    finally:
        annual.unpersist()
    return as_long_form(stored)


WEATHER_MEAN_COLUMNS = ("tavg", "tmin", "tmax", "prcp", "wspd")


def yearly_means_of_readings(weather: DataFrame,
                             readings: tuple[str, ...] = WEATHER_MEAN_COLUMNS) -> DataFrame:
    """Yearly means of several readings, each read from text and rounded to 2 places."""
    dated = dated_readings(weather.select("date", *readings), ())
    return (
        dated.groupBy("year")
        .agg(*[F.round(F.avg(read_number(r)), 2).alias(f"avg_{r}") for r in readings])
        .orderBy("year")
    )


def yearly_weather_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly means of five daily readings, rounded to 2 places, ordered by year."""
    return yearly_means_of_readings(read_weather(spark, tables_dir))
