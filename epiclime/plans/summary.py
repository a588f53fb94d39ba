"""Regional summaries by the raw ``Region`` text.

The refined regional summary counts cases and hospitalization and ICU
percentages per (year, Region) with Region exactly as uploaded; the monthly
variant does the same per month.  Percentages are in double arithmetic, unlike
the exact-decimal rates of the descriptive reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiclime.functions import percent_double
from epiclime.operators.cleaning import dated_cases
from epiclime.operators.outcomes import regional_counts, regional_rates
from epiclime.plans.annual import (
    REGIONAL_TABLE,
    case_side,
    reading_side,
    valid_year_temperatures,
    year_temperature_pairs,
)
from epiclime.sources.storage import sink_parquet, zone_path, zone_root
from epiclime.sources.tables import read_cases, read_weather


def regional_year_summary(cases: DataFrame, lookup: DataFrame) -> DataFrame:
    """Counts and percentages by (year, Region) with the year's temperature.

    Region is taken exactly as text; rows without a region drop.  The lookup
    has at most one row per distinct year, and a parsed year has exactly four
    digits, so it can never exceed 10,000 rows: broadcasting it is safe at any
    input size and keeps the skewed regional counts from being shuffled again.
    """
    dated = case_side(cases).where(F.col("Region").isNotNull())
    counts = regional_rates(regional_counts(dated, ["year", "Region"]))
    return counts.join(F.broadcast(lookup), "year", "left").select(
        "year", "Region", "total_cases", "hospitalized", "icu", "pct_hospitalized",
        "pct_icu", "avg_temp",
    )


def regional_summary(spark: SparkSession, tables_dir: str,
                     multiyear: DataFrame | None = None) -> DataFrame:
    """Refined job: regional summary with the multi-year table's temperature.

    ``multiyear`` is the stored multi-year table when a refresh has just
    written it; by default the year temperatures come straight from the
    weather rows (see :func:`valid_year_temperatures`).  Writes
    ``refined/covid_weather_summary``, replacing it.
    """
    if multiyear is None:
        lookup = valid_year_temperatures(read_weather(spark, tables_dir))
    else:
        lookup = year_temperature_pairs(multiyear)
    result = regional_year_summary(read_cases(spark, tables_dir), lookup)
    path = zone_path(zone_root(spark, tables_dir), "refined", REGIONAL_TABLE)
    sink_parquet(result, path)
    return spark.read.parquet(path)


def monthly_regional_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The regional summary at month grain, by raw Region text."""
    dated = case_side(read_cases(spark, tables_dir)).where(F.col("Region").isNotNull())
    dated = dated.withColumn("month", F.month("infection_date"))
    counts = regional_rates(regional_counts(dated, ["year", "month", "Region"]))
    return counts.select("year", "month", "Region", "total_cases", "hospitalized", "icu",
                         "pct_hospitalized", "pct_icu")


def region_coverage(annual: DataFrame, regional: DataFrame) -> DataFrame:
    """Cases per year in the annual table versus those assigned to a region."""
    assigned = regional.groupBy("year").agg(F.sum("total_cases").alias("regional_cases"))
    return annual.select("year", "total_cases").join(assigned, "year", "left").select(
        "year",
        "total_cases",
        F.coalesce("regional_cases", F.lit(0)).cast("bigint").alias("regional_cases"),
        (F.col("total_cases") - F.coalesce("regional_cases", F.lit(0))).cast("bigint")
        .alias("unassigned"),
    )


def region_coverage_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each year's cases the regional summary assigns to a region.

    One pass over the cases: counts per (year, Region) are summed per year
    twice, over all regions (the annual total) and over non-null ones (the
    regional total).  The weather side only decides which years the annual
    table holds.
    """
    per_region = case_side(read_cases(spark, tables_dir)).groupBy("year", "Region").agg(
        F.count("Patient_ID").alias("n"))
    per_year = per_region.groupBy("year").agg(
        F.sum("n").cast("bigint").alias("total_cases"),
        F.coalesce(F.sum(F.when(F.col("Region").isNotNull(), F.col("n"))), F.lit(0))
        .cast("bigint").alias("regional_cases"),
    )
    weather_years = reading_side(read_weather(spark, tables_dir)).select("year").distinct()
    return per_year.join(weather_years, "year", "left_semi").select(
        "year", "total_cases", "regional_cases",
        (F.col("total_cases") - F.col("regional_cases")).alias("unassigned"))


def vaccination_outcomes_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hospitalization and ICU rates per infection year, vaccination status and doses, as written in the rows."""
    dated = dated_cases(read_cases(spark, tables_dir).select(
        "Patient_ID", "Date_of_Infection", "Vaccination_Status", "Doses_Received", "Hospitalized", "ICU_Admission"))
    counts = dated.groupBy(F.year("infection_date").alias("year"), "Vaccination_Status", "Doses_Received").agg(
        F.count("Patient_ID").alias("total_cases"),
        F.count_if(F.col("Hospitalized") == "Yes").alias("hospitalized"),
        F.count_if(F.col("ICU_Admission") == "Yes").alias("icu"))
    return counts.withColumns({"pct_hospitalized": percent_double("hospitalized", "total_cases"),
                               "pct_icu": percent_double("icu", "total_cases")})
