"""Region-level jobs that tie case rows to the weather points of their region.

A case's region is its ``Region`` text trimmed and matched without regard to
case against the region names of ``weather_points``; unmatched and null
regions drop.  Every job aggregates the case rows by the normalised key
*before* matching, so a hot region (a tenth or a third of all rows) is
collapsed by the map-side partial aggregation and the match itself is a join
of two small aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiclime.functions import band_label, flag_equals, safe_correlation
from epiclime.operators.cleaning import (
    COUNTED_CASE_COLUMNS,
    dated_cases,
    dated_readings,
    patient_key,
    region_key,
)
from epiclime.operators.outcomes import ANNUAL_RULES, OUTCOME_COLUMNS, outcome_counts
from epiclime.sources.tables import read_cases, read_points, read_weather


def region_names(points: DataFrame) -> DataFrame:
    """``rkey, region``: one row per canonical region name of the points.

    Should two point names differ only in case or edge spaces, the smallest
    spelling names the region, so the choice is deterministic.
    """
    return points.groupBy(region_key("region").alias("rkey")).agg(F.min("region").alias("region"))


def point_regions(points: DataFrame) -> DataFrame:
    """``point_id, region`` of every point."""
    return points.select("point_id", "region")


def keyed_cases(cases: DataFrame) -> DataFrame:
    """Dated case rows with the region match key ``rkey``."""
    return dated_cases(cases.select(*COUNTED_CASE_COLUMNS)).withColumn("rkey", region_key("Region"))


def regional_mean_temperature(weather: DataFrame, points: DataFrame,
                              keys: tuple[str, ...] = ("year",),
                              skip_nan: bool = False) -> DataFrame:
    """Mean of non-null ``tavg`` per region and period over the region's points.

    Readings are first reduced to a sum and a count per point and period, then
    joined to their point's region and combined, so the join carries one row per
    point and period instead of one per reading.
    """
    readings = dated_readings(weather.select("point_id", "date", "tavg"))
    readings = readings.withColumn("month", F.month("reading_date"))
    valid = F.col("tavg").isNotNull()
    if skip_nan:
        valid = valid & ~F.isnan("tavg")
    per_point = readings.where(valid).groupBy("point_id", *keys).agg(
        F.sum("tavg").alias("s"), F.count("tavg").alias("c"))
    return (
        per_point.join(point_regions(points), "point_id", "inner")
        .groupBy("region", *keys)
        .agg((F.sum("s") / F.sum("c")).alias("avg_temp"))
    )


def regional_outcomes(cases: DataFrame, weather: DataFrame, points: DataFrame) -> DataFrame:
    """Yearly outcome counts per matched region with the region's mean temperature."""
    counts = outcome_counts(keyed_cases(cases), ["year", "rkey"], ANNUAL_RULES)
    matched = counts.join(region_names(points), "rkey", "inner").drop("rkey")
    temps = regional_mean_temperature(weather, points)
    return matched.join(temps, ["region", "year"], "left").select(
        "year", "region", *OUTCOME_COLUMNS, "avg_temp")


def regional_annual_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly outcome counts per matched region with its temperature, as a lazy plan."""
    return regional_outcomes(read_cases(spark, tables_dir), read_weather(spark, tables_dir),
                             read_points(spark, tables_dir))


def regional_annual_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly outcome counts per matched region with the mean temperature of its points."""
    return regional_annual_table(spark, tables_dir)


def weekly_incidence(cases: DataFrame, points: DataFrame) -> DataFrame:
    """Weekly case and hospitalization counts per matched region.

    ``week_start`` is the Monday on or before the infection date.
    """
    d = F.col("infection_date")
    # dayofweek is 1 on Sunday and 2 on Monday, so this is the days since Monday.
    week_start = F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))
    counts = keyed_cases(cases).groupBy(week_start.alias("week_start"), "rkey").agg(
        F.count("Patient_ID").alias("cases"),
        F.count(flag_equals("Hospitalized", "Yes")).alias("hospitalized"),
    )
    return counts.join(region_names(points), "rkey", "inner").select(
        "week_start", "region", "cases", "hospitalized")


def weekly_regional_incidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly case and hospitalization counts per matched region."""
    return weekly_incidence(read_cases(spark, tables_dir), read_points(spark, tables_dir))


def approx_patients_by_region(cases: DataFrame, points: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct patients per matched region, over all years.

    HyperLogLog++ sketches are merged map-side, so a region holding a third of
    all rows still ships one small sketch per task.
    """
    keyed = cases.select(patient_key().alias("pid"), region_key("Region").alias("rkey")).where(
        F.col("pid").isNotNull())
    counts = keyed.groupBy("rkey").agg(F.approx_count_distinct("pid", rsd).alias("distinct_patients"))
    return counts.join(region_names(points), "rkey", "inner").select("region", "distinct_patients")


def approx_distinct_patients_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct patients per matched region over all years (within 5%)."""
    return approx_patients_by_region(read_cases(spark, tables_dir), read_points(spark, tables_dir))


def regional_monthly_correlation(cases: DataFrame, weather: DataFrame,
                                 points: DataFrame) -> DataFrame:
    """Per region, Pearson r of monthly case counts with the monthly mean temperature."""
    keyed = keyed_cases(cases).withColumn("month", F.month("infection_date"))
    counts = keyed.groupBy("rkey", "year", "month").agg(F.count("Patient_ID").alias("cases"))
    counts = counts.join(region_names(points), "rkey", "inner").drop("rkey")
    temps = regional_mean_temperature(weather, points, keys=("year", "month"), skip_nan=True)
    pairs = counts.join(temps, ["region", "year", "month"], "inner")
    return pairs.groupBy("region").agg(
        F.count(F.lit(1)).alias("months"),
        safe_correlation("cases", "avg_temp").alias("correlation"),
    )


def regional_temperature_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region, Pearson r of monthly case counts with the monthly mean temperature."""
    return regional_monthly_correlation(read_cases(spark, tables_dir),
                                        read_weather(spark, tables_dir),
                                        read_points(spark, tables_dir))


def band_summary_by_region(regional: DataFrame) -> DataFrame:
    """Per region and temperature band: years, mean cases and mean hospitalization rate."""
    rate = F.try_divide(F.col("hospitalized_cases") * F.lit(100.0),
                        F.col("total_cases").cast("double"))
    return regional.groupBy("region", band_label("avg_temp").alias("temperature_category")).agg(
        F.count(F.lit(1)).alias("years_count"),
        F.avg("total_cases").alias("avg_cases"),
        F.avg(F.when(F.col("total_cases") > 0, rate)).alias("avg_hospitalization_rate"),
    )


def regional_band_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region and temperature band: years, mean cases and mean hospitalization rate."""
    return band_summary_by_region(regional_annual_table(spark, tables_dir))


def top_regions(regional: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` regions with the most cases in each year, ranked 1 to ``k``.

    The input holds one row per region and year, so each year's window is as
    small as the number of regions.
    """
    w = Window.partitionBy("year").orderBy(F.desc("total_cases"), F.asc("region"))
    ranked = regional.select("year", "region", "total_cases",
                             F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= k).select(
        "year", F.col("rank").cast("int").alias("rank"), "region", "total_cases")


def top_regions_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five matched regions with the most cases in each year."""
    cases, points = read_cases(spark, tables_dir), read_points(spark, tables_dir)
    counts = keyed_cases(cases).groupBy("year", "rkey").agg(
        F.count("Patient_ID").alias("total_cases"))
    regional = counts.join(region_names(points), "rkey", "inner")
    return top_regions(regional)


def point_year_temperature(weather: DataFrame, points: DataFrame) -> DataFrame:
    """Per point and year: count, mean, minimum and maximum of valid mean temperatures."""
    readings = dated_readings(weather.select("point_id", "date", "tavg"))
    valid = readings.where(F.col("tavg").isNotNull() & ~F.isnan("tavg"))
    stats = valid.groupBy("point_id", "year").agg(
        F.count(F.lit(1)).alias("valid_rows"),
        F.avg("tavg").alias("mean_tavg"),
        F.min("tavg").alias("min_tavg"),
        F.max("tavg").alias("max_tavg"),
    )
    return stats.join(point_regions(points), "point_id", "left").select(
        "point_id", "year", "region", "valid_rows", "mean_tavg", "min_tavg", "max_tavg")


def point_annual_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per weather point and year: count, mean, minimum and maximum of valid readings."""
    return point_year_temperature(read_weather(spark, tables_dir), read_points(spark, tables_dir))
