"""How cases follow the weather, and whether the two sources of weather agree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiclime.functions import flag_equals, safe_correlation
from epiclime.operators.cleaning import dated_cases, dated_readings
from epiclime.sources.api import ingest_latest_payloads
from epiclime.sources.tables import read_cases, read_payloads, read_weather

MOST_LAG_DAYS = 28


def daily_counts_without_gaps(cases: DataFrame) -> DataFrame:
    """``date, cases, hospitalized`` for every day from the first to the last infection; zero where there is none."""
    counted = dated_cases(cases).groupBy(F.col("infection_date").alias("date")).agg(
        F.count("Patient_ID").alias("cases"), F.count(flag_equals("Hospitalized", "Yes")).alias("hospitalized"))
    calendar = counted.agg(F.min("date").alias("first"), F.max("date").alias("last")).where("first IS NOT NULL").select(
        F.explode(F.sequence("first", "last")).alias("date"))
    return calendar.join(counted, "date", "left").na.fill(0, ["cases", "hospitalized"])


def lagged_correlations(cases: DataFrame, weather: DataFrame, most: int = MOST_LAG_DAYS) -> DataFrame:
    """Correlation of a day's mean temperature with the counts 0 to ``most`` days later.

    Both sides are reduced to one row per day first; each temperature then meets
    ``most + 1`` later days.
    """
    later = daily_counts_without_gaps(cases)
    readings = dated_readings(weather.select("date", "tavg")).where("tavg IS NOT NULL AND NOT isnan(tavg)")
    temperatures = readings.groupBy("reading_date").agg(F.avg("tavg").alias("temp"))
    lags = F.explode(F.sequence(F.lit(0), F.lit(most))).alias("lag_days")
    pairs = temperatures.select("reading_date", "temp", lags).withColumn("date", F.expr("date_add(reading_date, lag_days)"))
    found = pairs.join(later, "date").groupBy("lag_days").agg(
        F.count("*").alias("days"), safe_correlation("cases", "temp").alias("cases_correlation"),
        safe_correlation("hospitalized", "temp").alias("hospitalized_correlation"))
    every = cases.sparkSession.range(most + 1).select(F.col("id").cast("int").alias("lag_days"))
    return every.join(found, "lag_days", "left").na.fill(0, ["days"])


def temperature_lag_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether cold days are followed by more cases, up to four weeks later."""
    return lagged_correlations(read_cases(spark, tables_dir), read_weather(spark, tables_dir))


def agreement_by_year(api: DataFrame, files: DataFrame) -> DataFrame:
    """Per point and year: days with a temperature on each side, on both, and days on which none agrees.

    Both inputs have ``point_id, date, tavg``.  The sides are laid on top of each
    other and grouped by value, then by day, then by year: no join, and repeated
    rows fall together at once.
    """
    side = lambda df, api_side: df.where("date IS NOT NULL AND tavg IS NOT NULL AND NOT isnan(tavg)").select(
        "point_id", "date", "tavg", F.lit(api_side).alias("api"), F.lit(not api_side).alias("file"))
    both_have = lambda *names: [F.max(c).alias(c) for c in names]
    values = side(api, True).unionByName(side(files, False)).groupBy("point_id", "date", "tavg").agg(*both_have("api", "file"))
    days = values.withColumn("same", F.col("api") & F.col("file")).groupBy("point_id", "date").agg(
        *both_have("api", "file", "same"))
    shared = F.col("api") & F.col("file")
    return days.groupBy("point_id", F.year("date").alias("year")).agg(
        F.count_if("api").alias("api_days"), F.count_if("file").alias("file_days"),
        F.count_if(shared).alias("shared_days"), F.count_if(shared & ~F.col("same")).alias("changed_days"))


def weather_api_file_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the latest API responses and the delivered weather files agree, per point and year."""
    files = dated_readings(read_weather(spark, tables_dir).select("point_id", "date", "tavg"))
    return agreement_by_year(ingest_latest_payloads(read_payloads(spark, tables_dir)),
                             files.select("point_id", F.col("reading_date").alias("date"), "tavg"))


def latest_temperatures(weather: DataFrame) -> DataFrame:
    """``point_id, date, tavg``: the mean of the distinct temperatures that landed last for each point and day."""
    readings = dated_readings(weather.select("point_id", "date", "tavg", "landed_at")).where("tavg IS NOT NULL AND NOT isnan(tavg)")
    values = readings.select("point_id", F.col("reading_date").alias("date"), "landed_at", "tavg").distinct()
    landings = values.groupBy("point_id", "date", "landed_at").agg(F.avg("tavg").alias("tavg"))
    return landings.groupBy("point_id", "date").agg(F.max_by("tavg", "landed_at").alias("tavg"))


def with_gaps_filled(readings: DataFrame) -> DataFrame:
    """``readings`` (``point_id, date, tavg``) with a row for every day in between, on the line between its neighbours."""
    later = Window.partitionBy("point_id").orderBy("date")
    gap = F.coalesce(F.date_diff(F.lead("date").over(later), "date"), F.lit(1)) - 1
    runs = readings.select("*", F.lead("tavg").over(later).alias("next"), gap.alias("gap"))
    days = runs.select("*", F.explode(F.sequence(F.lit(0), "gap")).alias("day"))
    measured = F.col("day") == 0
    share = F.col("day") / (F.col("gap") + 1)
    return days.select(
        "point_id", F.date_add("date", F.col("day")).alias("date"),
        F.when(measured, F.col("tavg")).otherwise(F.col("tavg") * (1 - share) + F.col("next") * share).alias("tavg"),
        measured.alias("measured"), F.when(measured, 0).otherwise(F.col("gap")).alias("gap_days"))


def complete_daily_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One temperature for every point and day, so that missing days don't skew means."""
    return with_gaps_filled(latest_temperatures(read_weather(spark, tables_dir)))
