"""Outcome counts with temperature at month and day grain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiclime.operators.outcomes import ANNUAL_RULES, OUTCOME_COLUMNS, mean_reading, outcome_counts
from epiclime.plans.annual import case_side, reading_side
from epiclime.sources.tables import read_cases, read_weather


def monthly_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The annual table at month grain: counts and mean temperature per month."""
    cases = case_side(read_cases(spark, tables_dir)).withColumn(
        "month", F.month("infection_date"))
    weather = reading_side(read_weather(spark, tables_dir)).withColumn(
        "month", F.month("reading_date"))
    counts = outcome_counts(cases, ["year", "month"], ANNUAL_RULES)
    means = mean_reading(weather, ["year", "month"])
    return counts.join(means, ["year", "month"], "inner").select(
        "year", "month", *OUTCOME_COLUMNS, "avg_temp")


def daily_outcomes(cases: DataFrame, weather: DataFrame) -> DataFrame:
    """Daily case counts with that day's mean temperature over all points.

    Days without any reading keep a null temperature (left join).
    """
    counts = outcome_counts(case_side(cases), [F.col("infection_date").alias("date")],
                            ANNUAL_RULES)
    means = mean_reading(reading_side(weather), [F.col("reading_date").alias("date")])
    return counts.join(means, "date", "left").select("date", *OUTCOME_COLUMNS, "avg_temp")


def daily_outcomes_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily outcome counts with the day's mean temperature over all points."""
    return daily_outcomes(read_cases(spark, tables_dir), read_weather(spark, tables_dir))
