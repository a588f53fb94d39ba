"""Regional jobs over a gapless calendar: outbreaks, and how daily counts follow the weather.

A region is its text trimmed and lower-cased.  Both jobs reduce the case rows to
one row per region and day or week first; what follows is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiclime.operators.cleaning import dated_cases, dated_readings, region_key
from epiclime.operators.least_squares import fit_groups
from epiclime.operators.outcomes import OUTCOME_COLUMNS, outcome_counts
from epiclime.plans.annual import case_side
from epiclime.sources.tables import read_cases, read_weather

WEATHER = ("tavg", "prcp", "wspd")
#: Weeks that a week is compared with, and the fewest cases of a high week.
WEEKS_BEFORE, LEAST_CASES = 8, 5


def without_gaps(counted: DataFrame, bounds: DataFrame, step: str, counts: tuple[str, ...]) -> DataFrame:
    """``counted`` (``region, date, counts...``) with a row for every region and date in ``bounds``; 0 where there was none.

    ``bounds`` is one row with the ``first`` and ``last`` date.
    """
    span = bounds.where("first IS NOT NULL").select(F.expr(f"sequence(first, last, {step})").alias("dates"))
    calendar = counted.select("region").distinct().join(F.broadcast(span)).select("region", F.explode("dates").alias("date"))
    return calendar.join(counted, ["region", "date"], "left").na.fill(0, list(counts))


def regional_weather_fits(cases: DataFrame, weather: DataFrame) -> DataFrame:
    """Fits each region's daily counts on the day's temperature, precipitation and wind together.

    Days run from the first to the last infection anywhere, as far as all three
    readings have a mean over all points; a region has 0 cases on other days.
    """
    dated = case_side(cases).withColumn("region", region_key("Region"))
    # Rows without a region take part in the calendar only.
    counted = outcome_counts(dated, ["region", F.col("infection_date").alias("date")])
    bounds = counted.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    daily = without_gaps(counted.where("region IS NOT NULL"), bounds, "interval 1 day", OUTCOME_COLUMNS)
    readings = dated_readings(weather.select("date", *WEATHER), WEATHER)
    means = readings.groupBy(F.col("reading_date").alias("date")).agg(
        *[F.avg(F.nanvl(c, F.lit(None).cast("double"))).alias(c) for c in WEATHER])
    return fit_groups(daily.join(means, "date"), WEATHER, keys=("region",))


def regional_weather_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four fits per region of daily outcome counts on temperature, precipitation and wind."""
    return regional_weather_fits(read_cases(spark, tables_dir), read_weather(spark, tables_dir))


def high_weeks(weekly: DataFrame) -> DataFrame:
    """Weeks (``region, date, cases``, no gaps) with far more cases than the weeks before.

    High means over the mean of the ``WEEKS_BEFORE`` weeks before by more than
    two sample deviations.  Both sides are compared as squares of whole numbers,
    so a week on the limit is never high by a rounding error.
    """
    before = Window.partitionBy("region").orderBy("date").rowsBetween(-WEEKS_BEFORE, -1)
    cases, n = F.col("cases").cast("decimal(12,0)"), WEEKS_BEFORE
    rows = weekly.select("*", F.count("*").over(before).alias("weeks"), F.sum(cases).over(before).alias("total"),
                         F.sum(cases * cases).over(before).alias("squares"))
    above = n * cases - F.col("total")
    return rows.where(
        (F.col("weeks") == n) & (F.col("cases") >= LEAST_CASES) & (above > 0)
        & ((n - 1) * above * above > 4 * n * (n * F.col("squares") - F.col("total") * F.col("total")))
    ).select("region", "date", "cases")


def outbreaks(cases: DataFrame) -> DataFrame:
    """Runs of consecutive high weeks per region, with their cases and their peak."""
    rows = dated_cases(cases.select("Patient_ID", "Region", "Date_of_Infection")).select(
        region_key("Region").alias("region"), F.next_day(F.date_sub("infection_date", 7), "Mon").alias("date"),
        "Patient_ID").where("region IS NOT NULL AND Patient_ID IS NOT NULL")
    counted = rows.groupBy("region", "date").agg(F.count("*").alias("cases"))
    bounds = counted.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    high = high_weeks(without_gaps(counted, bounds, "interval 7 days", ("cases",)))
    # In a run, dates and places grow alike, so their difference names the run.
    place = F.row_number().over(Window.partitionBy("region").orderBy("date"))
    runs = high.withColumn("run", F.date_sub("date", 7 * place))
    return runs.groupBy("region", "run").agg(
        F.min("date").alias("first_week"), F.max("date").alias("last_week"), F.sum("cases").alias("cases"),
        F.max_by("date", F.struct("cases", -F.unix_date("date"))).alias("peak_week"),
        F.max("cases").alias("peak_cases")).drop("run")


def regional_outbreaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outbreaks per region: runs of weeks with far more cases than the eight weeks before."""
    return outbreaks(read_cases(spark, tables_dir))
