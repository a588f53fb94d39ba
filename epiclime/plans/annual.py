"""The yearly tables: annual and multi-year outcomes with temperature.

``yearly_outcomes`` is the core plan: yearly outcome counts of the case rows
joined with the yearly mean temperature.  Both sides are aggregated before the
join, so the join sees one row per year on each side and is broadcast by
adaptive execution at run time; the fact rows are shuffled only as partial
aggregates.

Each ``(spark, tables_dir)`` function reads the raw tables from
``tables_dir``.  The jobs named for a stored table (``annual_outcomes``,
``multiyear_outcomes``, ``write_yearly_tables``) write it into the zones and
return what was stored; the others return a lazy plan.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiclime.functions import flag_equals, read_number
from epiclime.operators.cleaning import COUNTED_CASE_COLUMNS, dated_cases, with_reading_date
from epiclime.operators.outcomes import (
    ANNUAL_RULES,
    MULTIYEAR_RULES,
    OUTCOME_COLUMNS,
    OutcomeRules,
    mean_reading,
    outcome_counts,
)
from epiclime.sources.storage import (
    sink_parquet,
    sink_parquet_if_nonempty,
    table_exists,
    zone_path,
    zone_root,
)
from epiclime.sources.tables import CASES, WEATHER, read_cases, read_csv_dir, read_weather

log = logging.getLogger(__name__)

ANNUAL_TABLE = "joined_weather_covid"
MULTIYEAR_TABLE = "joined_weather_covid_multiyear"
REGIONAL_TABLE = "covid_weather_summary"

ANNUAL_COLUMNS = ("year", *OUTCOME_COLUMNS, "avg_temp")


def case_side(cases: DataFrame) -> DataFrame:
    """Dated case rows with only the columns the outcome counts use."""
    return dated_cases(cases.select(*COUNTED_CASE_COLUMNS))


def reading_side(weather: DataFrame) -> DataFrame:
    """Weather rows with the parsed date, its year and ``tavg`` as a number."""
    w = with_reading_date(weather.select("date", "tavg"))
    return w.withColumn("tavg", read_number("tavg"))


def yearly_outcomes(cases: DataFrame, weather: DataFrame,
                    rules: OutcomeRules = ANNUAL_RULES) -> DataFrame:
    """One row per year present on both sides: four counts and ``avg_temp``.

    Aggregating before the join is part of the meaning: joining daily rows to
    case rows first would multiply the counts.
    """
    counts = outcome_counts(case_side(cases), ["year"], rules)
    means = mean_reading(reading_side(weather), ["year"],
                         drop_invalid=rules.drop_invalid_readings)
    return counts.join(means, "year", "inner").select(*ANNUAL_COLUMNS)


def annual_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The annual table as a lazy plan (nothing is written)."""
    return yearly_outcomes(read_cases(spark, tables_dir), read_weather(spark, tables_dir),
                           ANNUAL_RULES)


def multiyear_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The multi-year table as a lazy plan (nothing is written)."""
    return yearly_outcomes(read_cases(spark, tables_dir), read_weather(spark, tables_dir),
                           MULTIYEAR_RULES)


def yearly_mean_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weather side of the annual job on its own: mean ``tavg`` per year.

    Every weather row counts, repeats included; rows whose date does not parse
    form a group of their own with a null year, and a year without any valid
    reading keeps a null mean.  The annual job's inner join drops both.
    """
    return mean_reading(reading_side(read_weather(spark, tables_dir)), ["year"]).select(
        "year", "avg_temp")


def yearly_case_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The case side of the annual job on its own: outcome counts per infection year.

    Unlike the annual table it keeps years that have no weather reading.
    """
    return outcome_counts(case_side(read_cases(spark, tables_dir)), ["year"], ANNUAL_RULES).select(
        "year", *OUTCOME_COLUMNS)


def input_row_counts(cases: DataFrame, weather: DataFrame) -> DataFrame:
    """Row counts of both raw inputs, repeated and invalid rows included.

    Counting a Parquet table reads only its footers.
    """
    return cases.select(F.lit(CASES).alias("table_name"), F.count(F.lit(1)).alias("row_count")
                        ).unionByName(
        weather.select(F.lit(WEATHER).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
    )


def raw_input_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two raw input sizes the ETL job reports before it runs."""
    return input_row_counts(read_cases(spark, tables_dir), read_weather(spark, tables_dir))


def annual_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual job: report input sizes, then write and return the trusted annual table.

    The table is replaced on every run, even by an empty result.
    """
    cases, weather = read_cases(spark, tables_dir), read_weather(spark, tables_dir)
    for row in input_row_counts(cases, weather).collect():  # two rows
        log.info("input %s has %d rows", row.table_name, row.row_count)
    path = zone_path(zone_root(spark, tables_dir), "trusted", ANNUAL_TABLE)
    sink_parquet(yearly_outcomes(cases, weather, ANNUAL_RULES), path)
    return spark.read.parquet(path)


def multiyear_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multi-year job: write the table only when it has rows.

    An empty result leaves the previously stored table untouched.  Returns the
    stored table (the old one when nothing was written), or the empty result
    when no table was ever stored.
    """
    path = zone_path(zone_root(spark, tables_dir), "trusted", MULTIYEAR_TABLE)
    result = multiyear_table(spark, tables_dir)
    if sink_parquet_if_nonempty(result, path):
        return spark.read.parquet(path)
    try:
        return spark.read.parquet(path)
    except Exception:  # nothing stored yet
        log.warning("multi-year result is empty and no table exists at %s", path)
        return result


def year_temperature_pairs(multiyear: DataFrame) -> DataFrame:
    """Distinct (year, avg_temp) pairs: the lookup the regional summary joins to.

    The lookup is distinct on the pair, not on the year, so it needs one row
    per year in its input to stay a many-to-one lookup.
    """
    return multiyear.select("year", "avg_temp").distinct()


def valid_year_temperatures(weather: DataFrame) -> DataFrame:
    """Mean of the valid readings per year (the multi-year rule), one row per year.

    For every year that has dated case rows this equals the multi-year table's
    ``avg_temp``; a year without valid readings has no row.  The regional jobs
    use it instead of the whole multi-year table, which saves a second scan and
    shuffle of the case rows: a regional row's year always has dated cases.
    """
    return mean_reading(reading_side(weather), ["year"],
                        drop_invalid=MULTIYEAR_RULES.drop_invalid_readings)


def year_temperature_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The year-to-temperature lookup of the multi-year table."""
    return year_temperature_pairs(multiyear_table(spark, tables_dir))


def annual_outcomes_from_csv(spark: SparkSession, cases_dir: str, weather_dir: str,
                             out_path: str) -> DataFrame:
    """The annual job straight from the raw zone's headed CSV uploads.

    Reads every ``*.csv`` file under the two folders (nested folders included)
    with names from each file's header, checked against it, computes the
    annual table and replaces the table at ``out_path``.  Returns the stored
    table.
    """
    cases = read_csv_dir(spark, cases_dir, glob="*.csv", recursive=True)
    weather = read_csv_dir(spark, weather_dir, glob="*.csv", recursive=True)
    sink_parquet(yearly_outcomes(cases, weather, ANNUAL_RULES), out_path)
    return spark.read.parquet(out_path)


def reconcile_tables(annual: DataFrame, multiyear: DataFrame) -> DataFrame:
    """Side-by-side annual and multi-year rows per year, showing dropped years."""
    a = annual.select("year", F.lit(True).alias("in_annual"),
                      F.col("severe_cases").alias("severe_high"),
                      F.col("avg_temp").alias("avg_temp_annual"))
    m = multiyear.select("year", F.lit(True).alias("in_multiyear"),
                         F.col("severe_cases").alias("severe_severe"),
                         F.col("avg_temp").alias("avg_temp_multiyear"))
    return a.join(m, "year", "full").select(
        "year",
        F.coalesce("in_annual", F.lit(False)).alias("in_annual"),
        F.coalesce("in_multiyear", F.lit(False)).alias("in_multiyear"),
        "severe_high", "severe_severe", "avg_temp_annual", "avg_temp_multiyear",
    )


def reconcile_from_raw(cases: DataFrame, weather: DataFrame) -> DataFrame:
    """The reconciliation in one pass over each input.

    Both tables count the same dated case rows and average the same readings
    (a mean skips nulls either way); the multi-year table only drops years
    without a valid reading.  So one case aggregate counts both severity rules,
    one weather aggregate gives the mean and the number of valid readings, and
    the multi-year years are the annual years with at least one.
    """
    counts = case_side(cases).groupBy("year").agg(
        F.count(flag_equals("Severity", ANNUAL_RULES.severe_value)).alias("severe_high"),
        F.count(flag_equals("Severity", MULTIYEAR_RULES.severe_value)).alias("severe_severe"),
    )
    means = reading_side(weather).groupBy("year").agg(
        F.avg("tavg").alias("avg_temp"), F.count("tavg").alias("valid"))
    both = counts.join(means, "year", "inner")
    in_multi = F.col("valid") > 0
    return both.select(
        "year",
        F.lit(True).alias("in_annual"),
        in_multi.alias("in_multiyear"),
        "severe_high",
        F.when(in_multi, F.col("severe_severe")).alias("severe_severe"),
        F.col("avg_temp").alias("avg_temp_annual"),
        F.when(in_multi, F.col("avg_temp")).alias("avg_temp_multiyear"),
    )


def annual_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual and multi-year tables side by side, showing dropped years and both severity rules."""
    return reconcile_from_raw(read_cases(spark, tables_dir), read_weather(spark, tables_dir))


def yearly_aggregates(cases: DataFrame, weather: DataFrame) -> DataFrame:
    """One row per year with what both yearly tables need, from one pass over each input.

    The case aggregate counts both severity rules at once; the weather
    aggregate keeps the mean and the number of valid readings.  The annual
    table is every row (:func:`annual_from`); the multi-year table is the rows
    with at least one valid reading (:func:`multiyear_from`), with the same
    mean, because a mean skips nulls either way.
    """
    counts = case_side(cases).groupBy("year").agg(
        F.count("Patient_ID").alias("total_cases"),
        F.count(flag_equals("Hospitalized", "Yes")).alias("hospitalized_cases"),
        F.count(flag_equals("Severity", ANNUAL_RULES.severe_value)).alias("severe_high"),
        F.count(flag_equals("Severity", MULTIYEAR_RULES.severe_value)).alias("severe_severe"),
        F.count(flag_equals("ICU_Admission", "Yes")).alias("icu_cases"),
    )
    means = reading_side(weather).groupBy("year").agg(
        F.avg("tavg").alias("avg_temp"), F.count("tavg").alias("valid"))
    return counts.join(means, "year", "inner")


def annual_from(aggregates: DataFrame) -> DataFrame:
    """The annual table from :func:`yearly_aggregates`."""
    return aggregates.select("year", "total_cases", "hospitalized_cases",
                             F.col("severe_high").alias("severe_cases"), "icu_cases", "avg_temp")


def multiyear_from(aggregates: DataFrame) -> DataFrame:
    """The multi-year table from :func:`yearly_aggregates`."""
    return aggregates.where(F.col("valid") > 0).select(
        "year", "total_cases", "hospitalized_cases",
        F.col("severe_severe").alias("severe_cases"), "icu_cases", "avg_temp")


def write_yearly_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Writes the annual and the multi-year table with one pass over the raw inputs.

    Same rules as :func:`annual_outcomes` and :func:`multiyear_outcomes`: the
    annual table is always replaced, the multi-year table only by a non-empty
    result.  Returns both stored tables by job name.
    """
    cases, weather = read_cases(spark, tables_dir), read_weather(spark, tables_dir)
    for row in input_row_counts(cases, weather).collect():  # two rows
        log.info("input %s has %d rows", row.table_name, row.row_count)
    root = zone_root(spark, tables_dir)
    annual_path = zone_path(root, "trusted", ANNUAL_TABLE)
    multi_path = zone_path(root, "trusted", MULTIYEAR_TABLE)
    # A few rows per year, cached so the two writes share one pass.
    aggregates = yearly_aggregates(cases, weather).persist()
    try:
        sink_parquet(annual_from(aggregates), annual_path)
        wrote = sink_parquet_if_nonempty(multiyear_from(aggregates), multi_path)
        if not wrote and not table_exists(spark, multi_path):
            log.warning("multi-year result is empty and no table exists at %s", multi_path)
    finally:
        aggregates.unpersist()
    stored = {"annual_outcomes": spark.read.parquet(annual_path)}
    if table_exists(spark, multi_path):
        stored["multiyear_outcomes"] = spark.read.parquet(multi_path)
    else:
        stored["multiyear_outcomes"] = multiyear_from(yearly_aggregates(cases, weather))
    return stored

