"""Typing and validation of the raw case and weather rows.

These operators are narrow (no shuffle): they add parsed columns next to the
raw text so that later aggregations can filter and group on them, and the
Parquet scan below still prunes every column a job does not use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiclime.functions import (
    flag_equals,
    parse_lenient_date,
    read_number,
    trimmed_or_null,
)

WEATHER_READINGS = ("tavg", "tmin", "tmax", "prcp", "snow", "wdir", "wspd", "wpgt", "pres", "tsun")
SEVERITY_LEVELS = ("Low", "Moderate", "High", "Severe")
# The case columns the outcome counts read; selecting them first keeps every
# other column out of the scan.
COUNTED_CASE_COLUMNS = ("Patient_ID", "Region", "Date_of_Infection", "Severity", "Hospitalized",
                        "ICU_Admission")


def with_infection_date(cases: DataFrame, date_col: str = "Date_of_Infection") -> DataFrame:
    """Adds ``infection_date`` (lenient parse) and its calendar ``year``."""
    return cases.withColumn("infection_date", parse_lenient_date(date_col)).withColumn(
        "year", F.year("infection_date")
    )


def dated_cases(cases: DataFrame) -> DataFrame:
    """Case rows whose infection date parses, with ``infection_date`` and ``year``."""
    return with_infection_date(cases).where(F.col("infection_date").isNotNull())


def with_reading_date(weather: DataFrame, date_col: str = "date") -> DataFrame:
    """Adds ``reading_date`` (lenient parse) and its ``year``."""
    return weather.withColumn("reading_date", parse_lenient_date(date_col)).withColumn(
        "year", F.year("reading_date")
    )


def dated_readings(weather: DataFrame, readings: tuple[str, ...] = ("tavg",)) -> DataFrame:
    """Weather rows whose date parses, with the named readings read as doubles."""
    out = with_reading_date(weather).where(F.col("reading_date").isNotNull())
    return out.withColumns({r: read_number(r) for r in readings})


def patient_key(c: str = "Patient_ID") -> Column:
    """Patient identity: the ID with edge spaces trimmed; blank IDs are null."""
    return trimmed_or_null(c)


def region_key(c: str | Column) -> Column:
    """Region text trimmed and lower-cased, the case-insensitive match key."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(col))


def trusted_cases(cases: DataFrame) -> DataFrame:
    """Typed case rows with a valid infection date; repeated rows stay repeated."""
    return dated_cases(cases).select(
        "Patient_ID",
        "Region",
        "infection_date",
        F.col("year").cast("int").alias("year"),
        "Severity",
        F.coalesce(flag_equals("Hospitalized", "Yes"), F.lit(False)).alias("hospitalized"),
        F.coalesce(flag_equals("ICU_Admission", "Yes"), F.lit(False)).alias("icu"),
        "source_path",
        "landed_at",
    )


def trusted_weather(weather: DataFrame) -> DataFrame:
    """Typed daily readings with a valid date; repeated rows stay repeated."""
    readings = ("tavg", "tmin", "tmax", "prcp", "wspd", "pres")
    return dated_readings(weather, readings).select(
        "point_id",
        F.col("reading_date").alias("date"),
        F.col("year").cast("int").alias("year"),
        *readings,
        "source_path",
        "landed_at",
    )


def quarantine_reason() -> Column:
    """First failed check of a case row, or null when the row is valid.

    Checks, in order: a missing date (null or only spaces), a date that does
    not parse, and a missing patient ID (null or only spaces).
    """
    raw_date = F.col("Date_of_Infection")
    return (
        F.when(trimmed_or_null(raw_date).isNull(), F.lit("missing_date"))
        .when(parse_lenient_date(raw_date).isNull(), F.lit("bad_date"))
        .when(patient_key().isNull(), F.lit("missing_id"))
    )


def quarantined_cases(cases: DataFrame) -> DataFrame:
    """Rejected case rows with the reason they failed; valid rows never appear."""
    return (
        cases.withColumn("reason", quarantine_reason())
        .where(F.col("reason").isNotNull())
        .select("Patient_ID", "Date_of_Infection", "source_path", "landed_at", "reason")
    )
