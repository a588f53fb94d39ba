"""Incremental refresh of the annual table from newly landed rows.

Each run reads only the case and weather rows of files that no earlier run took,
reduces them to per-year partial sums, adds those to the stored per-year state
and writes the whole annual table, one row per year, from that state.
Means are kept as a sum and a count, so adding new readings is exact.

A run commits its files *after* its state and table are written.  A run stopped
midway leaves the old state in force, so the next run takes the same files
again, never counts a row twice and writes every year.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiclime.operators.marks import (
    commit_mark,
    last_run,
    latest_landing,
    new_files,
    rows_of,
    to_micros,
)
from epiclime.operators.outcomes import ANNUAL_RULES, OUTCOME_COLUMNS, outcome_counts
from epiclime.plans.annual import ANNUAL_COLUMNS, case_side, reading_side
from epiclime.sources.storage import sink_parquet, table_exists, zone_path, zone_root
from epiclime.sources.tables import read_cases, read_weather

log = logging.getLogger(__name__)

_CASE_STATE = ["year", *OUTCOME_COLUMNS]
_WEATHER_STATE = ["year", "tavg_sum", "tavg_count", "rows"]


def _add(old: DataFrame | None, new: DataFrame, columns: list[str]) -> DataFrame:
    """Per-year sums of the stored partials and the new ones."""
    if old is None:
        return new.select(*columns)
    both = old.select(*columns).unionByName(new.select(*columns))
    return both.groupBy("year").agg(*[F.sum(c).alias(c) for c in columns[1:]])


def refresh_annual(spark: SparkSession, cases: DataFrame, weather: DataFrame, root: str,
                   upto=None) -> DataFrame:
    """One incremental run; returns the stored annual table.

    ``upto`` caps the landing times this run takes (a ``datetime`` or epoch
    microseconds); by default it is the latest landing time present when the
    run starts.
    """
    marks_path = f"{root}/_landing_marks"
    table_path = f"{root}/annual"
    last = last_run(spark, marks_path)
    upto = to_micros(upto) if upto is not None else latest_landing(cases, weather)
    files = None
    if upto is not None:
        files = {name: new_files(df, marks_path, upto, name) for name, df in (("cases", cases), ("weather", weather))}
    if files is None or all(f.isEmpty() for f in files.values()):
        log.info("nothing new after run %s", last)
        return spark.read.parquet(table_path) if table_exists(spark, table_path) else None

    new_cases = outcome_counts(case_side(rows_of(cases, files["cases"], marks_path)), ["year"], ANNUAL_RULES)
    readings = reading_side(rows_of(weather, files["weather"], marks_path)).where(F.col("year").isNotNull())
    new_weather = readings.groupBy("year").agg(
        F.sum("tavg").alias("tavg_sum"), F.count("tavg").alias("tavg_count"),
        F.count(F.lit(1)).alias("rows"))

    old_cases = old_weather = None
    if last:
        old_cases = spark.read.parquet(f"{root}/state/v{last}/cases")
        old_weather = spark.read.parquet(f"{root}/state/v{last}/weather")
    new_version = f"v{last + 1}"
    case_state = _add(old_cases, new_cases, _CASE_STATE)
    weather_state = _add(old_weather, new_weather, _WEATHER_STATE)
    case_state.write.mode("overwrite").parquet(f"{root}/state/{new_version}/cases")
    weather_state.write.mode("overwrite").parquet(f"{root}/state/{new_version}/weather")

    case_state = spark.read.parquet(f"{root}/state/{new_version}/cases")
    weather_state = spark.read.parquet(f"{root}/state/{new_version}/weather")
    annual = case_state.join(weather_state, "year", "inner")
    annual = annual.select(
        "year", *OUTCOME_COLUMNS,
        F.try_divide(F.col("tavg_sum"), F.col("tavg_count").cast("double")).alias("avg_temp"))
    sink_parquet(annual.select(*ANNUAL_COLUMNS), table_path)
    commit_mark(spark, marks_path, files["cases"].unionByName(files["weather"]), last + 1)
    return spark.read.schema(annual.schema).parquet(table_path)


def incremental_annual_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One incremental run over the raw tables; returns the stored annual table.

    The state lives in ``trusted/annual_incremental`` of the zones, so running
    this again after new files land processes only those files.
    """
    root = zone_path(zone_root(spark, tables_dir), "trusted", "annual_incremental")
    stored = refresh_annual(spark, read_cases(spark, tables_dir), read_weather(spark, tables_dir),
                            root)
    if stored is None:
        return spark.createDataFrame([], "year int, total_cases bigint, hospitalized_cases bigint, "
                                         "severe_cases bigint, icu_cases bigint, avg_temp double")
    return stored.select(*ANNUAL_COLUMNS)
