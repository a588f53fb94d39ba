"""Case counts kept current while case files keep landing.

Three streaming jobs over the case files:

* ``stream_annual_counts``: yearly outcome counts.  A streaming aggregation in
  complete mode; its state is one row per year, and every batch rewrites the
  small stored result.
* ``stream_daily_counts``: daily counts that ignore rows landing more than 30
  days after their day, and record each day as closed once no on-time row
  can arrive for it any more.
* ``stream_regional_summary``: the regional summary, merging only the
  (year, Region) rows a batch touched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from epiclime.functions import flag_equals
from epiclime.operators.cleaning import dated_cases
from epiclime.operators.latest import replace_rows
from epiclime.operators.outcomes import (
    ANNUAL_RULES,
    OUTCOME_COLUMNS,
    outcome_counts,
    regional_counts,
    regional_rates,
)
from epiclime.operators.versions import read_version
from epiclime.plans.annual import valid_year_temperatures
from epiclime.sources.storage import sink_parquet, table_exists
from epiclime.streaming.common import read_landing, run_until_caught_up


def stream_annual_counts(spark: SparkSession, landing_dir: str, schema: StructType,
                         out_path: str, checkpoint_dir: str,
                         files_per_batch: int | None = None, every: str | None = None) -> DataFrame:
    """Yearly outcome counts of all case files landed so far; returns the stored table."""
    cases = read_landing(spark, landing_dir, schema, files_per_batch)
    counts = outcome_counts(dated_cases(cases), ["year"], ANNUAL_RULES)

    def store(batch: DataFrame, batch_id: int) -> None:
        sink_parquet(batch.select("year", *OUTCOME_COLUMNS), out_path)

    run_until_caught_up(counts, checkpoint_dir, store, output_mode="complete", every=every)
    if not table_exists(spark, out_path):  # nothing has landed yet
        empty = spark.createDataFrame([], schema)
        return outcome_counts(dated_cases(empty), ["year"], ANNUAL_RULES)
    return spark.read.parquet(out_path)


LATE_AFTER_DAYS = 30
_MICROS_PER_DAY = 86_400_000_000


def _deadline_micros(day: Column) -> Column:
    """End of ``day`` (a UTC calendar day) plus the lateness allowance, in epoch microseconds."""
    return (F.unix_date(day).cast("long") + F.lit(LATE_AFTER_DAYS + 1)) * F.lit(_MICROS_PER_DAY)


def on_time_case_rows(cases: DataFrame) -> DataFrame:
    """Dated case rows that landed at most 30 days after the end of their day.

    Compared in epoch microseconds, so the result does not depend on the
    session time zone.
    """
    return dated_cases(cases).where(F.unix_micros("landed_at") <= _deadline_micros(
        F.col("infection_date")))


DAILY_COLUMNS = ["date", "cases", "hospitalized", "last_landed"]


def stream_daily_counts(spark: SparkSession, landing_dir: str, schema: StructType,
                        out_path: str, checkpoint_dir: str,
                        files_per_batch: int | None = None, every: str | None = None,
                        allowed_disorder_days: int = 1) -> DataFrame:
    """Daily case and hospitalization counts of the on-time rows.

    A streaming aggregation per day (partial aggregation on the map side, so a
    day holding a third of a batch is still spread over all tasks) emits the
    days each batch changed; they are merged into ``out_path``.  Its state is
    one row per calendar day.  Files land in ``landed_at`` order, so once the
    latest landing time seen passes a day's end plus 30 days (and
    ``allowed_disorder_days`` more), no on-time row for that day can still
    come: the day is then written to ``<out_path>_closed``, the table of days
    that can no longer change.  Returns ``date, cases, hospitalized``.
    """
    cases = read_landing(spark, landing_dir, schema, files_per_batch)
    daily = on_time_case_rows(cases).groupBy(F.col("infection_date").alias("date")).agg(
        F.count("Patient_ID").alias("cases"),
        F.count(flag_equals("Hospitalized", "Yes")).alias("hospitalized"),
        F.max("landed_at").alias("last_landed"),
    )
    closed_path = f"{out_path}_closed"

    def store(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        days = replace_rows(session, batch, out_path, ["date"], DAILY_COLUMNS)
        mark = days.agg(F.max(F.unix_micros("last_landed"))).first()[0]
        if mark is None:
            return
        cutoff = mark - allowed_disorder_days * _MICROS_PER_DAY
        closed = days.where(_deadline_micros(F.col("date")) < F.lit(cutoff))
        replace_rows(session, closed, closed_path, ["date"], DAILY_COLUMNS)

    run_until_caught_up(daily, checkpoint_dir, store, output_mode="update", every=every)
    stored = "date date, cases bigint, hospitalized bigint, last_landed timestamp"
    return read_version(spark, out_path, stored).select("date", "cases", "hospitalized")


SUMMARY_COLUMNS = ["year", "Region", "total_cases", "hospitalized", "icu", "pct_hospitalized",
                   "pct_icu", "avg_temp"]


def stream_regional_summary(spark: SparkSession, landing_dir: str, schema: StructType,
                            weather: DataFrame, out_path: str, checkpoint_dir: str,
                            files_per_batch: int | None = None, every: str | None = None) -> DataFrame:
    """Regional summary kept current as case files land.

    A streaming aggregation in update mode emits only the (year, Region) rows a
    batch changed, with their complete new counts; those rows are merged into
    the stored table.  The year temperatures are a static lookup of at most
    one row per four-digit year, broadcast into each batch.
    """
    cases = read_landing(spark, landing_dir, schema, files_per_batch)
    dated = dated_cases(cases).where(F.col("Region").isNotNull())
    counts = regional_counts(dated, ["year", "Region"])
    lookup = valid_year_temperatures(weather).persist()

    def store(batch: DataFrame, batch_id: int) -> None:
        changed = regional_rates(batch).join(F.broadcast(lookup), "year", "left")
        replace_rows(batch.sparkSession, changed, out_path, ["year", "Region"], SUMMARY_COLUMNS)

    try:
        run_until_caught_up(counts, checkpoint_dir, store, output_mode="update", every=every)
    finally:
        lookup.unpersist()
    stored = ("year int, Region string, total_cases bigint, hospitalized bigint, icu bigint, "
              "pct_hospitalized double, pct_icu double, avg_temp double")
    return read_version(spark, out_path, stored).select(*SUMMARY_COLUMNS)
