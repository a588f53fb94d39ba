"""The whole zone refresh: every job in dependency order.

::

    weather_payloads -> weather ingest -> raw weather CSV (per year)
    case_records, weather_daily -> typed trusted tables, quarantine, upserts
    case_records + weather_daily -> annual job -> trusted/joined_weather_covid
                                 -> multi-year job -> trusted/joined_weather_covid_multiyear
    multi-year table + cases -> refined/covid_weather_summary
    annual table -> descriptive reports, regression reports

Each job reads its inputs and writes its outputs; later jobs read the stored
tables of earlier ones, so a failed step can be rerun alone.  Jobs that do not
depend on each other run concurrently.
"""

from __future__ import annotations

import logging
import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from epiclime.plans import annual, ingest, models, reports, serving, summary, trusted
from epiclime.sources.storage import table_exists, zone_path, zone_root

log = logging.getLogger(__name__)


def _stored(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """A trusted table written earlier in the run (an empty multi-year result
    writes nothing, so the lazy plan stands in when no table exists yet)."""
    path = zone_path(zone_root(spark, tables_dir), "trusted", table)
    if table_exists(spark, path):
        return spark.read.parquet(path)
    lazy = annual.annual_table if table == annual.ANNUAL_TABLE else annual.multiyear_table
    return lazy(spark, tables_dir)


# Two waves: the raw-to-trusted jobs only read the raw tables; the refined
# jobs read the trusted tables stored by the first wave.
FIRST_WAVE = (
    ("weather_fetch_ingest", ingest.weather_fetch_ingest),
    ("trusted_cases_by_year", trusted.trusted_cases_by_year),
    ("trusted_weather_daily", trusted.trusted_weather_daily),
    ("case_quarantine", trusted.case_quarantine),
    ("case_latest_version", trusted.case_latest_version),
    ("weather_latest_reading", trusted.weather_latest_reading),
    # Both yearly tables from one pass over the raw inputs.
    (("annual_outcomes", "multiyear_outcomes"), annual.write_yearly_tables),
)
SECOND_WAVE = (
    ("regional_summary", lambda spark, d: summary.regional_summary(
        spark, d, multiyear=_stored(spark, d, annual.MULTIYEAR_TABLE))),
    ("validate_multiyear_table", serving.validate_multiyear_table_only),
    ("descriptive_reports", lambda spark, d: reports.descriptive_reports(
        spark, d, annual=_stored(spark, d, annual.ANNUAL_TABLE))),
    ("regression_reports", lambda spark, d: models.regression_reports(
        spark, d, annual=_stored(spark, d, annual.ANNUAL_TABLE))),
)
STEPS = FIRST_WAVE + SECOND_WAVE
STEP_NAMES = tuple(n for names, _ in STEPS for n in ((names,) if isinstance(names, str) else names))


def _run_step(spark: SparkSession, tables_dir: str, names, job) -> list[tuple[str, int, float]]:
    """Runs one job; a job that writes several tables returns them by name."""
    started = time.monotonic()
    out = job(spark, tables_dir)
    stored = out if isinstance(out, dict) else {names: out}
    counts = {name: df.count() for name, df in stored.items()}
    seconds = time.monotonic() - started
    for name, n in counts.items():
        log.info("step %s: %d rows in %.1fs", name, n, seconds)
    return [(name, n, seconds) for name, n in counts.items()]


def zone_refresh_run(spark: SparkSession, tables_dir: str, parallel: int = 4) -> DataFrame:
    """Runs every job and returns a run log: ``step, ordinal, row_count, seconds``.

    The jobs of a wave do not depend on each other, so up to ``parallel`` of
    them are submitted at once from separate threads and Spark runs their
    tasks side by side; the second wave starts when the first has finished.
    A failed job stops the run with its error after its wave; jobs already
    done keep their stored output.
    """
    zone_root(spark, tables_dir)  # settle the shared folder before threads ask for it
    results: dict[str, tuple[str, int, float]] = {}
    for wave in (FIRST_WAVE, SECOND_WAVE):
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            futures = [pool.submit(_run_step, spark, tables_dir, names, job)
                       for names, job in wave]
            for future in futures:
                for name, n, seconds in future.result():
                    results[name] = (name, n, seconds)
    rows = [(name, i, results[name][1], float(results[name][2]))
            for i, name in enumerate(STEP_NAMES, start=1)]
    return spark.createDataFrame(rows, "step string, ordinal int, row_count bigint, seconds double")
