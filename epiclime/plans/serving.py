"""Validation, previews, catalog access and JSON lookups of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiclime.plans.annual import (
    ANNUAL_COLUMNS,
    MULTIYEAR_TABLE,
    annual_outcomes,
    annual_table,
    multiyear_outcomes,
)
from epiclime.sources.storage import register_table, table_exists, zone_path, zone_root
from epiclime.sources.tables import sql_over_view


def annual_preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` annual rows in year order, as a validation preview."""
    return annual_table(spark, tables_dir).orderBy("year").limit(n)


def validate_table(spark: SparkSession, path: str) -> DataFrame:
    """Row count and schema of a stored table, one row per column.

    The schema comes from the files' footers and the count from one scan; the
    result is a handful of rows built on the driver from those two facts.
    """
    if not table_exists(spark, path):
        raise FileNotFoundError(f"no stored table to validate at {path}")
    stored = spark.read.parquet(path)
    n = stored.count()
    rows = [(i + 1, f.name, f.dataType.simpleString(), n)
            for i, f in enumerate(stored.schema.fields)]
    return spark.createDataFrame(
        rows, "ordinal int, column_name string, data_type string, row_count bigint")


def validate_multiyear_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the multi-year job, then validates the table it stored (read back)."""
    multiyear_outcomes(spark, tables_dir)
    return validate_multiyear_table_only(spark, tables_dir)


def validate_multiyear_table_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation of the multi-year table already stored in the trusted zone."""
    path = zone_path(zone_root(spark, tables_dir), "trusted", MULTIYEAR_TABLE)
    return validate_table(spark, path)


def catalog_annual_table(spark: SparkSession, tables_dir: str,
                         name: str = "joined_weather_covid_multiyear") -> DataFrame:
    """Registers the stored multi-year table under ``name`` and reads it by name.

    The table has no rows when no year was ever stored.
    """
    schema = multiyear_outcomes(spark, tables_dir).schema
    path = zone_path(zone_root(spark, tables_dir), "trusted", MULTIYEAR_TABLE)
    return register_table(spark, name, path, schema)


def rows_as_json(annual: DataFrame, year: int | None = None) -> DataFrame:
    """Annual rows rendered as JSON objects, for one year or all of them.

    The year filter is applied to the lazily built plan, so on a stored table
    it reaches the scan as a pushed filter.
    """
    if year is not None:
        annual = annual.where(F.col("year") == F.lit(year))
    payload = F.to_json(F.struct(*[F.col(c) for c in ANNUAL_COLUMNS]))
    return annual.select("year", payload.alias("json"))


def stored_rows_as_json(spark: SparkSession, path: str, year: int | None = None) -> DataFrame:
    """Serves rows of a stored annual table as JSON; the year filter reaches the scan."""
    return rows_as_json(spark.read.parquet(path), year)


def predictions_by_year(spark: SparkSession, tables_dir: str,
                        year: int | None = None) -> DataFrame:
    """Lookup of annual rows by an optional year, each as a JSON object."""
    return rows_as_json(annual_table(spark, tables_dir), year)


YEARLY_CHANGES = """
SELECT year, lag(year) OVER w AS previous_year, total_cases,
       total_cases - lag(total_cases) OVER w AS cases_change,
       hospitalized_cases - lag(hospitalized_cases) OVER w AS hospitalized_change,
       severe_cases - lag(severe_cases) OVER w AS severe_change,
       icu_cases - lag(icu_cases) OVER w AS icu_change,
       avg_temp, avg_temp - lag(avg_temp) OVER w AS temp_change
FROM covid_climate WINDOW w AS (ORDER BY year)
"""


def year_over_year_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How counts and mean temperature changed since the year before, in SQL over the stored annual table."""
    return sql_over_view(annual_outcomes(spark, tables_dir), "covid_climate", YEARLY_CHANGES)
