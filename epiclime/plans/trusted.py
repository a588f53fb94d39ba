"""Raw-to-trusted jobs: landing, typed tables, quarantine and upserts.

The typed trusted tables are partitioned by year so that a query for one year
reads only that year's folder.  Rows that fail validation are not dropped
silently: they are written to a quarantine table beside the trusted zone with
the reason they failed.  Every job here is meant to run repeatedly as files
land: it keeps a landing mark and takes only the rows landed since its last
run (see :mod:`epiclime.operators.marks`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiclime.operators.cleaning import (
    dated_cases,
    dated_readings,
    patient_key,
    quarantined_cases,
    trusted_cases,
    trusted_weather,
)
from epiclime.operators.latest import latest_per_key, merge_latest
from epiclime.operators.marks import commit_mark, last_run, latest_landing, new_files, rows_of
from epiclime.operators.versions import read_version
from epiclime.sources.storage import (
    replaceable,
    sink_parquet,
    table_exists,
    zone_path,
    zone_root,
)
from epiclime.sources.tables import read_cases, read_weather

TRUSTED_CASE_COLUMNS = ("Patient_ID", "Region", "infection_date", "year", "Severity",
                        "hospitalized", "icu", "source_path", "landed_at")
TRUSTED_WEATHER_COLUMNS = ("point_id", "date", "year", "tavg", "tmin", "tmax", "prcp", "wspd",
                           "pres", "source_path", "landed_at")


def append_new_rows(raw: DataFrame, path: str, transform=lambda df: df,
                    partition_by: list[str] | None = None) -> DataFrame:
    """Appends ``transform`` of the raw rows in files that no earlier run took to ``path``.

    A run writes the transformed rows into a folder named after its number, then
    commits its files.  A run repeated before its commit rewrites the same
    folder, so no row is ever written twice.  Returns the whole stored table
    (the ``run`` folder level reads as a column).
    """
    spark = raw.sparkSession
    if not replaceable(spark, path):
        raise ValueError(f"{path} holds files that are not a Parquet table; not appending to it")
    marks_path = f"{path}_landing_marks"
    upto = latest_landing(raw)
    files = None if upto is None else new_files(raw, marks_path, upto)
    if files is not None and not files.isEmpty():
        run = last_run(spark, marks_path) + 1
        rows = transform(rows_of(raw, files, marks_path))
        if partition_by:  # few files for each partition, and large partitions split
            rows = rows.hint("rebalance", *partition_by)
        sink_parquet(rows, f"{path}/run={run}", partition_by=partition_by)
        commit_mark(spark, marks_path, files, run)
    if not table_exists(spark, path):  # nothing has landed yet
        return transform(raw)
    return spark.read.parquet(path)


def land_case_files(cases: DataFrame, path: str) -> DataFrame:
    """Copies every row of every uploaded file into one flat raw dataset.

    Each row keeps its full ``source_path`` as lineage, so files sharing a
    base name in different folders never overwrite each other.  Runs copy only
    newly landed rows (see :func:`append_new_rows`).  Returns a per-file
    summary of the whole landed dataset.
    """
    return file_summary(append_new_rows(cases, path))


def file_summary(landed: DataFrame) -> DataFrame:
    """One row per source path: base name, row count and latest landing time."""
    return landed.groupBy("source_path").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.max("landed_at").alias("landed_at"),
    ).select(
        "source_path",
        F.substring_index("source_path", "/", -1).alias("file_name"),
        "row_count",
        "landed_at",
    )


def case_file_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lands every case row in one flat raw dataset and summarises it per file."""
    path = zone_path(zone_root(spark, tables_dir), "raw", "covid19_landed")
    return land_case_files(read_cases(spark, tables_dir), path)


def trusted_cases_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adds newly landed case rows to the typed case table, partitioned by infection year."""
    path = zone_path(zone_root(spark, tables_dir), "trusted", "cases")
    stored = append_new_rows(read_cases(spark, tables_dir), path, trusted_cases, ["year"])
    return stored.select(*TRUSTED_CASE_COLUMNS)


def trusted_weather_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adds newly landed daily readings to the typed weather table, partitioned by year."""
    path = zone_path(zone_root(spark, tables_dir), "trusted", "weather_daily")
    stored = append_new_rows(read_weather(spark, tables_dir), path, trusted_weather, ["year"])
    return stored.select(*TRUSTED_WEATHER_COLUMNS)


def case_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adds newly landed rejected case rows, with the first failed check, to the quarantine."""
    path = zone_path(zone_root(spark, tables_dir), "quarantine", "cases")
    stored = append_new_rows(read_cases(spark, tables_dir), path, quarantined_cases)
    return stored.select("Patient_ID", "Date_of_Infection", "source_path", "landed_at", "reason")


def month_key(date_col: str) -> Column:
    """``yyyymm`` of a date as an int: the partition of the upserted tables.

    It is a function of the key's date, so all versions of a key share it,
    and its number of values is bounded by the calendar.
    """
    d = F.col(date_col)
    return (F.year(d) * F.lit(100) + F.month(d)).alias("month")


PATIENT_KEYS = ["patient_id", "infection_date"]
PATIENT_COLUMNS = ["patient_id", "infection_date", "Region", "Severity", "Hospitalized",
                   "ICU_Admission", "source_path", "landed_at"]


def patient_versions(cases: DataFrame) -> DataFrame:
    """Case rows keyed by trimmed patient ID and parsed infection date."""
    dated = dated_cases(cases.select("Patient_ID", "Date_of_Infection", "Region", "Severity",
                                     "Hospitalized", "ICU_Admission", "source_path", "landed_at"))
    return dated.select(patient_key().alias("patient_id"), "infection_date", "Region",
                        "Severity", "Hospitalized", "ICU_Admission", "source_path",
                        "landed_at", month_key("infection_date")).where(
        F.col("patient_id").isNotNull())


def latest_patients(versions: DataFrame) -> DataFrame:
    """The latest landed version per patient and infection date."""
    return latest_per_key(versions, PATIENT_KEYS, ["landed_at", "source_path"],
                          ["Region", "Severity", "Hospitalized", "ICU_Admission"]
                          ).select(*PATIENT_COLUMNS)


def upsert_patients(spark: SparkSession, updates: DataFrame, path: str) -> DataFrame:
    """Merges patient versions into the patient table, stored by infection month.

    A merge rewrites only the infection months present in ``updates``: new
    files mostly hold recent months, so most of the table is never rewritten.
    """
    stored = merge_latest(spark, updates, path, PATIENT_KEYS, ["landed_at", "source_path"],
                          ["Region", "Severity", "Hospitalized", "ICU_Admission"],
                          PATIENT_COLUMNS, partition_by="month")
    return stored.select(*PATIENT_COLUMNS)


def upsert_new_rows(spark: SparkSession, raw: DataFrame, path: str, versions, upsert,
                    columns: list[str]) -> DataFrame:
    """Merges the raw rows in files that no earlier run took into the table at ``path``.

    Each run commits its files after the merge; the merge is idempotent, so a
    run stopped before its commit is simply repeated by the next one.  Returns
    the stored table.
    """
    marks_path = f"{path}_landing_marks"
    upto = latest_landing(raw)
    files = None if upto is None else new_files(raw, marks_path, upto)
    if files is None or files.isEmpty():
        return read_version(spark, path, versions(raw).select(*columns).schema)
    stored = upsert(spark, versions(rows_of(raw, files, marks_path)), path)
    commit_mark(spark, marks_path, files, last_run(spark, marks_path) + 1)
    return stored


def case_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upserts newly landed case rows into the trusted patient table and returns it.

    One current row per (patient, infection date): the latest landed version.
    Each run merges only the rows landed since the previous run; rerunning on
    the same input leaves the table unchanged.
    """
    path = zone_path(zone_root(spark, tables_dir), "trusted", "patients")
    return upsert_new_rows(spark, read_cases(spark, tables_dir), path, patient_versions,
                           upsert_patients, PATIENT_COLUMNS)


READING_KEYS = ["point_id", "date"]
READING_COLUMNS = ["point_id", "date", "tavg", "tmin", "tmax", "prcp", "source_path",
                   "landed_at"]


def reading_versions(weather: DataFrame) -> DataFrame:
    """Dated weather rows with the four readings as numbers."""
    dated = dated_readings(weather.select("point_id", "date", "tavg", "tmin", "tmax", "prcp",
                                          "source_path", "landed_at"),
                           ("tavg", "tmin", "tmax", "prcp"))
    return dated.select("point_id", F.col("reading_date").alias("date"), "tavg", "tmin",
                        "tmax", "prcp", "source_path", "landed_at", month_key("reading_date"))


def upsert_readings(spark: SparkSession, updates: DataFrame, path: str) -> DataFrame:
    """Merges reading versions into the daily table, stored by month.

    A merge rewrites only the months present in ``updates``.
    """
    stored = merge_latest(spark, updates, path, READING_KEYS, ["landed_at", "source_path"],
                          ["tavg", "tmin", "tmax", "prcp"], READING_COLUMNS, partition_by="month")
    return stored.select(*READING_COLUMNS)


def latest_readings(versions: DataFrame) -> DataFrame:
    """The latest landed version per weather point and day."""
    return latest_per_key(versions, READING_KEYS, ["landed_at", "source_path"],
                          ["tavg", "tmin", "tmax", "prcp"]).select(*READING_COLUMNS)


def weather_latest_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upserts newly landed daily readings into the trusted daily table: latest file wins.

    Each run merges only the rows landed since the previous run.
    """
    path = zone_path(zone_root(spark, tables_dir), "trusted", "weather_latest")
    return upsert_new_rows(spark, read_weather(spark, tables_dir), path, reading_versions,
                           upsert_readings, READING_COLUMNS)

