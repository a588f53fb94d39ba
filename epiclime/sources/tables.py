"""Readers for the raw inputs.

The raw zone holds the uploaded case files and the per-point weather files.
They arrive either as Parquet copies of the uploads (one table per input, every
field still text) or as the headed CSV files themselves.  Both readers return
the same all-string columns, so the jobs do not care which one is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiclime.sources.storage import stored_files

CASES = "case_records"
WEATHER = "weather_daily"
POINTS = "weather_points"
PAYLOADS = "weather_payloads"


def table_path(tables_dir: str, name: str) -> str:
    """Location of an input table stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table, stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw case rows (every field text, plus lineage columns)."""
    return read_table(spark, tables_dir, CASES)


def read_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw daily weather rows (every reading text, plus lineage columns)."""
    return read_table(spark, tables_dir, WEATHER)


def read_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weather points with their region."""
    return read_table(spark, tables_dir, POINTS)


def read_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored weather API requests and responses."""
    return read_table(spark, tables_dir, PAYLOADS)


def read_csv_dir(spark: SparkSession, path: str, glob: str | None = None,
                 recursive: bool = False, multi_line: bool = False) -> DataFrame:
    """Headed CSV files of a folder as one all-string table.

    Column names come from each file's header and are checked against it
    (``enforceSchema=False``), so a file with reordered headers fails instead of
    being misread by position.  Edge spaces in fields are kept: `` High`` is
    not ``High``.  ``glob`` keeps only matching file names, for
    example ``*.csv``; ``recursive`` also reads nested folders.  Quotes inside a
    field are doubled.  ``multi_line`` allows line breaks inside quoted fields,
    at the price of one task per file.
    """
    reader = (
        spark.read.option("header", True)
        .option("enforceSchema", False)
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    return reader.csv(path)


def land_csv_uploads(spark: SparkSession, src: str, dst: str, glob: str = "*.csv",
                     multi_line: bool = False) -> DataFrame:
    """Gathers a nested folder of uploaded CSV files into one flat raw dataset.

    Every row of every file is kept, with the full path of its file as
    ``source_path``, so files sharing a base name in different folders never
    overwrite each other.  The dataset is written as headed CSV under ``dst``
    (replacing an earlier landing there, never other files) and returned as
    read back.  Files with line breaks inside quoted fields need ``multi_line``,
    and so do later reads of the dataset.  Spark's reader turns a carriage return
    and line feed in such a field into a line feed.
    """
    if stored_files(spark, dst, "line string") and "source_path" not in read_csv_dir(spark, dst).columns:
        raise ValueError(f"{dst} holds files that are not a landed dataset; not replacing it")
    rows = read_csv_dir(spark, src, glob=glob, recursive=True, multi_line=multi_line).withColumn(
        "source_path", F.col("_metadata.file_path"))
    (rows.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(dst))
    return read_csv_dir(spark, dst, multi_line=multi_line)


def sql_over_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Registers ``df`` as the temporary view ``name`` and runs ``sql`` over it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)
