"""Landing marks: which files a repeated batch job has processed.

A mark table lists the files taken so far, each by its path and landing time,
with the number of the run that took them.  A run takes the files that are not
listed, whenever they landed, does its work, and commits by appending its files
as one more part of the table.  A run stopped before its commit leaves the table
as it was, so the next run takes the same files again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiclime.sources.storage import shared_dir, table_exists

#: Lists of up to this many files (some 50 MB) are sent to every task.
SHORT_LIST = 250_000


def to_micros(value) -> int | None:
    """A landing time as epoch microseconds; a ``datetime`` is read the way Spark reads it."""
    if value is None or isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        return int(round(value.timestamp() * 1_000_000))
    raise TypeError(f"not a landing time: {value!r}")


def last_run(spark: SparkSession, marks_path: str) -> int:
    """Number of the last committed run, 0 before the first."""
    if not table_exists(spark, marks_path):
        return 0
    return spark.read.parquet(marks_path).agg(F.max("run")).first()[0] or 0


def latest_landing(*tables: DataFrame) -> int | None:
    """The greatest landing time over the given tables, in epoch microseconds."""
    latest = [t.agg(F.unix_micros(F.max("landed_at"))).first()[0] for t in tables]
    return max((m for m in latest if m is not None), default=None)


def new_files(df: DataFrame, marks_path: str, upto: int, table: str = "rows") -> DataFrame:
    """``table, source_path, landed_at`` of the files landed up to ``upto`` that no committed run took.

    The list is checkpointed, so the rows read and the files committed are the
    same even if more files land meanwhile.  Rows without a ``source_path``
    column are told apart by landing time alone.
    """
    spark = df.sparkSession
    shared_dir(spark)
    path = F.col("source_path") if "source_path" in df.columns else F.lit("")
    files = (df.where(F.col("landed_at") <= F.timestamp_micros(F.lit(upto)))
             .select(F.lit(table).alias("table"), path.alias("source_path"), "landed_at").distinct())
    if table_exists(spark, marks_path):
        taken = spark.read.parquet(marks_path).drop("run")
        files = files.join(taken, ["table", "source_path", "landed_at"], "left_anti")
    return files.checkpoint(eager=True)


def rows_of(df: DataFrame, files: DataFrame, marks_path: str | None = None) -> DataFrame:
    """The rows of ``df`` that came in ``files``, as :func:`new_files` found them with ``marks_path``.

    The files' landing times are compared with the bare column, so the scan skips
    row groups that landed before.  Whole rows are wide, so they are matched where
    they are read: a short list, of the new files or else of those taken before,
    goes to every task.  Rows are shuffled only when both lists are long.  With a
    long list of new files, ``df`` must read the same files as before, as a table
    from ``spark.read`` does: all rows but those taken before count as new.
    """
    spark = df.sparkSession
    oldest, newest, table, n_new = files.agg(
        F.unix_micros(F.min("landed_at")), F.unix_micros(F.max("landed_at")), F.min("table"),
        F.count(F.lit(1))).first()
    if oldest is None:
        return df.where(F.lit(False))
    keys = [c for c in ("source_path", "landed_at") if c in df.columns]
    landed = F.col("landed_at").between(F.timestamp_micros(F.lit(oldest)), F.timestamp_micros(F.lit(newest)))
    recent = df.where(landed).dropna(subset=keys)
    new = files.select(*keys)
    if n_new <= SHORT_LIST:
        new = F.broadcast(new)
    elif marks_path is not None:
        if not table_exists(spark, marks_path):
            return recent
        taken = spark.read.parquet(marks_path).where(landed & (F.col("table") == table)).select(*keys)
        if taken.count() <= SHORT_LIST:
            return recent.join(F.broadcast(taken), keys, "left_anti").select(*df.columns)
    return recent.join(new, keys, "left_semi").select(*df.columns)


def commit_mark(spark: SparkSession, marks_path: str, files: DataFrame, run: int) -> None:
    """Records that ``run`` processed ``files``; they are written as one file, so all or none count."""
    files.withColumn("run", F.lit(run).cast("long")).repartition(1).write.mode("append").parquet(marks_path)
