"""Stored tables whose readers always see one whole version.

Each part of a table (a calendar partition, or all of it) has two slots.  A new
version is written once, into the slots that are not in use, and becomes current
by one small record that names the slot of every part.  A run that stops earlier
leaves the old version as it was, and readers keep it while the next is written.
A table has one writer at a time; a reader that outlasts two later versions of
its part must read again.

Layout: ``<path>/data/part=<value>/slot=<0 or 1>`` and ``<path>/commits``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from epiclime.sources.storage import stored_files

WHOLE = "all"
_COMMITS = "number long, slots array<struct<part: string, slot: int>>"


class Version(NamedTuple):
    """The number of a version, and the slot that holds each of its parts."""

    number: int = 0
    slots: dict[str, int] = {}


def current_version(spark: SparkSession, path: str) -> Version:
    """The version that readers of the table at ``path`` see; number 0 before the first."""
    if not stored_files(spark, f"{path}/commits", _COMMITS):
        return Version()
    commits = spark.read.schema(_COMMITS).parquet(f"{path}/commits")
    last = commits.agg(F.max_by("slots", "number").alias("slots"), F.max("number").alias("number")).first()
    return Version(last.number, {s.part: s.slot for s in last.slots}) if last.number else Version()


def read_version(spark: SparkSession, path: str, schema: StructType | str, version: Version | None = None,
                 parts: list | None = None) -> DataFrame:
    """The current version (or ``version``) of the table at ``path``, or only ``parts`` of it.

    A table without a version or without rows is empty.
    """
    slots = (version or current_version(spark, path)).slots
    wanted = slots if parts is None else [str(p) for p in parts if str(p) in slots]
    folders = [f"{path}/data/part={p}/slot={slots[p]}" for p in wanted]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def write_version(rows: DataFrame, path: str, partition_by: str | None = None,
                  parts: list | None = None) -> DataFrame:
    """Makes ``rows`` current and returns the whole table.

    With ``partition_by`` they replace only ``parts``, its values in ``rows``:
    a bounded list of plain ones, such as calendar months.  ``rows`` may read the
    version they replace.
    """
    spark = rows.sparkSession
    now = current_version(spark, path)
    if not now.number and any("/data/part=" not in f for f in stored_files(spark, path)):
        raise ValueError(f"{path} holds files that are not a table in versions; not writing to it")
    slots = {str(p): 1 - now.slots.get(str(p), 1) for p in ([WHOLE] if partition_by is None else parts)}
    if partition_by is None:
        rows.write.mode("overwrite").parquet(f"{path}/data/part={WHOLE}/slot={slots[WHOLE]}")
    elif slots:
        part = F.coalesce(F.col(partition_by).cast("string"), F.lit(str(None)))
        second = [p for p, slot in slots.items() if slot]
        # Few files for each partition, and large partitions split.
        (rows.hint("rebalance", partition_by).withColumns({"part": part, "slot": part.isin(second).cast("int")})
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part", "slot")
         .parquet(f"{path}/data"))
    made = Version(now.number + 1, now.slots | slots)
    record = [F.struct(F.lit(p).alias("part"), F.lit(s).alias("slot")) for p, s in made.slots.items()]
    (spark.range(1, numPartitions=1).select(F.lit(made.number).cast("long").alias("number"), F.array(*record).alias("slots"))
     .write.mode("append").parquet(f"{path}/commits"))
    return read_version(spark, path, rows.schema, made)
