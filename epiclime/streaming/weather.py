"""Weather tables kept current as files and API responses land.

* ``stream_latest_readings``: an upsert of daily readings; every batch is
  merged into the stored table, and the latest landed version of each
  (point, day) wins whatever the batch boundaries.
* ``stream_payload_ingest``: API responses turned into daily rows as they
  arrive; a newer successful response of a (point, year) replaces the rows of
  the older one, and failed requests add nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from epiclime.operators.versions import read_version, write_version
from epiclime.plans.ingest import INGEST_COLUMNS
from epiclime.plans.trusted import READING_COLUMNS, reading_versions, upsert_readings
from epiclime.sources.api import payload_rows
from epiclime.sources.storage import shared_dir
from epiclime.streaming.common import read_landing, run_until_caught_up


def stream_latest_readings(spark: SparkSession, landing_dir: str, schema: StructType,
                           out_path: str, checkpoint_dir: str,
                           files_per_batch: int | None = None, every: str | None = None) -> DataFrame:
    """Merges each batch of landed weather rows into the stored daily table."""
    weather = read_landing(spark, landing_dir, schema, files_per_batch)

    def store(batch: DataFrame, batch_id: int) -> None:
        upsert_readings(batch.sparkSession, reading_versions(batch), out_path)

    run_until_caught_up(weather, checkpoint_dir, store, output_mode="append", every=every)
    empty = reading_versions(spark.createDataFrame([], schema)).select(*READING_COLUMNS)
    return read_version(spark, out_path, empty.schema)


CHOSEN_COLUMNS = ["point_id", "year", "requested_at", "request_id"]


def newer_responses(batch: DataFrame, chosen: DataFrame) -> DataFrame:
    """The batch's latest successful response per (point, year), when newer than the stored one."""
    ok = batch.where(F.col("payload").isNotNull())
    best = ok.groupBy("point_id", "year").agg(
        F.max(F.struct("requested_at", "request_id")).alias("b")
    ).select("point_id", "year", F.col("b.requested_at").alias("requested_at"),
             F.col("b.request_id").alias("request_id"))
    old = chosen.select("point_id", "year", F.struct("requested_at", "request_id").alias("o"))
    joined = best.join(old, ["point_id", "year"], "left")
    newer = F.col("o").isNull() | (F.struct("requested_at", "request_id") > F.col("o"))
    return joined.where(newer).select(*CHOSEN_COLUMNS)


def merge_payload_batch(batch: DataFrame, rows_path: str, chosen_path: str) -> None:
    """Replaces the rows of every (point, year) for which the batch has a newer response.

    The rows table is stored by year and only the years with a newer response
    are rewritten.  It keeps the rows of the responses chosen so far beside the
    new ones until the table of chosen responses is written, which makes readers
    pass from the old rows to the new ones at once.  A batch that fails in
    between is recomputed in full when Spark runs it again.
    """
    spark = batch.sparkSession
    shared_dir(spark)
    chosen = read_version(spark, chosen_path, batch.select(*CHOSEN_COLUMNS).schema)
    newer = newer_responses(batch, chosen).checkpoint(eager=True)
    fresh = payload_rows(batch.join(newer.select("request_id"), "request_id", "left_semi"))
    fresh = fresh.select(*INGEST_COLUMNS)
    # One value per calendar year asked for: a bounded list.
    years = [r.year for r in newer.select("year").distinct().collect()]
    if not years:
        return
    touched = read_version(spark, rows_path, fresh.schema, parts=years)
    kept = touched.join(chosen, ["point_id", "year", "request_id"], "left_semi").select(*INGEST_COLUMNS)
    rows = kept.unionByName(fresh).checkpoint(eager=True)
    write_version(rows, rows_path, "year", [r.year for r in rows.select("year").distinct().collect()])
    others = chosen.join(newer, ["point_id", "year"], "left_anti").select(*CHOSEN_COLUMNS)
    write_version(others.unionByName(newer), chosen_path)


def stream_payload_ingest(spark: SparkSession, landing_dir: str, schema: StructType,
                          out_path: str, checkpoint_dir: str,
                          files_per_batch: int | None = None, every: str | None = None) -> DataFrame:
    """Daily weather rows of the latest successful response per point and year."""
    payloads = read_landing(spark, landing_dir, schema, files_per_batch)
    chosen_path = f"{out_path}_chosen"

    def store(batch: DataFrame, batch_id: int) -> None:
        merge_payload_batch(batch, out_path, chosen_path)

    run_until_caught_up(payloads, checkpoint_dir, store, output_mode="append", every=every)
    # Rows are served only for the chosen response of their (point, year).  A
    # newer response without any day can leave its year as it was; this keeps
    # the older response's rows out.
    empty = spark.createDataFrame([], schema)
    chosen = read_version(spark, chosen_path, empty.select(*CHOSEN_COLUMNS).schema)
    rows = read_version(spark, out_path, payload_rows(empty).select(*INGEST_COLUMNS).schema)
    return rows.join(chosen.select("point_id", "year", "request_id"), ["point_id", "year", "request_id"],
                     "left_semi").select(*INGEST_COLUMNS)
