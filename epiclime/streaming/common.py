"""Shared plumbing of the streaming jobs.

Every stream reads Parquet files as they land in a folder, keeps its progress
in a checkpoint folder (so a stopped job resumes where it stopped, neither
skipping nor repeating input) and writes through ``foreachBatch`` into a
stored Parquet table with an idempotent merge, because Spark may run a
micro-batch again after a failure.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_landing(spark: SparkSession, landing_dir: str, schema: StructType,
                 files_per_batch: int | None = None) -> DataFrame:
    """Files landing in ``landing_dir`` (any depth) as a stream, oldest files first."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def run_until_caught_up(stream: DataFrame, checkpoint_dir: str,
                        on_batch: Callable[[DataFrame, int], None],
                        output_mode: str = "update", name: str | None = None,
                        every: str | None = None) -> None:
    """Processes everything that has landed, batch by batch, then stops.

    ``availableNow`` keeps the per-batch size limits of the source, so a large
    backlog is still cut into bounded micro-batches.  With ``every`` (such as
    ``"1 minute"``) the query instead keeps running, starting a batch at that
    interval, until it is stopped.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(on_batch)
    )
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
