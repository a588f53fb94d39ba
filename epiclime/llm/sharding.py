"""Training shards in random order, by a two-pass external shuffle."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiclime.llm.stored import stored
from epiclime.sources.storage import shared_dir

SHARDS = 40


def shuffle_into_shards(records: DataFrame, shards: int, key: str = "doc_id", seed: int = 17,
                        bucket_bytes: int = 16 << 20) -> DataFrame:
    """``records`` with ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    The first pass scatters the records over buckets by a seeded hash of
    ``key``; a bucket holds about ``bucket_bytes`` of text, whatever the size of
    the table, and a task takes several buckets.  The second pass gives the
    records of a bucket their places in it by a Fisher-Yates shuffle
    (``F.shuffle``) of the numbers from 0, and lays the buckets end to end.  Each
    shard is a stretch of them; shard sizes differ by one record at most.

    ``key`` should tell records apart: records with equal keys, nulls included,
    meet in one bucket.  Repeated rows all stay.  Columns of the input named
    ``shard`` or ``slot`` are replaced.
    """
    names = [c for c in records.columns if c not in ("shard", "slot")]
    sized = [F.coalesce(F.octet_length(F.col(f"`{c}`")), F.lit(0)).cast("long")
             for c, kind in records.dtypes if c in names and kind in ("string", "binary")]
    rows, total = records.agg(F.count("*"), F.sum(sum(sized, F.lit(64).cast("long")))).first()
    buckets = max(1, math.ceil((total or 0) / bucket_bytes))

    scattered = records.select(
        F.pmod(F.xxhash64(F.lit(seed), F.col(f"`{key}`")), F.lit(buckets)).alias("bucket"),
        F.struct(*[F.col(f"`{c}`") for c in names]).alias("record"))
    counts = scattered.groupBy("bucket").count()
    starts = counts.withColumn("start", F.sum("count").over(Window.orderBy("bucket")) - F.col("count"))
    # Dealt out and ordered by bucket, so that a run with as many partitions shuffles alike; stored, so that a
    # task that is run again after a lost executor finds the same places.
    tasks = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    starts = stored(
        starts.repartition(tasks, "bucket").sortWithinPartitions("bucket").select(
            "bucket", "start", F.shuffle(F.sequence(F.lit(0), F.col("count").cast("int") - 1), seed).alias("places")),
        "bucket-starts")
    content = F.xxhash64(*[F.col("record")[c] for c, kind in records.dtypes if c in names and "map<" not in kind])
    numbered = scattered.withColumn("at", F.row_number().over(Window.partitionBy("bucket").orderBy(content)))
    placed = numbered.join(starts, "bucket").select(
        "record", (F.col("start") + F.element_at("places", F.col("at"))).alias("place"))
    shard = F.expr(f"place * {shards} DIV {max(rows, 1)}")
    first = F.expr(f"(shard * {rows} + {shards - 1}) DIV {shards}")
    return placed.withColumn("shard", shard).select(
        "record.*", F.col("shard").cast("int").alias("shard"), (F.col("place") - first).cast("long").alias("slot"))


def write_shards(placed: DataFrame, path: str) -> None:
    """Writes each shard of ``shuffle_into_shards`` to its own folder.

    A bucket's task writes its records where they belong, without another
    shuffle; the records of each file are in slot order.
    """
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents in 40 evenly filled shards; a checksum of each text as written, with its place."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    placed = shuffle_into_shards(documents, SHARDS)
    path = f"{shared_dir(spark)}/llm/shards-{uuid.uuid4().hex}"
    write_shards(placed, path)
    return spark.read.schema(placed.schema).parquet(path).select(
        "doc_id",
        (F.octet_length(raw) + 16).cast("long").alias("size"),
        F.crc32(raw).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"))
