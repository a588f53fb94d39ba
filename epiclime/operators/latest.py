"""Latest-version selection and merge into stored tables (upserts).

"Latest" means the row with the greatest ``landed_at``, then the greatest
``source_path``.  It is computed as ``max(struct(order..., payload...))`` per
key: ``max`` is an ordinary aggregate, so Spark reduces each key map-side
before the shuffle, and a key with millions of versions never reaches one
task whole (a ``row_number`` window would sort all of them in one task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiclime.operators.versions import current_version, read_version, write_version


def latest_per_key(df: DataFrame, keys: list[str], order: list[str],
                   payload: list[str]) -> DataFrame:
    """One row per ``keys``: the columns of the row greatest in ``order``.

    Ties on ``order`` are broken by the payload values, so the pick is
    deterministic and a rerun over the same rows gives the same table.
    """
    packed = F.struct(*[F.col(c) for c in [*order, *payload]])
    out = df.groupBy(*keys).agg(F.max(packed).alias("_latest"))
    return out.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in [*order, *payload]])


def merge_latest(spark: SparkSession, updates: DataFrame, path: str, keys: list[str],
                 order: list[str], payload: list[str], columns: list[str],
                 partition_by: str | None = None) -> DataFrame:
    """Merge ``updates`` into the stored table at ``path``, keeping the latest row per key.

    New keys are inserted and older versions replaced; merging the same rows
    again changes nothing.

    With ``partition_by`` (a column that is a function of the key, such as the
    month of a date key) a merge reads and rewrites only the partitions that
    ``updates`` touches.  The list of touched partitions is collected to the
    driver, so the partition column must have a bounded number of values
    (such as calendar months).  Without it the whole table is merged.

    The merged rows become the table's next version (see
    :mod:`epiclime.operators.versions`).  Returns the stored table.
    """
    cols = list(dict.fromkeys([*columns, *([partition_by] if partition_by else [])]))
    group_keys = list(dict.fromkeys([*keys, *([partition_by] if partition_by else [])]))
    updates = updates.select(*cols)
    now = current_version(spark, path)
    if not partition_by:
        merged = read_version(spark, path, updates.schema, now).unionByName(updates)
        merged = latest_per_key(merged, group_keys, order, payload)
        return write_version(merged.select(*cols), path).select(*columns)
    # The updates are read twice, for the touched partitions and for the rows.
    updates = updates.persist()
    try:
        touched = [r[0] for r in updates.select(partition_by).distinct().collect()]
        merged = read_version(spark, path, updates.schema, now, touched).unionByName(updates)
        merged = latest_per_key(merged, group_keys, order, payload)
        return write_version(merged.select(*cols), path, partition_by, touched).select(*columns)
    finally:
        updates.unpersist()


def replace_rows(spark: SparkSession, updates: DataFrame, path: str, keys: list[str],
                 columns: list[str]) -> DataFrame:
    """Replace the stored rows whose key occurs in ``updates`` by the rows of ``updates``.

    ``updates`` must hold at most one row per key, carrying the key's complete
    new value (a streaming aggregate in update mode does).  Replaying the same
    updates leaves the table unchanged, which makes this safe inside a
    ``foreachBatch`` that Spark may run again after a failure.
    """
    updates = updates.select(*columns)
    stored = read_version(spark, path, updates.schema)
    kept = stored.join(updates.select(*keys), keys, "left_anti").select(*columns)
    return write_version(kept.unionByName(updates), path)
