"""Mixing sources to target weights by weighted sampling without replacement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiclime.llm.stored import stored
from epiclime.llm.text import word_count

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_EPOCHS = 2.0
#: Ranges the sampling keys are counted in before the exact cut is sought.
RANGES = 4096


def text_quality(text: Column) -> Column:
    """Share of letters and white space in a text, at least 0.05: the sampling weight."""
    odd = F.regexp_count(text, F.lit(r"[^\p{L}\s]"))
    share = 1 - odd / F.greatest(F.length(text), F.lit(1))
    return F.greatest(F.coalesce(share, F.lit(0.0)), F.lit(0.05))


def sampling_key(key: Column, weight: Column, seed: int) -> Column:
    """An exponential variate of rate ``weight`` drawn from a hash of ``key``.

    The smallest keys of a source are a weighted sample without replacement.
    """
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11)
    return -F.log((bits + 0.5) * 2.0 ** -53) / weight


def key_range(key: Column) -> Column:
    """Number of the range that a sampling key lies in; larger keys never lie lower."""
    return F.floor((1 - F.exp(-key)) * RANGES).cast("int")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float,
                   most_epochs: float) -> DataFrame:
    """Adds ``target`` to one row per source with its ``source_size``.

    Sources by code point, null last, take the weights in turn and divide
    ``share`` of all sizes.  No target exceeds ``most_epochs`` of its source;
    what lies above goes to the others by weight.  With sources in the order in
    which they fill up, each prefix of full sources gives a level for the rest,
    and the true level is the highest of these.
    """
    ranked = sizes.withColumn("turn", F.row_number().over(
        Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weighted = ranked.withColumn("weight", F.element_at(
        F.array(*map(F.lit, weights)), (F.col("turn") % len(weights) + 1).cast("int")))
    full = weighted.withColumn("most", most_epochs * F.col("source_size"))
    order = Window.orderBy(F.col("most") / F.col("weight"), "turn")
    everything = Window.partitionBy(F.lit(1))
    level = (
        share * F.sum("source_size").over(everything)
        - F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    ) / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    return (full.withColumn("level", level)
            .withColumn("target", F.least("most", F.max("level").over(everything) * F.col("weight")))
            .select("source", "source_size", "target"))


def mixing_plan(measured: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                most_epochs: float = MOST_EPOCHS) -> DataFrame:
    """Per source: its target, full ``epochs``, and the sampling key where the rest ends.

    ``measured`` has ``source, key, id, size``.  Sizes are summed per key range
    first; only the range in which a source reaches its target is sorted, so no
    task ever holds a whole source.
    """
    sizes = measured.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(
        source_targets(sizes, weights, share, most_epochs)
        .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(
            F.col("target") / F.col("source_size"))).otherwise(0).cast("int"))
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")),
        "mix-targets")
    in_source = Window.partitionBy("source").orderBy("range")
    ranges = (measured.groupBy("source", key_range(F.col("key")).alias("range"))
              .agg(F.sum("size").alias("held"))
              .withColumn("before", F.sum("held").over(in_source) - F.col("held")))
    cuts = stored(
        ranges.join(targets.select(F.col("source").alias("cut_source"), "rest"),
                    F.col("source").eqNullSafe(F.col("cut_source")))
        .where((F.col("rest") > F.col("before")) & (F.col("rest") <= F.col("before") + F.col("held")))
        .select("cut_source", F.col("range").alias("cut_range"), "before", "rest"),
        "mix-cuts")
    # A document belongs to the sample when its middle lies below what is left.
    in_range = Window.partitionBy("cut_source").orderBy("key", "id", "size").rowsBetween(
        Window.unboundedPreceding, 0)
    last = (measured.join(cuts, F.col("source").eqNullSafe(F.col("cut_source"))
                          & (key_range(F.col("key")) == F.col("cut_range")))
            .withColumn("middle", F.col("before") + F.sum("size").over(in_range) - F.col("size") / 2)
            .where(F.col("middle") <= F.col("rest"))
            .groupBy(F.col("cut_source").alias("last_source"))
            .agg(F.max(F.struct("key", "id")).alias("cut")))
    return stored(
        targets.join(cuts.drop("before", "rest"), F.col("source").eqNullSafe(F.col("cut_source")), "left")
        .join(last, F.col("source").eqNullSafe(F.col("last_source")), "left")
        .drop("cut_source", "last_source"), "mix-plan")


def copies(key: Column, id_: Column) -> Column:
    """How often the mix holds a document, given its source's plan in ``__plan``."""
    plan, at = F.col("__plan"), key_range(key)
    sampled = (at < plan.cut_range) | (
        (at == plan.cut_range) & (F.struct(key.alias("key"), id_.alias("id")) <= plan.cut))
    return plan.epochs + F.coalesce(sampled, F.lit(False)).cast("int")


def with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` with their source's plan in the column ``__plan``."""
    plan = plan.select(F.col("source").alias("__source"), F.struct("*").alias("__plan"))
    return rows.join(plan, rows["source"].eqNullSafe(plan["__source"])).drop("__source")


def measure(documents: DataFrame, seed: int) -> DataFrame:
    """``source, id, size, key`` of each document; size is its number of words."""
    return documents.select(
        "source", F.col("doc_id").alias("id"), word_count(F.col("text")).alias("size"),
        sampling_key(F.col("doc_id"), text_quality(F.col("text")), seed).alias("key"))


def mix(documents: DataFrame, seed: int = 17, **parameters) -> DataFrame:
    """The documents of the mix, each as often as the mix repeats it.

    Whole epochs of a source come first; the fraction left is a sample in which
    cleaner texts are likelier.  Null sources are one source; texts that are
    null or empty weigh nothing and follow their source's sample.
    """
    plan = mixing_plan(stored(measure(documents, seed), "mix-sizes"), **parameters)
    key = sampling_key(F.col("doc_id"), text_quality(F.col("text")), seed)
    return (with_plan(documents, plan)
            .withColumn("__copy", F.explode(F.array_repeat(F.lit(0), copies(key, F.col("doc_id")))))
            .drop("__plan", "__copy"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its source's target and the words that the mix takes from it."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "text")
    measured = stored(measure(documents, seed=17), "mix-sizes")
    return with_plan(measured, mixing_plan(measured)).select(
        F.col("id").alias("doc_id"), "size", "__plan.source_size", "__plan.target",
        (F.col("size") * copies(F.col("key"), F.col("id"))).alias("taken"))
