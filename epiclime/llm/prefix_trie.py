"""A trie of conversations, as a table with one row for each node.

Conversations that begin alike share their first turns, and a model can read
those once.  Identical conversations are first made one weighted sequence; only
its own prefixes are then looked at, so thousands of copies cost one.  Texts are
reduced to hashes before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiclime.llm.stored import stored


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id, depth, node, parent, size, upto, is_end``: every prefix of every conversation.

    ``node`` tells prefixes apart: it is drawn from two sums of 64-bit hashes,
    each of a turn's place, role and text.  ``size`` is the last text's length in
    bytes and ``upto`` that of all texts.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    said = turns.select(
        "conv_id", F.lit(1).alias("spoken"), "turn", F.xxhash64(F.lit(1), role, text).alias("a"),
        F.xxhash64(F.lit(2), role, text).alias("b"), F.octet_length(text).cast("long").alias("size"))
    roots = conversations.selectExpr("conv_id", "0 AS spoken", "NULL AS turn", "0L AS a", "0L AS b", "0L AS size")
    order = Window.partitionBy("conv_id").orderBy("spoken", F.asc_nulls_first("turn"), "a", "b")
    placed = said.unionByName(roots).where("conv_id IS NOT NULL").withColumn("depth", F.row_number().over(order) - 1)
    total = lambda c: F.sum(F.xxhash64("depth", c).cast("decimal(20,0)")).over(order)
    return (placed.withColumn("node", F.md5(F.concat_ws(" ", "depth", total("a"), total("b"))))
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "node",
                    F.lag("node").over(order).alias("parent"), "size", F.sum("size").over(order).alias("upto"),
                    F.lead("node").over(order).isNull().alias("is_end")))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and where each conversation ends in it.

    ``turns`` has ``conv_id, turn, role, text``; ``conversations`` may name more
    ids (``conv_id``, distinct), those of conversations without turns.  Turns are
    ordered by ``turn``, null first, equal ones by a hash of what is said; a null
    role or text counts as empty.  Repeated rows are turns of their own, rows
    without a ``conv_id`` are left out, and without conversations there is no node.

    Nodes: ``node, conv_id`` (the smallest of its conversations), ``depth`` (the
    root has 0), ``parent_conv_id, n_convs, n_children, n_leaves`` and
    ``saved_tokens``, the bytes of text that are read once instead of once for
    each conversation, at the node or below it.  Ends: ``node, conv_id``.
    """
    if conversations is None:
        conversations = turns.select("conv_id").distinct()
    paths = stored(prefixes(turns, conversations), "prefixes")
    ends = paths.where("is_end").select("node", "conv_id", "upto")
    sequences = stored(ends.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"), F.max("upto").alias("total")), "sequences")

    own = paths.join(sequences.select("conv_id", "weight", "total"), "conv_id")
    passed = own.where("NOT is_end").select("node").distinct()
    leaves = sequences.join(passed, "node", "left_anti").select("conv_id", F.lit(1).alias("leaf"))

    # A node belongs to the sequence that names it, and so do the nodes below it on that sequence.
    named = stored(own.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("size").alias("size")), "named")
    belongings = named.groupBy("conv_id").agg(F.min("depth").alias("own_from"), F.sum("size").alias("own_size"))

    rest = F.col("total") - F.col("upto") + F.col("size")  # bytes from this node to the end of the sequence
    nodes = (own.join(belongings, "conv_id", "left").join(leaves, "conv_id", "left")
             .groupBy("node").agg(
                 F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent").alias("parent"),
                 F.sum("weight").alias("n_convs"),
                 F.count_if(~F.col("is_end") & (F.col("depth") + 1 >= F.col("own_from"))).alias("n_children"),
                 F.count("leaf").alias("n_leaves"),
                 F.sum(F.col("weight") * rest - F.least(F.coalesce("own_size", F.lit(0)), rest)).alias("saved_tokens")))
    parents = named.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(parents, "parent", "left").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"),
        ends.select("node", "conv_id"))
