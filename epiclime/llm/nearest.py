"""Approximate nearest neighbours by inner product, over balanced posting lists.

Vectors lie in lists around centroids; a vector near a boundary lies in several.
Each task finds the closest centroids by walking a small graph of them that it
holds in memory.  A query reads the lists whose distance is within a fixed ratio
of its closest one: few where the data has clusters, many where it has none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiclime.llm.stored import stored

#: Vectors for each list, most lists, and vectors of the fitting sample for each list.
LIST_SIZE, MOST_LISTS, SAMPLE = 256, 4096, 64
#: Edges of a centroid in the graph, and the least number of centroids that a walk keeps in view.
DEGREE, VIEW = 24, 64
#: A vector is put in the lists within this ratio of its closest, at most so many.
COPY_RATIO, MOST_COPIES = 1.1, 6
#: A query reads the lists within this ratio of its closest.
READ_RATIO = 1.12
#: Vectors and queries that meet in one task, at most about so many of each.
BLOCK = 20_000


def distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of two arrays."""
    return np.maximum((points ** 2).sum(1)[:, None] + (others ** 2).sum(1) - 2 * points @ others.T, 0)


def balanced_centroids(sample: np.ndarray, lists: int, steps: int = 12) -> np.ndarray:
    """Centres of ``lists`` clusters of like size.

    After each step but the last few, a cluster of over twice the mean size
    gives half of its points to the centre of one of the smallest.
    """
    random = np.random.default_rng(5)
    centres = sample[random.permutation(len(sample))[:lists]].astype(np.float32)
    for step in range(steps):
        near = np.concatenate([distances(sample[i:i + 4096], centres).argmin(1)
                               for i in range(0, len(sample), 4096)])
        sizes = np.bincount(near, minlength=lists)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, sample)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
        if step < steps - 3:
            large = np.flatnonzero(sizes > 2 * len(sample) / lists)
            for full, spare in zip(large, np.argsort(sizes), strict=False):
                own = sample[near == full]
                centres[spare] = own[random.integers(len(own))]
    return centres


@dataclass
class Lists:
    """The centroids, their graph, the largest norm of the vectors, and their usual distance to a centroid.

    One more coordinate gives all vectors the same norm; the largest inner
    product is then the least distance.
    """

    centres: np.ndarray
    graph: np.ndarray
    norm: float
    radius: float = 0.0

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.norm ** 2 - (vectors.astype(np.float64) ** 2).sum(1), 0))
        return np.hstack([vectors, rest[:, None]]).astype(np.float32)

    def as_queries(self, vectors: np.ndarray) -> np.ndarray:
        scale = self.norm / np.linalg.norm(vectors.astype(np.float64), axis=1)
        return np.hstack([vectors * scale[:, None], np.zeros((len(vectors), 1))]).astype(np.float32)

    def walk(self, points: np.ndarray, view: int) -> tuple[np.ndarray, np.ndarray]:
        """The closest centroids found and their distances, nearest first, ``view`` for each point.

        All points walk at once: each step looks at the neighbours of the closest
        centroid not yet looked at, and ends when all in view have been.  Each
        centroid is measured once for a point, and only the views that a closer
        centroid enters are sorted again.
        """
        view, rows = min(view, len(self.centres)), np.arange(len(points))
        starts = np.linspace(0, len(self.centres) - 1, view).astype(int)
        away = distances(points, self.centres[starts])
        order = np.argsort(away, axis=1, kind="stable")
        seen, away = starts[order], np.take_along_axis(away, order, axis=1)
        measured = np.zeros((len(points), len(self.centres)), bool)
        measured[:, starts] = True
        # With all centroids in view there is nothing left to find.
        done = np.full(seen.shape, view == len(self.centres))
        while len(rows := rows[~done[rows].all(axis=1)]):
            at = done[rows].argmin(axis=1)
            done[rows, at] = True
            more = self.graph[seen[rows, at]]
            point, place = np.nonzero(~measured[rows[:, None], more])
            measured[rows[:, None], more] = True
            gaps = self.centres[more[point, place]] - points[rows[point]]
            far = np.full(more.shape, np.inf)
            far[point, place] = np.einsum("ij,ij->i", gaps, gaps)
            closer = (far < away[rows, -1:]).any(axis=1)
            own, more, far = rows[closer], more[closer], far[closer]
            both = np.hstack([away[own], far])
            order = np.argsort(both, axis=1, kind="stable")[:, :view]
            away[own] = np.take_along_axis(both, order, axis=1)
            seen[own] = np.take_along_axis(np.hstack([seen[own], more]), order, axis=1)
            done[own] = np.take_along_axis(np.hstack([done[own], np.zeros(more.shape, bool)]), order, axis=1)
        return seen, np.sqrt(away)

    def within(self, points: np.ndarray, ratio: float, most: int | None = None) -> Iterator[np.ndarray]:
        """For each point, the lists within ``ratio`` of its closest, ``most`` at most.

        A point that happens to lie on a centroid is treated as if at the usual distance.  A walk whose whole view lies within the ratio is repeated with a larger view.
        """
        view = max(VIEW, most or 0)
        near, away = self.walk(points, view)
        while most is None and view < len(self.centres) and (
                away[:, -1] <= ratio * np.maximum(away[:, 0], self.radius)).any():
            view *= 4
            near, away = self.walk(points, view)
        for lists, far in zip(near, away, strict=True):
            yield lists[:most][far[:most] <= ratio * max(far[0], self.radius)]


def fit(vectors: DataFrame, count: int) -> Lists:
    """Fits the lists on a sample of at most ``MOST_LISTS * SAMPLE`` vectors, picked by a hash of their id."""
    lists = int(np.clip(count // LIST_SIZE, 1, MOST_LISTS))
    norm = vectors.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") ** 2))).first()[0]
    sample = vectors.select("vector").orderBy(F.xxhash64("node")).limit(lists * SAMPLE).toArrow()["vector"]
    out = Lists(np.empty(0), np.empty(0), float(norm) ** 0.5)
    points = out.lifted(as_array(sample.combine_chunks()))
    out.centres = balanced_centroids(points, lists)
    out.radius = float(np.median([distances(points[i:i + 512], out.centres).min(axis=1) ** 0.5
                                  for i in range(0, len(points) // 512 * 512, 512)] or [[0.0]]))
    out.graph = np.concatenate([np.argsort(distances(out.centres[i:i + 512], out.centres), axis=1)[:, 1:DEGREE + 1]
                                for i in range(0, lists, 512)])
    return out


def as_array(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def distinct_vectors(embeddings: DataFrame, most: int) -> DataFrame:
    """``node, vector, ids``: each different vector with its ``most`` smallest ids; ``node`` is the least.

    No more copies of one vector can be among a query's ``most`` nearest.
    Vectors that are null, zero or hold null or non-finite components are left
    out, and so are those whose length is not the most common one.
    """
    sound = embeddings.where(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0))
    usual = sound.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    order = Window.partitionBy("embedding").orderBy("vec_id")
    return (sound.where(F.size("embedding") == (usual[0] if usual else 0))
            .select("embedding", "vec_id", F.row_number().over(order).alias("at")).where(F.col("at") <= most)
            .groupBy(F.col("embedding").alias("vector")).agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
            .select(F.col("ids")[0].alias("node"), "vector", "ids"))


def listed(vectors: DataFrame, lists: Lists, queries: bool) -> DataFrame:
    """``list, node, vector``: the vectors in each list, or the queries that read it."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.slice(at, 1024)
                points = as_array(part["vector"])
                chosen = list(lists.within(lists.as_queries(points), READ_RATIO) if queries
                              else lists.within(lists.lifted(points), COPY_RATIO, MOST_COPIES))
                own = part.take(pa.array(np.repeat(np.arange(len(part)), [len(x) for x in chosen])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(chosen), pa.int32()), own["node"], own["vector"]],
                    ["list", "node", "vector"])

    kind = vectors.schema["vector"].dataType.simpleString()
    return vectors.select("node", "vector").mapInArrow(rows, f"list int, node long, vector {kind}")


def nearest(embeddings: DataFrame, is_query: str, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest found to each row that ``is_query`` holds for.

    Scores are inner products of the vectors as given, in double precision; equal
    ones rank by ``vec_id``.  A row is not its own neighbour, its copies are.
    """
    vectors = stored(distinct_vectors(embeddings, k + 1), "vectors")
    asked = stored(
        embeddings.where(is_query).select(F.col("vec_id").alias("query_id"), "embedding")
        .join(vectors.select(F.col("node").alias("query"), "vector"), F.col("embedding") == F.col("vector"))
        .select("query_id", "query", "vector"), "queries")
    count = vectors.count()
    if not count:
        return asked.selectExpr("query_id", "1 AS rank", "query AS vec_id", "0D AS score")
    lists = fit(vectors, count)
    queries = asked.select(F.col("query").alias("node"), "vector").dropDuplicates(["node"])
    # Long lists and lists that many queries read are met in blocks.
    parts = 1 + count * MOST_COPIES // (len(lists.centres) * BLOCK)
    groups = 1 + asked.count() // (len(lists.centres) * BLOCK)
    one_of = lambda n: F.pmod(F.xxhash64("node"), F.lit(n)).cast("int")
    each_of = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    held = listed(vectors, lists, False).select("*", one_of(parts).alias("part"), each_of(groups).alias("group"))
    reads = listed(queries, lists, True).select("*", each_of(parts).alias("part"), one_of(groups).alias("group"))

    def best(reading: pa.Table, holding: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(reading) and len(holding):
            nodes, asks = holding["node"].to_numpy(), reading["node"].to_numpy()
            points = as_array(holding["vector"].combine_chunks()).astype(np.float64)
            wanted = as_array(reading["vector"].combine_chunks()).astype(np.float64)
            for at in range(0, len(asks), 256):
                scores = wanted[at:at + 256] @ points.T
                least = np.partition(scores, max(0, len(nodes) - k - 1), axis=1)[:, max(0, len(nodes) - k - 1)]
                for ask, row, limit in zip(asks[at:at + 256], scores, least, strict=True):
                    top = np.flatnonzero(row >= limit)
                    top = top[np.lexsort((nodes[top], -row[top]))[:k + 1]]
                    found.append((np.full(len(top), ask), nodes[top], row[top]))
        return pa.table(dict(zip(("query", "node", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    keys = ("list", "part", "group")
    found = (reads.groupBy(*keys).cogroup(held.groupBy(*keys))
             .applyInArrow(best, "query long, node long, score double")
             .groupBy("query", "node").agg(F.max("score").alias("score")))
    # A node is the least id of its copies, so no id of a later node can be among the k + 1 nearest.
    in_order = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    leading = found.withColumn("at", F.row_number().over(in_order)).where(F.col("at") <= k + 1).drop("at")
    nearest_first = [F.desc("score"), F.col("vec_id")]
    copies = (leading.join(vectors.select("node", "ids"), "node")
              .select("query", "score", F.explode("ids").alias("vec_id"))
              .withColumn("at", F.row_number().over(Window.partitionBy("query").orderBy(*nearest_first)))
              .where(F.col("at") <= k + 1))
    return (asked.select("query_id", "query").join(copies, "query").where("vec_id != query_id")
            .withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*nearest_first)))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all embeddings."""
    return nearest(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), "vec_id % 20 = 0", 20)
