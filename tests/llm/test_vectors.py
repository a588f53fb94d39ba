"""Nearest neighbours against brute force."""

import numpy as np

from epiclime.llm import nearest


def test_recall_order_and_odd_vectors(spark):
    random = np.random.default_rng(1)
    vectors = random.normal(size=(1500, 16)).astype("float32")
    vectors[100:140] = vectors[0]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2020, []), (2040, [0.0] * 16), (2060, [float("nan")] * 16), (2080, [None] * 16), (2100, [1.0])]
    got = nearest.nearest(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), "vec_id % 20 = 0", 20)
    found = {}
    for r in got.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert set(found) == set(range(0, 1500, 20))
    exact, hits = vectors.astype(float), 0
    for query, ids in found.items():
        scores = exact @ exact[query]
        scores[query] = -np.inf
        hits += len(set(ids) & set(np.lexsort((np.arange(1500), -scores))[:20].tolist()))
        assert len(ids) == 20 and query not in ids
    assert hits >= 0.9 * 20 * len(found)
    copies = [i for i in found[0] if 100 <= i < 140]  # equal scores, so the smallest ids come first
    assert copies and copies == list(range(100, 100 + len(copies)))


def test_a_walk_measures_each_centroid_once_and_stops_when_all_are_in_view():
    random = np.random.default_rng(2)
    centres, points = random.normal(size=(120, 8)), random.normal(size=(40, 8)).astype("float32")
    graph = np.argsort(nearest.distances(centres, centres), axis=1)[:, 1:7]
    seen, away = nearest.Lists(centres, graph, 1.0).walk(points, 10)
    for point, ids, far in zip(points, seen, away, strict=True):
        gaps = ((centres - point) ** 2).sum(1)
        view, looked = {int(i) for i in np.linspace(0, 119, 10).astype(int)}, set()
        while view - looked:
            at = min(view - looked, key=gaps.__getitem__)
            looked.add(at)
            view = set(sorted(view | set(graph[at].tolist()), key=gaps.__getitem__)[:10])
        assert ids.tolist() == sorted(view, key=gaps.__getitem__)
        assert np.allclose(far, np.sqrt(gaps[ids]))
    # With all centroids in view no neighbour is looked at, so no graph is needed.
    seen, _ = nearest.Lists(centres, None, 1.0).walk(points, 500)
    assert (seen == np.argsort(nearest.distances(points, centres), axis=1)).all()


def test_repeated_ids_and_an_empty_table(spark):
    schema = "vec_id long, embedding array<float>"
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.0, 1.0])]
    got = nearest.nearest(spark.createDataFrame(rows, schema), "vec_id = 0", 2).collect()
    assert {(r.query_id, r.vec_id) for r in got} <= {(0, 1), (0, 2)}
    assert nearest.nearest(spark.createDataFrame([], schema), "vec_id = 0", 2).count() == 0
