import numpy as np
import pandas as pd

from strata.operators.clustering import (PivotGroups, _nearest, _product_distances, _within, dbscan, kmeans, kmeans_costs, silhouette, spanning_links,
                                         valid_vectors)


def _vectors(spark, x, labels=None):
    pdf = pd.DataFrame({"vec_id": np.arange(len(x)), "features": list(x.astype(float))})
    if labels is not None:
        pdf["label"] = labels
    return spark.createDataFrame(pdf)


def test_silhouette_matches_pairwise_definition(spark):
    rng = np.random.default_rng(3)
    x = np.vstack([rng.normal(0, 1, (20, 3)), rng.normal(4, 1, (15, 3)), rng.normal(-4, 1, (1, 3))])
    labels = np.array([0] * 20 + [1] * 15 + [2])
    got = {r["vec_id"]: r for r in silhouette(_vectors(spark, x, labels), "label", block_size=8).collect()}
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    for i in range(len(x)):
        same = labels == labels[i]
        if same.sum() == 1:
            assert got[i]["silhouette"] == 0.0
            continue
        a = d[i, same].sum() / (same.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        assert abs(got[i]["a"] - a) < 1e-9 and abs(got[i]["b"] - b) < 1e-9
        assert abs(got[i]["silhouette"] - (b - a) / max(a, b)) < 1e-9


def _dbscan_brute_force(x, eps, min_pts):
    n = len(x)
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    nb = d <= eps
    core = nb.sum(1) >= min_pts
    comp = np.arange(n)
    changed = True
    while changed:
        changed = False
        for i in range(n):
            if core[i]:
                for j in np.nonzero(nb[i] & core)[0]:
                    if comp[j] > comp[i]:
                        comp[j] = comp[i]
                        changed = True
                    elif comp[i] > comp[j]:
                        comp[i] = comp[j]
                        changed = True
    first = {}
    for i in range(n):
        if core[i]:
            first[comp[i]] = min(first.get(comp[i], n), np.nonzero(nb[i])[0].min())
    roots = sorted(first, key=first.get)
    ids = {r: k for k, r in enumerate(roots)}
    out = []
    for i in range(n):
        if core[i]:
            out.append(ids[comp[i]])
        else:
            near = [ids[comp[j]] for j in np.nonzero(nb[i] & core)[0]]
            out.append(min(near) if near else -1)
    return out, core


def test_dbscan_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    x = np.vstack([rng.normal(0, 0.3, (25, 2)), rng.normal(3, 0.3, (25, 2)), rng.uniform(-6, 9, (10, 2))])
    want, core = _dbscan_brute_force(x, 0.5, 4)
    got = {r["vec_id"]: (r["cluster"], r["is_core"]) for r in dbscan(_vectors(spark, x), 0.5, 4, block_size=16).collect()}
    assert [got[i][0] for i in range(len(x))] == want
    assert [got[i][1] for i in range(len(x))] == list(core)


def test_dbscan_over_many_groups_and_equal_vectors(spark):
    """More rows than a block holds, in clusters of all sizes, with a third of them equal."""
    rng = np.random.default_rng(9)
    x = np.vstack([rng.normal(c, 0.3, (40, 3)) for c in rng.uniform(-8, 8, (8, 3))] + [rng.uniform(-9, 9, (60, 3)), np.full((120, 3), 3.0)])
    x = x[rng.permutation(len(x))].round(3)
    want, core = _dbscan_brute_force(x, 0.6, 4)
    got = {r["vec_id"]: (r["cluster"], r["is_core"]) for r in dbscan(_vectors(spark, x), 0.6, 4, block_size=32).collect()}
    assert [got[i] for i in range(len(x))] == list(zip(want, core))


def test_dbscan_looks_no_further_than_it_must(spark, monkeypatch):
    """In one dense cloud every row finds its neighbours in its own block, and the first rows link all blocks."""
    sent, compare = [], PivotGroups.compare
    monkeypatch.setattr(PivotGroups, "compare", lambda self, rows, *rest: sent.append(rows.count()) or compare(self, rows, *rest))
    x = np.random.default_rng(6).normal(0, 0.1, (400, 8))
    got = dbscan(_vectors(spark, x), 1.6, 4, block_size=100).collect()
    assert {(r["cluster"], r["is_core"]) for r in got} == {(0, True)} and len(got) == 400
    assert max(sent) < 40


def test_pairs_at_the_radius_count_as_within():
    x = np.array([[0.0, 0.0], [0.3, 0.4], [0.6, 0.8], [0.1, 0.7]])
    distance = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    for eps in distance.ravel():
        assert np.array_equal(_within(x, x, eps, pairs=3), distance <= eps)


def test_kmeans_ends_where_no_row_is_nearer_to_another_centre(spark):
    rng = np.random.default_rng(13)
    for case, x in enumerate([rng.integers(0, 6, (300, 3)), np.repeat(np.arange(3.0)[:, None], 4, 0), np.zeros((5, 2))]):
        vectors, counts = np.unique(x.astype(float), axis=0, return_counts=True)
        df = spark.createDataFrame([(v.tolist(), int(n)) for v, n in zip(vectors, counts)], "features array<double>, rows long")
        placed, centres = kmeans(df, 8, case)
        rows = placed.collect()
        found = np.array([r["cluster"] for r in rows])
        own = np.array([r["features"] for r in rows])
        weight = np.array([dict(zip(map(tuple, vectors), counts))[tuple(v)] for v in own])
        assert len(rows) == len(vectors) and set(found) == set(range(min(8, len(vectors)))) and len(centres) == len(set(found))
        for c in set(found):
            assert np.allclose(centres[c], np.average(own[found == c], axis=0, weights=weight[found == c]))
        distance = np.linalg.norm(own[:, None] - centres, axis=2)
        assert (distance[np.arange(len(own)), found] <= distance.min(1) + 1e-9).all()
    assert kmeans(df.where("rows < 0"), 3, 1)[0].count() == 0


def test_spanning_links_connect_the_same():
    rng = np.random.default_rng(10)
    for _ in range(50):
        near = rng.random((12, 9)) < 0.12
        rows, columns = spanning_links(near)
        kept = np.zeros_like(near)
        kept[rows, columns] = True
        assert (near | ~kept).all() and len(rows) < 21

        def reach(cells):
            both = np.eye(21, dtype=int)
            both[:12, 12:], both[12:, :12] = cells, cells.T
            return np.linalg.matrix_power(both, 21) > 0

        assert (reach(near.astype(int)) == reach(kept.astype(int))).all()


def test_valid_vectors_drop_nulls_and_odd_lengths(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, None]), (3, None), (4, [1.0]), (5, [0.0, 0.0])],
                               "vec_id long, embedding array<float>")
    assert sorted(r["vec_id"] for r in valid_vectors(df).collect()) == [1, 5]


def test_distances_from_products_stay_exact_for_close_vectors():
    rng = np.random.default_rng(8)
    x = rng.normal(size=(300, 64)) + 5
    y = np.vstack([x[:50], x[50:100] + 1e-9, x[100:150] + 1e-3, rng.normal(size=(200, 64))])
    expected = np.sqrt(((x[:, None] - y[None]) ** 2).sum(-1))
    assert np.allclose(_product_distances(x, y, pairs=7), expected, rtol=1e-9, atol=0)


def test_silhouettes_of_many_vectors(spark):
    n = 40_000  # 1.6 billion pairs
    angle = np.arange(n) * 2 * np.pi / n
    x = np.zeros((n, 64))
    x[:, 0], x[:, 1], x[:, 2] = np.cos(angle), np.sin(angle), np.arange(n) % 2 * 3
    rows = silhouette(_vectors(spark, x, np.arange(n) % 2), "label").toPandas()
    # the mean chord of a unit circle is 4 / pi; the two circles lie 3 apart
    between = np.sqrt(9 + 2 - 2 * np.cos(angle)).mean()
    assert np.allclose(rows["a"], 4 / np.pi, rtol=1e-4) and np.allclose(rows["b"], between, rtol=1e-4)


def test_nearest_centre_of_rows_between_two():
    x = np.array([[1e6 + 1, 0.0], [1e6, 0.0], [1e6 + 0.4, 0.0]])
    centres = np.array([[1e6 + 2, 0.0], [1e6, 0.0], [1e6 + 2, 0.0]])
    assert _nearest(x, centres).tolist() == [0, 1, 1]  # the first of equally near ones


def test_kmeans_of_several_sizes_shares_its_passes(spark, monkeypatch):
    from strata.operators import clustering
    passes, sums = [], clustering.member_sums
    monkeypatch.setattr(clustering, "member_sums", lambda blocks, models: passes.append(len(models)) or sums(blocks, models))
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 3)) + 6 * rng.integers(0, 3, (300, 1))
    starts = [x[:k] for k in (2, 3, 5)]
    got = kmeans_costs(spark.createDataFrame(pd.DataFrame({"features": x.tolist()})), starts, 300)
    expected, rounds = [], []
    for centres in starts:
        before, n = None, 0
        while True:
            near, n = ((x[:, None] - centres) ** 2).sum(2).argmin(1), n + 1
            if before is not None and (near == before).all():
                break
            centres, before = np.array([x[near == c].mean(0) for c in range(len(centres))]), near
        expected.append(((x - centres[near]) ** 2).sum())
        rounds.append(n)
    assert np.allclose(got, expected) and len(passes) == max(rounds)
