"""Links between vectors against a comparison of all pairs."""

import numpy as np

from tutorscope.llm import multi_index


def test_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(multi_index, "SIDE", 40)
    draw = np.random.default_rng(6)
    x = draw.normal(size=(300, 16))
    near = x[:60] + draw.normal(size=(60, 16)) * 0.12
    group = x[7] + draw.normal(size=(80, 16)) * 0.08
    x = np.concatenate([x, near, group, np.repeat(x[9:10], 50, 0)]).astype(np.float32)
    labels = [int(k) for k in draw.integers(0, 2, len(x))]
    rows = [(k, v.tolist(), label) for k, (v, label) in enumerate(zip(x, labels))]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None] * 8, [1.0, 2.0], x[0].tolist()]
    rows += [(1000 + k, v, 0 if k < 6 else None) for k, v in enumerate(odd)]
    got = {r.vec_id: r for r in multi_index.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    assert len(got) == len(rows)
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == labels) & ~np.eye(len(x), dtype=bool)
    wanted = linked.sum(1)
    found = np.array([got[k].n_links for k in range(len(x))])
    assert (found <= wanted).all() and found.sum() >= 0.99 * wanted.sum()
    part = np.arange(len(x))
    while (new := np.minimum(part, np.where(linked, part, len(x)).min(1))).tolist() != part.tolist():
        part = new
    same = [got[k].component_id == part[k] for k in range(len(x))]
    assert np.mean(same) >= 0.99
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())
    assert all((got[1000 + k].n_links, got[1000 + k].kept) == (0, True) for k in range(7))


def test_vectors_of_each_length_are_compared(spark):
    draw = np.random.default_rng(8)
    vectors = [[1.0, 2.0], [1.0, 2.0], [5.0], [5.0], [7.0], [-5.0], [1e-30, 2e-30], [1.0, 2.0, 0.0]]
    for width in (3, 8, 33):
        x = draw.normal(size=(60, width))
        vectors += x.tolist() + (x[:20] * 3 + draw.normal(size=(20, width)) * 0.05).tolist()
    rows = [(k, v, "a") for k, v in enumerate(vectors)]
    got = {r.vec_id: r.n_links for r in multi_index.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")).collect()}
    units = [np.array(v) / np.linalg.norm(v) for v in vectors]
    wanted = [sum(len(u) == len(v) and k != j and u @ v >= 0.98 for j, v in enumerate(units)) for k, u in enumerate(units)]
    assert wanted[:7] == [2, 2, 2, 2, 2, 0, 2]
    assert [got[k] for k in range(8)] == wanted[:8]
    found = sum(got.values())
    assert all(got[k] <= n for k, n in enumerate(wanted)) and found >= 0.98 * sum(wanted)


def test_cells_come_by_distance():
    draw = np.random.default_rng(1)
    a, b = draw.random(9), draw.random(7)
    order = np.argsort((a[:, None] + b).ravel()).tolist()
    assert multi_index.nearest_cells(a, b, 63) == order


def test_empty_table(spark):
    assert multi_index.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
