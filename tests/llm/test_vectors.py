"""Linked vectors against all pairs."""

import numpy as np

from framewatch.llm import vectors


def made_up(seed=0, dims=12):
    rng = np.random.default_rng(seed)
    rows = []
    for _ in range(40):
        centre = rng.normal(size=dims)
        rows += [(centre + rng.normal(size=dims) * s).tolist() for s in rng.uniform(0, 0.35, rng.integers(1, 12))]
    rows += [rows[3]] * 5 + [(np.array(rows[3]) * 1e200).tolist(), [0.0] * dims, None, [], [float("nan")] * dims, [1.0, None] + [0.0] * (dims - 2), [1.0], [2.0]]
    return rows


def plain(rows, cosine, dims=12):
    ok = [r is not None and len(r) > 0 and None not in r and np.isfinite(r).all() and np.any(r) for r in rows]
    x = np.array([np.pad(np.array(r, float) / np.abs(r).max(), (0, dims - len(r))) if k else np.zeros(dims) for r, k in zip(rows, ok)])
    n = np.linalg.norm(x, axis=1)
    near = (x @ x.T / np.maximum(np.outer(n, n), 1e-300) >= cosine) & np.outer(ok, ok)
    label = np.arange(len(rows))
    while True:
        new = np.where(near, label[None, :], len(rows)).min(1, initial=len(rows))
        new = np.minimum(new, label)
        if (new == label).all():
            return [max(0, int(s) - 1) if k else 0 for s, k in zip(near.sum(1), ok)], label.tolist()
        label = new


def test_equals_all_pairs(spark, monkeypatch):
    rows = made_up()
    table = spark.createDataFrame([(i, r, "clash") for i, r in enumerate(rows)], "vec_id long, embedding array<double>, key string")
    want = plain(rows, 0.9)
    for block, leaf in ((4096, 512), (20, 3)):
        monkeypatch.setattr(vectors, "BLOCK", block)
        monkeypatch.setattr(vectors, "_LEAF", leaf)
        got = {r.id: r for r in vectors.linked_vectors(table).collect()}
        assert [got[i].n_links for i in range(len(rows))] == want[0]
        assert [got[i].component_id for i in range(len(rows))] == want[1]


def test_distant_blocks_are_skipped():
    boxes = np.array([[i, i + 0.5] for i in range(50)], float)
    assert vectors.partners(boxes, 7, 0.6) == [7, 8] and vectors.partners(boxes, 49, 0.6) == [49]


def test_empty_and_unusable(spark):
    table = spark.createDataFrame([(1, None), (None, [0.0])], "vec_id long, embedding array<double>")
    assert sorted(map(str, vectors.linked_vectors(table).collect())) == sorted(["Row(id=1, n_links=0, component_id=1)", "Row(id=None, n_links=0, component_id=None)"])
    assert vectors.linked_vectors(table.limit(0)).count() == 0
