"""Links and components against all cosines. All vectors are made up."""

import numpy as np

from vitrine.llm import vector_duplicates
from vitrine.llm.vector_duplicates import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, kept string"


def exact(rows):
    data = np.array([v for _, v, _, _ in rows], np.float32).astype(float)
    data /= np.sqrt((data**2).sum(axis=1))[:, None]
    labels = np.array([label for _, _, label, _ in rows])
    linked = (data @ data.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    root = np.arange(len(rows))
    while True:
        new = np.where(linked, root, len(rows)).min(axis=1, initial=len(rows))
        new = np.minimum(new, root)
        if (new == root).all():
            return linked.sum(axis=1), root
        root = new


def test_links_and_components(spark, monkeypatch):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(1200, 32))
    near = base[:150] + rng.normal(size=(150, 32)) * 0.1
    dense = base[5] + rng.normal(size=(700, 32)) * 0.08
    data = np.concatenate([base, near, dense, near[:30], near[:30] * 2])
    labels = [*(i % 3 for i in range(1200)), *(i % 3 for i in range(150)), *[2] * 700, *(i % 3 for i in range(30)), *(i % 3 for i in range(30))]
    rows = [(i, v.tolist(), label, "x") for i, (v, label) in enumerate(zip(data, labels))]
    odd = [(9001, None, 1, "x"), (9002, [0.0] * 32, 1, "x"), (9003, [float("nan")] * 32, 1, "x"), (9004, rows[0][1], None, None), (9005, [None] * 32, 1, "x")]
    got = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows + odd, SCHEMA)).collect()}
    assert len(got) == len(rows) + len(odd)
    links, root = exact(rows)
    right = sum(got[i].n_links == links[i] and got[i].component_id == root[i] for i in range(len(rows)))
    assert right >= 0.98 * len(rows)
    assert all(got[i].n_links <= links[i] for i in range(len(rows)))
    assert all(tuple(got[i[0]])[1:] == (0, i[0], True) for i in odd)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_repeated_rows_and_empty_table(spark):
    rows = [(3, [1.0, 0.0], 1, None), (3, [1.0, 0.0], 1, None), (4, [1.0, 0.0], 1, None), (5, [1.0, 0.0], 2, None)]
    got = sorted(tuple(r) for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [(3, 1, 3, True), (3, 1, 3, True), (4, 1, 3, False), (5, 0, 5, True)]
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_large_tight_group_is_one_component(spark, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "AUDIT", 0)  # the sample's own links would join the group
    rng = np.random.default_rng(3)
    data = rng.normal(size=32) + rng.normal(size=(1500, 32)) * 0.01
    rows = [(i, v.tolist(), 1, "x") for i, v in enumerate(data)]
    got = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.n_links, r.component_id) for r in got} == {(1499, 0)}


def test_small_labels_beside_a_large_one(spark, monkeypatch):
    for name, value in {"AUDIT": 0, "SIDE": 16, "PLANES": 1}.items():
        monkeypatch.setattr(vector_duplicates, name, value)
    rng = np.random.default_rng(4)
    base = rng.normal(size=(160, 32))
    data = np.concatenate([base, base + rng.normal(size=(160, 32)) * 0.15, rng.normal(size=(4000, 32))])
    rows = [(i, v.tolist(), i % 20 if i < 320 else 99, "x") for i, v in enumerate(data)]
    got = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    links, root = exact(rows)
    assert sum(links[:320]) > 200
    assert [(got[i].n_links, got[i].component_id) for i in range(320)] == list(zip(links[:320], root[:320]))


def test_large_group_does_not_hide_missed_pairs(spark, monkeypatch):
    for name, value in {"SIDE": 4, "PLANES": 1, "LIST": 2, "PASSED": 1}.items():
        monkeypatch.setattr(vector_duplicates, name, value)
    rng = np.random.default_rng(5)
    base = rng.normal(size=(300, 64))
    group = rng.normal(size=64) + rng.normal(size=(500, 64)) * 0.01
    data = np.concatenate([base, base + rng.normal(size=(300, 64)) * 0.15, group, rng.normal(size=(1500, 64))])
    rows = [(i, v.tolist(), 1, "x") for i, v in enumerate(data)]
    got = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    links, _ = exact(rows)
    assert sum(got[i].n_links for i in range(600)) >= 0.95 * sum(links[:600])
