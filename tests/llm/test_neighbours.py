import numpy as np
import pytest

from medlake.llm import neighbours


def brute(rows, limit):
    good = {}
    for n, (i, v) in enumerate(rows):
        if i is not None and v and None not in v and np.isfinite(v).all() and any(v):
            v = np.array(v) / np.abs(v).max()
            good[n] = v / np.linalg.norm(v)
    near = {n: [m for m in good if m != n and len(good[m]) == len(good[n]) and good[n] @ good[m] >= limit]
            for n in good}
    out = []
    for n, (i, _) in enumerate(rows):
        seen, todo = {n}, [n]
        while todo:
            for m in near.get(todo.pop(), ()):
                if m not in seen:
                    seen.add(m)
                    todo.append(m)
        low = min((rows[m][0] for m in seen if i is not None), default=None)
        out.append((i, None if i is None else len(near.get(n, ())), low, None if i is None else i == low))
    return sorted(out, key=str)


@pytest.mark.parametrize("block", [2048, 20])
def test_links_and_groups_equal_all_pairs(table, monkeypatch, block):
    monkeypatch.setattr(neighbours, "BLOCK", block)
    rng = np.random.default_rng(1)
    points = rng.normal(size=(60, 8))
    points = np.concatenate([points, points[:30] + rng.normal(size=(30, 8)) * 0.25, points[:1] * [[2.0]] * 3,
                             points[1] + rng.normal(size=(40, 8)) * 0.2])
    rows = [(i * 3, p.tolist()) for i, p in enumerate(points)]
    rows += [(1, None), (2, []), (4, [0.0] * 8), (5, [1.0, None]), (7, [float("nan")] * 8), (8, [1.0, 0.0]),
             (10, [2.0, 0.1]), (None, rows[0][1]), (11, rows[0][1]), (13, rows[0][1]), (14, [1e300] * 8),
             (16, [1e-300] * 8)]
    got = neighbours.near_vectors(table(rows, "vec_id long, embedding array<double>"), 0.9).collect()
    assert sorted((tuple(r) for r in got), key=str) == brute(rows, 0.9)


def test_far_apart_clusters_do_not_meet(table, monkeypatch):
    rng = np.random.default_rng(2)
    centres = np.eye(40)[:20]
    rows = [(i, c.tolist()) for i, c in enumerate(np.repeat(centres, 30, axis=0) + rng.normal(size=(600, 40)) * 0.02)]
    nodes = table([(i, 1, v) for i, v in rows], "node long, copies long, embedding array<double>")
    _, meet = neighbours._top_nodes(nodes, 40, 0.9, 30)
    assert len(meet) == 20  # each cluster with itself alone, out of 210 pairs
    monkeypatch.setattr(neighbours, "BLOCK", 30)
    got = neighbours.near_vectors(table(rows, "vec_id long, embedding array<double>"), 0.9).collect()
    assert {(r.vec_id, r.n_links, r.component_id) for r in got} == {(i, 29, i - i % 30) for i in range(600)}


def test_no_vectors(table):
    assert neighbours.near_vectors(table([], "vec_id long, embedding array<float>")).collect() == []
    rows = [(1, None), (2, [0.0])]
    got = neighbours.near_vectors(table(rows, "vec_id long, embedding array<float>")).collect()
    assert sorted(tuple(r) for r in got) == [(1, 0, 1, True), (2, 0, 2, True)]
