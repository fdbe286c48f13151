"""Hard negatives against a search of all pairs."""

import math
import random

import numpy as np
import pytest

from postlens.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, score int"


def _brute_force(rows, anchors, positives=5, negatives=10, low=30, high=90, scale=256):
    usable = {}
    for key, vector, label, *_ in rows:
        if None not in (key, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            usable[key] = ([math.floor(scale * float(np.float32(x))) for x in vector], label)
    found = set()
    for anchor, (vector, label) in usable.items():
        if anchor % anchors:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, other)), key, other_label) for key, (other, other_label) in usable.items())
        for score, positive, _ in [s for s in scores if s[2] == label and s[1] != anchor][:positives]:
            fits = [s for s in scores if s[2] != label and low * -score <= 100 * -s[0] <= high * -score][:negatives]
            found |= {(anchor, positive, rank, key, -score, -s) for rank, (s, key, _) in enumerate(fits, 1)}
    return found


def _vectors(n, size, labels, seed, coarse=False):
    draw = random.Random(seed)
    centres = [[draw.gauss(0, 0.3) for _ in range(size)] for _ in range(labels)]
    rows = []
    for key in range(n):
        label = draw.randrange(labels)
        vector = [c + draw.gauss(0, 0.2) for c in centres[draw.randrange(labels)]]
        rows.append((key, [round(x) / 2 for x in vector] if coarse else vector, label, "x", 1))
    return rows


def _mine(spark, rows, anchors):
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return {tuple(r) for r in hard_negatives.mine(table, f"id % {anchors} = 0").collect()}


@pytest.mark.parametrize("n,size,coarse", [(900, 8, False), (700, 3, True)])
def test_hard_negatives_equal_all_pairs(spark, n, size, coarse):
    rows = _vectors(n, size, 4, n, coarse)
    # Odd rows: no label, no vector, null and endless components, a third with one vector, and short vectors.
    rows += [(n, [0.5] * size, None, "", 0), (n + 1, None, 1, "", 0), (n + 2, [None] * size, 1, "", 0), (n + 3, [math.inf] * size, 1, "", 0),
             (n + 4, [math.nan] * size, 1, "", 0), (None, [0.5] * size, 1, "", 0), (n + 5, [0.9], 1, "", 0), (n + 6, [], 2, "", 0), rows[3]]
    rows += [(key, [0.4] * size, key % 4, "", 0) for key in range(n + 10, n + 10 + n // 3)]
    want = _brute_force(rows, 20)
    assert want and _mine(spark, rows, 20) == want


def test_searches_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SEARCHES", 7)
    rows = _vectors(200, 4, 3, 1)
    assert _mine(spark, rows, 10) == _brute_force(rows, 10)


def test_tables_without_anchors_or_positives(spark):
    assert _mine(spark, [], 2) == _mine(spark, [(1, [1.0], 1, "", 0)], 2) == _mine(spark, [(2, [1.0], 1, "", 0), (3, [1.0], 2, "", 0)], 2) == set()


def test_boxes_spare_most_leaves():
    draw = np.random.default_rng(3)
    centres = draw.normal(0, 300, (40, 16))
    vectors = np.floor(np.repeat(centres, 500, axis=0) + draw.normal(0, 5, (20_000, 16)))
    leaves = hard_negatives.pack(vectors)
    assert sorted(np.concatenate(leaves)) == list(range(20_000)) and max(map(len, leaves)) <= hard_negatives.LEAF
    low, high = (np.array([bound(vectors[rows], axis=0) for rows in leaves]) for bound in (np.min, np.max))
    anchor = vectors[0]
    most = np.maximum(anchor, 0) @ high.T + np.minimum(anchor, 0) @ low.T
    tenth = np.sort(vectors @ anchor)[-10]
    assert (most >= tenth).mean() < 0.2


def test_searches_visit_leaves_together():
    draw, visits = np.random.default_rng(4), []
    vectors = np.floor(draw.normal(0, 100, (4000, 16)))
    ids, labels = np.arange(4000), draw.integers(0, 3, 4000)
    n = 400
    wanted = {"search": ids[:n], "id": ids[:n], "label": labels[:n], "vector": vectors[:n], "low": np.full(n, -np.inf), "high": np.full(n, 90_000.0)}

    class Counted(np.ndarray):
        def __matmul__(self, other):
            visits.append(1)
            return np.asarray(self) @ np.asarray(other)

    found = hard_negatives.search(vectors.view(Counted), ids, labels, wanted | {"vector": vectors[:n].view(Counted)}, 5, False)
    scores = vectors[:n] @ vectors.T
    want = [(i, j, int(scores[i, j])) for i in range(n)
            for j in sorted(np.flatnonzero((labels != labels[i]) & (scores[i] <= 90_000)).tolist(), key=lambda j: (-scores[i, j], j))[:5]]
    assert [*zip(*found)] == want
    assert len(visits) < n
