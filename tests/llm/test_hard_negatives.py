"""Hard negatives against brute force over made-up vectors, and the parts that choose what to read."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np

from sellerscope.llm.hard_negatives import hard_negatives, hilbert_keys, score_bounds

COLUMNS = "vec_id long, embedding array<float>, label int, pack string, block string"


def clustered(rng: random.Random, count: int) -> list[tuple]:
    """Vectors around a few centres, with equal and repeated ones, and rows that take no part."""
    centres = [[rng.uniform(-3, 3) for _ in range(6)] for _ in range(8)]
    rows = []
    for i in range(count):
        c = rng.randrange(8)
        vector = [round(x + rng.gauss(0, 0.3), 2) for x in centres[c]]
        rows.append((i, vector, 7 if rng.random() < 0.3 else c, "p", "b"))
    rows += [(count + i, rows[4][1], i % 2, "p", "b") for i in range(40)]
    rows += [(9000, None, 1, "", ""), (9010, [1.0, None, 1.0], 1, "", ""), (9020, [math.nan], 1, "", ""), (9030, [math.inf] * 6, 1, "", ""),
             (9040, [1.0] * 6, None, "", ""), (9050, [], 1, "", ""), (9060, [2.0, -1.0], 2, "", ""), (None, [9.0] * 6, 2, "", "")]
    return rows


def brute_force(rows: list[tuple], per_anchor: int, per_positive: int) -> list[tuple]:
    kept = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows
            if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for anchor, a, label in kept:
        if anchor % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v, strict=False)), i, other) for i, v, other in kept)
        for p, positive, _ in [r for r in scored if r[2] == label and r[1] != anchor][:per_anchor]:
            near = [(n, i) for n, i, other in scored if other != label and -80 * p <= -100 * n <= -100 * p][:per_positive]
            found += [(anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(near, 1)]
    return sorted(found)


def test_matches_brute_force(spark):
    rows = clustered(random.Random(8), 600)
    rows = [(i, v and [None if x is None else float(np.float32(x)) for x in v], *rest) for i, v, *rest in rows]
    got = hard_negatives(spark.createDataFrame(rows, COLUMNS).repartition(3), "vec_id % 10 = 0", positives=3, negatives=4)
    want = brute_force(rows, 3, 4)
    assert len(want) > 100
    assert sorted(map(tuple, got.collect())) == want


def test_rows_with_one_id_are_no_positives_of_each_other(spark):
    rows = [(0, [1.0, 0.0], 1)] * 9 + [(1, [0.9, 0.0], 1), (2, [0.8, 0.0], 2)]
    got = hard_negatives(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), "vec_id = 0", positives=1)
    assert {tuple(r)[:4] for r in got.collect()} == {(0, 1, 1, 2)} and got.count() == 9


def test_no_vectors(spark):
    assert hard_negatives(spark.createDataFrame([], COLUMNS), "vec_id % 10 = 0").count() == 0


def test_neighbours_on_the_curve_are_neighbours_in_space():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_bounds_hold_every_score_and_shut_out_far_blocks():
    rng = np.random.default_rng(1)
    anchors = rng.integers(-500, 500, (20, 6))
    blocks = [rng.integers(-50, 50, (30, 6)) + centre for centre in rng.integers(-500, 500, (10, 6))]
    least, most = score_bounds(anchors, np.array([b.min(axis=0) for b in blocks]), np.array([b.max(axis=0) for b in blocks]))
    for i, block in enumerate(blocks):
        scores = anchors @ block.T
        assert (scores >= least[:, i, None]).all() and (scores <= most[:, i, None]).all()
    assert (most.min(axis=1) < least.max(axis=1)).all()
