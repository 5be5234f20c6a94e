"""Hard negatives against a comparison of all rows, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<double>, code string"


def _brute_force(rows):
    usable = [r for r in rows if r[0] is not None and r[1] is not None and r[2] and all(x is not None and np.isfinite(x) for x in r[2])]
    found = set()
    for anchor in usable:
        if anchor[0] % 5:
            continue
        score = lambda r: sum(int(np.floor(256 * x)) * int(np.floor(256 * y)) for x, y in zip(anchor[2], r[2]))
        others = sorted((-score(r), r[0], r[1]) for r in usable if r[0] != anchor[0] and len(r[2]) == len(anchor[2]))
        for place, positive, label in [o for o in others if o[2] == anchor[1]][:5]:
            fits = [o for o in others if o[2] != anchor[1] and -50 * place <= -100 * o[0] <= -95 * place][:3]
            found |= {(anchor[0], positive, n + 1, o[1], -place, -o[0]) for n, o in enumerate(fits)}
    return found


@pytest.mark.parametrize("size, anchor_bytes", [(3, 1 << 20), (70, 20_000)])
def test_negatives_equal_brute_force(spark, monkeypatch, size, anchor_bytes):
    """Close vectors, copies under many ids, opposite and zero ones, other lengths, missing and infinite parts."""
    monkeypatch.setattr(negatives, "ANCHOR_BYTES", anchor_bytes)
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", 7)
    monkeypatch.setattr(negatives, "ROW_BLOCK", 16)
    draw = np.random.default_rng(2)
    centre = draw.standard_normal(size)
    vectors = [(centre + draw.standard_normal(size) * s).tolist() for s in (0.3, 1, 2) for _ in range(60)]
    vectors += [vectors[0]] * 40 + [[-x for x in vectors[1]], [0.0] * size, [1e6] * size, [1.0] * (size + 1), [2.0] * (size + 1)]
    rows = [(i, i % 3, v, "x") for i, v in enumerate(vectors)]
    rows += [(500, None, vectors[0], "x"), (505, 1, None, "x"), (510, 1, [None, *vectors[0][1:]], "x"), (515, 1, [], "x"),
             (520, 1, [float("nan"), *vectors[0][1:]], "x"), (525, 1, [float("-inf"), *vectors[0][1:]], "x"), (None, 1, vectors[0], "x")]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = [tuple(r) for r in negatives.hard_negatives(frame, frame.vec_id % 5 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == _brute_force(rows) and len(got) > 100


def test_without_anchors_or_rows(spark):
    frame = spark.createDataFrame([(1, 1, [1.0], "x")], SCHEMA)
    assert negatives.hard_negatives(frame, frame.vec_id == 2).isEmpty()
    assert negatives.hard_negatives(frame, frame.vec_id == 1).isEmpty()
    assert negatives.hard_negatives(frame.where("false"), frame.vec_id == 1).isEmpty()


def test_intervals_hold_every_score():
    draw = np.random.default_rng(3)
    vectors = np.floor(256 * draw.standard_normal((200, 40)))
    bounds = np.zeros((200, 1), np.int64)
    group = negatives.Anchors(np.arange(200), np.zeros(200), vectors, bounds, bounds, True, 1)
    group.prepare()
    turned = vectors @ negatives._rotation(40)
    along = np.abs(turned).sum(axis=1) / np.sqrt(40)
    left = np.sqrt((vectors ** 2).sum(axis=1) - along ** 2)
    low, high = group.interval(slice(0, 200), negatives._words(turned > 0), along, left)
    score = vectors @ vectors.T
    assert (low <= score).all() and (score <= high).all()
    assert np.median(high - low) < 1.3 * np.median(np.linalg.norm(vectors, axis=1)) ** 2
