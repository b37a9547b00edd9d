"""Hard negatives against scoring every pair. All vectors are made up for the tests."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from leadflow.llm import hard_negatives


def brute_force(rows, is_anchor, positives=5, negatives=10):
    usable = {}
    for vec_id, label, vector in rows:
        if None not in (vec_id, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            usable[vec_id] = (label, [math.floor(256 * x) for x in vector])
    out = set()
    for anchor, (label, vector) in usable.items():
        if not is_anchor(anchor):
            continue
        score = {i: sum(a * b for a, b in zip(vector, v)) for i, (_, v) in usable.items() if i != anchor}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if usable[i][0] == label][:positives]:
            fit = [i for i in order if usable[i][0] != label and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            out |= {(anchor, p, k + 1, i, score[p], score[i]) for k, i in enumerate(fit[:negatives])}
    return out


@pytest.mark.parametrize("kind", ["clustered", "random", "few", "large"])
def test_negatives_equal_brute_force(spark, monkeypatch, kind):
    """Ties, repeated rows, nulls and values that are not finite; several blocks of rows and of anchors."""
    rng = np.random.default_rng(len(kind))
    count, size = (9, 5) if kind == "few" else (500, 24)
    v = rng.normal(size=(count, size)) * (0.3 if kind == "random" else 0.05)
    if kind != "random":
        v += rng.normal(size=(6, size))[np.arange(count) % 6]
    if kind == "large":
        v *= 2.0**20
    v[count // 2 : count // 2 + 40] = v[0]
    rows = [(i, int(i // 3 % 4), x.tolist()) for i, x in enumerate(v)]
    rows += [(1000, 1, None), (1010, None, v[1].tolist()), (1020, 1, [float("nan")] * size), (1030, 1, [None] + [1.0] * (size - 1)),
             (None, 1, v[1].tolist()), rows[3]]
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 20)
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, label int, vector array<double>, rank string, block int")
    got = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    want = brute_force(rows, lambda i: i % 10 == 0)
    assert {tuple(r) for r in got.collect()} == want
    assert want or kind == "few"
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_bounds_hold_and_finer_segments_are_closer():
    rng = np.random.default_rng(1)
    vectors = np.floor(rng.normal(size=(300, 50)) * 90 + 300 * np.sin(np.arange(50) / 8))
    figures = np.concatenate([x for pair in hard_negatives.segment_summaries(vectors) for x in pair], axis=1)
    block = hard_negatives.Block(pa.table({"vec_id": np.arange(300), "label": np.zeros(300, int),
                                           "vector": list(vectors), "summary": list(figures)}))
    exact, widths = vectors @ vectors[7], []
    for level in range(len(hard_negatives.LEVELS)):
        least, greatest = block.bounds(level, slice(None), block, 7)
        assert (least <= exact).all() and (exact <= greatest).all()
        widths.append((greatest - least).mean())
    assert widths[1] < widths[0]
