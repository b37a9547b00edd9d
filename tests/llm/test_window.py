"""The window of the neighbour search follows from the vectors. All vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadflow.llm import nearest


@pytest.mark.parametrize("clusters,least,most", [(120, 0, 0.15), (0, 0.3, 2.5)])
def test_clustered_vectors_need_few_comparisons(spark, monkeypatch, clusters, least, most):
    """Clustered vectors are searched in a small part of the table; those without structure nearly everywhere."""
    rng, reach = np.random.default_rng(2), []
    v = rng.normal(size=(6000, 32)) * (0.1 if clusters else 1)
    if clusters:
        v += rng.normal(size=(clusters, 32))[rng.integers(0, clusters, 6000)]
    measure = nearest.needed_reach
    monkeypatch.setattr(nearest, "needed_reach", lambda *a: reach.append(measure(*a)) or reach[-1])
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, vector array<double>")
    got = {}
    for r in nearest.nearest(table, F.col("vec_id") % 100 == 0).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    hits = 0
    for q, found in got.items():
        far = ((v - v[q]) ** 2).sum(1)
        far[q] = np.inf
        hits += len(found & set(np.argsort(far)[:10].tolist()))
    assert len(got) == 60 and hits >= 0.9 * 600
    assert least <= nearest.CURVES * (2 * reach[0] + 1) / nearest.LEAST_RANGES <= most
