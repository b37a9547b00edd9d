"""Nearest neighbours by shifted space-filling curves.

Each curve is a Hilbert order of the vectors after a random projection and a random shift, cut by quantiles
into ranges of equal size. A query looks at the ranges around its own place on every curve, computes exact
distances there, and the results of all curves are merged. Vectors that are near each other are often near
on some curve, though not on each. How far a query has to look depends on the vectors: it is measured on a
few queries whose true neighbours are found first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .batches import read_corpus, stored

#: Curves, projected dimensions, and bits of each.
CURVES, AXES, BITS = 4, 6, 7
#: Vectors in a range at most, about, and the least number of ranges on a curve.
RANGE_ROWS, LEAST_RANGES = 8192, 64
#: Queries that one task compares with a range at most, about.
QUERY_ROWS = 8192
#: The share of true neighbours to find, and the queries at most that the window is measured on.
RECALL, SAMPLE = 0.95, 128


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of points with whole coordinates below ``2**bits``; a row for each point."""
    x = [c.astype(np.int64) for c in points.T]
    for level in range(bits - 1, 0, -1):
        high, below = 1 << level, (1 << level) - 1
        for i in range(len(x)):
            turn = (x[i] & high) > 0
            swap = np.where(turn, 0, (x[0] ^ x[i]) & below)
            x[0] = np.where(turn, x[0] ^ below, x[0] ^ swap)
            x[i] = x[i] ^ swap if i else x[0]
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for c in x:
            key = key << 1 | ((c ^ flip) >> level & 1)
    return key


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def with_keys(vectors: DataFrame, curves: int) -> DataFrame:
    """``vec_id``, ``vector`` and ``keys``, its place on each curve. Later digits order equal places by id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            v = _matrix(batch.column("vector"))
            v /= np.linalg.norm(v, axis=1, keepdims=True)
            random, keys = np.random.default_rng(11), []
            for _ in range(curves):
                axes = np.linalg.qr(random.normal(size=(v.shape[1], min(AXES, v.shape[1]))))[0]
                places = v @ axes * np.sqrt(v.shape[1]) / 8 + 0.5 + random.uniform(-0.1, 0.1, axes.shape[1])
                cells = np.clip(places * 2**BITS, 0, 2**BITS - 1).astype(np.int64)
                keys.append(hilbert_keys(cells, BITS).astype(float))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(v) + 1) * curves, pa.int32()),
                                             pa.array(np.stack(keys, 1).ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("vector"), lists],
                                             ["vec_id", "vector", "keys"])

    return vectors.mapInArrow(run, "vec_id long, vector array<double>, keys array<double>")


def _search(own: np.ndarray, q: np.ndarray, ids: np.ndarray, v: np.ndarray, count: int) -> pa.Table:
    """The ``count`` nearest of the rows (``ids`` in rising order, ``v``) for each query (``own``, ``q``), itself left out."""
    out, norms = [], (v * v).sum(1)
    for i in range(len(q) if len(v) else 0):
        rough = norms - 2 * (v @ q[i])
        rough[ids == own[i]] = np.inf
        limit = np.partition(rough, min(count, len(rough)) - 1)[min(count, len(rough)) - 1]
        near = np.flatnonzero((rough <= limit + 1e-9 * (1 + abs(limit))) & (ids != own[i]))
        score = np.sqrt(((v[near] - q[i]) ** 2).sum(1))
        best = np.argsort(score, kind="stable")[:count]
        out += zip([own[i]] * len(best), ids[near[best]], score[best])
    query, found, score = zip(*out) if out else ((), (), ())
    return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(found, pa.int64()),
                     "score": pa.array(score, pa.float64())})


_FOUND = "query_id long, vec_id long, score double"


def _best(found: DataFrame, count: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")).withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def needed_reach(rows: DataFrame, queries: Column, count: int, curves: int, recall: float) -> int:
    """How many ranges to each side a query has to look at on every curve to find that share of its neighbours.

    ``rows`` has ``vec_id``, ``vector`` and the range on each curve, ``r0`` and so on. Up to ``SAMPLE`` queries, the first by
    a hash of the id, are compared with all rows. A neighbour is found if it is near enough on any curve.
    """
    asked = rows.where(queries).orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vec_id", "vector").toArrow()
    if not asked.num_rows:
        return 0
    own, q = asked.column("vec_id").to_numpy(), _matrix(asked.column("vector").combine_chunks())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                batch = batch.sort_by("vec_id")
                yield from _search(own, q, batch.column("vec_id").to_numpy(), _matrix(batch.column("vector")), count).to_batches()

    true = _best(rows.select("vec_id", "vector").mapInArrow(compare, _FOUND), count)
    places = [f"r{i}" for i in range(curves)]
    ends = rows.select("vec_id", F.array(*places).alias("at"))
    pairs = true.join(ends, "vec_id").join(ends.select(F.col("vec_id").alias("query_id"), F.col("at").alias("from")), "query_id")
    apart = F.array_min(F.zip_with("at", "from", lambda a, b: F.abs(a - b)))
    steps = [r[0] for r in pairs.select(apart).collect()]  # SAMPLE * count numbers at most
    return int(np.quantile(steps, recall, method="higher")) if steps else 0


def nearest(vectors: DataFrame, queries: Column, count: int = 10, curves: int = CURVES, recall: float = RECALL) -> DataFrame:
    """The ``count`` nearest rows found for each row of ``vectors`` (``vec_id``, ``vector``) where ``queries`` is true.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean distance in double precision; ties go
    to the smaller id. About ``recall`` of the true neighbours are found. A row is not its own neighbour. Vectors that are null or zero, or hold a null or a
    value that is not finite, take no part, nor do rows without an id. All others must have the same length. Of
    rows with the same id and distance, one counts.
    """
    vector = F.col("vector").cast("array<double>")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    usable = F.col("vec_id").isNotNull() & finite & F.exists(vector, lambda x: x != 0)
    rows = stored(with_keys(vectors.where(usable).select("vec_id", vector.alias("vector")), curves), "nearest-keys")
    bounds = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if(queries).alias("queries"),
                      F.min("vec_id").alias("low"), F.max("vec_id").alias("high")).first()
    ranges = max(LEAST_RANGES, -(-bounds["rows"] // RANGE_ROWS))
    spread = float((bounds["high"] or 0) - (bounds["low"] or 0) + 1)
    own = (F.col("vec_id") - (bounds["low"] or 0)) / spread
    places = [(F.col("keys")[i] + own).alias(f"p{i}") for i in range(curves)]
    names = [f"{kind}{i}" for kind in "pk" for i in range(curves)]
    rows = rows.select("vec_id", "vector", *places, *(F.col("keys")[i].alias(f"k{i}") for i in range(curves)))
    cuts = rows.approxQuantile(names[:curves], [i / ranges for i in range(1, ranges)], 0.1 / ranges)
    splits = [[-float("inf"), *sorted(set(cut)), float("inf")] for cut in cuts]
    if min(map(len, splits)) > 2:
        bucketizer = Bucketizer(splitsArray=splits * 2, inputCols=names, outputCols=[f"{x}_range" for x in names])
        rows = bucketizer.transform(rows)
    else:
        rows = rows.withColumns({f"{x}_range": F.lit(0) for x in names})
    rows = stored(rows.select("vec_id", "vector", *(F.col(f"p{i}_range").cast("int").alias(f"r{i}") for i in range(curves)),
                              *(F.col(f"k{i}_range").cast("int").alias(f"f{i}") for i in range(curves))), "nearest-ranges")
    on_curves = rows.select("vec_id", "vector", F.explode(F.array(*(F.struct(
        F.lit(i).alias("curve"), F.col(f"r{i}").alias("range"), F.col(f"f{i}").alias("first"))
        for i in range(curves)))).alias("at")).select("vec_id", "vector", "at.*")
    # in a small table, the window is widened until it holds the row itself and enough others on either side
    reach = max(needed_reach(rows, queries, count, curves, recall), -(-(count + 1) * ranges // max(bounds["rows"], 1)))
    # equal vectors are in order of their ids, so the smallest ids are where their common place begins
    looks = F.array_distinct(F.concat(
        F.sequence(F.greatest(F.col("range") - reach, F.lit(0)), F.least(F.col("range") + reach, F.lit(ranges - 1))),
        F.array("first", F.least(F.col("first") + 1, F.lit(ranges - 1)))))
    blocks = max(1, -(-bounds["queries"] // QUERY_ROWS))
    asked = on_curves.where(queries).select(
        "curve", F.explode(looks).alias("range"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"),
        "vec_id", "vector")
    searched = on_curves.select(
        "curve", "range", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "vec_id", "vector")

    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        sides = [x for t in (queries, rows) for x in (
            t.column("vec_id").to_numpy(), _matrix(t.column("vector").combine_chunks()) if t.num_rows else np.zeros((0, 1)))]
        return _search(*sides, count)

    found = asked.groupBy("curve", "range", "block").cogroup(searched.groupBy("curve", "range", "block")).applyInArrow(
        search, _FOUND)
    return _best(found, count)


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = read_corpus(spark, tables, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest(vectors, F.col("vec_id") % 100 == 0)
