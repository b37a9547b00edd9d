"""Mine hard negatives: rows of another label that score high, but not too high, against an anchor.

Every anchor meets every row, a block of anchors with a block of rows in each task. Most pairs are never
scored. Each vector is stored with the mean and the deviation of its segments, and the scores of a pair then
lie between

    sum over segments of  length * (mean * mean' - deviation * deviation')   and the same sum with  +

(by the Cauchy-Schwarz inequality). A block first looks at a few long segments. Rows whose bounds rule them
out go, and what is left is looked at in shorter segments, before the last few are scored. The bounds hold
for every vector, so the result is that of scoring all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .batches import stored

#: Segments of a vector on each level, from coarse to fine.
LEVELS = (4, 16)
#: Rows and anchors in a block at most, about.
BLOCK_ROWS, BLOCK_ANCHORS = 8192, 1024
#: Components are multiplied by this and rounded down, so that scores are whole numbers.
SCALE = 256
#: A score is exact in double precision as long as the products stay below this.
EXACT = 2.0**52


def segment_summaries(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each level the means and deviations of the segments, both times the root of the segment's length."""
    out = []
    for segments in LEVELS:
        edges = np.unique(np.linspace(0, vectors.shape[1], min(segments, vectors.shape[1]) + 1).astype(int))
        length = np.diff(edges)
        total = np.add.reduceat(vectors, edges[:-1], axis=1)
        square = np.add.reduceat((vectors - np.repeat(total / length, length, axis=1)) ** 2, edges[:-1], axis=1)
        out.append((total / np.sqrt(length), np.sqrt(square)))
    return out


def with_summaries(rows: DataFrame) -> DataFrame:
    """``rows`` (``vec_id``, ``label``, ``vector``) with ``summary``, the figures of all levels end to end."""
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch.column("vector"))
                figures = np.concatenate([x for pair in segment_summaries(vectors) for x in pair], axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, _lists(figures)], [*batch.schema.names, "summary"])

    return rows.mapInArrow(run, "vec_id long, label long, vector array<double>, summary array<double>")


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _lists(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), pa.array(values.ravel()))


class Block:
    """Rows in the order of their ids, with their summaries by level."""

    def __init__(self, table: pa.Table) -> None:
        table = table.sort_by("vec_id")
        ids = table.column("vec_id").to_numpy()
        self.keep = np.concatenate([[True], ids[1:] != ids[:-1]])
        self.ids, self.labels = ids[self.keep], table.column("label").to_numpy()[self.keep]
        self.vectors, figures = _matrix(table.column("vector"))[self.keep], _matrix(table.column("summary"))[self.keep]
        self.levels, at = [], 0
        for segments in LEVELS:
            n = min(segments, self.vectors.shape[1])
            self.levels.append((figures[:, at : at + n], figures[:, at + n : at + 2 * n]))
            at += 2 * n
        self.largest = float(np.abs(self.vectors).max(initial=0))

    def bounds(self, level: int, rows: np.ndarray | slice, other: "Block", i: int) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest score that ``rows`` can have with row ``i`` of ``other``."""
        (mean, spread), (own_mean, own_spread) = self.levels[level], other.levels[level]
        middle, reach = mean[rows] @ own_mean[i], spread[rows] @ own_spread[i]
        reach = reach + 1e-9 * (np.abs(middle) + reach) + 1e-6  # what rounding may add
        return middle - reach, middle + reach

    def scores(self, rows: np.ndarray, other: "Block", i: int) -> np.ndarray:
        """Exact inner products."""
        own, vector = self.vectors[rows], other.vectors[i]
        if self.largest * other.largest * len(vector) < EXACT:
            return (own @ vector).astype(np.int64)
        return np.array([sum(int(a) * int(b) for a, b in zip(x, vector)) for x in own], np.int64)


def best_in_windows(block: Block, rows: np.ndarray, anchors: Block, i: int, count: int,
                    windows: list[tuple[float, float]]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window (least and greatest score) the ``count`` highest scores in it among ``rows`` with anchor ``i``.

    ``rows`` rise, so that equal scores come in the order of ids. On each level a row stays if its greatest
    score reaches a window and the least scores of ``count`` rows that are surely inside it. Returns rows and scores.
    """
    for level in range(len(LEVELS)):
        if len(rows) <= count:
            break
        least, greatest = block.bounds(level, rows, anchors, i)
        stays = np.zeros(len(rows), bool)
        for low, high in windows:
            inside = least[(greatest <= high) & (least >= low)]
            floor = max(low, np.partition(inside, -count)[-count]) if len(inside) >= count else low
            stays |= (greatest >= floor) & (least <= high)
        rows = rows[stays]
    score, out = block.scores(rows, anchors, i), []
    order = np.argsort(-score, kind="stable")
    rows, score = rows[order], score[order]
    for low, high in windows:
        first = np.flatnonzero((score >= low) & (score <= high))[:count]
        out.append((rows[first], score[first]))
    return out


def _meet(anchors: DataFrame, rows: DataFrame, run, schema: str) -> DataFrame:
    """Apply ``run`` to each pair of a block of anchors and a block of rows."""
    count = rows.count()
    blocks, groups = -(-count // BLOCK_ROWS) or 1, -(-anchors.count() // BLOCK_ANCHORS) or 1
    own, group = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)), F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(groups))
    anchors = anchors.withColumns({"group": group, "block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>"))})
    rows = rows.withColumns({"group": F.explode(F.sequence(F.lit(0), F.lit(groups - 1)).cast("array<long>")), "block": own})
    return anchors.groupBy("group", "block").cogroup(rows.groupBy("group", "block")).applyInArrow(run, schema)


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
                        least: int = 30, most: int = 90) -> DataFrame:
    """Hard negatives of the rows of ``vectors`` (``vec_id``, ``label``, ``vector``) where ``anchors`` is true.

    The score of two rows is the inner product of their vectors, with each component times ``SCALE`` rounded
    down. An anchor's ``positives`` are the rows of its label with the highest scores. For each of them, the
    ``negatives`` highest rows of other labels whose score is from ``least`` to ``most`` per cent of the positive's
    are returned: ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and ``negative_score``.
    Equal scores are in the order of ids. Rows without an id, a label or a vector, and those with a null or a
    component that is not finite, take no part; all others have vectors of the same length. Of rows with
    the same id one counts. An anchor without positives gives no rows.
    """
    vector = F.col("vector").cast("array<double>")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("vector") > 0))
    whole = F.transform(vector, lambda x: F.floor(x * SCALE).cast("double"))
    rows = stored(with_summaries(usable.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("vector"))),
                  "negative-summaries")
    asked = rows.where(anchors)

    def find_positives(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        if anchors.num_rows and rows.num_rows:
            block, own = Block(rows), Block(anchors)
            of_label = {label: np.flatnonzero(block.labels == label) for label in np.unique(own.labels)}
            for i, anchor in enumerate(own.ids):
                same = of_label[own.labels[i]]
                same = same[block.ids[same] != anchor]
                (found, score), = best_in_windows(block, same, own, i, positives, [(-np.inf, np.inf)])
                out += zip([anchor] * len(found), block.ids[found], score)
        return _table(out, ["anchor_id", "positive_id", "score"])

    top = Window.partitionBy("anchor_id").orderBy(F.col("score").desc(), "positive_id")
    found = _meet(asked, rows, find_positives, "anchor_id long, positive_id long, score long")
    found = found.withColumn("rank", F.row_number().over(top)).where(F.col("rank") <= positives).groupBy("anchor_id").agg(
        F.collect_list(F.struct("positive_id", "score")).alias("positives"))
    asked = stored(asked.join(found, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), "negative-anchors")

    def find_negatives(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        if anchors.num_rows and rows.num_rows:
            block, own = Block(rows), Block(anchors)
            wanted = dict(zip(anchors.column("vec_id").to_pylist(), anchors.column("positives").to_pylist()))
            of_other = {label: np.flatnonzero(block.labels != label) for label in np.unique(own.labels)}
            for i, anchor in enumerate(own.ids):
                ids, scores = zip(*((p["positive_id"], p["score"]) for p in wanted[anchor]))
                windows = [(-(-least * x // 100), most * x // 100) for x in scores]
                best = best_in_windows(block, of_other[own.labels[i]], own, i, negatives, windows)
                for positive, score, (rows, found) in zip(ids, scores, best):
                    out += ((anchor, positive, x, score, y) for x, y in zip(block.ids[rows], found))
        return _table(out, ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    found = _meet(asked, rows, find_negatives,
                  "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    top = Window.partitionBy("anchor_id", "positive_id").orderBy(F.col("negative_score").desc(), "negative_id")
    return found.withColumn("rank", F.row_number().over(top)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.table({name: pa.array(np.array(column, np.int64)) for name, column in zip(names, columns)})
