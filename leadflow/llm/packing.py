"""Pack pieces of token ids into as few sequences as possible by patterns of lengths.

Only the histogram of lengths is needed to plan this, and it has at most as many entries as a sequence
has places. Patterns of two or three lengths that fill a sequence are enumerated, and non-negative least
squares finds how often to repeat each so that together they use up the histogram. What remains after
rounding down is packed best-fit, longest first. Spark then gives every piece its place in the plan.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import read_corpus, stored
from .running import total_before
from .token_pieces import read_vocabulary, token_pieces

#: Token ids in a sequence.
SEQUENCE = 4096
#: Lengths are fitted in steps of this share of a sequence.
STEPS = 256


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 with the least squared difference of ``a @ x`` and ``b``, by active sets."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    tolerance = 1e-9 * max(float(np.abs(b).max(initial=0)), 1.0) * a.shape[0]
    for _ in range(3 * a.shape[0]):
        gain = a.T @ (b - a @ x)
        gain[used] = -np.inf
        best = int(gain.argmax())
        if gain[best] <= tolerance:
            break
        used[best] = True
        while True:
            at = np.flatnonzero(used)
            goal = np.linalg.lstsq(a[:, at], b, rcond=None)[0]
            if (goal > 0).all():
                break
            low = goal <= 0
            step = (x[at][low] / np.maximum(x[at][low] - goal[low], 1e-300)).min()
            x[at] += step * (goal - x[at])
            used[at[x[at] <= 1e-12 * max(x.max(), 1.0)]] = False
            x[~used] = 0
        x[:] = 0
        x[at] = goal
    return x


def _patterns(steps: int, present: np.ndarray) -> np.ndarray:
    """Two or three of the present lengths, in steps, that fill a sequence. Two have a 0 in front."""
    small, large = np.meshgrid(np.arange(steps), np.arange(1, steps), indexing="ij")
    third = steps - small - large
    keep = (small <= large) & (large <= third)
    found = np.stack([small[keep], large[keep], third[keep]], 1)
    known = np.concatenate([[True], present])
    return found[known[found].all(1)]


class _Open:
    """Sequences with the same lengths in them, by the room that they have left."""

    def __init__(self) -> None:
        self.rooms: list[int] = []
        self.by_room: dict[int, list[tuple[list[tuple[int, int]], int]]] = {}

    def add(self, room: int, content: list[tuple[int, int]], count: int) -> None:
        if count:
            if room not in self.by_room:
                insort(self.rooms, room)
                self.by_room[room] = []
            self.by_room[room].append((content, count))

    def tightest(self, length: int) -> tuple[int, list[tuple[int, int]], int] | None:
        at = bisect_left(self.rooms, length)
        if at == len(self.rooms):
            return None
        room = self.rooms[at]
        content, count = self.by_room[room].pop()
        if not self.by_room[room]:
            del self.by_room[room], self.rooms[at]
        return room, content, count


def plan_sequences(lengths: dict[int, int], sequence: int = SEQUENCE, steps: int = STEPS,
                   ) -> list[tuple[list[tuple[int, int]], int]]:
    """Plan sequences for ``lengths`` (how many pieces have each length, from 1 to ``sequence``).

    Returns contents and how many sequences have them; contents are lengths, each with how many pieces of it
    follow one another. Every piece is used once. The plan's size depends on ``sequence``, not on the counts.
    """
    left = {k: n for k, n in lengths.items() if n}
    width = -(-sequence // steps)
    steps = sequence // width
    sequences = _Open()
    stock: list[list[int]] = [[] for _ in range(steps + 2)]
    for length in sorted(left):
        stock[-(-length // width)].append(length)
    have = np.array([sum(left[k] for k in x) for x in stock[1 : steps + 1]], float)
    patterns = _patterns(steps, have > 0)
    if len(patterns):
        use = np.zeros((steps + 1, len(patterns)))
        for k in range(3):
            np.add.at(use, (patterns[:, k], np.arange(len(patterns))), 1)
        repeats = np.floor(non_negative_least_squares(use[1:], have) + 1e-6).astype(int)
        for at in np.argsort(-repeats, kind="stable"):
            count, slots = int(repeats[at]), [int(x) for x in patterns[at] if x]
            while count and all(stock[x] for x in slots):
                own = [stock[x][-1] for x in slots]
                times = min(count, *(left[x] // own.count(x) for x in own))
                if times:
                    sequences.add(sequence - sum(own), [(x, 1) for x in sorted(own, reverse=True)], times)
                    count -= times
                for x in set(own):
                    left[x] -= times * own.count(x)
                    if left[x] < own.count(x):
                        stock[-(-x // width)].remove(x)
    for length in sorted(left, reverse=True):
        count = left[length]
        while count:
            room, content, number = sequences.tightest(length) or (sequence, [], count)
            each = min(room // length, count)
            filled = min(number, count // each)
            sequences.add(room - each * length, [*content, (length, each)], filled)
            if content:
                sequences.add(room, content, number - filled)
            count -= filled * each
    return [x for room in sequences.rooms for x in sequences.by_room[room]]


def pack_pieces(pieces: DataFrame, sequence: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, which have a ``length`` from 1 to ``sequence``.

    ``pieces`` is read several times and should be stored. Each sequence is filled from 0 without gaps. Which
    of the pieces of one length goes where follows the order in which they are stored.
    """
    spark = pieces.sparkSession
    rows = stored(pieces.withColumn("_row", F.monotonically_increasing_id()), "packing-rows")
    counts = {r["length"]: r["count"] for r in rows.groupBy("length").count().collect()}
    runs, taken, number = [], dict.fromkeys(counts, 0), 0
    for content, times in plan_sequences(counts, sequence):
        offset = 0
        for length, each in content:
            runs.append((length, taken[length], taken[length] + each * times, each, number, offset))
            taken[length] += each * times
            offset += each * length
        number += times
    plan = spark.createDataFrame(runs, "length long, _from long, _to long, _each long, _first long, _offset long")
    ranked = total_before(rows.withColumn("_part", F.shiftright("_row", 33)), "length", "_part", ["_row"], F.lit(1), "_rank")
    # one task's rows of a length are in one part; the plan has a few rows for each length
    placed = ranked.join(F.broadcast(plan), "length").where("_rank >= _from and _rank < _to")
    return placed.select(
        *pieces.columns, (F.col("_first") + F.expr("(_rank - _from) div _each")).alias("sequence_id"),
        (F.col("_offset") + (F.col("_rank") - F.col("_from")) % F.col("_each") * F.col("length")).alias("offset"))


def packed_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document goes when the corpus is packed into sequences, with a digest of its ids."""
    pieces = token_pieces(read_corpus(spark, tables, "documents"), read_vocabulary(), SEQUENCE)
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def pack_documents(docs: DataFrame) -> DataFrame:
    """The token ids of ``docs`` with their places in sequences: the packed training data, a row for each piece."""
    return pack_pieces(token_pieces(docs, read_vocabulary(), SEQUENCE))
