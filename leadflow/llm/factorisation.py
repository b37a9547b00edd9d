"""Judge the quality of texts by a factorisation machine.

The inputs are the hashed words of a text, figures of its structure, and its recorded length. The machine
has a weight for each and one for each pair, and the pairs' weights are products of short vectors. With the
identity  sum over pairs <v_i, v_j> x_i x_j = (|sum v_i x_i|^2 - sum |v_i|^2 x_i^2) / 2  a text is scored in
time linear in its words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import add_columns, read_corpus
from .labelled import SAMPLE, held_out, sample_labels
from .words import LOWER, find_words, grouped

#: Hashed words, and the length of each input's vector.
BUCKETS, FACTORS = 1 << 14, 6
STRUCTURE = ("log words", "letters per word", "upper case", "digits", "punctuation", "not ASCII", "lines per word",
             "distinct words", "most frequent word", "log recorded length")
EPOCHS, BATCH, STEP, DECAY = 12, 64, 0.02, 1e-4

_CLASS = np.zeros((4, 256), bool)
_CLASS[0, 65:91] = _CLASS[1, 48:58] = True
_CLASS[2, [i for i in range(33, 127) if not chr(i).isalnum()]] = _CLASS[3, 128:] = True


def describe(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each text: the edges of its words' buckets, those buckets, their shares of the text, and its structure."""
    words = find_words(batch.column("text"), LOWER)
    data = find_words(batch.column("text")).data
    n = words.texts
    packed = words.text.astype(np.uint64) << np.uint64(32) | words.hash >> np.uint64(50)
    keys, _, group = grouped(packed)
    count = np.bincount(group, minlength=len(keys)).astype(float)
    owner = (keys >> np.uint64(32)).astype(int)
    edges = np.searchsorted(owner, np.arange(n + 1))
    total = np.maximum(np.bincount(words.text, minlength=n), 1)
    norm = np.sqrt(np.maximum(np.bincount(owner, count * count, n), 1))
    most = np.zeros(n)
    np.maximum.at(most, owner, count)

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[words.edges])

    size = np.maximum(np.diff(words.edges), 1)
    recorded = np.nan_to_num(batch.column("n_chars").to_numpy(zero_copy_only=False).astype(float), nan=0.0)
    structure = np.stack([
        np.log1p(total), np.minimum((size - total) / total, 30), *(per_text(c[data]) / size for c in _CLASS),
        per_text(data == 10) / total, np.diff(edges) / total, most / total, np.log1p(np.maximum(recorded, 0))], 1)
    return edges, (keys & np.uint64(BUCKETS - 1)).astype(int), count / norm[owner], structure


@dataclass
class Machine:
    """Weights and vectors of the inputs: first the buckets, then the figures of structure."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray

    def inputs(self, structure: np.ndarray) -> np.ndarray:
        return np.clip((structure - self.mean) / self.spread, -4, 4) / 2

    def score(self, edges: np.ndarray, bucket: np.ndarray, share: np.ndarray, structure: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each text."""
        n = len(edges) - 1
        owner = np.repeat(np.arange(n), np.diff(edges))
        x = self.inputs(structure)
        linear = self.bias + np.bincount(owner, self.weights[bucket] * share, n) + x @ self.weights[BUCKETS:]
        pairs = np.zeros(n)
        for v in self.vectors.T:
            part = v[bucket] * share
            own = x * v[BUCKETS:]
            pairs += (np.bincount(owner, part, n) + own.sum(1)) ** 2 - np.bincount(owner, part**2, n) - (own**2).sum(1)
        return 1 / (1 + np.exp(-np.clip(linear + pairs / 2, -30, 30)))


def train(texts: list[tuple[np.ndarray, np.ndarray]], structure: np.ndarray, labels: np.ndarray) -> Machine:
    """Fit a machine to texts (buckets and shares) by adaptive gradient steps on the logistic loss."""
    random = np.random.default_rng(3)
    size = BUCKETS + len(STRUCTURE)
    rate = (labels.sum() + 1) / (len(labels) + 2)
    machine = Machine(float(np.log(rate / (1 - rate))), np.zeros(size), random.normal(0, 0.02, (size, FACTORS)),
                      structure.mean(0) if len(labels) else np.zeros(len(STRUCTURE)),
                      structure.std(0) + 1e-3 if len(labels) else np.ones(len(STRUCTURE)))
    seen_w, seen_v, seen_b = np.full(size, 1e-2), np.full((size, FACTORS), 1e-2), 1e-2
    own = machine.inputs(structure)
    figures = np.arange(BUCKETS, size)
    for _ in range(EPOCHS if len(labels) else 0):
        order = random.permutation(len(labels))
        for first in range(0, len(order), BATCH):
            rows = order[first : first + BATCH]
            bucket = np.concatenate([np.concatenate([texts[i][0], figures]) for i in rows])
            x = np.concatenate([np.concatenate([texts[i][1], own[i]]) for i in rows])
            owner = np.repeat(np.arange(len(rows)), [len(texts[i][0]) + len(figures) for i in rows])
            v = machine.vectors[bucket] * x[:, None]
            sums = np.stack([np.bincount(owner, c, len(rows)) for c in v.T], 1)
            pairs = (sums**2).sum(1) - np.bincount(owner, (v**2).sum(1), len(rows))
            z = machine.bias + np.bincount(owner, machine.weights[bucket] * x, len(rows)) + pairs / 2
            error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels[rows]) / len(rows)
            pull = (error[owner] * x)
            places, group = np.unique(bucket, return_inverse=True)
            for k in range(FACTORS + 1):
                weights, seen = (machine.weights, seen_w) if k == FACTORS else (machine.vectors[:, k], seen_v[:, k])
                slope = pull if k == FACTORS else pull * (sums[owner, k] - v[:, k])
                slope = np.bincount(group, slope, len(places)) + DECAY * weights[places]
                seen[places] += slope**2
                weights[places] -= STEP * 5 * slope / np.sqrt(seen[places])
            seen_b += error.sum() ** 2
            machine.bias -= STEP * error.sum() / np.sqrt(seen_b)
    return machine


def learn_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", size: int = SAMPLE) -> Machine:
    """Learn from ``size`` labelled documents at most. Without any, every text gets an even chance."""
    def features(batch: pa.RecordBatch) -> list[pa.Array]:
        edges, bucket, share, structure = describe(batch)
        spans = list(zip(edges[:-1], edges[1:]))
        return [pa.array([bucket[a:b].astype("i4").tobytes() for a, b in spans], pa.binary()),
                pa.array([share[a:b].astype("f4").tobytes() for a, b in spans], pa.binary()),
                pa.array(list(structure), pa.list_(pa.float64()))]

    chosen = sample_labels(docs.select("doc_id", "text", "n_chars"), labels, label, size)
    rows = add_columns(chosen, features, "buckets binary, shares binary, structure array<double>").select(
        "doc_id", "label", "buckets", "shares", "structure").toArrow().sort_by("doc_id").to_pylist()
    texts = [(np.frombuffer(r["buckets"], "i4"), np.frombuffer(r["shares"], "f4")) for r in rows]
    structure = np.array([r["structure"] for r in rows]).reshape(-1, len(STRUCTURE))
    return train(texts, structure, np.array([r["label"] for r in rows], float))


def score_quality(docs: DataFrame, machine: Machine) -> DataFrame:
    """``docs`` (``text``, ``n_chars``, any others) with ``score``, from 0 to 1. Null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(machine)
    return add_columns(docs, lambda batch: [pa.array(shared.value.score(*describe(batch)))], "score double")


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document's quality by a machine that learned from the labels that are not held out."""
    docs, labels = read_corpus(spark, tables, "documents"), read_corpus(spark, tables, "labels")
    scored = score_quality(docs.select("doc_id", "text", "n_chars"), learn_quality(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
