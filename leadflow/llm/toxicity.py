"""Find toxic texts by a small convolutional network over hashed words.

Words are looked up in a table of vectors; filters over one, two and three neighbouring words run along the
whole text; each filter's largest answer counts, and a logistic unit weighs these. One toxic phrase thus
decides as much in a long text as in a short one. The vectors start from how much more often a word occurs in
toxic texts, so that few labels suffice. Language is no input of the score, but each language gets its own
threshold for the decision.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import add_columns, read_corpus
from .labelled import SAMPLE, held_out, sample_labels
from .words import LOWER, distinct, find_words

#: Hashed words, length of their vectors, filter widths, and filters of each width.
BUCKETS, DEPTH, WIDTHS, FILTERS = 1 << 18, 4, (1, 2, 3), 4
EPOCHS, BATCH, STEP = 6, 64, 0.02
#: Words in fewer of the labelled texts get no vector: they would only identify those texts.
LEAST_TEXTS = 3
#: The threshold of a language without evidence for another.
THRESHOLD = 0.7

#: Words here are runs of letters: all other ASCII characters separate them.
_NO_LETTERS = np.ones(256, bool)
_NO_LETTERS[65:91] = _NO_LETTERS[97:123] = _NO_LETTERS[128:] = False


def word_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each word, and the edges between texts."""
    words = find_words(texts, LOWER, _NO_LETTERS)
    return (words.hash >> np.uint64(46)).astype(np.int32), words.first


@dataclass
class Network:
    """Vectors of the words that have one, filters by width, and the logistic unit."""

    known: np.ndarray
    vectors: np.ndarray
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: float
    thresholds: dict[str, float] = field(default_factory=dict)

    @cached_property
    def places(self) -> np.ndarray:
        """The row of each bucket in the vectors. Words without a vector share row 0, which is 0."""
        rows = np.zeros(BUCKETS, np.int32)
        rows[self.known] = np.arange(1, len(self.known) + 1)
        return rows

    def pool(self, rows: np.ndarray, edges: np.ndarray, find: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """The largest answer of each filter in each text, at least 0, and with ``find`` the word where it begins."""
        n = len(edges) - 1
        best, where = np.zeros((n, len(WIDTHS) * FILTERS)), np.full((n, len(WIDTHS) * FILTERS), -1)
        owner = np.repeat(np.arange(n), np.diff(edges))
        for k, (width, filters) in enumerate(zip(WIDTHS, self.filters)):
            places = len(rows) - width + 1
            if places < 1:
                continue
            start = np.flatnonzero(owner[:places] == owner[width - 1 :])
            if not len(start):
                continue
            answers = sum((self.vectors @ filters[j]).T[:, rows[start + j]] for j in range(width))
            text = owner[start]
            first = np.flatnonzero(np.diff(text, prepend=-1))
            top = np.maximum.reduceat(answers, first, axis=1)
            own = slice(k * FILTERS, (k + 1) * FILTERS)
            best[text[first], own] = np.maximum(top, 0).T
            for f in range(FILTERS if find else 0):
                hit = np.flatnonzero(answers[f] == np.repeat(top[f], np.diff(np.append(first, len(text)))))
                hit = hit[np.flatnonzero(np.diff(text[hit], prepend=-1))]
                up = answers[f][hit] > 0
                where[text[hit[up]], k * FILTERS + f] = start[hit[up]]
        return best, where

    def score(self, buckets: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """The chance that each text is toxic."""
        pooled, _ = self.pool(self.places[buckets], edges)
        return 1 / (1 + np.exp(-np.clip(pooled @ self.weights + self.bias, -30, 30)))


def train(texts: list[np.ndarray], labels: np.ndarray) -> Network:
    """Fit a network to texts given by their words' buckets."""
    random = np.random.default_rng(7)
    toxic, total = labels.sum(), len(labels)
    with_word = np.concatenate([np.zeros(0, np.int32), *(distinct(t) for t in texts)])
    in_toxic = np.concatenate([np.zeros(0, np.int32), *(distinct(t) for t, y in zip(texts, labels) if y)])
    count, bad = np.bincount(with_word, minlength=BUCKETS), np.bincount(in_toxic, minlength=BUCKETS)
    known = np.flatnonzero(count >= LEAST_TEXTS)
    rate = (toxic + 1) / (total + 2)
    share = (bad[known] + 2 * rate) / (count[known] + 2)
    vectors = random.normal(0, 0.05, (len(known) + 1, DEPTH))
    vectors[1:, 0] = np.log(share / (1 - share)) - np.log(rate / (1 - rate))
    vectors[0] = 0
    filters = [random.normal(0, 0.1, (w, DEPTH, FILTERS)) for w in WIDTHS]
    for f in filters:
        f[:, 0] += 1 / len(f)
    net = Network(known, vectors, filters, np.full(len(WIDTHS) * FILTERS, 0.2), float(np.log(rate / (1 - rate))) - 2)
    rows = [net.places[t] for t in texts]
    state: dict[int, list[np.ndarray]] = {}

    def move(name: int, value: np.ndarray, slope: np.ndarray) -> None:
        """One step of Adam."""
        mean, square, steps = state.setdefault(name, [np.zeros_like(value), np.zeros_like(value), np.zeros(1)])
        steps += 1
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope**2 - square)
        value -= STEP * (mean / (1 - 0.9 ** steps[0])) / (np.sqrt(square / (1 - 0.99 ** steps[0])) + 1e-6)

    bias = np.array([net.bias])
    for _ in range(EPOCHS if total else 0):
        order = random.permutation(total)
        for first in range(0, total, BATCH):
            batch = order[first : first + BATCH]
            words = np.concatenate([rows[i] for i in batch])
            edges = np.cumsum([0, *(len(rows[i]) for i in batch)])
            pooled, where = net.pool(words, edges, find=True)
            error = (1 / (1 + np.exp(-np.clip(pooled @ net.weights + bias[0], -30, 30))) - labels[batch]) / len(batch)
            back = error[:, None] * net.weights
            to_vectors = 1e-5 * net.vectors
            for k, width in enumerate(WIDTHS):
                to_filters = 1e-4 * net.filters[k]
                for f in range(FILTERS):
                    at = where[:, k * FILTERS + f]
                    hit = at >= 0
                    for j in range(width):
                        row, pull = words[at[hit] + j], back[hit, k * FILTERS + f]
                        to_filters[j, :, f] += pull @ net.vectors[row]
                        np.add.at(to_vectors, row, pull[:, None] * net.filters[k][j, :, f])
                move(k, net.filters[k], to_filters)
            to_vectors[0] = 0
            move(10, net.vectors, to_vectors)
            net.vectors[0] = 0
            move(11, net.weights, pooled.T @ error + 1e-4 * net.weights)
            move(12, bias, error.sum(keepdims=True))
    net.bias = float(bias[0])
    return net


def calibrate(scores: np.ndarray, labels: np.ndarray, langs: list[str | None]) -> dict[str, float]:
    """The threshold of each language with the fewest errors; of equal ones that nearest to THRESHOLD."""
    out = {}
    for lang in {x for x in langs if x is not None}:
        own = np.array([x == lang for x in langs])
        choices = np.round(np.arange(0.3, 0.96, 0.05), 2)
        errors = [((scores[own] >= t) != labels[own]).sum() + abs(t - THRESHOLD) for t in choices]
        out[lang] = float(choices[int(np.argmin(errors))])
    return out


def learn_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", size: int = SAMPLE) -> Network:
    """Learn from ``size`` labelled documents at most; thresholds come from a fifth that the weights do not see.

    Without labelled documents every text gets a low score.
    """
    def words(batch: pa.RecordBatch) -> list[pa.Array]:
        buckets, edges = word_buckets(batch.column("text"))
        return [pa.array([buckets[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])], pa.binary())]

    chosen = sample_labels(docs.select("doc_id", "text", "lang"), labels, label, size)
    rows = add_columns(chosen, words, "buckets binary").select("doc_id", "label", "lang", "buckets").toArrow().sort_by("doc_id")
    texts = [np.frombuffer(x.as_buffer(), np.int32) for x in rows.column("buckets")]
    toxic = rows.column("label").to_numpy().astype(float)
    aside = np.arange(len(texts)) % 5 == 4
    trial = train([t for t, a in zip(texts, aside) if not a], toxic[~aside])
    own = [t for t, a in zip(texts, aside) if a]
    scores = trial.score(np.concatenate([np.zeros(0, np.int32), *own]), np.cumsum([0, *map(len, own)]))
    net = train(texts, toxic)
    net.thresholds = calibrate(scores, toxic[aside], [x for x, a in zip(rows.column("lang").to_pylist(), aside) if a])
    return net


def score_toxicity(docs: DataFrame, net: Network, column: str = "toxicity") -> DataFrame:
    """``docs`` with the score ``column``, from 0 to 1, by the whole ``text``. Null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(net)
    return add_columns(docs, lambda batch: [pa.array(shared.value.score(*word_buckets(batch.column("text"))))],
                       f"{column} double")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the texts whose score reaches the threshold of their language."""
    net = learn_toxicity(docs, labels)
    limits = F.create_map(*(F.lit(x) for item in {"": THRESHOLD, **net.thresholds}.items() for x in item))
    limit = F.coalesce(F.try_element_at(limits, F.coalesce("lang", F.lit(""))), F.lit(THRESHOLD))
    scored = score_toxicity(docs, net, "_toxicity_score")
    return scored.where(F.col("_toxicity_score") < limit).drop("_toxicity_score")


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document's toxicity by a network that learned from the labels that are not held out."""
    docs, labels = read_corpus(spark, tables, "documents"), read_corpus(spark, tables, "labels")
    scored = score_toxicity(docs.select("doc_id", "text"), learn_toxicity(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
