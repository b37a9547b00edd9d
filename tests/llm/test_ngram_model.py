"""The language model's counts and scores against plain loops. All texts are made up for the test."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadflow.llm import ngram_model
from leadflow.llm.ngram_model import BUCKETS, GRID, ZERO


def made_texts() -> list[str | None]:
    rng = random.Random(3)
    texts = [" ".join(f"w{int(rng.paretovariate(0.6)) % 60}" for _ in range(rng.randrange(25))) for _ in range(120)]
    return [None, "", "Same SAME same same", *texts, *texts[:20], *(t + " end of it" for t in texts[:15])]


def plain_scores(texts: list[str | None], trains: list[bool]) -> list[float]:
    chains = [["", "", *(t or "").lower().split(), ""] for t in texts]
    grams = [[(c[i - 2], c[i - 1], c[i]) for i in range(2, len(c))] for c in chains]
    seen, whole = Counter(), 0
    for own, train in zip(grams, trains):
        for a, b, c in own if train else []:
            seen.update([(a, b, c), ("pair", b, c), ("word", c), ("after", a, b), ("after", b)])
            whole += 1
    distinct = len({k for k in seen if k[0] == "word" and len(k) == 2})

    def bucket(n: int) -> int:
        return n.bit_length()

    def estimates(a: str, b: str, c: str, own: bool) -> tuple[int, list[float]]:
        two, one = seen["after", a, b] - own, seen["after", b] - own
        parts = [(seen[a, b, c], two), (seen["pair", b, c], one), (seen["word", c], whole - own)]
        return BUCKETS + bucket(two) if two > 0 else bucket(one), [(n - own) / m if n > own else 0.0 for n, m in parts]

    table = Counter()
    for own, train in zip(grams, trains):
        for gram in own if train else []:
            b, shares = estimates(*gram, True)
            table[(b, *(int(np.round(-np.log2(s) * GRID)) if s else ZERO for s in shares))] += 1
    weights = ngram_model.learn_weights(np.array([(*k, n) for k, n in table.items()]), distinct)
    found = []
    for own, train in zip(grams, trains):
        total = 0.0
        for gram in own:
            b, shares = estimates(*gram, train)
            total += np.log10(weights[b] @ [*shares, 1 / (distinct + 1)])
        found.append(total)
    return found


def test_scores_equal_a_plain_model(spark):
    """Also for triples that only one training text and one other text have."""
    texts = made_texts()
    trains = [i % 4 != 1 for i in range(len(texts))]
    docs = spark.createDataFrame([(i, t, x) for i, (t, x) in enumerate(zip(texts, trains))], "doc_id long, text string, learn boolean")
    got = {r.doc_id: r.score for r in ngram_model.score_texts(docs, F.col("learn")).collect()}
    assert [got[i] for i in range(len(texts))] == pytest.approx(plain_scores(texts, trains))
