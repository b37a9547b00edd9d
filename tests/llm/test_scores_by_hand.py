"""Text counts, host rates and classifier sums against plain loops. All texts are made up for the tests."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from leadflow.llm import factorisation, host_rules, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts(count: int) -> list[str | None]:
    rng = random.Random(count)
    parts = ["a", "b", "c", "é中", "#*", "<x>", " ", "|", "word"]
    gaps = [" ", " ", " ", "\n", "\n\n", "\t", " \r\n", "\x0b"]
    made = ["".join(rng.choice(parts) + rng.choice(gaps) for _ in range(rng.randrange(90))) for _ in range(count)]
    return [None, "", " \n", "one", *made]


def plain_counts(text: str) -> tuple[int, ...]:
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    triples = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, t in enumerate(triples) if triples.count(t) > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))


def test_text_counts_and_host_verdicts_match_plain_loops(spark):
    rows = [(i, t, None if i % 5 == 0 else f"h{i % 4}", 1.0, "x") for i, t in enumerate(texts(150))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, host_rate double, kept string")
    got = {r.doc_id: r for r in host_rules.judge_documents(docs).collect()}
    failed = {}
    for i, text, source, *_ in rows:
        n, chars, symbols, lines, repeated = plain_counts(text or "")
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (n, chars, symbols, lines, repeated)
        assert r.base_failed == (n < 50 or 100 * repeated > 50 * n)
        failed.setdefault(source, []).append(r.base_failed or symbols > 0.3 * n)
    for r in got.values():
        own = failed[r.source]
        assert (r.host_docs, r.host_failed) == (len(own), sum(own))
        assert r.kept == (not (r.base_failed or r.n_symbols > 0.3 * r.n_words) and r.host_rate <= 0.5)


def test_host_rates_are_drawn_towards_the_corpus(spark):
    """Hosts with many documents keep their rates; a host with one document moves most of the way to the mean."""
    rows = [(f"h{h}", i < 60 + 8 * h) for h in range(11) for i in range(200)] + [("one", True)]
    docs = spark.createDataFrame(rows, "source string, failed boolean")
    rate = {r.host: r.host_rate for r in host_rules.host_rates(docs, "source", F.col("failed")).collect()}
    assert all(rate[f"h{h}"] == pytest.approx(0.3 + 0.04 * h, abs=0.02) for h in range(11))
    assert 0.3 < rate["h0"] and rate["h10"] < 0.7 and 0.5 < rate["one"] < 0.6


def test_pair_sum_equals_a_double_loop():
    rng = np.random.default_rng(4)
    size = factorisation.BUCKETS + len(factorisation.STRUCTURE)
    machine = factorisation.Machine(0.1, rng.normal(size=size), rng.normal(size=(size, factorisation.FACTORS)) * 0.2,
                                    np.zeros(len(factorisation.STRUCTURE)), np.ones(len(factorisation.STRUCTURE)))
    batch = pa.record_batch({"text": pa.array(["a b c a", "", "X y 12 !!"]), "n_chars": pa.array([7, 0, 9])})
    edges, bucket, share, structure = factorisation.describe(batch)
    for i, score in enumerate(machine.score(edges, bucket, share, structure)):
        own = slice(edges[i], edges[i + 1])
        at = [*bucket[own], *range(factorisation.BUCKETS, size)]
        x = [*share[own], *machine.inputs(structure)[i]]
        total = machine.bias + sum(machine.weights[a] * u for a, u in zip(at, x))
        for p in range(len(at)):
            for q in range(p):
                total += machine.vectors[at[p]] @ machine.vectors[at[q]] * x[p] * x[q]
        assert score == pytest.approx(1 / (1 + np.exp(-total)))


def test_pooling_equals_a_plain_loop():
    rng = np.random.default_rng(5)
    filters = [rng.normal(size=(w, toxicity.DEPTH, toxicity.FILTERS)) for w in toxicity.WIDTHS]
    vectors = np.concatenate([np.zeros((1, toxicity.DEPTH)), rng.normal(size=(20, toxicity.DEPTH))])
    net = toxicity.Network(np.arange(20), vectors, filters, np.ones(len(filters) * toxicity.FILTERS), 0.0)
    lengths = [0, 1, 2, 3, 0, 17]
    rows, edges = rng.integers(0, 21, sum(lengths)), np.cumsum([0, *lengths])
    best, where = net.pool(rows, edges, find=True)
    for i, n in enumerate(lengths):
        for k, f in enumerate(filters):
            for c in range(toxicity.FILTERS):
                answers = [sum(vectors[rows[edges[i] + s + j]] @ f[j, :, c] for j in range(len(f))) for s in range(n - len(f) + 1)]
                top, column = max(answers, default=0), k * toxicity.FILTERS + c
                assert best[i, column] == pytest.approx(max(top, 0))
                assert where[i, column] == (edges[i] + int(np.argmax(answers)) if top > 0 else -1)


def test_dropping_toxic_texts_keeps_all_columns(spark):
    """A column named like the score belongs to the documents."""
    rows = [(i, ("vileword " if i % 4 == 0 else "") + " ".join(f"w{(i * 7 + j) % 50}" for j in range(30)), "en", i / 7) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxicity double")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == [r for r in rows if r[0] % 4]
