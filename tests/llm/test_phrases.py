"""Collocations and count transducers against plain counting. All texts are made up for the tests."""

import collections
import random
import re

import numpy as np
import pytest

from leadflow.llm import phrases
from leadflow.llm.transducers import Transducer

TEXTS = ["New York", "new york City", "the", "of the", "a b a b a", "x", "é中", "to be or not to be", "\x85q"]


def corpus(seed: int, rows: int) -> list[tuple]:
    rng, out = random.Random(seed), []
    for i in range(rows):
        parts = [rng.choice(TEXTS) + rng.choice([" ", " ", "  ", "\t", ". ", "\n", ",", "\x0b", "!?"]) for _ in range(rng.randrange(40))]
        out.append((i, rng.choice(["".join(parts), "".join(parts), None, ""]), rng.choice(["en", "en", None, "und", "f r", ""]), "z"))
    return out + out[:5]


def plain(rows, least, top):
    counts, totals = collections.Counter(), collections.Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    found = {k: a for k, a in counts.items() if a >= least and len(k) > 2}
    covered = {(k[0], *k[i : i + n]) for k, a in found.items() for n in range(2, len(k) - 1) for i in range(1, len(k) - n + 1)
               if a >= counts[(k[0], *k[i : i + n])]}
    out = collections.defaultdict(list)
    for k, a in found.items():
        if k not in covered:
            cuts = [(1000 * a * totals[k[0]] // (counts[k[:c]] * counts[(k[0], *k[c:])]), c) for c in range(2, len(k))]
            score, c = min(cuts)
            out[k[0]].append((-score, -a, " ".join(k[1:]).encode(), counts[k[:c]], counts[(k[0], *k[c:])], totals[k[0]]))
    return {(lang, i + 1, phrase.decode(), -a, l, r, n, -score)
            for lang, own in out.items() for i, (score, a, phrase, l, r, n) in enumerate(sorted(own)[:top])}


@pytest.mark.parametrize("least,top", [(8, 2000), (30, 6), (300, 50)])
def test_collocations_equal_plain_counting(spark, monkeypatch, least, top):
    monkeypatch.setattr("leadflow.llm.key_counts.DOCS_PER_BLOCK", 20)
    rows = corpus(least, 400)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, phrase string")
    got = phrases.collocations(docs, least=least, top=top)
    want = plain(rows, least, top)
    assert {tuple(r) for r in got.collect()} == want and want
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_united_parts_of_a_transducer_count_like_the_whole():
    rng = np.random.default_rng(1)
    shards = [(rng.integers(0, 9, 300), np.append(rng.random(299) < 0.8, False)) for _ in range(4)]
    want = collections.Counter()
    for words, linked in shards:
        for i in range(300):
            for n in range(1, 5):
                want[tuple(words[i : i + n].tolist())] += 1
                if not linked[i + n - 1]:
                    break
    built = [Transducer.build(*shard, 4) for shard in shards]
    got = {}
    for parts in zip(*(t.cut(np.array([0, 2, 3, 9])) for t in built)):
        for words, counts in Transducer.union(list(parts)).phrases(1):
            assert counts == [want[tuple(words[:k])] for k in range(1, len(words) + 1)]
            got[tuple(words)] = counts[-1]
    assert got == want
