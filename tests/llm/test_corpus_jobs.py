"""Corpus jobs against brute force and on odd rows. All texts are made up for the tests."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadflow.llm import (
    factorisation, host_rules, mixing, near_duplicates, nearest, ngram_model, packing, passages, token_pieces, toxicity, warc,
)
from leadflow.session import scratch_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, block string, row int, n_words string"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice("abcdefghij") + str(rng.randrange(300)) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls in every column, empty and very long texts, repeated rows, near copies, and columns with clashing names."""
    shared = words(1, 40)
    near = words(2, 200).split()
    changed = " ".join([*near[:100], "other", *near[101:]])
    texts = [None, "", " \n\t ", "one", "one", words(3, 30_000), shared + "\n" + words(4, 60), words(5, 60) + "  " + shared,
             " ".join(near), changed, " ".join(near), "é中  x " * 40]
    rows = [(i, t, "en", "a" if i % 2 else "b", len(t or ""), "x", i, "y") for i, t in enumerate(texts)]
    rows += [rows[8], (None, "no id " + shared, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, (i + 1) % 2) for i in range(12)] + [(None, 1, 1), (3, None, None)],
                                 "doc_id long, quality int, toxic int")


def jobs(labels):
    return {
        "host rules": lambda d: host_rules.judge_documents(d),
        "mix": lambda d: mixing.words_taken(*mixing.mix_documents(d)),
        "n-gram model": lambda d: ngram_model.score_texts(d, F.col("doc_id") != 4),
        "passages": lambda d: passages.remove_repeated_passages(d),
        "near-duplicates": lambda d: near_duplicates.join_alike(d)[0],
        "quality": lambda d: factorisation.score_quality(d, factorisation.learn_quality(d, labels)),
        "toxicity": lambda d: toxicity.score_toxicity(d, toxicity.learn_toxicity(d, labels)),
    }


@pytest.mark.parametrize("name", ["host rules", "mix", "n-gram model", "passages", "near-duplicates", "quality", "toxicity"])
def test_every_odd_row_gets_a_result_and_no_rows_give_none(spark, odd, labels, name):
    job = jobs(labels)[name]
    assert job(odd).count() == odd.count()
    assert job(odd.limit(0)).count() == 0


def test_passages_match_brute_force(odd):
    rows = [r for r in odd.collect()]
    first, expected = {}, []
    order = sorted(rows, key=lambda r: (r.doc_id is None, r.doc_id))
    for r in order:
        w = (r.text or "").encode().split()
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), float("inf") if r.doc_id is None else r.doc_id)
    for r in rows:
        w, own = (r.text or "").encode().split(), float("inf") if r.doc_id is None else r.doc_id
        gone = set()
        for k in range(len(w) - 12):
            if first[tuple(w[k : k + 13])] < own:
                gone |= set(range(k, k + 13))
        expected.append((str(r.doc_id), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    got = [(str(r.doc_id), r.n_removed, " ".join((r.text or "").encode().decode().split(" "))) for r in
           passages.remove_repeated_passages(odd).collect()]
    squeeze = lambda x: b" ".join(x.encode().split()).decode()
    assert sorted((a, b, squeeze(c)) for a, b, c in got) == sorted(expected)


def test_near_duplicates_find_close_and_equal_texts(odd):
    found = {r.doc_id: r.class_id for r in near_duplicates.join_alike(odd)[0].collect()}
    assert found[9] == found[10] == 8 and found[4] == 3
    assert all(found[i] == i for i in (0, 1, 2, 3, 5, 6, 7, 11))


def test_every_link_within_a_group_is_counted(spark, monkeypatch):
    """Variants of one text, and of a text that only some of them are alike with, in one block and in several."""
    base = words(70, 300).split()
    texts = [" ".join(base)]
    for i in range(40):
        changed = list(base)
        for j in range(1 + i % 7):
            changed[(i * 37 + j * 41) % 300] = f"new{i}x{j}"
        texts.append(" ".join(changed))
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (t.split() for t in texts)]
    wanted = {i: sum(i != j and len(a & b) / len(a | b) >= 0.8 for j, b in enumerate(sets)) for i, a in enumerate(sets)}
    assert len(set(wanted.values())) > 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for size in (2048, 12):
        monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", size)
        found = {r.text_id: r.links for r in near_duplicates.join_alike(docs)[1].collect()}
        assert {i: found.get(i, 0) for i in wanted} == wanted


def variants(rng: random.Random, base: list[str], count: int, most: int) -> list[str]:
    out = []
    for i in range(count):
        changed = list(base)
        for j in rng.sample(range(len(base)), 1 + i % most):
            changed[j] = f"new{i}x{j}"
        out.append(" ".join(changed))
    return out


@pytest.mark.parametrize("size", [2048, 9])
def test_classes_match_brute_force_when_buckets_hold_several_groups(spark, monkeypatch, size):
    """Chains of variants that drift apart, so that texts of one bucket belong to different groups."""
    rng, texts = random.Random(size), []
    base = words(80, 120).split()
    for step in range(6):
        texts += variants(rng, base, 9, 4)
        for j in rng.sample(range(120), 5):
            base[j] = f"drift{step}x{j}"
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (t.split() for t in texts)]
    leader = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            leader[i] = min(leader[j] for j, b in enumerate(sets) if len(a & b) / len(a | b) >= 0.8)
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", size)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.join_alike(docs, recall=1 - 1e-9)[0].collect()}
    assert found == dict(enumerate(leader)) and 1 < len(set(leader)) < len(texts)


def test_different_texts_under_one_id_are_kept_each(spark):
    a, b, c = words(90, 80), words(91, 80), words(92, 80)
    docs = spark.createDataFrame([(1, a), (2, b), (2, a + " x"), (3, c), (3, c), (4, b), (3, b)], "doc_id long, text string")
    assert sorted(near_duplicates.keep_one_of_each(docs).collect()) == sorted([(1, a), (2, b), (3, c)])


def test_mix_reaches_targets_and_repeats_at_most_three_times(spark):
    rows = [(i, words(i, 20 + i % 90), f"s{i % 5}" if i % 7 else None) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = mixing.words_taken(*mixing.mix_documents(docs))
    assert taken.where(F.col("taken") > 3 * F.col("size")).count() == 0
    for r in taken.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert abs(r.taken - r.target) <= 4 * mixing.BLOCK_WORDS
    assert sorted(taken.collect()) == sorted(mixing.words_taken(*mixing.mix_documents(docs)).collect())


def test_targets_stop_at_the_limit_and_share_the_rest(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 500)], "source string, size long")
    target = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert target == pytest.approx({"a": 370, "b": 30, "c": 1110})


def test_known_texts_are_likelier_and_counts_are_exact(spark):
    docs = spark.createDataFrame([(i, "the cat sat on the mat") for i in range(9)] + [(9, "mat the on sat"), (10, None)],
                                 "doc_id long, text string")
    got = {r.doc_id: r for r in ngram_model.score_texts(docs, F.col("doc_id") < 9).collect()}
    assert (got[0].train_tokens, got[0].n_tokens, got[10].n_tokens, got[9].n_known) == (63, 7, 1, 5)
    assert got[0].base_score == pytest.approx(np.log10((np.array([18, 9, 9, 9, 18, 9, 9]) + 0.5) / (63 + 3.5)).sum())
    assert got[0].score / 7 > got[9].score / 5


@pytest.mark.parametrize("lengths", [{}, {4096: 3}, {1: 5000}, {4095: 2, 1: 1, 2: 7}, {k: k % 5 for k in range(1, 4097)}])
def test_plan_uses_every_piece_once_within_the_room(lengths):
    used = {}
    for content, times in packing.plan_sequences(lengths):
        assert sum(k * n for k, n in content) <= 4096
        for k, n in content:
            used[k] = used.get(k, 0) + n * times
    assert used == {k: n for k, n in lengths.items() if n}


def test_pieces_hold_the_tokenizers_ids_without_gaps(odd):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(token_pieces.read_vocabulary())
    rows = packing.pack_documents(odd).orderBy("sequence_id", "offset").collect()
    texts = {r.doc_id: r.text or "" for r in odd.collect()}
    own = sorted((r for r in rows if r.doc_id == 5), key=lambda r: r.piece)
    ids = np.frombuffer(b"".join(r.ids for r in own), "u4").tolist()
    assert ids == tokenizer.encode(texts[5], add_special_tokens=False).ids + [1]
    end = {}
    for r in rows:
        assert r.offset == end.get(r.sequence_id, 0)
        end[r.sequence_id] = r.offset + r.length
    assert max(end.values()) <= 4096 and packing.pack_documents(odd.limit(0)).count() == 0


def test_token_ids_are_those_of_the_tokenizer():
    """Texts put together from accents, apostrophes, digits, odd spaces and special strings."""
    import pyarrow as pa
    from tokenizers import Tokenizer
    vocabulary = token_pieces.read_vocabulary()
    tokenizer, ours, rng = Tokenizer.from_str(vocabulary), token_pieces.WordIds(vocabulary), random.Random(6)
    parts = ["<|endoftext|>", "<|startoftext|>", "<|", "endoftext", "|>", "it's", "Don't", "'s", "'", "\u00e9", "e\u0301", "\u4e2d", "12",
             "\u0130", "\u00df", " ", "  ", "\u00a0", "\u2003", "\n", "\x1c", "!?", "ABC", "x1"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(3000)] + [None, ""]
    ids, edges = ours.of(pa.array(texts))
    for text, a, b in zip(texts, edges[:-1], edges[1:]):
        assert ids[a:b].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [1], repr(text)


def test_word_hashes_do_not_depend_on_the_text_around():
    """Words longer than a stretch, and texts that span several, hash as they do alone."""
    import pyarrow as pa
    from leadflow.llm.words import STRETCH, find_words, windows
    long = "ab" * (2 * STRETCH)
    text = " ".join(f"w{i % 977}" for i in range(60_000))
    both, alone = find_words(pa.array(["x y", text + " " + long])), find_words(pa.array([long, "w5"]))
    assert both.hash[-1] == alone.hash[0] and both.hash[7] == alone.hash[1] and len(set(both.hash.tolist())) == 980
    assert windows(both, 13)[0][0] == windows(both, 13)[0][977]


def test_archives_return_every_payload(spark):
    long = "WARC/1.1\r\n" + "é" * 70_000 + "WARC/1.1"
    html = {5: "x" * 200, 3: "x" * 200, 4: "x" * 200, 1: None, 2: "short", 6: "short", 7: long, 8: long, 9: "WARC/1.1\r\n\r\n"}
    rows = [(k, "http://a/ b\r\nWARC/1.1", v) for k, v in html.items()] + [(None, None, "x" * 200), (7, None, long)]
    path = scratch_path(spark, "test-warc")
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    got = warc.read_archive(spark, path).withColumns({"page": warc.page_of("id"), "to": warc.page_of("refers_to")}).collect()
    assert len(got) == len(rows) and all(r.intact for r in got)
    for r in got:
        payload = (html.get(r.page, "x" * 200) or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert r.payload is None or bytes(r.payload) == payload
        assert r.to == {4: 3, 5: 3, 8: 7}.get(r.page)
    empty = scratch_path(spark, "test-warc")
    warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), empty)
    assert warc.read_archive(spark, empty).count() == 0


def test_curve_visits_neighbouring_cells():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = nearest.hilbert_keys(points, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_nearest_finds_clustered_neighbours_and_orders_ties(spark):
    rng = np.random.default_rng(0)
    v = rng.normal(size=(40, 16))[np.arange(800) % 40] + rng.normal(size=(800, 16)) * 0.1
    v[:300] = v[0]
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(900, None), (1000, [0.0] * 16), (1100, [float("nan")] * 16)]
    found = nearest.nearest(spark.createDataFrame(rows, "vec_id long, vector array<double>"), F.col("vec_id") % 100 == 0)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q, ids in got.items():
        d = np.sqrt(((v - v[q]) ** 2).sum(1))
        d[q] = np.inf
        hits += len(set(np.lexsort((np.arange(800), d))[:10]) & set(ids))
    assert sorted(got) == list(range(0, 800, 100)) and hits >= 0.9 * 80
    assert got[200] == list(range(10))


@pytest.mark.parametrize("rows", [7, 13])
def test_small_tables_give_as_many_neighbours_as_they_hold(spark, rows):
    vectors = np.random.default_rng(rows).normal(size=(rows, 16)).tolist()
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, vector array<double>")
    found = nearest.nearest(table, F.lit(True)).groupBy("query_id").count().collect()
    assert {r.query_id: r["count"] for r in found} == dict.fromkeys(range(rows), min(10, rows - 1))


def test_blocks_of_queries_find_the_same_neighbours(spark, monkeypatch):
    vectors = np.random.default_rng(8).normal(size=(12, 16))
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, vector array<double>")
    monkeypatch.setattr(nearest, "QUERY_ROWS", 5)
    found = {(r.query_id, r["rank"]): r.vec_id for r in nearest.nearest(table, F.lit(True), 3).collect()}
    far = np.sqrt(((vectors[:, None] - vectors) ** 2).sum(2)) + np.diag([np.inf] * 12)
    assert found == {(q, k + 1): i for q in range(12) for k, i in enumerate(np.argsort(far[q])[:3])}


def test_classifiers_tell_unseen_documents_apart(spark):
    rows, marks = [], []
    for i in range(900):
        bad, rude = i % 4 == 0, i % 5 == 0
        text = words(i, 80)
        text = text.upper() + " !!" * 40 if bad else text
        rows.append((i, text + (" awfulword " if rude else " ") + words(i + 1000, 20), "en", len(text)))
        marks.append((i, int(not bad), int(rude)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long")
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int").where("doc_id < 600")
    quality = factorisation.score_quality(docs, factorisation.learn_quality(docs, labels)).where("doc_id >= 600").collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 4 != 0) for r in quality]) > 0.95
    toxic = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels)).where("doc_id >= 600").collect()
    assert np.mean([(r.toxicity >= 0.5) == (r.doc_id % 5 == 0) for r in toxic]) > 0.95
