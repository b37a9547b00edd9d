"""Score texts by an interpolated n-gram language model that is learned from the corpus itself.

The model mixes four estimates of a token: its share after the two tokens before it, its share after the one
before it, its share of all tokens, and an equal share for every known token and one unknown one. How much each
counts depends on how often the context was seen: frequent contexts can rely on their own counts. The weights are
learned by expectation-maximisation on deleted counts, that is, every training token is predicted from the
counts of all others.

Most triples of tokens occur once. The corpus is therefore asked for words and pairs first, and then only for
triples whose two pairs occur elsewhere too; all other counts follow from those of the pairs.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .batches import partitions, read_corpus, release_shuffles, stored
from .key_counts import answers_of, ask_corpus, blocks_for
from .words import LOWER, find_words, grouped, groups, mix

#: Contexts fall in buckets by the power of 2 below their count; the first bucket is for unseen ones. Contexts of
#: two tokens have as many buckets of their own, after those of one token.
BUCKETS = 48
#: Steps of expectation-maximisation. The weights hardly move after half as many.
STEPS = 60
#: Estimates are counted in steps of 1/2 power of 2 while the weights are learned; an estimate of 0 has
#: the last step for itself.
GRID = 2.0
ZERO = 255

_END = np.uint64(0x5851F42D4C957F2D)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Tokens(NamedTuple):
    """Of each token of some texts: keys of it, of it with the token before it, and with the two before it.

    A text's tokens are its words in lower case and one end. The first word follows an end, which ``opens`` marks;
    it has no triple. ``owner`` is the token's text, and ``own`` is 1 where that text trains the model.
    """

    word: np.ndarray
    pair: np.ndarray
    triple: np.ndarray
    opens: np.ndarray
    owner: np.ndarray
    own: np.ndarray


def _tokens(table: pa.Table) -> Tokens:
    batch = table.combine_chunks().to_batches()[0]
    words, owners, texts = [], [], 0
    for part in groups(batch):
        found = find_words(part.column("text"), LOWER)
        word = np.full(len(found.hash) + found.texts, _END)
        word[np.arange(len(found.hash)) + found.text] = found.hash
        words.append(word)
        owners.append(np.repeat(np.arange(found.texts), np.diff(found.first) + 1) + texts)
        texts += found.texts
    word, owner = np.concatenate(words), np.concatenate(owners)
    before = np.concatenate([[_END], word[:-1]])
    pair = mix(before * _FACTOR + word)
    triple = mix(np.concatenate([pair[:1], pair[:-1]]) * _FACTOR + word)
    opens = np.concatenate([[True], owner[1:] != owner[:-1]])
    return Tokens(word, pair, triple, opens, owner, np.asarray(batch.column("trains"))[owner].astype(np.int64))


def _send(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """A block's words and pairs: their count in training texts, whether another text has them, and whether they are words."""
    t = _tokens(table)
    keys, _, group = grouped(np.concatenate([t.word, t.pair]))
    own = np.concatenate([t.own, t.own])
    count = np.bincount(group, own, len(keys)).astype(np.int64)
    other, word = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    other[group[own == 0]] = True
    word[group[: len(t.word)]] = True
    return keys, 4 * count + 2 * other + word


def _merge(keys: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Twice the count of each key in all blocks, and one more if a text outside the training has it.

    The totals are the slice's number of training tokens, and of distinct ones.
    """
    distinct_keys, first, group = grouped(keys)
    sums = np.bincount(group, numbers >> 2, len(distinct_keys)).astype(np.int64)
    other = np.bincount(group, numbers >> 1 & 1, len(distinct_keys)) > 0
    words = sums[numbers[first] % 2 == 1]
    return (2 * sums + other)[group], [int(words.sum()), int((words > 0).sum())]


def _merge_triples(keys: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, list[int]]:
    distinct_keys, _, group = grouped(keys)
    return np.bincount(group, numbers, len(distinct_keys)).astype(np.int64)[group], []


class Counts(NamedTuple):
    """How often training texts have each token, the token before it, both, and the two before it.

    ``asked`` marks the triples whose count the corpus has to tell. Any other one occurs nowhere else, or its pairs
    would.
    """

    word: np.ndarray
    before: np.ndarray
    pair: np.ndarray
    two_before: np.ndarray
    asked: np.ndarray


def _counts(t: Tokens, answers: pa.Table) -> Counts:
    _, _, group = grouped(np.concatenate([t.word, t.pair]))
    found = answers_of(answers, "i8")[group]
    word, pair, outside = found[: len(t.word)] >> 1, found[len(t.word) :] >> 1, found[len(t.word) :] & 1
    before, two_before = np.roll(word, 1), np.roll(pair, 1)  # the last token is an end, like the one before the first
    two_before[t.opens] = before[t.opens]
    elsewhere = pair + outside * t.own > t.own
    return Counts(word, before, pair, two_before, elsewhere & np.roll(elsewhere, 1) & ~t.opens)


def _send_triples(table: pa.Table, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    t = _tokens(table)
    asked = _counts(t, answers).asked
    keys, _, group = grouped(t.triple[asked])
    return keys, np.bincount(group, t.own[asked], len(keys))


def _bucket(count: np.ndarray) -> np.ndarray:
    return np.where(count > 0, np.minimum(np.log2(np.maximum(count, 1)).astype(int) + 1, BUCKETS - 1), 0)


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return np.where(part > 0, part / np.maximum(whole, 1), 0.0)


def _estimates(t: Tokens, answers: pa.Table, tokens: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of each token's context, its three shares, and its count. Shares leave out the token itself."""
    of_triples = answers.column("triples")
    n = _counts(t, answers.filter(pc.invert(of_triples)))
    triple = np.where(t.opens, n.pair, t.own)
    _, _, group = grouped(t.triple[n.asked])
    triple[n.asked] = answers_of(answers.filter(of_triples), "i8")[group]
    before, two_before = n.before - t.own, n.two_before - t.own
    bucket = np.where(two_before > 0, BUCKETS + _bucket(two_before), _bucket(before))
    shares = [_share(triple - t.own, two_before), _share(n.pair - t.own, before), _share(n.word - t.own, tokens - t.own)]
    return bucket, np.stack(shares, 1), n.word


def learn_weights(held_out: np.ndarray, distinct: int) -> np.ndarray:
    """The weights of the triple's, the pair's, the token's and the equal share for each bucket of contexts.

    ``held_out`` has rows of bucket, steps of the first three shares, and how many deleted tokens these hold
    for. Buckets without tokens take the weights of all buckets together.
    """
    bucket, steps, amount = held_out[:, 0], held_out[:, 1:4], held_out[:, 4].astype(float)
    shares = np.concatenate([np.where(steps == ZERO, 0.0, 2.0 ** (-steps / GRID)),
                             np.full((len(steps), 1), 1 / (distinct + 1))], 1)

    def fit(shares: np.ndarray, amount: np.ndarray) -> np.ndarray:
        weights = np.full(4, 1 / 4)
        for _ in range(STEPS):
            parts = shares * weights
            weights = (parts / parts.sum(1, keepdims=True) * amount[:, None]).sum(0) / amount.sum()
        return np.maximum(weights, 1e-6) / np.maximum(weights, 1e-6).sum()

    if not len(bucket):
        return np.full((2 * BUCKETS, 4), 1 / 4)
    weights = np.tile(fit(shares, amount), (2 * BUCKETS, 1))
    for b in np.unique(bucket):
        weights[b] = fit(shares[bucket == b], amount[bucket == b])
    return weights


def score_texts(docs: DataFrame, trains: Column) -> DataFrame:
    """Score each whole ``text`` of ``docs`` by a model learned from the rows where ``trains`` is true.

    Returns the other columns of ``docs`` with ``n_tokens``; ``n_known``, those seen in training;
    ``train_tokens``, the size of the training data; ``base_score``, by single tokens with half a count added to
    each and to one unknown token; and ``score``, the model's log10 probability of the text. In a training text,
    each token is predicted from all others, as when the weights are learned, so that a text is not likely just
    because the model knows it. A null text is empty, which is one token, the end. Without training rows all tokens
    are unknown. Columns of ``docs`` with the name of a new one are replaced.
    """
    new = StructType.fromDDL("n_tokens long, n_known long, train_tokens long, base_score double, score double")
    names = {f.name.lower() for f in new}
    blocks = blocks_for(docs, partitions(docs.sparkSession))
    rest = [F.col(f"`{c}`") for c in docs.columns if c != "text" and c.lower() not in names]
    texts = docs.select(F.struct(*rest).alias("row"), "text", F.coalesce(trains, F.lit(False)).alias("trains"),
                        F.pmod(F.xxhash64(*docs.columns), F.lit(blocks)).cast("int").alias("block"))
    pairs = stored(ask_corpus(texts, blocks, _send, _merge, "u4", "i8", width=6), "ngram-counts")
    release_shuffles(docs.sparkSession)
    slices = pairs.groupBy("slice").agg(F.first("totals").alias("totals"))
    total = slices.agg(F.sum(F.col("totals")[0]).alias("tokens"), F.sum(F.col("totals")[1]).alias("distinct")).first()
    tokens, distinct = total["tokens"] or 0, total["distinct"] or 0
    triples = stored(ask_corpus(texts, blocks, _send_triples, _merge_triples, "u4", "i8", width=6, known=pairs), "ngram-counts")
    release_shuffles(docs.sparkSession)
    answers = pairs.withColumn("triples", F.lit(False)).unionByName(triples.withColumn("triples", F.lit(True)))

    def held_out(table: pa.Table, answers: pa.Table) -> pa.Table:
        t = _tokens(table)
        bucket, shares, _ = _estimates(t, answers, tokens)
        steps = np.where(shares > 0, np.round(-np.log2(np.maximum(shares, 1e-30)) * GRID), ZERO).astype(int)
        packed = (bucket << 24) + (steps << np.array([16, 8, 0])).sum(1)
        rows, _, group = grouped(packed[t.own == 1].astype(np.uint64))
        rows = rows.astype(int)
        return pa.table({"bucket": rows >> 24, "triple": rows >> 16 & ZERO, "pair": rows >> 8 & ZERO, "word": rows & ZERO,
                         "amount": np.bincount(group, minlength=len(rows))})

    def scored(table: pa.Table, answers: pa.Table) -> pa.Table:
        t = _tokens(table)
        bucket, shares, count = _estimates(t, answers, tokens)
        mixed = weights[bucket]
        chance = (mixed[:, :3] * shares).sum(1) + mixed[:, 3] / (distinct + 1)
        base = (count + 0.5) / (tokens + 0.5 * (distinct + 1))
        n, row = table.num_rows, table.column("row").combine_chunks()
        return pa.table({f.name: row.field(i) for i, f in enumerate(row.type)} | {
            "n_tokens": np.bincount(t.owner, minlength=n), "n_known": np.bincount(t.owner[count > 0], minlength=n),
            "train_tokens": np.full(n, tokens), "base_score": np.bincount(t.owner, np.log10(base), n),
            "score": np.bincount(t.owner, np.log10(chance), n)})

    def meet(run, schema) -> DataFrame:
        return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(run, schema)

    steps = ["bucket", "triple", "pair", "word"]
    table = meet(held_out, "bucket long, triple long, pair long, word long, amount long").groupBy(steps).agg(
        F.sum("amount").alias("amount"))
    weights = learn_weights(table.toPandas().to_numpy(np.int64).reshape(-1, 5), distinct)
    release_shuffles(docs.sparkSession)
    return meet(scored, StructType(list(docs.select(*rest).schema) + list(new)))


def text_likelihood(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document by a model of the four fifths of the corpus that are not held out."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 1
    docs = read_corpus(spark, tables, "documents").select("doc_id", "text", held_out.alias("held_out"))
    return score_texts(docs, ~F.col("held_out"))
