"""Find phrases whose words occur together far more often than their parts would by chance.

1. Documents are dealt in blocks. Blocks learn from the whole corpus which of their words and pairs of
   neighbouring words are frequent. A phrase can only be frequent if all its pairs are.
2. Each block counts the phrases that are left in a transducer, which is cut by ranges of first words.
3. The transducers of each range are united, and their counts add up.
4. A phrase is scored at each of its cuts. The count of the first part lies on the phrase's own way through the
   transducer; the rest is looked up in the range where it begins.

Everything is exact. Where step 1 takes two keys for one, it lets more phrases through and loses none.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .batches import partitions, read_corpus, release_shuffles, stored
from .key_counts import answers_of, ask_corpus, blocks_for
from .transducers import Transducer
from .words import LOWER, Words, find_words, grouped, groups, mix

#: Most words in a phrase, and the least number of times that it occurs.
LONGEST, LEAST = 5, 100
#: Phrases returned for each language.
TOP = 2000

_CUTS = np.zeros(256, bool)
_CUTS[[10, 11, 12, 13, *b".,;:!?"]] = True
_SPACES = _CUTS.copy()
_SPACES[[9, 32]] = True


@dataclass
class _Block:
    """The words of a block: keys by language and word, whether the next word follows in the same piece, and texts."""

    word: np.ndarray
    pair: np.ndarray
    linked: np.ndarray
    lang: np.ndarray
    langs: list[str]
    texts: list[Words]

    @classmethod
    def read(cls, table: pa.Table) -> "_Block":
        batch = table.select(["text", "lang"]).combine_chunks().to_batches()[0]
        langs = batch.column("lang").dictionary_encode()
        code = langs.indices.to_numpy()
        # a character before it makes a word of the empty name too
        lang_keys = find_words(pc.binary_join_element_wise("=", langs.dictionary, ""), spaces=np.zeros(256, bool)).hash
        hashes, linked, lang, texts, row = [], [], [], [], 0
        for part in groups(batch):
            words = find_words(part.column("text"), LOWER, _SPACES)
            piece = np.concatenate([[0], np.cumsum(_CUTS[words.data])])[words.start]
            follows = np.zeros(len(piece), bool)
            follows[:-1] = (piece[1:] == piece[:-1]) & (words.text[1:] == words.text[:-1])
            hashes.append(words.hash)
            linked.append(follows)
            lang.append(code[words.text + row])
            row += words.texts
            texts.append(words)
        own = np.concatenate(lang)
        word = mix(np.concatenate(hashes) + lang_keys[own])
        pair = mix(word[:-1] * np.uint64(0x9E3779B97F4A7C15) + word[1:]) if len(word) else word
        return cls(word, pair, np.concatenate(linked), own, langs.dictionary.to_pylist(), texts)

    def keys(self) -> np.ndarray:
        return np.concatenate([self.word, self.pair[self.linked[:-1]]])

    def spell(self, places: np.ndarray) -> list[str]:
        """The words at ``places``."""
        edges = np.cumsum([0, *(len(w.hash) for w in self.texts)])
        part = np.searchsorted(edges, places, "right") - 1
        return [self.texts[p].data[self.texts[p].start[i] : self.texts[p].end[i]].tobytes().decode()
                for p, i in zip(part, places - edges[part])]


def count_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """How often each phrase of up to ``longest`` words occurs in the texts of each language (``text``, ``lang``).

    Words are lower-cased (A-Z) runs without white space; phrases do not go over line ends or ``.,;:!?``. Returns
    ``lang`` (``und`` if missing), ``phrase`` (words joined by spaces), ``words``, ``count`` and ``heads``, the counts of its
    beginnings and of itself, for phrases that occur ``least`` times or more. The empty phrase has the number of
    all words. Null texts are empty, and repeated rows count each.
    """
    blocks = blocks_for(docs, partitions(docs.sparkSession))
    ranges = max(partitions(docs.sparkSession), blocks // 8)
    texts = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"),
                        F.pmod(F.xxhash64(*docs.columns), F.lit(blocks)).cast("int").alias("block"))
    number = "u1" if least < 256 else "u8"

    def send(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        keys, _, group = grouped(_Block.read(table).keys())
        return keys, np.minimum(np.bincount(group, minlength=len(keys)), least)

    def merge(keys: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, list[int]]:
        distinct, _, group = grouped(keys)
        return (np.bincount(group, numbers, len(distinct)) >= least)[group], []

    answers = stored(ask_corpus(texts, blocks, send, merge, number, "?", width=5), "phrase-pairs")
    release_shuffles(docs.sparkSession)
    edges = np.arange(ranges + 1) * (2**64 // ranges)

    def count(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block.read(table)
        _, _, group = grouped(block.keys())
        frequent = answers_of(answers, "?")[group]
        words, linked = frequent[: len(block.word)], np.zeros(len(block.word), bool)
        linked[:-1][block.linked[:-1]] = frequent[len(block.word) :]
        linked[:-1] &= words[:-1] & words[1:]
        out = []
        for code, lang in enumerate(block.langs):
            own = np.flatnonzero(block.lang == code)
            total, own = len(own), own[words[own]]
            names, first, word = grouped(block.word[own])
            spelling = np.array(block.spell(own[first]), object)
            borders = np.searchsorted(names, edges[:-1].astype(np.uint64))
            whole = Transducer.build(word, linked[own], longest)
            for i, part in enumerate(whole.cut(np.append(borders, len(names)))):
                if len(part.levels[0][0]) or not i:
                    used, renamed = np.unique(np.concatenate([x[1] for x in part.levels]), return_inverse=True)
                    out.append({"lang": lang, "range": i, "total": 0 if i else total, "spelling": spelling[used].tolist(),
                                "sizes": [len(x[0]) for x in part.levels], "word": renamed.tolist(),
                                "before": np.concatenate([x[0] for x in part.levels]).tolist(),
                                "count": np.concatenate([x[2] for x in part.levels]).tolist()})
        return pa.Table.from_pylist(out, _TRANSDUCER)

    def unite(table: pa.Table) -> pa.Table:
        spelling = pc.unique(table.column("spelling").combine_chunks().flatten())
        parts = []
        for row in range(table.num_rows):
            before, word, count = (table.column(c)[row].values.to_numpy() for c in ("before", "word", "count"))
            cuts = np.cumsum(table.column("sizes")[row].as_py())[:-1]
            places = pc.index_in(table.column("spelling")[row].values, spelling).to_numpy()
            parts.append(Transducer(list(zip(*(np.split(x, cuts) for x in (before, word, count))))).renamed(places))
        names, lang = spelling.to_pylist(), table.column("lang")[0].as_py()
        out = [{"lang": lang, "phrase": " ".join(names[w] for w in words), "words": len(words), "count": counts[-1], "heads": counts}
               for words, counts in Transducer.union(parts).phrases(least)]
        total = pc.sum(table.column("total")).as_py()
        if total:
            out.append({"lang": lang, "phrase": "", "words": 0, "count": total, "heads": []})
        return pa.Table.from_pylist(out, _PHRASE)

    parts = texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        count, "lang string, range int, total long, spelling array<string>, sizes array<int>, word array<int>, "
               "before array<int>, count array<long>")
    return parts.groupBy("lang", "range").applyInArrow(
        unite, "lang string, phrase string, words int, count long, heads array<long>")


_TRANSDUCER = pa.schema([
    ("lang", pa.string()), ("range", pa.int32()), ("total", pa.int64()), ("spelling", pa.list_(pa.string())),
    ("sizes", pa.list_(pa.int32())), ("word", pa.list_(pa.int32())), ("before", pa.list_(pa.int32())), ("count", pa.list_(pa.int64()))])
_PHRASE = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("words", pa.int32()), ("count", pa.int64()),
                     ("heads", pa.list_(pa.int64()))])


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts would by chance.

    A phrase of two words or more that occurs ``a`` times among the ``n`` words of its language is cut in two parts
    that occur ``l`` and ``r`` times; its score is the whole part of 1000 * a * n / (l * r) at the cut where that is
    least, the first of equal ones. Phrases that always occur inside the same longer phrase are left out. Returns
    ``lang``, ``rank`` from 1, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``; equal scores go by ``a``, then by the phrase's bytes.
    See :func:`count_phrases` for words, and for texts and languages that are missing.
    """
    counts = stored(count_phrases(docs, longest, least), "phrase-counts")
    total = counts.where("words = 0").select("lang", F.col("count").alias("n"))
    found = counts.where("words >= 2").select("lang", "phrase", "words", F.col("count").alias("a"), "heads",
                                              F.split("phrase", " ").alias("parts"))

    def span(start: str, length: str) -> Column:
        return F.array_join(F.slice("parts", F.expr(start), F.expr(length)), " ")

    cuts = found.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", F.element_at("heads", F.col("k")).alias("l"), span("k + 1", "words - k").alias("rest"))
    rests = counts.where("words >= 1").select("lang", F.col("phrase").alias("rest"), F.col("count").alias("r"))
    cuts = cuts.join(rests, ["lang", "rest"]).join(total, "lang")
    wide = {c: F.col(c).cast("decimal(18,0)") for c in ("a", "n", "l", "r")}
    cuts = cuts.withColumn("above", F.lit(1000).cast("decimal(4,0)") * (wide["a"] * wide["n"])).withColumn("below", wide["l"] * wide["r"])
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r")).alias("cut"))

    inner = found.where("words > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
    inner = inner.groupBy("lang", span("start", "size").alias("phrase")).agg(F.max("a").alias("longer"))
    kept = scored.join(inner, ["lang", "phrase"], "left").where("longer is null or longer < a")
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    return kept.select("lang", "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").cast("long").alias("score")).withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def corpus_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The strongest phrases of each language in the documents."""
    return collocations(read_corpus(spark, tables, "documents").select("doc_id", "text", "lang"))
