"""Join documents whose sets of word n-grams are alike, and group what is joined.

MinHash signatures are cut into bands; documents that agree in a whole band are candidates, and every
candidate pair is verified on the full n-gram sets. Texts with equal sets count as one until the end, so
a text that was copied a million times is compared once.

A band's bucket may hold thousands of variants of one text, and their pairs would grow with the square of
that. So each member is first compared with one other only: the bucket's smallest id, and then the member
that has the most links by now, which tends to be the text that the others were made from. What is alike is
grouped. Only members that this leaves outside the group of that text are compared with the members of
other groups. Pairs within a group are already joined; no pair between groups is left out.

That gives the groups, but not how many links a text has. For this, the texts of each group are compared all
with all. Both steps compare a block of texts with another in each task, so a large bucket or group is
spread over many tasks, and return groups that meet, or counts, but not the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import read_corpus, release_shuffles, stored
from .groups import group_links
from .words import distinct, find_words, grouped, groups, mix, windows

#: Words in an n-gram.
NGRAM_WORDS = 5
#: Least Jaccard similarity of a link.
SIMILARITY = 0.8
#: Share of the pairs at exactly that similarity which have to become candidates.
RECALL = 0.999
#: Hashes in a band.
BAND_ROWS = 5
#: Texts, and n-grams of these, in a block at most, about. A task compares two blocks.
BLOCK_TEXTS, BLOCK_NGRAMS = 2048, 2_000_000
#: N-grams that are compared at a time.
COLUMNS = 2048


def bands_for(similarity: float, recall: float, rows: int) -> int:
    """How many bands of ``rows`` hashes make a pair of that similarity a candidate with that chance."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def _ngrams(words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of each text and the text's number. A shorter text is one n-gram of all its words."""
    hashes, at = windows(words, n)
    owner = words.text[at]
    first = words.first
    count = np.diff(first)
    short = np.flatnonzero((count > 0) & (count < n))
    if not len(short):
        return hashes, owner
    whole = [int.from_bytes(words.hash[first[i] : first[i] + count[i]].tobytes(), "little") % (2**64 - 59) for i in short]
    hashes, owner = np.concatenate([hashes, mix(np.array(whole, np.uint64))]), np.concatenate([owner, short])
    order = np.argsort(owner, kind="stable")
    return hashes[order], owner[order]


def signatures(docs: DataFrame, ngram_words: int, bands: int, rows: int) -> DataFrame:
    """``doc_id``, ``raw`` (a hash of the text), ``content`` (equal for equal n-gram sets) and ``bands`` of each
    document; the last two are null without words."""
    factors = np.random.default_rng(5).integers(0, 2**63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in groups(batch):
                words = find_words(part.column("text"))
                hashes, owner = _ngrams(words, ngram_words)
                full = distinct(owner)
                out = np.zeros((words.texts, bands), np.uint64)
                content = np.zeros(words.texts, np.uint64)
                if len(full):
                    edges = np.searchsorted(owner, full)
                    for band in range(bands):
                        key = np.full(len(full), np.uint64(band + 1))
                        for factor in factors[band * rows : (band + 1) * rows]:
                            key = mix(key + np.minimum.reduceat(hashes * factor, edges))
                        out[full, band] = key
                    for i, a, b in zip(full, edges, np.append(edges[1:], len(owner))):
                        content[i] = _content(distinct(hashes[a:b]))
                empty = np.ones(words.texts, bool)
                empty[full] = False
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(words.texts + 1) * bands, pa.int32()), pa.array(out.view(np.int64).ravel()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("raw"), pa.array(content.view(np.int64), mask=empty), lists],
                    ["doc_id", "raw", "content", "bands"])

    return docs.select("doc_id", "text", F.xxhash64("text").alias("raw")).mapInArrow(
        run, "doc_id long, raw long, content long, bands array<long>")


def _content(ngrams: np.ndarray) -> np.uint64:
    """One number for a set of n-grams."""
    return mix(np.add.reduce(mix(ngrams), keepdims=True) + np.uint64(len(ngrams)))[0]


def ngram_sets(docs: DataFrame, ngram_words: int) -> DataFrame:
    """``content`` and ``ngrams`` of each text: a number for the set, and its sorted hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in groups(batch):
                words = find_words(part.column("text"))
                hashes, owner = _ngrams(words, ngram_words)
                edges = np.searchsorted(owner, np.arange(words.texts + 1))
                sets = [distinct(hashes[a:b]) for a, b in zip(edges[:-1], edges[1:])]
                content = np.array([_content(x) for x in sets], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(content), pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64()))],
                    ["content", "ngrams"])

    return docs.select("text").mapInArrow(run, "content long, ngrams array<long>")


def verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose n-gram sets have that Jaccard similarity, with ``score``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                both = np.sort(np.concatenate([x.values.to_numpy(), y.values.to_numpy()]))
                common = int((both[1:] == both[:-1]).sum())
                scores.append(common / (len(both) - common))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(scores, pa.float64())],
                                             ["a", "b", "score"])

    left = sets.select(F.col("content").alias("a"), F.col("ngrams").alias("x"))
    right = sets.select(F.col("content").alias("b"), F.col("ngrams").alias("y"))
    both = pairs.join(left.hint("merge"), "a").join(right.hint("merge"), "b")
    return both.select("a", "b", "x", "y").mapInArrow(run, "a long, b long, score double").where(
        F.col("score") >= similarity)


def _runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each value of ``keys``, which follow each other, however they are cut into batches."""
    held, last = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        key = np.stack([batch.column(k).to_numpy() for k in keys], 1)
        cuts = (np.flatnonzero((key[1:] != key[:-1]).any(1)) + 1).tolist()
        for a, b in zip([0, *cuts], [*cuts, len(key)]):
            if held and tuple(key[a]) != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = tuple(key[a])
    if held:
        yield pa.Table.from_batches(held)


def alike(ngrams: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray, similarity: float) -> np.ndarray:
    """Whether each text on the left is alike with each on the right, as a matrix.

    ``ngrams`` holds the distinct n-grams of one text after the other, ``sizes`` their numbers. ``left`` and
    ``right`` are the numbers of the texts on each side.
    """
    _, _, gram = grouped(ngrams.view(np.uint64))
    shared = np.bincount(gram) > 1
    kept = shared[gram]
    column, row = (np.cumsum(shared) - 1)[gram[kept]], np.repeat(np.arange(len(sizes)), sizes)[kept]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    common = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        has = np.zeros((len(sizes), min(COLUMNS, int(shared.sum()) - start)), np.float32)
        has[row[a:b], column[a:b] - start] = 1
        common += has[left] @ has[right].T
    out = np.empty(common.shape, bool)
    for i, text in enumerate(left):
        out[i] = common[i] / (sizes[text] + sizes[right] - common[i].astype(np.float64)) >= similarity
    return out


def _blocks() -> Column:
    """How many blocks the texts of a group make, by their number and by their n-grams."""
    return F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_TEXTS, F.sum("length") / BLOCK_NGRAMS)).cast("int")


def _others(blocks: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))


def _own(text: str, blocks: str) -> Column:
    return F.pmod(F.xxhash64(text), blocks).cast("int")


def _sides(part: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    lists = part.column("ngrams").combine_chunks()
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy()


def meeting_groups(labelled: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs of groups (``a``, ``b``) with a text each that are alike and share a bucket.

    ``labelled`` has ``first`` (the text that stands for a bucket), ``content``, ``own`` (its group) and ``leading``, the
    group of the bucket's first text. Texts outside that group are compared with all members, in blocks.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _runs(batches, ["first", "row", "column"]):
            outside = np.asarray(part.column("outside"))
            left, right = np.flatnonzero(outside), np.flatnonzero(~outside)
            own = part.column("own").to_numpy()
            i, j = np.nonzero(alike(*_sides(part), left, right, similarity)) if len(left) and len(right) else ([], [])
            pairs = np.stack([own[left[i]], own[right[j]]], 1) if len(i) else np.zeros((0, 2), np.int64)
            pairs = np.unique(np.sort(pairs[pairs[:, 0] != pairs[:, 1]], 1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    sized = labelled.join(sets.select("content", F.size("ngrams").alias("length")).hint("merge"), "content")
    outside = sized.where("own != leading")
    rows = outside.groupBy("first").agg(_blocks().alias("rows"))
    columns = sized.join(rows, "first").groupBy("first").agg(_blocks().alias("columns"), F.first("rows").alias("rows"))
    dealt = sized.select("first", "content", "own", "leading").join(columns, "first")
    key = ["first", "row", "column", "content", "own", "outside"]
    asking = dealt.where("own != leading").select(
        "*", _own("content", "rows").alias("row"), _others("columns").alias("column"), F.lit(True).alias("outside"))
    asked = dealt.select(
        "*", _own("content", "columns").alias("column"), _others("rows").alias("row"), F.lit(False).alias("outside"))
    both = asking.select(key).unionByName(asked.select(key)).join(sets.hint("merge"), "content")
    return both.repartition("first", "row", "column").sortWithinPartitions("first", "row", "column").mapInArrow(
        run, "a long, b long").distinct()


def link_counts(classes: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """``content`` and ``links``, the number of texts in its class (``content``, ``class``) that it is alike with."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _runs(batches, ["class", "low", "high"]):
            own, low, high = (part.column(c).to_numpy() for c in ("own", "low", "high"))
            counts = np.zeros(len(own), np.int64)
            left = right = np.arange(len(own))
            if low[0] != high[0]:
                left, right = np.flatnonzero(own == low), np.flatnonzero(own == high)
            found = alike(*_sides(part), left, right, similarity)
            if low[0] == high[0]:
                np.fill_diagonal(found, False)
            else:
                counts[right] += found.sum(0)
            counts[left] += found.sum(1)
            yield pa.RecordBatch.from_arrays([part.column("content").combine_chunks(), pa.array(counts)],
                                             ["content", "links"])

    lengths = sets.select("content", F.size("ngrams").alias("length"))
    large = classes.join(lengths, "content").groupBy("class").agg(_blocks().alias("blocks")).where("blocks > 1")
    dealt = classes.join(large, "class", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))).select(
        "content", "class", _own("content", "blocks").alias("own"), _others("blocks").alias("other"))
    dealt = dealt.select("content", "class", "own", F.least("own", "other").alias("low"),
                         F.greatest("own", "other").alias("high"))
    pairs = dealt.join(sets.hint("merge"), "content").repartition("class", "low", "high").sortWithinPartitions(
        "class", "low", "high")
    return pairs.mapInArrow(run, "content long, links long").groupBy("content").agg(F.sum("links").alias("links"))


def join_alike(docs: DataFrame, ngram_words: int = NGRAM_WORDS, similarity: float = SIMILARITY,
               recall: float = RECALL, rows: int = BAND_ROWS) -> tuple[DataFrame, DataFrame]:
    """Return the members and the number of links of each text.

    The members have ``doc_id``, ``content`` (a number for the set of n-grams), ``text_id`` (the smallest id with that
    set), ``class_id`` (the smallest id that links lead to), ``raw`` (a hash of the text as it is) and ``leads``, true
    for the one text of each class that has the class's id. The numbers have ``text_id``, ``content`` and ``links``, which
    counts the other texts that are alike; texts without any are left out. They are computed only where they
    are used. A text shorter than an n-gram is one n-gram of all its words. Documents without words, or
    without an id, are alone: their ``text_id`` and ``class_id`` are their own id. Rows with the same id but
    different texts count each.
    """
    spark = docs.sparkSession
    signed = stored(signatures(docs, ngram_words, bands_for(similarity, recall, rows), rows), "alike-signatures")
    texts = signed.where("content is not null and doc_id is not null").groupBy("content").agg(
        F.min(F.struct("doc_id", "bands")).alias("first")).select("content", "first.*")
    texts = stored(texts.select("content", F.col("doc_id").alias("text_id"), "bands"), "alike-texts")
    banded = texts.select("content", F.explode("bands").alias("band"))
    smallest = banded.groupBy("band").agg(F.min("content").alias("first"), F.count(F.lit(1)).alias("members"))
    buckets = stored(banded.join(smallest.where("members > 1").hint("merge"), "band").drop("members"), "alike-buckets")
    wanted = buckets.select("content").distinct()
    ids = texts.join(wanted, "content", "left_semi").select(F.col("text_id").alias("doc_id")).distinct()
    sets = ngram_sets(docs.join(ids.hint("merge"), "doc_id", "left_semi"), ngram_words)
    sets = stored(sets.dropDuplicates(["content"]), "alike-sets")
    release_shuffles(spark)

    def with_first(buckets: DataFrame) -> DataFrame:
        """The pairs of each member and the first of its bucket."""
        return buckets.where("first != content").select(
            F.least("first", "content").alias("a"), F.greatest("first", "content").alias("b")).distinct()

    pairs = stored(with_first(buckets), "alike-pairs")
    links = stored(verified(pairs, sets, similarity), "alike-links")
    degrees = links.select(F.explode(F.array("a", "b")).alias("content")).groupBy("content").count()
    central = buckets.join(degrees, "content", "left").groupBy("band").agg(
        F.max(F.struct(F.coalesce("count", F.lit(0)), "content")).alias("most"))
    buckets = stored(buckets.select("band", "content").join(
        central.select("band", F.col("most.content").alias("first")).hint("merge"), "band"), "alike-buckets")
    more = stored(with_first(buckets).join(pairs, ["a", "b"], "left_anti"), "alike-pairs")
    links = stored(links.unionByName(verified(more, sets, similarity)).select("a", "b"), "alike-links")

    found = stored(group_links(links), "alike-groups")
    labelled = buckets.select("first", "content").distinct().join(
        found.withColumnsRenamed({"id": "content", "group": "own"}), "content", "left").join(
        found.withColumnsRenamed({"id": "first", "group": "leading"}), "first", "left")
    labelled = stored(labelled.select("first", "content", F.coalesce("own", "content").alias("own"),
                                      F.coalesce("leading", "first").alias("leading")), "alike-labelled")
    links = stored(links.unionByName(meeting_groups(labelled, sets, similarity)), "alike-links")
    classes = stored(group_links(links).select(F.col("id").alias("content"), F.col("group").alias("class")), "alike-classes")

    named = texts.select("content", "text_id")
    leaders = classes.join(named, "content").groupBy("class").agg(F.min(F.struct("text_id", "content")).alias("leader"))
    known = named.join(classes, "content", "left").join(leaders, "class", "left").select(
        "content", "text_id", F.coalesce("leader.text_id", "text_id").alias("class_id"),
        F.coalesce(F.col("leader.content") == F.col("content"), F.lit(True)).alias("leads"))
    members = signed.select("doc_id", "raw", "content").join(known, "content", "left").select(
        "doc_id", "content", F.coalesce("text_id", "doc_id").alias("text_id"), F.coalesce("class_id", "doc_id").alias("class_id"),
        "raw", F.coalesce(F.col("leads") & (F.col("doc_id") == F.col("text_id")), F.col("content").isNull()).alias("leads"))
    return members, link_counts(classes, sets, similarity).join(named, "content")


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to, and its number of links.

    ``n_links`` counts the links of the document's text to other texts, and one to the first document with the
    same text unless it is that itself.
    """
    members, links = join_alike(read_corpus(spark, tables, "documents"))
    return members.join(links.drop("text_id"), "content", "left").select(
        "doc_id", "class_id", "text_id",
        (F.coalesce("links", F.lit(0)) + (F.col("doc_id") != F.col("text_id")).cast("long")).alias("n_links"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class of near-duplicates: the one with the smallest id.

    Documents without an id stay. Rows with the same id and text are one document; different texts under
    the same id are judged each.
    """
    members, _ = join_alike(docs)
    copies = members.where("doc_id is not null and not leads").select(F.col("doc_id").alias("_id"), F.col("raw").alias("_raw"))
    named = docs.where("doc_id is not null").withColumn("_hash", F.xxhash64("text"))
    kept = named.join(copies.distinct(), (F.col("doc_id") == F.col("_id")) & (F.col("_hash") == F.col("_raw")), "left_anti")
    return kept.dropDuplicates(["doc_id", "_hash"]).select(docs.columns).unionByName(docs.where("doc_id is null"))
