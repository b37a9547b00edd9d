"""Remove passages that an earlier document already has.

Every window of 13 consecutive words gets a Rabin-Karp hash. A window goes if a document with a smaller
id has the same one, and overlapping windows merge into maximal intervals, so that a copied passage goes
as a whole, whatever its length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .batches import partitions, read_corpus, release_shuffles, stored
from .key_counts import answers_of, ask_corpus, blocks_for
from .words import Words, distinct, find_words, grouped, groups, sorting, windows

#: Words in a window: the shortest passage that counts as copied.
WINDOW_WORDS = 13

_SPAN = pa.struct([("first", pa.int32()), ("last", pa.int32())])
_LAST = np.iinfo(np.int64).max


def _in_blocks(docs: DataFrame, blocks: int) -> DataFrame:
    """Give each document a ``block`` that rises with its id. Documents without an id come last."""
    edges = docs.select(F.col("row.doc_id").cast("double").alias("id")).approxQuantile(
        "id", [i / blocks for i in range(1, blocks)], 0.1 / blocks)
    splits = [-float("inf"), *sorted({x for x in edges if x is not None}), float("inf")]
    ids = docs.withColumn("id", F.col("row.doc_id").cast("double"))
    if len(splits) == 2:
        return ids.withColumn("block", F.lit(0)).drop("id")
    bucket = Bucketizer(splits=splits, inputCol="id", outputCol="bucket", handleInvalid="keep")
    return bucket.transform(ids).withColumn("block", F.col("bucket").cast("int")).drop("id", "bucket")


def _windows(table: pa.Table, n: int) -> tuple[pa.Table, np.ndarray, list[Words], np.ndarray, np.ndarray, np.ndarray]:
    """A block's rows by rising id, their ids, words, and of each window its hash, first word and row."""
    row = table.column("row").combine_chunks()
    ids = row.field("doc_id").cast(pa.int64()).fill_null(_LAST).to_numpy()
    order = np.argsort(ids, kind="stable")
    row, ids = row.take(pa.array(order)), ids[order]
    batch = pa.RecordBatch.from_arrays([row.field("text")], ["text"])
    found = [find_words(part.column(0)) for part in groups(batch)]
    hashes, firsts, owners, words, texts = [], [], [], 0, 0
    for x in found:
        hash_, at = windows(x, n)
        hashes.append(hash_)
        firsts.append(at + words)
        owners.append(x.text[at] + texts)
        words += len(x.hash)
        texts += x.texts
    return row, ids, found, np.concatenate(hashes), np.concatenate(firsts), np.concatenate(owners)


def _seen_before(keys: np.ndarray, _: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Whether an earlier block has the key too."""
    order = sorting(keys)
    ordered, seen = keys[order], np.zeros(len(keys), bool)
    seen[order[1:]] = ordered[1:] == ordered[:-1]
    return seen, []


def remove_repeated_passages(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the words that belong to a window which a smaller ``doc_id`` has too.

    ``text`` loses those words and the space after each; all other characters stay. Adds ``n_words``,
    ``n_removed`` and ``removed``: the maximal intervals of removed words, as ``first`` and ``last`` (words
    count from 0). A null text stays null and has no words. Rows with the same id do not remove each other's
    passages. A missing id counts as the largest. Other columns pass through; those named like a new one
    are replaced.
    """
    new = StructType.fromDDL("n_words long, n_removed long, removed array<struct<first: int, last: int>>")
    names = {f.name.lower() for f in new}
    docs = docs.select([F.col(f"`{c}`") for c in docs.columns if c.lower() not in names])
    blocks = blocks_for(docs, partitions(docs.sparkSession))
    texts = _in_blocks(docs.select(F.struct("*").alias("row")), blocks)

    def send(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return distinct(_windows(table, window_words)[3]), np.zeros(0)

    def finish(table: pa.Table, answers: pa.Table) -> pa.Table:
        row, ids, found, hashes, firsts, owners = _windows(table, window_words)
        _, first, group = grouped(hashes)
        gone = (ids[owners] > ids[owners[first]][group]) | answers_of(answers, "?")[group]
        covered = np.zeros(sum(len(x.hash) for x in found) + window_words + 1, np.int32)
        covered[firsts[gone]] += 1
        covered[firsts[gone] + window_words] -= 1
        covered = np.cumsum(covered) > 0
        texts, counts, removed, spans, base = [], [], [], [], 0
        for x in found:
            edge = x.first
            for i in range(x.texts):
                a, b = edge[i], edge[i + 1]
                cut = covered[base + a : base + b]
                counts.append(b - a)
                removed.append(int(cut.sum()))
                data = x.data[x.edges[i] : x.edges[i + 1]]
                if removed[-1]:
                    turns = np.flatnonzero(np.diff(np.concatenate([[0], cut.view(np.int8), [0]]))).reshape(-1, 2)
                    spans.append([{"first": int(p), "last": int(q) - 1} for p, q in turns])
                    keep = np.ones(len(data), bool)
                    for p, q in turns:
                        stop = x.start[a + q] if a + q < b else x.edges[i + 1]
                        keep[x.start[a + p] - x.edges[i] : stop - x.edges[i]] = False
                    data = data[keep]
                else:
                    spans.append([])
                texts.append(data.tobytes())
            base += len(x.hash)
        kept = pa.array(texts, pa.binary()).cast(pa.string())
        kept = pc.if_else(row.field("text").is_valid(), kept, pa.scalar(None, pa.string()))
        columns = {f.name: kept if f.name == "text" else row.field(f.name) for f in row.type}
        return pa.table(columns | {"n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                                   "removed": pa.array(spans, pa.list_(_SPAN))})

    answers = stored(ask_corpus(texts, blocks, send, _seen_before, "u1", "?", width=7), "passage-windows")
    release_shuffles(docs.sparkSession)
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        finish, StructType(list(docs.schema) + list(new)))


def passage_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """How many words each document loses to earlier ones, and a digest of the words that it keeps."""
    docs = remove_repeated_passages(read_corpus(spark, tables, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return docs.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))
