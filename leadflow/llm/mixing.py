"""Mix sources to target weights by a low-discrepancy schedule.

The mix is a row of slots of equal length. Each slot has a point of the golden-ratio sequence, and the
source whose share of the unit interval holds that point fills it. The k-th slot of a source takes the
k-th block of the source's shuffled documents, laid end to end and repeated as often as allowed. The
sources are therefore interleaved evenly from the first slot to the last.

Everything is DataFrame work. No step gathers a source in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .batches import read_corpus, stored
from .running import total_before

#: Words in a slot.
BLOCK_WORDS = 64
#: Weights of the sources in order of their names; they repeat when there are more sources.
WEIGHTS = (1, 2, 3)
#: How often the mix may take a document at most.
MAX_REPEATS = 3

#: Rows that one task sorts at most, about.
ROWS_PER_PART = 50_000
GOLDEN = 0.6180339887498949
#: The fractional part of 2**20 times the golden ratio's, to 16 digits.
GOLDEN_LEAP = (2**20 * 6180339887498948482045868343656381177203 % 10**40) / 10**40


def count_words(text: str) -> Column:
    """Number of words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source_size`` and ``target`` of each source, and its share ``low`` to ``high`` of the unit interval.

    The sources share the size of the whole corpus by weight. A target stops at ``max_repeats`` times the
    source's size, and the others share what it leaves. That has a closed form: with the sources sorted by
    limit over weight, those before some place are at their limit and the rest are at a common level per
    unit of weight. The windows here see one row per source.
    """
    everything = Window.partitionBy(F.lit(0))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    sources = sources.withColumn("number", F.row_number().over(by_name) - 1)
    sources = sources.withColumns({
        "weight": F.element_at(F.array(*map(F.lit, weights)), F.col("number") % len(weights) + 1).cast("double"),
        "limit": F.col("source_size") * float(max_repeats),
        "corpus": F.sum("source_size").over(everything)})
    by_level = Window.partitionBy(F.lit(0)).orderBy(F.col("limit") / F.col("weight"), "number")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    sources = sources.withColumn(
        "level", (F.col("corpus") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / left)
    ratio = F.col("limit") / F.col("weight")
    first_free = F.min(F.when(F.col("level") <= ratio, F.struct(ratio, "number", "level"))).over(everything)
    level = first_free["level"]
    sources = sources.withColumn("target", F.least(F.col("limit"), F.coalesce(level * F.col("weight"), "limit")))
    upto = by_name.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sources = sources.withColumn("high", F.sum("target").over(upto) / F.sum("target").over(everything))
    return sources.select(
        "source", "number", "source_size", "target",
        F.coalesce(F.lag("high").over(by_name), F.lit(0.0)).alias("low"),
        F.when(F.lead("number").over(by_name).isNull(), 1.0).otherwise(F.col("high")).alias("high"))


def schedule(spark: SparkSession, targets: DataFrame, slots: int, sources: int) -> DataFrame:
    """``slot``, the ``number`` of its source, and ``place``: how many slots the source had before.

    The unit interval is cut into cells so that points meet only the sources of their own cell. With four
    times as many cells as sources, that is 1.25 sources for each point at most, however uneven they are.
    """
    cells = 4 * max(sources, 1)
    spans = targets.where("high > low").select("number", "low", "high", F.explode(F.sequence(
        F.floor(F.col("low") * cells), F.least(F.floor(F.col("high") * cells), F.lit(cells - 1)))).alias("cell"))
    point = (F.floor(F.col("id") / 2**20) * GOLDEN_LEAP + (F.col("id") % 2**20 + 1) * GOLDEN) % 1.0
    points = spark.range(slots).select(F.col("id").alias("slot"), point.alias("point"))
    filled = points.withColumn("cell", F.floor(F.col("point") * cells)).join(spans, "cell").where(
        "point >= low and point < high").select("slot", "number", F.floor(F.col("slot") / ROWS_PER_PART).alias("part"))
    return total_before(stored(filled, "mix-slots"), "number", "part", ["slot"], F.lit(1), "place").drop("part")


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                  block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """Mix ``docs`` (``doc_id``, ``source``, ``text``); return the documents and the mix.

    The documents have ``row`` (a number for each input row), ``doc_id``, ``source``, ``size``,
    ``source_size`` and ``target``. The mix has ``slot``, ``row``, ``first`` and ``taken``: in that slot,
    ``taken`` words of the document from word ``first``. A null source is a source of its own, named
    last. Repeated rows are documents of their own. Texts without words are never taken; without
    any word at all the mix is empty. Reruns give the same mix, as documents are shuffled by a hash.
    """
    spark = docs.sparkSession
    sizes = stored(docs.select("doc_id", "source", count_words("text").alias("size"),
                               F.monotonically_increasing_id().alias("row")), "mix-sizes")
    targets = stored(source_targets(sizes, weights, max_repeats), "mix-targets")
    total = targets.agg(F.count(F.lit(1)).alias("sources"), F.sum("source_size").alias("words")).first()
    words = total["words"] or 0
    slots = stored(schedule(spark, targets, -(-words // block_words), total["sources"]), "mix-places")
    known = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).select(
        "row", "doc_id", sizes["source"], "size", "number", "source_size", "target")
    known = stored(known, "mix-documents")

    parts = known.count() // ROWS_PER_PART + 1
    shuffled = known.where("size > 0").withColumn("key", F.xxhash64("doc_id", F.lit(weights[0])))
    shuffled = shuffled.withColumn("part", F.floor((F.col("key") / 2.0**64 + 0.5) * parts))
    placed = total_before(shuffled, "number", "part", ["key", "doc_id", "size", "row"], F.col("size"), "offset")

    taken = slots.groupBy("number").agg((F.count(F.lit(1)) * block_words).alias("wanted"))
    end = F.least(F.col("wanted"), F.col("source_size") * max_repeats)
    rounds = placed.join(taken, "number").withColumn("end", end).where("offset < end").withColumn(
        "start", F.explode(F.sequence("offset", F.col("end") - 1, "source_size")))
    blocks = rounds.withColumn("stop", F.least(F.col("start") + F.col("size"), F.col("end"))).withColumn(
        "place", F.explode(F.sequence(F.floor(F.col("start") / block_words),
                                      F.floor((F.col("stop") - 1) / block_words))))
    first = F.greatest("start", F.col("place") * block_words)
    last = F.least("stop", (F.col("place") + 1) * block_words)
    mix = blocks.join(slots, ["number", "place"]).select(
        "slot", "row", (first - F.col("start")).alias("first"), (last - first).alias("taken"))
    return known, mix


def words_taken(known: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents with ``taken``: how many of their words the mix takes, repeats counted."""
    taken = mix.groupBy("row").agg(F.sum("taken").alias("taken"))
    return known.join(taken, "row", "left").withColumn("taken", F.coalesce("taken", F.lit(0)).cast("long"))


def repeat_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with each row as often as the mix takes it, in whole documents.

    Only the document at which a source's last slot ends can be taken in part; it counts as taken if at
    least half of it is. Documents without words go.
    """
    known, mix = mix_documents(docs)
    copies = words_taken(known, mix).where("size > 0").groupBy("doc_id", "source").agg(
        F.round(F.sum("taken") / F.sum("size")).cast("int").alias("copies")).where("copies > 0")
    return docs.alias("d").join(copies.alias("c"), F.expr("d.doc_id <=> c.doc_id and d.source <=> c.source")).where(
        count_words("d.text") > 0).select(
        "d.*", F.explode(F.sequence(F.lit(1), "c.copies")).alias("_copy")).drop("_copy")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, with the sources' targets."""
    known, mix = mix_documents(read_corpus(spark, tables, "documents"))
    return words_taken(known, mix).select("doc_id", "source", "size", "source_size", "target", "taken")
