"""Quality rules for documents and for the hosts they come from.

Each document gets counts from its whole text and a verdict by fixed rules. The failures of each host are
added up, its failure rate is drawn towards the corpus by an empirical beta prior, and documents of
hosts whose rate stays too high are rejected as well.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import add_columns, read_corpus, stored
from .words import find_words, grouped, mix, windows

#: Documents with fewer words fail.
MIN_WORDS = 50
#: Documents with more than this share of words in repeated three-word windows fail.
MAX_REPEATED = 0.5
#: Documents with more symbols per word fail.
MAX_SYMBOLS = 0.3
#: Hosts whose shrunk failure rate is higher are rejected.
MAX_HOST_RATE = 0.5

SYMBOLS = "#*$%&|<>"

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(SYMBOLS.encode())] = True


def _per_text(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[edges])


def _count(batch: pa.RecordBatch) -> list[pa.Array]:
    words = find_words(batch.column("text"))
    n = words.texts
    in_word = np.zeros(len(words.data) + 1, np.int8)
    in_word[words.start] += 1
    in_word[words.end] -= 1
    in_word = np.cumsum(in_word[:-1], dtype=np.int8).astype(bool)
    first_bytes = (words.data & 0xC0) != 0x80
    repeated_lines = np.zeros(n, np.int64)
    for i in range(n):
        text = words.data[words.edges[i] : words.edges[i + 1]].tobytes()
        lines = [x for x in text.split(b"\n") if x and not x.isspace()]
        repeated_lines[i] = len(lines) - len(set(lines))
    triples, at = windows(words, 3)
    _, _, group = grouped(mix(triples + words.text[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    at = at[np.bincount(group)[group] > 1]
    covered = np.zeros(len(words.hash) + 3, bool)
    for k in range(3):
        covered[at + k] = True
    return [pa.array(x, pa.int64()) for x in (
        np.bincount(words.text, minlength=n), _per_text(in_word & first_bytes, words.edges),
        _per_text(_SYMBOL[words.data], words.edges), repeated_lines,
        np.bincount(words.text[covered[: len(words.hash)]], minlength=n))]


def count_text(docs: DataFrame) -> DataFrame:
    """Add counts over each whole text. A null text counts as empty.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, those of ``SYMBOLS``;
    ``n_dup_lines``, lines with a word that equal an earlier line; ``n_repeat_words``, the words covered by
    three-word windows that occur twice or more in the text.
    """
    return add_columns(docs, _count, "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                                     "n_repeat_words long")


def base_failed() -> Column:
    """Whether a document is too short or mostly repeats itself."""
    return (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))


def rules_failed() -> Column:
    """Whether a document breaks any rule: the base rules, or too many symbols."""
    return base_failed() | (F.col("n_symbols") > MAX_SYMBOLS * F.col("n_words"))


def host_rates(docs: DataFrame, host: str, failed: Column) -> DataFrame:
    """Failure rate of each host, shrunk by a beta prior that is fitted to all hosts.

    Returns the host, ``host_docs``, ``host_failed`` and ``host_rate``. The prior's mean is the corpus's
    failure rate; its weight, in documents, follows from how much more the hosts differ than chance
    explains (method of moments). Hosts that differ no more than that all get the corpus's rate.
    """
    hosts = docs.groupBy(F.col(host).alias("host")).agg(
        F.count(F.lit(1)).alias("host_docs"), F.sum(failed.cast("long")).alias("host_failed"))
    n, k = F.col("host_docs").cast("double"), F.col("host_failed").cast("double")
    total = hosts.agg(F.count(F.lit(1)).alias("hosts"), F.sum(n).alias("n"), F.sum(k).alias("k"),
                      F.sum(n * n).alias("nn"), F.sum(k * k / n).alias("kk")).first()
    docs_in_all = total["n"] or 0.0
    mean = total["k"] / docs_in_all if docs_in_all else 0.0
    chance = mean * (1 - mean)
    spread = (total["kk"] or 0.0) - mean * mean * docs_in_all - max(total["hosts"] - 1, 0) * chance
    room = docs_in_all - total["nn"] / docs_in_all if docs_in_all else 0.0
    between = spread / room if room > 0 else 0.0
    weight = min(max(chance / between - 1, 0.0), docs_in_all) if between > 0 else docs_in_all
    return hosts.withColumn("host_rate", (k + weight * mean) / (n + weight))


def judge_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """Counts, ``base_failed``, the host's figures and ``kept`` for each document, without its text.

    A document is kept if it breaks no rule and the rate of its host is at most ``MAX_HOST_RATE``. Documents
    without a host form a group of their own. Repeated rows are judged each; no rows give no rows. Columns of
    ``docs`` with the name of a new one are replaced.
    """
    replaced = {"host_docs", "host_failed", "host_rate", "base_failed", "kept"} - {host}
    counted = stored(count_text(docs.drop(*replaced)).drop("text"), "host-rules")
    rates = host_rates(counted, host, rules_failed())
    judged = counted.join(rates, counted[host].eqNullSafe(rates["host"]), "left").drop(rates["host"])
    return judged.withColumns({
        "base_failed": base_failed(),
        "kept": ~rules_failed() & (F.col("host_rate") <= MAX_HOST_RATE)})


def host_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents of the corpus pass the quality rules, their host's record included."""
    return judge_documents(read_corpus(spark, tables, "documents").select("doc_id", "source", "text"))
