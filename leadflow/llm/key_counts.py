"""Tell documents what the whole corpus knows about each of their n-grams.

A text of a thousand words has about as many n-grams, and most of them occur in few other texts. One row
for each would make shuffles many times the size of the corpus. Here documents are grouped in blocks
and a block sends its distinct 64-bit keys once, packed in arrays:

1. every block sends its sorted keys, with a number for each, cut into equal slices of the key space; slices
   without keys are not sent, so there are never more messages than keys;
2. every slice merges what the blocks sent, and answers each with one number for each of its keys;
3. every block meets its answers, in the order of its own sorted keys.

A key that a third of all documents share costs one entry for each block, so no key is hot. Spark does the
grouping and the shuffles; a block or slice that is lost with its executor is made again by itself.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Documents in a block, and bytes of their texts, about. A block is handled in the memory of one task.
DOCS_PER_BLOCK = 2048
BYTES_PER_BLOCK = 16 << 20


def blocks_for(docs: DataFrame, least: int) -> int:
    """How many blocks keep the documents and the bytes of ``text`` in each within bounds, on average."""
    rows, size = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    return max(least, rows // DOCS_PER_BLOCK + 1, size // BYTES_PER_BLOCK + 1)


def _packed(keys: np.ndarray, skip: int, width: int) -> np.ndarray:
    """The ``width`` highest bytes of each key below its first ``skip`` bits, which the slice stands for."""
    keys = keys << np.uint64(skip) >> np.uint64(64 - 8 * width)
    return np.ascontiguousarray(keys.view(np.uint8).reshape(-1, 8)[:, :width])


def _unpacked(data: pa.Scalar, width: int) -> np.ndarray:
    packed = np.frombuffer(data.as_buffer(), np.uint8).reshape(-1, width)
    keys = np.zeros((len(packed), 8), np.uint8)
    keys[:, :width] = packed
    return keys.view(np.uint64).ravel()


def _planes(numbers: np.ndarray) -> bytes:
    """The first bytes of all numbers, then the second ones, and so on: most numbers are small, and runs of 0 compress."""
    return np.ascontiguousarray(numbers).view(np.uint8).reshape(len(numbers), numbers.itemsize).T.tobytes()


def _numbers(data: pa.Scalar, number: str) -> np.ndarray:
    planes = np.frombuffer(data.as_buffer(), np.uint8).reshape(np.dtype(number).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(number).ravel()


def ask_corpus(texts: DataFrame, blocks: int,
               send: Callable[..., tuple[np.ndarray, np.ndarray]],
               merge: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, list[int]]],
               number: str, answer: str, width: int, known: DataFrame | None = None) -> DataFrame:
    """Steps 1 and 2 for ``texts``, which has an int column ``block``.

    ``send`` returns a block's distinct keys in rising order and a number for each, of numpy type ``number``.
    ``merge`` gets the keys of a slice from one block after another, with their numbers, and returns an answer
    for each, of type ``answer``, and totals of the slice. With ``known``, the answers to an earlier question,
    ``send`` also gets those of its block. Returns ``block``, ``slice``, ``answers`` (see
    :func:`answers_of`) and ``totals``, the same for all rows of a slice.

    ``width`` is how many bytes of a key travel, besides the bits that its slice stands for. Keys that differ
    only below that count as equal. ``merge`` gets keys of 8 * ``width`` bits.
    """
    slices = 1 << max(blocks - 1, 1).bit_length()
    skip = slices.bit_length() - 1
    shift = np.uint64(64 - skip)

    def sent(table: pa.Table, *answers: pa.Table) -> pa.Table:
        keys, numbers = send(table, *answers)
        edges = np.searchsorted(keys >> shift, np.arange(slices + 1, dtype=np.uint64))
        used = np.flatnonzero(np.diff(edges))
        spans = list(zip(edges[used], edges[used + 1]))
        numbers, keys = numbers.astype(number), _packed(keys, skip, width)
        return pa.table({
            "slice": pa.array(used, pa.int32()), "block": pa.array([table.column("block")[0].as_py()] * len(used), pa.int32()),
            "keys": pa.array([keys[a:b].tobytes() for a, b in spans], pa.binary()),
            "numbers": pa.array([_planes(numbers[a:b]) for a, b in spans], pa.binary())})

    def answered(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        keys = [_unpacked(x, width) for x in table.column("keys")]
        numbers = [_numbers(x, number) for x in table.column("numbers")]
        answers, totals = merge(np.concatenate(keys), np.concatenate(numbers))
        answers, edges = answers.astype(answer), np.cumsum([0, *map(len, keys)])
        return pa.table({
            "block": table.column("block"), "slice": table.column("slice"),
            "answers": pa.array([_planes(answers[a:b]) for a, b in zip(edges[:-1], edges[1:])], pa.binary()),
            "totals": pa.array([totals] * len(keys), pa.list_(pa.int64()))})

    message = "slice int, block int, keys binary, numbers binary"
    if known is None:
        asked = texts.groupBy("block").applyInArrow(lambda table: sent(table), message)
    else:
        both = texts.groupBy("block").cogroup(known.groupBy("block"))
        asked = both.applyInArrow(lambda table, answers: sent(table, answers), message)
    return asked.groupBy("slice").applyInArrow(answered, "block int, slice int, answers binary, totals array<long>")


def answers_of(table: pa.Table, answer: str) -> np.ndarray:
    """The answers to a block in the order of its sorted keys."""
    order = np.argsort(table.column("slice").to_numpy())
    parts = table.column("answers")
    return np.concatenate([np.zeros(0, answer), *(_numbers(parts[int(i)], answer) for i in order)])
