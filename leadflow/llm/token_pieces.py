"""Token ids of whole texts, cut into pieces that fit a sequence.

Most of the time of a tokenizer goes to words it has seen before. Here each task hands a word to the
tokenizer once and keeps its ids. Cuts are made only where every text's pre-tokens end anyway: at white
space, and between an ASCII letter and another printable ASCII character, unless that follows an
apostrophe. The ids therefore equal those of the whole text. Special strings such as ``<|endoftext|>`` are
single tokens wherever a text holds them, as the tokenizer has it.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from .words import LOWER, find_words, grouped, groups

#: A BPE vocabulary for lower-case words, in the folder TOKENIZER_DIR.
VOCABULARY = "word_bpe_49k.json"
#: The id after the last token of each text.
END = 1
#: Words whose ids a task keeps at most; it then starts anew.
KNOWN_WORDS = 2_000_000

_KIND = np.zeros(256, np.uint8)
_KIND[33:127] = 2
_KIND[65:91] = _KIND[97:123] = 1


def _cuts(data: np.ndarray) -> np.ndarray:
    kind = _KIND[data]
    before, after = kind[:-1], kind[1:]
    return (before == 1) & (after == 2) | (before == 2) & (after == 1) & (data[:-1] != ord("'"))


class WordIds:
    """The token ids of the words met so far."""

    def __init__(self, vocabulary: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.special = {x["content"]: x["id"] for x in json.loads(vocabulary).get("added_tokens", [])}
        self.pattern = "|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))
        self.forget()

    def forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.start = self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _encode(self, words: list[str]) -> list[list[int]]:
        """Runs of a-z are single pre-tokens, so the model can take them as they are."""
        plain = [w.isascii() and w.isalpha() for w in words]
        whole = iter(self.tokenizer.encode_batch_fast([w for w, p in zip(words, plain) if not p],
                                                      add_special_tokens=False))
        model = self.tokenizer.model
        return [[t.id for t in model.tokenize(w)] if p else next(whole).ids for w, p in zip(words, plain)]

    def _segments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """The texts cut at special strings, the id that follows each part, and where each text's parts begin."""
        if not self.special or not any(pc.any(pc.match_substring(texts, x)).as_py() for x in self.special):
            return texts, np.full(len(texts), END, np.uint32), np.arange(len(texts) + 1)
        parts, after, first = [], [], [0]
        for text in texts.to_pylist():
            pieces = re.split(f"({self.pattern})", text or "")
            parts += pieces[::2]
            after += [self.special[x] for x in pieces[1::2]] + [END]
            first.append(len(parts))
        return pa.array(parts, pa.large_string()), np.array(after, np.uint32), np.array(first)

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each with END after it, and the edges between texts."""
        texts, after, first_part = self._segments(texts)
        words = find_words(texts, LOWER, cuts=_cuts)
        keys, first, group = grouped(words.hash)
        if len(self.keys) > KNOWN_WORDS:
            self.forget()
        place = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), bool)
        inside = place < len(self.keys)
        new[inside] = self.keys[place[inside]] != keys[inside]
        if new.any():
            at = first[new]
            found = self._encode([words.data[a:b].tobytes().decode() for a, b in zip(words.start[at], words.end[at])])
            size = np.fromiter(map(len, found), np.int64, len(found))
            start = len(self.ids) + np.cumsum(size) - size
            self.ids = np.concatenate([self.ids, np.fromiter((i for x in found for i in x), np.uint32, size.sum())])
            self.start, self.size = np.insert(self.start, place[new], start), np.insert(self.size, place[new], size)
            self.keys = np.insert(self.keys, place[new], keys[new])
            place = np.searchsorted(self.keys, keys)
        place = place[group]
        size, start = self.size[place], self.start[place]
        upto = np.cumsum(size)
        ids = self.ids[np.repeat(start - upto + size, size) + np.arange(size.sum())]
        edges = np.concatenate([[0], upto])[words.first]
        out = np.empty(len(ids) + words.texts, np.uint32)
        out[np.arange(len(ids)) + np.repeat(np.arange(words.texts), np.diff(edges))] = ids
        edges = edges + np.arange(words.texts + 1)
        out[edges[1:] - 1] = after
        return out, edges[first_part]


_KNOWN: dict[int, WordIds] = {}


def read_vocabulary(name: str = VOCABULARY, folder: str | None = None) -> str:
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


def token_pieces(docs: DataFrame, vocabulary: str, length: int) -> DataFrame:
    """Cut the token ids of each text into pieces of ``length``; the last may be shorter.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids before it), ``length`` and ``ids`` (little-endian, 4 bytes
    each). A null or empty text is one piece with the end id only.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text = shared.value
        words = _KNOWN.setdefault(hash(text), None) or WordIds(text)
        _KNOWN[hash(text)] = words
        for batch in batches:
            for part in groups(batch):
                ids, edges = words.of(part.column("text"))
                count = -(-np.diff(edges) // length)
                row = np.repeat(np.arange(len(count)), count)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                start = edges[row] + piece * length
                stop = np.minimum(start + length, edges[row + 1])
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(piece * length),
                    pa.array(stop - start), pa.array([ids[a:b].tobytes() for a, b in zip(start, stop)], pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids binary")
