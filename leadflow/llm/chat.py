"""Turn conversations into training texts that can be read back without loss.

Each turn is put between marks for its role. A strict parser knows the grammar of these marks. Every rendered
turn is parsed at once, and where the parser does not return the turn as it was, because its text holds
something that looks like a mark, the text is escaped and the turn rendered anew. Texts without such strings
stay as they are.

A conversation is one text. Only if it has more than ``TURNS_PER_PART`` turns it is cut into parts, by turn
number, so that a conversation with a third of all rows is written by many tasks.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The marks before and after a turn. Other roles are named in their mark.
MARKS = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
OTHER = ("[ROLE={}]", "[/ROLE]")
#: The role whose texts a model learns to write.
LEARNED = "assistant"
#: Turn numbers in a part of a long conversation, and characters after which a part ends in any case.
TURNS_PER_PART, PART_CHARS = 1024, 1 << 24

_MARK = r"(?:<</?SYS>>|\[/?INST\]|</?s>|\[ROLE=[\w.%~-]*\]|\[/ROLE\])"
_FREE = re.compile(r"(?<!\\)" + _MARK, re.ASCII)
_ANY = re.compile(r"\\*" + _MARK, re.ASCII)
_ESCAPED = re.compile(r"\\(\\*" + _MARK + ")", re.ASCII)
_ROLES = {start: (role, end) for role, (start, end) in MARKS.items()}


class GrammarError(ValueError):
    """A text does not follow the grammar of the marks."""


def escape(text: str) -> str:
    """``text`` with a backslash before everything that looks like a mark, escaped or not."""
    return _ANY.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def parse(text: str) -> Iterator[tuple[str, int, int]]:
    """The role of each turn, and where its still escaped text begins and ends.

    A turn is a free start mark, a space, the text, a space, and the end mark of the same role. Turns follow
    each other without a gap. A mark is free unless a backslash stands before it.
    """
    at = 0
    while at < len(text):
        start = _FREE.match(text, at)
        if start and start[0].startswith("[ROLE="):
            role, end = unquote(start[0][6:-1]), OTHER[1]
        elif start and start[0] in _ROLES:
            role, end = _ROLES[start[0]]
        else:
            raise GrammarError(f"no turn starts at character {at}")
        stop = _FREE.search(text, start.end())
        if not stop or stop[0] != end or text[start.end()] != " " or text[stop.start() - 1] != " " \
                or stop.start() - start.end() < 2:
            raise GrammarError(f"the turn at character {at} does not end with {end}")
        yield role, start.end() + 1, stop.start() - 1
        at = stop.end()


def turns_of(text: str) -> list[tuple[str, str]]:
    """The turns (role and text) that a formatted text was made from."""
    return [(role, unescape(text[a:b])) for role, a, b in parse(text)]


def _reads_back(rendered: str, role: str, text: str) -> bool:
    try:
        return turns_of(rendered) == [(role, text)]
    except GrammarError:
        return False


def render(role: str, text: str) -> str:
    """One turn between its marks, escaped if it could not be read back otherwise."""
    start, end = MARKS.get(role) or (OTHER[0].format(quote(role, safe="")), OTHER[1])
    for body in (text, escape(text)):
        rendered = f"{start} {body} {end}"
        if _reads_back(rendered, role, text):
            return rendered
    raise GrammarError(f"a turn of {len(text)} characters cannot be read back")


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[tuple, dict]]:
    """Each row with the values of ``keys``, from batches in which equal keys follow each other."""
    for batch in batches:
        for row in batch.to_pylist():
            yield tuple(row[k] for k in keys), row


def _batched(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in batches of 1024, or fewer where their texts are long."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row.get("text", ""))
        if len(held) >= 1024 or size >= 1 << 22:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


FORMATTED = "conv_id long, part long, whole boolean, text string, learned array<struct<start: int, stop: int>>"


def format_chats(turns: DataFrame) -> DataFrame:
    """One text for each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), turns in rising order.

    Returns ``conv_id``; ``part``, which orders the parts of a conversation; ``whole``, true if there is only one;
    ``text``; and ``learned``, the spans of characters that a model should learn to write. Null roles and texts
    are empty. Rows with the same turn number are a turn each, ordered by role and text. Rows without a
    ``conv_id`` form one conversation; a missing turn number comes first. Other columns are ignored.
    """
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    # at most one row for every TURNS_PER_PART turns; adaptive execution broadcasts it when it is small
    long = turns.groupBy("conv_id").agg(F.count(F.lit(1)).alias("turns")).where(F.col("turns") > TURNS_PER_PART).select(
        F.col("conv_id").alias("_long"), F.lit(True).alias("_cut"))
    turns = turns.join(long, F.col("conv_id").eqNullSafe(F.col("_long")), "left")
    section = F.when(F.col("_cut"), F.coalesce(F.floor(F.col("turn") / TURNS_PER_PART), F.lit(-(2**38)))).otherwise(F.lit(0))
    turns = turns.select("conv_id", section.cast("long").alias("section"), F.col("_cut").isNull().alias("short"), "turn", "role", "text")

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        key, texts, spans, size, number, short = None, [], [], 0, 0, True

        def part(last: bool) -> dict:
            return {"conv_id": key[0], "part": key[1] * 2**24 + number, "whole": short and last and not number,
                    "text": "".join(texts), "learned": spans}

        for own, row in _groups(batches, ["conv_id", "section"]):
            if key is not None and (own != key or size >= PART_CHARS):
                yield part(own != key)
                texts, spans, size, number = [], [], 0, 0 if own != key else number + 1
            key, short = own, row["short"]
            rendered = render(row["role"], row["text"])
            if row["role"] == LEARNED:
                start, stop = MARKS[LEARNED]
                spans.append({"start": size + len(start) + 1, "stop": size + len(rendered) - len(stop) - 1})
            texts.append(rendered)
            size += len(rendered)
        if key is not None:
            yield part(True)

    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("whole", pa.bool_()), ("text", pa.string()),
                        ("learned", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))])
    return turns.repartition("conv_id", "section").sortWithinPartitions("conv_id", "section", "turn", "role", "text").mapInArrow(
        lambda batches: _batched(parts(batches), schema), FORMATTED)


class _Digest:
    """Running figures of a conversation, part after part."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.turns, self.learned, self.size = conv_id, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, text: str, learned: list[dict]) -> None:
        for role, a, b in parse(text):
            self.turns += 1
            self.all.update(f"{role}\n{unescape(text[a:b])}\n".encode())
        for span in learned:
            own = unescape(text[span["start"] : span["stop"]])
            self.learned += len(own)
            self.loss.update(own.encode())
        self.size += len(text)

    def row(self) -> dict:
        return {"conv_id": self.conv_id, "n_turns": self.turns, "turns_sha256": self.all.hexdigest(),
                "loss_chars": self.learned, "loss_sha256": self.loss.hexdigest(), "formatted_chars": self.size}


def digest_chats(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations: figures and digests to compare with the source.

    ``n_turns`` and ``turns_sha256`` (role, line feed, text, line feed of each turn) come from parsing the text;
    ``loss_chars`` and ``loss_sha256`` from the learned spans alone, unescaped; ``formatted_chars`` is the length.
    A digest needs a conversation's text in order, so the parts of long conversations are sorted and
    streamed; the others are read where they are. ``formatted`` is read twice, so it should be stored.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        digest = None
        for (conv_id, whole), row in _groups(batches, ["conv_id", "whole"]):
            if digest is None or whole or digest.conv_id != conv_id:
                if digest:
                    yield digest.row()
                digest = _Digest(conv_id)
            digest.add(row["text"], row["learned"])
        if digest:
            yield digest.row()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batched(digests(batches), schema)

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    result = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    parts = formatted.where("not whole").repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return formatted.where("whole").mapInArrow(run, result).unionByName(parts.mapInArrow(run, result))
