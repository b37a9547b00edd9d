"""Column expressions shared by the jobs; all are Spark built-ins."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z, unlike $, does not accept a newline at the end
DIGITS = r"^[0-9]+\z"
INT_TEXT = r"^ *-?[0-9]+ *\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_digits(c: str | Column) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    return col(c).rlike(DIGITS)


def lead_key(c: str | Column) -> Column:
    """Integer lead id of an id text made of digits only, else NULL."""
    c = col(c)
    return F.when(is_digits(c), c.try_cast("bigint"))


def int_sort(c: str | Column) -> Column:
    """Integer value of a sort text (spaces around, optional minus), else NULL."""
    c = col(c)
    return F.when(c.rlike(INT_TEXT), F.trim(c).try_cast("int"))


def week_monday(c: str | Column) -> Column:
    """Monday on or before the date of a timestamp or date."""
    return F.trunc(F.to_date(col(c)), "week")


def ts_literal(value: dt.date | dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal, so comparisons stay pushable to the scan."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def date_literal(value: dt.date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def quote_piece(text: str | Column, n: int) -> Column:
    """The n-th (1-based) piece of a text split at every double quote; '' if fewer."""
    return F.split_part(F.coalesce(col(text), F.lit("")), F.lit('"'), F.lit(n))


def tags_excluded(tags: str | Column, excluded: tuple[str, ...], match: str = "all") -> Column:
    """True when the tag text (NULL read as '') contains the excluded tags.

    ``match="all"`` needs every tag, ``"any"`` one of them; substrings are
    matched exactly, case and spaces included.
    """
    t = F.coalesce(col(tags), F.lit(""))
    tests = [t.contains(F.lit(tag)) for tag in excluded]
    if not tests:
        return F.lit(False)
    out = tests[0]
    for test in tests[1:]:
        out = (out & test) if match == "all" else (out | test)
    return out


def funnel_type(updated_ts: str | Column, created_ts: str | Column) -> Column:
    """'down_funnel' when both times fall in the same Monday-based week."""
    return F.when(week_monday(updated_ts) == week_monday(created_ts), F.lit("down_funnel")) \
        .otherwise(F.lit("up_funnel"))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Seconds from ``earlier`` to ``later`` as a double (timestamp_ntz inputs)."""
    return micros_between(later, earlier) / F.lit(1e6)


def micros_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole microseconds from ``earlier`` to ``later`` on the wall clock (timestamp_ntz inputs).

    ``timestamp_diff`` would read both in the session's time zone and lose or gain
    an hour when its clocks change.
    """
    gap = col(later) - col(earlier)
    days, hours, minutes, seconds = (F.extract(F.lit(part), gap) for part in ("DAY", "HOUR", "MINUTE", "SECOND"))
    whole = ((days.cast("bigint") * 24 + hours) * 60 + minutes) * 60_000_000
    return whole + (seconds * 1_000_000).cast("bigint")


def split_tags(tags: str | Column) -> Column:
    """Array of trimmed, non-empty comma-separated tags (empty for NULL)."""
    pieces = F.split(F.coalesce(col(tags), F.lit("")), ",")
    return F.filter(F.transform(pieces, lambda p: F.trim(p)), lambda p: p != F.lit(""))


def report_week_start(run_date: str | Column) -> Column:
    """Monday of the week before the run date's week, as a column."""
    return F.date_sub(F.trunc(F.to_date(col(run_date)), "week"), 7)


def calendar_date(c: str | Column) -> Column:
    """Date of a timestamp or of a date text."""
    return F.to_date(col(c))


def parse_int_or_null(c: str | Column, bits: int = 32) -> Column:
    """Lenient integer parse: NULL for text that is not an integer of that width."""
    return col(c).try_cast("int" if bits == 32 else "bigint")


def parse_int_strict(c: str | Column) -> Column:
    """Integer cast that fails the query on text that is not an integer (ANSI mode)."""
    return col(c).cast("int")


def key_to_string(c: str | Column) -> Column:
    """An id rendered as text, so that numeric and text keys compare."""
    return col(c).cast("string")


def change_order_key(updated_at: str | Column, sort: str | Column) -> Column:
    """Edit time digits followed by the stage sort digits, read as one number."""
    return F.concat(col(updated_at), col(sort).cast("string")).try_cast("bigint")


def stage_position(stage_list: str | Column, status: str | Column) -> Column:
    """1-based index of a status in a stage list; 0 when absent."""
    return F.array_position(col(stage_list), col(status)).cast("int")


def stage_prefix(stage_list: str | Column, n: str | Column) -> Column:
    """The first ``n`` stages of a list; empty for ``n = 0``."""
    return F.slice(col(stage_list), F.lit(1), col(n))


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of the values of ``columns``: equal for equal rows only. NULL equals NULL and differs from any text."""
    texts = [F.col(c).cast("string") for c in columns]
    # each text follows its length in bytes, so that no two rows give the same text
    return F.unhex(F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256))
