"""Row filters of the funnel: pipeline, lost status, sort ceiling, cohorts, tags, moves."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import tags_excluded, ts_literal, week_monday


def week_bounds(first_monday: dt.date, last_monday: dt.date) -> tuple[Column, Column]:
    """``timestamp_ntz`` literals for the start of the first week and the end of the last."""
    return ts_literal(first_monday), ts_literal(last_monday + dt.timedelta(days=7))


def filter_pipeline(rows: DataFrame, pipeline_id: int, column: str = "pipeline_id") -> DataFrame:
    """Rows of one pipeline. Logs store the pipeline as text and dimensions as a
    number, so the literal takes the column's own type and the test reaches the scan."""
    dtype = rows.schema[column].dataType.simpleString()
    value = F.lit(str(pipeline_id)) if dtype == "string" else F.lit(int(pipeline_id)).cast(dtype)
    return rows.where(F.col(column) == value)


def filter_lost(log: DataFrame, lost_status: str, keep: bool) -> DataFrame:
    """Only the lost records (``keep=True``) or all the others; compared as text."""
    is_lost = F.col("status_id") == F.lit(lost_status)
    return log.where(is_lost if keep else ~is_lost)


def filter_sort_ceiling(rows: DataFrame, max_sort: int, column: str = "sort") -> DataFrame:
    """Rows whose stage sort is known and at most the ceiling."""
    return rows.where(F.col(column) <= F.lit(max_sort))


def filter_report_weeks(log: DataFrame, first_monday: dt.date, last_monday: dt.date) -> DataFrame:
    """Rows edited in the report weeks, tagged with the Monday of their edit."""
    lo, hi = week_bounds(first_monday, last_monday)
    return (log.where((F.col("updated_at_dt") >= lo) & (F.col("updated_at_dt") < hi))
            .withColumn("week_start", week_monday("updated_at_dt")))


def filter_new_cohort(log: DataFrame, first_monday: dt.date, last_monday: dt.date) -> DataFrame:
    """Rows created and edited in the same report week (both days included)."""
    lo, hi = week_bounds(first_monday, last_monday)
    rows = log if "week_start" in log.columns else filter_report_weeks(log, first_monday, last_monday)
    return (rows.where((F.col("created_at_dt") >= lo) & (F.col("created_at_dt") < hi))
            .where(week_monday("created_at_dt") == F.col("week_start")))


def filter_carried_cohort(log: DataFrame, first_monday: dt.date, last_monday: dt.date) -> DataFrame:
    """Rows edited in a report week whose lead was created on an earlier day."""
    _, hi = week_bounds(first_monday, last_monday)
    rows = log if "week_start" in log.columns else filter_report_weeks(log, first_monday, last_monday)
    return (rows.where(F.col("created_at_dt") < hi)
            .where(F.to_date("created_at_dt") < F.col("week_start")))


def exclude_tagged(rows: DataFrame, excluded: tuple[str, ...], match: str = "all",
                   tags: str = "tags") -> DataFrame:
    """Drop rows whose tag text (NULL read as '') contains every excluded tag
    (``match="all"``) or any of them (``"any"``), as exact substrings."""
    return rows.where(~tags_excluded(tags, excluded, match))


def is_forward_or_reopened(o: Column, n: Column, r: Column) -> Column:
    """A move from position ``o`` to ``n`` counts when it goes forward, or when it
    leaves the reopening position ``r`` for an earlier stage."""
    return (n > o) | ((o == r) & (n < r))


def filter_forward_moves(moves: DataFrame, o: str = "o", n: str = "n", r: str = "r") -> DataFrame:
    """Moves that cross at least one stage: forward ones and reopenings."""
    return moves.where(is_forward_or_reopened(F.col(o), F.col(n), F.col(r)) & (F.col(n) >= F.lit(1)))


def filter_crossed_stages(rows: DataFrame, position: str = "position", o: str = "o", n: str = "n",
                          r: str = "r") -> DataFrame:
    """Expanded stage rows a move crossed: beyond the origin, or all up to the
    target for a reopening."""
    p = F.col(position)
    return rows.where((p > F.col(o)) | ((F.col(o) == F.col(r)) & (F.col(n) < F.col(r))))
