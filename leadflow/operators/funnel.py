"""The weekly funnel: four branches of per-lead progress and loss rows.

Branches (every one per report week and pipeline):

* ``A`` new-lead progress: a lead created and edited in the week counts in
  every stage up to its latest non-lost stage (edit log).
* ``B`` new-lead losses: leads created and lost in the week, a row per logged
  version of name and custom fields (edit log).
* ``C`` carried-lead progress: stages that older leads crossed in the week,
  reopenings out of the lost stage included (move log).
* ``D`` carried-lead losses: older leads lost in the week (move log).

All weeks of a range and all pipelines are computed in one plan: the week is
a grouping key (the Monday of the edit), not an outer loop. Each branch is
reduced to one "pre-row" per lead group; the four are unioned, joined once to
the lead list, filtered by the tag rule and then expanded to stages with a
generator and a broadcast join on (pipeline, position).
"""

from __future__ import annotations

import datetime as dt
import functools
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import FunnelParams, monday_of, report_week
from ..functions.columns import (
    date_literal, funnel_type, key_to_string, lead_key, parse_int_or_null, quote_piece, ts_literal,
)
from ..session import shared_dir
from ..sources.schemas import FUNNEL_COLUMNS
from ..sources.tables import EDIT_DATE, CrmTables
from .filters import (
    exclude_tagged, filter_carried_cohort, filter_forward_moves, filter_lost, filter_new_cohort,
    filter_pipeline, filter_report_weeks,
)
from .history import collapse_same_second, latest_loss_per_version, latest_lead_state, latest_move_per_origin
from .lookups import join_stage_name, join_stage_position, join_stage_sort, lead_attributes
from .stages import StageCatalog, explode_stages, first_crossed_position, stage_span

BRANCH_COLUMNS = FUNNEL_COLUMNS[:10]
PROGRESS = ("A", "C")

# Pre-rows that one task expands to stages. They pack so well that tasks sized by shuffled bytes would hold millions.
TASK_ROWS = 200_000


@dataclass(frozen=True)
class Weeks:
    """Report weeks from the Monday ``first`` to the Monday ``last``, inclusive.

    With ``only``, just those of its Mondays are reported, and the rows of the
    weeks between are not read.
    """

    first: dt.date
    last: dt.date
    only: tuple[dt.date, ...] = ()

    @classmethod
    def of(cls, first, last=None) -> "Weeks":
        first = monday_of(first)
        return cls(first, monday_of(last) if last is not None else first)

    @classmethod
    def each(cls, mondays: list[dt.date]) -> "Weeks":
        """Exactly the given weeks, of which there is at least one."""
        weeks = sorted(map(monday_of, mondays))
        return cls(weeks[0], weeks[-1], tuple(weeks))

    def holds(self, column: str, literal: Callable[[dt.date], Column]) -> Column:
        """Whether ``column`` lies in the report weeks: one range for each run of adjacent weeks."""
        spans: list[list[dt.date]] = []
        for week in self.only or (self.first,):
            if spans and spans[-1][1] == week:
                spans[-1][1] = week + dt.timedelta(days=7)
            else:
                spans.append([week, week + dt.timedelta(days=7)])
        if not self.only:
            spans[-1][1] = self.last + dt.timedelta(days=7)
        within = [(F.col(column) >= literal(start)) & (F.col(column) < literal(end)) for start, end in spans]
        return functools.reduce(lambda a, b: a | b, within)

    @classmethod
    def for_run_date(cls, run_date) -> "Weeks":
        return cls.of(report_week(run_date)[0])

    @property
    def start_ts(self) -> Column:
        return ts_literal(self.first)

    @property
    def end_ts(self) -> Column:
        return ts_literal(self.last + dt.timedelta(days=7))


class Funnel:
    """Builds funnel rows for given tables and parameters."""

    def __init__(self, tables: CrmTables, params: FunnelParams = FunnelParams(),
                 catalog: StageCatalog | None = None):
        self.t = tables
        self.p = params
        self.cat = catalog or StageCatalog.build(tables.stages, params.max_sort)

    def _scope(self, log: DataFrame) -> DataFrame:
        """Keep the report's pipeline (a text equality that reaches the scan), or
        every pipeline of the catalog."""
        if self.p.pipeline_id is not None:
            return filter_pipeline(log, self.p.pipeline_id)
        pipes = self.cat.hint(self.cat.pipelines.select(key_to_string("pipeline_id").alias("pipeline_id")))
        return log.join(pipes, "pipeline_id", "left_semi")

    @staticmethod
    def _week_slice(log: DataFrame, weeks: Weeks) -> DataFrame:
        """A log cut to the report weeks: by edit-date partitions, when it has them, and by time
        where weeks are left out between."""
        if weeks.only:
            log = log.where(weeks.holds("updated_at_dt", ts_literal))
        if EDIT_DATE not in log.columns:
            return log
        return log.where(weeks.holds(EDIT_DATE, date_literal)).drop(EDIT_DATE)

    def _positions(self) -> DataFrame:
        return self.cat.hint(self.cat.positions)

    # -- branches as pre-rows: one row per lead group, before lookups ------------

    def new_states(self, weeks: Weeks) -> DataFrame:
        """Latest non-lost state of each new lead and its stage position."""
        log = self._scope(self._week_slice(self.t.lead_changes, weeks).select(
            "id", "pipeline_id", "status_id", "updated_at", "updated_at_dt", "created_at_dt"))
        log = filter_new_cohort(filter_report_weeks(log, weeks.first, weeks.last), weeks.first, weeks.last)
        # the ceiling is part of the sort lookup, which makes the join drop other statuses
        keyed = join_stage_sort(log, self.cat.hint(self.cat.sorts))
        collapsed = filter_lost(collapse_same_second(keyed), self.p.lost_status, keep=False)
        latest = latest_lead_state(collapsed).withColumn("pipeline_id", F.col("pipeline_id").cast("bigint"))
        return join_stage_position(latest, self._positions(), "anchor_status_id", "anchor_pos")

    def new_progress_pre(self, weeks: Weeks) -> DataFrame:
        """Branch A: each new lead with the stages up to its latest state."""
        pre = self.new_states(weeks)
        return pre.select(F.lit("A").alias("branch"), "id", "pipeline_id", "week_start", "anchor_status_id",
                          "updated_ts", "created_ts", F.lit("").alias("custom_fields"),
                          F.lit(1).alias("first_pos"), F.coalesce("anchor_pos", F.lit(0)).alias("last_pos"))

    def latest_moves(self, weeks: Weeks) -> DataFrame:
        """Latest move per origin of each older lead, moves into the lost stage left out."""
        log = self._scope(self._week_slice(self.t.status_changes, weeks).select(
            "id", "pipeline_id", "old_status_id", "status_id", "updated_at_dt", "created_at_dt"))
        log = filter_lost(log, self.p.lost_status, keep=False)
        return latest_move_per_origin(filter_carried_cohort(
            filter_report_weeks(log, weeks.first, weeks.last), weeks.first, weeks.last))

    def placed_moves(self, weeks: Weeks) -> DataFrame:
        """The latest moves with the positions of their origin ``o`` and target ``n`` and of the
        lost stage ``r``; 0 where a pipeline has no such stage."""
        p = self.p
        latest = self.latest_moves(weeks).withColumn("pipeline_id", F.col("pipeline_id").cast("bigint"))
        pre = join_stage_position(latest, self._positions(), "old_status_id", "o")
        pre = join_stage_position(pre, self._positions(), "target_status_id", "n")
        if p.reopen_position is not None:
            pre = pre.withColumn("r", F.lit(int(p.reopen_position)))
        else:
            lost = self.cat.hint(self.cat.positions.where(F.col("status_id") == F.lit(p.lost_status))
                                 .select(F.col("pipeline_id").alias("_rp"), F.col("position").alias("r")))
            pre = pre.join(lost, F.col("pipeline_id") == F.col("_rp"), "left").drop("_rp")
        return pre.withColumns({c: F.coalesce(F.col(c), F.lit(0)) for c in ("o", "n", "r")})

    def carried_progress_pre(self, weeks: Weeks) -> DataFrame:
        """Branch C: each older lead's moves with the span of stages that they crossed."""
        pre = filter_forward_moves(self.placed_moves(weeks))
        return pre.select(F.lit("C").alias("branch"), "id", "pipeline_id", "week_start",
                          F.col("old_status_id").alias("anchor_status_id"), "updated_ts", "created_ts",
                          F.lit("").alias("custom_fields"),
                          first_crossed_position(F.col("o"), F.col("n"), F.col("r")).alias("first_pos"),
                          F.col("n").alias("last_pos"))

    def _losses_pre(self, log: DataFrame, branch: str, weeks: Weeks) -> DataFrame:
        p = self.p
        log = self._scope(self._week_slice(log, weeks).select(
            "id", "pipeline_id", "status_id", "updated_at_dt", "created_at_dt", "name", "custom_fields"))
        log = filter_report_weeks(filter_lost(log, p.lost_status, keep=True), weeks.first, weeks.last)
        cohort = filter_new_cohort if branch == "B" else filter_carried_cohort
        versions = latest_loss_per_version(cohort(log, weeks.first, weeks.last))
        return versions.select(
            F.lit(branch).alias("branch"), "id", F.col("pipeline_id").cast("bigint").alias("pipeline_id"),
            "week_start", F.lit(p.lost_status).alias("anchor_status_id"), "updated_ts", "created_ts",
            F.coalesce("custom_fields", F.lit("")).alias("custom_fields"),
            F.lit(None).cast("int").alias("first_pos"), F.lit(None).cast("int").alias("last_pos"))

    def new_losses_pre(self, weeks: Weeks) -> DataFrame:
        """Branch B: one row per logged version of each new lead lost in the week."""
        return self._losses_pre(self.t.lead_changes, "B", weeks)

    def carried_losses_pre(self, weeks: Weeks) -> DataFrame:
        """Branch D: one row per logged version of each older lead lost in the week."""
        return self._losses_pre(self.t.status_changes, "D", weeks)

    # -- assembly ------------------------------------------------------------

    def pre_rows(self, weeks: Weeks, branches=("A", "B", "C", "D")) -> DataFrame:
        makers = {"A": self.new_progress_pre, "B": self.new_losses_pre,
                  "C": self.carried_progress_pre, "D": self.carried_losses_pre}
        return union_branches([makers[b](weeks) for b in branches])

    def branch_rows(self, weeks: Weeks, branches=("A", "B", "C", "D"), tasks: int | None = None) -> DataFrame:
        """Funnel rows with ``week_start`` and ``branch``, without the three report columns.

        Large reports are dealt by lead over ``tasks`` tasks, by default as many as their pre-rows need.
        """
        p = self.p
        # the pre-rows are used twice (as rows and for their lead ids), so they are
        # computed once and kept in the shared checkpoint folder
        pre = self.pre_rows(weeks, branches).withColumn("lead_id", lead_key("id"))
        shared_dir(pre.sparkSession)
        pre = pre.checkpoint(eager=True)
        tasks = tasks or math.ceil(pre.count() / TASK_ROWS)
        if tasks > pre.sparkSession.sparkContext.defaultParallelism:
            pre, leads = pre.repartition(tasks, "lead_id"), self.t.leads.repartition(tasks, "id")
        else:
            # only the report's leads are looked up: the lead list is first cut to their ids,
            # a join that adaptive execution broadcasts when the week's leads are few
            wanted = pre.select(F.col("lead_id").alias("_want")).where(F.col("_want").isNotNull()).distinct()
            leads = self.t.leads.join(wanted, F.col("id") == F.col("_want"), "left_semi")
        joined = pre.join(lead_attributes(leads), "lead_id", "left")
        joined = exclude_tagged(joined, p.excluded_tags, p.tag_match, tags="l_tags")
        is_c = F.col("branch") == F.lit("C")
        same_pipeline = F.coalesce(F.col("l_pipeline") == F.col("pipeline_id"), F.lit(False))
        lead_name = F.when(is_c & ~same_pipeline, F.lit("")).otherwise(F.coalesce("l_name", F.lit("")))
        tags = F.when(is_c, F.lit("")).otherwise(F.coalesce("l_tags", F.lit("")))
        is_progress = F.col("branch").isin(*PROGRESS)
        positions = F.when(is_progress, stage_span(F.col("first_pos"), F.col("last_pos"))) \
            .otherwise(F.array(F.lit(None).cast("int")))
        rows = explode_stages(joined.select(
            "branch", "anchor_status_id", "lead_id", "pipeline_id", "updated_ts", "created_ts",
            lead_name.alias("lead_name"), tags.alias("tags"), "custom_fields", "week_start",
            "first_pos", "last_pos"), positions)
        staged = join_stage_name(rows, self._positions())
        lost_id = int(p.lost_status) if p.lost_status.isdigit() else None
        return staged.select(
            "branch", "anchor_status_id", "lead_id", "pipeline_id", "updated_ts", "created_ts",
            F.when(is_progress, parse_int_or_null("stage_status_id"))
             .otherwise(F.lit(lost_id).cast("int")).alias("stage_id"),
            F.when(is_progress, F.col("stage_name")).otherwise(F.lit(p.lost_label)).alias("stage_name"),
            "lead_name", "tags", "custom_fields", "week_start",
        )

    def report_rows(self, weeks: Weeks, branches=("A", "B", "C", "D"), tasks: int | None = None) -> DataFrame:
        """All 13 report columns for every week in ``weeks``; ``tasks`` is as in :meth:`branch_rows`."""
        return add_report_columns(self.branch_rows(weeks, branches, tasks), self.p.reason_token)


def union_branches(parts: list[DataFrame]) -> DataFrame:
    """Bag union of branch rows, matched by column name (duplicates kept)."""
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def project_funnel_rows(rows: DataFrame) -> DataFrame:
    """The ten shared columns of branch rows, in report order."""
    return rows.select(*BRANCH_COLUMNS)


def add_report_columns(rows: DataFrame, reason_token: int) -> DataFrame:
    """The report's last three columns: funnel type, loss reason and week."""
    return rows.select(
        *BRANCH_COLUMNS,
        funnel_type("updated_ts", "created_ts").alias("funnel_type"),
        quote_piece("custom_fields", reason_token).alias("loss_reason"),
        "week_start",
    )



def weekly_funnel(tables: CrmTables, run_date, params: FunnelParams = FunnelParams()) -> DataFrame:
    """The report for the week before ``run_date``'s week (13 columns)."""
    return Funnel(tables, params).report_rows(Weeks.for_run_date(run_date))


def funnel_weeks(tables: CrmTables, first_monday, last_monday,
                 params: FunnelParams = FunnelParams()) -> DataFrame:
    """The report for every week from ``first_monday`` to ``last_monday``."""
    return Funnel(tables, params).report_rows(Weeks.of(first_monday, last_monday))


def branch_report(tables: CrmTables, run_date, branch: str,
                  params: FunnelParams = FunnelParams()) -> DataFrame:
    """The ten columns of one branch for the week before ``run_date``'s week."""
    rows = Funnel(tables, params).branch_rows(Weeks.for_run_date(run_date), (branch,))
    return project_funnel_rows(rows)
