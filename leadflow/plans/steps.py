"""The funnel's building blocks, each run on its own over the whole tables.

Every function applies one operator of the weekly report (for run date
2024-01-24 and the main pipeline where a week or pipeline is needed) and
returns its rows, so each step can be inspected and tested by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import FunnelParams
from ..functions.columns import (
    calendar_date, change_order_key, funnel_type, int_sort, key_to_string, lead_key, parse_int_or_null,
    parse_int_strict, quote_piece, report_week_start, stage_position, stage_prefix, week_monday,
)
from ..operators import filters, history, lookups, stages
from ..operators import funnel as funnel_ops
from ..operators.funnel import BRANCH_COLUMNS, Funnel, Weeks
from ..session import scratch_path
from ..sources.sinks import FunnelTable
from ..sources.tables import CrmTables, load_table, scan_lead_changes, scan_leads, scan_stages, scan_status_changes
from ..sources.tables import table_path
from .weekly import RUN_DATE

P = FunnelParams()
WEEK = Weeks.for_run_date(RUN_DATE)


def _tables(spark: SparkSession, location: str) -> CrmTables:
    return CrmTables.load(spark, location)


def _funnel(spark: SparkSession, location: str) -> Funnel:
    return Funnel(_tables(spark, location), P)


# -- scans and sinks --------------------------------------------------------------

def scan_lead_changes_step(spark: SparkSession, location: str) -> DataFrame:
    return scan_lead_changes(spark, table_path(spark, location, "lead_changes"))


def scan_status_changes_step(spark: SparkSession, location: str) -> DataFrame:
    return scan_status_changes(spark, table_path(spark, location, "status_changes"))


def scan_stages_step(spark: SparkSession, location: str) -> DataFrame:
    return scan_stages(spark, table_path(spark, location, "stages"))


def scan_leads_step(spark: SparkSession, location: str) -> DataFrame:
    return scan_leads(spark, table_path(spark, location, "leads"))


def append_funnel(spark: SparkSession, location: str) -> DataFrame:
    """Append the week's report to a new fact table twice and read it back: the
    week is then held twice, as appending promises."""
    table = FunnelTable(spark, scratch_path(spark, "append_funnel"))
    rows = _funnel(spark, location).report_rows(WEEK)
    table.append(rows)
    table.append(rows)
    return table.read()


# -- filters ------------------------------------------------------------------------

def filter_pipeline(spark: SparkSession, location: str) -> DataFrame:
    return filters.filter_pipeline(load_table(spark, location, "lead_changes"), P.pipeline_id)


def filter_lost(spark: SparkSession, location: str) -> DataFrame:
    return filters.filter_lost(load_table(spark, location, "lead_changes"), P.lost_status, keep=True)


def filter_sort_ceiling(spark: SparkSession, location: str) -> DataFrame:
    rows = load_table(spark, location, "stages").withColumn("sort", int_sort("status_sort"))
    return filters.filter_sort_ceiling(rows, P.max_sort)


def filter_new_cohort(spark: SparkSession, location: str) -> DataFrame:
    return filters.filter_new_cohort(load_table(spark, location, "lead_changes"), WEEK.first, WEEK.last)


def filter_carried_cohort(spark: SparkSession, location: str) -> DataFrame:
    return filters.filter_carried_cohort(load_table(spark, location, "status_changes"), WEEK.first, WEEK.last)


def exclude_tagged(spark: SparkSession, location: str) -> DataFrame:
    return filters.exclude_tagged(load_table(spark, location, "leads"), P.excluded_tags, P.tag_match)


def _carried_moves(spark: SparkSession, location: str) -> tuple[Funnel, DataFrame]:
    """The week's latest move per origin with origin, target and reopening positions."""
    f = _funnel(spark, location)
    return f, f.placed_moves(WEEK).select("id", "pipeline_id", "week_start", "old_status_id", "target_status_id",
                                          "o", "n", "r")


def filter_forward_moves(spark: SparkSession, location: str) -> DataFrame:
    return filters.filter_forward_moves(_carried_moves(spark, location)[1])


def filter_crossed_stages(spark: SparkSession, location: str) -> DataFrame:
    """Every position 1..target of each move, cut to the ones the move crossed."""
    _, moves = _carried_moves(spark, location)
    rows = stages.explode_stages(moves, stages.stage_span(F.lit(1), F.col("n")))
    return filters.filter_crossed_stages(rows).select("id", "pipeline_id", "week_start", "old_status_id",
                                                      "target_status_id", "position")


# -- stage expansion ---------------------------------------------------------------

def _new_states(spark: SparkSession, location: str) -> tuple[Funnel, DataFrame]:
    """The week's latest non-lost state of each new lead, with its position."""
    f = _funnel(spark, location)
    return f, f.new_states(WEEK)


def stages_reached(spark: SparkSession, location: str) -> DataFrame:
    f, states = _new_states(spark, location)
    rows = stages.stages_reached(states, f.cat.hint(f.cat.positions))
    return rows.select("id", "pipeline_id", "week_start", "anchor_status_id", "position",
                       parse_int_or_null("stage_status_id").alias("stage_id"), "stage_name")


def stages_crossed(spark: SparkSession, location: str) -> DataFrame:
    f, moves = _carried_moves(spark, location)
    rows = stages.stages_crossed(moves, f.cat.hint(f.cat.positions))
    return rows.select("id", "pipeline_id", "week_start", "old_status_id", "target_status_id", "position",
                       parse_int_or_null("stage_status_id").alias("stage_id"), "stage_name")


def explode_stages(spark: SparkSession, location: str) -> DataFrame:
    """Each new lead's stage prefix as one row per stage id (the list taken apart)."""
    rows = join_stage_list(spark, location)
    return stages.explode_stages(rows, F.col("stage_prefix"), "stage_status_id").select(
        "id", "pipeline_id", "week_start", "anchor_status_id", "stage_status_id")


# -- joins --------------------------------------------------------------------------

def join_stage_sort(spark: SparkSession, location: str) -> DataFrame:
    f = _funnel(spark, location)
    log = filters.filter_pipeline(load_table(spark, location, "lead_changes"), P.pipeline_id)
    return lookups.join_stage_sort(log, f.cat.hint(f.cat.sorts))


def join_stage_list(spark: SparkSession, location: str) -> DataFrame:
    """New leads' states with their pipeline's stage list, the state's position in
    it and the list's prefix up to that position."""
    f, states = _new_states(spark, location)
    lists = f.cat.hint(stages.stage_lists(f.cat.positions))
    rows = lookups.join_stage_list(states, lists)
    pos = F.coalesce(stage_position("stage_list", "anchor_status_id"), F.lit(0))
    return rows.select("id", "pipeline_id", "week_start", "anchor_status_id", "stage_list",
                       pos.alias("anchor_position"), stage_prefix("stage_list", pos).alias("stage_prefix"))


def join_stage_name(spark: SparkSession, location: str) -> DataFrame:
    """Edits of the main pipeline with the name of their stage in that pipeline."""
    f = _funnel(spark, location)
    log = filters.filter_pipeline(load_table(spark, location, "lead_changes"), P.pipeline_id)
    log = log.withColumn("pid", F.col("pipeline_id").cast("bigint"))
    log = lookups.join_stage_position(log, f.cat.hint(f.cat.positions), "status_id", "position", pipeline="pid")
    named = lookups.join_stage_name(log.where(F.col("position").isNotNull()), f.cat.hint(f.cat.positions),
                                    pipeline="pid")
    return named.select("id", "pipeline_id", "status_id", "updated_at_dt", "position", "stage_name")


def join_lead_attributes(spark: SparkSession, location: str) -> DataFrame:
    _, states = _new_states(spark, location)
    rows = lookups.join_lead_attributes(states.withColumn("lead_id", lead_key("id")),
                                        load_table(spark, location, "leads"))
    return rows.select("id", "lead_id", "pipeline_id", "week_start", "anchor_status_id", "lead_name", "tags")


def join_lead_name_in_pipeline(spark: SparkSession, location: str) -> DataFrame:
    _, moves = _carried_moves(spark, location)
    rows = lookups.join_lead_name_in_pipeline(moves.withColumn("lead_id", lead_key("id")),
                                              load_table(spark, location, "leads"), P.pipeline_id)
    return rows.select("id", "lead_id", "pipeline_id", "week_start", "old_status_id", "lead_name")


# -- aggregations, windows and sorts ----------------------------------------------------

def collapse_same_second(spark: SparkSession, location: str) -> DataFrame:
    rows = join_stage_sort(spark, location).where(F.col("sort") <= F.lit(P.max_sort))
    return history.collapse_same_second(rows)


def latest_lead_state(spark: SparkSession, location: str) -> DataFrame:
    return _new_states(spark, location)[1].drop("anchor_pos")


def latest_move_per_origin(spark: SparkSession, location: str) -> DataFrame:
    return _funnel(spark, location).latest_moves(WEEK)


def latest_loss_per_version(spark: SparkSession, location: str) -> DataFrame:
    f = _funnel(spark, location)
    log = filters.filter_lost(f._scope(load_table(spark, location, "lead_changes")), P.lost_status, keep=True)
    log = filters.filter_new_cohort(filters.filter_report_weeks(log, WEEK.first, WEEK.last), WEEK.first, WEEK.last)
    return history.latest_loss_per_version(log)


def stage_list(spark: SparkSession, location: str) -> DataFrame:
    return stages.stage_lists(stages.stage_positions(load_table(spark, location, "stages")))


def distinct_changes(spark: SparkSession, location: str) -> DataFrame:
    return history.distinct_changes(load_table(spark, location, "lead_changes"))


def number_stages(spark: SparkSession, location: str) -> DataFrame:
    return stages.number_stages(load_table(spark, location, "stages")).select(
        "pipeline_id", "status_id", "sort_value", "rn")


def sort_stages(spark: SparkSession, location: str) -> DataFrame:
    return stages.sort_stages(load_table(spark, location, "stages")).select(
        "pipeline_id", "status_id", "sort_value", "position")


def sort_changes(spark: SparkSession, location: str) -> DataFrame:
    """The collapsed edits of the main pipeline in time order."""
    return history.sort_changes(collapse_same_second(spark, location))


# -- set operations and projections ---------------------------------------------------

def union_branches(spark: SparkSession, location: str) -> DataFrame:
    """The four branches computed apart and concatenated, duplicates kept."""
    f = _funnel(spark, location)
    parts = [f.branch_rows(WEEK, (b,)) for b in ("A", "B", "C", "D")]
    return funnel_ops.project_funnel_rows(funnel_ops.union_branches(parts))


def project_funnel_rows(spark: SparkSession, location: str) -> DataFrame:
    """Each branch's rows in the shared ten-column shape, with the branch named."""
    rows = _funnel(spark, location).branch_rows(WEEK)
    return rows.select("branch", *BRANCH_COLUMNS)


# -- column functions, applied to the tables -----------------------------------------------

def report_week(spark: SparkSession, location: str) -> DataFrame:
    days = load_table(spark, location, "lead_changes").select(calendar_date("updated_at_dt").alias("run_date")).distinct()
    start = report_week_start("run_date")
    return days.select("run_date", start.alias("week_start"), F.date_add(start, 6).alias("week_end"))


def calendar_date_step(spark: SparkSession, location: str) -> DataFrame:
    log = load_table(spark, location, "lead_changes")
    return log.select("id", calendar_date("updated_at_dt").alias("update_date"),
                      calendar_date("created_at_dt").alias("create_date"))


def week_monday_step(spark: SparkSession, location: str) -> DataFrame:
    log = load_table(spark, location, "lead_changes")
    return log.select(calendar_date("updated_at_dt").alias("day"), week_monday("updated_at_dt").alias("monday")) \
        .distinct()


def funnel_type_step(spark: SparkSession, location: str) -> DataFrame:
    log = load_table(spark, location, "lead_changes")
    return log.select("id", "updated_at_dt", "created_at_dt",
                      funnel_type("updated_at_dt", "created_at_dt").alias("funnel_type"))


def loss_reason(spark: SparkSession, location: str) -> DataFrame:
    log = filters.filter_lost(load_table(spark, location, "lead_changes"), P.lost_status, keep=True)
    return log.select("id", "updated_at_dt", quote_piece("custom_fields", P.reason_token).alias("loss_reason"))


def parse_int_or_null_step(spark: SparkSession, location: str) -> DataFrame:
    log = load_table(spark, location, "lead_changes")
    return log.select("id", parse_int_or_null("id").alias("id32"), parse_int_or_null("id", 64).alias("id64"),
                      parse_int_or_null("pipeline_id").alias("pipeline32"),
                      parse_int_or_null("status_id").alias("status32"))


def parse_int_strict_step(spark: SparkSession, location: str) -> DataFrame:
    """Sort values of the stage rows that hold an integer, cast strictly."""
    rows = load_table(spark, location, "stages").where(int_sort("status_sort").isNotNull())
    return rows.select("id", "status_id", parse_int_strict(F.trim("status_sort")).alias("sort_value"))


def key_to_string_step(spark: SparkSession, location: str) -> DataFrame:
    return load_table(spark, location, "leads").select("id", key_to_string("id").alias("id_text"))


def change_order_key_step(spark: SparkSession, location: str) -> DataFrame:
    rows = join_stage_sort(spark, location)
    return rows.select("id", "updated_at", "sort", change_order_key("updated_at", "sort").alias("order_key"))


def stage_position_step(spark: SparkSession, location: str) -> DataFrame:
    return join_stage_list(spark, location).select("id", "week_start", "anchor_status_id", "anchor_position")


def stage_prefix_step(spark: SparkSession, location: str) -> DataFrame:
    return join_stage_list(spark, location).select("id", "week_start", "anchor_status_id", "stage_prefix")
