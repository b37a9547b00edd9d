"""Lead history reports over the edit log: order, intervals, states and outcomes.

Per-lead aggregates use partial (map-side) aggregation, so a lead with a huge
number of edits is combined before the shuffle. Per-lead orderings go through
:mod:`leadflow.operators.sequence`, which splits each lead by hour.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import LOG_FIRST_MONDAY, LOG_LAST_MONDAY, LOST_STATUS, MAIN_PIPELINE, WON_STATUS
from ..functions.columns import date_literal, lead_key, seconds_between, ts_literal, week_monday
from ..operators.lookups import unique_leads
from ..operators.sequence import hour_bucket, order_within, running_count
from ..operators.stages import stage_positions
from ..session import bounded_broadcast, scratch_path
from ..sources.merged import MergedTable, capture_dates
from ..sources.tables import load_table

# Orders of a lead's edits used by the reports. Rows that are equal in all four
# columns give the same output, so the wide columns need not be read.
EDIT_ORDER = ["updated_at_dt", "ts_captured", "status_id", "pipeline_id"]
STATE_ORDER = ["updated_at_dt", "ts_captured", "pipeline_id", "status_id"]
SNAPSHOT_AT = dt.datetime(2024, 1, 21, 23, 59, 59)
LOG_END = dt.datetime(2024, 3, 31, 23, 59, 59)
LOG_FIRST_DAY = dt.date(2023, 10, 2)
LOG_LAST_DAY = dt.date(2024, 3, 31)


def _edits(spark: SparkSession, location: str) -> DataFrame:
    return load_table(spark, location, "lead_changes")


def latest_state(log: DataFrame, key: str = "id") -> DataFrame:
    """Latest row per key by (updated_at_dt, ts_captured, pipeline_id, status_id)."""
    top = F.max(F.struct("updated_at_dt", "ts_captured", "pipeline_id", "status_id"))
    return (log.groupBy(key).agg(top.alias("top"), F.max("updated_at_dt").alias("last_updated_ts"),
                                 F.count(F.lit(1)).alias("edits"))
            .select(key, F.col("top.pipeline_id").alias("pipeline_id"),
                    F.col("top.status_id").alias("status_id"), "last_updated_ts", "edits"))


# -- ordered edits -------------------------------------------------------------

def lead_change_sequence(spark: SparkSession, location: str) -> DataFrame:
    """Each lead's edits numbered in time order, with the status each replaced."""
    rows = order_within(_edits(spark, location), "id", EDIT_ORDER, ["status_id"])
    return rows.select(
        "id", "pipeline_id", "status_id", "updated_at_dt", "seq", "prev_status_id",
        (F.col("prev_status_id").isNull() | (F.col("prev_status_id") != F.col("status_id")))
        .alias("status_changed"))


def lead_transfers(spark: SparkSession, location: str) -> DataFrame:
    """Edits whose pipeline differs from the lead's previous edit."""
    rows = order_within(_edits(spark, location), "id", EDIT_ORDER, ["pipeline_id"])
    return rows.where(F.col("prev_pipeline_id").isNotNull()
                      & (F.col("prev_pipeline_id") != F.col("pipeline_id"))).select(
        "id", F.col("prev_pipeline_id").alias("from_pipeline"), F.col("pipeline_id").alias("to_pipeline"),
        F.col("updated_at_dt").alias("transferred_ts"), F.col("status_id").alias("to_status_id"))


def stage_path_counts(spark: SparkSession, location: str) -> DataFrame:
    """Lead routes (statuses with consecutive repeats collapsed) counted per pipeline.

    Paths are assembled in two levels: a sorted piece per (lead, hour), then
    the pieces in hour order, so no task sorts a whole long path at once.
    """
    rows = order_within(_edits(spark, location), "id", EDIT_ORDER, ["status_id"])
    changes = rows.where(F.col("prev_status_id").isNull() | (F.col("prev_status_id") != F.col("status_id")))
    pieces = changes.groupBy("id", "_bucket").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("seq", "status_id"))), lambda x: x["status_id"])
        .alias("piece"),
        F.min(F.struct("seq", "pipeline_id")).alias("first"))
    paths = pieces.groupBy("id").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("_bucket", "piece"))),
                              lambda x: x["piece"])).alias("path"),
        F.min("first").alias("first"))
    return (paths.groupBy(F.col("first.pipeline_id").alias("pipeline_id"), "path")
            .agg(F.count(F.lit(1)).alias("leads"))
            .select("pipeline_id", "path", F.size("path").cast("int").alias("path_length"), "leads"))


def status_intervals(log: DataFrame, keep_first: bool = False) -> DataFrame:
    """Type-2 intervals: consecutive edits of a lead with the same pipeline and stage.

    With ``keep_first`` each interval has the place of its first edit in the order of edits.
    """
    rows = order_within(log, "id", STATE_ORDER, ["pipeline_id", "status_id"])
    starts = ((F.col("seq") == F.lit(1))
              | ~F.col("prev_pipeline_id").eqNullSafe(F.col("pipeline_id"))
              | ~F.col("prev_status_id").eqNullSafe(F.col("status_id")))
    rows = running_count(rows.withColumn("_start", starts), "id", "_start")
    intervals = rows.groupBy("id", "run").agg(
        F.min(F.struct("seq", *STATE_ORDER)).alias("first"),
        F.count(F.lit(1)).alias("edits"))
    nxt = intervals.select(F.col("id").alias("_nid"), (F.col("run") - 1).alias("_nrun"),
                           F.col("first.updated_at_dt").alias("valid_to"))
    out = intervals.join(nxt, (intervals.id == nxt._nid) & (intervals.run == nxt._nrun), "left")
    return out.select(
        "id", F.col("first.pipeline_id").alias("pipeline_id"), F.col("first.status_id").alias("status_id"),
        F.col("first.updated_at_dt").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"), "edits",
        *([F.struct(*(F.col(f"first.{c}").alias(c) for c in STATE_ORDER)).alias("first_edit")] if keep_first else []))


HISTORY_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("pipeline_id", T.StringType()),
    T.StructField("status_id", T.StringType()), T.StructField("valid_from", T.TimestampNTZType()),
    T.StructField("valid_to", T.TimestampNTZType()), T.StructField("is_current", T.BooleanType()),
    T.StructField("edits", T.LongType()),
    T.StructField("first_edit", T.StructType([
        T.StructField("updated_at_dt", T.TimestampNTZType()), T.StructField("ts_captured", T.TimestampNTZType()),
        T.StructField("pipeline_id", T.StringType()), T.StructField("status_id", T.StringType())])),
])


def update_status_history(spark: SparkSession, edits: DataFrame, folder: str, dates: list[dt.date],
                          dates_per_merge: int = 28) -> DataFrame:
    """Merge the capture-date batches ``dates`` of ``edits`` into the history table in ``folder``.

    Dates that the table holds already are skipped. A daily run has one new
    date; a replay of a long log puts several in one merge. Returns the table.
    """
    table = MergedTable(spark, folder, HISTORY_SCHEMA)
    table.merge(edits, dates, dates_per_merge, merge_status_history)
    return table.read().drop("first_edit")


def lead_status_history(spark: SparkSession, location: str) -> DataFrame:
    """The type-2 stage history of every lead, from a table that takes in the log as it was captured."""
    edits = _edits(spark, location)
    return update_status_history(spark, edits, scratch_path(spark, "lead_status_history"), capture_dates(edits))


def merge_status_history(history: DataFrame | None, edits: DataFrame, batch: DataFrame) -> DataFrame:
    """The history table after a batch of new edits has been captured.

    ``edits`` holds every edit captured so far, the batch included. A lead's history
    changes from the interval on that its earliest new edit falls in: mostly the
    open one, or a closed one when an edit is late. Only edits from there on are
    read again; they extend, split or add intervals. All earlier intervals, and
    all leads without new edits, stay as they are.
    """
    if history is None:
        return status_intervals(batch, keep_first=True)
    new = batch.groupBy("id").agg(F.min(F.struct(*STATE_ORDER)).alias("_new"))
    reached = F.max(F.when(F.col("first_edit") <= F.col("_new"), F.col("first_edit")))
    hit = new.join(history.select("id", "first_edit"), "id", "left").groupBy("id").agg(reached.alias("_from"))
    hit = hit.withColumn("_hit", F.lit(True))
    kept = history.join(hit, "id", "left").where(F.col("_hit").isNull() | (F.col("first_edit") < F.col("_from")))
    again = edits.select("id", *STATE_ORDER).join(hit, "id").where(
        F.col("_from").isNull() | (F.struct(*STATE_ORDER) >= F.col("_from")))
    return kept.select(history.columns).unionByName(status_intervals(again.drop("_from", "_hit"), keep_first=True))


def stage_dwell_times(spark: SparkSession, location: str) -> DataFrame:
    """Closed-interval durations per pipeline and stage, in hours."""
    closed = status_intervals(_edits(spark, location)).where(F.col("valid_to").isNotNull())
    hours = seconds_between("valid_to", "valid_from") / F.lit(3600.0)
    return (closed.groupBy("pipeline_id", "status_id")
            .agg(F.count(F.lit(1)).alias("intervals"), F.avg(hours).alias("avg_hours"),
                 F.max(hours).alias("max_hours")))


# -- states ------------------------------------------------------------------------

def lead_status_snapshot(spark: SparkSession, location: str, at: dt.datetime = SNAPSHOT_AT) -> DataFrame:
    """Every logged lead's latest pipeline and stage as of ``at``."""
    log = _edits(spark, location).where(F.col("updated_at_dt") <= ts_literal(at))
    state = latest_state(log)
    stages = load_table(spark, location, "stages").select(
        F.col("id").alias("_pid"), F.col("status_id").alias("_sid"), F.col("status_name").alias("stage_name"))
    leads = unique_leads(load_table(spark, location, "leads")).select(
        F.col("id").alias("_lid"), F.col("name").alias("lead_name"))
    out = state.join(stages, (F.col("pipeline_id").try_cast("bigint") == F.col("_pid"))
                     & (F.col("status_id") == F.col("_sid")), "left")
    out = out.join(leads, lead_key("id") == F.col("_lid"), "left")
    return out.select("id", "pipeline_id", "status_id", "last_updated_ts", "stage_name", "lead_name")


def lead_summary(spark: SparkSession, location: str) -> DataFrame:
    """The lead list joined with each lead's logged activity and outcomes."""
    log = _edits(spark, location).withColumn("lead_id", lead_key("id")).where(F.col("lead_id").isNotNull())
    activity = log.groupBy("lead_id").agg(
        F.count(F.lit(1)).alias("edits"), F.min("created_at_dt").alias("first_created_ts"),
        F.max("updated_at_dt").alias("last_updated_ts"),
        F.max(F.struct("updated_at_dt", "ts_captured", "pipeline_id", "status_id")).alias("top"),
        F.max((F.col("status_id") == F.lit(WON_STATUS)).cast("int")).alias("won"),
        F.max((F.col("status_id") == F.lit(LOST_STATUS)).cast("int")).alias("lost"))
    leads = unique_leads(load_table(spark, location, "leads"))
    out = leads.join(activity, leads.id == activity.lead_id, "left")
    return out.select(
        "id", "name", "tags", "pipeline_id",
        F.coalesce("edits", F.lit(0)).cast("bigint").alias("edits"), "first_created_ts", "last_updated_ts",
        F.col("top.status_id").alias("current_status_id"),
        F.coalesce(F.col("won") == 1, F.lit(False)).alias("ever_won"),
        F.coalesce(F.col("lost") == 1, F.lit(False)).alias("ever_lost"))


def stalled_leads(spark: SparkSession, location: str, at: dt.datetime = LOG_END, idle_days: int = 30) -> DataFrame:
    """Open leads whose latest edit is at least ``idle_days`` before ``at``."""
    state = latest_state(_edits(spark, location))
    idle = seconds_between(ts_literal(at), "last_updated_ts")
    kept = state.where(~F.col("status_id").isin(WON_STATUS, LOST_STATUS)
                       & (idle >= F.lit(idle_days * 86400)))
    leads = unique_leads(load_table(spark, location, "leads")).select(
        F.col("id").alias("_lid"), F.col("name").alias("lead_name"))
    out = kept.join(leads, lead_key("id") == F.col("_lid"), "left")
    return out.select("id", "pipeline_id", "status_id", "last_updated_ts",
                      F.floor(idle / F.lit(86400)).cast("int").alias("days_idle"), "lead_name")


def lead_dimension_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Leads whose current pipeline differs from that of their latest logged edit."""
    log = _edits(spark, location).withColumn("lead_id", lead_key("id")).where(F.col("lead_id").isNotNull())
    latest = log.groupBy("lead_id").agg(
        F.max(F.struct("updated_at_dt", "ts_captured", "pipeline_id", "status_id")).alias("top"))
    leads = unique_leads(load_table(spark, location, "leads"))
    out = leads.join(latest, leads.id == latest.lead_id)
    logged = F.col("top.pipeline_id").try_cast("bigint")
    return out.where(~F.col("pipeline_id").eqNullSafe(logged)).select(
        "id", F.col("pipeline_id").alias("leads_pipeline_id"), logged.alias("logged_pipeline_id"),
        F.col("top.status_id").alias("logged_status_id"), F.col("top.updated_at_dt").alias("logged_ts"))


def name_versions(spark: SparkSession, location: str) -> DataFrame:
    """Leads logged under two or more names, and whether the current name is one."""
    names = _edits(spark, location).where(F.col("name").isNotNull()).select("id", "name").distinct()
    multi = names.groupBy("id").agg(F.count(F.lit(1)).alias("versions")).where(F.col("versions") >= 2)
    leads = unique_leads(load_table(spark, location, "leads")).select(
        F.col("id").alias("_lid"), F.col("name").alias("current_name"))
    out = multi.join(leads, lead_key("id") == F.col("_lid"), "left")
    seen = names.select(F.col("id").alias("_nid"), F.col("name").alias("_nname"), F.lit(True).alias("_seen"))
    out = out.join(seen, (out.id == seen._nid) & (out.current_name == seen._nname), "left")
    return out.select("id", "versions", "current_name",
                      F.coalesce("_seen", F.lit(False)).alias("current_in_log"))


def top_edited_leads(spark: SparkSession, location: str, k: int = 20) -> DataFrame:
    """The ``k`` leads with the most logged edits (top-k, ties by id text)."""
    per = _edits(spark, location).groupBy("id").agg(
        F.count(F.lit(1)).alias("edits"), F.countDistinct("status_id").alias("statuses"),
        F.min("updated_at_dt").alias("first_updated_ts"), F.max("updated_at_dt").alias("last_updated_ts"))
    top = per.orderBy(F.col("edits").desc(), F.col("id").asc()).limit(k)
    ranked = Window.orderBy(F.col("edits").desc(), F.col("id").asc())
    return top.select(F.row_number().over(ranked).cast("int").alias("rank"), "id", "edits", "statuses",
                      "first_updated_ts", "last_updated_ts")


# -- outcomes ------------------------------------------------------------------------

def time_to_win(spark: SparkSession, location: str) -> DataFrame:
    """First win of each lead and the days it took from creation."""
    log = _edits(spark, location)
    won = F.col("status_id") == F.lit(WON_STATUS)
    per = log.groupBy("id").agg(
        F.min(F.when(won, F.struct("updated_at_dt", "pipeline_id"))).alias("first_won"),
        F.min("created_at_dt").alias("created_ts"))
    per = per.where(F.col("first_won").isNotNull())
    return per.select(
        "id", F.col("first_won.pipeline_id").alias("pipeline_id"), "created_ts",
        F.col("first_won.updated_at_dt").alias("first_won_ts"),
        (seconds_between("first_won.updated_at_dt", "created_ts") / F.lit(86400.0)).alias("days_to_win"))


def approx_days_to_win_quantiles(spark: SparkSession, location: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of days to first win, per pipeline."""
    days = time_to_win(spark, location).where(F.col("days_to_win").isNotNull())
    return days.groupBy("pipeline_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("days_to_win", 0.5, accuracy).alias("p50"),
        F.percentile_approx("days_to_win", 0.9, accuracy).alias("p90"))


def lost_then_won(spark: SparkSession, location: str) -> DataFrame:
    """Leads won after their first loss, with both times.

    Computed per (lead, hour) first: the first loss of a bucket and the first
    win after it there, plus the bucket's first win; a small per-lead window
    over buckets then finds the lead's first loss and the earliest later win.
    """
    log = _edits(spark, location).where(F.col("status_id").isin(WON_STATUS, LOST_STATUS)) \
        .select("id", "status_id", "updated_at_dt", hour_bucket("updated_at_dt").alias("_b"))
    lost_t = F.when(F.col("status_id") == F.lit(LOST_STATUS), F.col("updated_at_dt"))
    won_t = F.when(F.col("status_id") == F.lit(WON_STATUS), F.col("updated_at_dt"))
    log = log.withColumn("_lost_b", F.min(lost_t).over(Window.partitionBy("id", "_b")))
    buckets = log.groupBy("id", "_b").agg(
        F.min(lost_t).alias("lost_b"), F.min(won_t).alias("won_b"),
        F.min(F.when(F.col("updated_at_dt") > F.col("_lost_b"), won_t)).alias("won_after_b"))
    per_lead = Window.partitionBy("id")
    buckets = buckets.withColumn("first_lost_ts", F.min("lost_b").over(per_lead)) \
        .withColumn("first_b", F.min(F.when(F.col("lost_b").isNotNull(), F.col("_b"))).over(per_lead))
    cand = F.when(F.col("_b") > F.col("first_b"), F.col("won_b")) \
        .when(F.col("_b") == F.col("first_b"), F.col("won_after_b"))
    out = buckets.groupBy("id").agg(F.min("first_lost_ts").alias("first_lost_ts"),
                                    F.min(cand).alias("won_after_ts"))
    out = out.where(F.col("first_lost_ts").isNotNull() & F.col("won_after_ts").isNotNull())
    return out.select("id", "first_lost_ts", "won_after_ts",
                      (seconds_between("won_after_ts", "first_lost_ts") / F.lit(86400.0)).alias("days_between"))


def cohort_win_rates(spark: SparkSession, location: str, within_days: int = 28) -> DataFrame:
    """Share of each weekly creation cohort that won within ``within_days``."""
    won = F.col("status_id") == F.lit(WON_STATUS)
    per = _edits(spark, location).groupBy("id").agg(
        F.min("created_at_dt").alias("created_ts"), F.min(F.when(won, F.col("updated_at_dt"))).alias("won_ts"))
    per = per.where(F.col("created_ts").isNotNull()).withColumn("cohort_week", week_monday("created_ts"))
    per = per.where(F.col("cohort_week").between(date_literal(LOG_FIRST_MONDAY), date_literal(LOG_LAST_MONDAY)))
    in_time = F.col("won_ts").isNotNull() & (seconds_between("won_ts", "created_ts") <= F.lit(within_days * 86400))
    out = per.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("leads"),
                                         F.sum(in_time.cast("bigint")).alias("won_4w"))
    return out.select("cohort_week", "leads", "won_4w",
                      (F.col("won_4w").cast("double") / F.col("leads")).alias("rate"))


def weekly_new_leads(spark: SparkSession, location: str) -> DataFrame:
    """Leads created per week and pipeline (pipeline of the lead's first edit)."""
    per = _edits(spark, location).groupBy("id").agg(
        F.min("created_at_dt").alias("created_ts"),
        F.min(F.struct("updated_at_dt", "ts_captured", "pipeline_id")).alias("first"))
    per = per.where(F.col("created_ts").isNotNull()).withColumn("week_start", week_monday("created_ts"))
    per = per.where(F.col("week_start").between(date_literal(LOG_FIRST_MONDAY), date_literal(LOG_LAST_MONDAY)))
    return per.groupBy("week_start", F.col("first.pipeline_id").alias("pipeline_id")) \
        .agg(F.count(F.lit(1)).alias("new_leads"))


def daily_stage_occupancy(spark: SparkSession, location: str,
                          first_day: dt.date = LOG_FIRST_DAY, last_day: dt.date = LOG_LAST_DAY) -> DataFrame:
    """Leads standing in each stage at the end of every day.

    Each lead's end-of-day state changes only on days it is edited, so the
    job emits +1 when a lead enters a state and -1 when it leaves, and sums
    these per state over the days: work grows with edits, not leads x days.
    """
    log = _edits(spark, location).withColumn("day", F.to_date("updated_at_dt"))
    per_day = log.groupBy("id", "day").agg(
        F.max(F.struct("updated_at_dt", "ts_captured", "pipeline_id", "status_id")).alias("top"))
    nxt = Window.partitionBy("id").orderBy("day")
    per_day = per_day.select("id", "day", F.col("top.pipeline_id").alias("pipeline_id"),
                             F.col("top.status_id").alias("status_id"),
                             F.lead("day").over(nxt).alias("next_day"))
    start = F.greatest(F.col("day"), date_literal(first_day))
    end = F.coalesce(F.col("next_day"), F.date_add(date_literal(last_day), 1))
    spans = per_day.where(end > start).where(start <= date_literal(last_day))
    events = spans.select("pipeline_id", "status_id", start.alias("day"), F.lit(1).alias("delta")).unionByName(
        spans.where(end <= date_literal(last_day))
        .select("pipeline_id", "status_id", end.alias("day"), F.lit(-1).alias("delta")))
    deltas = events.groupBy("pipeline_id", "status_id", "day").agg(F.sum("delta").alias("delta"))
    states = deltas.select("pipeline_id", "status_id").distinct()
    grid = states.withColumn("day", F.explode(F.sequence(date_literal(first_day), date_literal(last_day))))
    filled = grid.join(deltas, ["pipeline_id", "status_id", "day"], "left")
    running = Window.partitionBy("pipeline_id", "status_id").orderBy("day") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = filled.withColumn("leads", F.sum(F.coalesce("delta", F.lit(0))).over(running).cast("bigint"))
    return out.where(F.col("leads") > 0).select("day", "pipeline_id", "status_id", "leads")


def stage_reach_by_cohort(spark: SparkSession, location: str, pipeline_id: int = MAIN_PIPELINE,
                          horizon_days: int = 28) -> DataFrame:
    """Per weekly creation cohort and stage of a pipeline: leads that got that far.

    A lead's creation time is its least creation time in the log. It reached a
    stage when, no later than ``horizon_days`` after creation, an edit put it in
    that pipeline at that stage or a later one (the lost stage excluded), so a
    skipped stage counts as passed. Edits are first reduced to the earliest
    time per lead and stage, so a busy lead is a handful of rows before any
    join.
    """
    log = _edits(spark, location)
    created = log.groupBy("id").agg(F.min("created_at_dt").alias("created_ts")) \
        .where(F.col("created_ts").isNotNull()).withColumn("cohort_week", week_monday("created_ts")) \
        .where(F.col("cohort_week").between(date_literal(LOG_FIRST_MONDAY), date_literal(LOG_LAST_MONDAY)))
    pos = stage_positions(load_table(spark, location, "stages")) \
        .where((F.col("pipeline_id") == F.lit(pipeline_id)) & (F.col("status_id") != F.lit(LOST_STATUS)))
    pos = bounded_broadcast(pos.select("status_id", "position", F.col("status_id").try_cast("int").alias("stage_id")))
    first = (log.where(F.col("pipeline_id") == F.lit(str(pipeline_id))).join(pos, "status_id")
             .groupBy("id", "position").agg(F.min("updated_at_dt").alias("first_ts")))
    limit = F.timestamp_add("DAY", F.lit(horizon_days), F.col("created_ts"))
    furthest = first.join(created, "id").where(F.col("first_ts") <= limit) \
        .groupBy("id").agg(F.max("position").alias("furthest"))
    cohorts = created.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("leads"))
    reached = (furthest.join(created.select("id", "cohort_week"), "id")
               .select("cohort_week", F.explode(F.sequence(F.lit(1), F.col("furthest"))).alias("position"))
               .groupBy("cohort_week", "position").agg(F.count(F.lit(1)).alias("reached")))
    stage_count = pos.agg(F.max("position")).collect()[0][0] or 0
    grid = cohorts.withColumn("position", F.explode(F.sequence(F.lit(1), F.lit(stage_count))))
    out = grid.join(pos.select("position", "stage_id"), "position").join(reached, ["cohort_week", "position"], "left")
    reached_c = F.coalesce("reached", F.lit(0)).cast("bigint")
    return out.select("cohort_week", "stage_id", "position", "leads", reached_c.alias("reached"),
                      (reached_c.cast("double") / F.col("leads")).alias("share"))


def approx_distinct_leads_by_stage(spark: SparkSession, location: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct leads per week, pipeline and stage of the edit log.

    HyperLogLog++ sketches (relative error ``rsd``) are built map-side and
    merged, so the cost stays one pass with a small fixed state per group;
    small counts are exact.
    """
    log = _edits(spark, location)
    return log.groupBy(week_monday("updated_at_dt").alias("week_start"), "pipeline_id", "status_id") \
        .agg(F.approx_count_distinct("id", rsd).alias("approx_leads"))
