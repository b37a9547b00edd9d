"""The weekly funnel job, its rerun and backfill modes, and the funnel reports.

Every report function takes ``(spark, location)``, where ``location`` is a
folder holding the four CRM tables, and returns a DataFrame.
"""

from __future__ import annotations

import argparse
import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import LOG_FIRST_MONDAY, LOG_LAST_MONDAY, FunnelParams, mondays, report_week
from ..functions.columns import date_literal, week_monday
from ..operators.funnel import Funnel, Weeks, branch_report
from ..session import apply_scale_settings, path_exists, scratch_path
from ..sources.sinks import FunnelTable, export_week_csv, read_week_csv
from ..sources.tables import CrmTables

RUN_DATE = "2024-01-24"

# Logged edits and moves for each task that compares two versions of the report.
TASK_EDITS = 500_000


# -- jobs ------------------------------------------------------------------------

def run_weekly_job(spark: SparkSession, run_date, tables: CrmTables, target: str,
                   mode: str = "append", params: FunnelParams = FunnelParams()) -> dt.date:
    """Compute the report for the week before ``run_date``'s week and write it.

    ``mode="append"`` adds the rows (a week run twice is held twice);
    ``mode="replace"`` swaps the week's partition, so reruns and restarts
    leave the week exactly once. Returns the week's Monday.
    """
    w0, _ = report_week(run_date)
    rows = Funnel(tables, params).report_rows(Weeks.of(w0))
    table = FunnelTable(spark, target)
    if mode == "append":
        table.append(rows)
    elif mode == "replace":
        table.replace_weeks(rows, [w0])
    else:
        raise ValueError(f"mode must be 'append' or 'replace', not {mode!r}")
    return w0


PROGRESS_SCHEMA = T.StructType([T.StructField("week_start", T.DateType(), False)])


def logged_weeks(tables: CrmTables) -> tuple[dt.date, dt.date] | None:
    """The Mondays of the first and last week with an edit or a move; None for empty logs."""
    both = tables.lead_changes.select("updated_at_dt").unionByName(tables.status_changes.select("updated_at_dt"))
    first, last = both.agg(week_monday(F.min("updated_at_dt")), week_monday(F.max("updated_at_dt"))).first()
    return None if first is None else (first, last)


def backfill(spark: SparkSession, tables: CrmTables, target: str,
             first: dt.date | None = None, last: dt.date | None = None, weeks_per_step: int = 9,
             params: FunnelParams = FunnelParams(), progress: str | None = None) -> list[dt.date]:
    """Build the funnel table for every week from ``first`` to ``last``, by default
    all weeks that the logs cover.

    Weeks are computed ``weeks_per_step`` at a time in one plan each (the week
    is a grouping key). After a step's partitions are replaced, its weeks are
    recorded in a progress table beside the target; a restarted backfill skips
    recorded weeks, and a week written again is replaced, never appended.
    Returns the weeks computed by this call.
    """
    progress = progress or f"{target.rstrip('/')}_progress"
    done: set[dt.date] = set()
    if path_exists(spark, progress):
        done = {r[0] for r in spark.read.schema(PROGRESS_SCHEMA).parquet(progress).collect()}
    if first is None or last is None:
        covered = logged_weeks(tables)
        if covered is None:
            return []
        first, last = first or covered[0], last or covered[1]
    todo = [w for w in mondays(first, last) if w not in done]
    table = FunnelTable(spark, target)
    funnel = Funnel(tables, params)
    for i in range(0, len(todo), weeks_per_step):
        step = todo[i:i + weeks_per_step]
        table.replace_weeks(funnel.report_rows(Weeks.each(step)), step)
        spark.createDataFrame([(w,) for w in step], PROGRESS_SCHEMA) \
            .write.mode("append").parquet(progress)
    return todo


def stale_weeks(tables: CrmTables, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Weeks with a logged row captured at or after the week's report time
    (the Tuesday after its Sunday, 00:00), from ``first`` to ``last`` if given."""
    def late(log: DataFrame) -> DataFrame:
        return (log.select(week_monday("updated_at_dt").alias("week_start"), "ts_captured")
                .where(F.col("ts_captured") >= F.date_add("week_start", 8).cast("timestamp_ntz"))
                .select("week_start"))
    both = late(tables.lead_changes).unionByName(late(tables.status_changes))
    if first is not None:
        both = both.where(F.col("week_start") >= date_literal(first))
    if last is not None:
        both = both.where(F.col("week_start") <= date_literal(last))
    return both.distinct()


def refresh_late_weeks(spark: SparkSession, tables: CrmTables, target: str,
                       params: FunnelParams = FunnelParams(), first: dt.date | None = None,
                       last: dt.date | None = None) -> list[dt.date]:
    """Recompute and replace exactly the stale weeks' partitions of the table.

    Looks at all weeks of the logs, or at those from ``first`` to ``last``.
    """
    weeks = sorted(r[0] for r in stale_weeks(tables, first, last).collect())
    if weeks:
        FunnelTable(spark, target).replace_weeks(Funnel(tables, params).report_rows(Weeks.each(weeks)), weeks)
    return weeks


def as_reported(tables: CrmTables) -> CrmTables:
    """The tables as each week's report saw them: without the rows of a week that were captured after it."""
    in_time = F.col("ts_captured") < F.date_add(week_monday("updated_at_dt"), 8).cast("timestamp_ntz")
    return CrmTables(tables.lead_changes.where(in_time), tables.status_changes.where(in_time), tables.stages, tables.leads)


# -- reports ---------------------------------------------------------------------

def new_lead_progress(spark: SparkSession, location: str, run_date=RUN_DATE) -> DataFrame:
    return branch_report(CrmTables.load(spark, location), run_date, "A")


def new_lead_losses(spark: SparkSession, location: str, run_date=RUN_DATE) -> DataFrame:
    return branch_report(CrmTables.load(spark, location), run_date, "B")


def carried_lead_progress(spark: SparkSession, location: str, run_date=RUN_DATE) -> DataFrame:
    return branch_report(CrmTables.load(spark, location), run_date, "C")


def carried_lead_losses(spark: SparkSession, location: str, run_date=RUN_DATE) -> DataFrame:
    return branch_report(CrmTables.load(spark, location), run_date, "D")


def week_rows(spark: SparkSession, location: str, run_date=RUN_DATE,
              params: FunnelParams = FunnelParams()) -> DataFrame:
    """The report rows of one week, not written anywhere."""
    w0, _ = report_week(run_date)
    return Funnel(CrmTables.load(spark, location), params).report_rows(Weeks.of(w0))


def weekly_funnel(spark: SparkSession, location: str, run_date=RUN_DATE) -> DataFrame:
    """Run the weekly job on a new funnel table and read the week back from it."""
    target = scratch_path(spark, "weekly_funnel")
    week = run_weekly_job(spark, run_date, CrmTables.load(spark, location), target)
    return FunnelTable(spark, target).read().where(F.col("week_start") == date_literal(week))


def weekly_funnel_any_tag(spark: SparkSession, location: str, run_date=RUN_DATE) -> DataFrame:
    """The report with the stricter tag rule: either excluded tag drops a lead."""
    return week_rows(spark, location, run_date, FunnelParams(tag_match="any"))


def weekly_funnel_all_funnels(spark: SparkSession, location: str, run_date=RUN_DATE) -> DataFrame:
    """The report for every pipeline of the catalog at once, each with its own
    stage order and reopening position."""
    return week_rows(spark, location, run_date, FunnelParams(pipeline_id=None))


def funnel_rows_all_weeks(spark: SparkSession, location: str,
                          params: FunnelParams = FunnelParams()) -> DataFrame:
    """Report rows of all 26 weeks of the log period in one plan."""
    return Funnel(CrmTables.load(spark, location), params).report_rows(
        Weeks.of(LOG_FIRST_MONDAY, LOG_LAST_MONDAY))


def funnel_backfill(spark: SparkSession, location: str) -> DataFrame:
    """Backfill a new funnel table under the shared folder and read it back."""
    target = scratch_path(spark, "funnel_backfill")
    backfill(spark, CrmTables.load(spark, location), target, LOG_FIRST_MONDAY, LOG_LAST_MONDAY)
    return FunnelTable(spark, target).read()


def late_week_refresh(spark: SparkSession, location: str) -> DataFrame:
    """Fill a funnel table as the weekly reports left it, replace the weeks that late rows changed, and read
    those weeks back."""
    tables, target = CrmTables.load(spark, location), scratch_path(spark, "late_week_refresh")
    table = FunnelTable(spark, target)
    table.append(Funnel(as_reported(tables)).report_rows(Weeks.of(LOG_FIRST_MONDAY, LOG_LAST_MONDAY)))
    weeks = refresh_late_weeks(spark, tables, target, first=LOG_FIRST_MONDAY, last=LOG_LAST_MONDAY)
    return table.read().where(F.col("week_start").isin([date_literal(w) for w in weeks]))


def restated_leads(tables: CrmTables, weeks: Weeks, params: FunnelParams = FunnelParams()) -> DataFrame:
    """Leads per week, funnel type and stage as reported and as known now, and how many came and went since.

    Both versions of the report are one plan each over all weeks. They meet as rows with
    a mark, which are grouped by lead first, so no join of the versions is needed. Both are
    dealt over the same number of tasks, so that each lead's rows are together already.
    """
    key = ["week_start", "funnel_type", "stage_id"]
    tasks = math.ceil((tables.lead_changes.count() + tables.status_changes.count()) / TASK_EDITS) or 1

    def leads(version: CrmTables, now: bool) -> DataFrame:
        rows = Funnel(version, params).report_rows(weeks, tasks=tasks).where(F.col("lead_id").isNotNull())
        return rows.select(*key, "lead_id", F.lit(not now).alias("reported"), F.lit(now).alias("current"))

    both = leads(as_reported(tables), False).unionByName(leads(tables, True))
    both = both.groupBy(*key, "lead_id").agg(F.max("reported").alias("reported"), F.max("current").alias("current"))
    return both.groupBy(*key).agg(
        F.count_if("reported").alias("reported_leads"), F.count_if("current").alias("current_leads"),
        F.count_if(~F.col("reported")).alias("added_leads"), F.count_if(~F.col("current")).alias("removed_leads"))


def funnel_restatement(spark: SparkSession, location: str) -> DataFrame:
    """What late rows changed in the funnel of every week since it was reported."""
    return restated_leads(CrmTables.load(spark, location), Weeks.of(LOG_FIRST_MONDAY, LOG_LAST_MONDAY))


def funnel_week_export(spark: SparkSession, location: str, run_date=RUN_DATE,
                       folder: str | None = None) -> DataFrame:
    """Export the week as CSV into a folder named for its Monday; read it back."""
    w0, _ = report_week(run_date)
    base = folder or scratch_path(spark, "funnel_week_export")
    out = f"{base.rstrip('/')}/week_start={w0.isoformat()}"
    export_week_csv(week_rows(spark, location, run_date), out)
    return read_week_csv(spark, out)


def weekly_stage_counts(spark: SparkSession, location: str) -> DataFrame:
    """Per week, funnel type and stage: funnel rows and distinct leads."""
    rows = funnel_rows_all_weeks(spark, location)
    return (rows.groupBy("week_start", "funnel_type", "stage_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("lead_id").alias("leads")))


def loss_reason_counts(spark: SparkSession, location: str) -> DataFrame:
    """Weekly loss rows and distinct lost leads per loss reason and funnel type."""
    losses = Funnel(CrmTables.load(spark, location)).report_rows(
        Weeks.of(LOG_FIRST_MONDAY, LOG_LAST_MONDAY), ("B", "D"))
    rows = losses.where(F.col("stage_id") == F.lit(143))
    return (rows.groupBy("week_start", "funnel_type", "loss_reason")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("lead_id").alias("leads")))


def funnel_week_over_week(spark: SparkSession, location: str) -> DataFrame:
    """Distinct leads per stage and funnel type against the previous week."""
    counts = weekly_stage_counts(spark, location).select("week_start", "funnel_type", "stage_id", "leads")
    prev = counts.select(F.date_add("week_start", 7).alias("week_start"), "funnel_type", "stage_id",
                         F.col("leads").alias("prev_leads"))
    joined = counts.join(prev, ["week_start", "funnel_type", "stage_id"], "full_outer")
    return (joined.where(F.col("week_start").between(date_literal(LOG_FIRST_MONDAY),
                                                     date_literal(LOG_LAST_MONDAY)))
            .select("week_start", "funnel_type", "stage_id",
                    F.coalesce("leads", F.lit(0)).cast("bigint").alias("leads"),
                    F.coalesce("prev_leads", F.lit(0)).cast("bigint").alias("prev_leads"))
            .withColumn("delta", F.col("leads") - F.col("prev_leads")))


def stage_conversion_rates(spark: SparkSession, location: str, last_position: int = 11) -> DataFrame:
    """Weekly step-to-step conversion of new leads along the main pipeline."""
    tables = CrmTables.load(spark, location)
    funnel = Funnel(tables)
    progress = funnel.branch_rows(Weeks.of(LOG_FIRST_MONDAY, LOG_LAST_MONDAY), ("A",))
    reached = (progress.where(F.col("lead_id").isNotNull())
               .groupBy("week_start", "stage_id").agg(F.countDistinct("lead_id").alias("reached")))
    pos = funnel.cat.positions.where(F.col("pipeline_id") == F.lit(funnel.p.pipeline_id))
    steps = (pos.alias("a").join(pos.alias("b"), F.col("b.position") == F.col("a.position") + 1)
             .where(F.col("b.position") <= F.lit(last_position))
             .select(F.col("a.status_id").try_cast("int").alias("stage_id"),
                     F.col("b.status_id").try_cast("int").alias("next_stage_id")))
    grid = steps.withColumn("week_start", F.explode(F.sequence(
        date_literal(LOG_FIRST_MONDAY), date_literal(LOG_LAST_MONDAY), F.expr("INTERVAL 7 DAYS"))))
    r1 = reached.select("week_start", "stage_id", "reached")
    r2 = reached.select("week_start", F.col("stage_id").alias("next_stage_id"),
                        F.col("reached").alias("reached_next"))
    out = grid.join(r1, ["week_start", "stage_id"], "left").join(r2, ["week_start", "next_stage_id"], "left")
    reached_c = F.coalesce("reached", F.lit(0)).cast("bigint")
    next_c = F.coalesce("reached_next", F.lit(0)).cast("bigint")
    return out.select(
        "week_start", "stage_id", "next_stage_id", reached_c.alias("reached"), next_c.alias("reached_next"),
        F.when(reached_c > 0, next_c.cast("double") / reached_c).alias("rate"))


# -- command line ----------------------------------------------------------------

def main(argv: list[str] | None = None) -> None:
    """``python -m leadflow.plans.weekly --run-date D --tables DIR --target DIR [--replace]``"""
    ap = argparse.ArgumentParser(description="Write the weekly funnel for the week before --run-date.")
    ap.add_argument("--run-date", help="needed unless weeks are backfilled or refreshed")
    ap.add_argument("--tables", required=True, help="folder with the four CRM tables")
    ap.add_argument("--target", required=True, help="folder of the funnel fact table")
    ap.add_argument("--replace", action="store_true", help="replace the week instead of appending")
    ap.add_argument("--backfill", action="store_true", help="build every week of the logs")
    ap.add_argument("--refresh-late", action="store_true", help="replace weeks whose inputs arrived late")
    ap.add_argument("--first-week", type=dt.date.fromisoformat, help="Monday that backfill or refresh starts from")
    ap.add_argument("--last-week", type=dt.date.fromisoformat, help="Monday of the last week to backfill or refresh")
    ap.add_argument("--partitioned-logs", action="store_true",
                    help="the logs are partitioned by update_date (as the ingest writes them); "
                         "read only the report weeks' partitions")
    args = ap.parse_args(argv)
    if not (args.run_date or args.backfill or args.refresh_late):
        ap.error("--run-date is required")
    spark = SparkSession.builder.appName("weekly-funnel").getOrCreate()
    apply_scale_settings(spark)
    tables = CrmTables.load(spark, args.tables, edit_date_partitions=args.partitioned_logs)
    if args.backfill:
        backfill(spark, tables, args.target, args.first_week, args.last_week)
    elif args.refresh_late:
        refresh_late_weeks(spark, tables, args.target, first=args.first_week, last=args.last_week)
    else:
        run_weekly_job(spark, args.run_date, tables, args.target,
                       mode="replace" if args.replace else "append")


if __name__ == "__main__":
    main()
