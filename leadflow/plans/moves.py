"""Reports over the stage-move log: reopenings, move kinds, transitions, outcomes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import LOST_STATUS, MAIN_PIPELINE, WON_STATUS
from ..functions.columns import int_sort, micros_between, week_monday
from ..operators.sequence import last_before
from ..operators.stages import stage_positions
from ..session import bounded_broadcast
from ..sources.tables import load_table

MOVE_KEY = ["id", "pipeline_id", "old_status_id", "status_id", "updated_at_dt"]


def distinct_moves(moves: DataFrame) -> DataFrame:
    """Rows equal in (id, pipeline, old stage, new stage, time) are one move."""
    return moves.select(*MOVE_KEY).distinct()


def reopened_leads(spark: SparkSession, location: str) -> DataFrame:
    """Moves out of the lost stage per week and pipeline, and the leads reopened."""
    sc = load_table(spark, location, "status_changes")
    reopen = sc.where((F.col("old_status_id") == F.lit(LOST_STATUS)) & (F.col("status_id") != F.lit(LOST_STATUS)))
    moves = distinct_moves(reopen).withColumn("week_start", week_monday("updated_at_dt"))
    return moves.groupBy("week_start", "pipeline_id").agg(
        F.count(F.lit(1)).alias("reopen_moves"), F.countDistinct("id").alias("leads"))


def move_kind_counts(spark: SparkSession, location: str) -> DataFrame:
    """Weekly moves per pipeline by kind: forward, backward, same, reopen or unknown."""
    moves = distinct_moves(load_table(spark, location, "status_changes"))
    pos = bounded_broadcast(stage_positions(load_table(spark, location, "stages"))
                            .select("pipeline_id", "status_id", "position"))
    old = pos.select(F.col("pipeline_id").alias("_op"), F.col("status_id").alias("_os"), F.col("position").alias("o"))
    new = pos.select(F.col("pipeline_id").alias("_np"), F.col("status_id").alias("_ns"), F.col("position").alias("n"))
    pid = F.col("pipeline_id").try_cast("bigint")
    m = moves.join(old, (pid == F.col("_op")) & (F.col("old_status_id") == F.col("_os")), "left") \
        .join(new, (pid == F.col("_np")) & (F.col("status_id") == F.col("_ns")), "left")
    kind = (F.when((F.col("old_status_id") == F.lit(LOST_STATUS)) & (F.col("status_id") != F.lit(LOST_STATUS)),
                   F.lit("reopen"))
            .when(F.col("o").isNull() | F.col("n").isNull(), F.lit("unknown"))
            .when(F.col("n") > F.col("o"), F.lit("forward"))
            .when(F.col("n") < F.col("o"), F.lit("backward"))
            .otherwise(F.lit("same")))
    return m.groupBy(week_monday("updated_at_dt").alias("week_start"), "pipeline_id", kind.alias("kind")) \
        .agg(F.count(F.lit(1)).alias("moves"))


def status_transition_counts(spark: SparkSession, location: str) -> DataFrame:
    """Weekly transition matrix of every pipeline: moves and distinct leads."""
    sc = load_table(spark, location, "status_changes")
    keys = [c for c in sc.columns if c != "ts_captured"]
    moves = sc.select(*keys).distinct().withColumn("week_start", week_monday("updated_at_dt"))
    return moves.groupBy("week_start", "pipeline_id", "old_status_id", "status_id").agg(
        F.count(F.lit(1)).alias("moves"), F.countDistinct("id").alias("leads"))


ABSORPTION_SCHEMA = T.StructType([
    T.StructField("status_id", T.StringType()), T.StructField("moves_out", T.LongType()),
    T.StructField("p_win", T.DoubleType()), T.StructField("p_lost", T.DoubleType()),
])


def _absorb(counts: pd.DataFrame) -> pd.DataFrame:
    """Least non-negative absorption probabilities of one pipeline's move counts.

    ``counts`` holds every stage (``src`` with ``dst`` NULL and ``c`` 0 for
    stages without moves) and ``c(src, dst)``. Stages that cannot reach won or
    lost have probability 0; for all others the linear system has one solution.
    """
    stages = sorted(set(counts["src"]) | set(counts["dst"].dropna()))
    ix = {s: i for i, s in enumerate(stages)}
    k = len(stages)
    c = np.zeros((k, k))
    for src, dst, n in counts[["src", "dst", "c"]].itertuples(index=False):
        if dst is not None and not pd.isna(dst):
            c[ix[src], ix[dst]] += n
    out_moves = c.sum(axis=1)
    absorbing = {WON_STATUS, LOST_STATUS}
    q = np.zeros((k, k))
    for s, i in ix.items():
        if s not in absorbing and out_moves[i] > 0:
            q[i] = c[i] / out_moves[i]
    win = np.array([1.0 if s == WON_STATUS else 0.0 for s in stages])
    lost = np.array([1.0 if s == LOST_STATUS else 0.0 for s in stages])
    ends = win + lost > 0
    reaches = ends.copy()
    for _ in range(k):
        reaches |= (q[:, reaches] > 0).any(axis=1)
    solve = reaches & ~ends
    pw, pl = win.copy(), lost.copy()
    inner = np.eye(int(solve.sum())) - q[np.ix_(solve, solve)]
    pw[solve], pl[solve] = np.linalg.solve(inner, np.stack([q[solve] @ win, q[solve] @ lost], axis=1)).T
    rows = [(s, int(out_moves[i]), float(pw[i]) if out_moves[i] > 0 else 0.0,
             float(pl[i]) if out_moves[i] > 0 else 0.0)
            for s, i in ix.items() if s not in absorbing]
    return pd.DataFrame(rows, columns=["status_id", "moves_out", "p_win", "p_lost"])


def stage_absorption_probabilities(spark: SparkSession, location: str,
                                   pipeline_id: int = MAIN_PIPELINE) -> DataFrame:
    """Chance that a lead in each stage of the pipeline ends won or lost.

    The move counts are aggregated by Spark; the per-pipeline chain (at most
    one row per pair of the pipeline's stages) is solved in one pandas task.
    """
    stages = stage_positions(load_table(spark, location, "stages")) \
        .where(F.col("pipeline_id") == F.lit(pipeline_id)).select("status_id")
    members = bounded_broadcast(stages)
    moves = distinct_moves(load_table(spark, location, "status_changes")) \
        .where(F.col("pipeline_id") == F.lit(str(pipeline_id)))
    moves = moves.where((F.col("old_status_id") != F.col("status_id"))
                        & ~F.col("old_status_id").isin(WON_STATUS, LOST_STATUS))
    moves = moves.join(members.withColumnRenamed("status_id", "old_status_id"), "old_status_id", "left_semi") \
        .join(members, "status_id", "left_semi")
    counts = moves.groupBy(F.col("old_status_id").alias("src"), F.col("status_id").alias("dst")) \
        .agg(F.count(F.lit(1)).alias("c"))
    every = members.select(F.col("status_id").alias("src"), F.lit(None).cast("string").alias("dst"),
                           F.lit(0).cast("bigint").alias("c"))
    chain = counts.unionByName(every).withColumn("pipeline", F.lit(pipeline_id))
    return chain.groupBy("pipeline").applyInPandas(_absorb, ABSORPTION_SCHEMA)


REOPEN_HORIZON_DAYS = 28


def reopen_outcomes(spark: SparkSession, location: str, horizon_days: int = REOPEN_HORIZON_DAYS) -> DataFrame:
    """What became of each reopening: the lead's first later move into won or lost.

    A reopening is a distinct move out of the lost stage. Its outcome is the
    first distinct move of the same lead into '142' (won) or '143' (lost again)
    strictly after it, if that comes within ``horizon_days``; otherwise 'open'.
    The next terminal move is found without pairing moves: first within the
    reopening's (lead, hour) bucket, then among later buckets of the lead
    through a per-lead window that sees one row per bucket.
    """
    moves = distinct_moves(load_table(spark, location, "status_changes"))
    reopen = (F.col("old_status_id") == F.lit(LOST_STATUS)) & (F.col("status_id") != F.lit(LOST_STATUS))
    terminal = F.col("status_id").isin(WON_STATUS, LOST_STATUS)
    ev = moves.where(reopen | terminal).select(
        "id", "pipeline_id", "status_id", "updated_at_dt", reopen.alias("is_reopen"), terminal.alias("is_terminal"),
        micros_between("updated_at_dt", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).alias("_us"))
    ev = ev.withColumn("_b", F.floor(F.col("_us") / F.lit(3_600_000_000)))
    term = F.when(F.col("is_terminal"), F.struct(F.col("updated_at_dt").alias("ts"), F.col("status_id").alias("to")))
    later_in_bucket = Window.partitionBy("id", "_b").orderBy(F.col("_us").desc()) \
        .rangeBetween(Window.unboundedPreceding, -1)  # grows row by row; a frame up to the end would start anew
    ev = ev.withColumn("_next_here", F.min(term).over(later_in_bucket))
    buckets = ev.groupBy("id", "_b").agg(F.min(term).alias("_first_term"))
    later_buckets = Window.partitionBy("id").orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(F.col("id").alias("_k"), F.col("_b").alias("_kb"),
                             F.min("_first_term").over(later_buckets).alias("_next_later"))
    out = ev.where("is_reopen").join(buckets, (F.col("id") == F.col("_k")) & (F.col("_b") == F.col("_kb")))
    nxt = F.coalesce(F.col("_next_here"), F.col("_next_later"))
    days = micros_between(nxt["ts"], "updated_at_dt") / F.lit(86400e6)
    in_time = nxt.isNotNull() & (days <= F.lit(float(horizon_days)))
    outcome = F.when(in_time & (nxt["to"] == F.lit(WON_STATUS)), F.lit("won")) \
        .when(in_time, F.lit("lost_again")).otherwise(F.lit("open"))
    return out.select(
        "id", "pipeline_id", F.col("updated_at_dt").alias("reopened_ts"), F.col("status_id").alias("reopened_to"),
        outcome.alias("outcome"), F.when(in_time, nxt["ts"]).alias("outcome_ts"),
        F.when(in_time, days).alias("days_to_outcome"))


# -- gaps of the move log --------------------------------------------------------------

def repair_moves(edits: DataFrame, moves: DataFrame, stages: DataFrame) -> DataFrame:
    """The moves of a log that lost some, completed from what both logs say about each lead's stage.

    At each instant a lead stands in the stage that sorts last among those logged
    for it; stages that the catalog does not know, or without an integer sort, do
    not count. ``source`` tells how a move came about: ``logged`` as it is,
    ``restored`` when its unknown origin ``'0'`` gives way to the stage that the
    lead stood in before, and ``recovered`` when the lead changed its stage without
    a logged move. All moves of a lead at one instant are settled in one row,
    so the logs are grouped once and joined with nothing but the catalog.
    """
    known = bounded_broadcast(stages.select(
        F.col("id").alias("_pipeline"), F.col("status_id").alias("_status"), int_sort("status_sort").alias("sort"))
        .where(F.col("sort").isNotNull()).distinct())
    columns = ["id", "updated_at_dt", "pipeline_id", "status_id"]
    rows = edits.select(*columns, F.lit(None).cast("string").alias("old_status_id"), F.lit(False).alias("moved")) \
        .unionByName(moves.select(*columns, "old_status_id", F.lit(True).alias("moved")))
    rows = rows.join(known, (F.col("pipeline_id").try_cast("bigint") == F.col("_pipeline"))
                     & (F.col("status_id") == F.col("_status")), "left")
    points = rows.groupBy("id", "updated_at_dt").agg(
        F.max(F.when(F.col("sort").isNotNull(), F.struct("sort", "status_id", "pipeline_id"))).alias("state"),
        F.collect_set(F.when(F.col("moved"), F.struct("pipeline_id", "old_status_id", "status_id"))).alias("moves"))
    points = last_before(points, "id", "state", "before")
    before, now = F.col("before.status_id"), F.col("state")

    def found(m: Column) -> Column:
        lost_origin = F.coalesce((m["old_status_id"] == F.lit("0")) & (before != m["status_id"]), F.lit(False))
        return F.struct(m["pipeline_id"].alias("pipeline_id"),
                        F.when(lost_origin, before).otherwise(m["old_status_id"]).alias("old_status_id"),
                        m["status_id"].alias("status_id"),
                        F.when(lost_origin, F.lit("restored")).otherwise(F.lit("logged")).alias("source"))

    def logged_too(m: Column) -> Column:
        return F.exists("moves", lambda x: (x["pipeline_id"] == m["pipeline_id"]) & (x["status_id"] == m["status_id"])
                        & x["old_status_id"].eqNullSafe(m["old_status_id"]))

    kept = F.filter(F.transform("moves", found), lambda m: (m["source"] == F.lit("logged")) | ~logged_too(m))
    captured = F.exists("moves", lambda x: (x["pipeline_id"] == now["pipeline_id"]) & (x["status_id"] == now["status_id"]))
    missing = F.struct(now["pipeline_id"].alias("pipeline_id"), before.alias("old_status_id"),
                       now["status_id"].alias("status_id"), F.lit("recovered").alias("source"))
    missing = F.when((before != now["status_id"]) & ~captured, F.array(missing))
    all_moves = points.select("id", "updated_at_dt", F.explode(F.concat(kept, F.coalesce(missing, F.array()))).alias("m"))
    return all_moves.select("id", "m.pipeline_id", "m.old_status_id", "m.status_id", "updated_at_dt", "m.source")


def move_log_repair(spark: SparkSession, location: str) -> DataFrame:
    """The whole stage-move log with lost origins restored and uncaptured moves added."""
    return repair_moves(*(load_table(spark, location, t) for t in ("lead_changes", "status_changes", "stages")))
