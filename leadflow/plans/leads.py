"""Reports over the lead list: tags, win rates, samples and the current-state table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import WON_STATUS
from ..functions.columns import lead_key, split_tags
from ..operators.lookups import unique_leads
from ..session import scratch_path
from ..sources.merged import MergedTable, capture_dates
from ..sources.tables import load_table


def lead_tags(leads: DataFrame) -> DataFrame:
    """``(id, tag)`` for every distinct tag of every lead (copies counted once)."""
    return unique_leads(leads).select("id", F.explode(F.array_distinct(split_tags("tags"))).alias("tag"))


def tag_counts(spark: SparkSession, location: str) -> DataFrame:
    """How many leads carry each tag (tags trimmed, case kept)."""
    return lead_tags(load_table(spark, location, "leads")).groupBy("tag") \
        .agg(F.count(F.lit(1)).alias("leads"))


def win_rate_by_tag(spark: SparkSession, location: str) -> DataFrame:
    """Per tag: logged leads carrying it, how many ever won, and the share."""
    log = load_table(spark, location, "lead_changes").withColumn("lead_id", lead_key("id")) \
        .where(F.col("lead_id").isNotNull())
    logged = log.groupBy("lead_id").agg(
        F.max((F.col("status_id") == F.lit(WON_STATUS)).cast("int")).alias("won"))
    tags = lead_tags(load_table(spark, location, "leads"))
    joined = tags.join(logged, tags.id == logged.lead_id)
    out = joined.groupBy("tag").agg(F.count(F.lit(1)).alias("leads"), F.sum("won").cast("bigint").alias("won"))
    return out.withColumn("rate", F.col("won").cast("double") / F.col("leads"))


def stratified_lead_sample(spark: SparkSession, location: str, per_pipeline: int = 100,
                           seed: int = 7, spread: int = 64) -> DataFrame:
    """Up to ``per_pipeline`` distinct leads of every pipeline, drawn at random.

    Each lead gets a seeded hash as its random key; the sample of a pipeline is
    its ``per_pipeline`` smallest keys. That top-k is taken first within
    ``spread`` slices of each pipeline and then over the slice winners, so a
    pipeline holding most leads never sorts in one task.
    """
    leads = unique_leads(load_table(spark, location, "leads"))
    keyed = leads.withColumn("_key", F.xxhash64(F.col("id"), F.lit(seed))) \
        .withColumn("_slice", F.pmod(F.col("_key"), F.lit(spread)))
    in_slice = Window.partitionBy("pipeline_id", "_slice").orderBy("_key", "id")
    winners = keyed.withColumn("_r", F.row_number().over(in_slice)).where(F.col("_r") <= per_pipeline)
    overall = Window.partitionBy("pipeline_id").orderBy("_key", "id")
    chosen = winners.withColumn("_r", F.row_number().over(overall)).where(F.col("_r") <= per_pipeline)
    return chosen.select("id", "name", "tags", "pipeline_id")


# -- current state of every lead, merged batch by batch -------------------------------

STATE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("pipeline_id", T.StringType()),
    T.StructField("status_id", T.StringType()), T.StructField("last_updated_ts", T.TimestampNTZType()),
    T.StructField("first_created_ts", T.TimestampNTZType()), T.StructField("edits", T.LongType()),
    T.StructField("_win", T.StructType([
        T.StructField("updated_at_dt", T.TimestampNTZType()), T.StructField("ts_captured", T.TimestampNTZType()),
        T.StructField("pipeline_id", T.StringType()), T.StructField("status_id", T.StringType())])),
])


def _batch_state(rows: DataFrame) -> DataFrame:
    win = F.max(F.struct("updated_at_dt", "ts_captured", "pipeline_id", "status_id"))
    return rows.groupBy("id").agg(win.alias("_win"), F.max("updated_at_dt").alias("last_updated_ts"),
                                  F.min("created_at_dt").alias("first_created_ts"),
                                  F.count(F.lit(1)).alias("edits"))


def merge_state(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge aggregated edits into the state table; every part is associative."""
    parts = _batch_state(batch).select("id", "_win", "last_updated_ts", "first_created_ts", "edits")
    if state is not None:
        parts = parts.unionByName(state.select("id", "_win", "last_updated_ts", "first_created_ts", "edits"))
    merged = parts.groupBy("id").agg(F.max("_win").alias("_win"), F.max("last_updated_ts").alias("last_updated_ts"),
                                     F.min("first_created_ts").alias("first_created_ts"),
                                     F.sum("edits").cast("bigint").alias("edits"))
    return merged.select("id", F.col("_win.pipeline_id").alias("pipeline_id"),
                         F.col("_win.status_id").alias("status_id"), "last_updated_ts", "first_created_ts",
                         "edits", "_win")


def upsert_lead_state(spark: SparkSession, edits: DataFrame, state_dir: str,
                      dates: list[dt.date], dates_per_merge: int = 7) -> None:
    """Merge the capture-date batches ``dates`` of ``edits`` into the state table.

    Batches that the table holds already are skipped, so no edit counts twice.
    """
    MergedTable(spark, state_dir, STATE_SCHEMA).merge(
        edits, dates, dates_per_merge, lambda state, _, batch: merge_state(state, batch))


def current_state(spark: SparkSession, state_dir: str) -> DataFrame:
    return MergedTable(spark, state_dir, STATE_SCHEMA).read().drop("_win")


def lead_state_upsert(spark: SparkSession, location: str) -> DataFrame:
    """Replay the edit log day by day of capture into a new state table."""
    edits = load_table(spark, location, "lead_changes")
    state_dir = scratch_path(spark, "lead_state_upsert")
    upsert_lead_state(spark, edits, state_dir, capture_dates(edits))
    return current_state(spark, state_dir)
