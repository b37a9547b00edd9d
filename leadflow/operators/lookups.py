"""Joins of the funnel with the stage catalog and the lead list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unique_leads(leads: DataFrame) -> DataFrame:
    """One row per lead id; the list may hold a lead twice as identical copies.

    A grouping (partial aggregation, then one shuffle on the id) keeps a
    deterministic copy; its output is already partitioned on the id, so a
    following join on the id adds no shuffle on this side.
    """
    return (leads.groupBy("id")
            .agg(F.min(F.struct("name", "tags", "pipeline_id")).alias("row"))
            .select("id", "row.name", "row.tags", "row.pipeline_id"))


def lead_attributes(leads: DataFrame) -> DataFrame:
    """``lead_id, l_name, l_tags, l_pipeline`` with one row per lead."""
    return unique_leads(leads).select(
        F.col("id").alias("lead_id"),
        F.col("name").alias("l_name"),
        F.col("tags").alias("l_tags"),
        F.col("pipeline_id").alias("l_pipeline"),
    )


def join_stage_sort(log: DataFrame, sorts: DataFrame) -> DataFrame:
    """Add each edit's stage sort, matched on the status id alone (any pipeline).

    ``sorts`` holds one row per status with its sort within the ceiling, so the
    inner join also drops statuses without such a sort.
    """
    return log.join(sorts, "status_id")


def join_stage_list(rows: DataFrame, lists: DataFrame, pipeline: str = "pipeline_id") -> DataFrame:
    """Add the pipeline's ordered stage list (``stage_list`` array)."""
    lists = lists.select(F.col("pipeline_id").alias("_lp"), "stage_list")
    return rows.join(lists, F.col(pipeline) == F.col("_lp"), "left").drop("_lp")


def join_stage_position(rows: DataFrame, positions: DataFrame, status: str, out: str,
                        pipeline: str = "pipeline_id") -> DataFrame:
    """Add the 1-based position of ``status`` in the row's pipeline (NULL when absent)."""
    pos = positions.select(F.col("pipeline_id").alias("_pp"), F.col("status_id").alias("_ps"),
                           F.col("position").alias(out))
    joined = rows.join(pos, (F.col(pipeline) == F.col("_pp")) & (F.col(status) == F.col("_ps")), "left")
    return joined.drop("_pp", "_ps")


def join_stage_name(rows: DataFrame, positions: DataFrame, position: str = "position",
                    pipeline: str = "pipeline_id") -> DataFrame:
    """Add ``stage_status_id`` and ``stage_name`` of the row's stage position."""
    names = positions.select(F.col("pipeline_id").alias("_sp"), F.col("position").alias("_pos"),
                             F.col("status_id").alias("stage_status_id"), F.col("status_name").alias("stage_name"))
    joined = rows.join(names, (F.col(pipeline) == F.col("_sp")) & (F.col(position) == F.col("_pos")), "left")
    return joined.drop("_sp", "_pos")


def join_lead_attributes(rows: DataFrame, leads: DataFrame, lead_id: str = "lead_id") -> DataFrame:
    """Add the lead's current name and tags from any pipeline, ``''`` when the
    lead is unknown or the value NULL. Unknown leads are kept."""
    attrs = lead_attributes(leads).withColumnRenamed("lead_id", "_lid")
    joined = rows.join(attrs, F.col(lead_id) == F.col("_lid"), "left")
    return (joined.withColumn("lead_name", F.coalesce("l_name", F.lit("")))
            .withColumn("tags", F.coalesce("l_tags", F.lit("")))
            .drop("_lid", "l_name", "l_tags", "l_pipeline"))


def join_lead_name_in_pipeline(rows: DataFrame, leads: DataFrame, pipeline_id: int | None = None,
                               lead_id: str = "lead_id", pipeline: str = "pipeline_id") -> DataFrame:
    """Add the lead's current name only while the lead is still in the row's
    pipeline (or in ``pipeline_id``), else ``''``. The lead list is cut to that
    pipeline before the join, so moved leads match nothing."""
    attrs = lead_attributes(leads).withColumnRenamed("lead_id", "_lid")
    if pipeline_id is not None:
        attrs = attrs.where(F.col("l_pipeline") == F.lit(pipeline_id))
        cond = F.col(lead_id) == F.col("_lid")
    else:
        cond = (F.col(lead_id) == F.col("_lid")) & (F.col(pipeline) == F.col("l_pipeline"))
    joined = rows.join(attrs.select("_lid", "l_name", "l_pipeline"), cond, "left")
    return joined.withColumn("lead_name", F.coalesce("l_name", F.lit(""))).drop("_lid", "l_name", "l_pipeline")
