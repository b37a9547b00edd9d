"""Per-lead aggregations of the change logs used by the funnel branches.

All are groupings with partial (map-side) aggregation; "latest" is the
greatest struct of the ordering columns, so ties are broken by the later
columns of the struct and the result does not depend on row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SECOND_KEY = ["id", "pipeline_id", "updated_at", "updated_at_dt", "created_at_dt"]


def collapse_same_second(log: DataFrame) -> DataFrame:
    """Of a lead's edits equal in (id, pipeline, updated_at, updated_at_dt,
    created_at_dt), keep the status with the greatest (sort, status id).

    Needs a ``sort`` column (the stage sort lookup); other columns are dropped.
    """
    extra = [c for c in ("week_start",) if c in log.columns]
    return (log.groupBy(*SECOND_KEY, *extra)
            .agg(F.max(F.struct("sort", "status_id")).alias("_top"))
            .select(*SECOND_KEY, *extra, F.col("_top.sort").alias("sort"), F.col("_top.status_id").alias("status_id")))


def latest_lead_state(log: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per key (by default id, pipeline and report week): the status and creation
    time of the latest row by (updated_at_dt, sort, status_id, created_at_dt),
    and the latest update time."""
    keys = keys or ["id", "pipeline_id", "week_start"]
    return (log.groupBy(*keys)
            .agg(F.max(F.struct("updated_at_dt", "sort", "status_id", "created_at_dt")).alias("_top"),
                 F.max("updated_at_dt").alias("updated_ts"))
            .select(*keys, F.col("_top.status_id").alias("anchor_status_id"),
                    F.col("_top.created_at_dt").alias("created_ts"), "updated_ts"))


def latest_move_per_origin(moves: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per lead, pipeline, report week and origin stage: the target of the latest
    move (ties: greatest target, then creation time), its creation time and the
    latest move time."""
    keys = keys or ["id", "pipeline_id", "old_status_id", "week_start"]
    return (moves.groupBy(*keys)
            .agg(F.max(F.struct("updated_at_dt", "status_id", "created_at_dt")).alias("_top"),
                 F.max("updated_at_dt").alias("updated_ts"))
            .select(*keys, F.col("_top.status_id").alias("target_status_id"),
                    F.col("_top.created_at_dt").alias("created_ts"), "updated_ts"))


def latest_loss_per_version(log: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per lead, pipeline, logged name, logged custom fields and report week (NULL
    is its own value): the latest time and the creation time of the latest row."""
    keys = keys or ["id", "pipeline_id", "name", "custom_fields", "week_start"]
    return (log.groupBy(*keys)
            .agg(F.max("updated_at_dt").alias("updated_ts"),
                 F.max(F.struct("updated_at_dt", "created_at_dt")).alias("_top"))
            .select(*keys, "updated_ts", F.col("_top.created_at_dt").alias("created_ts")))


def distinct_changes(rows: DataFrame) -> DataFrame:
    """Rows with exact duplicates removed."""
    return rows.distinct()


def sort_changes(rows: DataFrame) -> DataFrame:
    """Edits in time order (a range-partitioned sort; the aggregations above do not need it)."""
    return rows.orderBy("updated_at_dt", "id", "status_id")
