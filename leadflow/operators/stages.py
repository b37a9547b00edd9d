"""The stage catalog: stage order per pipeline and the sort lookup of a status."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import int_sort
from ..session import BROADCAST_ROW_LIMIT


def stage_positions(stages: DataFrame) -> DataFrame:
    """Number every pipeline's stages by (integer sort, status id), from 1.

    Rows whose sort is not an integer take no part. Returns ``pipeline_id,
    status_id, sort_value, position, stages, status_name``. The catalog is a
    small dimension, so the window per pipeline is cheap.
    """
    valid = stages.select(
        F.col("id").alias("pipeline_id"), "status_id",
        int_sort("status_sort").alias("sort_value"), "status_name",
    ).where(F.col("sort_value").isNotNull())
    ordered = Window.partitionBy("pipeline_id").orderBy("sort_value", "status_id")
    return valid.select(
        "pipeline_id", "status_id", "sort_value",
        F.row_number().over(ordered).cast("int").alias("position"),
        F.count(F.lit(1)).over(Window.partitionBy("pipeline_id")).cast("int").alias("stages"),
        "status_name",
    )


def status_sort_lookup(stages: DataFrame, max_sort: int) -> DataFrame:
    """Greatest integer sort within the ceiling of each status id, any pipeline."""
    sort = int_sort("status_sort")
    return (stages.where(sort <= F.lit(max_sort))
            .groupBy("status_id").agg(F.max(sort).alias("sort")))


def stage_lists(positions: DataFrame) -> DataFrame:
    """Each pipeline's ordered stage ids as one array (the list the report expands)."""
    return positions.groupBy("pipeline_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("position", "status_id"))),
            lambda x: x["status_id"],
        ).alias("stage_list")
    )


@dataclass(frozen=True)
class StageCatalog:
    """Derived stage tables, built once per job.

    The catalog is counted first. When it is within the broadcast limit, its
    derived tables are computed once and kept as small in-memory relations
    (they would be shipped to every task by a broadcast join anyway), so
    later plans neither rescan the catalog nor repeat its window. Above the
    limit they stay ordinary DataFrames and joins with them shuffle.
    """

    positions: DataFrame
    sorts: DataFrame
    pipelines: DataFrame
    small: bool

    @classmethod
    def build(cls, stages: DataFrame, max_sort: int) -> "StageCatalog":
        small = stages.limit(BROADCAST_ROW_LIMIT + 1).count() <= BROADCAST_ROW_LIMIT
        parts = {
            "positions": stage_positions(stages),
            "sorts": status_sort_lookup(stages, max_sort),
            "pipelines": stages.select(F.col("id").alias("pipeline_id")).distinct(),
        }
        if small:
            spark = stages.sparkSession
            parts = {k: spark.createDataFrame(v.collect(), v.schema) for k, v in parts.items()}
        return cls(small=small, **parts)

    def hint(self, df: DataFrame) -> DataFrame:
        """Broadcast a table derived from the catalog when the catalog is small."""
        return F.broadcast(df) if self.small else df


def number_stages(stages: DataFrame) -> DataFrame:
    """The stage rows with ``rn``: their 0-based rank in the pipeline's stage order."""
    return stage_positions(stages).withColumn("rn", F.col("position") - F.lit(1))


def sort_stages(stages: DataFrame) -> DataFrame:
    """Stages in (pipeline, integer sort, status id) order; ``position`` is the
    rank, so the order survives a comparison that ignores row order."""
    return stage_positions(stages).orderBy("pipeline_id", "sort_value", "status_id")


def explode_stages(rows: DataFrame, positions: Column, out: str = "position") -> DataFrame:
    """A row per element of an array of stage positions; an empty array drops the row."""
    return rows.withColumn(out, F.explode(positions))


def stage_span(first: Column, last: Column) -> Column:
    """Positions ``first .. last`` as an array, empty when ``last < first``."""
    return F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))


def first_crossed_position(o: Column, n: Column, r: Column) -> Column:
    """First stage a move crosses: 1 for a reopening out of position ``r``, else ``o + 1``."""
    return F.when((o == r) & (n < r), F.lit(1)).otherwise(o + F.lit(1))


def stages_reached(states: DataFrame, positions: DataFrame, anchor_pos: str = "anchor_pos") -> DataFrame:
    """A row per state and stage at positions 1 .. the state's own (skipped ones
    included), with the stage id and name. A state outside the pipeline emits nothing."""
    from .lookups import join_stage_name
    rows = explode_stages(states, stage_span(F.lit(1), F.coalesce(F.col(anchor_pos), F.lit(0))))
    return join_stage_name(rows, positions)


def stages_crossed(moves: DataFrame, positions: DataFrame, o: str = "o", n: str = "n", r: str = "r") -> DataFrame:
    """A row per move and stage it crossed: ``o+1 .. n`` for a forward move, ``1 .. n``
    for a reopening out of position ``r`` or a move from outside the pipeline."""
    from .filters import filter_forward_moves
    from .lookups import join_stage_name
    oc, nc, rc = (F.coalesce(F.col(c), F.lit(0)) for c in (o, n, r))
    moves = filter_forward_moves(moves.withColumn(o, oc).withColumn(n, nc).withColumn(r, rc), o, n, r)
    rows = explode_stages(moves, stage_span(first_crossed_position(F.col(o), F.col(n), F.col(r)), F.col(n)))
    return join_stage_name(rows, positions)
