"""Running totals within a key that may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def total_before(rows: DataFrame, key: str, part: str, order: list[str], amount: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows of the same ``key`` that come before in ``order``.

    ``part`` must rise with ``order`` and cuts each key into pieces small enough to sort in one task; only
    one row per piece meets in the window over the whole key. ``key`` and ``part`` must not be null, and
    ``rows`` is read twice, so it should be stored.
    """
    earlier = Window.partitionBy(key, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    parts = Window.partitionBy(key).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy(key, part).agg(F.sum(amount).alias("_sum")).select(
        key, part, F.coalesce(F.sum("_sum").over(parts), F.lit(0)).alias("_before"))
    rows = rows.withColumn(name, F.coalesce(F.sum(amount).over(earlier), F.lit(0)))
    return rows.join(before, [key, part]).withColumn(name, F.col(name) + F.col("_before")).drop("_before")
