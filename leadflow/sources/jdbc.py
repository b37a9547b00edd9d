"""Tables held in a relational database, read and appended over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def append_table(rows: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append ``rows`` to ``table`` (created when missing) over a JDBC connection."""
    rows.write.mode("append").jdbc(url, table, properties=properties or {})


def read_table_sliced(spark: SparkSession, url: str, table: str, column: str, slices: int,
                      properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` in ``slices`` parallel range queries on the integer ``column``.

    The bounds come from one MIN/MAX query run by the database; rows outside
    them (none) or with a NULL key are still read, by the first and last slice.
    """
    props = properties or {}
    bounds = spark.read.jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b",
                             properties=props).collect()[0]
    if bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=column, lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1, numPartitions=slices, properties=props)
