"""Scans of the CRM tables, checked against their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..session import path_exists
from .schemas import TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def check_schema(df: DataFrame, schema: T.StructType, table: str = "table",
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Select the declared columns of ``df`` (and those of ``keep`` it has); fail on a
    missing or mistyped declared column."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    extra = [c for c in keep if c in actual]
    return df.select([field.name for field in schema.fields] + extra)


# Partition column of logs written by the ingest jobs (the calendar date of the edit).
EDIT_DATE = "update_date"


def read_table(spark: SparkSession, path: str, table: str, fmt: str = "parquet",
               edit_date_partitions: bool = False) -> DataFrame:
    """Read one CRM table and check it against its declared schema.

    With ``edit_date_partitions`` a log's ``update_date`` partition column is
    kept, so that filters on it prune whole partitions.
    """
    df = spark.read.format(fmt).load(path)
    return check_schema(df, TABLE_SCHEMAS[table], table, (EDIT_DATE,) if edit_date_partitions else ())


def table_path(spark: SparkSession, location: str, table: str) -> str:
    """``<location>/<table>.parquet`` when that exists, else ``<location>/<table>``."""
    folder = location.rstrip("/")
    candidate = f"{folder}/{table}.parquet"
    return candidate if path_exists(spark, candidate) else f"{folder}/{table}"


def scan_lead_changes(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "lead_changes")


def scan_status_changes(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "status_changes")


def scan_stages(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "stages")


def scan_leads(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "leads")


@dataclass(frozen=True)
class CrmTables:
    """The four inputs of the funnel: two change logs and two dimensions."""

    lead_changes: DataFrame
    status_changes: DataFrame
    stages: DataFrame
    leads: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, location: str, edit_date_partitions: bool = False) -> "CrmTables":
        """Read all four tables from a folder holding ``<name>.parquet``."""
        return cls.from_paths(spark, table_path(spark, location, "lead_changes"), table_path(spark, location, "status_changes"),
                              table_path(spark, location, "stages"), table_path(spark, location, "leads"),
                              edit_date_partitions)

    @classmethod
    def from_paths(cls, spark: SparkSession, lead_changes: str, status_changes: str,
                   stages: str, leads: str, edit_date_partitions: bool = False) -> "CrmTables":
        """Read the tables from their own locations. With ``edit_date_partitions``
        the logs are expected as written by the ingest jobs (partitioned by
        ``update_date``), and the funnel reads only the report weeks' partitions."""
        return cls(
            lead_changes=read_table(spark, lead_changes, "lead_changes", edit_date_partitions=edit_date_partitions),
            status_changes=read_table(spark, status_changes, "status_changes",
                                      edit_date_partitions=edit_date_partitions),
            stages=scan_stages(spark, stages),
            leads=scan_leads(spark, leads),
        )


def load_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    return read_table(spark, table_path(spark, location, table), table)
