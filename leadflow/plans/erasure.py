"""Erase what the stored change logs tell about leads that the CRM no longer has."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import lead_key
from ..session import bounded_broadcast, scratch_path, shared_dir
from ..sources.dated_log import DatedLog
from ..sources.schemas import LEAD_CHANGES, STATUS_CHANGES
from ..sources.tables import EDIT_DATE, load_table

PERSONAL = ("name", "custom_fields")


def holds_personal() -> Column:
    return F.col("name").isNotNull() | F.col("custom_fields").isNotNull()


def deleted_ids(log: DataFrame, leads: DataFrame) -> DataFrame:
    """Id texts of ``log`` that name no current lead, though their rows hold a name or custom fields.

    Spaces around an id do not matter. An id that is no number belongs to no lead.
    """
    ids = log.where(holds_personal()).select("id").distinct().withColumn("_lead", lead_key(F.trim("id")))
    known = leads.select(F.col("id").alias("_lead")).distinct()
    return ids.join(known, "_lead", "left_anti").select(F.col("id").alias("_gone"))


def erase_deleted(log: DatedLog, leads: DataFrame) -> list[str]:
    """Set the name and custom fields to NULL in all rows of deleted leads; every row stays.

    Only the edit dates with something to erase are written anew, and a second run finds
    none. A run that broke off is done again by the next one.

    Returns the folders in which earlier runs left older copies of rows. The erasure is
    complete once the owner of the log has removed them.
    """
    rows = log.read()
    shared_dir(rows.sparkSession)
    # where few leads are gone, their ids go to the rows, which then move only once, to be written by date
    gone = bounded_broadcast(deleted_ids(rows, leads).withColumn("_erase", F.lit(True)).checkpoint())
    same = F.col("id").eqNullSafe(F.col("_gone"))
    held = rows.where(holds_personal()).join(gone, same, "left_semi")
    dates = [r[0] for r in held.select(EDIT_DATE).distinct().collect()]
    if dates:
        hit = F.col(EDIT_DATE).isin([d for d in dates if d]) | (F.col(EDIT_DATE).isNull() & F.lit(None in dates))
        marked = rows.where(hit).join(gone, same, "left")
        log.write(marked.withColumns({c: F.when(F.col("_erase").isNull(), F.col(c)) for c in PERSONAL}))
    return log.replaced()


def erase_deleted_leads(spark: SparkSession, location: str) -> DataFrame:
    """Store both logs, erase the deleted leads from them, and return the columns that they share."""
    base, leads, out = scratch_path(spark, "erase_deleted_leads"), load_table(spark, location, "leads"), None
    shared = [c for c in LEAD_CHANGES.fieldNames() if c in STATUS_CHANGES.fieldNames()]
    for table, schema in (("lead_changes", LEAD_CHANGES), ("status_changes", STATUS_CHANGES)):
        log = DatedLog(spark, f"{base}/{table}", schema)
        log.write(load_table(spark, location, table))
        left = erase_deleted(log, leads)
        if left:
            raise RuntimeError(f"older copies of erased rows remain in {left}")
        rows = log.read().select(F.lit(table).alias("source"), *shared)
        out = out.unionByName(rows) if out else rows
    return out


ERASE_DELETED_LEADS_SQL = """
WITH logs AS (
    SELECT 'lead_changes' AS source, id, pipeline_id, status_id, updated_at_dt, created_at_dt, name, custom_fields, ts_captured
    FROM lead_changes
    UNION ALL
    SELECT 'status_changes', id, pipeline_id, status_id, updated_at_dt, created_at_dt, name, custom_fields, ts_captured
    FROM status_changes),
marked AS (
    SELECT *, regexp_full_match(trim(id, ' '), '[0-9]+') AND TRY_CAST(trim(id, ' ') AS BIGINT) IN (SELECT id FROM leads) AS kept
    FROM logs)
SELECT source, id, pipeline_id, status_id, updated_at_dt, created_at_dt, CASE WHEN kept THEN name END AS name,
       CASE WHEN kept THEN custom_fields END AS custom_fields, ts_captured
FROM marked
"""
