"""Reference SQL (DuckDB) for the ingest, de-duplication and quality reports."""

from __future__ import annotations

LC_COLS = "id, pipeline_id, status_id, updated_at, updated_at_dt, created_at_dt, name, custom_fields"
SC_COLS = "id, pipeline_id, old_status_id, status_id, updated_at_dt, created_at_dt, name, custom_fields"
DIG = "regexp_full_match({c}, '[0-9]+')"


def _digits(*cols: str) -> str:
    return " AND ".join(f"COALESCE({DIG.format(c=c)}, false)" for c in cols)


INGEST_LEAD_CHANGES_SQL = f"""
SELECT *, CAST(updated_at_dt AS DATE) AS update_date FROM lead_changes
WHERE {_digits('id', 'pipeline_id', 'status_id')} AND created_at_dt IS NOT NULL
"""

INGEST_STATUS_CHANGES_SQL = f"""
SELECT *, CAST(updated_at_dt AS DATE) AS update_date FROM status_changes
WHERE {_digits('id', 'pipeline_id', 'old_status_id', 'status_id')} AND created_at_dt IS NOT NULL
"""

INGEST_STAGES_SQL = """
SELECT id, status_id, status_sort, status_name, TRY_CAST(trim(status_sort) AS INTEGER) AS sort_value
FROM stages
WHERE regexp_full_match(status_sort, ' *-?[0-9]+ *') AND TRY_CAST(trim(status_sort) AS INTEGER) IS NOT NULL
"""

INGEST_LEADS_SQL = "SELECT DISTINCT id, name, tags, pipeline_id FROM leads"

DEDUPE_LEAD_CHANGES_SQL = f"SELECT {LC_COLS}, min(ts_captured) AS ts_captured FROM lead_changes GROUP BY {LC_COLS}"
DEDUPE_STATUS_CHANGES_SQL = f"SELECT {SC_COLS}, min(ts_captured) AS ts_captured FROM status_changes GROUP BY {SC_COLS}"


def _replays(table: str, cols: str) -> str:
    return f"""
SELECT '{table}' AS source, r.w AS week_start, r.n AS rows, dr.n AS distinct_rows, de.n AS distinct_edits
FROM (SELECT CAST(date_trunc('week', updated_at_dt) AS DATE) AS w, count(*) AS n FROM {table} GROUP BY 1) r
JOIN (SELECT w, count(*) AS n FROM (SELECT DISTINCT CAST(date_trunc('week', updated_at_dt) AS DATE) AS w, {cols},
                                    ts_captured FROM {table}) GROUP BY w) dr ON dr.w = r.w
JOIN (SELECT w, count(*) AS n FROM (SELECT DISTINCT CAST(date_trunc('week', updated_at_dt) AS DATE) AS w, {cols}
                                    FROM {table}) GROUP BY w) de ON de.w = r.w
"""


REPLAY_COUNTS_SQL = _replays("lead_changes", LC_COLS) + " UNION ALL " + _replays("status_changes", SC_COLS)


def _late(table: str) -> str:
    return f"""
SELECT '{table}' AS source, CAST(date_trunc('week', updated_at_dt) AS DATE) AS week_start, count(*) AS rows,
       count(*) FILTER (WHERE ts_captured >= date_trunc('week', updated_at_dt) + INTERVAL 8 DAY) AS late_rows,
       max((epoch_us(ts_captured) - epoch_us(updated_at_dt)) / 3600e6) AS max_delay_hours
FROM {table} GROUP BY 2
"""


LATE_ROWS_BY_WEEK_SQL = _late("lead_changes") + " UNION ALL " + _late("status_changes")


def _orphans(table: str) -> str:
    return f"""
SELECT '{table}' AS source, id, count(*) AS rows, min(updated_at_dt) AS first_updated_ts,
       max(updated_at_dt) AS last_updated_ts
FROM {table}
WHERE NOT COALESCE({DIG.format(c='id')} AND TRY_CAST(id AS BIGINT) IN (SELECT id FROM leads), false)
GROUP BY id
"""


ORPHAN_CHANGES_SQL = _orphans("lead_changes") + " UNION ALL " + _orphans("status_changes")


def _malformed(table: str) -> str:
    return f"""
SELECT source, id, rows, trimmed_id,
       COALESCE(trimmed_id IS NOT NULL AND trimmed_id IN (SELECT id FROM leads), false) AS in_leads
FROM (SELECT '{table}' AS source, id, count(*) AS rows,
             CASE WHEN {DIG.format(c="trim(id)")} THEN TRY_CAST(trim(id) AS BIGINT) END AS trimmed_id
      FROM {table} WHERE NOT COALESCE({DIG.format(c='id')}, false) GROUP BY id)
"""


MALFORMED_IDS_SQL = _malformed("lead_changes") + " UNION ALL " + _malformed("status_changes")

UNKNOWN_STATUSES_SQL = """
WITH u AS (
  SELECT 'lead_changes.status_id' AS column_name, pipeline_id, status_id, updated_at_dt FROM lead_changes
  UNION ALL SELECT 'status_changes.status_id', pipeline_id, status_id, updated_at_dt FROM status_changes
  UNION ALL SELECT 'status_changes.old_status_id', pipeline_id, old_status_id, updated_at_dt FROM status_changes
            WHERE old_status_id <> '0'
)
SELECT column_name, pipeline_id, status_id, count(*) AS rows, min(updated_at_dt) AS first_seen_ts
FROM u
WHERE NOT EXISTS (SELECT 1 FROM stages s WHERE s.id = TRY_CAST(u.pipeline_id AS BIGINT) AND s.status_id = u.status_id)
GROUP BY 1, 2, 3
"""

LOG_RECONCILIATION_SQL = """
SELECT id, pipeline_id, old_status_id, status_id, updated_at_dt, count(*) AS copies
FROM status_changes sc
WHERE NOT EXISTS (SELECT 1 FROM lead_changes lc WHERE lc.id = sc.id AND lc.pipeline_id = sc.pipeline_id
                  AND lc.status_id = sc.status_id AND lc.updated_at_dt = sc.updated_at_dt)
GROUP BY 1, 2, 3, 4, 5
"""

SAME_SECOND_CONFLICTS_SQL = """
SELECT id, pipeline_id, updated_at_dt, list_sort(list(DISTINCT status_id)) AS statuses, count(*) AS rows
FROM lead_changes GROUP BY id, pipeline_id, updated_at_dt HAVING count(DISTINCT status_id) >= 2
"""

FIELDS_TYPE = """'{"fields": [{"id": "BIGINT", "name": "VARCHAR", "values": [{"value": "VARCHAR"}]}]}'"""

LOSS_REASON_AUDIT_SQL = f"""
WITH r AS (
  SELECT COALESCE(string_split(COALESCE(custom_fields, ''), '"')[54], '') AS token_reason,
         CASE WHEN json_valid(custom_fields) THEN
           list_filter(try(from_json(custom_fields, {FIELDS_TYPE})).fields,
                       lambda f: f.name = 'Причина отказа')[1]."values"[1]."value" END AS json_reason
  FROM lead_changes WHERE status_id = '143'
)
SELECT token_reason, json_reason, count(*) AS rows, COALESCE(json_reason = token_reason, false) AS agree
FROM r GROUP BY 1, 2
"""

CUSTOM_FIELD_VALUES_SQL = f"""
WITH p AS (SELECT id, updated_at_dt, try(from_json(custom_fields, {FIELDS_TYPE})) AS j
           FROM lead_changes WHERE json_valid(custom_fields)),
f AS (SELECT id, updated_at_dt, unnest(j.fields) AS fld FROM p),
v AS (SELECT id, updated_at_dt, struct_extract(fld, 'id') AS field_id, struct_extract(fld, 'name') AS field_name,
             unnest(range(1, len(struct_extract(fld, 'values')) + 1)) AS i,
             unnest(struct_extract(fld, 'values')) AS val FROM f)
SELECT id, updated_at_dt, field_id, field_name, CAST(i AS INTEGER) AS value_index,
       struct_extract(val, 'value') AS value FROM v
"""
