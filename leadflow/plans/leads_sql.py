"""Reference SQL (DuckDB) for the lead-list reports and the current-state table."""

from __future__ import annotations

LEAD_TAGS = """
SELECT DISTINCT id, trim(t) AS tag
FROM (SELECT DISTINCT id, tags FROM leads WHERE tags IS NOT NULL) ld, unnest(string_split(ld.tags, ',')) u(t)
"""

TAG_COUNTS_SQL = f"""
SELECT tag, count(DISTINCT id) AS leads FROM ({LEAD_TAGS}) WHERE tag <> '' GROUP BY tag
"""

WIN_RATE_BY_TAG_SQL = f"""
WITH t AS ({LEAD_TAGS}),
lg AS (SELECT TRY_CAST(id AS BIGINT) AS lid, bool_or(status_id = '142') AS won FROM lead_changes
       WHERE regexp_full_match(id, '[0-9]+') GROUP BY 1)
SELECT tag, count(DISTINCT t.id) AS leads, count(DISTINCT t.id) FILTER (WHERE lg.won) AS won,
       CAST(count(DISTINCT t.id) FILTER (WHERE lg.won) AS DOUBLE) / count(DISTINCT t.id) AS rate
FROM t JOIN lg ON lg.lid = t.id WHERE t.tag <> '' GROUP BY tag
"""

LEAD_STATE_UPSERT_SQL = """
WITH r AS (SELECT id, pipeline_id, status_id,
                  row_number() OVER (PARTITION BY id ORDER BY updated_at_dt DESC, ts_captured DESC,
                                                              pipeline_id DESC, status_id DESC) AS rn
           FROM lead_changes),
a AS (SELECT id, max(updated_at_dt) AS lu, min(created_at_dt) AS fc, count(*) AS edits FROM lead_changes GROUP BY id)
SELECT r.id, r.pipeline_id, r.status_id, a.lu AS last_updated_ts, a.fc AS first_created_ts, a.edits
FROM r JOIN a ON a.id = r.id WHERE r.rn = 1
"""
