"""Reference SQL (DuckDB) for the move-log and stage-catalog reports."""

from __future__ import annotations

POSITIONS_SQL = """
SELECT pipeline_id, status_id, sv AS sort_value,
       CAST(row_number() OVER (PARTITION BY pipeline_id ORDER BY sv, status_id) AS INTEGER) AS position,
       CAST(count(*) OVER (PARTITION BY pipeline_id) AS INTEGER) AS stages, status_name
FROM (SELECT id AS pipeline_id, status_id, status_name,
             CASE WHEN regexp_full_match(status_sort, ' *-?[0-9]+ *')
                  THEN TRY_CAST(trim(status_sort) AS INTEGER) END AS sv
      FROM stages)
WHERE sv IS NOT NULL
"""

STAGE_POSITIONS_SQL = POSITIONS_SQL

REOPENED_LEADS_SQL = """
WITH m AS (SELECT DISTINCT id, pipeline_id, old_status_id, status_id, updated_at_dt FROM status_changes
           WHERE old_status_id = '143' AND status_id <> '143')
SELECT CAST(date_trunc('week', updated_at_dt) AS DATE) AS week_start, pipeline_id, count(*) AS reopen_moves,
       count(DISTINCT id) AS leads
FROM m GROUP BY 1, 2
"""

MOVE_KIND_COUNTS_SQL = f"""
WITH pos AS ({POSITIONS_SQL}),
m AS (SELECT DISTINCT id, pipeline_id, old_status_id, status_id, updated_at_dt FROM status_changes)
SELECT CAST(date_trunc('week', m.updated_at_dt) AS DATE) AS week_start, m.pipeline_id,
       CASE WHEN m.old_status_id = '143' AND m.status_id <> '143' THEN 'reopen'
            WHEN o.position IS NULL OR n.position IS NULL THEN 'unknown'
            WHEN n.position > o.position THEN 'forward'
            WHEN n.position < o.position THEN 'backward'
            ELSE 'same' END AS kind,
       count(*) AS moves
FROM m
LEFT JOIN pos o ON o.pipeline_id = TRY_CAST(m.pipeline_id AS BIGINT) AND o.status_id = m.old_status_id
LEFT JOIN pos n ON n.pipeline_id = TRY_CAST(m.pipeline_id AS BIGINT) AND n.status_id = m.status_id
GROUP BY 1, 2, 3
"""

STATUS_TRANSITION_COUNTS_SQL = """
WITH m AS (SELECT DISTINCT id, pipeline_id, old_status_id, status_id, updated_at_dt, created_at_dt, name,
                           custom_fields FROM status_changes)
SELECT CAST(date_trunc('week', updated_at_dt) AS DATE) AS week_start, pipeline_id, old_status_id, status_id,
       count(*) AS moves, count(DISTINCT id) AS leads
FROM m GROUP BY 1, 2, 3, 4
"""

REOPEN_OUTCOMES_SQL = """
WITH m AS (SELECT DISTINCT id, pipeline_id, old_status_id, status_id, updated_at_dt FROM status_changes),
r AS (SELECT * FROM m WHERE old_status_id = '143' AND status_id <> '143'),
t AS (SELECT id, status_id, updated_at_dt FROM m WHERE status_id IN ('142', '143')),
nxt AS (
  SELECT r.id, r.pipeline_id, r.updated_at_dt AS reopened_ts, r.status_id AS reopened_to,
         arg_min(t.status_id, (t.updated_at_dt, t.status_id)) AS next_to, min(t.updated_at_dt) AS next_ts
  FROM r LEFT JOIN t ON t.id = r.id AND t.updated_at_dt > r.updated_at_dt
  GROUP BY r.id, r.pipeline_id, r.updated_at_dt, r.status_id, r.old_status_id
),
o AS (SELECT *, (epoch_us(next_ts) - epoch_us(reopened_ts)) / 86400e6 AS d FROM nxt)
SELECT id, pipeline_id, reopened_ts, reopened_to,
       CASE WHEN d <= 28 AND next_to = '142' THEN 'won' WHEN d <= 28 THEN 'lost_again' ELSE 'open' END AS outcome,
       CASE WHEN d <= 28 THEN next_ts END AS outcome_ts,
       CASE WHEN d <= 28 THEN d END AS days_to_outcome
FROM o
"""

MOVE_LOG_REPAIR_SQL = """
WITH cat AS (
  SELECT DISTINCT id AS p, status_id AS s, TRY_CAST(trim(status_sort) AS INTEGER) AS sort FROM stages
  WHERE regexp_full_match(status_sort, ' *-?[0-9]+ *')
),
both_logs AS (SELECT id, pipeline_id, status_id, updated_at_dt FROM lead_changes
              UNION ALL SELECT id, pipeline_id, status_id, updated_at_dt FROM status_changes),
ranked AS (
  SELECT b.*, row_number() OVER (PARTITION BY b.id, b.updated_at_dt
                                 ORDER BY sort DESC, b.status_id DESC, b.pipeline_id DESC) AS rn
  FROM both_logs b JOIN cat ON cat.p = TRY_CAST(b.pipeline_id AS BIGINT) AND cat.s = b.status_id WHERE sort IS NOT NULL
),
states AS (SELECT id, pipeline_id, status_id, updated_at_dt,
                  lag(status_id) OVER (PARTITION BY id ORDER BY updated_at_dt) AS previous FROM ranked WHERE rn = 1),
logged AS (SELECT DISTINCT id, pipeline_id, old_status_id, status_id, updated_at_dt FROM status_changes),
placed AS (SELECT l.*, s.status_id AS before FROM logged l
           ASOF LEFT JOIN states s ON l.id = s.id AND l.updated_at_dt > s.updated_at_dt),
found AS (
  SELECT id, pipeline_id,
         CASE WHEN old_status_id = '0' AND before <> status_id THEN before ELSE old_status_id END AS old_status_id,
         status_id, updated_at_dt,
         CASE WHEN old_status_id = '0' AND before <> status_id THEN 'restored' ELSE 'logged' END AS source
  FROM placed
  UNION ALL
  SELECT id, pipeline_id, previous, status_id, updated_at_dt, 'recovered' FROM states s
  WHERE previous <> status_id AND NOT EXISTS (
    SELECT 1 FROM logged l WHERE l.id = s.id AND l.pipeline_id = s.pipeline_id AND l.status_id = s.status_id
                             AND l.updated_at_dt = s.updated_at_dt)
)
SELECT id, pipeline_id, old_status_id, status_id, updated_at_dt, min(source) AS source FROM found GROUP BY 1, 2, 3, 4, 5
"""
