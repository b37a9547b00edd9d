"""Reference SQL (DuckDB) for the funnel's building blocks run on their own.

The week is 2024-01-15 to 2024-01-21 and the pipeline 4410021, as in
:mod:`leadflow.plans.steps`.
"""

from __future__ import annotations

from .funnel_sql import BRANCH_COLUMNS, FUNNEL_ROWS_SQL, MAIN_WEEK, WEEKLY_FUNNEL_SQL

SV = ("CASE WHEN regexp_full_match(status_sort, ' *-?[0-9]+ *') "
      "THEN TRY_CAST(trim(status_sort) AS INTEGER) END")
IN_WEEK = "{c} >= TIMESTAMP '2024-01-15 00:00:00' AND {c} < TIMESTAMP '2024-01-22 00:00:00'"
INT_TEXT = "CASE WHEN regexp_full_match({c}, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST({c} AS {t}) END"

BASE = f"""
stage_sort AS (SELECT id AS pipeline_id, status_id, status_name, {SV} AS sv FROM stages),
pos AS (SELECT pipeline_id, status_id, status_name, sv,
               CAST(row_number() OVER (PARTITION BY pipeline_id ORDER BY sv, status_id) AS INTEGER) AS position
        FROM stage_sort WHERE sv IS NOT NULL),
sorts AS (SELECT status_id, max(sv) AS sort FROM stage_sort WHERE sv <= 10000 GROUP BY status_id),
lists AS (SELECT pipeline_id, list(status_id ORDER BY position) AS stage_list FROM pos GROUP BY pipeline_id),
ld AS (SELECT DISTINCT id, name, tags, pipeline_id FROM leads)
"""

NEW_STATES = f"""
a_ranked AS (
  SELECT lc.*, s.sort,
         row_number() OVER (PARTITION BY lc.id, lc.pipeline_id, lc.updated_at, lc.updated_at_dt, lc.created_at_dt
                            ORDER BY s.sort DESC, lc.status_id DESC) AS rn
  FROM lead_changes lc JOIN sorts s ON s.status_id = lc.status_id
  WHERE lc.pipeline_id = '4410021' AND {IN_WEEK.format(c='lc.updated_at_dt')}
    AND {IN_WEEK.format(c='lc.created_at_dt')}
),
a_kept AS (SELECT * FROM a_ranked WHERE rn = 1 AND status_id <> '143'),
states AS (
  SELECT id, CAST(pipeline_id AS BIGINT) AS pipeline_id, DATE '2024-01-15' AS week_start,
         status_id AS anchor_status_id, created_at_dt AS created_ts,
         max(updated_at_dt) OVER (PARTITION BY id) AS updated_ts,
         row_number() OVER (PARTITION BY id ORDER BY updated_at_dt DESC, sort DESC, status_id DESC,
                                                     created_at_dt DESC) AS rn
  FROM a_kept
),
st AS (SELECT s.id, s.pipeline_id, s.week_start, s.anchor_status_id, s.created_ts, s.updated_ts,
              p.position AS anchor_pos
       FROM states s LEFT JOIN pos p ON p.pipeline_id = s.pipeline_id AND p.status_id = s.anchor_status_id
       WHERE s.rn = 1)
"""

CARRIED_MOVES = f"""
c_latest AS (
  SELECT id, pipeline_id, old_status_id, DATE '2024-01-15' AS week_start, status_id AS target_status_id,
         created_at_dt AS created_ts,
         max(updated_at_dt) OVER (PARTITION BY id, old_status_id) AS updated_ts,
         row_number() OVER (PARTITION BY id, old_status_id
                            ORDER BY updated_at_dt DESC, status_id DESC, created_at_dt DESC) AS rn
  FROM status_changes
  WHERE pipeline_id = '4410021' AND status_id <> '143' AND {IN_WEEK.format(c='updated_at_dt')}
    AND CAST(created_at_dt AS DATE) < DATE '2024-01-15'
),
mv AS (
  SELECT c.id, CAST(c.pipeline_id AS BIGINT) AS pipeline_id, c.week_start, c.old_status_id, c.target_status_id,
         COALESCE(o.position, 0) AS o, COALESCE(n.position, 0) AS n, COALESCE(r.position, 0) AS r
  FROM c_latest c
  LEFT JOIN pos o ON o.pipeline_id = 4410021 AND o.status_id = c.old_status_id
  LEFT JOIN pos n ON n.pipeline_id = 4410021 AND n.status_id = c.target_status_id
  LEFT JOIN pos r ON r.pipeline_id = 4410021 AND r.status_id = '143'
  WHERE c.rn = 1
)
"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


SCAN_LEAD_CHANGES_SQL = "SELECT * FROM lead_changes"
SCAN_STATUS_CHANGES_SQL = "SELECT * FROM status_changes"
SCAN_STAGES_SQL = "SELECT * FROM stages"
SCAN_LEADS_SQL = "SELECT * FROM leads"
APPEND_FUNNEL_SQL = f"{WEEKLY_FUNNEL_SQL} UNION ALL {WEEKLY_FUNNEL_SQL}"

FILTER_PIPELINE_SQL = "SELECT * FROM lead_changes WHERE pipeline_id = '4410021'"
FILTER_LOST_SQL = "SELECT * FROM lead_changes WHERE status_id = '143'"
FILTER_SORT_CEILING_SQL = f"SELECT *, {SV} AS sort FROM stages WHERE {SV} <= 10000"
FILTER_NEW_COHORT_SQL = f"""
SELECT *, DATE '2024-01-15' AS week_start FROM lead_changes
WHERE {IN_WEEK.format(c='updated_at_dt')} AND {IN_WEEK.format(c='created_at_dt')}
"""
FILTER_CARRIED_COHORT_SQL = f"""
SELECT *, DATE '2024-01-15' AS week_start FROM status_changes
WHERE {IN_WEEK.format(c='updated_at_dt')} AND CAST(created_at_dt AS DATE) < DATE '2024-01-15'
"""
EXCLUDE_TAGGED_SQL = """
SELECT * FROM leads
WHERE NOT (contains(COALESCE(tags, ''), 'Landing') AND contains(COALESCE(tags, ''), 'Website request'))
"""

FILTER_FORWARD_MOVES_SQL = _with(BASE, CARRIED_MOVES) + """
SELECT * FROM mv WHERE (n > o OR (o = r AND n < r)) AND n >= 1
"""
FILTER_CROSSED_STAGES_SQL = _with(BASE, CARRIED_MOVES) + """
SELECT mv.id, mv.pipeline_id, mv.week_start, mv.old_status_id, mv.target_status_id, p.position
FROM mv JOIN pos p ON p.pipeline_id = 4410021 AND p.position BETWEEN 1 AND mv.n
WHERE p.position > mv.o OR (mv.o = mv.r AND mv.n < mv.r)
"""
STAGES_CROSSED_SQL = _with(BASE, CARRIED_MOVES) + """
SELECT mv.id, mv.pipeline_id, mv.week_start, mv.old_status_id, mv.target_status_id, p.position,
       CAST(p.status_id AS INTEGER) AS stage_id, p.status_name AS stage_name
FROM mv JOIN pos p ON p.pipeline_id = 4410021 AND p.position BETWEEN 1 AND mv.n
WHERE p.position > mv.o OR (mv.o = mv.r AND mv.n < mv.r)
"""
STAGES_REACHED_SQL = _with(BASE, NEW_STATES) + """
SELECT st.id, st.pipeline_id, st.week_start, st.anchor_status_id, p.position,
       CAST(p.status_id AS INTEGER) AS stage_id, p.status_name AS stage_name
FROM st JOIN pos p ON p.pipeline_id = st.pipeline_id AND p.position BETWEEN 1 AND COALESCE(st.anchor_pos, 0)
"""
LATEST_LEAD_STATE_SQL = _with(BASE, NEW_STATES) + """
SELECT id, pipeline_id, week_start, anchor_status_id, created_ts, updated_ts FROM st
"""
JOIN_STAGE_LIST_SQL = _with(BASE, NEW_STATES) + """
SELECT st.id, st.pipeline_id, st.week_start, st.anchor_status_id, l.stage_list,
       COALESCE(list_position(l.stage_list, st.anchor_status_id), 0) AS anchor_position,
       list_slice(l.stage_list, 1, COALESCE(list_position(l.stage_list, st.anchor_status_id), 0)) AS stage_prefix
FROM st LEFT JOIN lists l ON l.pipeline_id = st.pipeline_id
"""
EXPLODE_STAGES_SQL = f"""
SELECT id, pipeline_id, week_start, anchor_status_id, unnest(stage_prefix) AS stage_status_id
FROM ({JOIN_STAGE_LIST_SQL})
"""
STAGE_POSITION_SQL = f"SELECT id, week_start, anchor_status_id, anchor_position FROM ({JOIN_STAGE_LIST_SQL})"
STAGE_PREFIX_SQL = f"SELECT id, week_start, anchor_status_id, stage_prefix FROM ({JOIN_STAGE_LIST_SQL})"
JOIN_LEAD_ATTRIBUTES_SQL = _with(BASE, NEW_STATES) + """
SELECT st.id, k.lead_id, st.pipeline_id, st.week_start, st.anchor_status_id,
       COALESCE(ld.name, '') AS lead_name, COALESCE(ld.tags, '') AS tags
FROM st
CROSS JOIN LATERAL (SELECT CASE WHEN regexp_full_match(st.id, '[0-9]+') THEN TRY_CAST(st.id AS BIGINT) END AS lead_id) k
LEFT JOIN ld ON ld.id = k.lead_id
"""
JOIN_LEAD_NAME_IN_PIPELINE_SQL = _with(BASE, CARRIED_MOVES) + """
SELECT mv.id, k.lead_id, mv.pipeline_id, mv.week_start, mv.old_status_id, COALESCE(ld.name, '') AS lead_name
FROM mv
CROSS JOIN LATERAL (SELECT CASE WHEN regexp_full_match(mv.id, '[0-9]+') THEN TRY_CAST(mv.id AS BIGINT) END AS lead_id) k
LEFT JOIN ld ON ld.id = k.lead_id AND ld.pipeline_id = 4410021
"""
JOIN_STAGE_SORT_SQL = _with(BASE) + """
SELECT lc.status_id, lc.id, lc.pipeline_id, lc.updated_at, lc.updated_at_dt, lc.created_at_dt, lc.name,
       lc.custom_fields, lc.ts_captured, s.sort
FROM lead_changes lc JOIN sorts s ON s.status_id = lc.status_id WHERE lc.pipeline_id = '4410021'
"""
JOIN_STAGE_NAME_SQL = _with(BASE) + """
SELECT lc.id, lc.pipeline_id, lc.status_id, lc.updated_at_dt, p.position, p.status_name AS stage_name
FROM lead_changes lc JOIN pos p ON p.pipeline_id = 4410021 AND p.status_id = lc.status_id
WHERE lc.pipeline_id = '4410021'
"""
COLLAPSE_SAME_SECOND_SQL = _with(BASE) + """
SELECT id, pipeline_id, updated_at, updated_at_dt, created_at_dt, sort, status_id FROM (
  SELECT lc.*, s.sort,
         row_number() OVER (PARTITION BY lc.id, lc.pipeline_id, lc.updated_at, lc.updated_at_dt, lc.created_at_dt
                            ORDER BY s.sort DESC, lc.status_id DESC) AS rn
  FROM lead_changes lc JOIN sorts s ON s.status_id = lc.status_id WHERE lc.pipeline_id = '4410021'
) WHERE rn = 1
"""
SORT_CHANGES_SQL = COLLAPSE_SAME_SECOND_SQL
LATEST_MOVE_PER_ORIGIN_SQL = _with(BASE, CARRIED_MOVES) + """
SELECT id, pipeline_id, old_status_id, week_start, target_status_id, created_ts, updated_ts
FROM c_latest WHERE rn = 1
"""
LATEST_LOSS_PER_VERSION_SQL = f"""
SELECT id, pipeline_id, name, custom_fields, week_start, updated_ts, created_ts FROM (
  SELECT id, pipeline_id, name, custom_fields, DATE '2024-01-15' AS week_start, created_at_dt AS created_ts,
         max(updated_at_dt) OVER (PARTITION BY id, pipeline_id, name, custom_fields) AS updated_ts,
         row_number() OVER (PARTITION BY id, pipeline_id, name, custom_fields
                            ORDER BY updated_at_dt DESC, created_at_dt DESC) AS rn
  FROM lead_changes
  WHERE pipeline_id = '4410021' AND status_id = '143' AND {IN_WEEK.format(c='updated_at_dt')}
    AND {IN_WEEK.format(c='created_at_dt')}
) WHERE rn = 1
"""
STAGE_LIST_SQL = _with(BASE) + "SELECT pipeline_id, stage_list FROM lists"
DISTINCT_CHANGES_SQL = "SELECT DISTINCT * FROM lead_changes"
NUMBER_STAGES_SQL = _with(BASE) + "SELECT pipeline_id, status_id, sv AS sort_value, position - 1 AS rn FROM pos"
SORT_STAGES_SQL = _with(BASE) + "SELECT pipeline_id, status_id, sv AS sort_value, position FROM pos"
UNION_BRANCHES_SQL = f"SELECT {BRANCH_COLUMNS} FROM ({FUNNEL_ROWS_SQL}) f WHERE {MAIN_WEEK}"
PROJECT_FUNNEL_ROWS_SQL = f"SELECT branch, {BRANCH_COLUMNS} FROM ({FUNNEL_ROWS_SQL}) f WHERE {MAIN_WEEK}"

REPORT_WEEK_SQL = """
SELECT run_date, CAST(date_trunc('week', run_date) - INTERVAL 7 DAY AS DATE) AS week_start,
       CAST(date_trunc('week', run_date) - INTERVAL 1 DAY AS DATE) AS week_end
FROM (SELECT DISTINCT CAST(updated_at_dt AS DATE) AS run_date FROM lead_changes)
"""
CALENDAR_DATE_SQL = ("SELECT id, CAST(updated_at_dt AS DATE) AS update_date, CAST(created_at_dt AS DATE) AS create_date "
                     "FROM lead_changes")
WEEK_MONDAY_SQL = ("SELECT DISTINCT CAST(updated_at_dt AS DATE) AS day, "
                   "CAST(date_trunc('week', updated_at_dt) AS DATE) AS monday FROM lead_changes")
FUNNEL_TYPE_SQL = """
SELECT id, updated_at_dt, created_at_dt,
       CASE WHEN date_trunc('week', updated_at_dt) = date_trunc('week', created_at_dt)
            THEN 'down_funnel' ELSE 'up_funnel' END AS funnel_type
FROM lead_changes
"""
LOSS_REASON_SQL = """
SELECT id, updated_at_dt, COALESCE(string_split(COALESCE(custom_fields, ''), '"')[54], '') AS loss_reason
FROM lead_changes WHERE status_id = '143'
"""
PARSE_INT_OR_NULL_SQL = f"""
SELECT id, {INT_TEXT.format(c='id', t='INTEGER')} AS id32, {INT_TEXT.format(c='id', t='BIGINT')} AS id64,
       {INT_TEXT.format(c='pipeline_id', t='INTEGER')} AS pipeline32,
       {INT_TEXT.format(c='status_id', t='INTEGER')} AS status32
FROM lead_changes
"""
PARSE_INT_STRICT_SQL = f"""
SELECT id, status_id, CAST(trim(status_sort) AS INTEGER) AS sort_value FROM stages WHERE {SV} IS NOT NULL
"""
KEY_TO_STRING_SQL = "SELECT id, CAST(id AS VARCHAR) AS id_text FROM leads"
CHANGE_ORDER_KEY_SQL = _with(BASE) + """
SELECT lc.id, lc.updated_at, s.sort,
       CASE WHEN regexp_full_match(lc.updated_at || CAST(s.sort AS VARCHAR), '[0-9]+')
            THEN TRY_CAST(lc.updated_at || CAST(s.sort AS VARCHAR) AS BIGINT) END AS order_key
FROM lead_changes lc JOIN sorts s ON s.status_id = lc.status_id WHERE lc.pipeline_id = '4410021'
"""
