"""Reference SQL (DuckDB dialect) for the funnel reports, used to test them.

The SQL states the rules row by row with window ranking and range joins on
stage positions, independently of the DataFrame plan. Tables are read as
views named ``lead_changes``, ``status_changes``, ``stages`` and ``leads``.
"""

from __future__ import annotations

# Funnel rows of every week and every pipeline of the catalog, with a
# ``branch`` column. ``{tag_rule}`` is the condition that drops a lead.
FUNNEL_ROWS_SQL_TEMPLATE = r"""
WITH
stage_sort AS (
  SELECT id AS pipeline_id, status_id, status_name,
         CASE WHEN regexp_full_match(status_sort, ' *-?[0-9]+ *')
              THEN TRY_CAST(trim(status_sort) AS INTEGER) END AS sv
  FROM stages
),
pos AS (
  SELECT pipeline_id, status_id, status_name,
         CAST(row_number() OVER (PARTITION BY pipeline_id ORDER BY sv, status_id) AS INTEGER) AS position
  FROM stage_sort WHERE sv IS NOT NULL
),
sorts AS (SELECT status_id, max(sv) AS sort FROM stage_sort WHERE sv <= 10000 GROUP BY status_id),
pipes AS (SELECT DISTINCT CAST(id AS VARCHAR) AS pipeline_id FROM stages),
lost_pos AS (SELECT pipeline_id, position AS r FROM pos WHERE status_id = '143'),
ld AS (SELECT DISTINCT id, name, tags, pipeline_id FROM leads),
a_ranked AS (
  SELECT lc.id, lc.pipeline_id, lc.status_id, lc.updated_at_dt, lc.created_at_dt, s.sort,
         row_number() OVER (PARTITION BY lc.id, lc.pipeline_id, lc.updated_at, lc.updated_at_dt, lc.created_at_dt
                            ORDER BY s.sort DESC, lc.status_id DESC) AS rn
  FROM lead_changes lc JOIN sorts s ON s.status_id = lc.status_id
  WHERE lc.pipeline_id IN (SELECT pipeline_id FROM pipes)
),
a_kept AS (
  SELECT *, CAST(date_trunc('week', updated_at_dt) AS DATE) AS week_start FROM a_ranked
  WHERE rn = 1 AND status_id <> '143'
    AND date_trunc('week', created_at_dt) = date_trunc('week', updated_at_dt)
),
a_latest AS (
  SELECT id, pipeline_id, week_start, status_id AS anchor_status_id, created_at_dt AS created_ts,
         max(updated_at_dt) OVER (PARTITION BY id, pipeline_id, week_start) AS updated_ts,
         row_number() OVER (PARTITION BY id, pipeline_id, week_start
                            ORDER BY updated_at_dt DESC, sort DESC, status_id DESC, created_at_dt DESC) AS rn
  FROM a_kept
),
a_rows AS (
  SELECT 'A' AS branch, l.id, CAST(l.pipeline_id AS BIGINT) AS pipeline_id, l.week_start,
         l.anchor_status_id, l.updated_ts, l.created_ts, '' AS custom_fields,
         p.status_id AS stage, p.status_name AS stage_name
  FROM a_latest l
  LEFT JOIN pos ap ON ap.pipeline_id = CAST(l.pipeline_id AS BIGINT) AND ap.status_id = l.anchor_status_id
  JOIN pos p ON p.pipeline_id = CAST(l.pipeline_id AS BIGINT) AND p.position BETWEEN 1 AND COALESCE(ap.position, 0)
  WHERE l.rn = 1
),
c_base AS (
  SELECT *, CAST(date_trunc('week', updated_at_dt) AS DATE) AS week_start FROM status_changes
  WHERE pipeline_id IN (SELECT pipeline_id FROM pipes) AND status_id <> '143'
),
c_latest AS (
  SELECT id, pipeline_id, old_status_id, week_start, status_id AS target, created_at_dt AS created_ts,
         max(updated_at_dt) OVER (PARTITION BY id, pipeline_id, old_status_id, week_start) AS updated_ts,
         row_number() OVER (PARTITION BY id, pipeline_id, old_status_id, week_start
                            ORDER BY updated_at_dt DESC, status_id DESC, created_at_dt DESC) AS rn
  FROM c_base WHERE CAST(created_at_dt AS DATE) < week_start
),
c_moves AS (
  SELECT c.*, CAST(c.pipeline_id AS BIGINT) AS pid, COALESCE(o.position, 0) AS o,
         COALESCE(n.position, 0) AS n, COALESCE(r.r, 0) AS r
  FROM c_latest c
  LEFT JOIN pos o ON o.pipeline_id = CAST(c.pipeline_id AS BIGINT) AND o.status_id = c.old_status_id
  LEFT JOIN pos n ON n.pipeline_id = CAST(c.pipeline_id AS BIGINT) AND n.status_id = c.target
  LEFT JOIN lost_pos r ON r.pipeline_id = CAST(c.pipeline_id AS BIGINT)
  WHERE c.rn = 1
),
c_rows AS (
  SELECT 'C' AS branch, c.id, c.pid AS pipeline_id, c.week_start, c.old_status_id AS anchor_status_id,
         c.updated_ts, c.created_ts, '' AS custom_fields, p.status_id AS stage, p.status_name AS stage_name
  FROM c_moves c JOIN pos p ON p.pipeline_id = c.pid AND p.position BETWEEN 1 AND c.n
       AND (p.position > c.o OR (c.o = c.r AND c.n < c.r))
),
loss_base AS (
  SELECT 'B' AS branch, id, pipeline_id, name, custom_fields, updated_at_dt, created_at_dt,
         CAST(date_trunc('week', updated_at_dt) AS DATE) AS week_start
  FROM lead_changes
  WHERE status_id = '143' AND pipeline_id IN (SELECT pipeline_id FROM pipes)
    AND date_trunc('week', created_at_dt) = date_trunc('week', updated_at_dt)
  UNION ALL
  SELECT 'D', id, pipeline_id, name, custom_fields, updated_at_dt, created_at_dt,
         CAST(date_trunc('week', updated_at_dt) AS DATE)
  FROM status_changes
  WHERE status_id = '143' AND pipeline_id IN (SELECT pipeline_id FROM pipes)
    AND CAST(created_at_dt AS DATE) < CAST(date_trunc('week', updated_at_dt) AS DATE)
),
loss_latest AS (
  SELECT branch, id, pipeline_id, week_start, custom_fields, created_at_dt AS created_ts,
         max(updated_at_dt) OVER (PARTITION BY branch, id, pipeline_id, name, custom_fields, week_start) AS updated_ts,
         row_number() OVER (PARTITION BY branch, id, pipeline_id, name, custom_fields, week_start
                            ORDER BY updated_at_dt DESC, created_at_dt DESC) AS rn
  FROM loss_base
),
loss_rows AS (
  SELECT branch, id, CAST(pipeline_id AS BIGINT) AS pipeline_id, week_start, '143' AS anchor_status_id,
         updated_ts, created_ts, COALESCE(custom_fields, '') AS custom_fields,
         '143' AS stage, 'Закрыто и не реализовано' AS stage_name
  FROM loss_latest WHERE rn = 1
),
all_rows AS (
  SELECT *, CASE WHEN regexp_full_match(id, '[0-9]+') THEN TRY_CAST(id AS BIGINT) END AS lead_id
  FROM (SELECT * FROM a_rows UNION ALL SELECT * FROM c_rows UNION ALL SELECT * FROM loss_rows) u
)
SELECT k.anchor_status_id, k.lead_id, k.pipeline_id, k.updated_ts, k.created_ts,
       CAST(k.stage AS INTEGER) AS stage_id, k.stage_name,
       CASE WHEN k.branch = 'C' THEN (CASE WHEN ld.pipeline_id = k.pipeline_id THEN COALESCE(ld.name, '') ELSE '' END)
            ELSE COALESCE(ld.name, '') END AS lead_name,
       CASE WHEN k.branch = 'C' THEN '' ELSE COALESCE(ld.tags, '') END AS tags,
       k.custom_fields,
       CASE WHEN date_trunc('week', k.updated_ts) = date_trunc('week', k.created_ts)
            THEN 'down_funnel' ELSE 'up_funnel' END AS funnel_type,
       COALESCE(string_split(k.custom_fields, '"')[54], '') AS loss_reason,
       k.week_start, k.branch
FROM all_rows k LEFT JOIN ld ON ld.id = k.lead_id
WHERE NOT ({tag_rule})
"""

TAGS = "COALESCE(ld.tags, '')"
BOTH_TAGS_RULE = f"contains({TAGS}, 'Landing') AND contains({TAGS}, 'Website request')"
ANY_TAG_RULE = f"contains({TAGS}, 'Landing') OR contains({TAGS}, 'Website request')"

FUNNEL_ROWS_SQL = FUNNEL_ROWS_SQL_TEMPLATE.format(tag_rule=BOTH_TAGS_RULE)
FUNNEL_ROWS_ANY_TAG_SQL = FUNNEL_ROWS_SQL_TEMPLATE.format(tag_rule=ANY_TAG_RULE)

REPORT_COLUMNS = ("anchor_status_id, lead_id, pipeline_id, updated_ts, created_ts, stage_id, stage_name, "
                  "lead_name, tags, custom_fields, funnel_type, loss_reason, week_start")
BRANCH_COLUMNS = ("anchor_status_id, lead_id, pipeline_id, updated_ts, created_ts, stage_id, stage_name, "
                  "lead_name, tags, custom_fields")

MAIN_WEEK = "pipeline_id = 4410021 AND week_start = DATE '2024-01-15'"


def _select(columns: str, source: str, where: str) -> str:
    return f"SELECT {columns} FROM ({source}) f WHERE {where}"


# The week of 2024-01-15 (run date 2024-01-24) of the main pipeline, per branch.
NEW_LEAD_PROGRESS_SQL = _select(BRANCH_COLUMNS, FUNNEL_ROWS_SQL, f"branch = 'A' AND {MAIN_WEEK}")
NEW_LEAD_LOSSES_SQL = _select(BRANCH_COLUMNS, FUNNEL_ROWS_SQL, f"branch = 'B' AND {MAIN_WEEK}")
CARRIED_LEAD_PROGRESS_SQL = _select(BRANCH_COLUMNS, FUNNEL_ROWS_SQL, f"branch = 'C' AND {MAIN_WEEK}")
CARRIED_LEAD_LOSSES_SQL = _select(BRANCH_COLUMNS, FUNNEL_ROWS_SQL, f"branch = 'D' AND {MAIN_WEEK}")
WEEKLY_FUNNEL_SQL = _select(REPORT_COLUMNS, FUNNEL_ROWS_SQL, MAIN_WEEK)
WEEKLY_FUNNEL_ANY_TAG_SQL = _select(REPORT_COLUMNS, FUNNEL_ROWS_ANY_TAG_SQL, MAIN_WEEK)
WEEKLY_FUNNEL_ALL_FUNNELS_SQL = _select(REPORT_COLUMNS, FUNNEL_ROWS_SQL, "week_start = DATE '2024-01-15'")
# Every week of the log period, main pipeline.
FUNNEL_BACKFILL_SQL = _select(
    REPORT_COLUMNS, FUNNEL_ROWS_SQL,
    "pipeline_id = 4410021 AND week_start BETWEEN DATE '2023-10-02' AND DATE '2024-03-25'")

ALL_WEEKS = "pipeline_id = 4410021 AND week_start BETWEEN DATE '2023-10-02' AND DATE '2024-03-25'"

WEEKLY_STAGE_COUNTS_SQL = f"""
SELECT week_start, funnel_type, stage_id, count(*) AS rows, count(DISTINCT lead_id) AS leads
FROM ({FUNNEL_ROWS_SQL}) f WHERE {ALL_WEEKS} GROUP BY 1, 2, 3
"""

LOSS_REASON_COUNTS_SQL = f"""
SELECT week_start, funnel_type, loss_reason, count(*) AS rows, count(DISTINCT lead_id) AS leads
FROM ({FUNNEL_ROWS_SQL}) f WHERE {ALL_WEEKS} AND stage_id = 143 GROUP BY 1, 2, 3
"""

FUNNEL_WEEK_OVER_WEEK_SQL = f"""
WITH c AS ({WEEKLY_STAGE_COUNTS_SQL}),
k AS (SELECT week_start, funnel_type, stage_id FROM c
      UNION SELECT week_start + 7, funnel_type, stage_id FROM c)
SELECT k.week_start, k.funnel_type, k.stage_id, COALESCE(c1.leads, 0) AS leads,
       CASE WHEN k.week_start = DATE '2023-10-02' THEN 0 ELSE COALESCE(c0.leads, 0) END AS prev_leads,
       COALESCE(c1.leads, 0) - CASE WHEN k.week_start = DATE '2023-10-02' THEN 0 ELSE COALESCE(c0.leads, 0) END
         AS delta
FROM k
LEFT JOIN c c1 ON c1.week_start = k.week_start AND c1.funnel_type = k.funnel_type AND c1.stage_id = k.stage_id
LEFT JOIN c c0 ON c0.week_start = k.week_start - 7 AND c0.funnel_type = k.funnel_type AND c0.stage_id = k.stage_id
WHERE k.week_start BETWEEN DATE '2023-10-02' AND DATE '2024-03-25'
"""

MAIN_POSITIONS_SQL = """
SELECT status_id, CAST(row_number() OVER (ORDER BY sv, status_id) AS INTEGER) AS position
FROM (SELECT status_id, CASE WHEN regexp_full_match(status_sort, ' *-?[0-9]+ *')
                             THEN TRY_CAST(trim(status_sort) AS INTEGER) END AS sv
      FROM stages WHERE id = 4410021)
WHERE sv IS NOT NULL
"""

STAGE_CONVERSION_RATES_SQL = f"""
WITH a AS (SELECT * FROM ({FUNNEL_ROWS_SQL}) f WHERE branch = 'A' AND {ALL_WEEKS}),
r AS (SELECT week_start, stage_id, count(DISTINCT lead_id) AS reached FROM a WHERE lead_id IS NOT NULL GROUP BY 1, 2),
pos AS ({MAIN_POSITIONS_SQL}),
pairs AS (SELECT CAST(p1.status_id AS INTEGER) AS s, CAST(p2.status_id AS INTEGER) AS t
          FROM pos p1 JOIN pos p2 ON p2.position = p1.position + 1 WHERE p2.position <= 11),
weeks AS (SELECT CAST(w AS DATE) AS w FROM generate_series(DATE '2023-10-02', DATE '2024-03-25', INTERVAL 7 DAY) g(w))
SELECT weeks.w AS week_start, pairs.s AS stage_id, pairs.t AS next_stage_id,
       COALESCE(r1.reached, 0) AS reached, COALESCE(r2.reached, 0) AS reached_next,
       CASE WHEN COALESCE(r1.reached, 0) > 0 THEN CAST(COALESCE(r2.reached, 0) AS DOUBLE) / r1.reached END AS rate
FROM weeks CROSS JOIN pairs
LEFT JOIN r r1 ON r1.week_start = weeks.w AND r1.stage_id = pairs.s
LEFT JOIN r r2 ON r2.week_start = weeks.w AND r2.stage_id = pairs.t
"""

LATE_WEEK_REFRESH_SQL = f"""
WITH logs AS (SELECT updated_at_dt, ts_captured FROM lead_changes
              UNION ALL SELECT updated_at_dt, ts_captured FROM status_changes),
stale AS (SELECT DISTINCT CAST(date_trunc('week', updated_at_dt) AS DATE) AS w FROM logs
          WHERE ts_captured >= date_trunc('week', updated_at_dt) + INTERVAL 8 DAY)
SELECT {REPORT_COLUMNS} FROM ({FUNNEL_ROWS_SQL}) f
WHERE {ALL_WEEKS} AND week_start IN (SELECT w FROM stale)
"""


def _in_time(table: str) -> str:
    return f"{table}_in_time AS (SELECT * FROM {table} WHERE ts_captured < date_trunc('week', updated_at_dt) + INTERVAL 8 DAY)"


REPORTED_ROWS_SQL = FUNNEL_ROWS_SQL.replace("FROM lead_changes", "FROM lead_changes_in_time").replace(
    "FROM status_changes", "FROM status_changes_in_time")

FUNNEL_RESTATEMENT_SQL = f"""
WITH {_in_time('lead_changes')}, {_in_time('status_changes')},
now_leads AS (SELECT DISTINCT week_start, funnel_type, stage_id, lead_id FROM ({FUNNEL_ROWS_SQL}) f
              WHERE {ALL_WEEKS} AND lead_id IS NOT NULL),
then_leads AS (SELECT DISTINCT week_start, funnel_type, stage_id, lead_id FROM ({REPORTED_ROWS_SQL}) f
               WHERE {ALL_WEEKS} AND lead_id IS NOT NULL)
SELECT week_start, funnel_type, stage_id, count(t.l) AS reported_leads, count(n.l) AS current_leads,
       count(n.l) - count(t.l + n.l) AS added_leads, count(t.l) - count(t.l + n.l) AS removed_leads
FROM (SELECT *, lead_id AS l FROM now_leads) n FULL JOIN (SELECT *, lead_id AS l FROM then_leads) t
     USING (week_start, funnel_type, stage_id, lead_id)
GROUP BY 1, 2, 3
"""
