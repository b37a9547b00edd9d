"""Reference SQL (DuckDB) for the lead history reports, used to test them."""

from __future__ import annotations

DIGITS = "regexp_full_match({c}, '[0-9]+')"
EDIT_ORDER = ("updated_at_dt NULLS FIRST, ts_captured NULLS FIRST, status_id NULLS FIRST, "
              "pipeline_id NULLS FIRST, updated_at NULLS FIRST, created_at_dt NULLS FIRST, "
              "name NULLS FIRST, custom_fields NULLS FIRST")
STATE_ORDER = ("updated_at_dt NULLS FIRST, ts_captured NULLS FIRST, pipeline_id NULLS FIRST, "
               "status_id NULLS FIRST, updated_at NULLS FIRST, created_at_dt NULLS FIRST, "
               "name NULLS FIRST, custom_fields NULLS FIRST")
LATEST = "updated_at_dt DESC, ts_captured DESC, pipeline_id DESC, status_id DESC"
LEAD_NAMES = "(SELECT DISTINCT id AS lid, name AS lead_name FROM leads)"

LEAD_CHANGE_SEQUENCE_SQL = f"""
SELECT id, pipeline_id, status_id, updated_at_dt, seq, prev_status_id,
       (prev_status_id IS NULL OR prev_status_id <> status_id) AS status_changed
FROM (SELECT *, row_number() OVER w AS seq, lag(status_id) OVER w AS prev_status_id
      FROM lead_changes WINDOW w AS (PARTITION BY id ORDER BY {EDIT_ORDER}))
"""

LEAD_TRANSFERS_SQL = f"""
SELECT id, prev_p AS from_pipeline, pipeline_id AS to_pipeline, updated_at_dt AS transferred_ts,
       status_id AS to_status_id
FROM (SELECT *, lag(pipeline_id) OVER (PARTITION BY id ORDER BY {EDIT_ORDER}) AS prev_p FROM lead_changes)
WHERE prev_p IS NOT NULL AND prev_p <> pipeline_id
"""

STAGE_PATH_COUNTS_SQL = f"""
WITH s AS (
  SELECT id, pipeline_id, status_id, row_number() OVER w AS seq, lag(status_id) OVER w AS prev
  FROM lead_changes WINDOW w AS (PARTITION BY id ORDER BY {EDIT_ORDER})
),
p AS (
  SELECT id, list(status_id ORDER BY seq) FILTER (WHERE prev IS NULL OR prev <> status_id) AS path,
         arg_min(pipeline_id, seq) AS pipeline_id
  FROM s GROUP BY id
)
SELECT pipeline_id, path, CAST(len(path) AS INTEGER) AS path_length, count(*) AS leads
FROM p GROUP BY pipeline_id, path
"""

INTERVALS_SQL = f"""
WITH s AS (
  SELECT *, row_number() OVER w AS seq, lag(pipeline_id) OVER w AS pp, lag(status_id) OVER w AS ps
  FROM lead_changes WINDOW w AS (PARTITION BY id ORDER BY {STATE_ORDER})
),
f AS (
  SELECT *, sum(CASE WHEN seq = 1 OR pp IS DISTINCT FROM pipeline_id OR ps IS DISTINCT FROM status_id
                     THEN 1 ELSE 0 END) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS k
  FROM s
),
iv AS (
  SELECT id, k, arg_min(pipeline_id, seq) AS pipeline_id, arg_min(status_id, seq) AS status_id,
         arg_min(updated_at_dt, seq) AS valid_from, count(*) AS edits
  FROM f GROUP BY id, k
)
SELECT id, pipeline_id, status_id, valid_from,
       lead(valid_from) OVER (PARTITION BY id ORDER BY k) AS valid_to,
       lead(valid_from) OVER (PARTITION BY id ORDER BY k) IS NULL AS is_current, edits
FROM iv
"""

LEAD_STATUS_HISTORY_SQL = INTERVALS_SQL

STAGE_DWELL_TIMES_SQL = f"""
SELECT pipeline_id, status_id, count(*) AS intervals,
       avg((epoch_us(valid_to) - epoch_us(valid_from)) / 3600e6) AS avg_hours,
       max((epoch_us(valid_to) - epoch_us(valid_from)) / 3600e6) AS max_hours
FROM ({INTERVALS_SQL}) h WHERE valid_to IS NOT NULL GROUP BY pipeline_id, status_id
"""

LEAD_STATUS_SNAPSHOT_SQL = f"""
WITH r AS (
  SELECT id, pipeline_id, status_id, updated_at_dt, row_number() OVER (PARTITION BY id ORDER BY {LATEST}) AS rn
  FROM lead_changes WHERE updated_at_dt <= TIMESTAMP '2024-01-21 23:59:59'
)
SELECT r.id, r.pipeline_id, r.status_id, r.updated_at_dt AS last_updated_ts, s.status_name AS stage_name,
       ld.lead_name
FROM r
LEFT JOIN stages s ON s.id = TRY_CAST(r.pipeline_id AS BIGINT) AND s.status_id = r.status_id
LEFT JOIN {LEAD_NAMES} ld ON {DIGITS.format(c='r.id')} AND ld.lid = TRY_CAST(r.id AS BIGINT)
WHERE r.rn = 1
"""

LEAD_SUMMARY_SQL = f"""
WITH ld AS (SELECT DISTINCT id, name, tags, pipeline_id FROM leads),
lg AS (SELECT TRY_CAST(id AS BIGINT) AS lid, * FROM lead_changes WHERE {DIGITS.format(c='id')}),
r AS (SELECT lid, status_id, row_number() OVER (PARTITION BY lid ORDER BY {LATEST}) AS rn FROM lg),
a AS (SELECT lid, count(*) AS edits, min(created_at_dt) AS fc, max(updated_at_dt) AS lu,
             bool_or(status_id = '142') AS w, bool_or(status_id = '143') AS l FROM lg GROUP BY lid)
SELECT ld.id, ld.name, ld.tags, ld.pipeline_id, COALESCE(a.edits, 0) AS edits, a.fc AS first_created_ts,
       a.lu AS last_updated_ts, r.status_id AS current_status_id, COALESCE(a.w, false) AS ever_won,
       COALESCE(a.l, false) AS ever_lost
FROM ld LEFT JOIN a ON a.lid = ld.id LEFT JOIN r ON r.lid = ld.id AND r.rn = 1
"""

STALLED_LEADS_SQL = f"""
WITH r AS (
  SELECT id, pipeline_id, status_id, updated_at_dt, row_number() OVER (PARTITION BY id ORDER BY {LATEST}) AS rn,
         (epoch_us(TIMESTAMP '2024-03-31 23:59:59') - epoch_us(updated_at_dt)) / 1e6 AS idle
  FROM lead_changes
)
SELECT r.id, r.pipeline_id, r.status_id, r.updated_at_dt AS last_updated_ts,
       CAST(floor(r.idle / 86400) AS INTEGER) AS days_idle, ld.lead_name
FROM r LEFT JOIN {LEAD_NAMES} ld ON {DIGITS.format(c='r.id')} AND ld.lid = TRY_CAST(r.id AS BIGINT)
WHERE r.rn = 1 AND r.status_id NOT IN ('142', '143') AND r.idle >= 2592000
"""

LEAD_DIMENSION_CONFLICTS_SQL = f"""
WITH ld AS (SELECT DISTINCT id, pipeline_id FROM leads),
r AS (SELECT TRY_CAST(id AS BIGINT) AS lid, pipeline_id, status_id, updated_at_dt,
             row_number() OVER (PARTITION BY TRY_CAST(id AS BIGINT) ORDER BY {LATEST}) AS rn
      FROM lead_changes WHERE {DIGITS.format(c='id')})
SELECT ld.id, ld.pipeline_id AS leads_pipeline_id, TRY_CAST(r.pipeline_id AS BIGINT) AS logged_pipeline_id,
       r.status_id AS logged_status_id, r.updated_at_dt AS logged_ts
FROM ld JOIN r ON r.lid = ld.id AND r.rn = 1
WHERE ld.pipeline_id IS DISTINCT FROM TRY_CAST(r.pipeline_id AS BIGINT)
"""

NAME_VERSIONS_SQL = f"""
WITH n AS (SELECT DISTINCT id, name FROM lead_changes WHERE name IS NOT NULL),
v AS (SELECT id, count(*) AS versions FROM n GROUP BY id HAVING count(*) >= 2)
SELECT v.id, v.versions, ld.lead_name AS current_name,
       COALESCE(ld.lead_name IS NOT NULL
                AND EXISTS (SELECT 1 FROM n WHERE n.id = v.id AND n.name = ld.lead_name), false) AS current_in_log
FROM v LEFT JOIN {LEAD_NAMES} ld ON {DIGITS.format(c='v.id')} AND ld.lid = TRY_CAST(v.id AS BIGINT)
"""

TOP_EDITED_LEADS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY edits DESC, id ASC) AS INTEGER) AS rank, id, edits, statuses,
         first_updated_ts, last_updated_ts
  FROM (SELECT id, count(*) AS edits, count(DISTINCT status_id) AS statuses,
               min(updated_at_dt) AS first_updated_ts, max(updated_at_dt) AS last_updated_ts
        FROM lead_changes GROUP BY id)
) WHERE rank <= 20
"""

TIME_TO_WIN_SQL = """
WITH w AS (SELECT id, min(updated_at_dt) AS fw FROM lead_changes WHERE status_id = '142' GROUP BY id),
p AS (SELECT lc.id, min(lc.pipeline_id) AS pid FROM lead_changes lc
      JOIN w ON w.id = lc.id AND lc.updated_at_dt = w.fw AND lc.status_id = '142' GROUP BY lc.id),
c AS (SELECT id, min(created_at_dt) AS ct FROM lead_changes GROUP BY id)
SELECT w.id, p.pid AS pipeline_id, c.ct AS created_ts, w.fw AS first_won_ts,
       (epoch_us(w.fw) - epoch_us(c.ct)) / 86400e6 AS days_to_win
FROM w JOIN p ON p.id = w.id JOIN c ON c.id = w.id
"""

LOST_THEN_WON_SQL = """
WITH l AS (SELECT id, min(updated_at_dt) AS fl FROM lead_changes WHERE status_id = '143' GROUP BY id),
w AS (SELECT l.id, l.fl, min(lc.updated_at_dt) AS wa FROM l
      JOIN lead_changes lc ON lc.id = l.id AND lc.status_id = '142' AND lc.updated_at_dt > l.fl
      GROUP BY l.id, l.fl)
SELECT id, fl AS first_lost_ts, wa AS won_after_ts, (epoch_us(wa) - epoch_us(fl)) / 86400e6 AS days_between
FROM w
"""

COHORT_WIN_RATES_SQL = """
WITH per AS (SELECT id, min(created_at_dt) AS ct,
                    min(updated_at_dt) FILTER (WHERE status_id = '142') AS fw
             FROM lead_changes GROUP BY id),
c AS (SELECT *, CAST(date_trunc('week', ct) AS DATE) AS cw FROM per WHERE ct IS NOT NULL),
g AS (SELECT cw AS cohort_week, count(*) AS leads,
             count(*) FILTER (WHERE fw IS NOT NULL AND epoch_us(fw) - epoch_us(ct) <= 28 * 86400e6) AS won_4w
      FROM c WHERE cw BETWEEN DATE '2023-10-02' AND DATE '2024-03-25' GROUP BY cw)
SELECT cohort_week, leads, won_4w, CAST(won_4w AS DOUBLE) / leads AS rate FROM g
"""

WEEKLY_NEW_LEADS_SQL = """
WITH f AS (SELECT id, pipeline_id,
                  row_number() OVER (PARTITION BY id ORDER BY updated_at_dt, ts_captured, pipeline_id) AS rn
           FROM lead_changes),
c AS (SELECT id, min(created_at_dt) AS ct FROM lead_changes GROUP BY id)
SELECT CAST(date_trunc('week', c.ct) AS DATE) AS week_start, f.pipeline_id, count(*) AS new_leads
FROM c JOIN f ON f.id = c.id AND f.rn = 1
WHERE c.ct IS NOT NULL
  AND CAST(date_trunc('week', c.ct) AS DATE) BETWEEN DATE '2023-10-02' AND DATE '2024-03-25'
GROUP BY 1, 2
"""

DAILY_STAGE_OCCUPANCY_SQL = f"""
WITH days AS (SELECT CAST(d AS DATE) AS day
              FROM generate_series(DATE '2023-10-02', DATE '2024-03-31', INTERVAL 1 DAY) t(d)),
per_day AS (SELECT id, CAST(updated_at_dt AS DATE) AS d, pipeline_id, status_id,
                   row_number() OVER (PARTITION BY id, CAST(updated_at_dt AS DATE) ORDER BY {LATEST}) AS rn
            FROM lead_changes),
st AS (SELECT id, d, pipeline_id, status_id, lead(d) OVER (PARTITION BY id ORDER BY d) AS nd
       FROM per_day WHERE rn = 1)
SELECT days.day, st.pipeline_id, st.status_id, count(*) AS leads
FROM days JOIN st ON st.d <= days.day AND (st.nd IS NULL OR st.nd > days.day)
GROUP BY 1, 2, 3
"""

STAGE_REACH_BY_COHORT_SQL = """
WITH c AS (SELECT id, min(created_at_dt) AS ct FROM lead_changes GROUP BY id HAVING min(created_at_dt) IS NOT NULL),
cw AS (SELECT id, ct, CAST(date_trunc('week', ct) AS DATE) AS cohort_week FROM c
       WHERE CAST(date_trunc('week', ct) AS DATE) BETWEEN DATE '2023-10-02' AND DATE '2024-03-25'),
pos AS (SELECT status_id, CAST(row_number() OVER (ORDER BY sv, status_id) AS INTEGER) AS position
        FROM (SELECT status_id, CASE WHEN regexp_full_match(status_sort, ' *-?[0-9]+ *')
                                     THEN TRY_CAST(trim(status_sort) AS INTEGER) END AS sv
              FROM stages WHERE id = 4410021)
        WHERE sv IS NOT NULL),
stg AS (SELECT * FROM pos WHERE status_id <> '143'),
far AS (SELECT cw.id, cw.cohort_week, max(stg.position) AS furthest
        FROM cw JOIN lead_changes lc ON lc.id = cw.id AND lc.pipeline_id = '4410021'
                AND lc.updated_at_dt <= cw.ct + INTERVAL 28 DAY
        JOIN stg ON stg.status_id = lc.status_id
        GROUP BY cw.id, cw.cohort_week),
sizes AS (SELECT cohort_week, count(*) AS leads FROM cw GROUP BY cohort_week)
SELECT s.cohort_week, CAST(stg.status_id AS INTEGER) AS stage_id, stg.position, s.leads,
       count(far.id) AS reached, CAST(count(far.id) AS DOUBLE) / s.leads AS share
FROM sizes s CROSS JOIN stg
LEFT JOIN far ON far.cohort_week = s.cohort_week AND far.furthest >= stg.position
GROUP BY s.cohort_week, stg.status_id, stg.position, s.leads
"""
