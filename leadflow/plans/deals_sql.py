"""Reference SQL (DuckDB) for the deal reports, used to test them."""

from __future__ import annotations

from .quality_sql import FIELDS_TYPE

LEAD_OUTCOME_CURVE_SQL = """
WITH e AS (SELECT * FROM lead_changes WHERE updated_at_dt <= TIMESTAMP '2024-03-31 23:59:59'),
l AS (
  SELECT id, min(created_at_dt) AS created, arg_min(pipeline_id, (updated_at_dt, ts_captured, pipeline_id)) AS pipeline_id,
         min(updated_at_dt) FILTER (WHERE status_id IN ('142', '143')) AS closed_at,
         min(updated_at_dt) FILTER (WHERE status_id = '142') AS won_at
  FROM e GROUP BY id
),
a AS (
  SELECT pipeline_id, closed_at IS NOT NULL AS closed, COALESCE(closed_at = won_at, false) AS won,
         greatest(0, CAST(floor(epoch(COALESCE(closed_at, TIMESTAMP '2024-03-31 23:59:59') - created) / 86400) AS INTEGER)) AS age
  FROM l WHERE created BETWEEN TIMESTAMP '2023-10-02' AND TIMESTAMP '2024-03-31 23:59:59'
),
c AS (SELECT pipeline_id, age, count(*) FILTER (WHERE won) AS won, count(*) FILTER (WHERE NOT won) AS lost
      FROM a WHERE closed GROUP BY 1, 2),
r AS (SELECT c.*, (SELECT count(*) FROM a WHERE a.pipeline_id = c.pipeline_id AND a.age >= c.age) AS at_risk FROM c),
o AS (SELECT *, product(1 - (won + lost) / at_risk) OVER (PARTITION BY pipeline_id ORDER BY age) AS open_share FROM r),
p AS (SELECT *, COALESCE(lag(open_share) OVER (PARTITION BY pipeline_id ORDER BY age), 1) AS before FROM o)
SELECT pipeline_id, age AS age_days, at_risk, won, lost, open_share,
       sum(won / at_risk * before) OVER w AS won_share, sum(lost / at_risk * before) OVER w AS lost_share
FROM p WINDOW w AS (PARTITION BY pipeline_id ORDER BY age)
"""

# The budget that an edit gives, NULL when it gives none.
BUDGETS_SQL = f"""
SELECT *, CASE WHEN regexp_full_match(v, '[0-9]{{1,12}}') THEN CAST(v AS BIGINT) END AS budget
FROM (SELECT id, pipeline_id, status_id, updated_at_dt, ts_captured,
             CASE WHEN json_valid(custom_fields) THEN
               list_filter(try(from_json(custom_fields, {FIELDS_TYPE})).fields,
                           lambda f: f.name = 'Бюджет')[1]."values"[1]."value" END AS v FROM lead_changes)
"""

ORDER = "(updated_at_dt, ts_captured, pipeline_id, status_id)"

OPEN_DEALS_FORECAST_SQL = f"""
WITH b AS ({BUDGETS_SQL}),
s AS (
  SELECT id, arg_max(pipeline_id, {ORDER}) AS pipeline_id, arg_max(status_id, {ORDER}) AS status_id,
         COALESCE(arg_max(budget, (updated_at_dt, ts_captured, pipeline_id, status_id, budget))
                  FILTER (WHERE budget IS NOT NULL), 0) AS budget
  FROM b GROUP BY id
),
o AS (SELECT pipeline_id, status_id, count(*) AS open_leads, CAST(sum(budget) AS BIGINT) AS open_budget
      FROM s WHERE status_id NOT IN ('142', '143') GROUP BY 1, 2),
c AS (SELECT v.pipeline_id, v.status_id, count(*) AS closed_leads, count(*) FILTER (WHERE s.status_id = '142') AS won
      FROM (SELECT DISTINCT id, pipeline_id, status_id FROM lead_changes) v JOIN s ON s.id = v.id
      WHERE s.status_id IN ('142', '143') GROUP BY 1, 2)
SELECT o.pipeline_id, o.status_id, open_leads, open_budget, COALESCE(closed_leads, 0) AS closed_leads,
       won / closed_leads AS win_rate, open_leads * (won / closed_leads) AS expected_wins,
       open_budget * (won / closed_leads) AS expected_budget
FROM o LEFT JOIN c ON c.pipeline_id = o.pipeline_id AND c.status_id = o.status_id
"""

# Every lead's state and budget at the start and at the end of every week, compared.
DEAL_VALUE_BRIDGE_SQL = f"""
WITH b AS MATERIALIZED ({BUDGETS_SQL}),
t AS (SELECT CAST(w AS DATE) AS t FROM generate_series(DATE '2023-10-02', DATE '2024-04-01', INTERVAL 7 DAY) g(w)),
s AS (
  SELECT t, id, arg_max(pipeline_id, {ORDER}) AS p, arg_max(status_id, {ORDER}) AS st,
         COALESCE(arg_max(budget, (updated_at_dt, ts_captured, pipeline_id, status_id, budget))
                  FILTER (WHERE budget IS NOT NULL), 0) AS v
  FROM t JOIN b ON b.updated_at_dt < t.t GROUP BY 1, 2
),
e AS (
  SELECT COALESCE(x.t, y.t - 7) AS week_start, x.p AS p0, x.st AS s0, x.v AS v0, y.p AS p1, y.st AS s1, y.v AS v1,
         COALESCE(x.st NOT IN ('142', '143'), false) AS o0, COALESCE(y.st NOT IN ('142', '143'), false) AS o1
  FROM s x FULL JOIN s y ON x.id = y.id AND y.t = x.t + 7
),
r AS (
  SELECT week_start, p0 AS pipeline_id, v0 AS opening, 0 AS added, 0 AS reopened, 0 AS moved_in,
         CASE WHEN o1 AND p1 = p0 THEN v1 - v0 ELSE 0 END AS revalued, CASE WHEN s1 = '142' THEN v0 ELSE 0 END AS won,
         CASE WHEN s1 = '143' THEN v0 ELSE 0 END AS lost, CASE WHEN o1 AND p1 <> p0 THEN v0 ELSE 0 END AS moved_out, 0 AS closing
  FROM e WHERE o0
  UNION ALL
  SELECT week_start, p1, 0, CASE WHEN s0 IS NULL THEN v1 ELSE 0 END, CASE WHEN s0 IN ('142', '143') THEN v1 ELSE 0 END,
         CASE WHEN o0 AND p0 <> p1 THEN v1 ELSE 0 END, 0, 0, 0, 0, v1
  FROM e WHERE o1
)
SELECT week_start, pipeline_id, {', '.join(f'CAST(sum({c}) AS BIGINT) AS {c}' for c in (
    'opening', 'added', 'reopened', 'moved_in', 'revalued', 'won', 'lost', 'moved_out', 'closing'))}
FROM r WHERE week_start BETWEEN DATE '2023-10-02' AND DATE '2024-03-25' GROUP BY 1, 2
"""

FIELD_CHANGE_HISTORY_SQL = f"""
WITH d AS (
  SELECT id, updated_at_dt, custom_fields, min(ts_captured) AS ts_captured FROM lead_changes
  WHERE json_valid(custom_fields) AND try(from_json(custom_fields, {FIELDS_TYPE})).fields IS NOT NULL
  GROUP BY id, pipeline_id, status_id, updated_at, updated_at_dt, created_at_dt, name, custom_fields
),
n AS (SELECT id, updated_at_dt, from_json(custom_fields, {FIELDS_TYPE}).fields AS fields,
             row_number() OVER (PARTITION BY id ORDER BY updated_at_dt, ts_captured, custom_fields) AS seq FROM d),
x AS (SELECT id, seq, unnest(fields) AS f, generate_subscripts(fields, 1) AS i FROM n),
v AS (
  SELECT id, seq, struct_extract(f, 'id') AS field_id, arg_min(struct_extract(f, 'name'), i) AS field_name,
         arg_min(COALESCE(list_transform(struct_extract(f, 'values'), lambda y: y."value"), []), i) AS vals
  FROM x WHERE struct_extract(f, 'id') IS NOT NULL GROUP BY 1, 2, 3
),
k AS (SELECT id, seq, field_id FROM v UNION SELECT id, seq + 1, field_id FROM v)
SELECT k.id, n.updated_at_dt AS changed_at, k.field_id,
       CASE WHEN b.id IS NOT NULL THEN b.field_name ELSE a.field_name END AS field_name, a.vals AS old_values, b.vals AS new_values
FROM k JOIN n ON n.id = k.id AND n.seq = k.seq
LEFT JOIN v a ON a.id = k.id AND a.seq = k.seq - 1 AND a.field_id = k.field_id
LEFT JOIN v b ON b.id = k.id AND b.seq = k.seq AND b.field_id = k.field_id
WHERE k.seq > 1 AND a.vals IS DISTINCT FROM b.vals
"""
