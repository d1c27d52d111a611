"""Reference SQL (DuckDB dialect) for the data-quality jobs and the streams' final tables."""

from __future__ import annotations

from earnedflow.operators.typing_sql import CLEANED_ENTRIES_CTE, TYPED_ENTRIES_CTE, TYPED_PLANS_CTE
from earnedflow.schemas import ENTRY_COLUMNS

_CONTENT = ", ".join(ENTRY_COLUMNS)
_BUSINESS_DATE = ("CASE WHEN hour(end_ts) * 60 + minute(end_ts) < 395 THEN CAST(end_ts AS DATE) - 1 "
                  "ELSE CAST(end_ts AS DATE) END")
_WORKING = "entry_type IN ('Acerto', 'Produção')"

DEDUPE_TIME_ENTRIES_SQL = f"""
SELECT arg_min(line_no, line_no) AS line_no, arg_min(synced_at, line_no) AS synced_at,
       entry_id, order_no, operator, start_ts, end_ts, hours, count(*) AS copies
FROM time_entries GROUP BY {_CONTENT}"""

CONFLICTING_ENTRY_VERSIONS_SQL = f"""
SELECT entry_id, count(*) AS versions, sum(n) AS lines, min(lo) AS first_line, max(hi) AS last_line
FROM (SELECT {_CONTENT}, count(*) AS n, min(line_no) AS lo, max(line_no) AS hi FROM time_entries GROUP BY ALL)
GROUP BY entry_id HAVING count(*) >= 2"""

DISTINCT_OPERATORS_SQL = "WITH " + CLEANED_ENTRIES_CTE + """
SELECT operator, count(*) AS line_count FROM cleaned_entries GROUP BY operator"""

HOURS_INTERVAL_MISMATCH_SQL = "WITH " + TYPED_ENTRIES_CTE + """
SELECT line_no, order_no, machine, CAST(hours AS DOUBLE) AS hours,
       (epoch(end_ts) - epoch(start_ts)) / 3600.0 AS interval_hours,
       CAST(hours AS DOUBLE) - (epoch(end_ts) - epoch(start_ts)) / 3600.0 AS gap
FROM typed_entries
WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL AND hours IS NOT NULL
  AND abs(hours * 3600 - CAST(epoch(end_ts) - epoch(start_ts) AS BIGINT)) > 72"""

LATE_ARRIVALS_SQL = "WITH " + TYPED_ENTRIES_CTE + """
SELECT machine, CAST(date_trunc('month', end_ts) AS DATE) AS month, count(*) AS lines,
       count(*) FILTER (WHERE synced_at > end_ts + INTERVAL 48 HOUR) AS late_lines,
       count(*) FILTER (WHERE synced_at >= date_trunc('month', end_ts) + INTERVAL 1 MONTH) AS after_month,
       max(epoch(synced_at) - epoch(end_ts)) / 3600.0 AS max_lag_hours
FROM typed_entries WHERE end_ts IS NOT NULL AND machine IS NOT NULL GROUP BY 1, 2"""

DUPLICATE_PRESS_PLANS_SQL = "WITH " + TYPED_PLANS_CTE + """
SELECT order_no, count(*) AS plans, CAST(min(planned_setup) AS DOUBLE) AS min_setup,
       CAST(max(planned_setup) AS DOUBLE) AS max_setup, CAST(min(planned_run) AS DOUBLE) AS min_run,
       CAST(max(planned_run) AS DOUBLE) AS max_run
FROM typed_plans WHERE stage = 201 AND status = 'Concluído' GROUP BY order_no HAVING count(*) >= 2"""

ORDERS_WITHOUT_PLAN_SQL = "WITH " + TYPED_ENTRIES_CTE + ",\n" + TYPED_PLANS_CTE + """
SELECT e.order_no, count(*) AS lines, coalesce(CAST(sum(hours) AS DOUBLE), 0) AS hours,
       any_value(p.plan_status) AS plan_status
FROM typed_entries e
LEFT JOIN (SELECT order_no, arg_max(status, line_no) AS plan_status FROM typed_plans WHERE stage = 201
           GROUP BY order_no) p USING (order_no)
WHERE e.stage = 201 AND e.entry_type IS DISTINCT FROM 'Ocioso'
  AND e.order_no NOT IN (SELECT order_no FROM typed_plans WHERE stage = 201 AND status = 'Concluído')
GROUP BY e.order_no"""

PLANS_WITHOUT_ENTRIES_SQL = "WITH " + TYPED_ENTRIES_CTE + ",\n" + TYPED_PLANS_CTE + """
SELECT order_no, CAST(max(planned_setup) AS DOUBLE) AS planned_setup, CAST(max(planned_run) AS DOUBLE) AS planned_run
FROM typed_plans
WHERE stage = 201 AND status = 'Concluído'
  AND order_no NOT IN (SELECT order_no FROM typed_entries WHERE stage = 201)
GROUP BY order_no"""

STAGE_HOURS_BY_ORDER_SQL = "WITH " + TYPED_ENTRIES_CTE + ",\n" + TYPED_PLANS_CTE + """
SELECT e.order_no, e.stage, e.actual_setup, e.actual_run, p.planned_setup, p.planned_run
FROM (SELECT order_no, stage,
             coalesce(CAST(sum(hours) FILTER (WHERE entry_type = 'Acerto') AS DOUBLE), 0) AS actual_setup,
             coalesce(CAST(sum(hours) FILTER (WHERE entry_type = 'Produção') AS DOUBLE), 0) AS actual_run
      FROM typed_entries GROUP BY 1, 2) e
LEFT JOIN (SELECT order_no, stage, CAST(max(planned_setup) AS DOUBLE) AS planned_setup,
                  CAST(max(planned_run) AS DOUBLE) AS planned_run
           FROM typed_plans WHERE status = 'Concluído' GROUP BY 1, 2) p USING (order_no, stage)"""

TAG_ENTRIES_WITH_SHIFT_SQL = "WITH " + TYPED_ENTRIES_CTE + f"""
SELECT line_no, CAST(end_ts AS DATE) AS calc_date, {_BUSINESS_DATE} AS business_date,
       CASE WHEN start_ts IS NULL THEN 'Sem Registro'
            WHEN hour(start_ts) >= 6 AND hour(start_ts) < 14 THEN '1 Turno'
            WHEN hour(start_ts) >= 14 AND hour(start_ts) < 22 THEN '2 Turno'
            ELSE '3 Turno' END AS shift,
       CASE WHEN end_ts IS NULL THEN NULL
            WHEN hour(end_ts) >= 22 THEN (hour(end_ts) * 60 + minute(end_ts) - 1320) * 1.0
            WHEN hour(end_ts) >= 14 THEN (hour(end_ts) * 60 + minute(end_ts) - 840) * 1.0
            WHEN hour(end_ts) >= 6 THEN (hour(end_ts) * 60 + minute(end_ts) - 360) * 1.0
            ELSE 0.0 END AS minutes_since_boundary
FROM typed_entries"""

TOP_ORDERS_BY_HOURS_SQL = "WITH " + TYPED_ENTRIES_CTE + f""",
per_order AS (
SELECT order_no, CAST(sum(hours) AS DOUBLE) AS hours, count(*) AS lines, count(DISTINCT stage) AS stages
FROM typed_entries WHERE {_WORKING} GROUP BY order_no)
SELECT * FROM per_order
WHERE hours IS NOT NULL
  AND hours >= (SELECT min(hours) FROM (SELECT hours FROM per_order WHERE hours IS NOT NULL
                                        ORDER BY hours DESC LIMIT 20))"""

OPERATOR_MACHINE_HOURS_SQL = "WITH " + TYPED_ENTRIES_CTE + f"""
SELECT operator, machine, CAST(date_trunc('month', end_ts) AS DATE) AS month,
       coalesce(CAST(sum(hours) AS DOUBLE), 0) AS hours, count(*) AS lines, count(DISTINCT order_no) AS orders
FROM typed_entries WHERE {_WORKING} AND operator IS NOT NULL AND end_ts IS NOT NULL GROUP BY 1, 2, 3"""

IDLE_HOURS_BY_STOP_CODE_SQL = "WITH " + TYPED_ENTRIES_CTE + """
SELECT machine, month, stop_code, CAST(idle AS DOUBLE) AS idle_hours, stops,
       CAST(idle AS DOUBLE) / nullif(CAST(sum(idle) OVER (PARTITION BY machine, month) AS DOUBLE), 0) AS share
FROM (SELECT machine, CAST(date_trunc('month', end_ts) AS DATE) AS month, stop_code,
             coalesce(sum(hours), 0) AS idle, count(*) AS stops
      FROM typed_entries WHERE entry_type = 'Ocioso' AND end_ts IS NOT NULL GROUP BY 1, 2, 3)"""

HOURS_BY_ENTRY_TYPE_DAILY_SQL = "WITH " + TYPED_ENTRIES_CTE + f"""
SELECT machine, {_BUSINESS_DATE} AS business_date, entry_type,
       coalesce(CAST(sum(hours) AS DOUBLE), 0) AS hours, count(*) AS lines
FROM typed_entries WHERE end_ts IS NOT NULL GROUP BY 1, 2, 3"""

LABEL_VARIANTS_SQL = "WITH " + CLEANED_ENTRIES_CTE + """,
vals AS (
SELECT 'operator' AS column_name, operator AS value, count(*) AS lines FROM cleaned_entries
WHERE operator IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'entry_type', entry_type, count(*) FROM cleaned_entries WHERE entry_type IS NOT NULL GROUP BY 2),
normal AS (
SELECT *, lower(trim(regexp_replace(nfc_normalize(value), '\\s+', ' ', 'g'))) AS normal_form FROM vals)
SELECT column_name, value, normal_form, lines FROM normal
QUALIFY count(*) OVER (PARTITION BY column_name, normal_form) >= 2"""

STREAM_DAILY_MACHINE_HOURS_SQL = "WITH " + TYPED_ENTRIES_CTE + f"""
SELECT machine, {_BUSINESS_DATE} AS business_date,
       coalesce(CAST(sum(hours) FILTER (WHERE entry_type = 'Acerto') AS DOUBLE), 0) AS setup_hours,
       coalesce(CAST(sum(hours) FILTER (WHERE entry_type = 'Produção') AS DOUBLE), 0) AS run_hours,
       count(*) AS lines
FROM typed_entries WHERE {_WORKING} AND end_ts IS NOT NULL AND machine IS NOT NULL GROUP BY 1, 2"""

HOURLY_MACHINE_LOAD_SQL = "WITH " + TYPED_ENTRIES_CTE + f"""
SELECT machine, date_trunc('hour', start_ts) AS window_start, CAST(sum(hours) AS DOUBLE) AS hours,
       count(*) AS lines
FROM typed_entries
WHERE {_WORKING} AND machine IS NOT NULL AND start_ts IS NOT NULL
  AND synced_at <= date_trunc('hour', start_ts) + INTERVAL 49 HOUR
GROUP BY 1, 2"""

LATE_ENTRY_ALERTS_SQL = "WITH " + TYPED_ENTRIES_CTE + f"""
SELECT line_no, order_no, machine, CAST(date_trunc('month', {_BUSINESS_DATE}) AS DATE) AS closed_month, synced_at,
       (epoch(synced_at) - epoch(end_ts)) / 86400.0 AS lag_days
FROM typed_entries
WHERE end_ts IS NOT NULL
  AND synced_at > date_trunc('month', {_BUSINESS_DATE}) + INTERVAL 1 MONTH + INTERVAL 24 HOUR"""

MACHINE_UTILIZATION_DAILY_SQL = "WITH " + TYPED_ENTRIES_CTE + f"""
SELECT *, setup_hours / nullif(total_hours, 0) AS setup_share, run_hours / nullif(total_hours, 0) AS run_share,
       idle_hours / nullif(total_hours, 0) AS idle_share,
       maintenance_hours / nullif(total_hours, 0) AS maintenance_share
FROM (SELECT machine, {_BUSINESS_DATE} AS business_date,
             coalesce(CAST(sum(hours) FILTER (WHERE entry_type = 'Acerto') AS DOUBLE), 0) AS setup_hours,
             coalesce(CAST(sum(hours) FILTER (WHERE entry_type = 'Produção') AS DOUBLE), 0) AS run_hours,
             coalesce(CAST(sum(hours) FILTER (WHERE entry_type = 'Ocioso') AS DOUBLE), 0) AS idle_hours,
             coalesce(CAST(sum(hours) FILTER (WHERE entry_type = 'Manutenção') AS DOUBLE), 0) AS maintenance_hours,
             coalesce(CAST(sum(hours) FILTER (WHERE entry_type IS NULL OR entry_type NOT IN
                  ('Acerto', 'Produção', 'Ocioso', 'Manutenção')) AS DOUBLE), 0) AS other_hours,
             coalesce(CAST(sum(hours) AS DOUBLE), 0) AS total_hours, count(*) AS lines
      FROM typed_entries WHERE end_ts IS NOT NULL AND machine IS NOT NULL GROUP BY 1, 2)"""
