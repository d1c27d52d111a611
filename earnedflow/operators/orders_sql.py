"""Reference SQL (DuckDB dialect) for the per-order comparisons."""

from __future__ import annotations

from earnedflow.operators.allocation_sql import detail_ctes
from earnedflow.operators.typing_sql import (
    TYPED_ENTRIES_BODY,
    TYPED_PLANS_BODY,
    cleaned_entries_cte,
    cleaned_plans_cte,
)

_NEWEST = "line_no IN (SELECT max(line_no) FROM time_entries GROUP BY entry_id)"

_STAGES = """,
stages AS (
SELECT * FROM typed_plans WHERE stage IS NOT NULL AND status = 'Concluído'
QUALIFY row_number() OVER (PARTITION BY order_no, stage ORDER BY line_no DESC) = 1)"""

ORDER_COST_VARIANCE_SQL = (
    "WITH " + cleaned_entries_cte(_NEWEST) + TYPED_ENTRIES_BODY + ",\n" + cleaned_plans_cte() + TYPED_PLANS_BODY + _STAGES
    + """,
costs AS (
SELECT s.order_no, s.stage, any_value(s.budgeted_cost) AS budget, sum(e.total_cost) AS cost,
       sum(e.total_cost) FILTER (WHERE e.entry_type = 'Ocioso') AS idle
FROM stages s LEFT JOIN typed_entries e ON e.order_no = s.order_no AND e.stage = s.stage GROUP BY 1, 2),
orders AS (
SELECT order_no, count(*) AS stages, sum(budget) AS budgeted_cost, coalesce(sum(cost), 0) AS actual_cost,
       coalesce(sum(idle), 0) AS idle_cost
FROM costs GROUP BY 1)
SELECT *, actual_cost - budgeted_cost AS variance,
       100 * CAST(actual_cost - budgeted_cost AS DOUBLE) / nullif(CAST(budgeted_cost AS DOUBLE), 0) AS variance_pct
FROM orders"""
)

SCHEDULE_ADHERENCE_SQL = (
    "WITH " + cleaned_entries_cte() + TYPED_ENTRIES_BODY + ",\n" + cleaned_plans_cte() + TYPED_PLANS_BODY + _STAGES
    + """,
worked AS (
SELECT order_no, stage, CAST(min(start_ts) AS DATE) AS actual_start, CAST(max(end_ts) AS DATE) AS actual_end
FROM typed_entries WHERE entry_type IN ('Acerto', 'Produção') AND end_ts IS NOT NULL GROUP BY 1, 2)
SELECT order_no, stage, calc_start_date AS planned_start, actual_start,
       actual_start - calc_start_date AS start_delay_days,
       calc_end_date AS planned_end, actual_end, actual_end - calc_end_date AS end_delay_days
FROM stages JOIN worked USING (order_no, stage)"""
)

ORDER_SHIFT_ALLOCATION_SQL = detail_ctes() + """
SELECT order_no, CAST(date_trunc('month', business_date) AS DATE) AS month, machine, shift, operator,
       max(planned_setup) AS planned_setup, max(planned_run) AS planned_run, max(adjusted_run) AS adjusted_run,
       coalesce(sum(actual_setup), 0) + coalesce(sum(actual_run), 0) AS actual_hours,
       coalesce(sum(earned_total), 0) AS earned, coalesce(sum(target_total), 0) AS target,
       round(coalesce(sum(earned_total), 0) - coalesce(sum(target_total), 0), 3) AS gap
FROM detail GROUP BY 1, 2, 3, 4, 5"""


OPEN_WORK_QUEUE_SQL = (
    "WITH " + cleaned_entries_cte() + TYPED_ENTRIES_BODY + ",\n" + cleaned_plans_cte() + TYPED_PLANS_BODY + """,
latest AS (
SELECT * FROM typed_plans WHERE stage IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_no, stage ORDER BY line_no DESC) = 1),
unfinished AS (
SELECT order_no, stage, calc_start_date AS planned_start, calc_end_date AS planned_end,
       CAST((coalesce(planned_setup, 0) + coalesce(planned_run, 0)) *
            (100 - CASE WHEN regexp_full_match(percent_done, '[0-9]{1,9}%') AND CAST(rtrim(percent_done, '%') AS INTEGER) <= 100
                        THEN CAST(rtrim(percent_done, '%') AS INTEGER) ELSE 0 END) AS DOUBLE) / 100 AS hours_left
FROM latest WHERE status IN ('Aberto', 'Em Produção')),
daily AS (
SELECT stage, CAST(sum(hours) AS DOUBLE) / count(DISTINCT CAST(end_ts AS DATE)) AS hours
FROM typed_entries WHERE entry_type IN ('Acerto', 'Produção') AND end_ts IS NOT NULL GROUP BY 1),
queued AS (
SELECT *, sum(hours_left) OVER (PARTITION BY stage ORDER BY planned_start NULLS LAST) AS queue_hours FROM unfinished)
SELECT order_no, stage, planned_start, planned_end, hours_left, queue_hours, queue_hours / nullif(daily.hours, 0) AS days_needed
FROM queued LEFT JOIN daily USING (stage)"""
)
