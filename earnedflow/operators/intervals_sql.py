"""Reference SQL (DuckDB dialect) for the jobs on when work happened: plain counts of single minutes and rows."""

from __future__ import annotations

from earnedflow.operators.typing_sql import TYPED_ENTRIES_BODY, cleaned_entries_cte

_WORK = "WITH " + cleaned_entries_cte("line_no IN (SELECT max(line_no) FROM time_entries GROUP BY entry_id)") + TYPED_ENTRIES_BODY + """,
work AS (SELECT * FROM typed_entries WHERE entry_type IN ('Acerto', 'Produção')),
minutes AS (
SELECT *, unnest(generate_series(start_ts, end_ts - INTERVAL 1 MINUTE, INTERVAL 1 MINUTE)) AS minute FROM work
WHERE end_ts > start_ts)"""

OPERATOR_DOUBLE_BOOKING_SQL = _WORK + """
SELECT operator_no, CAST(minute AS DATE) AS work_date, CAST(sum(lines) AS BIGINT) AS logged_minutes, count(*) AS present_minutes,
       count(*) FILTER (WHERE machines > 1) AS double_minutes, max(machines) AS max_machines
FROM (SELECT operator_no, minute, count(*) AS lines, count(DISTINCT machine_no) AS machines
      FROM minutes WHERE operator_no IS NOT NULL GROUP BY 1, 2)
GROUP BY 1, 2"""

ORDER_WAITING_TIME_SQL = _WORK + """,
worked AS (
SELECT order_no, minute, lag(minute) OVER (PARTITION BY order_no ORDER BY minute) + INTERVAL 1 MINUTE AS free_from
FROM (SELECT DISTINCT order_no, minute FROM minutes)),
waits AS (
SELECT order_no, free_from, minute AS busy_from, date_diff('minute', free_from, minute) AS wait FROM worked WHERE minute > free_from
QUALIFY row_number() OVER (PARTITION BY order_no ORDER BY wait DESC, free_from) = 1),
spans AS (
SELECT order_no, min(start_ts) AS first_start, max(end_ts) AS last_end FROM work WHERE end_ts > start_ts GROUP BY 1)
SELECT s.order_no, first_start, last_end, n AS worked_minutes,
       date_diff('minute', first_start, last_end) - n AS waiting_minutes, coalesce(wait, 0) AS longest_wait_minutes,
       free_from AS wait_start,
       (SELECT min(stage) FROM work e WHERE e.order_no = s.order_no AND e.start_ts = busy_from AND e.end_ts > e.start_ts) AS waited_for_stage
FROM spans s JOIN (SELECT order_no, count(*) AS n FROM worked GROUP BY 1) USING (order_no) LEFT JOIN waits USING (order_no)"""

REPEATED_SETUPS_SQL = _WORK + """,
ordered AS (
SELECT *, row_number() OVER m AS place, lag(order_no) OVER m IS DISTINCT FROM order_no OR lag(stage) OVER m IS DISTINCT FROM stage AS opens
FROM work WHERE start_ts IS NOT NULL WINDOW m AS (PARTITION BY machine_no ORDER BY start_ts, entry_id)),
numbered AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY machine_no ORDER BY place) AS run FROM ordered),
runs AS (
SELECT order_no, stage, machine_no, run, min((start_ts, entry_id)) AS began, sum(hours) FILTER (WHERE entry_type = 'Acerto') AS hours,
       bool_or(entry_type = 'Acerto') AS is_setup
FROM numbered GROUP BY 1, 2, 3, 4)
SELECT order_no, stage, count(DISTINCT machine_no) AS machines, count(*) AS runs, count(*) FILTER (WHERE is_setup) AS setups,
       CAST(coalesce(sum(hours), 0) AS DOUBLE) AS setup_hours,
       CAST(coalesce(sum(hours), 0) - coalesce(arg_min_null(hours, began) FILTER (WHERE is_setup), 0) AS DOUBLE) AS repeat_setup_hours
FROM runs GROUP BY 1, 2"""
