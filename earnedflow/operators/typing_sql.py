"""Reference SQL (DuckDB dialect) for the typing jobs, used by the tests as an independent check.

Each constant is a complete query over the landed tables registered as views
under their own names (time_entries, order_plans, ...).  The CTE constants
are shared building blocks.
"""

from __future__ import annotations

from earnedflow.config import NULL_TOKENS
from earnedflow.schemas import ENTRY_COLUMNS, PLAN_COLUMNS

TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def _cleaned(columns) -> str:
    return ",\n       ".join(f"CASE WHEN {c} IN ({TOKENS}) THEN NULL ELSE {c} END AS {c}" for c in columns)


def cleaned_entries_cte(where: str = "") -> str:
    """time_entries with every null token read as null (optionally only rows meeting ``where``)."""
    return f"""cleaned_entries AS (
SELECT line_no, synced_at,
       {_cleaned(ENTRY_COLUMNS)}
FROM time_entries{' WHERE ' + where if where else ''})"""


def cleaned_plans_cte(where: str = "") -> str:
    """order_plans with every null token read as null."""
    return f"""cleaned_plans AS (
SELECT line_no, synced_at,
       {_cleaned(PLAN_COLUMNS)}
FROM order_plans{' WHERE ' + where if where else ''})"""


CLEANED_ENTRIES_CTE = cleaned_entries_cte()
CLEANED_PLANS_CTE = cleaned_plans_cte()

ORDER_OK = "regexp_full_match({c}, '[0-9]{{6}}[A-Za-z]?')"

# the typed log: keyless lines dropped, columns typed, valid orders kept
TYPED_ENTRIES_BODY = f""",
typed_entries AS (
SELECT line_no, synced_at, entry_id, order_no,
       coalesce(try_cast(right(stage, 3) AS BIGINT), 0) AS stage,
       machine_no, machine, entry_type, operator_no, operator,
       CASE WHEN pq IS NULL THEN NULL WHEN pq = floor(pq) THEN CAST(pq AS BIGINT)
            ELSE error('T4 planned_qty') END AS planned_qty,
       try_strptime(start_ts, '%d/%m/%Y-%H:%M') AS start_ts,
       try_strptime(end_ts, '%d/%m/%Y-%H:%M') AS end_ts,
       CAST(replace(hours, ',', '.') AS DECIMAL(18,6)) AS hours,
       CAST(replace(produced_qty, '.', '') AS BIGINT) AS produced_qty,
       try_cast(replace(avg_output, '.', '') AS BIGINT) AS avg_output,
       stop_code,
       CAST(replace(hourly_cost, ',', '.') AS DECIMAL(18,6)) AS hourly_cost,
       CAST(replace(replace(total_cost, '.', ''), ',', '.') AS DECIMAL(18,6)) AS total_cost
FROM (SELECT *, CAST(replace(replace(planned_qty, '.', ''), ',', '.') AS DECIMAL(18,6)) AS pq
      FROM cleaned_entries
      WHERE order_no IS NOT NULL AND machine_no IS NOT NULL) k
WHERE {ORDER_OK.format(c='order_no')})"""
TYPED_ENTRIES_CTE = CLEANED_ENTRIES_CTE + TYPED_ENTRIES_BODY


def _t2(c: str) -> str:
    return f"CAST(replace(replace({c}, '.', ''), ',', '.') AS DECIMAL(18,6)) AS {c}"


def _t1(c: str) -> str:
    return f"CAST(replace({c}, ',', '.') AS DECIMAL(18,6)) AS {c}"


def _t9(c: str) -> str:
    return f"CAST(try_strptime({c}, '%d/%m/%Y') AS DATE) AS {c}"


# the typed plan
TYPED_PLANS_BODY = f""",
typed_plans AS (
SELECT line_no, synced_at, order_no, CAST(stage AS BIGINT) AS stage, stage_type, description, order_type,
       {_t2('unit_cost')}, {_t1('planned_setup')}, {_t2('planned_run')},
       {_t1('effective_setup')}, {_t1('effective_run')}, {_t2('total_cost')}, {_t1('scheduled_hours')},
       status, percent_done, {_t2('printed_qty')},
       {_t9('start_date')}, {_t9('calc_start_date')}, {_t9('calc_end_date')}, {_t9('finish_date')},
       {_t2('budgeted_cost')}
FROM cleaned_plans
WHERE order_no IS NOT NULL AND {ORDER_OK.format(c='order_no')})"""
TYPED_PLANS_CTE = CLEANED_PLANS_CTE + TYPED_PLANS_BODY

PREPARED_ENTRIES_SQL = "WITH " + TYPED_ENTRIES_CTE + """
SELECT line_no, entry_id, order_no, stage, machine_no, machine, entry_type, operator_no, operator, planned_qty,
       start_ts, end_ts, hours, produced_qty, avg_output, stop_code, hourly_cost, total_cost,
       max(planned_qty) OVER (PARTITION BY order_no) AS order_planned_qty
FROM typed_entries"""

PREPARED_PLANS_SQL = "WITH " + TYPED_PLANS_CTE + """
SELECT line_no, order_no, stage, stage_type, description, order_type, unit_cost, planned_setup, planned_run,
       effective_setup, effective_run, total_cost, scheduled_hours, status, printed_qty, start_date,
       calc_start_date, calc_end_date, finish_date, budgeted_cost
FROM typed_plans"""

DROPPED_ENTRY_LINES_SQL = "WITH " + CLEANED_ENTRIES_CTE + f"""
SELECT line_no, order_no, machine_no,
       CASE WHEN order_no IS NULL OR machine_no IS NULL THEN 'missing_key' ELSE 'bad_order_no' END AS reason
FROM cleaned_entries
WHERE order_no IS NULL OR machine_no IS NULL OR NOT {ORDER_OK.format(c='order_no')}"""


def _audit(c: str, rule: str, typed: str) -> str:
    return (f"SELECT '{c}' AS column_name, '{rule}' AS rule, count(*) FILTER (WHERE {c} IS NULL) AS null_values, "
            f"count(*) FILTER (WHERE {c} IS NOT NULL AND ({typed}) IS NULL) AS rejected FROM cleaned_entries")


RAW_VALUE_AUDIT_SQL = "WITH " + CLEANED_ENTRIES_CTE + "\n" + "\nUNION ALL\n".join([
    _audit("hours", "T1", "try_cast(replace(hours, ',', '.') AS DECIMAL(18,6))"),
    _audit("hourly_cost", "T1", "try_cast(replace(hourly_cost, ',', '.') AS DECIMAL(18,6))"),
    _audit("total_cost", "T2", "try_cast(replace(replace(total_cost, '.', ''), ',', '.') AS DECIMAL(18,6))"),
    _audit("produced_qty", "T3", "try_cast(replace(produced_qty, '.', '') AS BIGINT)"),
    _audit("planned_qty", "T4",
           "CASE WHEN try_cast(replace(replace(planned_qty, '.', ''), ',', '.') AS DECIMAL(18,6)) = "
           "floor(try_cast(replace(replace(planned_qty, '.', ''), ',', '.') AS DECIMAL(18,6))) THEN 1 END"),
    _audit("avg_output", "T5", "try_cast(replace(avg_output, '.', '') AS BIGINT)"),
    _audit("stage", "T6", "try_cast(right(stage, 3) AS BIGINT)"),
    _audit("start_ts", "T8", "try_strptime(start_ts, '%d/%m/%Y-%H:%M')"),
    _audit("end_ts", "T8", "try_strptime(end_ts, '%d/%m/%Y-%H:%M')"),
])
