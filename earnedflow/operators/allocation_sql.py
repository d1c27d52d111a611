"""Reference SQL (DuckDB dialect) for the earned-hours detail and its rollups.

Written the plain way, as the plant's method states it: the press lines are
joined to every completed plan line (so duplicate plans duplicate lines), then
grouped, and order totals are window sums.  The tests compare the Spark jobs,
which aggregate before joining, with these queries.
"""

from __future__ import annotations

from earnedflow.operators.typing_sql import (
    TYPED_ENTRIES_BODY,
    TYPED_PLANS_BODY,
    cleaned_entries_cte,
    cleaned_plans_cte,
)


def r3(x: str) -> str:
    """Half-to-even rounding to three places, as NumPy rounds doubles."""
    return f"(round_even(({x}) * 1000.0, 0) / 1000.0)"


def detail_ctes(stage: int = 201, synced_by: str | None = None) -> str:
    """CTEs ending in ``detail``: the earned-hours detail with both shift rules' columns.

    ``synced_by`` (a timestamp literal) keeps only lines synced at or before it.
    """
    where = f"synced_at <= TIMESTAMP '{synced_by}'" if synced_by else ""
    typed = cleaned_entries_cte(where) + TYPED_ENTRIES_BODY + ",\n" + cleaned_plans_cte(where) + TYPED_PLANS_BODY
    return "WITH " + typed + f""",
press AS (
SELECT * FROM typed_entries
WHERE stage = {stage} AND entry_type IS DISTINCT FROM 'Ocioso' AND operator IS NOT NULL AND end_ts IS NOT NULL),
completed AS (
SELECT order_no, planned_setup, planned_run FROM typed_plans WHERE stage = {stage} AND status = 'Concluído'),
joined AS (
SELECT p.*, c.planned_setup, c.planned_run FROM press p JOIN completed c USING (order_no)),
order_qty AS (
SELECT order_no, max(planned_qty) AS order_planned_qty FROM typed_entries GROUP BY order_no),
groups AS (
SELECT order_no, operator, CAST(end_ts AS DATE) AS calc_date,
       arg_min(machine, line_no) FILTER (WHERE machine IS NOT NULL) AS machine,
       max(start_ts) AS start_ts, max(end_ts) AS end_ts,
       CAST(max(planned_setup) AS DOUBLE) AS planned_setup, CAST(max(planned_run) AS DOUBLE) AS planned_run,
       max(produced_qty) AS produced_qty,
       coalesce(sum(CASE WHEN entry_type = 'Acerto' THEN hours END), 0) AS setup_dec,
       coalesce(sum(CASE WHEN entry_type = 'Produção' THEN hours END), 0) AS run_dec
FROM joined GROUP BY 1, 2, 3),
totals AS (
SELECT g.*, q.order_planned_qty,
       coalesce(sum(produced_qty) OVER o, 0) AS order_produced_qty,
       count(*) OVER o AS n,
       CAST(sum(setup_dec) OVER o AS DOUBLE) AS s_total, CAST(sum(run_dec) OVER o AS DOUBLE) AS r_total,
       CAST(sum(CAST({r3('CAST(setup_dec AS DOUBLE)')} AS DECIMAL(30, 3))) OVER o AS DOUBLE) AS s_rounded,
       CAST(sum(CAST({r3('CAST(run_dec AS DOUBLE)')} AS DECIMAL(30, 3))) OVER o AS DOUBLE) AS r_rounded,
       CAST(setup_dec AS DOUBLE) AS a_setup, CAST(run_dec AS DOUBLE) AS a_run
FROM groups g LEFT JOIN order_qty q USING (order_no)
WINDOW o AS (PARTITION BY order_no)),
capped AS (
SELECT *, CASE WHEN order_planned_qty IS NOT NULL
               THEN least(CAST(order_produced_qty AS DOUBLE), order_planned_qty * CAST(1.10 AS DOUBLE)) END AS cq
FROM totals),
adjusted AS (
SELECT *, (cq * planned_run) / nullif(CAST(order_planned_qty AS DOUBLE), 0) AS adj FROM capped),
earned AS (
SELECT *,
       CASE WHEN n < 2 THEN planned_setup ELSE (planned_setup / nullif(s_total, 0)) * a_setup END AS es,
       CASE WHEN n < 2 THEN adj ELSE (adj / nullif(r_total, 0)) * a_run END AS er
FROM adjusted),
rounded AS (
SELECT order_no, operator, calc_date, machine, start_ts, end_ts,
       {r3('planned_setup')} AS planned_setup, {r3('planned_run')} AS planned_run,
       order_planned_qty, produced_qty,
       {r3('a_setup')} AS actual_setup, {r3('a_run')} AS actual_run,
       order_produced_qty, {r3('cq')} AS capped_qty, {r3('adj')} AS adjusted_run,
       {r3('es')} AS earned_setup, {r3('er')} AS earned_run, s_rounded, r_rounded
FROM earned),
targets AS (
SELECT *, coalesce(earned_setup, 0) + coalesce(earned_run, 0) AS et,
       planned_setup * (actual_setup / nullif(s_rounded, 0)) AS ts,
       planned_run * (actual_run / nullif(r_rounded, 0)) AS tr
FROM rounded),
detail AS (
SELECT order_no, operator, calc_date, machine, start_ts, end_ts, planned_setup, planned_run,
       order_planned_qty, produced_qty, actual_setup, actual_run, order_produced_qty, capped_qty,
       adjusted_run, earned_setup, earned_run, {r3('et')} AS earned_total,
       {r3('ts')} AS target_setup, {r3('tr')} AS target_run, {r3('ts + tr')} AS target_total,
       CASE WHEN hour(end_ts) * 60 + minute(end_ts) < 395 THEN CAST(end_ts AS DATE) - 1
            ELSE CAST(end_ts AS DATE) END AS business_date,
       CASE WHEN hour(end_ts) >= 22 THEN (hour(end_ts) * 60 + minute(end_ts) - 1320) * 1.0
            WHEN hour(end_ts) >= 14 THEN (hour(end_ts) * 60 + minute(end_ts) - 840) * 1.0
            WHEN hour(end_ts) >= 6 THEN (hour(end_ts) * 60 + minute(end_ts) - 360) * 1.0
            ELSE 0.0 END AS minutes_since_boundary,
       CASE WHEN start_ts IS NULL THEN 'Sem Registro'
            WHEN hour(start_ts) >= 6 AND hour(start_ts) < 14 THEN '1 Turno'
            WHEN hour(start_ts) >= 14 AND hour(start_ts) < 22 THEN '2 Turno'
            ELSE '3 Turno' END AS shift,
       CAST(epoch(end_ts) - epoch(start_ts) AS DOUBLE) / 60.0 AS duration_minutes,
       CASE WHEN CAST(epoch(end_ts) - epoch(start_ts) AS DOUBLE) / 60.0 <= 30 THEN
            CASE WHEN hour(start_ts) < 6 THEN '3 Turno' WHEN hour(start_ts) < 14 THEN '1 Turno'
                 WHEN hour(start_ts) < 22 THEN '2 Turno' ELSE 'Sem Registro' END
            ELSE 'Sem Registro' END AS short_run_shift
FROM targets
WHERE order_produced_qty > 0)"""


EARNED_DETAIL_SQL = detail_ctes() + """
SELECT order_no, operator, calc_date, machine, start_ts, end_ts, planned_setup, planned_run,
       order_planned_qty, produced_qty, actual_setup, actual_run, order_produced_qty, capped_qty,
       adjusted_run, earned_setup, earned_run, earned_total, target_setup, target_run, target_total,
       business_date, minutes_since_boundary, shift
FROM detail"""

EARNED_DETAIL_SHORT_RUNS_SQL = detail_ctes() + """
SELECT order_no, operator, calc_date, machine, actual_setup, actual_run, capped_qty, adjusted_run,
       earned_setup, earned_run, earned_total, target_setup, target_run, target_total, business_date,
       duration_minutes, short_run_shift AS shift
FROM detail"""

EARNED_DETAIL_FOR_STAGE_301_SQL = detail_ctes(301) + """
SELECT order_no, operator, calc_date, machine, earned_setup, earned_run, earned_total, target_setup,
       target_run, target_total, business_date, shift
FROM detail"""

_SUMS = """coalesce(sum(earned_total), 0) AS earned_total, coalesce(sum(target_total), 0) AS target_total,
       coalesce(sum(earned_run), 0) AS earned_run, coalesce(sum(earned_setup), 0) AS earned_setup,
       coalesce(sum(target_run), 0) AS target_run, coalesce(sum(target_setup), 0) AS target_setup,
       coalesce(sum(planned_setup), 0) AS planned_setup, coalesce(sum(adjusted_run), 0) AS adjusted_run"""


def daily_ctes(synced_by: str | None = None) -> str:
    """CTEs adding ``daily_shift`` and ``daily_operator`` to the detail CTEs."""
    return detail_ctes(synced_by=synced_by) + f""",
daily_shift AS (
SELECT shift, business_date, machine, {_SUMS} FROM detail GROUP BY 1, 2, 3),
daily_operator AS (
SELECT operator, business_date, machine, {_SUMS} FROM detail GROUP BY 1, 2, 3)"""


DAILY_BY_SHIFT_SQL = daily_ctes() + "\nSELECT * FROM daily_shift"
DAILY_BY_OPERATOR_SQL = daily_ctes() + "\nSELECT * FROM daily_operator"


def mtd_ctes(synced_by: str | None = None) -> str:
    """CTEs adding ``mtd_shift``, ``mtd_machine`` and ``mtd_operator``."""
    return daily_ctes(synced_by) + """,
mtd_shift AS (
SELECT business_date, machine,
       earned, sum(earned) OVER w AS earned_mtd, target, sum(target) OVER w AS target_mtd, shift
FROM (SELECT machine, shift, business_date, date_trunc('month', business_date) AS month,
             sum(earned_total) AS earned, sum(target_total) AS target
      FROM daily_shift GROUP BY 1, 2, 3, 4)
WINDOW w AS (PARTITION BY machine, shift, month ORDER BY business_date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
mtd_machine AS (
SELECT business_date, machine,
       earned, sum(earned) OVER w AS earned_mtd, target, sum(target) OVER w AS target_mtd
FROM (SELECT machine, business_date, date_trunc('month', business_date) AS month,
             sum(earned_total) AS earned, sum(target_total) AS target
      FROM daily_operator GROUP BY 1, 2, 3)
WINDOW w AS (PARTITION BY machine, month ORDER BY business_date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
mtd_operator AS (
SELECT operator, business_date,
       earned, sum(earned) OVER w AS earned_mtd, target, sum(target) OVER w AS target_mtd
FROM (SELECT operator, business_date, date_trunc('month', business_date) AS month,
             sum(earned_total) AS earned, sum(target_total) AS target
      FROM daily_operator GROUP BY 1, 2, 3)
WINDOW w AS (PARTITION BY operator, month ORDER BY business_date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"""


MTD_BY_SHIFT_SQL = mtd_ctes() + "\nSELECT * FROM mtd_shift"
MTD_BY_MACHINE_SQL = mtd_ctes() + "\nSELECT * FROM mtd_machine"
MTD_BY_OPERATOR_SQL = mtd_ctes() + "\nSELECT * FROM mtd_operator"

KPI_SERIES_JANUARY_FIRST_SHIFT_SQL = mtd_ctes() + """
SELECT strftime(business_date, '%Y-%m-%dT00:00:00') AS data_conclusao, earned AS ho_diaria_realizada,
       earned_mtd AS ho_acumulada, target AS ho_meta_diaria, target_mtd AS ho_meta_acumulada
FROM mtd_shift WHERE month(business_date) = 1 AND shift = '1 Turno'
ORDER BY business_date"""

MONTHLY_TOTALS_BY_MACHINE_SQL = mtd_ctes() + """
SELECT machine, CAST(date_trunc('month', business_date) AS DATE) AS month, sum(earned) AS earned,
       sum(target) AS target, sum(earned) / nullif(sum(target), 0) AS ratio, count(*) AS days
FROM mtd_machine GROUP BY 1, 2"""

PLANT_DAILY_TOTALS_SQL = daily_ctes() + """
SELECT business_date, shift, sum(earned_total) AS earned, sum(target_total) AS target,
       count(DISTINCT machine) AS machines
FROM daily_shift GROUP BY 1, 2
UNION ALL
SELECT business_date, NULL AS shift, sum(earned_total), sum(target_total), count(DISTINCT machine)
FROM daily_shift GROUP BY 1"""

OPERATOR_MONTH_RANKING_SQL = detail_ctes() + f"""
SELECT month, operator, earned, target, CAST(dense_rank() OVER (PARTITION BY month ORDER BY {r3('earned')} DESC) AS INTEGER) AS rank
FROM (SELECT CAST(date_trunc('month', business_date) AS DATE) AS month, operator,
             coalesce(sum(earned_total), 0) AS earned, coalesce(sum(target_total), 0) AS target
      FROM detail GROUP BY 1, 2)"""

ORDER_CREDIT_SUMMARY_SQL = detail_ctes() + """
SELECT order_no, count(*) AS groups, count(DISTINCT operator) AS operators,
       max(order_planned_qty) AS order_planned_qty, max(order_produced_qty) AS order_produced_qty,
       max(capped_qty) AS capped_qty, max(adjusted_run) AS adjusted_run,
       coalesce(sum(actual_setup + actual_run), 0) AS actual_hours,
       coalesce(sum(earned_total), 0) AS earned, coalesce(sum(target_total), 0) AS target,
       min(business_date) AS first_date, max(business_date) AS last_date
FROM detail GROUP BY order_no"""

OVER_CAP_ORDERS_SQL = detail_ctes() + """
SELECT order_no, order_planned_qty, order_produced_qty, capped_qty, order_produced_qty - capped_qty AS excess_qty,
       100.0 * (CAST(order_produced_qty AS DOUBLE) / order_planned_qty - 1) AS excess_pct
FROM (SELECT order_no, max(order_planned_qty) AS order_planned_qty, max(order_produced_qty) AS order_produced_qty,
             max(capped_qty) AS capped_qty FROM detail GROUP BY order_no)
WHERE order_planned_qty IS NOT NULL AND order_produced_qty > order_planned_qty * CAST(1.10 AS DOUBLE)"""

REPORT_AS_OF_APRIL_SQL = mtd_ctes("2024-04-01 00:00:00") + "\nSELECT * FROM mtd_shift"

PUBLISH_OVERWRITE_SQL = mtd_ctes() + """
SELECT CAST(business_date AS TIMESTAMP) AS business_date, machine, earned, earned_mtd, target, target_mtd, shift
FROM mtd_shift"""

PUBLISH_MONTH_PARTITIONS_SQL = mtd_ctes() + """
SELECT CAST(date_trunc('month', business_date) AS DATE) AS month, * FROM mtd_shift"""


def _as_of(t: str, before: str) -> str:
    """The report as of ``t``, for days before the date of ``before``."""
    return "(" + mtd_ctes(t) + f"\nSELECT * FROM mtd_shift WHERE business_date < CAST(TIMESTAMP '{before}' AS DATE))"


REPORT_CHANGES_APRIL_TO_MAY_SQL = f"""
SELECT coalesce(o.business_date, n.business_date) AS business_date,
       CASE WHEN o.business_date IS NOT NULL THEN o.machine ELSE n.machine END AS machine,
       coalesce(o.shift, n.shift) AS shift,
       o.earned AS earned_before, n.earned AS earned_after, o.target AS target_before, n.target AS target_after
FROM {_as_of('2024-04-01 00:00:00', '2024-04-01 00:00:00')} o
FULL OUTER JOIN {_as_of('2024-05-01 00:00:00', '2024-04-01 00:00:00')} n
  ON o.business_date = n.business_date AND o.machine IS NOT DISTINCT FROM n.machine AND o.shift = n.shift
WHERE o.business_date IS NULL OR n.business_date IS NULL
   OR abs(o.earned - n.earned) > 0.0005 OR abs(o.target - n.target) > 0.0005"""
