"""Reference SQL (DuckDB dialect) for the reconciliation jobs: every line by itself, and the report over cleaned tables."""

from __future__ import annotations

from earnedflow.operators.allocation_sql import detail_ctes, mtd_ctes
from earnedflow.operators.typing_sql import ORDER_OK, TOKENS

LOG_TO_REPORT_RECONCILIATION_SQL = detail_ctes() + f""",
lines AS (
SELECT *, try_strptime(end_ts, '%d/%m/%Y-%H:%M') AS ended, coalesce(try_cast(right(stage, 3) AS BIGINT), 0) AS stage_no
FROM cleaned_entries)
SELECT machine, CAST(date_trunc('month', ended) AS DATE) AS month,
       CASE WHEN order_no IS NULL OR machine_no IS NULL THEN 'missing_key'
            WHEN NOT {ORDER_OK.format(c='order_no')} THEN 'bad_order_no'
            WHEN entry_type = 'Ocioso' THEN 'idle'
            WHEN stage_no <> 201 THEN 'other_stage'
            WHEN order_no NOT IN (SELECT order_no FROM completed) THEN 'no_completed_plan'
            WHEN operator IS NULL THEN 'no_operator'
            WHEN ended IS NULL THEN 'no_end_time'
            WHEN order_no NOT IN (SELECT order_no FROM detail) THEN 'no_output'
            ELSE 'reported' END AS outcome,
       count(*) AS lines, coalesce(sum(try_cast(replace(hours, ',', '.') AS DECIMAL(18,6))), 0) AS hours
FROM lines GROUP BY 1, 2, 3"""


def _normal(c: str) -> str:
    form = f"nullif(lower(trim(regexp_replace(nfc_normalize({c}), '\\s+', ' ', 'g'))), '')"
    return f"CASE WHEN {c} NOT IN ({TOKENS}) THEN {form} END AS {c}"


def _cleaned_report() -> str:
    """The report's SQL over tables that are cleaned before any other rule."""
    report = mtd_ctes()[len("WITH "):]
    for label in ("Ocioso", "Acerto", "Produção", "Concluído"):
        report = report.replace(f"'{label}'", f"'{label.lower()}'")
    last = "status = 'concluído' QUALIFY row_number() OVER (PARTITION BY order_no ORDER BY line_no DESC) = 1)"
    return f"""WITH time_entries AS (
SELECT * REPLACE ({_normal('operator')}, {_normal('entry_type')}) FROM main.time_entries
WHERE line_no IN (SELECT max(line_no) FROM main.time_entries GROUP BY entry_id)),
order_plans AS (SELECT * REPLACE ({_normal('status')}) FROM main.order_plans),
""" + report.replace("status = 'concluído')", last) + "\nSELECT * FROM mtd_shift"


CLEANED_REPORT_COMPARISON_SQL = f"""
SELECT CASE WHEN p.shift IS NULL THEN c.business_date ELSE p.business_date END AS business_date,
       CASE WHEN p.shift IS NULL THEN c.machine ELSE p.machine END AS machine, coalesce(p.shift, c.shift) AS shift,
       p.earned, c.earned AS clean_earned, p.target, c.target AS clean_target
FROM ({mtd_ctes()} SELECT * FROM mtd_shift) p FULL JOIN ({_cleaned_report()}) c
ON p.business_date = c.business_date AND p.machine IS NOT DISTINCT FROM c.machine AND p.shift = c.shift"""
