"""Each job against its DuckDB reference query, on the small and the medium tables and the odd copy."""

from __future__ import annotations

import os

import pytest

from earnedflow.operators import allocation_sql as A
from earnedflow.operators import intervals_sql as I
from earnedflow.operators import orders_sql as O
from earnedflow.operators import quality_sql as Q
from earnedflow.operators import reconciliation_sql as R
from earnedflow.operators import typing_sql as TS
from earnedflow.plans import batch
from tests.oracle import compare

CASES = [
    ("prepare_entries", batch.prepare_entries, TS.PREPARED_ENTRIES_SQL, ["line_no"]),
    ("prepare_plans", batch.prepare_plans, TS.PREPARED_PLANS_SQL, ["line_no"]),
    ("dropped_entry_lines", batch.dropped_entry_lines, TS.DROPPED_ENTRY_LINES_SQL, ["line_no"]),
    ("raw_value_audit", batch.raw_value_audit, TS.RAW_VALUE_AUDIT_SQL, ["column_name"]),
    ("earned_detail", batch.earned_detail, A.EARNED_DETAIL_SQL, ["order_no", "operator", "calc_date"]),
    ("earned_detail_short_runs", batch.earned_detail_short_runs, A.EARNED_DETAIL_SHORT_RUNS_SQL,
     ["order_no", "operator", "calc_date"]),
    ("earned_detail_for_stage", batch.earned_detail_for_stage, A.EARNED_DETAIL_FOR_STAGE_301_SQL,
     ["order_no", "operator", "calc_date"]),
    ("daily_by_shift", batch.daily_by_shift, A.DAILY_BY_SHIFT_SQL, ["shift", "business_date", "machine"]),
    ("daily_by_operator", batch.daily_by_operator, A.DAILY_BY_OPERATOR_SQL, ["operator", "business_date", "machine"]),
    ("mtd_by_shift", batch.mtd_by_shift, A.MTD_BY_SHIFT_SQL, ["business_date", "machine", "shift"]),
    ("mtd_by_machine", batch.mtd_by_machine, A.MTD_BY_MACHINE_SQL, ["business_date", "machine"]),
    ("mtd_by_operator", batch.mtd_by_operator, A.MTD_BY_OPERATOR_SQL, ["operator", "business_date"]),
    ("refresh_report", batch.refresh_report, A.MTD_BY_SHIFT_SQL, ["business_date", "machine", "shift"]),
    ("refresh_operator_report", batch.refresh_operator_report, A.MTD_BY_MACHINE_SQL, ["business_date", "machine"]),
    ("monthly_totals_by_machine", batch.monthly_totals_by_machine, A.MONTHLY_TOTALS_BY_MACHINE_SQL,
     ["machine", "month"]),
    ("plant_daily_totals", batch.plant_daily_totals, A.PLANT_DAILY_TOTALS_SQL, ["business_date", "shift"]),
    ("operator_month_ranking", batch.operator_month_ranking, A.OPERATOR_MONTH_RANKING_SQL, ["month", "operator"]),
    ("order_credit_summary", batch.order_credit_summary, A.ORDER_CREDIT_SUMMARY_SQL, ["order_no"]),
    ("over_cap_orders", batch.over_cap_orders, A.OVER_CAP_ORDERS_SQL, ["order_no"]),
    ("order_shift_allocation_audit", batch.order_shift_allocation_audit, O.ORDER_SHIFT_ALLOCATION_SQL,
     ["order_no", "month", "machine", "shift", "operator"]),
    ("order_cost_variance", batch.order_cost_variance, O.ORDER_COST_VARIANCE_SQL, ["order_no"]),
    ("schedule_adherence", batch.schedule_adherence, O.SCHEDULE_ADHERENCE_SQL, ["order_no", "stage"]),
    ("open_work_queue", batch.open_work_queue, O.OPEN_WORK_QUEUE_SQL, ["order_no", "stage"]),
    ("report_as_of", batch.report_as_of, A.REPORT_AS_OF_APRIL_SQL, ["business_date", "machine", "shift"]),
    ("report_changes_between", batch.report_changes_between, A.REPORT_CHANGES_APRIL_TO_MAY_SQL,
     ["business_date", "machine", "shift"]),
    ("publish_overwrite", batch.publish_overwrite, A.PUBLISH_OVERWRITE_SQL, ["business_date", "machine", "shift"]),
    ("publish_month_partitions", batch.publish_month_partitions, A.PUBLISH_MONTH_PARTITIONS_SQL,
     ["business_date", "machine", "shift"]),
    ("dedupe_time_entries", batch.dedupe_time_entries, Q.DEDUPE_TIME_ENTRIES_SQL, ["line_no"]),
    ("conflicting_entry_versions", batch.conflicting_entry_versions, Q.CONFLICTING_ENTRY_VERSIONS_SQL, ["entry_id"]),
    ("distinct_operators", batch.distinct_operators, Q.DISTINCT_OPERATORS_SQL, ["operator"]),
    ("hours_interval_mismatch", batch.hours_interval_mismatch, Q.HOURS_INTERVAL_MISMATCH_SQL, ["line_no"]),
    ("late_arrivals", batch.late_arrivals, Q.LATE_ARRIVALS_SQL, ["machine", "month"]),
    ("duplicate_press_plans", batch.duplicate_press_plans, Q.DUPLICATE_PRESS_PLANS_SQL, ["order_no"]),
    ("orders_without_plan", batch.orders_without_plan, Q.ORDERS_WITHOUT_PLAN_SQL, ["order_no"]),
    ("plans_without_entries", batch.plans_without_entries, Q.PLANS_WITHOUT_ENTRIES_SQL, ["order_no"]),
    ("stage_hours_by_order", batch.stage_hours_by_order, Q.STAGE_HOURS_BY_ORDER_SQL, ["order_no", "stage"]),
    ("tag_entries_with_shift", batch.tag_entries_with_shift, Q.TAG_ENTRIES_WITH_SHIFT_SQL, ["line_no"]),
    ("top_orders_by_hours", batch.top_orders_by_hours, Q.TOP_ORDERS_BY_HOURS_SQL, ["order_no"]),
    ("operator_machine_hours", batch.operator_machine_hours, Q.OPERATOR_MACHINE_HOURS_SQL,
     ["operator", "machine", "month"]),
    ("idle_hours_by_stop_code", batch.idle_hours_by_stop_code, Q.IDLE_HOURS_BY_STOP_CODE_SQL,
     ["machine", "month", "stop_code"]),
    ("hours_by_entry_type_daily", batch.hours_by_entry_type_daily, Q.HOURS_BY_ENTRY_TYPE_DAILY_SQL,
     ["machine", "business_date", "entry_type"]),
    ("label_variants", batch.label_variants, Q.LABEL_VARIANTS_SQL, ["column_name", "value"]),
    ("machine_utilization_daily", batch.machine_utilization_daily, Q.MACHINE_UTILIZATION_DAILY_SQL,
     ["machine", "business_date"]),
    ("operator_double_booking", batch.operator_double_booking, I.OPERATOR_DOUBLE_BOOKING_SQL, ["operator_no", "work_date"]),
    ("order_waiting_time", batch.order_waiting_time, I.ORDER_WAITING_TIME_SQL, ["order_no"]),
    ("repeated_setups", batch.repeated_setups, I.REPEATED_SETUPS_SQL, ["order_no", "stage"]),
    ("log_to_report_reconciliation", batch.log_to_report_reconciliation, R.LOG_TO_REPORT_RECONCILIATION_SQL,
     ["machine", "month", "outcome"]),
    ("cleaned_report_comparison", batch.cleaned_report_comparison, R.CLEANED_REPORT_COMPARISON_SQL,
     ["business_date", "machine", "shift"]),
]


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def folder(request):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    path = os.path.join(root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(root.rstrip("/")), request.param)
    return path


@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, folder, name, job, sql, keys):
    compare(job(spark, folder), folder, sql, keys, tol=1e-6)
