"""Laws the earned-hours tables keep, plan shape checks, and layout independence."""

from __future__ import annotations

from earnedflow.operators import rollups
from earnedflow.plans import batch, reports
from earnedflow.plans.inputs import load_inputs


def test_consistency_checks_are_all_zero(spark, medium_dir):
    got = {r.check: r.violations for r in batch.report_consistency_check(spark, medium_dir).collect()}
    assert got == {"mtd_month_end": 0, "shift_vs_operator": 0, "cap": 0, "run_shares": 0}


def test_report_does_not_depend_on_partitioning(spark, small_dir):
    inputs = load_inputs(spark, small_dir)
    a = sorted(tuple(r) for r in reports.mtd_shift(inputs).collect())
    shuffled = type(inputs)(inputs.raw_entries.repartition(5), inputs.raw_plans.repartition(3), inputs.rules)
    b = sorted(tuple(r) for r in reports.mtd_shift(shuffled).collect())
    assert a == b


def test_shift_and_operator_rollups_have_equal_totals(spark, small_dir):
    inputs = load_inputs(spark, small_dir)
    s = rollups.daily_by_shift(reports.detail(inputs)).agg({"earned_total": "sum"}).first()[0]
    o = rollups.daily_by_operator(reports.short_run_detail(inputs)).agg({"earned_total": "sum"}).first()[0]
    assert abs(s - o) < 1e-6


def _plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(df):
    """The columns that each scan of the final plan reads, after the query ran; a reused shuffle reads nothing again."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    found, todo = [], [plan]
    while todo:
        node = todo.pop()
        kind = node.getClass().getSimpleName()
        if kind == "FileSourceScanExec":
            found.append(set(node.requiredSchema().fieldNames()))
        if kind == "AdaptiveSparkPlanExec":
            todo.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            todo.append(node.plan())
        elif kind != "ReusedExchangeExec":
            todo += [node.children().apply(i) for i in range(node.children().size())]
    return found


def test_report_plan_has_no_python_and_reads_the_log_once(spark, small_dir):
    report = batch.mtd_by_shift(spark, small_dir)
    assert len([columns for columns in _scans(report) if "operator" in columns]) == 1
    plan = _plan_text(report)
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_read_only_the_columns_that_a_job_needs(spark, small_dir):
    needed = {"order_no", "machine_no", "machine", "end_ts", "entry_type", "hours"}
    # typing fails on a value that it can't read in any of these, whoever asks
    checked = {"planned_qty", "produced_qty", "hourly_cost", "total_cost"}
    assert _scans(batch.hours_by_entry_type_daily(spark, small_dir)) == [needed | checked]
    assert _scans(batch.dropped_entry_lines(spark, small_dir)) == [{"line_no", "order_no", "machine_no"}]


def test_report_plans_never_funnel_into_one_partition(spark, small_dir):
    for job in (batch.prepare_entries, batch.earned_detail, batch.daily_by_shift, batch.mtd_by_shift,
                batch.mtd_by_machine, batch.operator_month_ranking, batch.top_orders_by_hours,
                batch.conflicting_entry_versions, batch.label_variants):
        assert "SinglePartition" not in _plan_text(job(spark, small_dir)), job.__name__


def test_results_do_not_depend_on_the_session_time_zone(spark, medium_dir):
    jobs = (batch.earned_detail_short_runs, batch.mtd_by_shift, batch.hours_interval_mismatch, batch.late_arrivals,
            batch.tag_entries_with_shift)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = [sorted(map(tuple, job(spark, medium_dir).collect()), key=repr) for job in jobs]
        # New York skipped 02:00-03:00 on 2024-03-10; zone-less plant times must not move
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        local = [sorted(map(tuple, job(spark, medium_dir).collect()), key=repr) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    for job, a, b in zip(jobs, utc, local):
        assert a == b, job.__name__


def test_results_do_not_depend_on_ansi_mode(spark, small_dir):
    jobs = (batch.prepare_entries, batch.earned_detail, batch.mtd_by_shift, batch.raw_value_audit)
    ansi = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        on = [sorted(map(tuple, job(spark, small_dir).collect()), key=repr) for job in jobs]
        spark.conf.set("spark.sql.ansi.enabled", "false")
        off = [sorted(map(tuple, job(spark, small_dir).collect()), key=repr) for job in jobs]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", ansi)
    for job, a, b in zip(jobs, on, off):
        assert a == b, job.__name__
