"""Approximate aggregates against exact counts, and the planning analytics."""

from __future__ import annotations

from pyspark.sql import functions as F

from earnedflow.functions import timeofday as D
from earnedflow.operators import quality
from earnedflow.plans import batch
from earnedflow.plans.inputs import load_inputs


def test_approx_distinct_operators_within_tolerance(spark, medium_dir):
    typed = load_inputs(spark, medium_dir).entries
    approx = {(r.machine, r.month): r.operators for r in quality.approx_distinct_operators(typed).collect()}
    rows = typed.filter(F.col("operator").isNotNull() & F.col("machine").isNotNull() & F.col("end_ts").isNotNull())
    exact = rows.groupBy("machine", D.month_start("end_ts").alias("month")).agg(
        F.count_distinct("operator").alias("n")).collect()
    assert len(exact) == len(approx)
    for r in exact:
        got = approx[(r.machine, r.month)]
        assert abs(got - r.n) <= (1 if r.n < 20 else 0.05 * r.n)


def test_approx_quantiles_within_rank_tolerance(spark, small_dir):
    typed = load_inputs(spark, small_dir).entries
    got = quality.approx_duration_quantiles(typed).collect()
    rows = typed.filter(F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull() & F.col("machine").isNotNull())
    values = {}
    for r in rows.select("machine", "entry_type", D.duration_minutes("start_ts", "end_ts").alias("m")).collect():
        values.setdefault((r.machine, r.entry_type), []).append(r.m)
    for r in got:
        v = sorted(values[(r.machine, r.entry_type)])
        assert r.lines == len(v)
        for q, x in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for y in v if y < x)
            hi = sum(1 for y in v if y <= x)
            target = q * len(v)
            assert lo - 0.01 * len(v) - 1 <= target <= hi + 0.01 * len(v) + 1


def test_forecast_extends_month_to_date(spark, small_dir):
    rows = batch.earned_hours_forecast(spark, small_dir).collect()
    assert rows
    for r in rows:
        assert r.days_left >= 0
        assert r.forecast_earned >= r.earned_mtd - 1e-9
        if r.days_left == 0:
            assert abs(r.forecast_earned - r.earned_mtd) < 1e-9


def test_setup_model_reports_held_out_accuracy(spark, medium_dir):
    m = {(r.predictor, r.metric): r for r in batch.setup_hours_model(spark, medium_dir).collect()}
    assert set(m) == {(p, k) for p in ("model", "planned_setup") for k in ("rmse", "mae", "r2")}
    assert m[("model", "rmse")].held_out_rows > 0 and m[("model", "rmse")].train_rows > m[("model", "rmse")].held_out_rows
    assert m[("model", "rmse")].value <= m[("planned_setup", "rmse")].value * 1.5
