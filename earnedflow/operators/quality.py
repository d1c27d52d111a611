"""Data-quality and reconciliation jobs over the log and the plan.

They find what would silently change the report: repeated or edited lines,
lines typing drops, hours that disagree with their interval, label variants,
late arrivals, orders and plans that do not meet.  Every job that joins aggregates
before it does, so a hot order or a large group of copies is collapsed by
map-side partial aggregation before any shuffle.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from earnedflow.config import DEFAULT_RULES, PlantRules
from earnedflow.functions import timeofday as D
from earnedflow.functions.numeric import round_half_even
from earnedflow.operators.skew import first_rows
from earnedflow.schemas import ENTRY_COLUMNS


def _working(rules: PlantRules):
    return F.col("entry_type").isin(rules.setup_type, rules.run_type)


def _hours_sum(c="hours"):
    return F.coalesce(F.sum(c), F.lit(0)).cast("double")


def content_digest() -> Column:
    """A SHA-256 digest of a log line's 18 text fields; their lengths keep the fields apart, and nulls have none."""
    fields = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("n")) for c in ENTRY_COLUMNS]
    return F.unhex(F.sha2(F.concat(*fields), 256))


def dedupe_time_entries(raw: DataFrame) -> DataFrame:
    """One line per group of exact repeats (all 18 text fields equal, nulls equal).

    Keeps the group's line with the smallest line_no, and ``copies``.  Most lines have no repeats, so
    they are shuffled as they are: grouping them before the shuffle would write most of the log to disk once more.
    """
    group = Window.partitionBy(*ENTRY_COLUMNS).orderBy("line_no")
    copies = F.count(F.lit(1)).over(group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    out = first_rows(raw.withColumn("copies", copies), ENTRY_COLUMNS, F.asc("line_no"))
    return out.select("line_no", "synced_at", *ENTRY_COLUMNS, "copies")


def conflicting_entry_versions(raw: DataFrame) -> DataFrame:
    """Entry ids whose lines carry two or more different contents of the 18 text fields."""
    contents = raw.groupBy("entry_id", content_digest().alias("content")).agg(
        F.count(F.lit(1)).alias("n"), F.min("line_no").alias("lo"), F.max("line_no").alias("hi")
    )
    per_id = contents.groupBy("entry_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("n").alias("lines"),
        F.min("lo").alias("first_line"),
        F.max("hi").alias("last_line"),
    )
    return per_id.filter(F.col("versions") >= 2)


def distinct_operators(cleaned: DataFrame) -> DataFrame:
    """Distinct exact operator names (null once) with their line counts."""
    return cleaned.groupBy("operator").agg(F.count(F.lit(1)).alias("line_count"))


def hours_interval_mismatch(typed: DataFrame, tolerance_hours: float = 0.02) -> DataFrame:
    """Lines whose recorded hours differ from end minus start by more than the tolerance.

    The comparison is exact: hours x 3600 (a decimal) against whole seconds.
    """
    rows = typed.filter(F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull() & F.col("hours").isNotNull())
    seconds = D.seconds_between("start_ts", "end_ts")
    gap_seconds = F.col("hours") * F.lit(3600) - seconds
    interval = seconds.cast("double") / F.lit(3600.0)
    return rows.filter(F.abs(gap_seconds) > F.lit(round(tolerance_hours * 3600, 6))).select(
        "line_no", "order_no", "machine",
        F.col("hours").cast("double").alias("hours"),
        interval.alias("interval_hours"),
        (F.col("hours").cast("double") - interval).alias("gap"),
    )


def late_arrivals(typed: DataFrame, late_after_hours: int = 48) -> DataFrame:
    """Per machine and month of work: lines, late lines, lines synced after the month, largest lag."""
    rows = typed.filter(F.col("end_ts").isNotNull() & F.col("machine").isNotNull())
    lag_seconds = D.seconds_between("end_ts", "synced_at").cast("double")
    month = D.month_start("end_ts")
    next_month = F.add_months(month, 1).cast("timestamp_ntz")
    return rows.groupBy("machine", month.alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("synced_at") > F.col("end_ts") + F.make_dt_interval(F.lit(0), F.lit(late_after_hours)))
        .alias("late_lines"),
        F.count_if(F.col("synced_at") >= next_month).alias("after_month"),
        F.max(lag_seconds / F.lit(3600.0)).alias("max_lag_hours"),
    )


def _completed(typed_plans: DataFrame, stage: int, rules: PlantRules) -> DataFrame:
    return typed_plans.filter((F.col("stage") == F.lit(stage)) & (F.col("status") == F.lit(rules.completed_status)))


def duplicate_press_plans(typed_plans: DataFrame, rules: PlantRules = DEFAULT_RULES) -> DataFrame:
    """Orders with two or more completed press plans, with the spread of their planned hours."""
    out = _completed(typed_plans, rules.press_stage, rules).groupBy("order_no").agg(
        F.count(F.lit(1)).alias("plans"),
        F.min("planned_setup").cast("double").alias("min_setup"),
        F.max("planned_setup").cast("double").alias("max_setup"),
        F.min("planned_run").cast("double").alias("min_run"),
        F.max("planned_run").cast("double").alias("max_run"),
    )
    return out.filter(F.col("plans") >= 2)


def orders_without_plan(typed: DataFrame, typed_plans: DataFrame, rules: PlantRules = DEFAULT_RULES) -> DataFrame:
    """Press orders with logged work but no completed press plan, with the latest plan status."""
    s = rules.press_stage
    work = typed.filter((F.col("stage") == F.lit(s)) & ~F.col("entry_type").eqNullSafe(F.lit(rules.idle_type)))
    per_order = work.groupBy("order_no").agg(F.count(F.lit(1)).alias("lines"), _hours_sum().alias("hours"))
    completed = _completed(typed_plans, s, rules).select("order_no").distinct()
    latest = (
        typed_plans.filter(F.col("stage") == F.lit(s))
        .groupBy("order_no")
        .agg(F.max(F.struct("line_no", "status"))["status"].alias("plan_status"))
    )
    return per_order.join(completed, "order_no", "left_anti").join(latest, "order_no", "left").select(
        "order_no", "lines", "hours", "plan_status"
    )


def plans_without_entries(typed: DataFrame, typed_plans: DataFrame, rules: PlantRules = DEFAULT_RULES) -> DataFrame:
    """Completed press plans whose order has no logged press line at all."""
    s = rules.press_stage
    logged = typed.filter(F.col("stage") == F.lit(s)).select("order_no").distinct()
    plans = _completed(typed_plans, s, rules).groupBy("order_no").agg(
        F.max("planned_setup").cast("double").alias("planned_setup"),
        F.max("planned_run").cast("double").alias("planned_run"),
    )
    return plans.join(logged, "order_no", "left_anti")


def stage_hours_by_order(typed: DataFrame, typed_plans: DataFrame, rules: PlantRules = DEFAULT_RULES) -> DataFrame:
    """Per order and stage with entries: logged setup and run hours against the completed plan's hours."""
    t = F.col("entry_type")
    actual = typed.groupBy("order_no", "stage").agg(
        _hours_sum(F.when(t == F.lit(rules.setup_type), F.col("hours"))).alias("actual_setup"),
        _hours_sum(F.when(t == F.lit(rules.run_type), F.col("hours"))).alias("actual_run"),
    )
    planned = (
        typed_plans.filter(F.col("status") == F.lit(rules.completed_status))
        .groupBy("order_no", "stage")
        .agg(
            F.max("planned_setup").cast("double").alias("planned_setup"),
            F.max("planned_run").cast("double").alias("planned_run"),
        )
    )
    return actual.join(planned, ["order_no", "stage"], "left").select(
        "order_no", "stage", "actual_setup", "actual_run", "planned_setup", "planned_run"
    )


def tag_entries_with_shift(typed: DataFrame, rules: PlantRules = DEFAULT_RULES) -> DataFrame:
    """Calendar date, business date, shift and minutes since shift start for every typed line."""
    return typed.select(
        "line_no",
        D.calendar_date("end_ts").alias("calc_date"),
        D.business_date("end_ts", rules).alias("business_date"),
        D.shift_by_start("start_ts", rules).alias("shift"),
        D.minutes_since_boundary("end_ts", rules).alias("minutes_since_boundary"),
    )


def top_orders_by_hours(typed: DataFrame, k: int = 20, rules: PlantRules = DEFAULT_RULES) -> DataFrame:
    """Orders whose working hours rank among the k largest; ties with the k-th are kept.

    The k-th value comes from a distributed top-k (each task keeps its best k),
    and a one-row broadcast threshold filters the per-order totals, so no
    global sort or single-partition window is needed.
    """
    per_order = typed.filter(_working(rules)).groupBy("order_no").agg(
        F.sum("hours").cast("double").alias("hours"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("stage").alias("stages"),
    )
    ranked = per_order.filter(F.col("hours").isNotNull())
    threshold = ranked.select("hours").orderBy(F.desc("hours")).limit(k).agg(F.min("hours").alias("__kth"))
    return ranked.join(F.broadcast(threshold), F.col("hours") >= F.col("__kth"), "inner").drop("__kth")


def operator_machine_hours(typed: DataFrame, rules: PlantRules = DEFAULT_RULES) -> DataFrame:
    """Working hours, lines and distinct orders per operator, machine and month."""
    rows = typed.filter(_working(rules) & F.col("operator").isNotNull() & F.col("end_ts").isNotNull())
    return rows.groupBy("operator", "machine", D.month_start("end_ts").alias("month")).agg(
        _hours_sum().alias("hours"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_no").alias("orders"),
    )


def idle_hours_by_stop_code(typed: DataFrame, rules: PlantRules = DEFAULT_RULES) -> DataFrame:
    """Idle hours and stops per machine, month and stop code, with the code's share of the month."""
    rows = typed.filter((F.col("entry_type") == F.lit(rules.idle_type)) & F.col("end_ts").isNotNull())
    per = rows.groupBy("machine", D.month_start("end_ts").alias("month"), "stop_code").agg(
        F.coalesce(F.sum("hours"), F.lit(0)).alias("__idle"),
        F.count(F.lit(1)).alias("stops"),
    )
    total = F.sum("__idle").over(Window.partitionBy("machine", "month"))
    return per.select(
        "machine", "month", "stop_code",
        F.col("__idle").cast("double").alias("idle_hours"),
        "stops",
        F.when(total != 0, (F.col("__idle") / total).cast("double")).alias("share"),
    )


def hours_by_entry_type_daily(typed: DataFrame, rules: PlantRules = DEFAULT_RULES) -> DataFrame:
    """Logged hours and lines per machine, business date and entry type, idle included."""
    rows = typed.filter(F.col("end_ts").isNotNull())
    return rows.groupBy("machine", D.business_date("end_ts", rules).alias("business_date"), "entry_type").agg(
        _hours_sum().alias("hours"),
        F.count(F.lit(1)).alias("lines"),
    )


def approx_distinct_operators(typed: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct operators per machine and month (HyperLogLog++ sketch per group)."""
    rows = typed.filter(F.col("operator").isNotNull() & F.col("machine").isNotNull() & F.col("end_ts").isNotNull())
    return rows.groupBy("machine", D.month_start("end_ts").alias("month")).agg(
        F.approx_count_distinct("operator", rsd=relative_error).alias("operators")
    )


def approx_duration_quantiles(typed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of interval minutes per machine and entry type."""
    rows = typed.filter(F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull() & F.col("machine").isNotNull())
    minutes = D.duration_minutes("start_ts", "end_ts")
    q = F.percentile_approx(minutes, [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("machine", "entry_type").agg(F.count(F.lit(1)).alias("lines"), q.alias("__q"))
    return out.select(
        "machine", "entry_type", "lines",
        F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"), F.col("__q")[2].alias("p99"),
    )


def normal_label(label: str | None) -> str | None:
    """Unicode NFC, trimmed, inner white space as one space, lower case."""
    return None if label is None else " ".join(unicodedata.normalize("NFC", label).split()).lower()


def normal_form(c: str) -> Column:
    """``normal_label`` of a column, in Arrow batches; each distinct label of a batch is worked out once."""
    return F.pandas_udf(lambda values: values.map({v: normal_label(v) for v in values.unique()}), T.StringType())(c)


def label_variants(cleaned: DataFrame, columns=("operator", "entry_type")) -> DataFrame:
    """Exact label values that collapse to the same normal form as another value of their column.

    The normal form is Unicode NFC, trimmed, inner white space as one space,
    lower case.  Values are first counted per exact text (a partial
    aggregation), so the Arrow-batched normalization runs once per distinct
    value, not per line.
    """
    parts = [
        cleaned.filter(F.col(c).isNotNull())
        .groupBy(F.col(c).alias("value"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .withColumn("column_name", F.lit(c))
        for c in columns
    ]
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    values = values.withColumn("normal_form", normal_form("value"))
    shared = Window.partitionBy("column_name", "normal_form")
    return (
        values.withColumn("__variants", F.count(F.lit(1)).over(shared))
        .filter(F.col("__variants") >= 2)
        .select("column_name", "value", "normal_form", "lines")
    )


def report_consistency_check(
    detail: DataFrame, mtd_shift: DataFrame, mtd_machine: DataFrame, rules: PlantRules = DEFAULT_RULES
) -> DataFrame:
    """Counts of violations of the laws the earned-hours tables keep; all are 0 on correct tables."""
    d = rules.decimals
    month = D.month_start("business_date")
    w_last = Window.partitionBy("machine", "shift", "month").orderBy(F.desc("business_date"))
    m = mtd_shift.withColumn("month", month)
    month_end = (
        m.withColumn("__last", F.row_number().over(w_last) == 1)
        .groupBy("machine", "shift", "month")
        .agg(
            F.sum("earned").alias("se"),
            F.sum("target").alias("st"),
            F.max(F.when(F.col("__last"), F.col("earned_mtd"))).alias("le"),
            F.max(F.when(F.col("__last"), F.col("target_mtd"))).alias("lt"),
        )
        .agg(F.count_if((F.abs(F.col("se") - F.col("le")) > 0.001) | (F.abs(F.col("st") - F.col("lt")) > 0.001))
             .alias("violations"))
        .select(F.lit("mtd_month_end").alias("check"), "violations")
    )
    by_shift = m.groupBy("machine", "month").agg(F.sum("earned").alias("a"), F.count(F.lit(1)).alias("na"))
    by_machine = mtd_machine.withColumn("month", month).groupBy("machine", "month").agg(
        F.sum("earned").alias("b"), F.count(F.lit(1)).alias("nb")
    )
    cmp = by_shift.join(by_machine, by_shift["machine"].eqNullSafe(by_machine["machine"])
                        & (by_shift["month"] == by_machine["month"]), "full_outer")
    rows = F.greatest(F.coalesce(F.col("na"), F.lit(0)), F.coalesce(F.col("nb"), F.lit(0)))
    shift_vs_operator = cmp.agg(
        F.count_if(
            F.abs(F.coalesce(F.col("a"), F.lit(0.0)) - F.coalesce(F.col("b"), F.lit(0.0))) > F.lit(0.001) * rows
        ).alias("violations")
    ).select(F.lit("shift_vs_operator").alias("check"), "violations")
    cap = detail.agg(
        F.count_if(F.col("capped_qty") > F.col("order_planned_qty") * F.lit(rules.quantity_cap) + F.lit(0.001))
        .alias("violations")
    ).select(F.lit("cap").alias("check"), "violations")
    per_order = detail.groupBy("order_no").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("actual_run").alias("run"),
        F.sum(F.coalesce(F.col("earned_run"), F.lit(0.0))).alias("er"),
        F.max("adjusted_run").alias("adj"),
    )
    run_shares = per_order.agg(
        F.count_if(
            (F.col("n") > 1) & (F.col("run") > 0) & F.col("adj").isNotNull()
            & (F.abs(round_half_even("er", d) - F.col("adj")) > F.lit(0.001) * F.col("n"))
        ).alias("violations")
    ).select(F.lit("run_shares").alias("check"), "violations")
    return month_end.unionByName(shift_vs_operator).unionByName(cap).unionByName(run_shares)


def machine_utilization_daily(typed: DataFrame, rules: PlantRules = DEFAULT_RULES) -> DataFrame:
    """Per machine and business day: logged hours by activity and the share of each in the day's total.

    Setup, run, idle and maintenance are the exact entry types; any other or
    missing type counts as ``other_hours``.  Shares are null on a day with no hours.
    """
    maintenance = rules.maintenance_type
    t = F.col("entry_type")
    rows = typed.filter(F.col("end_ts").isNotNull() & F.col("machine").isNotNull())
    known = [("setup_hours", rules.setup_type), ("run_hours", rules.run_type),
             ("idle_hours", rules.idle_type), ("maintenance_hours", maintenance)]
    sums = [_hours_sum(F.when(t == F.lit(v), F.col("hours"))).alias(n) for n, v in known]
    other = _hours_sum(F.when(~t.isin(*[v for _, v in known]) | t.isNull(), F.col("hours"))).alias("other_hours")
    day = rows.groupBy("machine", D.business_date("end_ts", rules).alias("business_date")).agg(
        *sums, other, _hours_sum().alias("total_hours"), F.count(F.lit(1)).alias("lines")
    )
    shares = [F.try_divide(F.col(n), F.col("total_hours")).alias(n.replace("_hours", "_share")) for n, _ in known]
    return day.select("*", *shares)
