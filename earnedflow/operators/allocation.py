"""Earned-hours allocation: credit each completed order's planned hours to its operators.

For every completed order of a stage (the press by default) the plan's setup
hours and its run hours, scaled to the quantity produced and capped at 110%
of the planned quantity, are shared among the operator-days that worked the
order in proportion to their logged setup and run hours.  An unscaled target
is shared the same way.  Measures are rounded half-to-even to three places at
the two points where the plant's method rounds.

Plan shape (all joins are on order_no):

* the log is read once and aggregated per (order, operator, date, machine),
  a partial hash aggregation that collapses even a standing order's lines
  before any shuffle; conditional aggregates keep the press work apart from
  the lines that only count towards the order's planned quantity; a second
  small aggregation per (order, operator, date) picks the first machine;
* per-order plan values (number of completed plans, largest planned hours)
  are aggregated separately and joined to those groups, never to raw lines;
* per-order totals are aggregated from those groups and joined back to them;
  both joins spread a standing order's groups over several tasks;
* the totals and the groups need the same aggregation of the log, whose
  shuffled result Spark reuses, so the log is scanned only once.

An order with two completed plans counts every line twice, as the plant's
method does: its logged hours are multiplied by the number of plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earnedflow.config import DEFAULT_RULES, PlantRules
from earnedflow.functions import timeofday as D
from earnedflow.functions.numeric import exact_sum_sql, round_half_even_sql
from earnedflow.functions.parsing import sql_text
from earnedflow.operators.skew import attach_key_values

DETAIL_COLUMNS = (
    "order_no", "operator", "calc_date", "machine", "start_ts", "end_ts", "planned_setup", "planned_run",
    "order_planned_qty", "produced_qty", "actual_setup", "actual_run", "order_produced_qty", "capped_qty",
    "adjusted_run", "earned_setup", "earned_run", "earned_total", "target_setup", "target_run",
    "target_total", "business_date", "minutes_since_boundary", "shift",
)

# what tells apart the groups of one order
_GROUP = ("operator", "calc_date")

# the variant's published columns; its full detail also keeps the plan columns for rollups
SHORT_RUN_COLUMNS = (
    "order_no", "operator", "calc_date", "machine", "actual_setup", "actual_run", "capped_qty",
    "adjusted_run", "earned_setup", "earned_run", "earned_total", "target_setup", "target_run",
    "target_total", "business_date", "duration_minutes", "shift",
)


def completed_plan_values(typed_plans: DataFrame, stage: int, rules: PlantRules = DEFAULT_RULES) -> DataFrame:
    """Per order: number of completed plans of the stage and their largest planned hours."""
    return (
        typed_plans.filter((F.col("stage") == F.lit(stage)) & (F.col("status") == F.lit(rules.completed_status)))
        .groupBy("order_no")
        .agg(
            F.count(F.lit(1)).alias("plan_count"),
            F.max("planned_setup").alias("planned_setup"),
            F.max("planned_run").alias("planned_run"),
        )
    )


def line_groups(typed_entries: DataFrame, stage: int, rules: PlantRules = DEFAULT_RULES) -> DataFrame:
    """All log lines per order, operator and end date, in one pass over the log.

    See ``machine_groups`` for the first half and ``merged_groups`` for the second.
    """
    return merged_groups(machine_groups(typed_entries, stage, rules))


def machine_groups(typed_entries: DataFrame, stage: int, rules: PlantRules = DEFAULT_RULES, by=()) -> DataFrame:
    """Log lines per order, operator, end date, machine and the further columns ``by``.

    ``group_planned_qty`` is the largest planned quantity over every line of the
    group (any stage or type), from which the order's planned quantity follows.
    The other columns cover only the stage's working lines (idle excluded, a
    null type kept): ``work_lines`` counts them, and the group takes their
    latest start and end, largest produced quantity, first named machine in
    log order, and sums of setup and run hours.  Lines without an operator or
    an end time fall in groups with a null key, which count only towards the
    planned quantity.
    """
    work = (f"(stage = {int(stage)} AND NOT (entry_type <=> {sql_text(rules.idle_type)})"
            " AND operator IS NOT NULL AND end_ts IS NOT NULL)")
    setup = f"({work} AND entry_type = {sql_text(rules.setup_type)})"
    run = f"({work} AND entry_type = {sql_text(rules.run_type)})"
    # The machine is a key, so every buffer is fixed-width (a hash aggregation over all lines).
    per_machine = {
        "group_planned_qty": "max(planned_qty)",
        "work_lines": f"count_if({work})",
        "first_line": f"min(CASE WHEN {work} THEN line_no END)",
        "start_ts": f"max(CASE WHEN {work} THEN start_ts END)",
        "end_ts": f"max(CASE WHEN {work} THEN end_ts END)",
        "produced_qty": f"max(CASE WHEN {work} THEN produced_qty END)",
        "setup_hours": f"sum(CASE WHEN {setup} THEN hours END)",
        "run_hours": f"sum(CASE WHEN {run} THEN hours END)",
    }
    return typed_entries.groupBy("order_no", "operator", D.calendar_date("end_ts").alias("calc_date"), "machine", *by).agg(
        *[F.expr(e).alias(n) for n, e in per_machine.items()]
    )


# how the machine groups of one order, operator and end date, or of its first refreshes, are put together
_MERGED = {
    "group_planned_qty": "max(group_planned_qty)",
    "work_lines": "sum(work_lines)",
    "named": "min(CASE WHEN machine IS NOT NULL AND first_line IS NOT NULL THEN struct(first_line, machine) END)",
    "start_ts": "max(start_ts)",
    "end_ts": "max(end_ts)",
    "produced_qty": "max(produced_qty)",
    "setup_hours": "sum(setup_hours)",
    "run_hours": "sum(run_hours)",
}


def _with_first_machine(merged: DataFrame) -> DataFrame:
    hours = {c: F.coalesce(c, F.lit(0)) for c in ("setup_hours", "run_hours")}
    return merged.withColumns({"machine": F.col("named.machine"), **hours}).drop("named")


def merged_groups(machine_groups: DataFrame) -> DataFrame:
    """One row per order, operator and end date: the first named machine in log order, and the totals."""
    return _with_first_machine(
        machine_groups.groupBy("order_no", *_GROUP).agg(*[F.expr(e).alias(n) for n, e in _MERGED.items()]))


def group_versions(machine_groups: DataFrame, part: str, *keep: str) -> DataFrame:
    """The ``merged_groups`` as each ``refresh`` saw them, from the first refresh with these values until the next change.

    ``part`` and ``keep`` are further columns with one value for all rows of an order, operator and end date.  Rows
    that are already dealt out by order and ``part`` stay where they are.
    """
    so_far = Window.partitionBy("order_no", part, *_GROUP).orderBy("refresh")
    versions = machine_groups.select(
        "order_no", *_GROUP, part, *keep, "refresh", F.lead("refresh").over(so_far).alias("until"),
        *[F.expr(e).over(so_far).alias(n) for n, e in _MERGED.items()])
    # Machines with the same refresh have the same values; the last of them knows the next refresh.
    return _with_first_machine(versions.filter("until IS NULL OR until > refresh"))


def earned_detail(
    typed_entries: DataFrame,
    typed_plans: DataFrame,
    rules: PlantRules = DEFAULT_RULES,
    stage: int | None = None,
    shift_rule: str = "start",
) -> DataFrame:
    """Earned and target hours per order, operator and end date.

    ``typed_entries`` and ``typed_plans`` are the outputs of ``type_entries`` and
    ``type_plans``.  ``shift_rule`` is ``"start"`` (shift by start time, with the
    minutes since the latest shift start) or ``"short_run"`` (only groups of at
    most 30 minutes get a shift, with the group's duration).
    """
    stage = rules.press_stage if stage is None else stage
    return detail_of_groups(line_groups(typed_entries, stage, rules), typed_plans, stage, rules, shift_rule)


def detail_of_groups(
    groups: DataFrame, typed_plans: DataFrame, stage: int, rules: PlantRules = DEFAULT_RULES, shift_rule: str = "start"
) -> DataFrame:
    """``earned_detail`` from the orders' ``line_groups``; it needs all groups of each order, but no other orders."""
    groups = attach_key_values(
        groups, completed_plan_values(typed_plans, stage, rules),
        ["order_no"], _GROUP, rules.salt_buckets, how="inner",
    )
    groups = groups.select(
        "order_no", "operator", "calc_date", "machine", "start_ts", "end_ts", "group_planned_qty",
        (F.col("work_lines") > 0).alias("is_work"),
        F.col("planned_setup").cast("double").alias("planned_setup"),
        F.col("planned_run").cast("double").alias("planned_run"),
        "produced_qty",
        (F.col("setup_hours") * F.col("plan_count")).alias("actual_setup_dec"),
        (F.col("run_hours") * F.col("plan_count")).alias("actual_run_dec"),
    )

    # Always true, but it names every column: the totals below then need the same shuffled
    # groups as the rows they are joined to, and Spark reads the log once for both.
    groups = groups.filter(F.xxhash64(*groups.columns) >= F.lit(-(2**63)))

    d = rules.decimals

    def r(x):
        return round_half_even_sql(x, d)

    totals = {
        "order_planned_qty": "max(group_planned_qty)",
        "order_produced_qty": "coalesce(sum(CASE WHEN is_work THEN produced_qty END), 0)",
        "group_count": "count_if(is_work)",
        "setup_total": "CAST(sum(CASE WHEN is_work THEN actual_setup_dec END) AS DOUBLE)",
        "run_total": "CAST(sum(CASE WHEN is_work THEN actual_run_dec END) AS DOUBLE)",
        "setup_total_rounded": f"CAST({exact_sum_sql(f'CASE WHEN is_work THEN {r('actual_setup_dec')} END', d)} AS DOUBLE)",
        "run_total_rounded": f"CAST({exact_sum_sql(f'CASE WHEN is_work THEN {r('actual_run_dec')} END', d)} AS DOUBLE)",
    }
    per_order = groups.groupBy("order_no").agg(*[F.expr(e).alias(n) for n, e in totals.items()])
    work = groups.filter("is_work").drop("group_planned_qty", "is_work")
    g = attach_key_values(work, per_order, ["order_no"], _GROUP, rules.salt_buckets, how="inner")

    g = credited(g, rules).selectExpr("*", f"{D.business_date_sql('end_ts', rules)} AS business_date")
    if shift_rule == "start":
        g = g.selectExpr(
            "*",
            f"{D.minutes_since_boundary_sql('end_ts', rules)} AS minutes_since_boundary",
            f"{D.shift_by_start_sql('start_ts', rules)} AS shift",
        )
        return g.select(*DETAIL_COLUMNS)
    if shift_rule == "short_run":
        g = g.selectExpr("*", f"{D.duration_minutes_sql('start_ts', 'end_ts')} AS duration_minutes")
        g = g.selectExpr("*", f"{D.short_run_shift_sql('start_ts', 'duration_minutes', rules)} AS shift")
        cols = [c for c in DETAIL_COLUMNS if c != "minutes_since_boundary"]
        return g.select(*cols[:-1], "duration_minutes", "shift")
    raise ValueError(f"unknown shift rule {shift_rule!r}")


def credited(g: DataFrame, rules: PlantRules = DEFAULT_RULES) -> DataFrame:
    """Groups with their order's plan values and totals, and with the earned and target hours that follow from these."""
    d = rules.decimals

    def r(x):
        return round_half_even_sql(x, d)

    # quantities and the scaled run credit
    cap = f"{float(rules.quantity_cap)!r}D"
    g = g.selectExpr(
        "*",
        "CAST(actual_setup_dec AS DOUBLE) AS actual_setup",
        "CAST(actual_run_dec AS DOUBLE) AS actual_run",
        "CASE WHEN order_planned_qty IS NOT NULL THEN "
        f"least(CAST(order_produced_qty AS DOUBLE), order_planned_qty * {cap}) END AS capped_qty",
    )
    g = g.selectExpr("*", "try_divide(capped_qty * planned_run, order_planned_qty) AS adjusted_run")
    # shares of the planned credit by logged hours, then the first rounding of every measure
    earned_setup = ("CASE WHEN group_count < 2 THEN planned_setup "
                    "ELSE try_divide(planned_setup, setup_total) * actual_setup END")
    earned_run = ("CASE WHEN group_count < 2 THEN adjusted_run "
                  "ELSE try_divide(adjusted_run, run_total) * actual_run END")
    rounded = ("planned_setup", "planned_run", "actual_setup", "actual_run", "capped_qty", "adjusted_run")
    keep = [c for c in g.columns if c not in rounded]
    g = g.selectExpr(*keep, *[f"{r(c)} AS {c}" for c in rounded], f"{r(earned_setup)} AS earned_setup",
                     f"{r(earned_run)} AS earned_run")
    # targets share the unscaled planned hours by the rounded logged hours; second rounding
    g = g.selectExpr(
        "*",
        "planned_setup * try_divide(actual_setup, setup_total_rounded) AS __ts",
        "planned_run * try_divide(actual_run, run_total_rounded) AS __tr",
    )
    return g.filter("order_produced_qty > 0").selectExpr(
        "*",
        f"{r('coalesce(earned_setup, 0.0D) + coalesce(earned_run, 0.0D)')} AS earned_total",
        f"{r('__ts')} AS target_setup",
        f"{r('__tr')} AS target_run",
        f"{r('__ts + __tr')} AS target_total",
    )
