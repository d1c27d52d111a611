"""Daily and month-to-date rollups of the earned-hours detail, and reports built on them.

Rollups sum measures that are already rounded to three places; they are summed
as fixed-point decimals so a total does not depend on how rows reach a task,
and returned as doubles.  A running total restarts each calendar month; its
window is partitioned by the report's series key and month, so each window
partition holds at most one month of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earnedflow.config import DEFAULT_RULES, PlantRules
from earnedflow.functions import timeofday as D
from earnedflow.functions.numeric import exact_sum, round_half_even, sum0

DAILY_MEASURES = (
    "earned_total", "target_total", "earned_run", "earned_setup", "target_run", "target_setup",
    "planned_setup", "adjusted_run",
)


def daily_rollup(detail: DataFrame, by: str, decimals: int = 3) -> DataFrame:
    """Daily sums of the eight measures per ``by`` (shift or operator), business date and machine.

    Nulls are skipped and an all-null sum is 0; null keys form their own groups.
    """
    return detail.groupBy(by, "business_date", "machine").agg(
        *[sum0(c, decimals).alias(c) for c in DAILY_MEASURES]
    )


def daily_by_shift(detail: DataFrame, rules: PlantRules = DEFAULT_RULES) -> DataFrame:
    """Daily earned and target hours per shift, business date and machine."""
    return daily_rollup(detail, "shift", rules.decimals)


def daily_by_operator(short_run_detail: DataFrame, rules: PlantRules = DEFAULT_RULES) -> DataFrame:
    """Daily earned and target hours per operator, business date and machine."""
    return daily_rollup(short_run_detail, "operator", rules.decimals)


def month_to_date(daily: DataFrame, series: list[str], decimals: int = 3) -> DataFrame:
    """Per series key and business date: the day's earned and target and their month-to-date sums."""
    day = (
        daily.groupBy(*series, D.month_start("business_date").alias("month"), "business_date")
        .agg(
            exact_sum("earned_total", decimals).alias("earned_dec"),
            exact_sum("target_total", decimals).alias("target_dec"),
        )
    )
    w = (
        Window.partitionBy(*series, "month")
        .orderBy("business_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return day.select(
        *series,
        "business_date",
        F.coalesce(F.col("earned_dec"), F.lit(0)).cast("double").alias("earned"),
        F.coalesce(F.sum("earned_dec").over(w), F.lit(0)).cast("double").alias("earned_mtd"),
        F.coalesce(F.col("target_dec"), F.lit(0)).cast("double").alias("target"),
        F.coalesce(F.sum("target_dec").over(w), F.lit(0)).cast("double").alias("target_mtd"),
    )


MTD_SHIFT_COLUMNS = ("business_date", "machine", "earned", "earned_mtd", "target", "target_mtd", "shift")
MTD_MACHINE_COLUMNS = ("business_date", "machine", "earned", "earned_mtd", "target", "target_mtd")
MTD_OPERATOR_COLUMNS = ("operator", "business_date", "earned", "earned_mtd", "target", "target_mtd")


def mtd_by_shift(daily_shift: DataFrame, rules: PlantRules = DEFAULT_RULES) -> DataFrame:
    """Month-to-date earned and target per machine and shift, by business date: the published report."""
    return month_to_date(daily_shift, ["machine", "shift"], rules.decimals).select(*MTD_SHIFT_COLUMNS)


def mtd_by_machine(daily_operator: DataFrame, rules: PlantRules = DEFAULT_RULES) -> DataFrame:
    """Month-to-date earned and target per machine across shifts and operators."""
    return month_to_date(daily_operator, ["machine"], rules.decimals).select(*MTD_MACHINE_COLUMNS)


def mtd_by_operator(daily_operator: DataFrame, rules: PlantRules = DEFAULT_RULES) -> DataFrame:
    """Month-to-date earned and target per operator across machines."""
    return month_to_date(daily_operator, ["operator"], rules.decimals).select(*MTD_OPERATOR_COLUMNS)


def monthly_totals_by_machine(mtd_machine: DataFrame, rules: PlantRules = DEFAULT_RULES) -> DataFrame:
    """Per machine and month: earned, target, their ratio and the number of reported days."""
    d = rules.decimals
    out = mtd_machine.groupBy("machine", D.month_start("business_date").alias("month")).agg(
        sum0("earned", d).alias("earned"),
        sum0("target", d).alias("target"),
        F.count(F.lit(1)).alias("days"),
    )
    return out.select(
        "machine", "month", "earned", "target",
        F.when(F.col("target") != 0, F.col("earned") / F.col("target")).alias("ratio"),
        "days",
    )


def plant_daily_totals(daily_shift: DataFrame, rules: PlantRules = DEFAULT_RULES) -> DataFrame:
    """Plant-wide earned and target per business day and shift, plus a day total (shift null).

    A grouping-sets rollup: one aggregation produces both the per-shift rows and
    the day rows.
    """
    d = rules.decimals
    out = (
        daily_shift.rollup("business_date", "shift")
        .agg(
            sum0("earned_total", d).alias("earned"),
            sum0("target_total", d).alias("target"),
            F.count_distinct("machine").alias("machines"),
            F.grouping_id().alias("__level"),
        )
    )
    # keep (date, shift) rows and (date) rows; drop the grand total
    return out.filter(F.col("__level") < 3).select("business_date", "shift", "earned", "target", "machines")


def operator_month_ranking(short_run_detail: DataFrame, rules: PlantRules = DEFAULT_RULES) -> DataFrame:
    """Operators ranked within each month by earned hours (dense rank, ties share a rank).

    The window partition is one month's operators, a small set per partition.
    """
    d = rules.decimals
    per = short_run_detail.groupBy(D.month_start("business_date").alias("month"), "operator").agg(
        sum0("earned_total", d).alias("earned"),
        sum0("target_total", d).alias("target"),
    )
    w = Window.partitionBy("month").orderBy(F.desc(round_half_even("earned", d)))
    return per.select("month", "operator", "earned", "target", F.dense_rank().over(w).cast("int").alias("rank"))


def order_credit_summary(detail: DataFrame, rules: PlantRules = DEFAULT_RULES) -> DataFrame:
    """Per completed order: groups, operators, quantities, capped credit and earned and target hours."""
    d = rules.decimals
    return detail.groupBy("order_no").agg(
        F.count(F.lit(1)).alias("groups"),
        F.count_distinct("operator").alias("operators"),
        F.max("order_planned_qty").alias("order_planned_qty"),
        F.max("order_produced_qty").alias("order_produced_qty"),
        F.max("capped_qty").alias("capped_qty"),
        F.max("adjusted_run").alias("adjusted_run"),
        sum0(F.col("actual_setup") + F.col("actual_run"), d).alias("actual_hours"),
        sum0("earned_total", d).alias("earned"),
        sum0("target_total", d).alias("target"),
        F.min("business_date").alias("first_date"),
        F.max("business_date").alias("last_date"),
    )


def over_cap_orders(credit_summary: DataFrame, rules: PlantRules = DEFAULT_RULES) -> DataFrame:
    """Completed orders whose produced quantity exceeds the cap, so part of the output earns nothing."""
    s = credit_summary.filter(
        F.col("order_planned_qty").isNotNull()
        & (F.col("order_produced_qty") > F.col("order_planned_qty") * F.lit(rules.quantity_cap))
    )
    return s.select(
        "order_no", "order_planned_qty", "order_produced_qty", "capped_qty",
        (F.col("order_produced_qty") - F.col("capped_qty")).alias("excess_qty"),
        (F.lit(100.0) * (F.try_divide(F.col("order_produced_qty"), F.col("order_planned_qty")) - F.lit(1.0)))
        .alias("excess_pct"),
    )
