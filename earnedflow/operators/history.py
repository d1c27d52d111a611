"""The history of the published report: every row with the period in which it held.

A refresh changes the hours of those orders only for which lines arrived since the refresh before.  The lines are first summed
up by the refresh that saw them first, which gives each group of an order (an operator's day) a few versions, and each order
its totals after every refresh that changed them.  All of a group's hours depend on these totals, so a standing order has as
many results as it has groups times refreshes.  They are computed where the group already is and added up by day of the
report before anything is shuffled again; the report follows from the sums of these changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earnedflow.config import DEFAULT_RULES, PlantRules
from earnedflow.functions import timeofday as D
from earnedflow.functions.numeric import round_half_even
from earnedflow.operators import allocation

_MEASURES = ("earned", "target")


def first_refresh(refreshes: Sequence[str] | None = None) -> Column:
    """The first refresh at or after a line's ``synced_at``; null if none follows.

    ``refreshes`` are the times of the refreshes; by default there is one at every midnight.
    """
    if refreshes is None:
        day = F.col("synced_at").cast("date").cast("timestamp_ntz")
        return F.when(day == F.col("synced_at"), day).otherwise(day + F.expr("INTERVAL 1 DAY"))
    times = F.array(*[F.lit(t).cast("timestamp_ntz") for t in refreshes])
    return F.array_min(F.filter(times, lambda t: t >= F.col("synced_at")))


def _plan_periods(done_plans: DataFrame) -> DataFrame:
    """Per order, its completed plans' number and largest hours in each period between two refreshes that changed them."""
    so_far = Window.partitionBy("order_no").orderBy("refresh")
    new = done_plans.groupBy("order_no", "refresh").agg(
        F.count(F.lit(1)).alias("plan_count"), F.max("planned_setup").alias("planned_setup"), F.max("planned_run").alias("planned_run"))
    period = F.struct(
        F.col("refresh").alias("since"), F.lead("refresh").over(so_far).alias("until"), F.sum("plan_count").over(so_far).alias("plan_count"),
        *[F.max(c).over(so_far).cast("double").alias(c) for c in ("planned_setup", "planned_run")])
    return new.select("order_no", period.alias("plan")).groupBy("order_no").agg(F.collect_list("plan").alias("plans"))


def _in_every_part(per_order: DataFrame, rules: PlantRules) -> DataFrame:
    return per_order.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(rules.salt_buckets - 1))))


def _group_periods(machine_groups: DataFrame, done_plans: DataFrame, rules: PlantRules) -> DataFrame:
    """Every group of the orders with a completed plan, once for each period in which neither the group nor the plan changed.

    An order is dealt out by date (``part``), so that the groups behind one day of the report stay together.
    """
    part = F.pmod(F.xxhash64("calc_date"), F.lit(rules.salt_buckets)).cast("int")
    groups = machine_groups.withColumn("part", part).join(_in_every_part(_plan_periods(done_plans), rules), ["order_no", "part"])
    versions = allocation.group_versions(groups, "part", "plans").withColumn("plan", F.explode("plans"))
    periods = versions.select(
        "order_no", "part", F.greatest("refresh", "plan.since").alias("since"), F.least("until", "plan.until").alias("until"),
        "machine", F.expr(f"{D.business_date_sql('end_ts', rules)} AS business_date"),
        F.expr(f"{D.shift_by_start_sql('start_ts', rules)} AS shift"),
        "group_planned_qty", (F.col("work_lines") > 0).alias("is_work"), "produced_qty", "plan.planned_setup", "plan.planned_run",
        (F.col("setup_hours") * F.col("plan.plan_count")).alias("actual_setup_dec"),
        (F.col("run_hours") * F.col("plan.plan_count")).alias("actual_run_dec"))
    periods = periods.filter("until IS NULL OR since < until")
    # Always true, but it names every column, so that the order totals and the groups share one reading of the log.
    return periods.filter(F.xxhash64(*periods.columns) >= F.lit(-(2**63)))


def _order_totals(periods: DataFrame, rules: PlantRules) -> DataFrame:
    """Each order's totals from one refresh (``state``) that changed them to the next (``next_state``)."""
    rounded = f"decimal(30,{rules.decimals})"
    values = {
        "order_produced_qty": F.coalesce("produced_qty", F.lit(0)), "group_count": F.lit(1),
        "setup_total": F.col("actual_setup_dec"), "run_total": F.col("actual_run_dec"),
        "setup_total_rounded": round_half_even("actual_setup_dec", rules.decimals).cast(rounded),
        "run_total_rounded": round_half_even("actual_run_dec", rules.decimals).cast(rounded),
    }
    # A group's values come with its period and go with the next one; its planned quantity never shrinks.
    turn = F.explode(F.array(F.struct(F.col("since").alias("state"), F.lit(True).alias("comes")),
                             F.struct(F.col("until").alias("state"), F.lit(False).alias("comes"))))
    turns = periods.withColumn("turn", turn).filter("turn.state IS NOT NULL")
    changes = turns.groupBy("order_no", F.col("turn.state").alias("state")).agg(
        F.max("group_planned_qty").alias("order_planned_qty"),
        *[F.sum(F.when(F.col("is_work"), F.when(F.col("turn.comes"), v).otherwise(-v))).alias(n) for n, v in values.items()])
    so_far = Window.partitionBy("order_no").orderBy("state")
    return changes.select(
        "order_no", "state", F.lead("state").over(so_far).alias("next_state"), F.max("order_planned_qty").over(so_far).alias("order_planned_qty"),
        *[F.coalesce(F.sum(n).over(so_far), F.lit(0)).cast("bigint" if n in ("order_produced_qty", "group_count") else "double").alias(n)
          for n in values])


def _day_changes(typed_entries: DataFrame, typed_plans: DataFrame, rules: PlantRules, refreshes) -> DataFrame:
    """By how much each refresh changes the hours and the number of detail rows behind a day of the report."""
    stage = rules.press_stage
    refresh = first_refresh(refreshes)
    entries = typed_entries.withColumn("refresh", refresh).filter("refresh IS NOT NULL")
    done = (F.col("stage") == stage) & (F.col("status") == rules.completed_status)
    plans = typed_plans.filter(done).withColumn("refresh", refresh).filter("refresh IS NOT NULL")
    periods = _group_periods(allocation.machine_groups(entries, stage, rules, ["refresh"]), plans, rules)
    totals = _in_every_part(_order_totals(periods, rules), rules)
    work = periods.filter("is_work").drop("group_planned_qty", "is_work")
    states = work.join(totals, ["order_no", "part"]).filter("state >= since AND (until IS NULL OR state < until)")
    measure = f"decimal(30,{rules.decimals})"
    detail = allocation.credited(states, rules).select(
        "machine", "shift", "business_date", "state", "next_state", F.lit(1).alias("rows"),
        *[F.coalesce(F.col(f"{m}_total").cast(measure), F.lit(0)).cast(measure).alias(m) for m in _MEASURES])
    # The state's share comes with the state and goes with the next one.
    change = F.explode(F.array(F.struct(F.col("state").alias("refresh"), F.lit(1).alias("sign")),
                               F.struct(F.col("next_state").alias("refresh"), F.lit(-1).alias("sign"))))
    changes = detail.withColumn("change", change).filter("change.refresh IS NOT NULL")
    changes = changes.groupBy("machine", "shift", "business_date", F.col("change.refresh").alias("refresh")).agg(
        *[F.sum(F.when(F.col("change.sign") > 0, F.col(c)).otherwise(-F.col(c))).cast(t).alias(c)
          for c, t in (("rows", "bigint"), *((m, measure) for m in _MEASURES))])
    return changes.filter("rows != 0 OR earned != 0 OR target != 0")


def report_history(
    typed_entries: DataFrame, typed_plans: DataFrame, rules: PlantRules = DEFAULT_RULES, refreshes: Sequence[str] | None = None
) -> DataFrame:
    """Every version of the month-to-date report, one row per series of refreshes that published the same values.

    Both inputs need ``synced_at``; a refresh sees the lines synced at or before it.  ``held_to`` is the first refresh
    at which the values had changed or the row was gone, null if they still hold.
    """
    changes = _day_changes(typed_entries, typed_plans, rules, refreshes).withColumn("month", F.trunc("business_date", "month"))
    # A change to a day also changes the month-to-date hours of the month's later days.  A month's changes are brought
    # together first: what they are spread to stays there.
    changes = changes.repartition("machine", "shift", "month")
    days = F.sequence("business_date", F.last_day("business_date"))
    spread = changes.withColumn("day", F.explode(days))
    own = F.col("day") == F.col("business_date")
    sums = spread.groupBy("machine", "shift", "month", F.col("day").alias("business_date"), "refresh").agg(
        F.sum(F.when(own, F.col("rows")).otherwise(0)).alias("rows"),
        *[F.sum(F.when(own, F.col(m)).otherwise(0)).alias(m) for m in _MEASURES],
        *[F.sum(m).alias(f"{m}_mtd") for m in _MEASURES])
    row = Window.partitionBy("machine", "shift", "month", "business_date").orderBy("refresh")
    values = ["earned", "earned_mtd", "target", "target_mtd"]
    so_far = sums.select("machine", "shift", "month", "business_date", "refresh", *[F.sum(c).over(row).alias(c) for c in ("rows", *values)])
    published = so_far.withColumn("published", F.when(F.col("rows") > 0, F.struct(*values)))
    new = ~F.col("published").eqNullSafe(F.lag("published").over(row))
    periods = published.withColumn("new", new).filter("new").withColumn("held_to", F.lead("refresh").over(row))
    return periods.filter("published IS NOT NULL").select(
        "business_date", "machine", "shift", F.col("refresh").alias("held_from"), "held_to",
        *[F.col(f"published.{v}").cast("double").alias(v) for v in values])


def report_held_at(history: DataFrame, refresh: str) -> DataFrame:
    """The report that the refresh at the given time published, from the stored history alone."""
    time = F.lit(refresh).cast("timestamp_ntz")
    held = history.filter((F.col("held_from") <= time) & (F.col("held_to").isNull() | (F.col("held_to") > time)))
    return held.drop("held_from", "held_to")
