"""When work happened: double-booked operators, orders that wait, and repeated setups.

Every job here cuts the log by day before it looks at rows in time order, so that an
operator, an order or a machine with a large share of all lines is spread over many
tasks.  What is left of a day is small, and only that is put together again per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earnedflow.config import DEFAULT_RULES, PlantRules
from earnedflow.functions.numeric import exact_sum_sql

DAY = 24 * 60


def working_entries(typed_entries: DataFrame, rules: PlantRules = DEFAULT_RULES) -> DataFrame:
    """The setup and run lines of the typed log."""
    return typed_entries.filter(F.col("entry_type").isin(rules.setup_type, rules.run_type))


def by_day(entries: DataFrame, *columns: str) -> DataFrame:
    """``columns`` with each calendar date that an entry covers, and the minutes of the day from which to which.

    An entry covers the time from start_ts up to, not including, end_ts; one that doesn't end after its start covers none.
    """
    days = F.explode(F.expr("sequence(to_date(start_ts), to_date(end_ts))")).alias("work_date")
    minutes = "hour({0}) * 60 + minute({0})"
    parts = entries.filter("end_ts > start_ts").select(*columns, "start_ts", "end_ts", days)
    return parts.select(
        *columns, "work_date",
        F.expr(f"IF(work_date = to_date(start_ts), {minutes.format('start_ts')}, 0)").alias("from_minute"),
        F.expr(f"IF(work_date = to_date(end_ts), {minutes.format('end_ts')}, {DAY})").alias("to_minute"),
    ).filter("to_minute > from_minute")


def joined_spans(spans: DataFrame, keys: list[str], start: str, end: str, **sums: str) -> DataFrame:
    """Spans of one key that overlap or touch, joined into one; ``sums`` (name = SQL aggregate) describe each joined span."""
    before = Window.partitionBy(*keys).orderBy(start, end).rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy(*keys).orderBy(start, end).rowsBetween(Window.unboundedPreceding, 0)
    opens = F.coalesce(F.col(start) > F.max(end).over(before), F.lit(True))
    numbered = spans.withColumn("__opens", opens).withColumn("__span", F.count_if("__opens").over(so_far))
    first = F.min(start).over(Window.partitionBy(*keys, "__span"))
    return numbered.withColumn("__first", first).groupBy(*keys, "__span").agg(
        F.min(start).alias(start), F.max(end).alias(end), *[F.expr(sql).alias(name) for name, sql in sums.items()]
    ).drop("__span")


def operator_double_booking(typed_entries: DataFrame, rules: PlantRules = DEFAULT_RULES) -> DataFrame:
    """Minutes per operator and date that were logged, present at all, and logged on several machines at once.

    Lines of one machine that overlap are joined first.  Then every span adds one machine where it starts
    and takes it away where it ends; the running sum tells how many machines each stretch of time has.
    """
    work = working_entries(typed_entries, rules).filter("operator_no IS NOT NULL")
    day = ["operator_no", "work_date"]
    parts = by_day(work, "operator_no", "machine_no")
    spans = joined_spans(parts, [*day, "machine_no"], "from_minute", "to_minute", logged="sum(to_minute - from_minute)")
    turns = spans.select(*day, F.expr("""inline(array(
        struct(from_minute AS minute, 1 AS machines, logged), struct(to_minute AS minute, -1 AS machines, 0L AS logged)))"""))
    turns = turns.groupBy(*day, "minute").agg(F.sum("machines").alias("machines"), F.sum("logged").alias("logged"))
    in_order = Window.partitionBy(*day).orderBy("minute")
    stretches = turns.select(
        *day, "logged", F.sum("machines").over(in_order).alias("machines"),
        (F.lead("minute").over(in_order) - F.col("minute")).alias("minutes"))
    return stretches.groupBy(*day).agg(*[F.expr(f"CAST({sql} AS BIGINT)").alias(name) for name, sql in {
        "logged_minutes": "sum(logged)",
        "present_minutes": "sum(IF(machines > 0, minutes, 0))",
        "double_minutes": "sum(IF(machines > 1, minutes, 0))",
        "max_machines": "max(machines)",
    }.items()])


def order_waiting_time(typed_entries: DataFrame, rules: PlantRules = DEFAULT_RULES) -> DataFrame:
    """Each order's time from first to last work, split into worked and waiting time, with its longest wait.

    The entries of a day are joined into spans first, of which a standing order has few however many lines it has.
    """
    parts = by_day(working_entries(typed_entries, rules), "order_no", "stage")
    # The stages that begin right where a span begins are those that end the wait before it.
    opening = {"stage": "min(IF(from_minute = __first, stage, NULL))"}
    days = joined_spans(parts, ["order_no", "work_date"], "from_minute", "to_minute", **opening)
    at = "CAST(work_date AS TIMESTAMP_NTZ) + make_dt_interval(0, 0, {})"
    days = days.select("order_no", "stage", F.expr(at.format("from_minute")).alias("start"), F.expr(at.format("to_minute")).alias("end"))
    spans = joined_spans(days, ["order_no"], "start", "end", stage="min(IF(start = __first, stage, NULL))")
    in_order = Window.partitionBy("order_no").orderBy("start")
    minutes = "timestampdiff(MINUTE, {}, {})"
    waits = spans.withColumn("wait_start", F.lag("end").over(in_order))
    waits = waits.withColumn("wait", F.expr(minutes.format("wait_start", "start")))
    longest = F.min(F.expr("IF(wait > 0, struct(-wait AS less, wait_start, stage), NULL)"))
    per_order = waits.groupBy("order_no").agg(
        F.min("start").alias("first_start"), F.max("end").alias("last_end"),
        F.sum(F.expr(minutes.format("start", "end"))).alias("worked_minutes"),
        F.coalesce(F.sum("wait"), F.lit(0)).alias("waiting_minutes"), longest.alias("longest"))
    return per_order.select(
        "order_no", "first_start", "last_end", "worked_minutes", "waiting_minutes",
        F.coalesce(-F.col("longest.less"), F.lit(0)).alias("longest_wait_minutes"),
        F.col("longest.wait_start").alias("wait_start"), F.col("longest.stage").alias("waited_for_stage"))


def machine_runs(typed_entries: DataFrame, rules: PlantRules = DEFAULT_RULES) -> DataFrame:
    """The setup and run lines with ``run``, which numbers each machine's unbroken series of one order and stage.

    Lines follow one another by start time, then by entry id as text.  Changes are counted within each day; what ran
    last on the days before is looked up in one row per machine and day.
    """
    work = working_entries(typed_entries, rules).filter("start_ts IS NOT NULL").withColumn("day", F.to_date("start_ts"))
    job = F.struct("order_no", "stage")
    day = Window.partitionBy("machine_no", "day").orderBy("start_ts", "entry_id")
    work = work.withColumn("job", job).withColumn("previous", F.lag("job").over(day))
    work = work.withColumn("changes", F.count_if(F.col("previous").isNotNull() & (F.col("job") != F.col("previous"))).over(day))
    ends = work.groupBy("machine_no", "day").agg(
        F.min_by("job", F.struct("start_ts", "entry_id")).alias("first_job"),
        F.max_by("job", F.struct("start_ts", "entry_id")).alias("last_job"), F.max("changes").alias("in_day"))
    days = Window.partitionBy("machine_no").orderBy("day")
    new = F.coalesce(F.col("first_job") != F.lag("last_job").over(days), F.lit(True)).cast("int")
    ends = ends.withColumn("new", new).withColumn("total", F.sum(F.col("new") + F.col("in_day")).over(days))
    before = ends.select("machine_no", "day", (F.col("total") - F.col("in_day")).alias("before"))
    return work.join(before, ["machine_no", "day"]).withColumn("run", F.col("before") + F.col("changes")).drop(
        "day", "job", "previous", "changes", "before")


def repeated_setups(typed_entries: DataFrame, rules: PlantRules = DEFAULT_RULES) -> DataFrame:
    """Per order and stage: on how many machines and in how many runs it was made, and the setup hours after the first setup."""
    setup = F.when(F.col("entry_type") == rules.setup_type, F.col("hours"))
    per_run = machine_runs(typed_entries, rules).groupBy("order_no", "stage", "machine_no", "run").agg(
        F.min(F.struct("start_ts", "entry_id")).alias("began"), F.sum(setup).alias("hours"),
        F.count_if(F.col("entry_type") == rules.setup_type).alias("setup_lines"))
    hours = F.expr(exact_sum_sql("hours", 6))
    first = F.min_by("hours", F.when(F.col("setup_lines") > 0, F.col("began")))
    totals = per_run.groupBy("order_no", "stage").agg(
        F.count_distinct("machine_no").alias("machines"), F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("setup_lines") > 0).alias("setups"), F.coalesce(hours, F.lit(0)).alias("hours"),
        F.coalesce(first, F.lit(0)).alias("first"))
    return totals.select("order_no", "stage", "machines", "runs", "setups", F.col("hours").cast("double").alias("setup_hours"),
                         (F.col("hours") - F.col("first")).cast("double").alias("repeat_setup_hours"))
