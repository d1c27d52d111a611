"""Batch jobs of the plant, each a function of (spark, folder of landed tables).

Jobs that write (publish, stage, deduplicate) write under a fresh folder of
the session's shared checkpoint root and return what they wrote, read back
from storage.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnedflow.operators import allocation, history, intervals, orders, privacy, quality, reconciliation, rollups, speed, sync
from earnedflow.operators import typing as TY
from earnedflow.plans import reports
from earnedflow.plans.inputs import PlantInputs, load_inputs
from earnedflow.sources import publish, tables, text_files
from earnedflow.workspace import run_folder


# typing the exports

def prepare_entries(spark: SparkSession, folder: str) -> DataFrame:
    """The typed log with each line's order planned quantity."""
    return TY.prepare_entries(tables.read_time_entries(spark, folder))


def prepare_plans(spark: SparkSession, folder: str) -> DataFrame:
    """The typed production-order plan."""
    return TY.prepare_plans(tables.read_order_plans(spark, folder))


def dropped_entry_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Log lines the typing drops, with the reason."""
    return TY.dropped_entry_lines(tables.read_time_entries(spark, folder))


def raw_value_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Null tokens and rejected values per typed log column."""
    return TY.raw_value_audit(tables.read_time_entries(spark, folder))


# earned hours and reports

def earned_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Earned and target hours per press order, operator and end date."""
    return reports.detail(load_inputs(spark, folder))


def earned_detail_short_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The short-run shift variant of the detail."""
    return reports.short_run_detail(load_inputs(spark, folder)).select(*allocation.SHORT_RUN_COLUMNS)


def earned_detail_for_stage(spark: SparkSession, folder: str, stage: int = 301) -> DataFrame:
    """The detail for another production stage (cutting, 301, by default) under the same rules."""
    cols = ("order_no", "operator", "calc_date", "machine", "earned_setup", "earned_run", "earned_total",
            "target_setup", "target_run", "target_total", "business_date", "shift")
    return reports.detail(load_inputs(spark, folder), stage=stage).select(*cols)


def daily_by_shift(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_shift(load_inputs(spark, folder))


def daily_by_operator(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_operator(load_inputs(spark, folder))


def mtd_by_shift(spark: SparkSession, folder: str) -> DataFrame:
    return reports.mtd_shift(load_inputs(spark, folder))


def mtd_by_machine(spark: SparkSession, folder: str) -> DataFrame:
    return reports.mtd_machine(load_inputs(spark, folder))


def mtd_by_operator(spark: SparkSession, folder: str) -> DataFrame:
    return reports.mtd_operator(load_inputs(spark, folder))


def monthly_totals_by_machine(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.monthly_totals_by_machine(reports.mtd_machine(load_inputs(spark, folder)))


def plant_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.plant_daily_totals(reports.daily_shift(load_inputs(spark, folder)))


def operator_month_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.operator_month_ranking(reports.short_run_detail(load_inputs(spark, folder)))


def order_credit_summary(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.order_credit_summary(reports.detail(load_inputs(spark, folder)))


def over_cap_orders(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.over_cap_orders(rollups.order_credit_summary(reports.detail(load_inputs(spark, folder))))


def order_shift_allocation_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Earned hours of each order by shift and operator against its plan, to explain a machine's gap to target."""
    return orders.order_shift_allocation(reports.detail(load_inputs(spark, folder)))


def order_cost_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Logged cost against budget per order, to find orders that lost money."""
    inputs = load_inputs(spark, folder)
    return orders.order_cost_variance(TY.type_current_entries(inputs.raw_entries), inputs.plans)


def schedule_adherence(spark: SparkSession, folder: str) -> DataFrame:
    """Real against scheduled dates per completed stage, to see where the schedule slips."""
    inputs = load_inputs(spark, folder)
    return orders.schedule_adherence(inputs.entries, inputs.plans)


def open_work_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Hours left on unfinished stages by planned start, with the working days they need, to see which orders will be late."""
    inputs = load_inputs(spark, folder)
    return orders.open_work_queue(inputs.entries, inputs.plans)


def log_to_report_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged hour traced to the published report or to the rule that left it out."""
    inputs = load_inputs(spark, folder)
    return reconciliation.log_to_report_reconciliation(inputs.raw_entries, inputs.plans)


def cleaned_report_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """The published report beside the one that clean exports would give.

    Clean means without repeated or edited lines, label variants and double plans.
    """
    inputs = load_inputs(spark, folder)
    rules = reconciliation.normal_rules(inputs.rules)
    entries = TY.type_entries(reconciliation.cleaned_entries(inputs.raw_entries), rules)
    plans = reconciliation.last_completed_plans(TY.type_plans(reconciliation.cleaned_plans(inputs.raw_plans), rules), rules)
    return reconciliation.report_comparison(reports.mtd_shift(inputs), reports.report(entries, plans, rules))


# when work happened, from the current version of each entry

def _current_entries(spark: SparkSession, folder: str) -> DataFrame:
    return TY.type_current_entries(tables.read_time_entries(spark, folder))


def operator_double_booking(spark: SparkSession, folder: str) -> DataFrame:
    """Time that operators log on several machines at once, which inflates their share of earned hours."""
    return intervals.operator_double_booking(_current_entries(spark, folder))


def order_waiting_time(spark: SparkSession, folder: str) -> DataFrame:
    """Worked and waiting time of each order, to see where orders get stuck."""
    return intervals.order_waiting_time(_current_entries(spark, folder))


def operator_speed_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Operators' output speed as if all had run the same jobs on the same machines."""
    return speed.operator_speed_comparison(_current_entries(spark, folder))


def repeated_setups(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that were taken off a machine and set up again, though only one setup is credited."""
    return intervals.repeated_setups(_current_entries(spark, folder))


def report_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    inputs = load_inputs(spark, folder)
    return quality.report_consistency_check(reports.detail(inputs), reports.mtd_shift(inputs), reports.mtd_machine(inputs))


# refresh and publishing

# stored order of the published report: by machine, then date, then shift
REPORT_ORDER = ("machine", "business_date", "shift")


def _refreshed(spark: SparkSession, inputs: PlantInputs, table_path: str | None) -> DataFrame:
    """Replace the published report by the one of ``inputs``; the table read back, business_date as a date."""
    table_path = table_path or run_folder(spark, "published_report")
    publish.publish_overwrite(reports.mtd_shift(inputs), table_path, REPORT_ORDER)
    back = publish.read_published(spark, table_path)
    return back.withColumn("business_date", F.to_date("business_date")).select(*rollups.MTD_SHIFT_COLUMNS)


def refresh_report(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Type both exports, compute the month-to-date report and replace the published table."""
    return _refreshed(spark, load_inputs(spark, folder), table_path)


def refresh_report_from_exports(
    spark: SparkSession, entries_path: str, plans_path: str, table_path: str | None = None
) -> DataFrame:
    """``refresh_report`` straight from the plant's two text exports: the log's CSV and the plan's TSV files.

    The files carry no sync times, so every line counts.
    """
    entries, plans = text_files.scan_entries_csv(spark, entries_path), text_files.scan_plans_tsv_export(spark, plans_path)
    unsynced = F.lit(None).cast("timestamp_ntz")
    inputs = PlantInputs(entries.withColumn("synced_at", unsynced), plans.withColumn("synced_at", unsynced))
    return _refreshed(spark, inputs, table_path)


def refresh_operator_report(spark: SparkSession, folder: str) -> DataFrame:
    """The variant run: short-run detail, daily per operator, month-to-date per machine; publishes nothing."""
    return reports.mtd_machine(load_inputs(spark, folder))


def publish_overwrite(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Publish the report by replacing the result table, then read it back from storage."""
    table_path = table_path or run_folder(spark, "published_report")
    publish.publish_overwrite(reports.mtd_shift(load_inputs(spark, folder)), table_path)
    return publish.read_published(spark, table_path).select(*rollups.MTD_SHIFT_COLUMNS)


def publish_month_partitions(spark: SparkSession, folder: str, months=None, table_path: str | None = None) -> DataFrame:
    """Publish the report partitioned by month, replacing only ``months`` (all when None); read back."""
    table_path = table_path or run_folder(spark, "published_by_month")
    publish.publish_month_partitions(reports.mtd_shift(load_inputs(spark, folder)), table_path, months)
    return publish.read_month_partitions(spark, table_path)


def kpi_series_from(spark: SparkSession, table_path: str, month=None, machine=None, shift=None) -> DataFrame:
    """The chart series of the published table, filtered by optional month, machine and shift.

    An empty string means absent.  The month matches in any year.  Rows of
    several series come side by side when a filter is absent, ordered by date.
    """
    df = publish.read_published(spark, table_path)
    if month not in (None, ""):
        df = df.filter(F.month("business_date") == F.lit(int(month)))
    if machine not in (None, ""):
        df = df.filter(F.col("machine") == F.lit(machine))
    if shift not in (None, ""):
        df = df.filter(F.col("shift") == F.lit(shift))
    return df.orderBy("business_date").select(*publish.chart_fields(df))


def kpi_series(spark: SparkSession, folder: str, month=1, machine=None, shift="1 Turno") -> DataFrame:
    """Refresh the published table, then serve the chart series (January, first shift by default)."""
    table_path = run_folder(spark, "published_report")
    publish.publish_overwrite(reports.mtd_shift(load_inputs(spark, folder)), table_path)
    return kpi_series_from(spark, table_path, month, machine, shift)


def kpi_series_json(spark: SparkSession, folder: str, month=2, machine=None, shift=None) -> DataFrame:
    """The chart series written as one JSON lines file in date order (February by default); read back."""
    base = run_folder(spark, "kpi_series_json")
    publish.publish_overwrite(reports.mtd_shift(load_inputs(spark, folder)), f"{base}/published")
    series = kpi_series_from(spark, f"{base}/published", month, machine, shift)
    publish.write_json_lines(series, f"{base}/series", single_file=True)
    return publish.read_json_lines(spark, f"{base}/series")


def export_report_json(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """The published report as JSON lines with the chart's field names plus machine and shift."""
    out_folder = out_folder or run_folder(spark, "report_json")
    report = reports.mtd_shift(load_inputs(spark, folder))
    publish.write_json_lines(report.select(*publish.chart_fields(report), "machine", "shift"), out_folder)
    return publish.read_json_lines(spark, out_folder)


# history

def report_as_of(spark: SparkSession, folder: str, until: str = "2024-04-01 00:00:00") -> DataFrame:
    """The month-to-date report recomputed from the lines that had arrived by ``until``."""
    return reports.mtd_shift(load_inputs(spark, folder).synced_by(until))


def report_changes_between(
    spark: SparkSession, folder: str, before: str = "2024-04-01 00:00:00", after: str = "2024-05-01 00:00:00"
) -> DataFrame:
    """Report rows for days before ``before`` that lines arriving between the two times changed."""
    inputs = load_inputs(spark, folder)
    cutoff = F.to_date(F.lit(before).cast("timestamp_ntz"))
    old = reports.mtd_shift(inputs.synced_by(before)).filter(F.col("business_date") < cutoff).alias("o")
    new = reports.mtd_shift(inputs.synced_by(after)).filter(F.col("business_date") < cutoff).alias("n")
    cond = (
        (F.col("o.business_date") == F.col("n.business_date"))
        & F.col("o.machine").eqNullSafe(F.col("n.machine"))
        & (F.col("o.shift") == F.col("n.shift"))
    )
    both = old.join(new, cond, "full_outer")
    differs = (
        F.col("o.business_date").isNull()
        | F.col("n.business_date").isNull()
        | (F.abs(F.col("o.earned") - F.col("n.earned")) > 0.0005)
        | (F.abs(F.col("o.target") - F.col("n.target")) > 0.0005)
    )
    present_o = F.col("o.business_date").isNotNull()
    return both.filter(differs).select(
        F.coalesce("o.business_date", "n.business_date").alias("business_date"),
        F.when(present_o, F.col("o.machine")).otherwise(F.col("n.machine")).alias("machine"),
        F.coalesce("o.shift", "n.shift").alias("shift"),
        F.col("o.earned").alias("earned_before"),
        F.col("n.earned").alias("earned_after"),
        F.col("o.target").alias("target_before"),
        F.col("n.target").alias("target_after"),
    )


def report_history(spark: SparkSession, folder: str, refreshes=None, table_path: str | None = None) -> DataFrame:
    """Write every version of the report with the period in which each row held (a refresh each midnight by default); read it back.

    ``history.report_held_at`` looks up any past report in the table.
    """
    table_path = table_path or run_folder(spark, "report_history")
    inputs = load_inputs(spark, folder)
    history.report_history(inputs.entries, inputs.plans, inputs.rules, refreshes).write.mode("errorifexists").parquet(table_path)
    return spark.read.parquet(table_path)


# data quality

def _typed(spark, folder):
    return TY.type_entries(tables.read_time_entries(spark, folder))


def _cleaned(spark, folder):
    from earnedflow.schemas import ENTRY_COLUMNS

    return TY.map_null_tokens(tables.read_time_entries(spark, folder), ENTRY_COLUMNS)


def dedupe_time_entries(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write the log with exact repeats removed, keeping one copy of each; read it back."""
    out_path = out_path or run_folder(spark, "deduplicated_log")
    quality.dedupe_time_entries(tables.read_time_entries(spark, folder)).write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path).select(
        "line_no", "synced_at", "entry_id", "order_no", "operator", "start_ts", "end_ts", "hours", "copies"
    )


def conflicting_entry_versions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.conflicting_entry_versions(tables.read_time_entries(spark, folder))


def distinct_operators(spark: SparkSession, folder: str) -> DataFrame:
    return quality.distinct_operators(_cleaned(spark, folder))


def hours_interval_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return quality.hours_interval_mismatch(_typed(spark, folder))


def label_variants(spark: SparkSession, folder: str) -> DataFrame:
    return quality.label_variants(_cleaned(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_arrivals(_typed(spark, folder))


def duplicate_press_plans(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_press_plans(TY.type_plans(tables.read_order_plans(spark, folder)))


def orders_without_plan(spark: SparkSession, folder: str) -> DataFrame:
    i = load_inputs(spark, folder)
    return quality.orders_without_plan(i.entries, i.plans)


def plans_without_entries(spark: SparkSession, folder: str) -> DataFrame:
    i = load_inputs(spark, folder)
    return quality.plans_without_entries(i.entries, i.plans)


def stage_hours_by_order(spark: SparkSession, folder: str) -> DataFrame:
    i = load_inputs(spark, folder)
    return quality.stage_hours_by_order(i.entries, i.plans)


def tag_entries_with_shift(spark: SparkSession, folder: str) -> DataFrame:
    return quality.tag_entries_with_shift(_typed(spark, folder))


def top_orders_by_hours(spark: SparkSession, folder: str) -> DataFrame:
    return quality.top_orders_by_hours(_typed(spark, folder))


def operator_machine_hours(spark: SparkSession, folder: str) -> DataFrame:
    return quality.operator_machine_hours(_typed(spark, folder))


def idle_hours_by_stop_code(spark: SparkSession, folder: str) -> DataFrame:
    return quality.idle_hours_by_stop_code(_typed(spark, folder))


def hours_by_entry_type_daily(spark: SparkSession, folder: str) -> DataFrame:
    return quality.hours_by_entry_type_daily(_typed(spark, folder))


def machine_utilization_daily(spark: SparkSession, folder: str) -> DataFrame:
    return quality.machine_utilization_daily(_typed(spark, folder))


def approx_distinct_operators(spark: SparkSession, folder: str) -> DataFrame:
    return quality.approx_distinct_operators(_typed(spark, folder))


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return quality.approx_duration_quantiles(_typed(spark, folder))


# planning analytics

def setup_hours_model(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out accuracy of a setup-hours model trained on the plan, against the planned setup."""
    from earnedflow.operators import analytics

    _, metrics = analytics.setup_hours_model(TY.type_plans(tables.read_order_plans(spark, folder)))
    return metrics


def earned_hours_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Month-end forecast of each machine's earned and target hours."""
    from earnedflow.operators import analytics

    return analytics.earned_hours_forecast(reports.mtd_machine(load_inputs(spark, folder)))


# privacy

def pseudonymize_operators(spark: SparkSession, folder: str, salt: str | None = None, out_path: str | None = None) -> DataFrame:
    """Write the log with operator names replaced by salted aliases; return line_no and alias read back.

    Without a ``salt`` a random one is used once, so the aliases can't be linked to another run's.
    """
    salt = salt or secrets.token_hex(32)
    out_path = out_path or run_folder(spark, "pseudonymized_log")
    privacy.pseudonymize_operators(_cleaned(spark, folder), salt).write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path).select("line_no", "operator_alias")


# sync files

def scan_entries_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """The log's sync lines as 18 text columns."""
    from earnedflow.schemas import ENTRY_COLUMNS

    scanned = text_files.scan_entry_sync_lines(tables.read_entry_sync_lines(spark, folder))
    return scanned.select("line_no", "file_name", *ENTRY_COLUMNS)


def scan_plans_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """The plan's sync lines as text columns."""
    scanned = text_files.scan_plan_sync_lines(tables.read_plan_sync_lines(spark, folder))
    return scanned.select("line_no", "file_name", "order_no", "stage", "description", "planned_setup",
                          "planned_run", "status", "finish_date")


def quarantine_entry_sync_lines(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Validate the log's sync lines; write accepted and quarantined lines side by side; return the rejects."""
    out_folder = out_folder or run_folder(spark, "entry_sync_lines")
    scanned = text_files.scan_entry_sync_lines(tables.read_entry_sync_lines(spark, folder), strict_width=False)
    accepted, quarantined = sync.split_entry_sync_lines(scanned)
    accepted.drop("line_text").write.mode("errorifexists").parquet(f"{out_folder}/accepted")
    quarantined.write.mode("errorifexists").parquet(f"{out_folder}/quarantined")
    return spark.read.parquet(f"{out_folder}/quarantined")


def merge_entry_sync(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Upsert the log's sync lines into the merged log table by entry id; return the table read back.

    The table's present rows (the landed log on the first run) are merged
    with the sync lines and published in their place, so rerunning with the
    same sync files leaves the same rows.
    """
    table_path = table_path or run_folder(spark, "merged_log")
    scanned = text_files.scan_entry_sync_lines(tables.read_entry_sync_lines(spark, folder), strict_width=False)
    if publish.is_published(spark, table_path):
        landed = publish.read_published(spark, table_path)
    else:
        landed = tables.read_time_entries(spark, folder)
    publish.publish_overwrite(sync.merge_entry_sync(landed, scanned), table_path)
    return publish.read_published(spark, table_path).select(
        "entry_id", "source", "order_no", "stage", "machine_no", "machine", "entry_type", "operator",
        "planned_qty", "start_ts", "end_ts", "hours", "produced_qty",
    )


def merge_plan_sync(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Replace re-sent plan stages by their latest sync lines in the merged plan table; read it back.

    As for the log, the table's present rows (the landed plan at first) are
    the input, so a rerun with the same files changes nothing.
    """
    table_path = table_path or run_folder(spark, "merged_plan")
    scanned = text_files.scan_plan_sync_lines(tables.read_plan_sync_lines(spark, folder), strict_width=False)
    if publish.is_published(spark, table_path):
        landed = publish.read_published(spark, table_path)
    else:
        landed = tables.read_order_plans(spark, folder)
    publish.publish_overwrite(sync.merge_plan_sync(landed, scanned), table_path)
    return publish.read_published(spark, table_path).select(
        "source", "line_no", "order_no", "stage", "planned_setup", "planned_run", "status"
    )


def plan_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    scanned = text_files.scan_plan_sync_lines(tables.read_plan_sync_lines(spark, folder), strict_width=False)
    return sync.plan_status_changes(tables.read_order_plans(spark, folder), scanned)

