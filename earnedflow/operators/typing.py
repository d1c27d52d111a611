"""Typing the raw exports (the log and the plan) into analysable tables.

The log and the plan arrive as text in Brazilian formats.  These jobs map the
exporter's null tokens to null, drop lines without keys, type every column by
its rule, and keep only valid work-order numbers.  Lines the typing drops or
values it cannot type can be listed and counted before a refresh.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnedflow.config import DEFAULT_RULES, PlantRules
from earnedflow.functions import parsing as P
from earnedflow.operators import skew
from earnedflow.schemas import ENTRY_COLUMNS, PLAN_COLUMNS


def map_null_tokens(df: DataFrame, columns, rules: PlantRules = DEFAULT_RULES) -> DataFrame:
    """Every value equal to a null token becomes null, in the given text columns."""
    cols = set(columns)
    return df.selectExpr(*[
        f"{P.null_tokens_sql(P.ref(c), rules.null_tokens)} AS {P.ref(c)}" if c in cols else P.ref(c)
        for c in df.columns
    ])


# strict typing rules of the log: column -> (rule name, SQL of the lenient rule)
_ENTRY_STRICT = {
    "planned_qty": ("T4", P.integral_decimal_sql),
    "hours": ("T1", P.decimal_comma_sql),
    "produced_qty": ("T3", P.grouped_int_sql),
    "hourly_cost": ("T1", P.decimal_comma_sql),
    "total_cost": ("T2", P.grouped_decimal_sql),
}

# strict typing rules of the plan
_PLAN_STRICT = {
    "stage": ("T7", P.plain_int_sql),
    "unit_cost": ("T2", P.grouped_decimal_sql),
    "planned_setup": ("T1", P.decimal_comma_sql),
    "planned_run": ("T2", P.grouped_decimal_sql),
    "effective_setup": ("T1", P.decimal_comma_sql),
    "effective_run": ("T1", P.decimal_comma_sql),
    "total_cost": ("T2", P.grouped_decimal_sql),
    "scheduled_hours": ("T1", P.decimal_comma_sql),
    "printed_qty": ("T2", P.grouped_decimal_sql),
    "budgeted_cost": ("T2", P.grouped_decimal_sql),
}



def _has_bad_value(strict: dict) -> Column:
    return F.expr(" OR ".join(f"({P.ref(c)} IS NOT NULL AND ({rule(P.ref(c))}) IS NULL)" for c, (_, rule) in strict.items()))


def fails_entry_typing() -> Column:
    """Whether a log line, its null tokens mapped, would fail ``type_entries``: it has its keys and a bad strict value."""
    return F.col("order_no").isNotNull() & F.col("machine_no").isNotNull() & _has_bad_value(_ENTRY_STRICT)


def fails_plan_typing() -> Column:
    """Whether a plan line, its null tokens mapped, would fail ``type_plans``."""
    return _has_bad_value(_PLAN_STRICT)


_RAW = "__raw"


def _typed_beside_raw(df: DataFrame, order, lenient: dict, strict: dict) -> DataFrame:
    """The columns of ``order``, typed, and the raw values that strict rules must be able to type."""
    first = []
    for c in order:
        x = P.ref(c)
        if c in strict:
            first += [f"{strict[c][1](x)} AS {x}", f"{x} AS {P.ref(c + _RAW)}"]
        elif c in lenient:
            first.append(f"{lenient[c](x)} AS {x}")
        else:
            first.append(x)
    return df.selectExpr(*first)


def _faults(strict: dict) -> list[tuple[Column, Column]]:
    """For each strict column whether its raw value can't be typed, and the message that says so."""
    return [(F.col(c + _RAW).isNotNull() & F.col(c).isNull(), F.concat(F.lit(f"{rule}: cannot type {c} value "), F.col(c + _RAW)))
            for c, (rule, _) in strict.items()]


def _typed_then_checked(df: DataFrame, order, lenient: dict, strict: dict, keep: Column) -> DataFrame:
    """The typed rows for which ``keep`` holds; any value that a strict rule can't type fails the job.

    Checks and ``keep`` are one condition, so the optimizer can neither test ``keep``
    first nor leave out the checks of columns that nobody reads.
    """
    for bad, message in _faults(strict):
        keep = F.when(bad, F.raise_error(message).cast("boolean")).otherwise(keep)
    return _typed_beside_raw(df, order, lenient, strict).filter(keep).select(*order)


_ENTRY_LENIENT = {
    "stage": P.stage_or_zero_sql,
    "start_ts": P.timestamp_sql,
    "end_ts": P.timestamp_sql,
    "avg_output": P.grouped_int_sql,
}


def type_entries(raw: DataFrame, rules: PlantRules = DEFAULT_RULES, keep: Sequence[str] = ()) -> DataFrame:
    """The typed log: null tokens mapped, keyless lines dropped, all columns typed, valid orders kept.

    Returns line_no, synced_at and the 18 log columns, typed, and the columns ``keep`` as they are.  Repeated lines
    stay.  A non-null value that a strict rule (T1-T4) cannot type fails the job.
    """
    df = map_null_tokens(raw, ENTRY_COLUMNS, rules)
    df = df.dropna(subset=["order_no", "machine_no"])
    valid = P.valid_order("order_no", rules.order_pattern)
    return _typed_then_checked(df, ["line_no", "synced_at", *ENTRY_COLUMNS, *keep], _ENTRY_LENIENT, _ENTRY_STRICT, valid)


def type_current_entries(raw: DataFrame, rules: PlantRules = DEFAULT_RULES) -> DataFrame:
    """``type_entries`` of the current version of each entry: of the lines with one entry_id, the one with the largest line_no.

    Lines are typed before the shuffle that finds the current ones, since typed values are much smaller than their texts.
    What is wrong with a line goes with it, and counts only if the line is current.
    """
    columns = ["line_no", "synced_at", *ENTRY_COLUMNS]
    # Versions share the text of the id, even where that text stands for null.
    df = map_null_tokens(raw, [c for c in ENTRY_COLUMNS if c != "entry_id"], rules)
    has_keys = F.col("order_no").isNotNull() & F.col("machine_no").isNotNull()
    fault = F.coalesce(*[F.when(bad, message) for bad, message in _faults(_ENTRY_STRICT)])
    typed = _typed_beside_raw(df, columns, _ENTRY_LENIENT, _ENTRY_STRICT).select(
        *columns, F.when(has_keys, fault).alias("fault"),
        (has_keys & P.valid_order("order_no", rules.order_pattern)).alias("valid"))
    current = skew.first_rows(typed, ["entry_id"], F.desc("line_no"))
    keep = F.when(F.col("fault").isNotNull(), F.raise_error(F.col("fault")).cast("boolean")).otherwise(F.col("valid"))
    return map_null_tokens(current.filter(keep).select(*columns), ["entry_id"], rules)


def order_planned_quantity(typed_entries: DataFrame) -> DataFrame:
    """Per order, the largest planned quantity over all of its lines (every stage and type)."""
    return typed_entries.groupBy("order_no").agg(F.max("planned_qty").alias("order_planned_qty"))


PREPARED_ENTRY_COLUMNS = (
    "line_no", "entry_id", "order_no", "stage", "machine_no", "machine", "entry_type", "operator_no",
    "operator", "planned_qty", "start_ts", "end_ts", "hours", "produced_qty", "avg_output", "stop_code",
    "hourly_cost", "total_cost", "order_planned_qty",
)


def prepare_entries(raw: DataFrame, rules: PlantRules = DEFAULT_RULES, keep_synced_at: bool = False) -> DataFrame:
    """The typed log with each line's order planned quantity attached.

    The per-order maximum is a partial (map-side) aggregation.  Up to ``skew.FEW_KEYS`` orders are sent to every task, so
    the lines stay where they are; with more, a salted join keeps a standing order's many lines from landing in one task.
    """
    typed = type_entries(raw, rules)
    per_order = order_planned_quantity(typed)
    if raw.select("order_no").distinct().count() <= skew.FEW_KEYS:
        out = typed.join(F.broadcast(per_order), "order_no", "left")
    else:
        out = skew.attach_key_values(typed, per_order, ["order_no"], "line_no", rules.salt_buckets)
    cols = list(PREPARED_ENTRY_COLUMNS) + (["synced_at"] if keep_synced_at else [])
    return out.select(*cols)


def type_plans(raw: DataFrame, rules: PlantRules = DEFAULT_RULES) -> DataFrame:
    """The typed plan: null tokens mapped, decimals, integers and dates typed, valid orders kept.

    Returns line_no, synced_at and the plan columns; duplicate plans and
    repeated lines stay.  A strict-rule error in a typed column fails the job.
    """
    df = map_null_tokens(raw, PLAN_COLUMNS, rules)
    lenient = {c: P.date_sql for c in ("start_date", "calc_start_date", "calc_end_date", "finish_date")}
    valid = P.valid_order("order_no", rules.order_pattern)
    return _typed_then_checked(df, ["line_no", "synced_at", *PLAN_COLUMNS], lenient, _PLAN_STRICT, valid)


PREPARED_PLAN_COLUMNS = (
    "line_no", "order_no", "stage", "stage_type", "description", "order_type", "unit_cost",
    "planned_setup", "planned_run", "effective_setup", "effective_run", "total_cost", "scheduled_hours",
    "status", "printed_qty", "start_date", "calc_start_date", "calc_end_date", "finish_date", "budgeted_cost",
)


def prepare_plans(raw: DataFrame, rules: PlantRules = DEFAULT_RULES) -> DataFrame:
    """The typed plan in its published column set."""
    return type_plans(raw, rules).select(*PREPARED_PLAN_COLUMNS)


def dropped_entry_lines(raw: DataFrame, rules: PlantRules = DEFAULT_RULES) -> DataFrame:
    """The log lines typing drops, with the reason: 'missing_key' or 'bad_order_no'."""
    df = map_null_tokens(raw.select("line_no", "order_no", "machine_no"), ["order_no", "machine_no"], rules)
    reason = (
        F.when(F.col("order_no").isNull() | F.col("machine_no").isNull(), F.lit("missing_key"))
        .when(~P.valid_order("order_no", rules.order_pattern), F.lit("bad_order_no"))
    )
    return df.withColumn("reason", reason).filter(F.col("reason").isNotNull())


# Typed log columns and the rule that types each, in audit order.
AUDITED_ENTRY_COLUMNS = (
    ("hours", "T1"), ("hourly_cost", "T1"), ("total_cost", "T2"), ("produced_qty", "T3"),
    ("planned_qty", "T4"), ("avg_output", "T5"), ("stage", "T6"), ("start_ts", "T8"), ("end_ts", "T8"),
)

_LENIENT_SQL = {
    "T1": P.decimal_comma_sql,
    "T2": P.grouped_decimal_sql,
    "T3": P.grouped_int_sql,
    "T4": P.integral_decimal_sql,
    "T5": P.grouped_int_sql,
    "T6": P.stage_suffix_sql,
    "T8": P.timestamp_sql,
}


def raw_value_audit(raw: DataFrame, rules: PlantRules = DEFAULT_RULES) -> DataFrame:
    """Per typed log column: how many values are null tokens and how many its rule rejects.

    One pass over the log: every count is a conditional sum in a single global
    aggregation (partial per task, merged once), then unpivoted to one row per column.
    """
    aggs = []
    for c, rule in AUDITED_ENTRY_COLUMNS:
        value = P.null_tokens_sql(P.ref(c), rules.null_tokens)
        typed = _LENIENT_SQL[rule](f"({value})")
        aggs.append(F.expr(f"count_if(({value}) IS NULL)").alias(f"{c}__null"))
        aggs.append(F.expr(f"count_if(({value}) IS NOT NULL AND ({typed}) IS NULL)").alias(f"{c}__rejected"))
    wide = raw.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(rule).alias("rule"),
            F.col(f"{c}__null").alias("null_values"),
            F.col(f"{c}__rejected").alias("rejected"),
        )
        for c, rule in AUDITED_ENTRY_COLUMNS
    ]))
    return wide.select(rows.alias("r")).select("r.*")
