"""Positional column names of the plant's two exports.

Both exports are headerless text; their columns are known only by position.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The time log ("Apontamento") export, in file order.
ENTRY_COLUMNS = (
    "entry_id", "order_no", "stage", "entry_no", "machine_no", "machine",
    "entry_type", "operator_no", "operator", "planned_qty", "start_ts", "end_ts",
    "hours", "produced_qty", "avg_output", "stop_code", "hourly_cost", "total_cost",
)

# The production-order plan ("Ordem de Produção") export, in file order.
PLAN_COLUMNS = (
    "order_no", "stage", "stage_type", "description", "order_type", "machine_code",
    "unit_cost", "planned_setup", "input_count", "planned_run", "effective_setup",
    "effective_run", "unit", "total_cost", "impressions", "scheduled_hours", "die_no",
    "scheduled_machine_no", "status", "sequence", "percent_done", "printed_qty",
    "start_date", "calc_start_date", "calc_end_date", "finish_date", "stop_code",
    "budgeted_cost",
)


def text_schema(columns) -> T.StructType:
    """An all-text schema: exports are read as strings and typed explicitly, never inferred."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


ENTRY_TEXT_SCHEMA = text_schema(ENTRY_COLUMNS)
PLAN_TEXT_SCHEMA = text_schema(PLAN_COLUMNS)
