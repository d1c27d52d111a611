"""The earned-hours report chain as composable steps over ``PlantInputs``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from earnedflow.config import DEFAULT_RULES, PlantRules
from earnedflow.operators import allocation, rollups
from earnedflow.plans.inputs import PlantInputs


def report(typed_entries: DataFrame, typed_plans: DataFrame, rules: PlantRules = DEFAULT_RULES) -> DataFrame:
    """The published report, month-to-date per machine and shift, of a typed log and plan."""
    return rollups.mtd_by_shift(rollups.daily_by_shift(allocation.earned_detail(typed_entries, typed_plans, rules), rules), rules)


def detail(inputs: PlantInputs, stage: int | None = None) -> DataFrame:
    return allocation.earned_detail(inputs.entries, inputs.plans, inputs.rules, stage=stage)


def short_run_detail(inputs: PlantInputs) -> DataFrame:
    return allocation.earned_detail(inputs.entries, inputs.plans, inputs.rules, shift_rule="short_run")


def daily_shift(inputs: PlantInputs) -> DataFrame:
    return rollups.daily_by_shift(detail(inputs), inputs.rules)


def daily_operator(inputs: PlantInputs) -> DataFrame:
    return rollups.daily_by_operator(short_run_detail(inputs), inputs.rules)


def mtd_shift(inputs: PlantInputs) -> DataFrame:
    """The published report: month-to-date per machine and shift."""
    return rollups.mtd_by_shift(daily_shift(inputs), inputs.rules)


def mtd_machine(inputs: PlantInputs) -> DataFrame:
    return rollups.mtd_by_machine(daily_operator(inputs), inputs.rules)


def mtd_operator(inputs: PlantInputs) -> DataFrame:
    return rollups.mtd_by_operator(daily_operator(inputs), inputs.rules)
