"""The typed inputs every report starts from."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnedflow.config import DEFAULT_RULES, PlantRules
from earnedflow.operators import typing as TY
from earnedflow.sources import tables


@dataclass
class PlantInputs:
    """Landed and typed log and plan of one plant."""

    raw_entries: DataFrame
    raw_plans: DataFrame
    rules: PlantRules = DEFAULT_RULES

    @property
    def entries(self) -> DataFrame:
        """The typed log (type_entries)."""
        return TY.type_entries(self.raw_entries, self.rules)

    @property
    def plans(self) -> DataFrame:
        """The typed plan (type_plans)."""
        return TY.type_plans(self.raw_plans, self.rules)

    def synced_by(self, until) -> "PlantInputs":
        """Only the lines that had arrived by ``until`` (a timestamp or 'yyyy-MM-dd HH:mm' text)."""
        t = F.lit(until).cast("timestamp_ntz")
        return PlantInputs(
            self.raw_entries.filter(F.col("synced_at") <= t),
            self.raw_plans.filter(F.col("synced_at") <= t),
            self.rules,
        )


def load_inputs(spark: SparkSession, folder: str, rules: PlantRules = DEFAULT_RULES) -> PlantInputs:
    """Read the landed log and plan of ``folder`` with their fixed schemas."""
    return PlantInputs(tables.read_time_entries(spark, folder), tables.read_order_plans(spark, folder), rules)
