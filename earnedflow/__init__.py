"""earnedflow: earned-hours analytics for a print plant's shop floor, on Spark.

The library reads the plant's raw time log and production-order plan, types
their Brazilian-format text, credits each completed order's planned setup and
run hours to the operators who worked it, and rolls the credit up into daily
and month-to-date reports by machine, shift and operator.  Every step is a
DataFrame -> DataFrame function built from Spark's own expressions, so the
work is planned by Catalyst and runs on the executors.
"""

from earnedflow.config import PlantRules, DEFAULT_RULES

__all__ = ["PlantRules", "DEFAULT_RULES"]
