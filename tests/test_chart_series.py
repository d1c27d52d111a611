"""The chart series of a published report under each filter, and the consistency check on a report with a fault."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from earnedflow.operators import quality
from earnedflow.plans import reports
from earnedflow.plans.inputs import load_inputs

ROWS = [  # made up for the test
    ("2024-01-05", "IMP-1", "1 Turno", 1.0), ("2023-01-07", "IMP-1", "2 Turno", 2.0), ("2024-02-01", "IMP-2", "1 Turno", 3.0),
    ("2024-01-02", None, "3 Turno", 4.0), ("2024-12-31", "IMP-2", "2 Turno", 5.0),
]


def test_consistency_check_counts_a_wrong_running_total(spark, small_dir):
    inputs = load_inputs(spark, small_dir)
    report = reports.mtd_shift(inputs)
    wrong = report.withColumn("earned_mtd", F.col("earned_mtd") + 1)
    got = quality.report_consistency_check(reports.detail(inputs), wrong, reports.mtd_machine(inputs)).collect()
    months = report.select("machine", "shift", F.trunc("business_date", "MM")).distinct().count()
    assert {r.check: r.violations for r in got}["mtd_month_end"] == months
