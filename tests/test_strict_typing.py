"""A value that a strict rule can't type stops the job, wherever it stands and whoever reads it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from earnedflow.operators.typing import fails_entry_typing, prepare_entries, prepare_plans
from earnedflow.schemas import ENTRY_COLUMNS, ENTRY_TEXT_SCHEMA
from earnedflow.sources import tables


@pytest.mark.parametrize("read, prepare, column", [
    (tables.read_time_entries, prepare_entries, "hours"),
    (tables.read_time_entries, prepare_entries, "hourly_cost"),
    (tables.read_order_plans, prepare_plans, "budgeted_cost"),
])
def test_bad_value_on_a_line_with_an_invalid_order(spark, small_dir, read, prepare, column):
    good = read(spark, small_dir).limit(50)
    # made up for the test: a value that no rule can read
    bad = good.limit(1).withColumns({"order_no": F.lit("12"), column: F.lit("x,y"), **(
        {"machine_no": F.lit("7")} if "machine_no" in good.columns else {})})
    assert prepare(good).count() <= 50
    with pytest.raises(Exception, match="cannot type " + column):
        prepare(good.union(bad)).select("order_no").collect()


def test_lines_that_would_stop_the_typing_are_told_apart(spark):
    # made-up log lines: good, bad hours, bad hours without a machine, impossible end time
    changes = [{}, {"hours": "abc"}, {"hours": "abc", "machine_no": None}, {"end_ts": "31/02/2024-10:00"}]
    rows = [tuple((({"order_no": "100001", "machine_no": "1"} | change).get(c)) for c in ENTRY_COLUMNS) for change in changes]
    lines = spark.createDataFrame(rows, ENTRY_TEXT_SCHEMA)
    assert [r.fails for r in lines.select(fails_entry_typing().alias("fails")).collect()] == [False, True, False, False]
