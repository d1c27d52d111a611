"""What the jobs over the whole log send through a shuffle: each line at most once, and only what is read of it."""

from __future__ import annotations

import re

import pytest

from earnedflow.operators import history, quality, skew, typing
from earnedflow.plans import batch
from earnedflow.sources import tables


def plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString() + df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def no_small_tables(spark):
    """Joins are planned as if every table were large."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_few_keys_leave_the_rows_where_they_are(spark, no_small_tables, monkeypatch):
    rows, keys = spark.range(100).withColumnRenamed("id", "key"), spark.range(0, 200, 7).withColumnRenamed("id", "key")
    few = skew.rows_with_keys(rows, keys)
    assert "Exchange hashpartitioning" not in plan(few)
    monkeypatch.setattr(skew, "FEW_KEYS", 3)
    many = skew.rows_with_keys(rows, keys)
    assert "Exchange hashpartitioning" in plan(many)
    assert sorted(few.collect()) == sorted(many.collect()) and few.count() == 15


def test_repeated_lines_are_removed_in_one_shuffle(spark, small_dir):
    deduped = plan(quality.dedupe_time_entries(tables.read_time_entries(spark, small_dir)))
    assert "HashAggregate" not in deduped and deduped.count("Exchange hashpartitioning") == 1


# Nobody reads the average output of these.
UNREAD = {
    "repeated_setups": lambda spark, folder: batch.repeated_setups(spark, folder),
    "operator_double_booking": lambda spark, folder: batch.operator_double_booking(spark, folder),
    "operator_speed_comparison": lambda spark, folder: batch._current_entries(spark, folder).select("operator_no", "hours"),
    "order_cost_variance": lambda spark, folder: batch.order_cost_variance(spark, folder),
    "order_waiting_time": lambda spark, folder: batch.order_waiting_time(spark, folder),
}


@pytest.mark.parametrize("name", UNREAD)
def test_current_entries_carry_only_what_is_read(spark, small_dir, name):
    entries = plan(UNREAD[name](spark, small_dir))
    assert "entry_id" in entries and "avg_output" not in entries


@pytest.mark.parametrize("name", ["operator_double_booking", "operator_speed_comparison", "order_cost_variance", "order_waiting_time"])
def test_current_entries_are_typed_before_their_shuffle(spark, small_dir, name):
    steps = UNREAD[name](spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "AS fault#" in steps[steps.rindex("Window ["):]


def test_versions_are_compared_by_digest(spark, small_dir):
    assert "keys=[entry_id#" in plan(quality.conflicting_entry_versions(tables.read_time_entries(spark, small_dir)))
    line = dict.fromkeys(quality.ENTRY_COLUMNS, "x") | {"entry_id": "1"}
    # Made up for the test: the same characters, dealt differently over the fields, and a null beside its mark.
    lines = [{"operator": "ab", "machine": "c"}, {"operator": "a", "machine": "bc"}, {"operator": None}, {"operator": "n"}, {"operator": "n"}]
    raw = spark.createDataFrame([(i, *(line | change).values()) for i, change in enumerate(lines)],
                                "line_no long, " + ", ".join(f"{c} string" for c in quality.ENTRY_COLUMNS))
    [found] = quality.conflicting_entry_versions(raw).collect()
    assert (found.versions, found.lines, found.first_line, found.last_line) == (4, 5, 0, 4)


def test_few_orders_leave_the_typed_lines_where_they_are(spark, small_dir, no_small_tables, monkeypatch):
    raw = tables.read_time_entries(spark, small_dir)
    few = typing.prepare_entries(raw)
    assert "SortMergeJoin" not in plan(few)
    monkeypatch.setattr(skew, "FEW_KEYS", 3)
    many = typing.prepare_entries(raw)
    assert "SortMergeJoin" in plan(many)
    assert few.count() > 0 and few.exceptAll(many).count() == many.exceptAll(few).count() == 0


def test_history_repeats_groups_for_every_refresh_only_after_their_last_shuffle(spark, small_dir, no_small_tables):
    inputs = batch.load_inputs(spark, small_dir)
    exchanges = re.findall(r"Exchange hashpartitioning\((.*?)\)?, \d+\)", plan(history.report_history(inputs.entries, inputs.plans)))
    by_order = {re.sub(r"#\d+L?", "", keys) for keys in exchanges if keys.startswith("order_no")}
    # Each refresh's log lines are summed up by machine; then an order's groups are dealt out once, and not again per refresh.
    assert "order_no, part" in by_order
    assert [keys for keys in by_order if "operator" in keys or "machine" in keys] == ["order_no, operator, _groupingexpression, machine, refresh"]
