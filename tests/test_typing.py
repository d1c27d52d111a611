"""Typing the landed log: strict rules stop the job, lenient ones give null, keyless lines are dropped first."""

from __future__ import annotations

import datetime as dt

import pytest

from earnedflow.operators import typing as TY
from earnedflow.sources.tables import LANDED_ENTRY_SCHEMA


def line(line_no, order="100001", machine_no="101", hours="1,5", avg="1.200"):
    # made up for the test: one landed log line
    return (line_no, dt.datetime(2024, 2, 1, 8), f"E{line_no}", order, order + "201", "1", machine_no, "IMP-0001",
            "Produção", "7", "Ana", "1.000,00", "01/02/2024-06:00", "01/02/2024-07:30", hours, "150", avg, None,
            "120,00", "180,00")


def test_strict_rule_stops_the_job(spark):
    raw = spark.createDataFrame([line(1), line(2, hours="1.234,5")], LANDED_ENTRY_SCHEMA)
    with pytest.raises(Exception, match="T1: cannot type hours"):
        TY.prepare_entries(raw).collect()


def test_keyless_lines_are_dropped_before_typing(spark):
    raw = spark.createDataFrame([line(1), line(2, machine_no="NA", hours="1.234,5")], LANDED_ENTRY_SCHEMA)
    rows = TY.prepare_entries(raw).collect()
    assert [r.line_no for r in rows] == [1]
    assert float(rows[0].hours) == 1.5 and rows[0].planned_qty == 1000 and rows[0].order_planned_qty == 1000


def test_lenient_rule_gives_null(spark):
    raw = spark.createDataFrame([line(1, avg="n/d"), line(2, avg="-")], LANDED_ENTRY_SCHEMA)
    assert [r.avg_output for r in TY.prepare_entries(raw).collect()] == [None, None]


def test_only_the_current_version_of_an_entry_counts(spark):
    def version(line_no, entry_id, **values):
        return (line_no, None, entry_id, *line(line_no, **values)[3:])

    good = [version(1, "a", hours="x"), version(2, "a"), version(3, "b"), version(4, "b", machine_no="NA", hours="x"),
            version(5, "c"), version(6, "c", order="12"), version(7, "NA"), version(8, "null"), version(9, "NA")]
    rows = TY.type_current_entries(spark.createDataFrame(good, LANDED_ENTRY_SCHEMA)).collect()
    assert sorted((r.line_no, r.entry_id, float(r.hours)) for r in rows) == [(2, "a", 1.5), (8, None, 1.5), (9, None, 1.5)]
    bad = spark.createDataFrame([*good, version(10, "a", order="12", hours="x")], LANDED_ENTRY_SCHEMA)
    with pytest.raises(Exception, match="T1: cannot type hours value x"):
        TY.type_current_entries(bad).select("line_no").collect()
