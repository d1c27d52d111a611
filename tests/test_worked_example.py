"""The earned-hours method on a small hand-checked plant."""

from __future__ import annotations

import datetime as dt

import pytest

from earnedflow.operators import allocation, rollups
from tests import worked_example as W


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(float(a) - float(b)) < 1e-9


@pytest.fixture(scope="module")
def detail(spark):
    return allocation.earned_detail(W.typed_entries(spark), W.typed_plans(spark))


@pytest.fixture(scope="module")
def short_detail(spark):
    return allocation.earned_detail(W.typed_entries(spark), W.typed_plans(spark), shift_rule="short_run")


def test_earned_detail_matches_hand_computation(detail):
    got = {(r.order_no, r.operator): r for r in detail.collect()}
    assert len(got) == len(W.EXPECTED_DETAIL)
    for exp in W.EXPECTED_DETAIL:
        r = got[(exp[0], exp[1])]
        assert r.machine == exp[2]
        values = [r.actual_setup, r.actual_run, r.capped_qty, r.adjusted_run, r.earned_setup, r.earned_run,
                  r.earned_total, r.target_setup, r.target_run, r.target_total]
        for v, e in zip(values, exp[3:13]):
            assert _close(v, e), (exp[:2], values, exp[3:13])
        assert r.business_date == dt.date.fromisoformat(exp[13])
        assert r.shift == exp[14]
        assert _close(r.minutes_since_boundary, exp[15])


def test_short_run_variant(short_detail):
    got = {(r.order_no, r.operator): r for r in short_detail.collect()}
    for exp in W.EXPECTED_DETAIL:
        r = got[(exp[0], exp[1])]
        assert _close(r.duration_minutes, exp[16])
        assert r.shift == exp[17]
        assert _close(r.earned_total, exp[9])


def test_mtd_by_shift(detail):
    got = rollups.mtd_by_shift(rollups.daily_by_shift(detail)).collect()
    got = {(str(r.business_date), r.machine, r.shift): r for r in got}
    assert len(got) == len(W.EXPECTED_MTD_BY_SHIFT)
    for d, m, e, emtd, t, tmtd, s in W.EXPECTED_MTD_BY_SHIFT:
        r = got[(d, m, s)]
        assert [_close(a, b) for a, b in zip([r.earned, r.earned_mtd, r.target, r.target_mtd], [e, emtd, t, tmtd])] == [True] * 4


def test_mtd_by_machine(short_detail):
    got = rollups.mtd_by_machine(rollups.daily_by_operator(short_detail)).collect()
    got = {(str(r.business_date), r.machine): r for r in got}
    assert len(got) == len(W.EXPECTED_MTD_BY_MACHINE)
    for d, m, e, emtd, t, tmtd in W.EXPECTED_MTD_BY_MACHINE:
        r = got[(d, m)]
        assert [_close(a, b) for a, b in zip([r.earned, r.earned_mtd, r.target, r.target_mtd], [e, emtd, t, tmtd])] == [True] * 4


def test_first_machine_comes_from_working_lines(spark):
    """The group's machine is the first named machine among its working lines, by line number."""
    from decimal import Decimal

    base = dict(stage=201, operator="Ana", planned_qty=100, hours=Decimal("1"), produced_qty=10)
    lines = [  # made up for the test: line, machine, entry type
        (1, "M0", "Ocioso"), (2, None, "Produção"), (3, "M2", "Produção"), (4, "M1", "Acerto"),
    ]
    rows = []
    for line_no, machine, etype in lines:
        ts = W._ts(f"2024-02-01 0{line_no + 5}:00")
        rows.append((line_no, ts, f"E{line_no}", "100100", base["stage"], "9", machine, etype, None, base["operator"],
                     base["planned_qty"], ts, ts, base["hours"], base["produced_qty"], None, None, None, None))
    entries = spark.createDataFrame(rows, W.TYPED_ENTRY_SCHEMA)
    plans = spark.createDataFrame([(1, "100100", 201, Decimal("1"), Decimal("2"), "Concluído")], W.TYPED_PLAN_SCHEMA)
    got = allocation.earned_detail(entries, plans).collect()
    assert [r.machine for r in got] == ["M2"]
