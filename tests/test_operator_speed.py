"""Operator speeds against a plain least-squares solution, and the laws they keep."""

from __future__ import annotations

import re

import numpy as np
import pytest

from earnedflow.operators import speed


def _solved(rows):
    """The effects that minimise the weighted squares, from one dense system."""
    jobs = {j: i for i, j in enumerate(sorted({r[0] for r in rows}))}
    people = {o: i + len(jobs) for i, o in enumerate(sorted({r[1] for r in rows}))}
    a, b = [], []
    for job, operator, hours, quantity in rows:
        line = np.zeros(len(jobs) + len(people))
        line[[jobs[job], people[operator]]] = hours**0.5
        a.append(line)
        b.append(hours**0.5 * np.log(quantity / hours))
        shrink = np.zeros_like(line)
        shrink[people[operator]] = (0.01 * hours) ** 0.5
        a.append(shrink)
        b.append(0.0)
    effects = np.linalg.lstsq(np.array(a), np.array(b), rcond=None)[0]
    return {o: np.exp(effects[i]) for o, i in people.items()}


def _entries(spark, rows):
    return spark.createDataFrame(
        [(o, 201, "7", kind, who, h, q) for o, who, h, q, kind in rows],
        "order_no string, stage long, machine_no string, entry_type string, operator_no string, hours double, produced_qty long")


def test_chain_of_operators_and_one_alone(spark):
    # A long chain, each link sharing one job, is the slowest case to solve.
    rows = [(f"{100000 + i + d}", f"{i}", 1.0 + i % 3, 1000 + 100 * (i % 7) + 50 * d, "Produção") for i in range(30) for d in (0, 1)]
    alone = [("200000", "alone", 2.0, 9000, "Produção"), ("200000", "idle", 2.0, 10, "Ocioso"), ("200000", None, 1.0, 10, "Produção")]
    got = {r.operator_no: r.speed_factor for r in speed.operator_speed_comparison(_entries(spark, rows + alone)).collect()}
    expected = _solved([r[:4] for r in rows])
    assert got.pop("alone") == 1 and set(got) == set(expected)
    assert all(got[o] == pytest.approx(f, rel=1e-3) for o, f in expected.items())


def test_no_entries(spark):
    assert speed.operator_speed_comparison(_entries(spark, []).limit(0)).count() == 0


def test_jobs_are_brought_together_once(spark, monkeypatch):
    """Only sums per operator are shuffled in the steps that look for the effects."""
    plans, off_job_mean = [], speed._off_job_mean

    def noted(*args):
        summed = off_job_mean(*args)
        summed.collect()
        plans.append(summed._jdf.queryExecution().executedPlan().toString())
        return summed

    monkeypatch.setattr(speed, "_off_job_mean", noted)
    rows = [(f"{100000 + i // 2}", f"{i % 5}", 1.0 + i % 3, 1000 + 100 * (i % 7), "Produção") for i in range(40)]
    assert speed.operator_speed_comparison(_entries(spark, rows)).count() == 5
    assert len(plans) > 2
    for steps in plans:
        # What lies under the kept table was done once.
        shuffles = re.findall(r"Exchange hashpartitioning\((\w+)#", steps.split("== Initial Plan ==")[0].split("InMemoryRelation")[0])
        assert shuffles == ["operator_no"]
