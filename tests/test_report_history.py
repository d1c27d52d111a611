"""The report history against the report computed anew for every refresh."""

from __future__ import annotations

import datetime as dt
import os

from earnedflow.operators import history
from earnedflow.operators.allocation_sql import mtd_ctes
from earnedflow.plans import batch
from tests.oracle import duckdb_rows

VALUES = ("earned", "earned_mtd", "target", "target_mtd")


def _published(folder, time):
    _, rows = duckdb_rows(folder, mtd_ctes(str(time)) + "\nSELECT * FROM mtd_shift")
    return {(r["business_date"], r["machine"], r["shift"]): tuple(round(float(r[v]), 3) + 0.0 for v in VALUES) for r in rows}


def _expected(folder, times):
    """Periods of every row, from one report a refresh."""
    open_rows, periods = {}, set()
    for time in times:
        now = _published(folder, time)
        for key in [k for k, (values, _) in open_rows.items() if now.get(k) != values]:
            values, since = open_rows.pop(key)
            periods.add((*key, since, time, *values))
        for key, values in now.items():
            open_rows.setdefault(key, (values, time))
    return periods | {(*key, since, None, *values) for key, (values, since) in open_rows.items()}


def _rows(df):
    return [(r.business_date, r.machine, r.shift, r.held_from, r.held_to, *(round(r[v], 3) + 0.0 for v in VALUES)) for r in df.collect()]


def test_history_holds_every_midnights_report(spark, small_dir):
    _, [span] = duckdb_rows(small_dir, """SELECT min(t) AS first, max(t) AS last FROM (
        SELECT synced_at AS t FROM time_entries UNION ALL SELECT synced_at FROM order_plans)""")
    midnight = dt.datetime.combine(span["first"].date(), dt.time())
    times = [midnight + dt.timedelta(days=d) for d in range((span["last"] - midnight).days + 2)]
    got = _rows(batch.report_history(spark, small_dir))
    assert len(got) == len(set(got))
    assert set(got) == _expected(small_dir, times)


def test_given_refreshes_and_lookup(spark, small_dir, scratch_dir):
    times = ["2024-02-10 07:30:00", "2024-03-15 00:00:00", "2024-05-01 12:00:00"]
    table = os.path.join(scratch_dir, "history")
    batch.report_history(spark, small_dir, times, table)
    stored = spark.read.parquet(table)
    assert {str(r.held_from) for r in stored.select("held_from").distinct().collect()} <= set(times)
    for time in times:
        held = history.report_held_at(stored, time).select("business_date", "machine", "shift", *VALUES)
        got = {tuple(r)[:3]: tuple(round(v, 3) + 0.0 for v in tuple(r)[3:]) for r in held.collect()}
        assert got == _published(small_dir, time) and got


def test_history_of_empty_tables(spark, small_dir):
    inputs = batch.load_inputs(spark, small_dir)
    assert history.report_history(inputs.entries.limit(0), inputs.plans).count() == 0
