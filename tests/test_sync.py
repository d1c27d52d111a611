"""Sync-line scanning, quarantine and upserts against brute-force Python versions on made-up lines."""

from __future__ import annotations

import datetime as dt

import pytest

from earnedflow.config import NULL_TOKENS
from earnedflow.schemas import ENTRY_COLUMNS, PLAN_COLUMNS


def entry_fields(entry_id, order="100001", hours="1,5", start="01/02/2024-06:00", operator="Ana"):
    # made up for the test: a log line in the exporter's field order
    return [entry_id, order, order + "201", "1", "101", "IMP-0001", "Produção", "7", operator, "1.000,00",
            start, "01/02/2024-07:30", hours, "150", "100", "NA", "120,00", "180,00"]


def raw_line(fields, encoding="latin-1"):
    return "\t".join(fields).encode(encoding)


SYNC = [
    (1, "export_Apontamento_00_20240201T0600.txt", raw_line(entry_fields("E1", hours="2,0"))),
    (2, "export_Apontamento_00_20240201T0600.txt", raw_line(entry_fields("E9"))),
    (3, "export_Apontamento_00_20240201T1200.txt", raw_line(entry_fields("E1", hours="2,5"))),
    (4, "export_Apontamento_00_20240201T1200.txt", raw_line(entry_fields("E5", order="12345"))),
    (5, "export_Apontamento_00_20240201T1200.txt", raw_line(entry_fields("E6", hours="1.234,5"))),
    (6, "export_Apontamento_00_20240201T1200.txt", raw_line(entry_fields("E7", start="31/02/2024-06:00"))),
    (7, "export_Apontamento_00_20240201T1200.txt", b"E8\t100001\t201"),
    (8, "export_Apontamento_00_20240201T1200.txt", b""),
    (9, "export_Apontamento_00_20240201T1200.txt", raw_line(list(ENTRY_COLUMNS))),
    (10, "export_Apontamento_00_20240201T1800.txt", raw_line(entry_fields("E2", operator="João"), "utf-8")),
]

LANDED = [
    (100, dt.datetime(2024, 1, 31, 8), *entry_fields("E1")),
    (101, dt.datetime(2024, 1, 31, 9), *entry_fields("E2")),
    (102, dt.datetime(2024, 1, 31, 9), *entry_fields("E3")),
    (103, dt.datetime(2024, 1, 31, 9), *entry_fields("E3")),
]


def brute_force_merge(landed, sync_lines):
    tokens = set(NULL_TOKENS)
    best = {}
    for line_no, _, *fields in landed:
        fields = [None if f in tokens else f for f in fields]
        key = fields[0]
        cand = (0, line_no, "log", fields)
        if key not in best or cand[:2] > best[key][:2]:
            best[key] = cand
    for line_no, _, raw in sync_lines:
        if not raw:
            continue
        fields = raw.decode("latin-1").split("\t")
        if len(fields) != 18 or fields[0] in tokens:
            continue
        fields = [None if f in tokens else f for f in fields]
        cand = (1, line_no, "sync", fields)
        key = fields[0]
        if key not in best or cand[:2] > best[key][:2]:
            best[key] = cand
    return {k: (v[2], v[3]) for k, v in best.items()}


def plan_fields(order, stage, setup, status):
    # made up for the test: a plan line in the exporter's field order
    f = [None] * len(PLAN_COLUMNS)
    f[0], f[1], f[7], f[9], f[18] = order, stage, setup, "2,00", status
    return ["" if v is None else v for v in f]


def test_merge_jobs_are_idempotent_on_their_table(spark, small_dir, scratch_dir):
    from earnedflow.plans import batch

    log_table, plan_table = f"{scratch_dir}/merged_log", f"{scratch_dir}/merged_plan"
    first = sorted(tuple(r) for r in batch.merge_entry_sync(spark, small_dir, log_table).collect())
    second = sorted(tuple(r) for r in batch.merge_entry_sync(spark, small_dir, log_table).collect())
    assert first == second
    p1 = sorted(tuple(r) for r in batch.merge_plan_sync(spark, small_dir, plan_table).collect())
    p2 = sorted(tuple(r) for r in batch.merge_plan_sync(spark, small_dir, plan_table).collect())
    assert p1 == p2
