"""A small hand-checked plant: typed log lines and plans with expected results.

All rows are made up for the tests; the expected values are worked out by hand
from the earned-hours method.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

TYPED_ENTRY_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("synced_at", T.TimestampNTZType()),
    T.StructField("entry_id", T.StringType()),
    T.StructField("order_no", T.StringType()),
    T.StructField("stage", T.LongType()),
    T.StructField("machine_no", T.StringType()),
    T.StructField("machine", T.StringType()),
    T.StructField("entry_type", T.StringType()),
    T.StructField("operator_no", T.StringType()),
    T.StructField("operator", T.StringType()),
    T.StructField("planned_qty", T.LongType()),
    T.StructField("start_ts", T.TimestampNTZType()),
    T.StructField("end_ts", T.TimestampNTZType()),
    T.StructField("hours", T.DecimalType(18, 6)),
    T.StructField("produced_qty", T.LongType()),
    T.StructField("avg_output", T.LongType()),
    T.StructField("stop_code", T.StringType()),
    T.StructField("hourly_cost", T.DecimalType(18, 6)),
    T.StructField("total_cost", T.DecimalType(18, 6)),
])

TYPED_PLAN_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("order_no", T.StringType()),
    T.StructField("stage", T.LongType()),
    T.StructField("planned_setup", T.DecimalType(18, 6)),
    T.StructField("planned_run", T.DecimalType(18, 6)),
    T.StructField("status", T.StringType()),
])

# line, order, stage, machine, type, operator, planned qty, start, end, hours, produced
ENTRIES = [
    (1, "100001", 201, "P1", "Acerto", "Ana", 1000, "2024-01-30 06:00", "2024-01-30 06:30", "0.5", 0),
    (2, "100001", 201, "P1", "Produção", "Ana", 1000, "2024-01-30 06:30", "2024-01-30 12:30", "6", 700),
    (3, "100001", 201, "P1", "Ocioso", "Ana", 1000, "2024-01-30 12:30", "2024-01-30 14:00", "1.5", 0),
    (4, "100001", 201, "P1", "Acerto", "Bia", 1000, "2024-01-30 14:00", "2024-01-30 15:30", "1.5", 0),
    (5, "100001", 201, "P1", "Produção", "Bia", 1000, "2024-01-30 15:30", "2024-01-30 17:30", "2", 500),
    (6, "100002A", 201, "P1", "Produção", "Rui", 2000, "2024-01-31 22:30", "2024-02-01 01:30", "3", 1000),
    (7, "100003", 201, "P1", "Acerto", "Ana", 500, "2024-01-31 08:00", "2024-01-31 09:00", "1", 0),
    (8, "100003", 201, "P1", "Produção", "Ana", 500, "2024-01-31 09:00", "2024-01-31 13:00", "4", 500),
    (9, "100003", 301, "C1", "Produção", "Rui", 1000, "2024-01-31 14:00", "2024-01-31 15:00", "1", 900),
    (10, "100004", 201, "P1", "Acerto", "Ana", 100, "2024-02-01 07:00", "2024-02-01 08:00", "1", 0),
    (11, "100004", 201, "P1", "Produção", "Ana", 100, "2024-02-01 08:00", "2024-02-01 10:00", "2", 100),
    (12, "100005", 201, "P1", "Produção", "Bia", 100, "2024-02-01 15:00", "2024-02-01 16:00", "1", 100),
    (13, "100006", 201, "P1", "Acerto", "Bia", 100, "2024-02-01 16:00", "2024-02-01 17:00", "1", 0),
    (14, "AB1234", 201, "P1", "Produção", "Bia", 100, "2024-02-01 17:00", "2024-02-01 18:00", "1", 100),
    (15, "100007", 201, "P2", "Produção", "Ana", 300, "2024-02-01 06:15", "2024-02-01 06:30", "0.25", 100),
    (16, "100007", 201, "P2", "Produção", "Bia", 300, "2024-02-01 14:00", "2024-02-01 14:30", "0.5", 150),
    (17, "100007", 201, "P3", None, "Bia", 300, "2024-02-01 14:30", "2024-02-01 14:45", "0.25", 200),
    (18, "100007", 201, "P2", "Produção", None, 300, "2024-02-01 15:00", "2024-02-01 16:00", "1", 50),
]

PLANS = [
    (1, "100001", 201, "1", "10", "Concluído"),
    (2, "100001", 301, "9", "9", "Concluído"),
    (3, "100002A", 201, "0.5", "4", "Concluído"),
    (4, "100003", 201, "0.75", "6", "Concluído"),
    (5, "100004", 201, "1", "2", "Concluído"),
    (6, "100004", 201, "0.5", "3", "Concluído"),
    (7, "100005", 201, "1", "1", "Aberto"),
    (8, "100006", 201, "1", "1", "Concluído"),
    (9, "100007", 201, "1", "1", "Concluído"),
    (10, "AB1234", 201, "1", "1", "Concluído"),
]

# order, operator, machine, actual setup, actual run, capped, adjusted run, earned setup, earned run,
# earned total, target setup, target run, target total, business date, shift, minutes since boundary,
# duration minutes, short-run shift
EXPECTED_DETAIL = [
    ("100001", "Ana", "P1", 0.5, 6, 1100, 11, 0.25, 8.25, 8.5, 0.25, 7.5, 7.75, "2024-01-30", "1 Turno", 390, 360, "Sem Registro"),
    ("100001", "Bia", "P1", 1.5, 2, 1100, 11, 0.75, 2.75, 3.5, 0.75, 2.5, 3.25, "2024-01-30", "2 Turno", 210, 120, "Sem Registro"),
    ("100002A", "Rui", "P1", 0, 3, 1000, 2, 0.5, 2, 2.5, None, 4, None, "2024-01-31", "3 Turno", 0, 180, "Sem Registro"),
    ("100003", "Ana", "P1", 1, 4, 500, 3, 0.75, 3, 3.75, 0.75, 6, 6.75, "2024-01-31", "1 Turno", 420, 240, "Sem Registro"),
    ("100004", "Ana", "P1", 2, 4, 100, 3, 1, 3, 4, 1, 3, 4, "2024-02-01", "1 Turno", 240, 120, "Sem Registro"),
    ("100007", "Ana", "P2", 0, 0.25, 300, 1, None, 0.333, 0.333, None, 0.333, None, "2024-01-31", "1 Turno", 30, 15, "1 Turno"),
    ("100007", "Bia", "P2", 0, 0.5, 300, 1, None, 0.667, 0.667, None, 0.667, None, "2024-02-01", "2 Turno", 45, 15, "2 Turno"),
]

EXPECTED_MTD_BY_SHIFT = [
    ("2024-01-30", "P1", 8.5, 8.5, 7.75, 7.75, "1 Turno"),
    ("2024-01-30", "P1", 3.5, 3.5, 3.25, 3.25, "2 Turno"),
    ("2024-01-31", "P1", 3.75, 12.25, 6.75, 14.5, "1 Turno"),
    ("2024-01-31", "P1", 2.5, 2.5, 0, 0, "3 Turno"),
    ("2024-02-01", "P1", 4, 4, 4, 4, "1 Turno"),
    ("2024-01-31", "P2", 0.333, 0.333, 0, 0, "1 Turno"),
    ("2024-02-01", "P2", 0.667, 0.667, 0, 0, "2 Turno"),
]

EXPECTED_MTD_BY_MACHINE = [
    ("2024-01-30", "P1", 12, 12, 11, 11),
    ("2024-01-31", "P1", 6.25, 18.25, 6.75, 17.75),
    ("2024-02-01", "P1", 4, 4, 4, 4),
    ("2024-01-31", "P2", 0.333, 0.333, 0, 0),
    ("2024-02-01", "P2", 0.667, 0.667, 0, 0),
]


def _ts(s):
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M") if s else None


def typed_entries(spark):
    """The log as type_entries returns it: AB1234 is not a valid order number and is left out."""
    rows = []
    for line, order, stage, machine, etype, op, pq, start, end, hours, prod in ENTRIES:
        if order == "AB1234":
            continue
        rows.append((
            line, _ts(start), f"E{line}", order, stage, machine, machine, etype, None, op, pq,
            _ts(start), _ts(end), Decimal(hours), prod, None, None, None, None,
        ))
    return spark.createDataFrame(rows, TYPED_ENTRY_SCHEMA)


def typed_plans(spark):
    rows = [
        (line, order, stage, Decimal(s), Decimal(r), status)
        for line, order, stage, s, r, status in PLANS
        if order != "AB1234"
    ]
    return spark.createDataFrame(rows, TYPED_PLAN_SCHEMA)
