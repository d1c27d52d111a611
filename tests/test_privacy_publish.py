"""Pseudonymization laws and publishing semantics."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from earnedflow.operators import privacy
from earnedflow.plans import batch


def test_aliases_are_stable_distinct_and_hide_names(spark):
    # made-up operator names, including a trailing-space variant and a null
    names = [("Ana Ramaro",), ("Ana Ramaro ",), ("Bia",), ("Bia",), (None,), ("a",)]
    df = spark.createDataFrame(names, "operator string")
    a = privacy.pseudonymize_operators(df.withColumn("k", F.monotonically_increasing_id()), "s1").collect()
    b = privacy.pseudonymize_operators(df, "s1").collect()
    c = privacy.pseudonymize_operators(df, "s2").collect()
    aliases = [r.operator_alias for r in a]
    assert aliases == [r.operator_alias for r in b]
    assert aliases[4] is None
    assert aliases[2] == aliases[3]
    assert len({x for x in aliases if x}) == 4
    assert all(x != y for x, y in zip(aliases, [r.operator_alias for r in c]) if x)
    for (name,), alias in zip(names, aliases):
        if name and alias:
            assert name not in alias and name.strip() not in alias


def test_pseudonymized_log_keeps_no_names(spark, small_dir, scratch_dir):
    out = batch.pseudonymize_operators(spark, small_dir, "salt", os.path.join(scratch_dir, "log"))
    written = spark.read.parquet(os.path.join(scratch_dir, "log"))
    assert "operator" not in written.columns
    names = batch.distinct_operators(spark, small_dir).filter(F.col("operator").isNotNull()).count()
    assert out.select("operator_alias").distinct().filter(F.col("operator_alias").isNotNull()).count() == names


def test_json_lines_round_trip(spark, small_dir):
    import json

    rows = [json.loads(r.json) for r in batch.export_report_json(spark, small_dir).collect()]
    report = batch.mtd_by_shift(spark, small_dir).collect()
    assert len(rows) == len(report)
    assert set(rows[0]) == {"data_conclusao", "ho_diaria_realizada", "ho_acumulada", "ho_meta_diaria",
                            "ho_meta_acumulada", "machine", "shift"}
    series = [json.loads(r.json)["data_conclusao"] for r in batch.kpi_series_json(spark, small_dir).collect()]
    assert series == sorted(series) and all(s[5:7] == "02" for s in series)
