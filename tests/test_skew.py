"""A hot key is spread over several tasks by the salted join, with the same result as a plain join."""

from __future__ import annotations

from pyspark.sql import functions as F

from earnedflow.operators.allocation import earned_detail
from earnedflow.operators.skew import attach_key_values


def test_salted_join_spreads_a_hot_key(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        # made-up rows: order 'H' holds a third of all lines
        rows = spark.range(30000).select(
            F.col("id").alias("line_no"),
            F.when(F.col("id") % 3 == 0, F.lit("H")).otherwise(F.concat(F.lit("o"), (F.col("id") % 997).cast("string")))
            .alias("order_no"),
        )
        per_key = rows.groupBy("order_no").agg(F.count(F.lit(1)).alias("lines"))
        salted = attach_key_values(rows, per_key, ["order_no"], "line_no", buckets=8)
        tasks = salted.filter(F.col("order_no") == "H").select(F.spark_partition_id().alias("p")).distinct().count()
        assert tasks >= 4
        plain = rows.join(per_key, "order_no", "left")
        assert salted.exceptAll(plain.select(*salted.columns)).count() == 0
        assert salted.count() == rows.count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_a_hot_orders_hours_are_allocated_over_several_tasks(spark, scratch_dir):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        # made-up log: 40 operators work 25 days on one order, half an hour and a bit each
        spark.range(1000).selectExpr(
            "id AS line_no", "'100000' AS order_no", "201L AS stage", "concat('op', id % 40) AS operator", "'IMP-1' AS machine",
            "'Produção' AS entry_type", "CAST(0.5015 AS DECIMAL(18,6)) AS hours", "10L AS produced_qty", "10000L AS planned_qty",
            "timestampadd(DAY, id div 40, TIMESTAMP_NTZ '2024-01-01 08:00:00') AS start_ts",
            "timestampadd(DAY, id div 40, TIMESTAMP_NTZ '2024-01-01 09:00:00') AS end_ts",
        ).write.parquet(f"{scratch_dir}/log")
        plan = spark.range(1).selectExpr(
            "'100000' AS order_no", "201L AS stage", "'Concluído' AS status",
            "CAST(0 AS DECIMAL(18,6)) AS planned_setup", "CAST(500 AS DECIMAL(18,6)) AS planned_run",
        )
        detail = earned_detail(spark.read.parquet(f"{scratch_dir}/log"), plan)
        rows = detail.select("target_run", "earned_run", F.spark_partition_id().alias("task")).collect()
        assert len(rows) == 1000 and len({r.task for r in rows}) >= 4
        assert {r.target_run for r in rows} == {0.5}, "the rounded hours add up to the total they are divided by"
        assert {r.earned_run for r in rows} == {0.5}
        plan_text = detail._jdf.queryExecution().executedPlan().toString()
        assert plan_text.count("FileScan parquet") == 1, "the log is read once"
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
