"""Operators' output speed on equal terms.

The logarithm of each entry's speed is split into an effect of its job and one of its operator by weighted least squares.
The jobs' effects follow from the operators', so only those are looked for, by conjugate gradients: every step adds
up the jobs' and then the operators' sums in Spark, and the driver sees a few totals.  The entries of a job are brought
together once, before the first step; after that only sums per operator are shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earnedflow.config import DEFAULT_RULES, PlantRules
from earnedflow.workspace import run_folder

SHRINKAGE = 0.01  # weight of the squared operator effect beside the squared error
PRECISION = 2e-4  # largest error of an effect

_JOB = ["order_no", "stage", "machine_no"]


def _stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


def _shared_jobs(pairs: DataFrame) -> DataFrame:
    """The pairs whose job has several operators, each job's in one partition; jobs of one operator say nothing about them."""
    operators = F.count(F.lit(1)).over(Window.partitionBy(*_JOB))
    return pairs.withColumn("operators", operators).filter("operators > 1").select(*_JOB, "operator_no", "weight", "speed")


def _off_job_mean(pairs: DataFrame, value: str) -> DataFrame:
    """Per operator, the weighted sum of the value's distance from its mean over the job."""
    job = Window.partitionBy(*_JOB)
    mean = F.sum(F.col("weight") * F.col(value)).over(job) / F.sum("weight").over(job)
    apart = pairs.select("operator_no", (F.col("weight") * (F.col(value) - mean)).alias("apart"))
    return apart.groupBy("operator_no").agg(F.sum("apart").alias("apart"))


def operator_speed_comparison(typed_entries: DataFrame, rules: PlantRules = DEFAULT_RULES) -> DataFrame:
    """Per operator: entries, hours and speed_factor, 1.1 for a tenth faster than others on the same jobs.

    ``typed_entries`` holds each entry once (see ``type_current_entries``).  A job is an order's stage on a machine.  Run
    entries with an operator number and positive hours and quantity count.  An operator who shares no job with others
    gets 1.
    """
    folder = run_folder(typed_entries.sparkSession, "operator_speed")
    runs = typed_entries.filter(
        (F.col("entry_type") == rules.run_type) & F.col("operator_no").isNotNull() & (F.col("hours") > 0) & (F.col("produced_qty") > 0))
    hours = F.col("hours").cast("double")
    pairs = _stored(runs.groupBy(*_JOB, "operator_no").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("hours").alias("hours"), F.sum(hours).alias("weight"),
        (F.sum(hours * F.ln(F.col("produced_qty") / hours)) / F.sum(hours)).alias("speed")), folder, "pairs")

    linked = _shared_jobs(pairs).persist()
    totals = pairs.groupBy("operator_no").agg(
        F.sum("entries").alias("entries"), F.sum("hours").cast("double").alias("hours"), F.sum("weight").alias("weight"))
    rest = F.coalesce("apart", F.lit(0.0))
    state = _stored(totals.join(_off_job_mean(linked, "speed"), "operator_no", "left").select(
        "operator_no", "entries", "hours", "weight", F.lit(0.0).alias("effect"), rest.alias("rest"),
        (rest / F.col("weight")).alias("step")), folder, "start")

    turn = 0
    while True:
        moved = _off_job_mean(linked.join(state.select("operator_no", "step"), "operator_no"), "step")
        pushed = (F.coalesce("apart", F.lit(0.0)) + SHRINKAGE * F.col("weight") * F.col("step")).alias("push")
        state = _stored(state.join(moved, "operator_no", "left").select(*state.columns, pushed), folder, f"turn{turn}")
        t = state.agg(
            F.sum(F.col("rest") ** 2 / F.col("weight")).alias("rest"), F.sum(F.col("step") * F.col("push")).alias("curve"),
            F.sum(F.col("rest") * F.col("push") / F.col("weight")).alias("cross"),
            F.sum(F.col("push") ** 2 / F.col("weight")).alias("push"), F.min("weight").alias("least")).first()
        # No effect is further off than this, since the shrinkage alone bends the sum of squares so much.
        if not t.rest or math.sqrt(t.rest / t.least) / SHRINKAGE < PRECISION:
            break
        length = t.rest / t.curve
        left = max(t.rest - 2 * length * t.cross + length**2 * t.push, 0.0)
        after = F.col("rest") - length * F.col("push")
        state = state.select(
            "operator_no", "entries", "hours", "weight", (F.col("effect") + length * F.col("step")).alias("effect"),
            after.alias("rest"), (after / F.col("weight") + left / t.rest * F.col("step")).alias("step"))
        turn += 1
    linked.unpersist()
    return state.select("operator_no", "entries", "hours", F.exp("effect").alias("speed_factor"))
