"""Planning analytics: a setup-hours model for the plan and a month-end forecast of earned hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earnedflow.functions import timeofday as D

# plan attributes the setup-hours model learns from
SETUP_CATEGORICAL = ("stage", "machine_code", "order_type", "unit")
SETUP_NUMERIC = ("planned_setup", "input_count", "impressions")


def setup_training_rows(typed_plans: DataFrame) -> DataFrame:
    """Plan stages with a known effective setup, their attributes, and a deterministic split.

    Repeated export lines are collapsed first, so no copy of a stage lands in
    both the training and the held-out part; the split hashes the stage's own
    identity, so it is the same on every run and after any executor loss.
    """
    rows = typed_plans.filter(F.col("effective_setup").isNotNull()).select(
        "order_no",
        F.col("stage").cast("string").alias("stage"),
        *[F.coalesce(F.col(c), F.lit("?")).alias(c) for c in SETUP_CATEGORICAL if c != "stage"],
        F.col("planned_setup").cast("double").alias("planned_setup"),
        F.col("input_count").try_cast("double").alias("input_count"),
        F.col("impressions").try_cast("double").alias("impressions"),
        F.col("effective_setup").cast("double").alias("effective_setup"),
    ).dropDuplicates()
    bucket = F.pmod(F.xxhash64("order_no", "stage", "planned_setup", "effective_setup"), F.lit(5))
    return rows.withColumn("held_out", bucket == 0)


def setup_hours_model(typed_plans: DataFrame, max_iter: int = 50) -> tuple[object, DataFrame]:
    """Fit a regression of effective setup hours on plan attributes; return (model, held-out metrics).

    The pipeline one-hot encodes the categorical attributes, imputes missing
    numbers and fits a linear model with Spark ML, so training is distributed.
    Metrics compare the model on held-out stages with the plan's own planned
    setup as the prediction.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.evaluation import RegressionEvaluator
    from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.regression import LinearRegression

    rows = setup_training_rows(typed_plans)
    train = rows.filter(~F.col("held_out"))
    test = rows.filter(F.col("held_out"))
    indexed = [f"{c}_idx" for c in SETUP_CATEGORICAL]
    encoded = [f"{c}_vec" for c in SETUP_CATEGORICAL]
    imputed = [f"{c}_imp" for c in SETUP_NUMERIC]
    stages = [
        StringIndexer(inputCols=list(SETUP_CATEGORICAL), outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        Imputer(inputCols=list(SETUP_NUMERIC), outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=encoded + imputed, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="effective_setup", maxIter=max_iter, regParam=0.01),
    ]
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(test).withColumn("planned_as_prediction", F.coalesce("planned_setup", F.lit(0.0)))
    spark = typed_plans.sparkSession
    metrics = []
    for name, column in (("model", "prediction"), ("planned_setup", "planned_as_prediction")):
        for metric in ("rmse", "mae", "r2"):
            value = RegressionEvaluator(labelCol="effective_setup", predictionCol=column, metricName=metric).evaluate(scored)
            metrics.append((name, metric, float(value)))
    counts = rows.groupBy("held_out").count().collect()
    n_train = sum(r["count"] for r in counts if not r["held_out"])
    n_test = sum(r["count"] for r in counts if r["held_out"])
    table = spark.createDataFrame(metrics, "predictor string, metric string, value double").withColumns(
        {"train_rows": F.lit(n_train).cast("bigint"), "held_out_rows": F.lit(n_test).cast("bigint")}
    )
    return model, table


def earned_hours_forecast(mtd_machine: DataFrame) -> DataFrame:
    """Month-end forecast of earned and target hours per machine, from its month-to-date series.

    For each machine and month, the latest reported day's month-to-date totals
    are extended at the month's average per elapsed calendar day over the
    calendar days left in the month.
    """
    month = D.month_start("business_date")
    w = Window.partitionBy("machine", "month").orderBy(F.desc("business_date"))
    latest = (
        mtd_machine.withColumn("month", month)
        .withColumn("__n", F.row_number().over(w))
        .withColumn("days_reported", F.count(F.lit(1)).over(Window.partitionBy("machine", "month")))
        .filter(F.col("__n") == 1)
    )
    month_end = F.last_day("business_date")
    days_left = F.datediff(month_end, F.col("business_date"))
    elapsed = F.datediff(F.col("business_date"), F.col("month")) + 1

    def per_day(c):
        return F.col(c) / elapsed

    return latest.select(
        "machine", "month", F.col("business_date").alias("as_of"), "days_reported",
        days_left.alias("days_left"),
        "earned_mtd", "target_mtd",
        (F.col("earned_mtd") + per_day("earned_mtd") * days_left).alias("forecast_earned"),
        (F.col("target_mtd") + per_day("target_mtd") * days_left).alias("forecast_target"),
    )
