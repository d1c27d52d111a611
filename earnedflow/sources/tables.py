"""Landed tables of the plant's sync tool, read with fixed schemas.

The sync tool lands each export as a Parquet table whose business fields are
the exporter's raw text.  They are read with a declared schema, never an
inferred one, so leading zeros and odd text survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from earnedflow.schemas import ENTRY_COLUMNS, PLAN_COLUMNS

_LANDING = [T.StructField("line_no", T.LongType()), T.StructField("synced_at", T.TimestampNTZType())]

LANDED_ENTRY_SCHEMA = T.StructType(_LANDING + [T.StructField(c, T.StringType()) for c in ENTRY_COLUMNS])
LANDED_PLAN_SCHEMA = T.StructType(_LANDING + [T.StructField(c, T.StringType()) for c in PLAN_COLUMNS])
SYNC_LINE_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("raw", T.BinaryType()),
])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_time_entries(spark: SparkSession, folder: str) -> DataFrame:
    """The landed time log: line_no, synced_at and the 18 text fields."""
    return spark.read.schema(LANDED_ENTRY_SCHEMA).parquet(table_path(folder, "time_entries"))


def read_order_plans(spark: SparkSession, folder: str) -> DataFrame:
    """The landed production-order plan: line_no, synced_at and the 28 text fields."""
    return spark.read.schema(LANDED_PLAN_SCHEMA).parquet(table_path(folder, "order_plans"))


def read_entry_sync_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of the log's sync files: line_no, file_name and the line's bytes."""
    return spark.read.schema(SYNC_LINE_SCHEMA).parquet(table_path(folder, "entry_export_lines"))


def read_plan_sync_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of the plan's sync files."""
    return spark.read.schema(SYNC_LINE_SCHEMA).parquet(table_path(folder, "plan_export_lines"))
