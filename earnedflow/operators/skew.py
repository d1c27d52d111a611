"""Skew-safe attachment of per-key values to rows.

A standing contract order can hold a large share of all log lines.  Joining
per-order values back onto the lines with a plain shuffle join would send all
of that order's lines to one task.  The salted join below spreads every key
over ``buckets`` tasks: the row side gets a deterministic salt derived from a
unique row column (so a recomputed task after an executor loss sees the same
salt), and the per-key side, one row per key, is replicated once per salt.
When the per-key side is small, adaptive execution still turns the join into
a broadcast join at run time; when one salt of a key is still too large for a
task, its skew handling splits that partition further.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SALT = "__salt"

# Up to so many keys are sent to every task; more are shuffled.
FEW_KEYS = 2_000_000


def first_rows(rows: DataFrame, keys: Sequence[str], *order: Column) -> DataFrame:
    """For each key the row that comes first in ``order``.

    The rows are shuffled once as they are, without the columns that nobody reads later; an aggregation of whole
    rows would also sort them before the shuffle, on disk when a task has many.
    """
    before = F.lag(F.lit(True)).over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("__before", before).filter("__before IS NULL").drop("__before")


def rows_with_keys(rows: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows that match ``keys`` in all its columns (``left_anti``: those that don't); few keys leave the rows where they are."""
    few = keys.limit(FEW_KEYS + 1).count() <= FEW_KEYS
    return rows.join(F.broadcast(keys) if few else keys, keys.columns, how)


def attach_key_values(
    rows: DataFrame,
    per_key: DataFrame,
    keys: Sequence[str],
    salt_from: str | Sequence[str],
    buckets: int = 16,
    how: str = "left",
) -> DataFrame:
    """Join ``per_key`` (unique on ``keys``) onto ``rows`` without a hot-key task.

    ``salt_from`` names the column or columns that tell apart the rows of one key.
    """
    keys = list(keys)
    salt_from = [salt_from] if isinstance(salt_from, str) else list(salt_from)
    if buckets <= 1:
        return rows.join(per_key, keys, how)
    salted_rows = rows.withColumn(_SALT, F.pmod(F.xxhash64(*salt_from), F.lit(buckets)).cast("int"))
    salted_keys = per_key.withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return salted_rows.join(salted_keys, keys + [_SALT], how).drop(_SALT)
