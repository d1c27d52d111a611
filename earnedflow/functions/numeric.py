"""Numeric helpers: half-to-even rounding and exact sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from earnedflow.functions.parsing import ref


def round_half_even_sql(x: str, decimals: int = 3) -> str:
    """Round a double half-to-even the way NumPy does: rint(x * 10^d) / 10^d."""
    scale = float(10 ** decimals)
    return f"(rint(CAST({x} AS DOUBLE) * {scale}D) / {scale}D)"


def round_half_even(c, decimals: int = 3) -> Column:
    """Half-to-even rounding of a column name, SQL expression or Column, as NumPy rounds doubles."""
    if isinstance(c, str):
        return F.expr(round_half_even_sql(ref(c), decimals))
    scale = float(10 ** decimals)
    return F.rint(c.cast("double") * F.lit(scale)) / F.lit(scale)


def exact_sum_sql(x: str, decimals: int = 3) -> str:
    return f"sum(CAST({x} AS DECIMAL(30,{decimals})))"


def exact_sum(c, decimals: int = 3) -> Column:
    """Sum of values already rounded to ``decimals`` places, exact and order-independent.

    Summing doubles depends on the order rows reach a task; summing fixed-point
    decimals does not, so rollups give the same result on every run and layout.
    Null when every value is null.
    """
    if isinstance(c, str):
        return F.expr(exact_sum_sql(ref(c), decimals))
    return F.sum(c.cast(f"decimal(30,{decimals})"))


def sum0(c, decimals: int = 3) -> Column:
    """Exact sum as a double, 0 when every value is null."""
    if isinstance(c, str):
        return F.expr(f"CAST(coalesce({exact_sum_sql(ref(c), decimals)}, 0) AS DOUBLE)")
    return F.coalesce(exact_sum(c, decimals), F.lit(0)).cast("double")
