"""Typing rules for the exporter's Brazilian-format text.

Each rule maps a text column to a typed column using only built-in Spark
expressions, so it stays inside whole-stage code generation.  A rule is
written once as Spark SQL text and handed to Spark as a single expression
(cheap to build even for wide tables).  A *strict* rule fails the job on a
non-null value it cannot type (a bad export is stopped, not silently zeroed);
a *lenient* rule turns such a value into null.  Strictness uses
``raise_error``, so it holds whatever the session's ANSI setting is.

Every function takes a column name (or a Spark SQL expression) and returns a
Column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from earnedflow.config import NULL_TOKENS

DECIMAL = "decimal(18,6)"


def sql_text(value: str) -> str:
    """A Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ref(c: str) -> str:
    """A column name as a quoted identifier; other expressions are used as given."""
    return "`" + c.replace("`", "``") + "`" if c.replace("_", "").isalnum() else f"({c})"


# SQL text of each rule, over an input expression ``x``

def null_tokens_sql(x: str, tokens=NULL_TOKENS) -> str:
    return f"CASE WHEN {x} IN ({', '.join(sql_text(t) for t in tokens)}) THEN NULL ELSE {x} END"


def decimal_comma_sql(x: str) -> str:
    return f"try_cast(translate({x}, ',', '.') AS {DECIMAL})"


def grouped_decimal_sql(x: str) -> str:
    return f"try_cast(translate({x}, ',.', '.') AS {DECIMAL})"


def grouped_int_sql(x: str) -> str:
    return f"try_cast(translate({x}, '.', '') AS BIGINT)"


def integral_decimal_sql(x: str) -> str:
    d = grouped_decimal_sql(x)
    return f"CAST(CASE WHEN floor({d}) = {d} THEN floor({d}) END AS BIGINT)"


def stage_suffix_sql(x: str) -> str:
    return f"try_cast(right({x}, 3) AS BIGINT)"


def stage_or_zero_sql(x: str) -> str:
    return f"coalesce({stage_suffix_sql(x)}, CAST(0 AS BIGINT))"


def plain_int_sql(x: str) -> str:
    return f"try_cast({x} AS BIGINT)"


_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def timestamp_sql(x: str) -> str:
    instant = f"try_to_timestamp(concat({x}, 'Z'), 'd/M/yyyy-H:mX')"
    return f"timestampadd(SECOND, unix_seconds({instant}), {_EPOCH_NTZ})"


def date_sql(x: str) -> str:
    return f"try_to_date({x}, 'd/M/yyyy')"


def strict_sql(raw: str, typed: str, rule: str, name: str) -> str:
    message = f"concat({sql_text(rule + ': cannot type ' + name + ' value ')}, {raw})"
    return f"CASE WHEN {raw} IS NOT NULL AND ({typed}) IS NULL THEN raise_error({message}) ELSE {typed} END"


def _expr(sql: str) -> Column:
    return F.expr(sql)


# Columns

def null_tokens(c: str, tokens=NULL_TOKENS) -> Column:
    """The value, or null when it equals one of the exporter's null tokens."""
    return _expr(null_tokens_sql(ref(c), tokens))


def try_decimal_comma(c: str) -> Column:
    """T1, lenient: '1,5' -> 1.5, '1.5' -> 1.5, '1.234,5' -> null."""
    return _expr(decimal_comma_sql(ref(c)))


def try_grouped_decimal(c: str) -> Column:
    """T2, lenient: '1.234,5' -> 1234.5, '1.5' -> 15 (thousands dots dropped, comma to point)."""
    return _expr(grouped_decimal_sql(ref(c)))


def try_grouped_int(c: str) -> Column:
    """T3, lenient: '12.500' -> 12500, '1,5' -> null."""
    return _expr(grouped_int_sql(ref(c)))


def try_integral_decimal(c: str) -> Column:
    """T4, lenient: '1.000,00' -> 1000; a fraction such as '10,5' -> null."""
    return _expr(integral_decimal_sql(ref(c)))


def lenient_int(c: str) -> Column:
    """T5: as T3, but junk such as '-' or 'n/d' becomes null."""
    return try_grouped_int(c)


def try_stage_suffix(c: str) -> Column:
    """The last three characters as an integer, null when they are not one."""
    return _expr(stage_suffix_sql(ref(c)))


def stage_suffix(c: str) -> Column:
    """T6: the stage code is the last three characters ('107206201' -> 201); otherwise 0."""
    return _expr(stage_or_zero_sql(ref(c)))


def try_plain_int(c: str) -> Column:
    """T7, lenient: the whole text as an integer."""
    return _expr(plain_int_sql(ref(c)))


def timestamp_dmy_hm(c: str) -> Column:
    """T8: 'd/m/yyyy-H:m' as a zone-less timestamp; impossible or malformed text -> null.

    The text is parsed with an explicit UTC offset into an instant and turned
    back into wall-clock time by adding its epoch seconds to the zone-less
    epoch, so no session time zone or daylight-saving gap can move a time.
    31/02 and 24:00 are rejected by the strict parser.
    """
    return _expr(timestamp_sql(ref(c)))


def date_dmy(c: str) -> Column:
    """T9: 'd/m/yyyy' as a date; '00/00/0000' and other impossible dates -> null."""
    return _expr(date_sql(ref(c)))


def _strict(c: str, lenient_sql, rule: str, name: str | None) -> Column:
    x = ref(c)
    return _expr(strict_sql(x, lenient_sql(x), rule, name or c))


def decimal_comma(c: str, name: str | None = None) -> Column:
    """T1, strict."""
    return _strict(c, decimal_comma_sql, "T1", name)


def grouped_decimal(c: str, name: str | None = None) -> Column:
    """T2, strict."""
    return _strict(c, grouped_decimal_sql, "T2", name)


def grouped_int(c: str, name: str | None = None) -> Column:
    """T3, strict."""
    return _strict(c, grouped_int_sql, "T3", name)


def integral_decimal(c: str, name: str | None = None) -> Column:
    """T4, strict."""
    return _strict(c, integral_decimal_sql, "T4", name)


def plain_int(c: str, name: str | None = None) -> Column:
    """T7, strict: the whole text as an integer."""
    return _strict(c, plain_int_sql, "T7", name)


def enforce(raw_col: str, typed_col: str, rule: str) -> Column:
    """Fail the job when a non-null text value ``raw_col`` did not type into ``typed_col``.

    Used after a projection that computed the lenient value once, so the
    strict check does not evaluate the typing rule a second time.
    """
    name = raw_col.split("__")[0]
    return _expr(strict_sql(ref(raw_col), ref(typed_col), rule, name)).alias(typed_col)


def valid_order(c: str, pattern: str) -> Column:
    """six ASCII digits and an optional letter, exactly (no trimming, case kept)."""
    return _expr(f"coalesce({ref(c)} RLIKE {sql_text(pattern)}, false)")
