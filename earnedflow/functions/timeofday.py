"""Business-day and shift rules on zone-less timestamps.

The plant has three day boundaries: midnight groups work by calendar date,
06:00/14:00/22:00 start the shifts, and 06:35 closes the business day.
Each rule is Spark SQL text over an input expression (``*_sql``) and a Column
function taking a column name or a Spark SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from earnedflow.config import DEFAULT_RULES, PlantRules
from earnedflow.functions.parsing import ref, sql_text


def seconds_of_day_sql(x: str) -> str:
    return f"(hour({x}) * 3600 + minute({x}) * 60 + second({x}))"


def business_date_sql(x: str, rules: PlantRules = DEFAULT_RULES) -> str:
    cutoff = rules.business_day_cutoff_minutes * 60
    return f"CASE WHEN {seconds_of_day_sql(x)} < {cutoff} THEN date_sub(to_date({x}), 1) ELSE to_date({x}) END"


def shift_by_start_sql(x: str, rules: PlantRules = DEFAULT_RULES) -> str:
    t = seconds_of_day_sql(x)
    s1, s2, s3 = (m * 60 for m in rules.shift_start_minutes)
    l1, l2, l3 = (sql_text(v) for v in rules.shift_labels)
    return (f"CASE WHEN {x} IS NULL THEN {sql_text(rules.no_shift_label)} "
            f"WHEN {t} >= {s1} AND {t} < {s2} THEN {l1} WHEN {t} >= {s2} AND {t} < {s3} THEN {l2} ELSE {l3} END")


def seconds_between_sql(start: str, end: str) -> str:
    """Exact seconds (a decimal, microseconds kept) from ``start`` to ``end``; negative when end is earlier.

    Zone-less timestamps are subtracted as wall-clock values, so no session
    time zone or daylight-saving change alters the difference.
    """
    i = f"({end} - {start})"
    return (f"(extract(DAY FROM {i}) * 86400 + extract(HOUR FROM {i}) * 3600 "
            f"+ extract(MINUTE FROM {i}) * 60 + extract(SECOND FROM {i}))")


def duration_minutes_sql(start: str, end: str) -> str:
    return f"(CAST({seconds_between_sql(start, end)} AS DOUBLE) / 60.0D)"


def hour_start_sql(x: str) -> str:
    """The start of a zone-less timestamp's clock hour, computed without any time zone."""
    return f"timestampadd(HOUR, hour({x}), CAST(to_date({x}) AS TIMESTAMP_NTZ))"


def short_run_shift_sql(start: str, minutes: str, rules: PlantRules = DEFAULT_RULES) -> str:
    t = seconds_of_day_sql(start)
    short = f"{minutes} <= {float(rules.short_run_minutes)}D"
    s1, s2, s3 = (m * 60 for m in rules.shift_start_minutes)
    l1, l2, l3 = (sql_text(v) for v in rules.shift_labels)
    return (f"CASE WHEN {short} AND {t} < {s1} THEN {l3} WHEN {short} AND {t} < {s2} THEN {l1} "
            f"WHEN {short} AND {t} < {s3} THEN {l2} ELSE {sql_text(rules.no_shift_label)} END")


def minutes_since_boundary_sql(x: str, rules: PlantRules = DEFAULT_RULES) -> str:
    t = seconds_of_day_sql(x)
    s1, s2, s3 = (m * 60 for m in rules.shift_start_minutes)
    return (f"CASE WHEN {x} IS NULL THEN CAST(NULL AS DOUBLE) WHEN {t} >= {s3} THEN ({t} - {s3}) / 60.0D "
            f"WHEN {t} >= {s2} THEN ({t} - {s2}) / 60.0D WHEN {t} >= {s1} THEN ({t} - {s1}) / 60.0D ELSE 0.0D END")


def month_start_sql(x: str) -> str:
    return f"trunc({x}, 'MM')"


def seconds_of_day(ts: str) -> Column:
    """Seconds since midnight of a timestamp."""
    return F.expr(seconds_of_day_sql(ref(ts)))


def calendar_date(ts: str) -> Column:
    """D1: the calendar date of a timestamp."""
    return F.expr(f"to_date({ref(ts)})")


def business_date(ts: str, rules: PlantRules = DEFAULT_RULES) -> Column:
    """D2: work ending before the cutoff (06:35) belongs to the previous day; null stays null."""
    return F.expr(business_date_sql(ref(ts), rules))


def shift_by_start(start: str, rules: PlantRules = DEFAULT_RULES) -> Column:
    """D3: shift of a start time: [06:00, 14:00) first, [14:00, 22:00) second, else third."""
    return F.expr(shift_by_start_sql(ref(start), rules))


def duration_minutes(start: str, end: str) -> Column:
    """D6: end minus start in minutes; negative when the end is before the start."""
    return F.expr(duration_minutes_sql(ref(start), ref(end)))


def short_run_shift(start: str, minutes: str, rules: PlantRules = DEFAULT_RULES) -> Column:
    """D4: only groups of at most 30 minutes get a shift, by start before 06:00, 14:00, 22:00."""
    return F.expr(short_run_shift_sql(ref(start), ref(minutes), rules))


def minutes_since_boundary(end: str, rules: PlantRules = DEFAULT_RULES) -> Column:
    """D5: minutes from the latest shift start on the end's own date; 0 before the first."""
    return F.expr(minutes_since_boundary_sql(ref(end), rules))


def seconds_between(start: str, end: str) -> Column:
    """Exact seconds from ``start`` to ``end`` (decimal), independent of the session time zone."""
    return F.expr(seconds_between_sql(ref(start), ref(end)))


def hour_start(ts: str) -> Column:
    """The start of the clock hour of a zone-less timestamp."""
    return F.expr(hour_start_sql(ref(ts)))


def month_start(d: str) -> Column:
    """D7: the first day of a date's month."""
    return F.expr(month_start_sql(ref(d)))


def iso_midnight(d: str) -> Column:
    """D9: a date as ISO text at midnight, 'yyyy-MM-ddT00:00:00'."""
    return F.expr(f"concat(CAST(CAST({ref(d)} AS DATE) AS STRING), 'T00:00:00')")
