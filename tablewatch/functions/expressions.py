"""Column expressions shared by checks, alerts and reports.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import schemas as S


def col(c: str | Column) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def norm(c: str | Column) -> Column:
    """Name matching form: without surrounding white space of any kind, as
    ``str.strip`` removes it, and lower-cased."""
    return F.lower(F.regexp_replace(col(c), r"(?U)^[\s\x1C-\x1F]+|[\s\x1C-\x1F]+$", ""))


def non_empty(c: str | Column) -> Column:
    """True when the value is neither NULL nor the empty string."""
    x = col(c)
    return x.isNotNull() & (x != F.lit(""))


def ts_literal(value) -> Column:
    """A zone-free timestamp literal from a datetime or an ISO string."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def to_datetime(value) -> dt.datetime:
    """Parse an as_of/run id argument into a naive datetime."""
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return dt.datetime.fromisoformat(str(value))


def utc_now() -> dt.datetime:
    """The clock in the jobs' zone, UTC, as a naive datetime."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes from start to end, truncated toward zero."""
    return F.timestamp_diff("MINUTE", start, end)


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from start to end as a fraction, to the microsecond."""
    return (F.unix_micros(end.cast("timestamp")) - F.unix_micros(start.cast("timestamp"))) / 1e6


def percent(part: Column, whole: Column) -> Column:
    """100 * part / whole as a double; NULL when whole is 0 or NULL."""
    return F.try_divide(part.cast("double") * 100.0, whole.cast("double"))


def round2(x: Column) -> Column:
    """Round to 2 decimals with halves to even."""
    return F.bround(x, 2)


def score(passed: Column, evaluated: Column) -> Column:
    """passed / evaluated * 100 to 2 decimals, halves to even; 0 when nothing ran."""
    return F.coalesce(round2(percent(passed, evaluated)), F.lit(0.0))


def status_rank(c: str | Column) -> Column:
    """Rank of a status for 'worst wins' choices: FAIL 3, PASS 2, SKIP 1."""
    x = col(c)
    return (F.when(x == S.FAIL, 3).when(x == S.PASS, 2).when(x == S.SKIP, 1).otherwise(0))


def run_status(status: str | Column = "status") -> Column:
    """Aggregate of row statuses into one status per check and run:
    FAIL if any row failed, else PASS if any passed, else SKIP."""
    r = F.max(status_rank(status))
    return F.when(r == 3, S.FAIL).when(r == 2, S.PASS).otherwise(S.SKIP)


def severity(metric: str | Column) -> Column:
    """Two-tier severity: volume and freshness are CRITICAL, the rest WARNING."""
    m = col(metric)
    return F.when(m.isin(S.VOLUME, S.FRESHNESS), S.CRITICAL).otherwise(S.WARNING)


def severity_tiered(metric: str | Column) -> Column:
    """Three-tier severity: CRITICAL for volume and freshness, WARNING for
    null_pct, INFO otherwise."""
    m = col(metric)
    return (F.when(m.isin(S.VOLUME, S.FRESHNESS), S.CRITICAL)
            .when(m == S.NULL_PCT, S.WARNING).otherwise(S.INFO))


def alert_message(table: str | Column = "table_name", column: str | Column = "column_name",
                  metric: str | Column = "metric_type", details: str | Column = "details") -> Column:
    """'DQ check failed for t[.c] on m[ | details]'; empty parts are left out."""
    c, d = col(column), col(details)
    return F.concat(
        F.lit("DQ check failed for "), col(table),
        F.coalesce(F.concat(F.lit("."), F.nullif(c, F.lit(""))), F.lit("")),
        F.lit(" on "), col(metric),
        F.coalesce(F.concat(F.lit(" | "), F.nullif(d, F.lit(""))), F.lit("")),
    )


def alert_message_tiered(table: str | Column = "table_name", column: str | Column = "column_name",
                         metric: str | Column = "metric_type") -> Column:
    """'DQ check failed for t[.c] on m. Status: FAIL'; only a NULL column is left
    out, so an empty one leaves a trailing dot."""
    return F.concat(
        F.lit("DQ check failed for "), col(table),
        F.coalesce(F.concat(F.lit("."), col(column)), F.lit("")),
        F.lit(" on "), col(metric), F.lit(". Status: FAIL"),
    )


def name_list(arr: Column) -> Column:
    """A list of names as text: ['a', 'b'], or [] when empty."""
    quoted = F.transform(arr, lambda x: F.concat(F.lit("'"), x, F.lit("'")))
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))


def drift_details(missing: Column, extra: Column) -> Column:
    """NO_DRIFT, or missing:[...], extra:[...] with each list as given."""
    return F.when((F.size(missing) + F.size(extra)) == 0, F.lit(S.NO_DRIFT)).otherwise(
        F.concat(F.lit("missing:"), name_list(missing), F.lit(", extra:"), name_list(extra)))
