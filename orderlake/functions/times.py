"""Time conversions that do not depend on the session time zone.

Source `TIMESTAMP` columns travel as epoch microseconds and `TIMESTAMPTZ` columns as ISO-8601 UTC
strings.  Both become `timestamp_ntz` holding the UTC wall time.  Arithmetic on a `timestamp_ntz`
epoch keeps the conversion independent of `spark.sql.session.timeZone`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# ISO-8601 UTC with zero to six fraction digits, as the change log writes it.
ISO_UTC_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]'Z'"

# Magnitude above which a schemaless integer is read as epoch microseconds (about 1999-12-24).
MICROS_THRESHOLD = 946_000_000_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_to_ntz(c) -> Column:
    """Epoch microseconds -> timestamp_ntz of that UTC instant; NULL stays NULL."""
    return F.timestamp_add("MICROSECOND", _col(c), F.expr(EPOCH_NTZ))


def ntz_to_micros(c) -> Column:
    """timestamp_ntz -> epoch microseconds, reading the value as UTC wall time."""
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), _col(c))


def iso_to_ntz(c, strict: bool = True) -> Column:
    """ISO-8601 UTC string -> timestamp_ntz.

    A malformed string fails the job when `strict` (the default); otherwise it becomes NULL.
    """
    if strict:
        return F.to_timestamp_ntz(_col(c), F.lit(ISO_UTC_PATTERN))
    return F.regexp_replace(_col(c), "Z$", "").try_cast("timestamp_ntz")


def ntz_to_iso(c) -> Column:
    """timestamp_ntz -> ISO-8601 UTC string with six fraction digits."""
    return F.date_format(_col(c), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def coerce_epoch(c, threshold: int = MICROS_THRESHOLD) -> Column:
    """For schemaless feeds: read an integer whose magnitude exceeds `threshold` as microseconds.

    Smaller values give NULL (they are left to the declared schema), NULL stays NULL.
    """
    col = _col(c)
    return F.when(F.abs(col) > F.lit(threshold), micros_to_ntz(col))


def ntz_literal(value) -> Column:
    """A timestamp_ntz literal of a naive datetime (or date), independent of any time zone."""
    return F.lit(value.isoformat(sep=" ") if hasattr(value, "hour") else value.isoformat()).cast("timestamp_ntz")
