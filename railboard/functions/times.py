"""Instants as text and back, always in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time: seconds required, fraction of 1 to 6 digits, then `Z`, a
# numeric offset, or nothing (meaning UTC).
_ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}(:?\d{2})?)?$"
_HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})$"
_SHORT_ZONE = r"(T.*[+-]\d{2})(\d{2})?$"


def parse_instant(text: Column) -> Column:
    """ISO-8601 text to a TIMESTAMP (UTC instant); NULL when it does not read.

    Text without a zone is taken as UTC by appending ``Z`` before parsing, so
    the result does not depend on the session time zone.
    """
    minutes = F.regexp_extract(text, _SHORT_ZONE, 2)
    hours = F.when(minutes == "", text).otherwise(F.regexp_replace(text, r"\d{2}$", ""))
    full = F.concat(hours, F.lit(":"), F.when(minutes == "", "00").otherwise(minutes))
    zoned = F.when(text.rlike(_HAS_ZONE), text).when(text.rlike(_SHORT_ZONE), full).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(_ISO_INSTANT), F.try_to_timestamp(zoned))


def iso_utc_text(ts: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS[.ffffff]+00:00``; the fraction only when non-zero.

    Needs the session time zone pinned to UTC (``railboard.session.use_utc``).
    """
    fraction = F.when(
        F.pmod(F.unix_micros(ts), F.lit(1_000_000)) != 0,
        F.concat(F.lit("."), F.date_format(ts, "SSSSSS")),
    ).otherwise(F.lit(""))
    return F.when(
        ts.isNotNull(),
        F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), fraction, F.lit("+00:00")),
    )


def utc_month(ts: Column) -> Column:
    """The UTC calendar month of an instant as ``yyyy-MM`` text."""
    return F.date_format(ts, "yyyy-MM")


def age_micros(as_of: Column, seen: Column) -> Column:
    """Exact age in microseconds; no rounding of fractional seconds."""
    return F.unix_micros(as_of) - F.unix_micros(seen)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two instants in fractional seconds (DOUBLE)."""
    return age_micros(later, earlier) / F.lit(1_000_000.0)


def round_half_away(x: Column) -> Column:
    """Round to a whole INT with halves away from zero (8.5 -> 9, -0.5 -> -1)."""
    return F.round(x, 0).cast("int")
