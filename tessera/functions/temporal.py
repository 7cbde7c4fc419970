"""Time expressions that do not depend on the session time zone.

Spark's ``date_trunc``, ``year`` or ``date_format`` on a ``TIMESTAMP``
read the session zone. The helpers here work on the instant itself
(microseconds since the epoch) or on ``TIMESTAMP_NTZ`` wall clocks with an
explicit zone, so a job gives the same answer in any session.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# Default zone of the local-time helpers.
DEFAULT_ZONE = "Europe/Paris"

# Abbreviations of the default zone's standard and daylight-saving offsets.
ZONE_ABBREVIATIONS = {
    "Europe/Paris": {3600: "CET", 7200: "CEST"},
}

def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_start(ts: str | Column) -> Column:
    """Start of the UTC hour holding the instant ``ts`` (a ``TIMESTAMP``)."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_wall_clock(ts: str | Column) -> Column:
    """The UTC wall clock of an instant, as ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), _epoch_ntz())


def instant_from_utc_wall_clock(ntz: str | Column) -> Column:
    """Inverse of :func:`utc_wall_clock`: a UTC wall clock back to an instant."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch_ntz(), _col(ntz)))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_year(ts: str | Column) -> Column:
    """The UTC calendar year of an instant, as ``int``."""
    return F.year(utc_date(ts))


def hour_key(ts: str | Column) -> Column:
    """``yyyy-MM-dd-HH`` of the UTC hour: a sortable partition value."""
    return F.date_format(utc_wall_clock(ts), "yyyy-MM-dd-HH")


def local_wall_clock(ts: str | Column, zone: str = DEFAULT_ZONE) -> Column:
    """Wall clock of the instant ``ts`` in ``zone`` (daylight saving included)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(ts))


def local_to_instant(ntz: str | Column, zone: str = DEFAULT_ZONE) -> Column:
    """The instant whose wall clock in ``zone`` is ``ntz``."""
    return instant_from_utc_wall_clock(F.convert_timezone(F.lit(zone), F.lit("UTC"), _col(ntz)))


def utc_offset_seconds(ts: str | Column, zone: str = DEFAULT_ZONE) -> Column:
    """Offset of ``zone`` from UTC at the instant ``ts``, in seconds."""
    return F.timestamp_diff("SECOND", utc_wall_clock(ts), local_wall_clock(ts, zone))


def render_offset(seconds: Column) -> Column:
    """``+HHMM`` / ``-HHMM`` for an offset in seconds."""
    sign = F.when(seconds < 0, F.lit("-")).otherwise(F.lit("+"))
    mag = F.abs(seconds)
    return F.concat(sign, F.lpad((mag / 3600).cast("int").cast("string"), 2, "0"),
                    F.lpad(((mag % 3600) / 60).cast("int").cast("string"), 2, "0"))


def zone_abbreviation(seconds: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Abbreviation of ``zone`` for an offset, or the offset itself when unknown."""
    names = ZONE_ABBREVIATIONS.get(zone, {})
    expr = F.concat(F.lit("UTC"), render_offset(seconds))
    for offset, name in names.items():
        expr = F.when(seconds == offset, F.lit(name)).otherwise(expr)
    return expr


def render_local(ts: str | Column, zone: str = DEFAULT_ZONE) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` local time, then the zone abbreviation and offset,
    e.g. ``2024-01-15 11:00:00 CET+0100``."""
    offset = utc_offset_seconds(ts, zone)
    return F.concat(F.date_format(local_wall_clock(ts, zone), "yyyy-MM-dd HH:mm:ss"), F.lit(" "),
                    zone_abbreviation(offset, zone), render_offset(offset))


def birth_date(as_of_year: Column, age: Column, month: int = 4, day: int = 1) -> Column:
    """Date in year ``as_of_year - age`` on a fixed month and day; NULL when
    that year is outside 1..9999."""
    year = as_of_year - age
    return F.when(year.between(1, 9999), F.make_date(year.cast("int"), F.lit(month), F.lit(day)))


def wall_clock_hour(ntz: str | Column) -> Column:
    """A ``TIMESTAMP_NTZ`` truncated to its hour, staying ``TIMESTAMP_NTZ``."""
    micros = F.timestamp_diff("MICROSECOND", _epoch_ntz(), _col(ntz))
    return F.timestamp_add("MICROSECOND", micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)), _epoch_ntz())


def to_instant(value: str | datetime) -> datetime:
    """An aware UTC ``datetime`` from ISO text or a ``datetime``.

    An offset in the value is applied; a value without one is read as UTC.
    """
    dt = datetime.fromisoformat(value.strip()) if isinstance(value, str) else value
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def instant_literal(value: str | datetime) -> Column:
    """A ``TIMESTAMP`` literal for an instant, independent of the session zone."""
    dt = to_instant(value)
    micros = (dt - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def wall_clock_literal(value: str | datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal; any offset in the value is ignored."""
    dt = datetime.fromisoformat(value.strip()) if isinstance(value, str) else value
    dt = dt.replace(tzinfo=None)
    micros = (dt - datetime(1970, 1, 1)) // timedelta(microseconds=1)
    return F.timestamp_add("MICROSECOND", F.lit(micros), _epoch_ntz())
