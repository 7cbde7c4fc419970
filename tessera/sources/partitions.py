"""Reading hourly partitioned tables through time filters.

A :class:`TimeFilter` holds optional ``exact``, ``lower`` and ``upper``
bounds on the partition hour (``exact`` overrides the bounds; bounds are
inclusive and compare with the hour start). Besides the exact predicate on
the partition-time column, the reader adds the equivalent predicate on the
stored hour key, which Spark turns into partition pruning: only the
matching hour folders are listed and read.

Tables created with ``require_partition_filter`` refuse a read without a
non-empty filter. The guard lives in this reader; plain ``spark.sql`` on
the table is not guarded.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.temporal import (DEFAULT_ZONE, instant_literal, local_wall_clock, to_instant,
                                  wall_clock_literal)
from .tables import HOUR_PARTITION_COLUMN, table_layout

TimeValue = str | datetime | None


def _key(dt: datetime) -> str:
    return dt.astimezone(timezone.utc).strftime("%Y-%m-%d-%H")


def _floor_hour(dt: datetime) -> datetime:
    return dt.replace(minute=0, second=0, microsecond=0)


def _ceil_hour(dt: datetime) -> datetime:
    floor = _floor_hour(dt)
    return floor if floor == dt else floor + timedelta(hours=1)


@dataclass(frozen=True)
class TimeFilter:
    """Optional exact, lower and upper instants on the partition hour."""

    exact: TimeValue = None
    lower: TimeValue = None
    upper: TimeValue = None

    def is_empty(self) -> bool:
        return self.exact is None and self.lower is None and self.upper is None

    def predicate(self, pt: Column, shift: timedelta = timedelta(0)) -> Column | None:
        """Predicate on ``pt + shift`` (instants); None when empty."""
        value = pt if not shift else F.timestamp_add("SECOND", F.lit(int(shift.total_seconds())), pt)
        if self.exact is not None:
            return value == instant_literal(self.exact)
        preds = []
        if self.lower is not None:
            preds.append(value >= instant_literal(self.lower))
        if self.upper is not None:
            preds.append(value <= instant_literal(self.upper))
        return _and(preds)

    def prune(self, shift: timedelta = timedelta(0)) -> Column | None:
        """The same bounds on the stored hour key, for partition pruning."""
        key = F.col(HOUR_PARTITION_COLUMN)
        if self.exact is not None:
            t = to_instant(self.exact) - shift
            return key == _key(t) if _floor_hour(t) == t else F.lit(False)
        preds = []
        if self.lower is not None:
            preds.append(key >= _key(_ceil_hour(to_instant(self.lower) - shift)))
        if self.upper is not None:
            preds.append(key <= _key(_floor_hour(to_instant(self.upper) - shift)))
        return _and(preds)


@dataclass(frozen=True)
class ZoneFilter:
    """A filter on the zone partition column.

    ``mode="shift"``: bounds are instants compared with the zone column plus
    ``shift`` (one hour by default). ``mode="zone"``: bounds are wall-clock
    times in ``zone``, compared with the partition hour's local time there.
    """

    mode: str = "zone"
    exact: TimeValue = None
    lower: TimeValue = None
    upper: TimeValue = None
    zone: str = DEFAULT_ZONE
    shift: timedelta = timedelta(hours=1)

    def _bounds(self) -> TimeFilter:
        return TimeFilter(self.exact, self.lower, self.upper)

    def predicate(self, zone_col: Column, pt: Column) -> Column | None:
        if self.mode == "shift":
            return self._bounds().predicate(zone_col, self.shift)
        if self.mode != "zone":
            raise ValueError(f"unknown zone filter mode {self.mode!r}")
        local = local_wall_clock(pt, self.zone)
        if self.exact is not None:
            return local == wall_clock_literal(self.exact)
        preds = []
        if self.lower is not None:
            preds.append(local >= wall_clock_literal(self.lower))
        if self.upper is not None:
            preds.append(local <= wall_clock_literal(self.upper))
        return _and(preds)

    def prune(self) -> Column | None:
        if self.mode == "shift":
            return self._bounds().prune(self.shift)
        # Any zone is within 15 hours of UTC: a superset of the matching hours.
        slack = timedelta(hours=15)
        naive = {k: (None if v is None else _wall_clock(v).replace(tzinfo=timezone.utc))
                 for k, v in (("exact", self.exact), ("lower", self.lower), ("upper", self.upper))}
        lo = naive["exact"] or naive["lower"]
        hi = naive["exact"] or naive["upper"]
        return TimeFilter(lower=None if lo is None else lo - slack,
                          upper=None if hi is None else hi + slack).prune()


def _wall_clock(value: str | datetime) -> datetime:
    dt = datetime.fromisoformat(value.strip()) if isinstance(value, str) else value
    return dt.replace(tzinfo=None)


def _and(preds: list[Column]) -> Column | None:
    if not preds:
        return None
    out = preds[0]
    for p in preds[1:]:
        out = out & p
    return out


def refuse_empty_filter(time_filter: TimeFilter | None, zone_filter: ZoneFilter | None) -> None:
    """Raise unless one of the filters holds a value."""
    if (time_filter is None or time_filter.is_empty()) and \
            (zone_filter is None or TimeFilter(zone_filter.exact, zone_filter.lower, zone_filter.upper).is_empty()):
        raise ValueError("this table requires a partition time filter")


def read_hourly(spark: SparkSession, table: str, time_filter: TimeFilter | None = None,
                zone_filter: ZoneFilter | None = None, require_filter: bool | None = None,
                pt_col: str = "_PARTITIONTIME", zone_col: str = "ZONE_PARTITIONTIME") -> DataFrame:
    """Rows of an hourly table matching the filters, with partition pruning.

    ``require_filter`` defaults to the table's own setting; a required filter
    must hold at least one value (exact, lower or upper, or a zone filter).
    """
    layout = table_layout(spark, table)
    needed = layout.require_partition_filter if require_filter is None else require_filter
    if needed:
        refuse_empty_filter(time_filter, zone_filter)
    df = spark.table(table)
    conditions = []
    if time_filter is not None and not time_filter.is_empty():
        conditions += [time_filter.prune(), time_filter.predicate(F.col(pt_col))]
    if zone_filter is not None:
        conditions += [zone_filter.prune(), zone_filter.predicate(F.col(zone_col), F.col(pt_col))]
    for c in conditions:
        if c is not None:
            df = df.where(c)
    return df
