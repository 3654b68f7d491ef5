"""Time column functions: sentinel decoding, clock, local time, SLA buckets, business days.

Times hold the sentinel ``1900-01-01`` for "not yet"; a true NULL is a different, dirty value
that is neither open nor closed.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from casework.config import Config

SENTINEL_DATE = "1900-01-01"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_sentinel(c) -> Column:
    """True when the time falls on the sentinel date, NULL when the time is NULL."""
    return F.to_date(_c(c)) == F.lit(SENTINEL_DATE).cast("date")


def is_set(c) -> Column:
    """True for a real time: non-NULL and not the sentinel."""
    return _c(c).isNotNull() & ~is_sentinel(c)


def null_if_sentinel(c) -> Column:
    return F.when(~is_sentinel(c), _c(c))


def today(cfg: Config) -> Column:
    return F.lit(cfg.today).cast("date")


def clock_local(cfg: Config) -> Column:
    return F.lit(cfg.clock_local).cast("timestamp_ntz")


def run_time_iso(cfg: Config) -> str:
    local = dt.datetime.fromisoformat(cfg.clock_local).replace(tzinfo=ZoneInfo(cfg.local_zone))
    return local.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")


def run_time(cfg: Config) -> Column:
    """The clock of the run as a UTC instant, stamped on rows the run writes."""
    return F.lit(run_time_iso(cfg)).cast("timestamp")


def to_local(c, cfg: Config) -> Column:
    """A UTC instant as local wall-clock time (the session runs in UTC)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(cfg.local_zone), _c(c).cast("timestamp_ntz"))


def deadline_status(deadline, cfg: Config) -> Column:
    """Minute-level deadline status at the clock: NULL stays NULL; a deadline cut to the
    minute and earlier than the clock is OVERDUE (the sentinel too); else by its date."""
    d = _c(deadline)
    return (
        F.when(d.isNull(), F.lit(None).cast("string"))
        .when(F.date_trunc("minute", d) < clock_local(cfg), "OVERDUE")
        .when(F.to_date(d) == today(cfg), "DUE_TODAY")
        .when(F.to_date(d) == F.date_add(today(cfg), 1), "DUE_TOMORROW")
        .otherwise("ON_TIME")
    )


def day_status_open(due, cfg: Config) -> Column:
    """Day-level status of an open step against its due date."""
    d = F.to_date(_c(due))
    return (
        F.when(d.isNull(), F.lit(None).cast("string"))
        .when(today(cfg) > d, "OVERDUE")
        .when(today(cfg) == d, "DUE_TODAY")
        .when(F.date_add(today(cfg), 1) == d, "DUE_TOMORROW")
        .otherwise("ON_TIME")
    )


def easter(year: int) -> dt.date:
    """Easter Sunday of the Gregorian calendar: the Sunday after the first full moon of spring."""
    century, golden = year // 100, year % 19
    moon = (15 + 19 * golden + century - century // 4 - (8 * century + 13) // 25) % 30
    moon -= moon == 29 or (moon == 28 and golden > 10)
    full = dt.date(year, 3, 21) + dt.timedelta(days=moon)
    return full + dt.timedelta(days=7 - (full.weekday() + 1) % 7)


#: National holidays (Brazil): month and day, and days counted from Easter Sunday.
FIXED_HOLIDAYS = ((1, 1), (4, 21), (5, 1), (9, 7), (10, 12), (11, 2), (11, 15), (11, 20), (12, 25))
EASTER_HOLIDAYS = (-48, -47, -2, 60)
#: Years whose Easter the column functions know.
FIRST_YEAR, LAST_YEAR = 1900, 2299


def national_holidays(year: int) -> list[dt.date]:
    return sorted([dt.date(year, m, d) for m, d in FIXED_HOLIDAYS]
                  + [easter(year) + dt.timedelta(days=n) for n in EASTER_HOLIDAYS])


def _easter_of(year: Column) -> Column:
    dates = ", ".join(f"DATE'{easter(y)}'" for y in range(FIRST_YEAR, LAST_YEAR + 1))
    return F.try_element_at(F.expr(f"array({dates})"), year - (FIRST_YEAR - 1))


def holidays_of(year: Column, cfg: Config) -> Column:
    """The national holidays of a year, and the further ones of ``cfg`` that fall into it."""
    fixed = [F.make_date(year, F.lit(m), F.lit(d)) for m, d in FIXED_HOLIDAYS]
    movable = F.transform(F.array(*map(F.lit, EASTER_HOLIDAYS)), lambda n: F.date_add(_easter_of(year), n))
    days = F.concat(F.array(*fixed), movable)
    if not cfg.further_holidays:
        return days
    further = F.expr("array(" + ", ".join(f"DATE'{h}'" for h in cfg.further_holidays) + ")")
    return F.array_union(days, F.filter(further, lambda h: F.year(h) == year))


def is_holiday(d, cfg: Config) -> Column:
    d = _c(d)
    return F.coalesce(F.array_contains(holidays_of(F.year(d), cfg), d), F.lit(False))


def is_business_day(d, cfg: Config) -> Column:
    return ~F.dayofweek(_c(d)).isin(1, 7) & ~is_holiday(d, cfg)


def weekdays_between(a, b) -> Column:
    """Number of Monday-to-Friday dates d with a <= d < b (0 when b <= a), in closed form."""
    a, b = _c(a), _c(b)
    days = F.greatest(F.datediff(b, a), F.lit(0))
    weeks = F.floor(days / 7)
    rest = days - weeks * 7
    dow = (F.dayofweek(a) + 5) % 7  # Monday 0 ... Sunday 6
    extra = F.greatest(F.least(rest, 5 - dow), F.lit(0)) + F.greatest(dow + rest - 7, F.lit(0))
    return (weeks * 5 + extra).cast("int")


def business_days_between(a, b, cfg: Config) -> Column:
    """Business days d with a <= d < b: weekdays minus weekday holidays in the range.

    A pure expression, so ages of billions of cases need no join with a calendar.
    """
    a, b = _c(a), _c(b)
    years = F.sequence(F.year(a), F.year(F.greatest(a, b)))
    hol = F.filter(
        F.flatten(F.transform(years, lambda y: holidays_of(y, cfg))),
        lambda h: (h >= a) & (h < b) & ~F.dayofweek(h).isin(1, 7),
    )
    return (weekdays_between(a, b) - F.size(hol)).cast("int")
