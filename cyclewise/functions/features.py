"""Trip features as native Column expressions.

Distances, durations, calendar parts, rider labels and flags.  None of
them calls Python per row; each is a plain Spark SQL expression tree.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_MI = 3959.0

# Gender codes of the trip files and their labels.
GENDER_LABELS = {0: "unknown", 1: "male", 2: "female"}

# Upper age bounds (exclusive) and band labels; ages from the last bound up have no band.
AGE_BANDS = ((33, "young"), (55, "mid"), (100, "senior"))

# Weekday rush windows as [start hour, end hour).
MORNING_RUSH = (7, 10)
EVENING_RUSH = (16, 19)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def gender_label(code: Column | str) -> Column:
    """0 ``unknown``, 1 ``male``, 2 ``female``; any other code or NULL gives NULL."""
    c = _col(code)
    expr = None
    for k, label in GENDER_LABELS.items():
        expr = F.when(c == k, F.lit(label)) if expr is None else expr.when(c == k, F.lit(label))
    return expr


def age_band(age: Column | str, bands=AGE_BANDS) -> Column:
    """Band label for an age: below each bound in turn; NULL at the last bound and up."""
    a = _col(age)
    expr = None
    for bound, label in bands:
        expr = F.when(a < bound, F.lit(label)) if expr is None else expr.when(a < bound, F.lit(label))
    return expr


def duration_minutes(seconds: Column | str) -> Column:
    """Recorded trip seconds as unrounded minutes."""
    return _col(seconds) / F.lit(60.0)


def rider_age(started_at: Column | str, birth_year: Column | str) -> Column:
    """Start year minus birth year."""
    return F.year(_col(started_at)) - _col(birth_year)


def _clamp_unit(x: Column) -> Column:
    """Clamp into [0, 1].

    Only used under a guard that already returns NULL for NULL or NaN
    input, so ``least``/``greatest`` (which skip NULLs) are safe here, and
    the expression is referenced once instead of once per bound.
    """
    return F.least(F.greatest(x, F.lit(0.0)), F.lit(1.0))


def _usable(*cs: Column) -> Column:
    ok = F.lit(True)
    for c in cs:
        ok = ok & c.isNotNull() & ~F.isnan(c)
    return ok


def haversine_miles(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in miles on a sphere of radius 3959 miles.

    NULL when any coordinate is NULL or NaN, 0 for equal points, and
    symmetric in its two ends.
    """
    la1, lo1, la2, lo2 = (_col(c) for c in (lat1, lon1, lat2, lon2))
    p1, p2 = F.radians(la1), F.radians(la2)
    dlat = F.radians(la2 - la1)
    dlon = F.radians(lo2 - lo1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    dist = F.lit(2 * EARTH_RADIUS_MI) * F.asin(F.sqrt(_clamp_unit(a)))
    return F.when(_usable(la1, lo1, la2, lo2), dist)


def legacy_distance_miles(lat1, lon1, lat2, lon2) -> Column:
    """The older dashboard distance, which leaves out the latitude term.

    ``2R asin(sqrt(cos(lat1) cos(lat2) sin^2(dlon/2)))`` in double precision;
    a due-north trip measures 0.  Kept only for parity checks against
    figures produced by that formula.
    """
    la1, lo1, la2, lo2 = (_col(c) for c in (lat1, lon1, lat2, lon2))
    a = F.cos(F.radians(la1)) * F.cos(F.radians(la2)) * F.pow(F.sin(F.radians(lo1 - lo2) / 2), 2)
    dist = F.lit(2 * EARTH_RADIUS_MI) * F.asin(F.sqrt(_clamp_unit(a)))
    return F.when(_usable(la1, lo1, la2, lo2), dist)


def duration_text(seconds: Column | str) -> Column:
    """Seconds as time-delta text: ``H:MM:SS``, prefixed by ``N day(s), `` when needed.

    Negative values borrow whole days, so -1 prints ``-1 day, 23:59:59``.
    """
    s = _col(seconds).cast("long")
    days = F.floor(s / F.lit(86400)).cast("long")
    rest = s - days * F.lit(86400)
    clock = F.format_string(
        "%d:%02d:%02d",
        F.floor(rest / 3600).cast("long"),
        F.floor(F.pmod(rest, F.lit(3600)) / 60).cast("long"),
        F.pmod(rest, F.lit(60)).cast("long"),
    )
    prefix = (
        F.when(days == 0, F.lit(""))
        .when(F.abs(days) == 1, F.format_string("%d day, ", days))
        .otherwise(F.format_string("%d days, ", days))
    )
    return F.when(s.isNotNull(), F.concat(prefix, clock))


def weekday_sunday1(ts: Column | str) -> Column:
    """Weekday number, Sunday 1 to Saturday 7."""
    return F.dayofweek(_col(ts))


def weekday_monday0(ts: Column | str) -> Column:
    """Weekday number, Monday 0 to Sunday 6."""
    return F.weekday(_col(ts))


def weekday_name(ts: Column | str) -> Column:
    """Full English weekday name, such as ``Sunday``."""
    return F.date_format(_col(ts), "EEEE")


def weekday_name_of_number(day: Column | str) -> Column:
    """Full English name of a Sunday-1 weekday number."""
    names = F.array(*[F.lit(n) for n in
                      ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")])
    return F.element_at(names, _col(day).cast("int"))


def rush_hour(ts: Column | str, morning=MORNING_RUSH, evening=EVENING_RUSH) -> Column:
    """True when a start falls Monday to Friday inside a rush window, NULL for NULL times.

    Windows are half-open hour ranges; the time of day is compared in
    seconds, so 09:59:59 is inside [7, 10) and 10:00:00 is not.
    """
    t = _col(ts)
    secs = F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)
    in_window = F.lit(False)
    for start, end in (morning, evening):
        in_window = in_window | ((secs >= start * 3600) & (secs < end * 3600))
    weekday = F.weekday(t) < 5
    return F.when(t.isNotNull(), weekday & in_window)


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of a time, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")
