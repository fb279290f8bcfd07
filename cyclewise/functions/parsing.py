"""Parsing of raw trip text into typed values.

Every function maps Columns to a Column and stays inside the JVM, so it
runs within whole-stage codegen.  Bad input gives NULL instead of an
error, which keeps ANSI mode on for the rest of the plan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted start/stop time layouts, as regular expressions over trimmed text.
ISO_TIME = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(\.\d+)?$"

WHOLE_NUMBER = r"^-?\d+(\.0+)?$"
ZERO_FRACTION = r"\.0+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


US_TIME = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})(:\d{2})?$"


def _iso_time(text: Column) -> Column:
    """ISO text (already checked) as a timestamp, its fraction cut (not rounded) to milliseconds."""
    return F.substring(text, 1, 23).try_cast("timestamp_ntz")


def _us_time(text: Column) -> Column:
    """``M/d/yyyy H:mm[:ss]`` text as a timestamp, NULL for impossible dates.

    The fields are reordered into ``yyyy-M-d H:mm[:ss]`` text in one
    pattern replacement and then cast, which applies no time zone.
    """
    return F.regexp_replace(text, US_TIME, "$3-$1-$2 $4:$5$6").try_cast("timestamp_ntz")


def time_format(c: Column | str) -> Column:
    """Name of the layout a time text matches: iso, us_seconds, us_minutes or none.

    A text only matches when it denotes a real calendar time, so
    ``0000-00-00 00:00:00`` is ``none``.
    """
    text = F.trim(_col(c))
    us = text.rlike(US_TIME) & _us_time(text).isNotNull()
    return (
        F.when(text.rlike(ISO_TIME) & _iso_time(text).isNotNull(), F.lit("iso"))
        .when(us & (F.size(F.split(text, ":")) == 3), F.lit("us_seconds"))
        .when(us, F.lit("us_minutes"))
        .otherwise(F.lit("none"))
    )


def parse_trip_time(c: Column | str) -> Column:
    """Parse trip time text into a wall-clock ``timestamp_ntz``.

    Accepts ``yyyy-MM-dd HH:mm:ss`` with an optional fraction (cut to
    milliseconds), ``M/d/yyyy H:mm:ss`` and ``M/d/yyyy H:mm``.  Anything
    else, including impossible dates, is NULL.  No time zone is applied, so
    a daylight-saving gap time such as ``3/10/2019 2:30`` is kept as is.
    Each layout costs one anchored pattern test; the value itself is built
    with a cast or from split fields, not with further regular expressions.
    """
    text = F.trim(_col(c))
    return (
        F.when(text.rlike(ISO_TIME), _iso_time(text))
        .when(text.rlike(US_TIME), _us_time(text))
    )


def parse_whole_number(c: Column | str, type_name: str = "int") -> Column:
    """Text holding a whole number (``1985`` or ``1985.0``) as an integer; else NULL.

    ``\\N``, empty text and ``1985.5`` all give NULL.
    """
    text = F.trim(_col(c).cast("string"))
    digits = F.regexp_replace(text, ZERO_FRACTION, "")
    return F.when(text.rlike(WHOLE_NUMBER), digits.try_cast(type_name))


def is_whole_number_text(c: Column | str) -> Column:
    return F.coalesce(F.trim(_col(c)).rlike(WHOLE_NUMBER), F.lit(False))


def birth_year_kind(c: Column | str) -> Column:
    """Classify birth-year text as ``missing``, ``numeric`` or ``malformed``."""
    raw = _col(c)
    text = F.trim(raw)
    return (
        F.when(raw.isNull() | (text == "") | (raw == F.lit("\\N")), F.lit("missing"))
        .when(text.rlike(r"^\d+(\.0+)?$"), F.lit("numeric"))
        .otherwise(F.lit("malformed"))
    )


def clean_station_id(c: Column | str) -> Column:
    """Station id text: trimmed, an all-zero fraction removed, empty as NULL.

    ``72.0`` becomes ``72`` while ``5329.10`` stays a different id from
    ``5329.1``.
    """
    raw = F.trim(_col(c).cast("string"))
    text = F.when(F.instr(raw, ".") > 0, F.regexp_replace(raw, ZERO_FRACTION, "")).otherwise(raw)
    return F.when(text != "", text)


def nan_to_null(c: Column | str) -> Column:
    """A double with NaN turned into NULL."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def parse_double(c: Column | str) -> Column:
    """Text as a double, NULL when it is not a number; NaN also becomes NULL."""
    return nan_to_null(F.trim(_col(c)).try_cast("double"))


def file_name(path: Column | str) -> Column:
    """Text after the last ``/`` of a path."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def file_stem(name: Column | str) -> Column:
    """A file name without its last ``.extension``; a leading-dot-only name is kept."""
    n = _col(name)
    return F.regexp_replace(n, r"(?<=.)\.[^.]*$", "")


def source_month(name: Column | str) -> Column:
    """``YYYYMM`` taken from a monthly file name once hyphens are removed, else NULL."""
    head = F.substring(F.translate(_col(name), "-", ""), 1, 6)
    return F.when(head.rlike(r"^\d{6}$"), head)


def source_month_of_file(source_file: Column | str) -> Column:
    """Month key of a landed trip file: its first six characters with hyphens removed."""
    return F.substring(F.translate(_col(source_file), "-", ""), 1, 6)
