"""Recognises which trip column each column of a landing CSV holds, also under names not seen before.

Known names decide for themselves.  Another name must resemble a trip column's name clearly more than any other's, and
all values of the column must look like that trip column's.  A column in doubt is left open rather than guessed.
"""

from __future__ import annotations

import csv
import re
import sys
from collections.abc import Callable, Iterator
from difflib import SequenceMatcher
from itertools import product

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewise.sources.landing import REQUIRED_COLUMNS, readable_csvs, split_fields

COLUMN_SCHEMA = "path string, member string, position int, header_name string, trip_column string"

# Least resemblance of a name, and least lead over the next trip column (or the next column with the same claim).
RESEMBLANCE, LEAD = 0.85, 0.08

# Names with a fixed meaning, and those that hold no trip column.
SHORT_NAMES = {
    "startid": "startstationid", "startlat": "startstationlatitude", "startlon": "startstationlongitude", "startlng": "startstationlongitude",
    "endid": "endstationid", "endlat": "endstationlatitude", "endlon": "endstationlongitude", "endlng": "endstationlongitude",
    "startedat": "starttime", "endedat": "stoptime", "membercasual": "usertype", "userbirth": "birthyear", "usergender": "gender",
}
OTHER_NAMES = {"", "rideid", "rideabletype", "startstationname", "endstationname", "unnamed:0"}

# Words of which the names of trip columns are made up.
STARTS = ("start", "started", "starting", "from", "begin", "origin", "departure", "pickup")
ENDS = ("end", "ended", "ending", "stop", "to", "finish", "destination", "arrival", "return", "dropoff")
TIMES = ("time", "date", "datetime", "timestamp", "at")
STATIONS = ("stationid", "stationnumber", "stationcode", "stationno", "terminal", "dockid")
LATITUDES, LONGITUDES = ("latitude", "lat", "stationlatitude", "stationlat"), ("longitude", "long", "lon", "lng", "stationlongitude", "stationlong", "stationlon", "stationlng")


def _joined(*words: tuple[str, ...]) -> list[str]:
    return ["".join(some) for some in product(*words)]


SPELLINGS = {
    "tripduration": _joined(("trip", "ride", "travel", ""), ("duration", "durationseconds", "durationsec", "durations", "seconds")),
    "starttime": _joined(STARTS, TIMES), "stoptime": _joined(ENDS, TIMES),
    "startstationid": _joined(STARTS, STATIONS), "endstationid": _joined(ENDS, STATIONS),
    "startstationlatitude": _joined(STARTS, LATITUDES), "endstationlatitude": _joined(ENDS, LATITUDES),
    "startstationlongitude": _joined(STARTS, LONGITUDES), "endstationlongitude": _joined(ENDS, LONGITUDES),
    "bikeid": _joined(("bike", "bicycle", "cycle"), ("id", "number", "no", "code")),
    "usertype": _joined(("user", "rider", "member", "customer", "membership", "subscription", "subscriber"), ("type", "category", "kind")),
    "birthyear": ["birthyear", "yearofbirth", "yearborn", "birth", "memberbirthyear", "riderbirthyear", "yob"],
    "gender": ["gender", "sex", "gendercode", "membergender", "ridergender"],
}

_TIME = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?|\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}(:\d{2})?")
_WHOLE = re.compile(r"\d+(\.0+)?")
_PLACE = re.compile(r"-?\d{1,3}\.\d+")
_STATION = re.compile(r"(?=.*\d)[A-Za-z0-9]{1,12}([.-][A-Za-z0-9]{1,8})?")
MISSING = {"", "NULL", "\\N", "nan", "NaN"}


def _within(pattern: re.Pattern, low: float, high: float) -> Callable[[str], bool]:
    return lambda text: pattern.fullmatch(text) is not None and low <= float(text) <= high


def _looks_like(column: str) -> Callable[[str], bool]:
    """Whether a text can be a value of the trip column."""
    if column.endswith("time"):
        return lambda text: _TIME.fullmatch(text) is not None
    if column.endswith("stationid"):
        return lambda text: _STATION.fullmatch(text) is not None
    if column.endswith("latitude"):
        return _within(_PLACE, -90, 90)
    if column.endswith("longitude"):
        return _within(_PLACE, -180, 180)
    if column == "usertype":
        return lambda text: text.lower() in ("subscriber", "customer", "member", "casual")
    return _within(_WHOLE, *{"birthyear": (1850, 2100), "gender": (0, 2)}.get(column, (0, float("inf"))))


def plain_name(name: str) -> str:
    """A header name as it is compared: in lower case, without spaces, underscores and hyphens."""
    return re.sub(r"[\s_-]", "", name.lower())


def resemblance(name: str, column: str) -> float:
    """How closely a plain name resembles the nearest spelling of a trip column's name, up to 1.

    A name that does not begin with the end of the trip that it belongs to resembles none of the columns that there are two of.
    """
    side = STARTS if column.startswith("start") else ENDS if column.startswith(("stop", "end")) else ("",)
    if not name.startswith(side):
        return 0.0
    return max(SequenceMatcher(None, name, spelling, autojunk=False).ratio() for spelling in SPELLINGS[column])


def _clear_claims(scores: dict[tuple[int, str], float]) -> dict[int, str]:
    """The pairs of position and trip column that resemble each other enough, and clearly more than either does any other."""
    def leads(key: tuple[int, str]) -> bool:
        rivals = [s for other, s in scores.items() if other != key and (other[0] == key[0] or other[1] == key[1])]
        return scores[key] - max(rivals, default=0) >= LEAD

    return {position: column for (position, column), score in scores.items() if score >= RESEMBLANCE and leads((position, column))}


def recognise_header(header: list[str], lines: Iterator[str]) -> list[str | None]:
    """The trip column that each column holds, None if none or in doubt.

    The data lines are read only if a name without fixed meaning resembles a trip column that no fixed name has taken.
    """
    found: list[str | None] = []
    for name in map(plain_name, header):
        fixed = name if name in REQUIRED_COLUMNS else SHORT_NAMES.get(name)
        found.append(fixed if fixed not in found else None)
    names = {i: plain_name(name) for i, name in enumerate(header)}
    unknown = {i: name for i, name in names.items() if name not in OTHER_NAMES and name not in SHORT_NAMES and name not in REQUIRED_COLUMNS}
    scores = {(i, column): resemblance(name, column) for i, name in unknown.items() for column in REQUIRED_COLUMNS}
    taken = {column for column in found if column}
    claims = {i: column for i, column in _clear_claims(scores).items() if column not in taken}
    checks, seen = {i: _looks_like(column) for i, column in claims.items()}, set()
    for line in filter(None, lines) if checks else ():
        fields = split_fields(line)
        for i in list(checks):
            value = fields[i].strip() if i < len(fields) else ""
            if value not in MISSING:
                seen.add(i)
                if not checks[i](value):
                    del checks[i]
        if not checks:
            break
    for i in checks.keys() & seen:
        found[i] = claims[i]
    return found


def _recognise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    csv.field_size_limit(sys.maxsize)
    for batch in batches:
        rows = []
        for path, content in zip(batch["path"], batch["content"], strict=True):
            for member, lines in readable_csvs(path, content):
                for first in lines:
                    header = split_fields(first)
                    rows += [(path, member, i, name, column) for i, (name, column) in enumerate(zip(header, recognise_header(header, lines), strict=True), 1)]
                    break
        yield pd.DataFrame(rows, columns=["path", "member", "position", "header_name", "trip_column"])


def recognise_columns(landing: DataFrame) -> DataFrame:
    """One row per column of each CSV header in the landing files, with the trip column that it holds."""
    return landing.select("path", "content").mapInPandas(_recognise, COLUMN_SCHEMA)


def missing_columns(recognised: DataFrame) -> DataFrame:
    """(path, member, missing) for the CSVs in which a required trip column was not found."""
    required = F.array(*map(F.lit, REQUIRED_COLUMNS))
    lacking = recognised.groupBy("path", "member").agg(F.array_except(required, F.collect_set("trip_column")).alias("missing"))
    return lacking.where(F.size("missing") > 0)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
