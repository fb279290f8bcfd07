"""A plain-Python reading of landing files, used as the brute-force check of the Spark jobs.

It opens every file with zipfile and csv directly, with no Spark, and
applies the same acceptance rule and value parsing described by the
ingest job.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
import zipfile

import pyarrow.parquet as pq

REQUIRED = ["tripduration", "starttime", "stoptime", "startstationid", "startstationlatitude",
            "startstationlongitude", "endstationid", "endstationlatitude", "endstationlongitude",
            "bikeid", "usertype", "birthyear", "gender"]
DROPPED = {"startstationname", "endstationname", ""}


def _norm(name: str) -> str:
    return re.sub(r"\s", "", name.lower())


def _whole(v):
    if v is None:
        return None
    t = v.strip()
    if re.fullmatch(r"-?\d+(\.0+)?", t):
        return int(re.sub(r"\.0+$", "", t))
    return None


def _double(v):
    if v is None:
        return None
    try:
        x = float(v.strip())
    except ValueError:
        return None
    return None if x != x else x


def _time(v):
    if v is None:
        return None
    t = v.strip()
    m = re.fullmatch(r"(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(\.\d+)?", t)
    try:
        if m:
            base = dt.datetime.strptime(m.group(1), "%Y-%m-%d %H:%M:%S")
            frac = (m.group(2) or ".")[1:4].ljust(3, "0") if m.group(2) else "000"
            return base + dt.timedelta(milliseconds=int(frac))
        m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})(?::(\d{2}))?", t)
        if m:
            mo, d, y, h, mi, s = m.groups()
            return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s or 0))
    except ValueError:
        return None
    return None


def _station(v):
    if v is None:
        return None
    t = re.sub(r"\.0+$", "", v.strip())
    return t or None


def _csvs(path: str, content: bytes):
    name = path.rsplit("/", 1)[-1]
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        zf = None
    if zf is not None:
        for info in zf.infolist():
            yield info.filename, True, zf.read(info)
    elif name.lower().endswith(".csv"):
        yield name, False, content


def _text_lines(data: bytes) -> list[str]:
    text = data.decode("utf-8-sig", errors="replace")
    return [ln.removesuffix("\r") for ln in text.split("\n")] if text else []


def expected_listing(landing_path: str):
    rows = []
    for r in pq.read_table(landing_path).to_pylist():
        for member, _, data in _csvs(r["path"], r["content"]):
            lines = _text_lines(data)
            if lines and lines[-1] == "":
                lines = lines[:-1]
            rows.append((r["path"], member, len(data), sum(1 for x in lines[1:] if x)))
    return rows


def expected_trip_rows(landing_path: str):
    rows = []
    for r in pq.read_table(landing_path).to_pylist():
        for member, _, data in _csvs(r["path"], r["content"]):
            if not member.lower().endswith(".csv"):
                continue
            lines = [x for x in _text_lines(data)]
            if not lines:
                continue
            header = next(csv.reader([lines[0]]))
            names = [_norm(h) for h in header]
            kept = sorted(n for n in names if n not in DROPPED)
            if kept != sorted(REQUIRED):
                continue
            pos = {n: names.index(n) for n in REQUIRED}
            fname = member.rsplit("/", 1)[-1]
            head = fname.replace("-", "")[:6]
            month = head if re.fullmatch(r"\d{6}", head) else None
            n = 0
            for line in lines[1:]:
                if not line:
                    continue
                n += 1
                f = next(csv.reader([line]))

                def raw(c, f=f):
                    i = pos[c]
                    v = f[i] if i < len(f) else None
                    return v if v != "" else None

                rows.append((r["path"], member, n, month, _whole(raw("tripduration")),
                             _time(raw("starttime")), _time(raw("stoptime")),
                             _station(raw("startstationid")), _double(raw("startstationlatitude")),
                             _double(raw("startstationlongitude")), _station(raw("endstationid")),
                             _double(raw("endstationlatitude")), _double(raw("endstationlongitude")),
                             _whole(raw("bikeid")), raw("usertype"), _whole(raw("birthyear")),
                             _whole(raw("gender"))))
    return rows
