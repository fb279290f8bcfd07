"""Secrets in texts: assignments, access keys and long hex strings, and the parts that belong to them.

A credential has several parts: who it identifies, the secret itself and the
endpoint that it opens.  Some parts can be told alone and are always reported.
Others are too weak for that: an e-mail address, an account name, a url or a
string that merely looks random.  They are reported only where they complete a
credential, that is where a secret and what it belongs to stand close to each
other in the same paragraph.
"""

from __future__ import annotations

import re
import sys
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewise.llm.corpus import whole_text, written

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Largest distance, in characters between their starts, of parts that belong together.
REACH = 300
MIN_ASSIGNED = 8

ASSIGN = re.compile(r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
LOGIN = re.compile(r"""(?ai)(?<![a-z0-9])(?:user(?:_?name)?|login|account|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.@-]+)""")
ADDRESS = re.compile(r"(?a)(?<![\w.%+-])[\w.%+-]{1,64}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
RANDOM = re.compile(r"(?a)(?<![\w+/-])(?=[\w+/-]{24})[\w+/-]+={0,2}")
ENDPOINT = re.compile(r"""(?a)(?<![\w.+-])[a-z][a-z0-9.+-]{1,15}://[^\s"'<>]+""")
BLANK_LINE = re.compile(r"\n[^\S\n]*\n")

# The kinds of parts in the order in which they are listed, and the role of each in a credential.
ROLES = {"assign": "secret", "access": "identity", "hex": "secret", "login": "identity", "address": "identity", "random": "secret", "endpoint": "endpoint"}
BASE_KINDS = ("assign", "access", "hex")
_ORDER = {kind: number for number, kind in enumerate(ROLES)}
_PART = pa.struct([("begin", pa.int32()), ("rank", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("role", pa.string()), ("scope", pa.int32())])
_PARTS_DDL = "array<struct<begin: int, rank: int, end: int, kind: string, role: string, scope: int>>"


def _looks_random(text: str) -> bool:
    """Holds capitals, small letters and at least three digits."""
    return sum(map(str.isdigit, text)) >= 3 and text.lower() != text != text.upper()


def find_parts(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the parts in a text, weak ones only where a secret may stand beside them and no strong one covers them."""
    assigns = ":" in text or "=" in text
    strong = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= MIN_ASSIGNED] if assigns else []
    strong += [("access", *m.span()) for m in ACCESS.finditer(text)]
    strong += [("hex", *m.span()) for m in HEX.finditer(text)]
    weak = [("random", *m.span()) for m in RANDOM.finditer(text) if _looks_random(m[0])]
    if weak or any(ROLES[kind] == "secret" for kind, _, _ in strong):
        for kind, pattern in (("login", LOGIN), ("address", ADDRESS), ("endpoint", ENDPOINT)):
            weak += [(kind, *m.span()) for m in pattern.finditer(text)]
    return strong + _uncovered(weak, strong)


def _uncovered(weak: list[tuple[str, int, int]], strong: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """The weak parts that overlap neither a strong one nor one taken before them: from left to right, the longer first."""
    kept, taken = [], sorted((start, end) for _, start, end in strong)
    starts, furthest = [start for start, _ in taken], []
    for _, end in taken:
        furthest.append(max(end, furthest[-1] if furthest else 0))
    last = 0
    for kind, start, end in sorted(weak, key=lambda part: (part[1], -part[2])):
        before = bisect_right(starts, end - 1)
        if start >= last and (not before or furthest[before - 1] <= start):
            kept.append((kind, start, end))
            last = end
    return kept


def _list_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces each text by its parts, each with the paragraph in which it starts."""
    for batch in batches:
        found = []
        for value in batch.column("text"):
            text = value.as_py()
            parts = find_parts(text)
            breaks = [m.end() for m in BLANK_LINE.finditer(text)] if parts else []
            found.append([{"begin": start, "rank": _ORDER[kind], "end": end, "kind": kind, "role": ROLES[kind], "scope": bisect_right(breaks, start)}
                          for kind, start, end in parts])
        place = batch.schema.get_field_index("text")
        yield batch.set_column(place, "parts", pa.array(found, pa.list_(_PART)))


def complete_credentials(parts: DataFrame) -> DataFrame:
    """The weak ones among ``parts`` (row, scope, begin, kind, role and others) that stand near a complementary part.

    A secret complements an identity or endpoint, and the other way round.  Scopes
    are cut into stretches as long as the reach, each known by its first and last part of
    each role.  A part looks into its own stretch and both neighbours, so
    the join has at most three rows for each part and role, however many
    parts stand together.
    """
    stretch = F.floor(F.col("begin") / REACH)
    ends = parts.groupBy("row", "scope", (F.col("role") == "secret").alias("secret"), stretch.alias("stretch")).agg(
        F.min("begin").alias("first"), F.max("begin").alias("last"))
    weak = parts.where(~F.col("kind").isin(*BASE_KINDS)).withColumn("secret", F.col("role") != "secret")
    looking = weak.withColumn("stretch", F.explode(F.transform(F.array(*map(F.lit, (-1, 0, 1))), lambda step: stretch + step)))
    near = (F.col("first") <= F.col("begin") + REACH) & (F.col("last") >= F.col("begin") - REACH)
    return looking.join(ends, ["row", "scope", "secret", "stretch"]).where(near).drop("stretch", "secret", "first", "last").distinct()


def scan(docs: DataFrame) -> DataFrame:
    """(doc_id, secrets) for each row of ``docs``, ``secrets`` being its credential parts by start, then kind.

    Each has begin and end (in characters, the end not included), kind and role.  A missing or empty text
    has none.  Repeated rows are scanned each for itself; other columns are ignored.
    """
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), whole_text().alias("text"))
    found = written(rows.mapInArrow(_list_parts, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, row long, parts {_PARTS_DDL}"), "secret-parts")
    unsure = found.where(F.exists("parts", lambda p: ~p["kind"].isin(*BASE_KINDS))).select("row", F.inline("parts"))
    completed = complete_credentials(unsure).groupBy("row").agg(
        F.collect_list(F.struct("begin", "rank", "end", "kind", "role", "scope")).alias("completed"))
    sure = F.filter("parts", lambda p: p["kind"].isin(*BASE_KINDS))
    every = F.array_sort(F.concat(sure, F.coalesce("completed", F.array().cast(_PARTS_DDL))))
    return found.join(completed, "row", "left").select(
        "doc_id", F.transform(every, lambda p: F.struct(p["begin"].alias("begin"), p["end"].alias("end"), p["kind"].alias("kind"), p["role"].alias("role"))).alias("secrets"))
