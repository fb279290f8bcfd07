"""License phrases, notices and whole license texts in documents, found by diagonal voting.

Every run of two and of four words in a text is joined to the places where
it stands in a template.  A place in the text minus the place in the
template is a diagonal: the words of one copy all vote for the same one.  Where a
copy has a word more or less, its votes fall on neighbouring diagonals, which
are merged.  A merged span counts if it covers enough of its template.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclewise.llm import license_texts
from cyclewise.llm.corpus import LOWER, UPPER, ascii_lower, whole_text
from cyclewise.session import broadcast_if_small

# Characters that part words: ASCII without letters and digits.
NO_WORD = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
# Templates of so many words or more are found by longer runs of words, since they share many short ones with any prose.
LONG_TEMPLATE, SHORT_RUN, LONG_RUN = 32, 2, 4


@dataclass(frozen=True)
class Template:
    """A text of any length to look for.  ``exact`` ones must stand word for word."""

    label: str
    text: str
    exact: bool = False

    def runs(self) -> list[list[str]]:
        """The successive runs of words that vote for this template."""
        words = re.findall(f"[^{NO_WORD}]+", self.text.translate(str.maketrans(UPPER, LOWER)))
        size = LONG_RUN if len(words) >= LONG_TEMPLATE else SHORT_RUN
        return [words[i: i + size] for i in range(len(words) - size + 1)]


PHRASES = [
    Template("cc-by", "cc by", exact=True),
    Template("gpl", "general public license", exact=True),
    Template("reserved", "all rights reserved", exact=True),
]

# Sentences by which common licenses are named or granted.
NOTICES = [
    Template("apache", "licensed under the apache license version 2 0"),
    Template("mit", "released under the mit license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("gpl", "licensed under the gnu general public license version 3"),
    Template("cc-by", "licensed under cc by 4 0"),
    Template("cc-by-nc", "licensed under cc by nc 4 0"),
]

LICENSES = [
    Template("mit", license_texts.MIT),
    Template("isc", license_texts.ISC),
    Template("bsd-2-clause", license_texts.BSD_2_CLAUSE),
    Template("bsd-3-clause", license_texts.BSD_3_CLAUSE),
    Template("zlib", license_texts.ZLIB),
    Template("apache", license_texts.APACHE_2_NOTICE),
    Template("gpl", license_texts.GPL_3_NOTICE),
]

# Words that a copy may have more or less between two matches, and the share of a template's runs of words that it must keep.
MAX_SHIFT, MIN_COVERAGE = 3, 0.8


def text_words(column: str = "text"):
    """Runs of ASCII letters, digits and all other characters beyond ASCII, A-Z in lower case."""
    return F.array_remove(F.split(ascii_lower(whole_text(column)), f"[{NO_WORD}]+"), "")


def find_spans(docs: DataFrame, templates: list[Template]) -> DataFrame:
    """(doc_id, label, exact, start, coverage) for each place of ``docs`` that matches a template.

    ``start`` is the word, from 0, at which the template begins, and
    ``coverage`` the share of its runs of words found.  Repeated rows count once.
    """
    rows = []
    for number, template in enumerate(templates):
        runs = template.runs()
        if not runs:
            raise ValueError(f"a template has at least {SHORT_RUN} words: {template.text!r}")
        rows += [(number, template.label, template.exact, len(runs), place, run) for place, run in enumerate(runs)]
    known = docs.sparkSession.createDataFrame(rows, "template int, label string, exact boolean, runs int, place int, known array<string>")
    known, _ = broadcast_if_small(known.withColumn("hash", F.xxhash64("known")))

    words = docs.where("doc_id IS NOT NULL").select("doc_id", text_words().alias("words"))
    rolling = (words.select("doc_id", "words", F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - SHORT_RUN, F.lit(0)))).alias("at"))
               .select("doc_id", "at", F.explode(F.array(*(F.slice("words", F.col("at") + 1, size) for size in (SHORT_RUN, LONG_RUN)))).alias("run"))
               .withColumn("hash", F.xxhash64("run")))
    # Which places of the template were found, 64 to a mask.
    votes = (rolling.join(known, "hash").where("run = known")
             .groupBy("doc_id", "template", "label", "exact", "runs", (F.col("at") - F.col("place")).alias("diagonal"), F.expr("place div 64").alias("part"))
             .agg(F.bit_or(F.expr("shiftleft(1L, place % 64)")).alias("found")))

    along = Window.partitionBy("doc_id", "template").orderBy("diagonal", "part")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > F.when(F.col("exact"), 0).otherwise(MAX_SHIFT)
    spans = (votes.withColumn("opens", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("span", F.sum("opens").over(along))
             .groupBy("doc_id", "template", "label", "exact", "runs", "span", "part").agg(F.min("diagonal").alias("start"), F.bit_or("found").alias("found"))
             .groupBy("doc_id", "template", "label", "exact", "runs", "span").agg(F.min("start").alias("start"), F.sum(F.bit_count("found")).alias("found")))
    return (spans.withColumn("coverage", F.col("found") / F.col("runs"))
            .where(F.col("coverage") >= F.when(F.col("exact"), 1.0).otherwise(MIN_COVERAGE))
            .select("doc_id", "label", "exact", F.greatest("start", F.lit(0)).cast("long").alias("start"), "coverage"))


def scan(docs: DataFrame, phrases: list[Template] = PHRASES, notices: list[Template] = NOTICES + LICENSES) -> DataFrame:
    """For each document its words, the places of exact phrases, and the labels found.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` are about
    the phrases; ``labels`` adds the notices.  ``score`` is the best
    coverage, 0 without any match.  Missing texts have no words.  Rows
    without doc_id have no matches.
    """
    def joined(labels):
        return F.array_join(F.array_sort(F.collect_set(labels)), ",")

    place = F.when(F.col("exact"), F.col("start"))
    found = find_spans(docs, [*phrases, *notices]).groupBy("doc_id").agg(
        F.count(place).alias("n_base"), F.min(place).alias("first_word"), F.max(place).alias("last_word"),
        joined(F.when(F.col("exact"), F.col("label"))).alias("base_labels"), joined(F.col("label")).alias("labels"), F.max("coverage").alias("score"))
    return (docs.select("doc_id", F.size(text_words()).cast("long").alias("n_words")).join(found, "doc_id", "left")
            .fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}))
