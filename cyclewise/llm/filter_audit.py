"""How document filters interact: what each removes, in every order in which they can be applied.

A document is described by the set of filters that it fails, so a part of
the corpus is known from one count for each such set.  From these counts
follows how many documents each coalition of filters removes, and all else
follows from the coalitions: a step removes what its coalition removes beyond
the one before it, and the filters' fair shares (Shapley values) are the
exact solution of a least squares fit to the coalitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclewise.llm.corpus import whole_text, written

SPACES = r"[\x20\x09-\x0D]+"
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITALS_PERCENT = 200, 50, 2
FILTERS = ("A", "B", "C", "D", "E")
OUTCOMES = ("good", "toxic")


def text_checks(text: Column) -> dict[str, Column]:
    """Failure conditions that look at one text: short (A), repetitive (B), many capitals (C), symbols (D)."""
    words = F.array_remove(F.split(text, SPACES), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < MIN_WORDS,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * MIN_DISTINCT_PERCENT,
        "C": capitals.cast("long") * 100 > F.length(text).cast("long") * MAX_CAPITALS_PERCENT,
        "D": text.rlike(r"[#$%&*|]"),
    }


def check_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, A to E, good, toxic) for each row of ``docs``: its source, the filters it fails and its labels.

    E is failed by every copy of a text but the one with the smallest doc_id,
    wherever the copies stand.  A missing text is an empty one, a missing
    source an empty string.  A row without doc_id is no copy, is not copied
    and has no label.  Several labels of a document count together.  Other
    columns of both tables are ignored.
    """
    text = whole_text()
    checked = written(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.sha2(text, 256).alias("digest"),
                                  *(failed.alias(name) for name, failed in text_checks(text).items())), "checked-documents")
    first = checked.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    labelled = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    joined = checked.join(first, ["doc_id", "digest"], "left").join(labelled, "doc_id", "left")
    return joined.select("part", "A", "B", "C", "D", (F.col("first").isNull() & F.col("doc_id").isNotNull()).alias("E"),
                         *(F.coalesce(name, F.lit(False)).alias(name) for name in OUTCOMES))


def coalition_removals(checked: DataFrame, filters: Sequence[str] = FILTERS, outcomes: Sequence[str] = OUTCOMES) -> DataFrame:
    """For each part and coalition of filters, how many documents fail at least one of them.

    A coalition is the sum of 2^i over its filters' places.  Beside
    ``removed`` and, for each outcome, ``removed_<outcome>``, every row holds the
    number of documents of its part.
    """
    failed = sum((F.when(F.col(name), 1 << place).otherwise(0) for place, name in enumerate(filters)), F.lit(0))
    cells = checked.groupBy("part", failed.alias("failed")).agg(
        F.count("*").alias("documents"), *(F.count_if(name).alias(name) for name in outcomes))
    caught = F.col("failed").bitwiseAND(F.col("coalition")) != 0
    return (cells.withColumn("coalition", F.explode(F.sequence(F.lit(0), F.lit((1 << len(filters)) - 1))))
            .groupBy("part", "coalition").agg(
                F.sum("documents").alias("documents"), F.sum(F.when(caught, F.col("documents")).otherwise(0)).alias("removed"),
                *(F.sum(F.when(caught, F.col(name)).otherwise(0)).alias(f"removed_{name}") for name in outcomes)))


def shapley_weights(filters: int) -> list[list[int]]:
    """For each filter, how often each coalition's removals count in what it removes over all orders.

    The shares are those whose sums come closest to the coalitions' removals,
    each coalition weighted by the Shapley kernel, while all shares together
    equal what all filters remove.  The normal equations of this fit, with one
    multiplier for the constraint, are the same for all removals.  They are
    solved here in fractions for every coalition at once.  There are as many
    orders as ``factorial(filters)``, which makes the weights whole numbers.
    """
    everything = (1 << filters) - 1
    kernel = {s: Fraction(filters - 1, comb(filters, s.bit_count()) * s.bit_count() * (filters - s.bit_count()))
              for s in range(1, everything)}
    rows = []
    for i in range(filters):
        sums = [sum(w for s, w in kernel.items() if s >> i & 1 and s >> j & 1) for j in range(filters)]
        rows.append([*map(Fraction, sums), Fraction(1), *(kernel.get(s, Fraction(0)) * (s >> i & 1) for s in range(everything + 1))])
    rows.append([*[Fraction(1)] * filters, Fraction(0), *(Fraction(s == everything) for s in range(everything + 1))])
    for i in range(filters + 1):
        pivot = next(r for r in range(i, filters + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(filters + 1):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i], strict=True)]
    return [[int(x * factorial(filters)) for x in row[filters + 1:]] for row in rows[:filters]]


def audit(checked: DataFrame, filters: Sequence[str] = FILTERS, outcomes: Sequence[str] = OUTCOMES) -> DataFrame:
    """One row for each part, order of the filters and step, with what the step does to the part.

    ``checked`` has a column part and a boolean column for each filter (failed)
    and outcome; none may be null.  The result has the documents kept after the step, those it
    removes, those failing its filter but removed before, those failing
    only its filter, for each outcome the documents lost (``<outcome>_lost``), and
    ``shapley``: what the filter removes, summed over all orders.  No
    documents give no rows.  The number of orders is the factorial of the
    number of filters, so this is for a handful of them.
    """
    n = len(filters)
    lost = ["removed", *(f"removed_{name}" for name in outcomes)]
    table = F.array_sort(F.collect_list(F.struct("coalition", "documents", *lost)))
    parts = coalition_removals(checked, filters, outcomes).groupBy("part").agg(table.alias("coalitions"))

    def of(coalition: Column, value: str) -> Column:
        return F.get("coalitions", coalition)[value]

    orders = F.lit([[filters.index(name) for name in order] for order in permutations(filters)])
    names = F.lit(list(filters))
    bits = F.lit([1 << i for i in range(n)])
    shares = F.array(*(F.aggregate(F.zip_with(F.lit(weights), "coalitions", lambda w, c: w * c["removed"]), F.lit(0).cast("long"), lambda a, b: a + b)
                       for weights in shapley_weights(n)))
    steps = (parts.withColumn("shares", shares)
             .withColumn("order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(n))))
             .withColumn("filter", F.get("order", F.col("step") - 1)).withColumn("bit", F.get(bits, F.col("filter")))
             .withColumn("before", F.aggregate(F.slice("order", 1, F.col("step") - 1), F.lit(0), lambda s, f: s + F.get(bits, f))))
    after, others = F.col("before") + F.col("bit"), F.lit((1 << n) - 1) - F.col("bit")
    removed = of(after, "removed") - of(F.col("before"), "removed")
    return steps.select(
        "part", F.array_join(F.transform("order", lambda f: F.get(names, f)), "").alias("filter_order"), "step",
        (of(after, "documents") - of(after, "removed")).alias("kept"), removed.alias("removed"),
        (of(F.col("bit"), "removed") - removed).alias("redundant"),
        (of(F.lit((1 << n) - 1), "removed") - of(others, "removed")).alias("unique_fails"),
        *((of(after, f"removed_{name}") - of(F.col("before"), f"removed_{name}")).alias(f"{name}_lost") for name in outcomes),
        F.get("shares", F.col("filter")).alias("shapley"))
