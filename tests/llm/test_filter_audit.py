"""The filter audit against documents removed one by one, in every order."""

from __future__ import annotations

import re
from collections import Counter
from fractions import Fraction
from itertools import permutations
from math import factorial

from cyclewise.llm import filter_audit

LABELS = "doc_id long, quality int, toxic int, text string"


def failed_filters(doc_id: int, text: str, first: dict[str, int]) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    conditions = {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": re.search(r"[#$%&*|]", text) is not None, "E": first[text] < doc_id}
    return "".join(name for name, fails in conditions.items() if fails)


def removed_one_by_one(docs: list[tuple], good: set[int], toxic: set[int]) -> dict[tuple, tuple]:
    """Every row of the audit of (doc_id, text, source), found by applying the filters to a list."""
    first: dict[str, int] = {}
    for doc_id, text, _ in docs:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    rows = {}
    for part in {source or "" for *_, source in docs}:
        here = [(failed_filters(i, text or "", first), i) for i, text, source in docs if (source or "") == part]
        shares, steps = Counter(), []
        for order in permutations("ABCDE"):
            left, gone = here, []
            for step, name in enumerate(order, 1):
                out = [doc for doc in left if name in doc[0]]
                left = [doc for doc in left if name not in doc[0]]
                steps.append((name, ("".join(order), step), (
                    len(left), len(out), sum(name in f for f, _ in gone), sum(f == name for f, _ in here),
                    sum(i in good for _, i in out), sum(i in toxic for _, i in out))))
                gone += out
                shares[name] += len(out)
        rows |= {(part, *place): (*counts, shares[name]) for name, place, counts in steps}
    return rows


def test_every_order_equals_removal_one_by_one(spark, odd_texts):
    texts = {**odd_texts, 50: "LOUD " * 300, 51: "LOUD " * 300, 52: "a # b", 53: " ".join(f"w{i}" for i in range(250)), 54: "a # b"}
    docs = [(i, text, None if i % 3 == 0 else ("web" if i % 3 == 1 else ""), "clash") for i, text in texts.items()]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string, good string")
    labels = spark.createDataFrame([(1, 1, 0, "x"), (5, 1, 1, "x"), (5, 0, None, "x"), (50, 0, 1, "x"), (999, 1, 1, "x"), (None, 1, 1, "x")], LABELS)
    found = filter_audit.audit(filter_audit.check_documents(frame, labels)).collect()
    expected = removed_one_by_one([d[:3] for d in docs], {1, 5}, {5, 50})
    assert len(found) == len(expected) == 2 * 120 * 5
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == expected


def test_fair_shares_equal_the_average_over_orders():
    for n in (1, 2, 3, 4):
        removals = [(s * 7919 + 3 * s * s) % 101 if s else 0 for s in range(1 << n)]
        for i, weights in enumerate(filter_audit.shapley_weights(n)):
            total = 0
            for order in permutations(range(n)):
                before = sum(1 << f for f in order[:order.index(i)])
                total += removals[before | 1 << i] - removals[before]
            assert Fraction(sum(w * v for w, v in zip(weights, removals, strict=True)), factorial(n)) == Fraction(total, factorial(n))


def test_rows_without_id_are_no_copies(spark):
    docs = spark.createDataFrame([(None, "same", "s"), (None, "same", "s"), (7, "same", "s"), (7, "same", "s"), (8, "same", "s")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert sorted(r.E for r in filter_audit.check_documents(docs, labels).collect()) == [False, False, False, False, True]


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(filter_audit.check_documents(docs, labels)).count() == 0
