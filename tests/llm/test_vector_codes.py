"""Vector codes against an exhaustive search in plain whole numbers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from cyclewise.llm import vector_codes

VECTORS = "vec_id long, embedding array<float>, label int, code string"


def coded_exhaustively(rows: list[tuple], parts: int, entries: int, rounds: int) -> dict[int, tuple]:
    """(code, error, label error, digest) for each (vec_id, vector, label), every entry compared with every part."""
    usable = sorted((r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    width = len(usable[0][1]) // parts
    whole = [[[math.floor(4096 * x) for x in vector[p * width:(p + 1) * width]] for p in range(parts)] for _, vector, _ in usable]
    books = [[whole[i][p] for i in range(min(entries, len(whole)))] for p in range(parts)]

    def nearest(part: list[int], book: list[list[int]]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            taken = [nearest(v[p], book)[1] for v in whole]
            for i in range(len(book)):
                mine = [v[p] for v, t in zip(whole, taken, strict=True) if t == i]
                if mine:
                    book[i] = [sum(column) // len(mine) for column in zip(*mine, strict=True)]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    found, by_label = {}, {}
    for (vec_id, _, label), vector in zip(usable, whole, strict=True):
        best = [nearest(vector[p], books[p]) for p in range(parts)]
        found[vec_id] = "".join(f"{i:02x}" for _, i in best), sum(d for d, _ in best), label
        by_label[label] = by_label.get(label, 0) + found[vec_id][1]
    return {i: (code, error, by_label[label], digest) for i, (code, error, label) in found.items()}


def test_codes_equal_exhaustive_search(spark):
    pick = random.Random(5)
    rows = [(i, [pick.gauss(0, 0.2) for _ in range(16)], pick.choice([None, 1, 2])) for i in range(3, 200)]
    rows = [(i, np.float32(v).tolist(), label) for i, v, label in rows]
    rows += [(200, rows[5][1], 1), (201, [0.0] * 16, 2), (202, [-0.5] * 16, None), (0, None, 1), (1, [float("nan")] * 16, 1), (2, [None, *[0.1] * 15], 1), (203, [float("inf")] * 16, 2)]
    frame = spark.createDataFrame([(*r, "clash") for r in rows], VECTORS).repartition(5)
    found = {r[0]: tuple(r)[1:] for r in vector_codes.compress(frame).collect()}
    assert found == coded_exhaustively(rows, 8, 16, 6)


def test_remembered_cells_never_hide_the_nearest_entry():
    """Also with a memory so small that it is emptied again and again, and with ties between entries."""
    rng = np.random.default_rng(3)
    for spread in (1, 4, 900):
        entries = rng.integers(-spread, spread + 1, (9, 3))
        nearest = vector_codes.NearestEntries(entries)
        for _ in range(4):
            parts = rng.integers(-2 * spread, 2 * spread + 1, (500, 3))
            distance = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
            entry, least = nearest(parts)
            assert (entry == distance.argmin(axis=1)).all() and (least == distance.min(axis=1)).all()
            assert nearest.compared <= 4 * 500 * 9


def test_other_lengths_few_rows_and_none(spark):
    frame = spark.createDataFrame([(5, [0.5, 0.25, 1.0], None, ""), (6, [0.5], 1, ""), (7, [], 1, ""), (8, [1e30, 0.0, 0.0], 1, "")], VECTORS)
    found = {r.vec_id: r for r in vector_codes.compress(frame).collect()}
    assert set(found) == {5, 8} and found[5].error == 0 and found[5].code == "00" * 8
    assert vector_codes.compress(frame.where("vec_id = 7")).collect() == []
    assert vector_codes.compress(frame.limit(0)).collect() == []
