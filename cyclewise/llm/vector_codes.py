"""Short codes for vectors: each part of a vector is named by the nearest entry of that part's codebook.

All arithmetic is in whole numbers, so codebooks and codes are the same
however the rows are spread over tasks.  A codebook is fitted by rounds over
all vectors; tasks send home only sums for each entry.

Parts that fall into the same coarse grid cell share most of their search.  For
each cell the entries that can be nearest somewhere in it are worked out once
and remembered; only those are compared with the parts that fall into it.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewise.llm.corpus import written
from cyclewise.session import broadcast_if_small

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARTS, ENTRIES, ROUNDS = 8, 16, 6
# Components become whole multiples of 1/SCALE and are held within +-LARGEST, so that squared distances fit 64 bits.
SCALE, LARGEST = 4096, 1 << 25
# Grid cells along the widest axis of a codebook, and cells that a task remembers for it.
CELLS_ACROSS, CELLS_KEPT = 4, 50_000
_CELLS_AT_ONCE = 4096


class NearestEntries:
    """Finds the nearest entries of one codebook, remembering for each grid cell those that can be nearest in it."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.side = max(1, -(-int(np.ptp(entries, axis=0).max(initial=0)) // CELLS_ACROSS))
        self.open: dict[bytes, np.ndarray] = {}
        self.compared = 0
        # For each two entries (other, entry): how much farther the other is at the origin, and its slope along each axis.
        self._slopes = (entries[:, None] - entries[None]) * 2
        size = (entries ** 2).sum(axis=1)
        self._offsets = size[:, None] - size[None]

    def _candidates(self, cells: np.ndarray) -> np.ndarray:
        """For each cell, the entries not dominated: no other is nearer than they at every point of the cell's box.

        The other's distance less the entry's is linear, so its largest value in the box lies at a corner.
        """
        low, k = cells * self.side, len(self.entries)
        high = low + self.side - 1
        slopes = self._slopes.reshape(k * k, -1).T
        farthest = self._offsets.reshape(-1) - low @ np.maximum(slopes, 0) - high @ np.minimum(slopes, 0)
        return ~(farthest < 0).reshape(-1, k, k).any(axis=1)

    def __call__(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each row of ``parts`` (the first of equally near ones) and its squared distance."""
        cells, cell_of = np.unique(parts // self.side, axis=0, return_inverse=True)
        keys = [cell.tobytes() for cell in cells]
        if len(self.open) + len(keys) > CELLS_KEPT:
            self.open.clear()
        new = [i for i, key in enumerate(keys) if key not in self.open]
        for start in range(0, len(new), _CELLS_AT_ONCE):
            some = new[start:start + _CELLS_AT_ONCE]
            self.open.update(zip((keys[i] for i in some), self._candidates(cells[some]), strict=True))
        candidates = np.array([self.open[key] for key in keys])[cell_of.reshape(-1)]
        row, entry = np.nonzero(candidates)
        self.compared += len(row)
        distance = ((parts[row] - self.entries[entry]) ** 2).sum(axis=1)
        starts = np.concatenate([[0], np.cumsum(candidates.sum(axis=1))[:-1]])
        least = np.minimum.reduceat(distance, starts)
        hits = np.flatnonzero(distance == least[row])
        first = hits[np.unique(row[hits], return_index=True)[1]]
        return entry[first], least


def _parts(batch: pa.RecordBatch, parts: int) -> np.ndarray:
    """The whole-number vectors of a batch, cut into parts: (part, vector, position)."""
    flat = batch.column("steps").flatten().to_numpy().astype(np.int64)
    return flat.reshape(batch.num_rows, parts, -1).swapaxes(0, 1)


def _summing(codebooks: np.ndarray):
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = [NearestEntries(entries) for entries in codebooks]
        totals, counts = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], np.int64)
        for batch in batches:
            if batch.num_rows:
                for part, vectors in enumerate(_parts(batch, len(codebooks))):
                    entry, _ = nearest[part](vectors)
                    np.add.at(totals[part], entry, vectors)
                    counts[part] += np.bincount(entry, minlength=counts.shape[1])
        part, entry = np.nonzero(counts)
        width = codebooks.shape[2]
        yield pa.record_batch([
            pa.array(np.repeat(part, width), pa.int32()), pa.array(np.repeat(entry, width), pa.int32()),
            pa.array(np.tile(np.arange(width), len(part)), pa.int32()), pa.array(totals[part, entry].reshape(-1)),
            pa.array(np.repeat(counts[part, entry], width))], names=["part", "entry", "position", "total", "vectors"])
    return sums


def _coding(codebooks: np.ndarray):
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = [NearestEntries(entries) for entries in codebooks]
        for batch in batches:
            codes, error = np.empty((batch.num_rows, len(codebooks)), np.uint8), np.zeros(batch.num_rows, np.int64)
            if batch.num_rows:
                for part, vectors in enumerate(_parts(batch, len(codebooks))):
                    codes[:, part], distance = nearest[part](vectors)
                    error += distance
            yield pa.record_batch([batch.column("vec_id"), batch.column("label"), pa.array([row.tobytes().hex() for row in codes], pa.string()), pa.array(error)],
                                  names=["vec_id", "label", "code", "error"])
    return code


def whole_vectors(vectors: DataFrame, parts: int = PARTS) -> DataFrame:
    """(vec_id, label, steps) of the usable vectors, ``steps`` being floor(SCALE * x) for each component x.

    Vectors that are null, empty or hold null or non-finite components are
    dropped, as are those whose length is not that of the smallest vec_id left.  A
    length that ``parts`` does not divide is filled up with zeros.
    """
    x = F.col("embedding")
    odd = F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    usable = vectors.select("vec_id", "label", "embedding").where(x.isNotNull() & (F.size(x) > 0) & ~odd)
    first = usable.select(F.min_by(F.size(x), F.struct("vec_id", x))).first()[0]
    steps = F.transform(x, lambda c: F.floor(F.greatest(F.least(c.cast("double") * SCALE, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int"))
    filled = F.concat(steps, F.array_repeat(F.lit(0), -(first or 0) % parts))
    return written(usable.where(F.size(x) == F.lit(first)).select("vec_id", "label", filled.alias("steps")), "whole-vectors")


def fit_codebooks(whole: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray | None:
    """Codebooks (part, entry, position) for the rows of ``whole_vectors``; None if there are none.

    They start as the parts of the vectors with the smallest vec_ids.  Each
    round gives every part to its nearest entry and moves each entry to the
    rounded-down mean of its parts; an entry without parts stays.
    """
    first = [row.steps for row in whole.orderBy("vec_id", "steps").limit(entries).collect()]
    if not first:
        return None
    codebooks = np.array(first, np.int64).reshape(len(first), parts, -1).swapaxes(0, 1).copy()
    for _ in range(rounds):
        sums = whole.mapInArrow(_summing(codebooks), "part int, entry int, position int, total long, vectors long")
        # One row for each component of the codebooks reaches the driver.
        for row in sums.groupBy("part", "entry", "position").agg(F.sum("total").alias("total"), F.sum("vectors").alias("vectors")).collect():
            codebooks[row.part, row.entry, row.position] = row.total // row.vectors
    return codebooks


def encode(whole: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """(vec_id, label, code, error): entry numbers as two hex digits for each part, and the squared distance to those entries."""
    return whole.mapInArrow(_coding(codebooks), f"vec_id {whole.schema['vec_id'].dataType.simpleString()}, "
                                                f"label {whole.schema['label'].dataType.simpleString()}, code string, error long")


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimal text, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """(vec_id, code, error, label_error, codebooks_sha256) for each usable row of ``vectors`` (vec_id, embedding, label).

    ``label_error`` sums the error over the rows with the same label, a
    missing label being one of its own.  Repeated rows are coded like any other
    and weigh on the codebooks once each; other columns are ignored.  See
    ``whole_vectors`` for the rows left out.  No usable row gives an empty table.
    """
    whole = whole_vectors(vectors, parts)
    codebooks = fit_codebooks(whole, parts, entries, rounds)
    if codebooks is None:
        codebooks = np.zeros((parts, 1, 1), np.int64)
    coded = written(encode(whole, codebooks), "vector-codes")
    labels, _ = broadcast_if_small(coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error")))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("same")), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256"))
