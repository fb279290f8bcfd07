"""Removal of long strings that occur more than once in a corpus.

A text is a row of symbols: its bytes, or its words.  Every suffix of a
text is judged by its first ``length`` symbols.  Sorting
all suffixes of a large corpus would move many times its size, so most of
them are settled without being sorted:

1. *Sample.*  The suffixes of a text are cut into runs that share an
   anchor, the position with the smallest hash in the middle of their
   windows.  Equal windows have the same anchor, wherever they stand.
2. *Rank the sample.*  All windows of a run contain one common core.  A
   core that occurs once in the corpus settles its whole run: nothing in
   it repeats.  A run whose whole extent occurs again is settled too: all of it
   repeats.  This also settles long ties, such as copied documents.
3. *Narrow down.*  Runs at the edges of repeated passages remain, with one
   example of each repeated run they might equal.  They are cut into short
   runs, which are settled in the same way.
4. *Sort what is left.*  The few suffixes that remain are dealt into
   buckets by the fingerprint of their window, and each bucket is sorted
   and compared on its own.

Equality is decided by 128-bit fingerprints.  Counting is aggregated
before each shuffle, so a passage that very many documents share stays
spread over tasks, and memory is bounded by a fixed block of text.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewise.llm.corpus import schema_with, whole_text, written

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Symbols of text whose suffixes are handled at a time.
BLOCK_SYMBOLS = 1 << 20
# Undecided runs are cut into runs of this many suffixes.
SHORT_RUN = 16
# All suffixes of a short run must have a symbol in common.
MIN_LENGTH = SHORT_RUN

RUN_SCHEMA = "doc_id long, first int, last int, phase int, core long, extent_a long, extent_b long"

_SEEDS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_POSITION_BITS = 22


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _byte_symbols(text: bytes) -> np.ndarray:
    return np.frombuffer(text, np.uint8)


def _word_symbols(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word; words are parted by ASCII whitespace."""
    return pd.util.hash_array(np.array(text.split(), object), categorize=False)


SYMBOLS = {"bytes": _byte_symbols, "words": _word_symbols}


def _word_places(data: np.ndarray) -> np.ndarray:
    """Where each word of a text's bytes starts, and the text's end."""
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    return np.append(np.nonzero(~blank & np.append(True, blank[:-1]))[0], len(data))


def _anchor_sizes(length: int) -> tuple[int, int]:
    """An anchor is the smallest of so many successive hashes, of strings so long; both fit into ``length``."""
    return length * 4 // 5, max(1, length * 2 // 25)


class WindowHashes:
    """Polynomial fingerprints of any window of a block of symbols, from running sums."""

    def __init__(self, size: int):
        self.powers = []
        for seed in _SEEDS:
            steps = np.full(size + 1, seed, np.uint64)
            back = np.full(size + 1, pow(seed, -1, 1 << 64), np.uint64)
            steps[0] = back[0] = 1
            values = _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(seed))
            self.powers.append((np.cumprod(steps, dtype=np.uint64), np.cumprod(back, dtype=np.uint64), values))

    def read(self, data: np.ndarray) -> None:
        self.sums = []
        for seed, (steps, _, values) in zip(_SEEDS, self.powers, strict=True):
            total = np.zeros(len(data) + 1, np.uint64)
            value = values[data] if data.dtype == np.uint8 else _mixed(data * np.uint64(seed))
            np.cumsum(value * steps[: len(data)], out=total[1:])
            self.sums.append(total)

    def every(self, length: int) -> np.ndarray:
        """The first fingerprint of each window of ``length`` symbols."""
        total, back = self.sums[0], self.powers[0][1]
        return _mixed((total[length:] - total[:-length]) * back[: len(total) - length])

    def of(self, start: np.ndarray, end: np.ndarray, which: int) -> np.ndarray:
        return _mixed((self.sums[which][end] - self.sums[which][start]) * self.powers[which][1][start]).view(np.int64)


def _blocks(ids: np.ndarray, texts: Iterable[np.ndarray], length: int):
    """Successive (symbols, [(id, offset in text, position in block, size)]); long texts are split with overlap."""
    parts, pieces, at = [], [], 0
    for key, text in zip(ids, texts, strict=True):
        for offset in range(0, max(1, len(text) - length + 1), BLOCK_SYMBOLS // 2):
            piece = text[offset: offset + BLOCK_SYMBOLS // 2 + length - 1]
            if len(piece) < length:
                continue
            if at + len(piece) > BLOCK_SYMBOLS:
                yield np.concatenate(parts), pieces
                parts, pieces, at = [], [], 0
            parts.append(piece)
            pieces.append((key, offset, at, len(piece)))
            at += len(piece)
    if parts:
        yield np.concatenate(parts), pieces


def _anchors(hashes: np.ndarray, choices: int) -> np.ndarray:
    """Position of the smallest of ``choices`` successive hashes, the first if equal, from each position on."""
    place = np.arange(len(hashes), dtype=np.uint64)
    least = (hashes & ~np.uint64((1 << _POSITION_BITS) - 1)) | place
    span = 1
    while span * 2 <= choices:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < choices:
        least = np.minimum(least[: len(least) - (choices - span)], least[choices - span:])
    return (least & np.uint64((1 << _POSITION_BITS) - 1)).astype(np.int64)


def _find_runs(length: int, unit: str):
    choices, anchor_length = _anchor_sizes(length)

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WindowHashes(BLOCK_SYMBOLS)
        margin = (length - choices - anchor_length + 1) // 2
        for batch in batches:
            for data, pieces in _blocks(batch["doc_id"].to_numpy(), (SYMBOLS[unit](t.encode()) for t in batch["text"]), length):
                hashes.read(data)
                anchor = _anchors(hashes.every(anchor_length)[margin:], choices) + margin
                keys, offsets, places, sizes = (np.array(x) for x in zip(*pieces, strict=True))
                piece = np.repeat(np.arange(len(keys)), sizes - length + 1)
                within = np.arange(len(piece)) - np.repeat(np.cumsum(sizes - length + 1) - (sizes - length + 1), sizes - length + 1)
                start = places[piece] + within
                own = anchor[start]
                new = np.ones(len(start), bool)
                new[1:] = (own[1:] != own[:-1]) | (piece[1:] != piece[:-1])
                first = np.nonzero(new)[0]
                last = np.append(first[1:], len(start)) - 1
                core = own[first] - margin
                anchor_offset = own[first] - places[piece[first]] + offsets[piece[first]]
                yield pd.DataFrame({
                    "doc_id": keys[piece[first]],
                    "first": offsets[piece[first]] + within[first],
                    "last": offsets[piece[first]] + within[last],
                    "phase": anchor_offset % SHORT_RUN,
                    "core": hashes.of(core, core + length - choices + 1, 0),
                    "extent_a": hashes.of(start[first], start[last] + length, 0),
                    "extent_b": hashes.of(start[first], start[last] + length, 1),
                })
    return runs


def _cut_runs(length: int, unit: str, width: int):
    """Cut each document's ``runs`` where the distance to their anchor is a multiple of ``width``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WindowHashes(BLOCK_SYMBOLS)
        for batch in batches:
            runs, ids = batch.column("runs"), batch.column("doc_id").to_pylist()
            at, first, last, phase = (x.to_numpy(zero_copy_only=False) for x in (runs.offsets, *map(runs.values.field, ("first", "last", "phase"))))
            for data, pieces in _blocks(np.arange(len(ids)), (SYMBOLS[unit](t.as_buffer().to_pybytes()) for t in batch.column("text")), length):
                hashes.read(data)
                found = []
                for row, offset, place, size in pieces:
                    lowest, highest = offset, offset + min(size - length + 1, BLOCK_SYMBOLS // 2) - 1
                    for r in range(at[row], at[row + 1]):
                        start, end = max(first[r], lowest), min(last[r], highest)
                        if start <= end:
                            cuts = np.arange(start - (start - phase[r]) % width, end + 1, width)
                            found.append(np.stack([np.full(len(cuts), row), np.maximum(cuts, start), np.minimum(cuts + width - 1, end), cuts,
                                                   np.full(len(cuts), phase[r]), np.full(len(cuts), place - offset)]))
                if not found:
                    continue
                row, start, end, cuts, phases, shift = np.concatenate(found, axis=1)
                columns = {"doc_id": np.array(ids)[row], "first": start.astype(np.int32), "last": end.astype(np.int32), "phase": phases.astype(np.int32),
                           "core": hashes.of(np.maximum(cuts + width - 1 + shift, 0), cuts + length + shift, 0),
                           "extent_a": hashes.of(start + shift, end + shift + length, 0), "extent_b": hashes.of(start + shift, end + shift + length, 1)}
                yield pa.RecordBatch.from_pydict(columns)
    return cut


def _judged(runs: DataFrame) -> DataFrame:
    """``runs`` that may repeat, with ``whole`` where all of a run does.

    Undecided runs are marked ``open``, and with them one example of each
    repeated run that has the same core.  The counts are written before they
    are joined, so that Spark can split the rows of a very common core.
    """
    cores = written(runs.groupBy("core").count().where("count > 1").select("core"), "cores")
    tied = written(runs.join(cores, "core", "left_semi"), "tied-runs")
    extent = ["extent_a", "extent_b"]
    again = written(tied.groupBy(*extent).agg(F.count("*").alias("times"), F.min(F.struct("doc_id", "first")).alias("example"))
                    .where("times > 1").drop("times"), "repeated-runs")
    judged = written(
        tied.join(again, extent, "left")
        .select("doc_id", "first", "last", "phase", "core", F.col("example").isNotNull().alias("whole"),
                F.coalesce(F.col("example") == F.struct("doc_id", "first"), F.lit(False)).alias("example")), "judged-runs")
    open_cores = written(judged.where("NOT whole").select("core").distinct().withColumn("open", F.lit(True)), "open-cores")
    return (judged.join(open_cores, "core", "left")
            .select("doc_id", "first", "last", "phase", "whole", (F.col("open").isNotNull() & (~F.col("whole") | F.col("example"))).alias("open")))


def repeated_spans(docs: DataFrame, length: int, unit: str = "bytes") -> DataFrame:
    """(doc_id, spans) of documents holding a string of ``length`` bytes or words that also starts elsewhere.

    ``spans`` lists (first, last): from first to last, a string that also
    starts elsewhere begins at every byte or word.  Spans may overlap or touch.
    """
    if length < MIN_LENGTH:
        raise ValueError(f"strings must be at least {MIN_LENGTH} {unit} long")
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), whole_text().alias("text"))
    texts = texts.where(F.octet_length("text") >= length)

    def undecided(judged: DataFrame) -> DataFrame:
        return judged.where("open").groupBy("doc_id").agg(F.collect_list(F.struct("first", "last", "phase")).alias("runs"))

    long_runs = _judged(written(texts.mapInPandas(_find_runs(length, unit), RUN_SCHEMA), "runs"))
    left = written(texts.join(undecided(long_runs), "doc_id"), "undecided-texts")
    short_runs = _judged(written(left.mapInArrow(_cut_runs(length, unit, SHORT_RUN), RUN_SCHEMA), "short-runs"))
    suffixes = written(left.drop("runs").join(undecided(short_runs), "doc_id").mapInArrow(_cut_runs(length, unit, 1), RUN_SCHEMA)
                       .select("doc_id", "first", "last", "extent_a", "extent_b"), "suffixes")
    equal = written(suffixes.groupBy("extent_a", "extent_b").count().where("count > 1").drop("count"), "repeated-suffixes")
    single = suffixes.join(equal, ["extent_a", "extent_b"], "left_semi")
    spans = [found.select("doc_id", "first", "last") for found in (long_runs.where("whole"), short_runs.where("whole"), single)]
    return spans[0].union(spans[1]).union(spans[2]).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))


def _cut(length: int, unit: str):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, counts = [], [], []
            spans = batch.column("spans")
            at, first, last = (x.to_numpy(zero_copy_only=False) for x in (spans.offsets, spans.values.field("first"), spans.values.field("last")))
            for i, text in enumerate(batch.column("text")):
                data = text.as_buffer()
                start, end = first[at[i]: at[i + 1]], last[at[i]: at[i + 1]] + length
                if unit == "words" and len(start):
                    places = _word_places(np.frombuffer(data, np.uint8))
                    start, end = places[start], places[end]
                change = np.bincount(start, minlength=data.size + 1) - np.bincount(end, minlength=data.size + 1)
                covered = np.cumsum(change[:-1]) > 0
                kept.append(np.frombuffer(data, np.uint8)[~covered].tobytes() if len(start) else data.to_pybytes())
                removed.append(int(covered.sum()))
                counts.append(int((np.diff(covered, prepend=False) & covered).sum()))
            rest = [n for n in batch.schema.names if n not in ("text", "spans")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in rest), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(counts, pa.int64())],
                [*rest, "kept", "n_removed", "n_spans"])
    return cut


def remove_repeated_strings(docs: DataFrame, length: int, unit: str = "bytes") -> DataFrame:
    """``docs`` with kept (binary), n_removed and n_spans in place of text.

    Each byte is removed that is covered by a string of ``length`` bytes
    which also starts anywhere else in the table, the same document
    included; strings never cross documents and overlapping ones count.
    If ``unit`` is ``words``, strings are that many words, whatever
    whitespace parts them, and the whitespace after a removed word goes too.
    ``n_spans`` counts the maximal removed runs.  Missing texts are empty.
    Rows without doc_id take no part; doc_id must identify a text.  Columns
    of ``docs`` that are named like the new ones are replaced.
    """
    spans = repeated_spans(docs, length, unit).withColumnRenamed("doc_id", "spans_of")
    rows = docs.drop("spans", "kept", "n_removed", "n_spans").where("doc_id IS NOT NULL").withColumn("text", whole_text())
    rows = rows.join(spans, rows["doc_id"] == spans["spans_of"], "left").drop("spans_of")
    return rows.mapInArrow(_cut(length, unit), schema_with(rows, ["text", "spans"], "kept binary, n_removed long, n_spans long"))
