"""Token ids of a corpus in binary files that pack each id into as few bits as the vocabulary needs.

A file holds the documents of one range of ids, in ascending order:

    blocks    BLOCK_IDS token ids each, packed one after another, lowest bit first
    index     doc_id of each document, end of each document (ids from the start of
              the file), byte offset of each block; little-endian 64-bit integers
    tail      magic, bits per id, ids per block, documents, blocks; 32-bit integers

Any stretch of ids is read by fetching only the blocks it touches, and numpy
unpacks a block in one step.
"""

from __future__ import annotations

import hashlib
import sys
import uuid
from collections.abc import Iterator
from types import ModuleType

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclewise.llm.corpus import scratch_folder, whole_text, written

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAGIC, BLOCK_IDS = 0x44494B54, 1 << 16
TAIL = np.dtype([("magic", "<u4"), ("bits", "<u4"), ("block_ids", "<u4"), ("docs", "<u4"), ("blocks", "<u4")])
# Ids that are unpacked together when a file is read from end to end, and encoded words kept in memory.
READ_IDS, KEPT_WORDS = 1 << 21, 1 << 20


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as successive ``bits``-bit numbers, lowest bit first."""
    octets = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        return octets[:, : bits // 8].tobytes()
    return np.packbits(np.unpackbits(octets, axis=1, bitorder="little")[:, :bits], bitorder="little").tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    wide = np.zeros((count, 32), np.uint8)
    wide[:, :bits] = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits, bitorder="little").reshape(count, bits)
    return np.packbits(wide, axis=1, bitorder="little").view("<u4").ravel()


class TokenFile:
    """Random access to one file."""

    def __init__(self, path: str):
        store, name = fs.FileSystem.from_uri(path)
        self.data = store.open_input_file(name)
        size = self.data.size()
        self.tail = np.frombuffer(self.data.read_at(TAIL.itemsize, size - TAIL.itemsize), TAIL)[0]
        if self.tail["magic"] != MAGIC:
            raise ValueError(f"not a token file: {path}")
        docs, blocks = int(self.tail["docs"]), int(self.tail["blocks"])
        length = 8 * (2 * docs + blocks + 1)
        index = np.frombuffer(self.data.read_at(length, size - TAIL.itemsize - length), "<i8")
        self.doc_ids, self.ends, self.offsets = index[:docs], index[docs: 2 * docs], index[2 * docs:]

    def ids(self, start: int, end: int) -> np.ndarray:
        """The token ids from ``start`` up to ``end``, counted from the start of the file."""
        if start >= end:
            return np.zeros(0, "<u4")
        per_block, bits, total = int(self.tail["block_ids"]), int(self.tail["bits"]), int(self.ends[-1])
        first, last = start // per_block, (end - 1) // per_block
        data = self.data.read_at(int(self.offsets[last + 1] - self.offsets[first]), int(self.offsets[first]))
        parts = [unpack(data[int(self.offsets[b] - self.offsets[first]): int(self.offsets[b + 1] - self.offsets[first])], bits,
                        min(per_block, total - b * per_block)) for b in range(first, last + 1)]
        return np.concatenate(parts)[start - first * per_block: end - first * per_block]


# Marks that often end a word.  (An apostrophe may start a token with the letters after it.)
_MARKS = ".,;:!?)\"#$%*"


class _Words(dict):
    """Ids of words, encoded when first seen.

    For tokenizers that ignore case, drop white space and part marks from
    letters: there a word encodes alone as in a text.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KEPT_WORDS:
            self.clear()
        stem = word.rstrip(_MARKS)
        if stem != word and stem[-1:].lower().isalpha():
            # The split pattern parts marks from the letters before them.
            ids = self[stem] + self[word[len(stem):]]
        elif word.isascii() and word != word.lower():
            ids = self[word.lower()]
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids


def _worker_words(tokenizer_json: str) -> _Words:
    """The words that this Python worker has encoded so far, kept for its later tasks.

    Spark reuses workers, and what a task imports outlives it; so the table stands where modules do.
    """
    kept = sys.modules.setdefault("_encoded_words_of_worker", ModuleType("_encoded_words_of_worker"))
    key = hashlib.sha256(tokenizer_json.encode()).hexdigest()
    if getattr(kept, "tokenizer", None) != key:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        kept.tokenizer, kept.words = key, _Words(tokenizer)
    return kept.words


def _write_files(folder: str, tokenizer_json, end_id: int, bits: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, closing = _worker_words(tokenizer_json.value), np.array([end_id], "<u4").tobytes()
        path = f"{folder}/{uuid.uuid4().hex}.tokens"
        doc_ids, ends, offsets, held, out = [], [], [0], [], None

        def flush(everything: bool) -> None:
            data = np.frombuffer(b"".join(held), "<u4")
            whole = len(data) if everything else len(data) // BLOCK_IDS * BLOCK_IDS
            for start in range(0, whole, BLOCK_IDS):
                offsets.append(offsets[-1] + out.write(pack(data[start: min(start + BLOCK_IDS, whole)], bits)))
            held[:] = [data[whole:].tobytes()]

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                if out is None:
                    store, name = fs.FileSystem.from_uri(path)
                    out = store.open_output_stream(name)
                text = text.as_py()
                # These four count as white space in Python only.
                cut = [text] if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()
                ids = b"".join(map(words.__getitem__, cut)) + closing
                held.append(ids)
                doc_ids.append(doc_id)
                ends.append((ends[-1] if ends else 0) + len(ids) // 4)
            if out is not None:
                flush(False)
        if out is not None:
            flush(True)
            out.write(np.array([*doc_ids, *ends, *offsets], "<i8").tobytes())
            out.write(np.array([(MAGIC, bits, BLOCK_IDS, len(doc_ids), len(offsets) - 1)], TAIL).tobytes())
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "first_doc": [doc_ids[0]], "ids": [ends[-1]]})
    return write


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into files under ``folder``; returns (path, first_doc, ids, start) for each file.

    ``start`` counts the ids of all files before.  Each document ends with
    ``end_id``; a missing text has only that.  Rows without doc_id take no part.
    A task that is repeated writes a file of another name, and only the
    files of this list count.  ``folder`` must exist on storage that all executors reach.
    """
    from tokenizers import Tokenizer

    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as source:
        text = source.read()
    bits = max(Tokenizer.from_str(text).get_vocab_size() - 1, end_id, 1).bit_length()
    folder = folder or scratch_folder(spark, "token-files")
    ordered = (docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), whole_text().alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    files = written(ordered.mapInArrow(_write_files(folder, spark.sparkContext.broadcast(text), end_id, bits), "path string, first_doc long, ids long"), "token-file-list")
    before = Window.partitionBy(F.lit(0)).orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist(), strict=True):
            file = TokenFile(path)
            starts, done = np.concatenate([[0], file.ends[:-1]]), 0
            while done < len(file.ends):
                upto = max(done + 1, int(np.searchsorted(file.ends, starts[done] + READ_IDS, side="right")))
                ids = file.ids(int(starts[done]), int(file.ends[upto - 1]))
                cut = zip(starts[done:upto] - starts[done], file.ends[done:upto] - starts[done], strict=True)
                yield pa.record_batch([pa.array(file.doc_ids[done:upto]), pa.array(starts[done:upto] + start), pa.array([ids[a:b].tobytes() for a, b in cut], pa.binary())], names=["doc_id", "start", "ids"])
                done = upto


def read_token_files(files: DataFrame) -> DataFrame:
    """(doc_id, start, ids) of every document in ``files``: ids as little-endian unsigned 32-bit integers."""
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("path", "start").repartition(tasks, "path").mapInArrow(_read_files, "doc_id long, start long, ids binary")
