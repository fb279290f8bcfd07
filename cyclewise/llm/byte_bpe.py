"""Byte-level BPE encoding and decoding by a shuffle of distinct words.

Texts are cut into words with their positions.  A block of documents keeps
its words as numbers, in a file on shared storage; each distinct word goes to
the one task that is responsible for it, is encoded there once for the whole
corpus, and its ids return to the blocks, which put them back in order.  Only
distinct words and their ids are shuffled.  Decoding looks every id up in the
table of token bytes.

A word here is a stretch of text between single spaces, with the space before
it; a mark that ends it counts as a word of its own.  The split pattern never
matches across such places, so words encode alone as they do within the text.
"""

from __future__ import annotations

import base64
import re
import sys
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewise.llm.corpus import scratch_folder, whole_text, written

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters of text whose words share one list, and of which the positions travel together.
BLOCK_CHARS, RUN_CHARS = 48_000_000, 2_000_000
ZSTD_LEVEL = 6

_UNEVEN = re.compile(r" \s|\s |^ | $")
_BETWEEN = re.compile(r"(?<=\S) (?=\S)")
_MARKS = frozenset(".,;:!?")
_BLOCK_SCHEMA = "block long, bucket int, payload binary"
_NUMBERED = pa.schema([("doc_id", pa.int64()), ("words", pa.list_(pa.uint32()))])


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def split_words(text: str) -> list[str]:
    """The text cut before each single space between other characters, and between a letter and a mark before such a place."""
    if "\0" not in text and not _UNEVEN.search(text):
        cut = text.replace(" ", "\0 ").split("\0")
    else:
        first, *rest = _BETWEEN.split(text)
        cut = [first, *(" " + word for word in rest)]
    words = []
    for word in cut:
        if word[-1:] in _MARKS and word[-2:-1].isalpha():
            words += word[:-1], word[-1]
        else:
            words.append(word)
    return words


def _pack(**columns: pa.Array) -> bytes:
    batch = pa.record_batch(list(columns.values()), names=list(columns))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=ZSTD_LEVEL))) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpack(payload: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(payload).read_next_batch()


def _gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` given by starts and sizes, one after another."""
    ends = np.cumsum(sizes)
    return values[np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]


class _Numbers(dict):
    """Numbers words in the order of their first use."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def _number_words(folder: str, buckets: int):
    """Writes each block's documents as word numbers into a file; bucket -1 holds its path, the others the block's distinct words."""
    def rows(block: int, bucket: int, payload: bytes) -> pa.RecordBatch:
        return pa.record_batch([pa.array([block], pa.int64()), pa.array([bucket], pa.int32()), pa.array([payload], pa.binary())], names=["block", "bucket", "payload"])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, numbers, chars, file = TaskContext.get().partitionId() << 32, _Numbers(), 0, None
        ids, runs, held = [], [], 0

        def write_run() -> None:
            nonlocal file, chars, ids, runs, held
            if file is None:
                path = f"{folder}/{uuid.uuid4().hex}.parquet"
                store, name = fs.FileSystem.from_uri(path)
                sink = store.open_output_stream(name)
                file = path, sink, pq.ParquetWriter(sink, _NUMBERED, compression="zstd", compression_level=ZSTD_LEVEL, use_dictionary=False, column_encoding={"words.list.element": "BYTE_STREAM_SPLIT"})
            words = pa.ListArray.from_arrays(np.cumsum([0, *map(len, runs)], dtype=np.int32), pa.array(np.concatenate(runs)))
            file[2].write_table(pa.table([pa.array(ids, pa.int64()), words], schema=_NUMBERED), row_group_size=len(ids))
            chars, ids, runs, held = chars + held, [], [], 0

        def close_block() -> Iterator[pa.RecordBatch]:
            nonlocal block, numbers, chars, file
            path, sink, writer = file
            writer.close()
            sink.close()
            yield rows(block, -1, path.encode())
            listed = list(numbers)
            place = np.fromiter((zlib.crc32(w.encode()) % buckets for w in listed), np.int64, len(listed))
            order = np.argsort(place, kind="stable")
            bounds = np.searchsorted(place[order], np.arange(buckets + 1))
            for bucket in np.unique(place):
                own = order[bounds[bucket]: bounds[bucket + 1]]
                # Numbers rise within a bucket, and their steps take less room.
                yield rows(block, int(bucket), _pack(step=pa.array(np.diff(own, prepend=0).astype(np.uint32)), word=pa.array([listed[i] for i in own])))
            block, numbers, chars, file = block + 1, _Numbers(), 0, None

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                text = text.as_py()
                cut = split_words(text) if text else []
                ids.append(doc_id)
                runs.append(np.fromiter(map(numbers.__getitem__, cut), np.uint32, len(cut)))
                held += len(text)
                if held >= RUN_CHARS:
                    write_run()
                if chars >= BLOCK_CHARS:
                    yield from close_block()
        if ids:
            write_run()
        if file is not None:
            yield from close_block()
    return number


def _encode_words(ranks):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks.value, special_tokens={})
        known: dict[str, list[int]] = {}
        for batch in batches:
            payloads = []
            for payload in batch.column("payload").to_pylist():
                part = _unpack(payload)
                ids = []
                for word in part.column("word").to_pylist():
                    if word not in known:
                        known[word] = encoding.encode_ordinary(word)
                    ids.append(known[word])
                payloads.append(_pack(step=part.column("step"), ids=pa.array(ids, pa.list_(pa.uint32()))))
            yield batch.set_column(batch.schema.get_field_index("payload"), "payload", pa.array(payloads, pa.binary()))
    return encode


def _assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come block by block, a block's encoded words before the path of its documents."""
    parts = []
    for batch in batches:
        for bucket, payload in zip(batch.column("bucket").to_pylist(), batch.column("payload").to_pylist(), strict=True):
            if bucket >= 0:
                part = _unpack(payload)
                parts.append((np.cumsum(part.column("step").to_numpy(), dtype=np.int64), part.column("ids")))
                continue
            number = np.concatenate([np.zeros(0, np.int64), *(n for n, _ in parts)])
            size = np.concatenate([np.zeros(0, np.int64), *(np.diff(x.offsets.to_numpy()) for _, x in parts)])
            values = np.concatenate([np.zeros(0, np.uint32), *(x.values.to_numpy() for _, x in parts)])
            starts, sizes, parts = np.zeros(len(number), np.int64), np.zeros(len(number), np.int64), []
            starts[number], sizes[number] = np.cumsum(size) - size, size
            store, name = fs.FileSystem.from_uri(payload.decode())
            with store.open_input_file(name) as source:
                file = pq.ParquetFile(source)
                for run in range(file.num_row_groups):
                    documents = file.read_row_group(run, use_threads=False).combine_chunks()
                    listed = documents.column("words").chunk(0)
                    words = listed.values.to_numpy()
                    ids = _gather(values, starts[words], sizes[words]).astype("<u4")
                    ends = np.concatenate([[0], np.cumsum(sizes[words])])[listed.offsets.to_numpy()]
                    yield pa.record_batch([documents.column("doc_id").chunk(0), pa.array([ids[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())], names=["doc_id", "ids"])


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """(doc_id, ids) for each row of ``docs``: token ids as little-endian unsigned 32-bit integers.

    Special tokens are ordinary text.  Missing texts are empty and have no
    ids.  Other columns play no part; repeated rows stay repeated.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(ranks)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = written(docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(_number_words(scratch_folder(spark, "numbered-documents"), buckets), _BLOCK_SCHEMA), "distinct-words")
    encoded = numbered.where("bucket >= 0").repartition(buckets, "bucket").mapInArrow(_encode_words(shared), _BLOCK_SCHEMA)
    by_block = encoded.union(numbered.where("bucket < 0")).repartition(buckets, "block")
    return by_block.sortWithinPartitions("block", F.desc("bucket")).mapInArrow(_assemble, "doc_id long, ids binary")


def _decoder(ranks):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = [b""] * (max(ranks.value.values(), default=-1) + 1)
        for token, rank in ranks.value.items():
            tokens[rank] = token
        sizes = np.array([len(t) for t in tokens], np.int64)
        starts, values = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(tokens), np.uint8)
        for batch in batches:
            texts = []
            for ids in batch.column("ids"):
                own = np.frombuffer(ids.as_buffer(), "<u4") if ids.is_valid else np.zeros(0, np.uint32)
                texts.append(_gather(values, starts[own], sizes[own]).tobytes())
            yield batch.append_column("decoded", pa.array(texts, pa.binary()))
    return decode


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``decoded``: the bytes of each id's token, joined."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    return encoded.select("doc_id", "ids").mapInArrow(_decoder(shared), "doc_id long, ids binary, decoded binary")

