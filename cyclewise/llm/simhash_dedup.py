"""Near-duplicate documents by SimHash, found through fuzzy Golay-code keys.

A document's 64-bit fingerprint holds, for each bit, the majority vote of
its word shingles' hashes.  Two documents are linked when their
fingerprints differ in at most two bits; linked documents form groups.

Finding the links.  A fingerprint is cut into three segments.  Two errors
leave at least one segment untouched, and the segment after it has at most
two errors.  The binary Golay code turns that second segment into a few
code-word numbers: 23-bit words at most two bits apart always have a code
word within four bits of both.  So the untouched segment together with a
code-word number is a key that linked fingerprints are sure to share.

Checking the links.  Fingerprints that share a key with another one are
candidates.  Two of them are at most two bits apart exactly if one value
lies within one bit of both, so each candidate is listed under the 65
values within one bit of it and those listed under one value are linked.
A value has at most 65 such fingerprints, however many documents are
alike, and no group is ever expanded into all its pairs.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewise.llm.components import connected_components
from cyclewise.llm.corpus import BITS, ascii_lower, bit_votes, majority_bits, whole_text, written

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The binary Golay code: 23-bit words, 12 of them free, generated by x^11+x^10+x^6+x^5+x^4+x^2+1.
GOLAY_BITS, GOLAY_CHECK_BITS = 23, 11
GOLAY_GENERATOR = 0b110001110101
MAX_BITS = 2


def _remainders(words: np.ndarray) -> np.ndarray:
    """What is left of each 23-bit word after division by the generator: zero for code words."""
    rest = words.copy()
    for bit in range(GOLAY_BITS - 1, GOLAY_CHECK_BITS - 1, -1):
        rest ^= ((rest >> bit) & 1) * (GOLAY_GENERATOR << (bit - GOLAY_CHECK_BITS))
    return rest


def _error_patterns() -> np.ndarray:
    """For each remainder the error patterns of up to four bits that cause it; rows are filled up with the first."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(GOLAY_BITS), n)])
    table: list[list[int]] = [[] for _ in range(1 << GOLAY_CHECK_BITS)]
    for rest, pattern in zip(_remainders(patterns), patterns, strict=True):
        table[rest].append(int(pattern))
    width = max(map(len, table))
    return np.array([row + row[:1] * (width - len(row)) for row in table])


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Numbers of the code words within four bits of each 23-bit word, one row per word."""
    return (words[:, None] ^ _error_patterns()[_remainders(words)]) >> GOLAY_CHECK_BITS


def _fuzzy_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    mask = (1 << GOLAY_BITS) - 1
    for batch in batches:
        bits = batch["bits"].to_numpy().astype(np.uint64)
        segments = [((bits >> np.uint64(GOLAY_BITS * i)) & np.uint64(mask)).astype(np.int64) for i in range(3)]
        for i in range(3):
            near = nearby_codewords(segments[(i + 1) % 3])
            first = np.ones(near.shape, bool)
            first[:, 1:] = near[:, 1:] != near[:, :1]
            rows, _ = np.nonzero(first)
            key = (i << 35) | (segments[i][rows] << 12) | near[first]
            yield pd.DataFrame({"key": key, "bits": batch["bits"].to_numpy()[rows], "doc": batch["doc"].to_numpy()[rows]})


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, bits) for each document; ``bits`` is the 64-bit fingerprint as a bigint.

    Words are runs without ASCII white space, A-Z in lower case.  Texts with
    fewer words than a shingle count as one shingle; a text that is
    missing or has no word gets 0.  Rows that repeat both id and text count as one.
    """
    words = F.array_remove(F.split(ascii_lower(whole_text()), "[ \\t-\\r]+"), "")
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - shingle_words, F.lit(0)))
    shingle = F.concat_ws(" ", *(F.get("words", F.col("at") + i) for i in range(shingle_words)))
    return (
        docs.select("doc_id", F.xxhash64(whole_text()).alias("same"), words.alias("words"))
        .select("doc_id", "same", "words", F.explode(starts).alias("at"))
        .select("doc_id", "same", F.when(F.size("words") > 0, F.xxhash64(shingle)).alias("hash"))
        .groupBy("doc_id", "same").agg(F.count("hash").alias("shingles"), *bit_votes(F.col("hash")))
        .select("doc_id", majority_bits(F.col("shingles")).alias("bits"))
    )


def near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, bits, component_id) for each document.

    ``component_id`` is the smallest doc_id that can be reached over links
    between fingerprints at most ``max_bits`` (2) apart.  An empty table
    gives an empty result; other columns of ``docs`` play no part.
    """
    if max_bits != MAX_BITS:
        raise ValueError(f"the keys are built for fingerprints at most {MAX_BITS} bits apart")
    prints = written(fingerprints(docs, shingle_words), "fingerprints")
    distinct = written(prints.groupBy("bits").agg(F.min("doc_id").alias("doc")).where("doc IS NOT NULL"), "distinct-fingerprints")
    keys = distinct.mapInPandas(_fuzzy_keys, "key long, bits long, doc long")
    shared = keys.groupBy("key").agg(F.min("bits").alias("a"), F.max("bits").alias("b")).where("a <> b").select("key")
    candidates = keys.join(shared, "key", "left_semi").select("bits", "doc").distinct()
    within_one = F.when(F.col("flip") < BITS, F.col("bits").bitwiseXOR(F.expr("shiftleft(1L, flip)"))).otherwise(F.col("bits"))
    links = (
        candidates.withColumn("flip", F.explode(F.sequence(F.lit(0), F.lit(BITS))))
        .groupBy(within_one.alias("middle")).agg(F.min("doc").alias("b"), F.collect_list("doc").alias("linked"))
        .where(F.size("linked") > 1)
        .select(F.explode("linked").alias("a"), "b")
    )
    groups = connected_components(links)
    of_print = distinct.join(groups, distinct["doc"] == groups["node"], "left").select("bits", F.coalesce("component", "doc").alias("component_id"))
    return prints.join(of_print, "bits", "left").select("doc_id", "bits", "component_id")
