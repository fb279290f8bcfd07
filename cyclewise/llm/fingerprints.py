"""Document fingerprints by weighted SimHash, and a search for all fingerprints within a radius.

The terms of a text are its pairs of neighbouring words, each weighing as
much as its words are long, so that short function words say little.
Every term's hash votes on 64 bits, for a set bit or against it; the
fingerprint holds the majorities.  Similar texts differ in few bits.

The search cuts fingerprints into blocks.  Two fingerprints that differ in
at most ``radius`` bits agree on all but ``radius`` blocks, so one table
for each way to choose the agreeing blocks finds them all by equality.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclewise.llm.corpus import BITS, ascii_lower, bit_votes, majority_bits, whole_text


def fingerprints(texts: DataFrame) -> DataFrame:
    """The other columns of ``texts`` with ``bits``, the 64-bit fingerprint of ``text``, as a bigint.

    Words are runs without ASCII white space, A-Z in lower case.  A single
    word is a term of its own.  Texts that are missing or have no word
    get 0.  The other columns must tell texts apart; repeated rows count as one.
    """
    others = [f"`{c}`" for c in texts.columns if c != "text"]
    words = F.array_remove(F.split(ascii_lower(whole_text()), "[ \\t-\\r]+"), "")
    first, second = F.get("_words", "_at"), F.get("_words", F.col("_at") + 1)
    weight = F.ceil((F.octet_length(first) + F.coalesce(F.octet_length(second), F.lit(0))) / 2)
    return (
        texts.select(*others, words.alias("_words"))
        .select(*others, "_words", F.explode(F.sequence(F.lit(0), F.greatest(F.size("_words") - 2, F.lit(0)))).alias("_at"))
        .select(*others, F.xxhash64(first, second).alias("_hash"), weight.cast("long").alias("_weight"))
        .groupBy(*others).agg(F.sum("_weight").alias("_total"), *bit_votes(F.col("_hash"), F.col("_weight")))
        .select(*others, majority_bits(F.col("_total")).alias("bits"))
    )


def likeness(a: Column, b: Column) -> Column:
    """The share of equal bits: 1 for equal fingerprints, about a half for unrelated texts."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / BITS


def block_masks(radius: int, blocks: int) -> list[int]:
    """One 64-bit mask, as a signed number, for each choice of the blocks that agree."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    of_block = [(1 << end) - (1 << start) for start, end in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(of_block, blocks - radius)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def within_radius(queries: DataFrame, prints: DataFrame, radius: int, blocks: int) -> DataFrame:
    """(bits, near, distance): for each of ``queries``' fingerprints every other one of ``prints`` at most ``radius`` bits away.

    Both tables have a column ``bits``; equal fingerprints count once.  More
    blocks make longer keys, for larger corpora, and more tables.
    """
    if not 0 <= radius < blocks:
        raise ValueError("there must be more blocks than bits that may differ")
    tables = F.explode(F.array(*map(F.lit, block_masks(radius, blocks))))

    def listed(table: DataFrame, name: str) -> DataFrame:
        return (table.where("bits IS NOT NULL").select(F.col("bits").alias(name)).distinct()
                .select(name, tables.alias("mask")).withColumn("key", F.col("mask").bitwiseAND(F.col(name))))

    distance = F.bit_count(F.col("bits").bitwiseXOR(F.col("near")))
    pairs = listed(queries, "bits").join(listed(prints, "near"), ["mask", "key"]).where((F.col("bits") != F.col("near")) & (distance <= radius))
    return pairs.select("bits", "near", distance.alias("distance")).distinct()
