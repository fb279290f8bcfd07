"""From raw documents to token ids: the corpus operators applied one after another.

Each stage gets what the stage before kept, as written to Parquet, and its
decisions take effect.  All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclewise.llm import byte_bpe, language_id, simhash_dedup, substring_dedup
from cyclewise.llm.corpus import read_table, written
from cyclewise.llm.queries import NEAR_DUPLICATE_WORDS, REPEATED_BYTES, mixed_documents, tokenizer_file

# The shortest passage that must not repeat.
PASSAGE_WORDS = 51


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any text in a language go; the others stay, under the language that their text is in.

    Where nothing is labelled no language is known, and all documents with a letter stay as they are.
    """
    model = language_id.train(docs.select("text", "lang"))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify(docs, model).withColumn("lang", F.col("lang_pred"))
    return found.where(F.col("lang") != language_id.UNDETERMINED).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest doc_id stays; those without doc_id all do."""
    groups = simhash_dedup.near_duplicates(docs, NEAR_DUPLICATE_WORDS)
    kept = docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")
    return kept.unionByName(docs.where("doc_id IS NULL"))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages of over 50 words that occur more than once are cut out.

    So are strings of 400 bytes with fewer words, such as text without spaces;
    characters cut in half go with them.  Documents without doc_id stay whole.
    """
    passages = substring_dedup.remove_repeated_strings(docs, PASSAGE_WORDS, "words")
    rest = written(passages.withColumn("text", F.col("kept").cast("string")).select(*docs.columns), "without-passages")
    cut = substring_dedup.remove_repeated_strings(rest, REPEATED_BYTES)
    text = F.when(F.col("n_removed") > 0, F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))).otherwise(F.col("kept").cast("string"))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns).unionByName(docs.where("doc_id IS NULL"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents appear as often as their source's token budget asks for."""
    return mixed_documents(docs).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, as little-endian unsigned 32-bit integers."""
    encoded = byte_bpe.encode(docs, byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")))
    return encoded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", drop_near_duplicates),
    ("passage_dedup", remove_repeated_passages),
    ("source_mix", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
