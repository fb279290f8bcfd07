"""Corpus jobs over a data folder: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclewise.llm import (
    byte_bpe,
    filter_audit,
    language_id,
    license_scan,
    mixing,
    neighbour_search,
    secret_scan,
    simhash_dedup,
    substring_dedup,
    token_files,
    url_filter,
    vector_codes,
)
from cyclewise.llm.corpus import hex16, read_table

NEAR_DUPLICATE_WORDS = 3
REPEATED_BYTES = 400
LONG_TEXT_CHARS = 4000
MIX_SEED = 20240131
MIX_MAX_EPOCHS = 4
NEIGHBOURS = 5
END_OF_DOCUMENT = 2
URL_RULES = [
    url_filter.Rule("block", "net/"),
    url_filter.Rule("allow", "example.net/en/"),
    url_filter.Rule("block", "example.com/de/"),
    url_filter.Rule("allow", "org/fr/"),
]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_strings_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once strings of 400 bytes that occur again are cut out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    sized = docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    cut = substring_dedup.remove_repeated_strings(sized, REPEATED_BYTES)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's token ids and the bytes they decode to, as digests."""
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    decoded = byte_bpe.decode(byte_bpe.encode(read_table(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's main language, learned from the labelled documents outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    model = language_id.train(docs.where(~language_id.held_out()).select("text", "lang"))
    found = language_id.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", language_id.held_out().alias("held_out"), "lang_pred", "score", "languages")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest doc_id of its group of near duplicates."""
    groups = simhash_dedup.near_duplicates(read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_WORDS)
    return groups.select("doc_id", hex16(F.col("bits")).alias("fingerprint"), "component_id")


def mix_levels() -> dict[str, Column]:
    """The tree that documents are mixed by: long or short form as domain, then language, then source."""
    form = F.when(F.length("text") >= LONG_TEXT_CHARS, "long").otherwise("short")
    return {"domain": form, "lang": F.col("lang"), "source": F.col("source")}


def mixed_documents(docs: DataFrame) -> DataFrame:
    """As many tokens as ``docs`` has, with small branches raised: a branch weighs the square root of its tokens."""
    return mixing.mix(docs, mix_levels(), [F.sqrt("tokens")] * 3, F.col("tokens"), MIX_MAX_EPOCHS, MIX_SEED)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of the mixed corpus, one row for each epoch that uses a document."""
    mixed = mixed_documents(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "epoch", *(e.alias(n) for n, e in mix_levels().items()),
                        F.coalesce(mixing.estimated_tokens(F.col("text")), F.lit(0)).alias("n_tokens"))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of each document."""
    return license_scan.scan(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors to each embedding whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbour_search.nearest(vectors.where("vec_id % 50 = 0"), vectors, NEIGHBOURS)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed or blocked."""
    return url_filter.judge(read_table(spark, data_dir, "pages"), URL_RULES)


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's token ids stand in the corpus, and a checksum of them, as read back from the token files."""
    files = token_files.write_token_files(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), END_OF_DOCUMENT)
    return token_files.read_token_files(files).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def vector_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight-part code of every embedding and how far it lies from the vector."""
    return vector_codes.compress(read_table(spark, data_dir, "embeddings"))


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many secrets of each kind stand in each document, and where."""
    found = secret_scan.scan(read_table(spark, data_dir, "documents"))

    def places(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"].isin(*secret_scan.BASE_KINDS))
    return found.select("doc_id", *map(count, secret_scan.BASE_KINDS), F.sha2(places(base), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five quality filters removes from each source, at every step of every order of them."""
    checked = filter_audit.check_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return filter_audit.audit(checked)
