"""Every corpus job over a small data folder: columns, types and one row for each row of its table."""

from __future__ import annotations

import pytest

from cyclewise.llm import queries
from cyclewise.llm.corpus import read_table

JOBS = {
    "repeated_strings_removed": ("documents", "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"),
    "byte_bpe_round_trip": ("documents", "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"),
    "document_languages": ("documents", "doc_id bigint, held_out boolean, lang_pred string, score double"),
    "near_duplicate_groups": ("documents", "doc_id bigint, fingerprint string, component_id bigint"),
    "license_report": ("documents", "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double"),
    "url_verdicts": ("pages", "page_id bigint, host string, path string, rule string, verdict string"),
    "token_file_round_trip": ("documents", "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"),
    "secrets_found": ("documents", "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"),
    "nearest_embeddings": (None, "query_id bigint, rank int, vec_id bigint, score double"),
    "vector_compression": (None, "vec_id bigint, code string, error bigint, label_error bigint, codebooks_sha256 string"),
    "filter_interactions": (None, "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint"),
}


@pytest.mark.parametrize("job", JOBS)
def test_job_returns_its_columns_for_every_row(spark, odd, job):
    table, columns = JOBS[job]
    found = getattr(queries, job)(spark, odd)
    assert [f"{name} {kind}" for name, kind in found.dtypes][: len(columns.split(", "))] == columns.split(", ")
    key = found.columns[0]
    if table:
        ids = sorted(r[0] for r in found.select(key).collect())
        assert ids == sorted(r[0] for r in read_table(spark, odd, table).select(key).collect())
    else:
        assert found.count() > 0


def test_digests_are_those_of_the_texts(spark, odd):
    """Decoded bytes are the text itself, and so is what is left of a text that repeats nothing."""
    texts = read_table(spark, odd, "documents").selectExpr("doc_id", "sha2(coalesce(text, ''), 256) AS own")
    decoded = queries.byte_bpe_round_trip(spark, odd).join(texts, "doc_id")
    assert decoded.where("decoded_sha256 <> own").count() == 0
    whole = queries.repeated_strings_removed(spark, odd).join(texts, "doc_id")
    assert whole.where("(n_removed = 0) <> (kept_sha256 = own)").count() == 0 < whole.where("n_removed > 0").count()
