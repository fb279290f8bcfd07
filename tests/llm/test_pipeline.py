"""Stages of the corpus pipeline on small corpora."""

from __future__ import annotations

import os
import random
import sys
from collections import Counter

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


def test_short_worded_passages_and_text_without_spaces_are_cut(spark, corpus):
    # Made-up words: a passage of 51 short ones, one of 50, and a string without any space.
    rng = random.Random(8)
    passage, shorter = (" ".join(f"{rng.choice('abcdefgh')}{i}" for i in range(n)) for n in (51, 50))
    unbroken = "".join(rng.choice("abcdefgh") for _ in range(500))
    texts = {1: f"one {passage} two", 2: f"three {passage} four", 3: f"five {shorter} six", 4: f"seven {shorter} eight", 5: f"nine <{unbroken}>", 6: f"ten ({unbroken})"}
    rows = corpus_pipeline.remove_repeated_passages(spark, corpus(texts), "").collect()
    assert {r["doc_id"]: r["text"] for r in rows} == {1: "one two", 2: "three four", 3: texts[3], 4: texts[4], 5: "nine <>", 6: "ten ()"}
    assert all(r["n_chars"] == len(r["text"]) for r in rows)


def test_documents_without_id_are_kept(spark):
    docs = spark.createDataFrame([(None, "no id", "en", "web", 5), (None, "no id", "en", "web", 5), (1, "one text", "en", "web", 8), (2, "one text", "en", "web", 8)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    for kept in (left, corpus_pipeline.remove_repeated_passages(spark, left, "")):
        assert Counter((r["doc_id"], r["text"]) for r in kept.collect()) == {(None, "no id"): 2, (1, "one text"): 1}


def test_identified_language_replaces_the_label(spark):
    """Made-up texts: a wrong and a missing label are put right, texts without letters go, and without labels all others stay."""
    english, german = "the cat sat on the mat and they were with their other friends ", "der hund und die katze sind nicht mit einer anderen freundin "
    docs = spark.createDataFrame([(i, text * 20, lang, "web", 5) for i, (text, lang) in enumerate([(english, "en"), (english, "en"), (german, "de"), (german, "de"), (german, None), (english * 2, "de"), ("12 ", "en")])]
                                 + [(9, None, "en", "web", 0)], "doc_id long, text string, lang string, source string, n_chars long")
    found = corpus_pipeline.identify_language(spark, docs, "")
    assert found.columns == docs.columns
    assert {r.doc_id: r.lang for r in found.collect()} == {0: "en", 1: "en", 2: "de", 3: "de", 4: "de", 5: "en"}
    unlabelled = docs.withColumn("lang", docs["lang"].substr(9, 1)).replace("", None, "lang")
    assert {r.doc_id for r in corpus_pipeline.identify_language(spark, unlabelled, "").collect()} == set(range(6))


def test_stages_on_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        left = stage(spark, docs, "")
        assert left.count() == 0
