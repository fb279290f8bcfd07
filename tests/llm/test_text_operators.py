"""Tokens, languages, licenses, urls, mixing and neighbours: round trips, plain versions and held-out accuracy."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cyclewise.llm import byte_bpe, language_id, license_scan, license_texts, mixing, neighbour_search, token_files, url_filter

FOLDER = os.environ["TOKENIZER_DIR"]


def test_byte_bpe_equals_the_library(corpus, odd_texts):
    import tiktoken

    ranks = byte_bpe.read_ranks(f"{FOLDER}/byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(corpus(odd_texts), ranks), ranks).collect()
    assert len(rows) == len(odd_texts)
    for row in rows:
        text = odd_texts[row["doc_id"]] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode_ordinary(text) and bytes(row["decoded"]).decode() == text


def test_token_files_equal_the_library(corpus, odd_texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(f"{FOLDER}/word_bpe_49k.json")
    library.encode_special_tokens = True
    files = token_files.write_token_files(corpus(odd_texts), f"{FOLDER}/word_bpe_49k.json", 2)
    start = 0
    for row in sorted(token_files.read_token_files(files).collect(), key=lambda r: r["doc_id"]):
        want = [*library.encode(odd_texts[row["doc_id"]] or "", add_special_tokens=False).ids, 2]
        assert row["start"] == start and np.frombuffer(row["ids"], "<u4").tolist() == want
        start += len(want)
    one = files.where("ids > 10").first()
    file = token_files.TokenFile(one["path"])
    assert file.ids(3, 9).tolist() == file.ids(0, one["ids"])[3:9].tolist()


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001, dtype=np.uint64).astype("<u4")
    packed = token_files.pack(ids, bits)
    assert len(packed) == -(-1001 * bits // 8) and (token_files.unpack(packed, bits, 1001) == ids).all()


def test_languages_of_held_out_and_odd_texts(spark, sf001, corpus, odd_texts):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language_id.train(docs.where(~language_id.held_out()))
    tested = language_id.identify(docs.where(language_id.held_out()), model)
    assert tested.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = {r["doc_id"]: r["lang_pred"] for r in language_id.identify(corpus(odd_texts), model).collect()}
    assert odd[0] == odd[1] == odd[2] == "und" and odd[5] in model.languages
    nothing = language_id.train(docs.limit(0))
    assert {r["lang_pred"] for r in language_id.identify(corpus(odd_texts), nothing).collect()} == {"und"}


def test_mixed_text_names_both_languages(spark, sf001, corpus):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language_id.train(docs)
    one, other = (docs.where((F.col("lang") == x) & (F.length("text") > 2000)).first()["text"][:2000] for x in ("en", "fr"))
    assert language_id.identify(corpus({1: one + "\n" + other}), model).first()["languages"] == "en,fr"


def test_text_in_many_languages_names_all(spark, corpus):
    # Made-up languages, each with its own alphabet of four letters.
    rng = np.random.default_rng(6)
    texts = {f"l{i}": "".join(rng.choice([*"abcdefghijklmnopqrstuvwx"[4 * i: 4 * i + 4], " "], 3000)) for i in range(6)}
    model = language_id.train(spark.createDataFrame([(t, x) for x, t in texts.items()], "text string, lang string"))
    mixed = {n: "\n".join([texts["l0"], *(texts[f"l{i}"][:2000] for i in range(1, n))]) for n in range(1, 7)}
    rows = {r["doc_id"]: r for r in language_id.identify(corpus(mixed), model).collect()}
    assert {n: r["languages"] for n, r in rows.items()} == {n: ",".join([*texts][:n]) for n in mixed}
    assert {r["lang_pred"] for r in rows.values()} == {"l0"} and abs(rows[6]["score"] - 3 / 13) < 0.02


def test_license_phrases_and_notices(corpus, odd_texts):
    texts = odd_texts | {50: "CC-BY cc by; ALL rights reserved", 51: "Permission is hereby granted, free of charge, to any single person obtaining a copy of this software",
                         52: "general public\nlicense", 53: "all rights are reserved"}
    rows = {r["doc_id"]: r for r in license_scan.scan(corpus(texts)).collect()}
    assert (rows[50]["n_base"], rows[50]["first_word"], rows[50]["last_word"], rows[50]["base_labels"], rows[50]["n_words"]) == (3, 0, 4, "cc-by,reserved", 7)
    assert (rows[51]["n_base"], rows[51]["labels"], rows[51]["first_word"]) == (0, "mit", None) and 0.8 <= rows[51]["score"] < 1
    assert rows[52]["base_labels"] == "gpl" and rows[53]["labels"] == "" and rows[0]["n_words"] == 0 and len(rows) == len(texts)


def test_license_phrases_equal_a_plain_search(corpus):
    rng = random.Random(8)
    texts = {i: " ".join(rng.choices(["cc", "BY", "general", "public", "license", "all", "rights", "reserved"], k=rng.randrange(80))) for i in range(60)}
    phrases = {"cc-by": ["cc", "by"], "gpl": ["general", "public", "license"], "reserved": ["all", "rights", "reserved"]}
    for row in license_scan.scan(corpus(texts)).collect():
        words = texts[row["doc_id"]].lower().split()
        found = [(i, label) for i in range(len(words)) for label, phrase in phrases.items() if words[i: i + len(phrase)] == phrase]
        places = [i for i, _ in found]
        assert (row["n_words"], row["n_base"], row["base_labels"]) == (len(words), len(found), ",".join(sorted({label for _, label in found})))
        assert (row["first_word"], row["last_word"]) == (min(places, default=None), max(places, default=None))


def test_whole_license_texts(corpus):
    # Made-up files: licenses in prose, one reworded in places, one with its end missing, and one that only shares phrases.
    prose = "The riders of this city return their bikes in the evening. " * 30
    bsd = license_texts.BSD_3_CLAUSE.replace("the copyright holder nor", "Example City Bikes nor").replace("written ", "")
    texts = {1: prose + license_texts.MIT + prose, 2: bsd, 3: license_texts.ISC[: len(license_texts.ISC) // 2], 4: license_texts.BSD_2_CLAUSE,
             5: prose + "in no event shall the authors be liable for any claim", 6: license_texts.ZLIB.upper(), 7: license_texts.GPL_3_NOTICE}
    spans = license_scan.find_spans(corpus(texts), license_scan.LICENSES).collect()
    assert {(r["doc_id"], r["label"]) for r in spans} == {(1, "mit"), (2, "bsd-3-clause"), (4, "bsd-2-clause"), (6, "zlib"), (7, "gpl")}
    assert len(spans) == 5 and {r["start"] for r in spans if r["doc_id"] == 1} == {len(prose.split())}
    assert {r["coverage"] == 1 for r in spans if r["doc_id"] != 2} == {True}


def _plain_templates(urls):
    """{(host, shape): (template, blocked share)} of (host, shape, verdict), by loops over dictionaries."""
    counts = {}
    for host, shape, verdict in urls:
        labelled, blocked = counts.get((host, shape), (0, 0))
        counts[host, shape] = labelled + (verdict is not None), blocked + (verdict == "block")
    template = {key: key[1] for key in counts}

    def totals(name):
        found = {}
        for key, (labelled, blocked) in counts.items():
            a, b = found.get((key[0], name(key)), (0, 0))
            found[key[0], name(key)] = a + labelled, b + blocked
        return found

    def parent(path):
        parts = path.split("/")
        place = max((i for i, p in enumerate(parts) if i and p not in ("", "*")), default=None)
        return path if place is None else "/".join([*parts[:place], "*", *parts[place + 1:]])

    while True:
        nodes = {key: n for key, n in totals(template.get).items() if n[0]}
        groups = {}
        for (host, path), n in nodes.items():
            a, b = groups.get((host, parent(path)), (0, 0))
            groups[host, parent(path)] = a + n[0], b + n[1]
        merged = {}
        for (host, path), (n, blocked) in nodes.items():
            total, total_blocked = groups[host, parent(path)]
            if parent(path) != path and total > n:
                rate, others = total_blocked / total, total - n
                if abs(blocked / n - (total_blocked - blocked) / others) <= 1.96 * (rate * (1 - rate) * (1 / n + 1 / others)) ** 0.5:
                    merged[host, path] = parent(path)
        if not merged:
            final = totals(template.get)
            return {key: (t, (final[key[0], t][1] + 2.5) / (final[key[0], t][0] + 5)) for key, t in template.items()}
        template = {key: merged.get((key[0], t), t) for key, t in template.items()}


def test_path_trees_equal_a_plain_version(spark):
    # Made-up paths of up to five segments, blocked more often under some branches than under others.
    rng = random.Random(6)
    urls = []
    for _ in range(3000):
        path = [rng.choice("abc") for _ in range(rng.randrange(1, 5))] + rng.choice([[], ["*"], [""]])
        blocked = rng.random() < (0.9 if path[0] == "a" else 0.1)
        urls.append((rng.choice("xyz"), "/" + "/".join(path), rng.choice([None, "block" if blocked else "allow"])))
    found = url_filter.learn_templates(spark.createDataFrame(urls, "host string, shape string, verdict string")).collect()
    want = _plain_templates(urls)
    assert {(r["host"], r["shape"]): r["template"] for r in found} == {key: t for key, (t, _) in want.items()} and len(found) == len(want)
    assert all(abs(r["blocked_share"] - want[r["host"], r["shape"]][1]) < 1e-12 for r in found)
    assert any(t.startswith("/*/*/*") for t, _ in want.values())


def test_rare_segments_of_crowded_places_are_wildcards(spark):
    # Made-up urls: one host has a page for each of many names, another only a few pages.
    names = [a + b for a in "abcdefgh" for b in "klmnopqr"]
    paths = [("big", f"/{part}/{name}/") for part in ("news", "shop") for name in names] + [("big", "/news/all/")] * 40 + [("small", "/news/ak/"), ("small", "")]
    shapes = url_filter.with_shapes(spark.createDataFrame(paths, "host string, path string")).collect()
    assert len(shapes) == len(paths)
    assert {(r["host"], r["shape"]) for r in shapes} == {("big", "/news/*/"), ("big", "/shop/*/"), ("big", "/news/all/"), ("small", "/news/ak/"), ("small", "")}


def test_url_rules_and_learned_templates(spark):
    # Made-up urls: one host's /ads/ pages are blocked by a rule under one subdomain only.
    urls = ["http://A.Net/x?y", "http://b.example.net/en/1", "ftp://example.org#top", "no scheme", None, "http://notnet/en/"]
    urls += [f"http://ads.test/p/{i}" for i in range(60)] + ["http://ads.test/p/x1y"]
    rules = [url_filter.Rule("block", "net/"), url_filter.Rule("allow", "example.net/en/"), *(url_filter.Rule("block", f"ads.test/p/{i}") for i in range(10))]
    rows = [tuple(r)[1:5] for r in url_filter.judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).orderBy("page_id").collect()]
    assert rows[:6] == [("a.net", "/x", "net/", "block"), ("b.example.net", "/en/1", "example.net/en/", "allow"), ("example.org", "", None, "allow"),
                        ("", "", None, "allow"), ("", "", None, "allow"), ("notnet", "/en/", None, "allow")]
    assert rows[-1] == ("ads.test", "/p/x1y", None, "block")


def test_shortages_go_to_siblings_first(spark):
    supply = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "z", 1000), (None, None, 5)], "d string, s string, tokens long")
    rows = mixing.leaf_budgets(supply, ["d", "s"], [F.lit(1), F.lit(1)], F.lit(605), 1).collect()
    assert {r["s"]: round(r["budget"], 6) for r in rows} == {"x": 10.0, "y": 290.0, "z": 300.0, None: 5.0}


def _plain_budgets(leaves: dict[tuple, int], budget: float, epochs: int, depth: int = 0) -> dict[tuple, float]:
    """Shares ``budget`` among the branches by the root of their tokens; what a full one cannot use goes to the others."""
    if len(leaves) == 1 and depth == len(next(iter(leaves))):
        return dict.fromkeys(leaves, budget)
    tokens = {}
    for names, n in leaves.items():
        tokens[names[depth]] = tokens.get(names[depth], 0) + n
    given = {}
    while len(given) < len(tokens):
        rest, weights = budget - sum(given.values()), sum(n ** 0.5 for name, n in tokens.items() if name not in given)
        full = {name: float(n * epochs) for name, n in tokens.items() if name not in given and rest * n ** 0.5 / weights >= n * epochs}
        given |= full or {name: rest * n ** 0.5 / weights for name, n in tokens.items() if name not in given}
    return {leaf: b for name in tokens
            for leaf, b in _plain_budgets({k: n for k, n in leaves.items() if k[depth] == name}, given[name], epochs, depth + 1).items()}


@pytest.mark.parametrize("part", [0.3, 1.5, 2.9])
def test_budgets_equal_a_plain_version(spark, part):
    rng = random.Random(part)
    leaves = {(d, lang, s): rng.choice([3, 50, 1000, 40000]) for d in "ab" for lang in "xyz" for s in "123" if rng.random() < 0.8}
    supply = spark.createDataFrame([(*names, n) for names, n in leaves.items()], "d string, lang string, s string, tokens long")
    rows = mixing.leaf_budgets(supply, ["d", "lang", "s"], [F.sqrt("tokens")] * 3, F.col("tokens") * part, 3).collect()
    want = _plain_budgets(leaves, sum(leaves.values()) * part, 3)
    assert {(r["d"], r["lang"], r["s"]): r["budget"] for r in rows} == pytest.approx(want)


def test_mix_meets_budgets_with_whole_epochs(spark, corpus, odd_texts):
    docs = spark.range(4000).selectExpr("id AS doc_id", "repeat('abcd', 10) AS text", "if(id < 3600, 'big', 'small') AS source", "'kept' AS epoch")
    mixed = mixing.mix(docs, {"source": F.col("source")}, [F.lit(1)], F.col("tokens"), 4, 1)
    counts = {r["source"]: (r["n"], r["docs"]) for r in mixed.groupBy("source").agg(F.count("*").alias("n"), F.count_distinct("doc_id").alias("docs")).collect()}
    assert counts == {"big": (2400, 2400), "small": (1600, 400)}
    assert mixing.mix(corpus(odd_texts), {"source": F.col("source")}, [F.lit(1)], F.col("tokens"), 2, 1).count() == len(odd_texts)


def test_neighbours_reach_recall_and_skip_unusable_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(3000, 16)))] + [(3000 + i, [1.0] * 16) for i in range(20)]
    bad = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [None] * 16), (9004, [1.0])]
    table = spark.createDataFrame(vectors + bad, "vec_id long, embedding array<double>")
    found = neighbour_search.nearest(table.where("vec_id % 50 = 0"), table, 5).toPandas()
    x = np.array([v for _, v in vectors])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for query, rows in found.groupby("query_id"):
        cosine = x @ x[query]
        cosine[query] = -2
        hits += len(set(rows["vec_id"]) & set(np.lexsort((np.arange(len(x)), -cosine.round(12)))[:5].tolist()))
    assert hits / (5 * found["query_id"].nunique()) >= 0.9 and found["query_id"].nunique() == 61
    assert found[found["query_id"] == 3000].sort_values("rank")["vec_id"].tolist() == [3001, 3002, 3003, 3004, 3005]


def test_neighbours_in_clustered_vectors_with_parts_cut_again(spark):
    """Parts are cut until they are small; queries then visit few of them and still find their neighbours."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(200, 16))
    x = centres[rng.integers(0, 200, 12000)] + rng.normal(size=(12000, 16)) * 0.15
    table = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(x)], "vec_id long, embedding array<double>, part string")
    vectors = neighbour_search.usable(table)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    fitted, _ = neighbour_search.fit(vectors, 16, unit[:3000], 200)
    rows, parts = fitted.route(unit, False)
    visited = np.bincount(fitted.route(unit[::50], True)[0])
    assert len(fitted.inner) > 8 and len(rows) == len(x) and visited.mean() <= len(set(parts.tolist())) / 4
    found = neighbour_search.nearest(table.where("vec_id % 50 = 0"), table, 5, 200).toPandas()
    hits = 0
    for query, near in found.groupby("query_id"):
        cosine = unit @ unit[query]
        cosine[query] = -2
        hits += len(set(near["vec_id"]) & set(np.argsort(-cosine)[:5].tolist()))
    assert hits / (5 * 240) >= 0.9


def test_every_query_gets_all_candidates_if_there_are_few(spark):
    table = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(4)], "vec_id long, embedding array<double>")
    assert {tuple(r) for r in neighbour_search.nearest(table, table, 5).groupBy("query_id").count().collect()} == {(i, 3) for i in range(4)}


def test_empty_tables(spark, corpus):
    empty = corpus({1: "x"}).limit(0)
    ranks = byte_bpe.read_ranks(f"{FOLDER}/byte_bpe_50k.tiktoken")
    assert byte_bpe.encode(empty, ranks).count() == license_scan.scan(empty).count() == 0
    assert mixing.mix(empty, {"source": F.col("source")}, [F.lit(1)], F.col("tokens"), 2, 1).count() == 0
    assert token_files.read_token_files(token_files.write_token_files(empty, f"{FOLDER}/word_bpe_49k.json", 2)).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert neighbour_search.nearest(vectors, vectors, 5).count() == 0
    assert url_filter.judge(spark.createDataFrame([], "page_id long, url string"), []).count() == 0
