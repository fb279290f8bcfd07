"""Near-duplicate groups, fingerprint search and repeated strings against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import xxhash

from cyclewise.llm.components import connected_components
from cyclewise.llm.fingerprints import fingerprints, within_radius
from cyclewise.llm.simhash_dedup import nearby_codewords, near_duplicates
from cyclewise.llm.substring_dedup import remove_repeated_strings


def _majority(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i: i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes) > 0)


def _groups(nodes: dict[int, int], linked) -> dict[int, int]:
    label = {i: i for i in nodes}
    for _ in nodes:
        for i in nodes:
            label[i] = min(label[j] for j in nodes if i == j or linked(nodes[i], nodes[j]))
    return label


def test_near_duplicates_equal_brute_force(corpus, odd_texts):
    rng = random.Random(5)
    base = [f"w{rng.random()}" for _ in range(400)]
    texts = odd_texts | {100 + i: " ".join([*base[:i], "changed", *base[i + 1:]]) for i in range(0, 60, 3)}
    rows = {r["doc_id"]: r for r in near_duplicates(corpus(texts), 3).collect()}
    prints = {i: _majority(t) for i, t in texts.items()}
    assert {i: r["bits"] % (1 << 64) for i, r in rows.items()} == prints
    assert {i: r["component_id"] for i, r in rows.items()} == _groups(prints, lambda a, b: (a ^ b).bit_count() <= 2)


def test_words_two_bits_apart_share_a_codeword():
    word = np.array([0, 0b101, 0x5A5A5A, (1 << 23) - 1])
    own = nearby_codewords(word)
    for a in range(23):
        for b in range(23):
            other = nearby_codewords(word ^ (1 << a) ^ (1 << b if a != b else 0))
            assert all(set(x) & set(y) for x, y in zip(own, other, strict=True))


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(100, 160)] + [(7, 3), (3, 3)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {3: 3, 7: 3}


def test_radius_search_equals_brute_force(spark):
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(40)]
    values += [v ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (rng.random() < 0.5) for v in values]
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    prints = spark.createDataFrame([(v,) for v in [*signed, signed[0], None]], "bits long")
    found = {(r["bits"], r["near"]) for r in within_radius(prints, prints, 3, 6).collect()}
    assert found == {(a, b) for a, x in zip(signed, values) for b, y in zip(signed, values) if a != b and (x ^ y).bit_count() <= 3}


def _weighted_majority(text: str | None) -> int:
    words = [w.encode() for w in re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))]
    terms = []
    for first, *second in zip(words, words[1:]) if len(words) > 1 else [words] if words else []:
        value = xxhash.xxh64_intdigest(first, 42)
        terms.append((xxhash.xxh64_intdigest(second[0], value) if second else value, -(-len(first + b"".join(second)) // 2)))
    return sum(1 << b for b in range(64) if 2 * sum(w for h, w in terms if h >> b & 1) > sum(w for _, w in terms))


def test_fingerprints_equal_a_plain_version(corpus, odd_texts):
    found = {r["doc_id"]: r["bits"] % (1 << 64) for r in fingerprints(corpus(odd_texts).select("doc_id", "text")).collect()}
    assert found == {i: _weighted_majority(t) for i, t in odd_texts.items()}


def test_fingerprints_of_equal_and_odd_texts(corpus, odd_texts):
    bits = {r["doc_id"]: r["bits"] for r in fingerprints(corpus(odd_texts).select("doc_id", "text")).collect()}
    assert bits[0] == bits[1] == bits[2] == 0 and bits[5] == bits[7] and len(bits) == len(odd_texts)


def test_repeated_strings_equal_brute_force(corpus, odd_texts):
    rng, length = random.Random(9), 400
    passage = "".join(rng.choice("abcdé ") for _ in range(900))
    noise = ["".join(rng.choice("abcdefgh ") for _ in range(700)) for _ in range(6)]
    texts = odd_texts | {200: noise[0] + passage, 201: passage[:460] + noise[1], 202: noise[2] + passage[300:720] + noise[3], 203: noise[4] + passage[:399] + noise[5]}
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(d[i: i + length] for d in data.values() for i in range(len(d) - length + 1))
    for row in remove_repeated_strings(corpus(texts), length).collect():
        own = data[row["doc_id"]]
        covered = bytearray(len(own))
        for i in range(len(own) - length + 1):
            if seen[own[i: i + length]] > 1:
                covered[i: i + length] = b"\x01" * length
        assert bytes(row["kept"]) == bytes(b for b, c in zip(own, covered) if not c)
        assert (row["n_removed"], row["n_spans"]) == (sum(covered), len(re.findall(b"\x01+", covered)))


def test_repeated_words_equal_brute_force(corpus, odd_texts):
    # Made-up texts of very short and of longer words, with passages around the limit of 51 words.
    rng, length = random.Random(4), 51
    passage = [rng.choice("abcdefghijklmnopqrstuvwxyzé") for _ in range(130)]
    noise = [[f"n{rng.random()}" for _ in range(90)] for _ in range(8)]
    texts = odd_texts | {200: " ".join(noise[0] + passage + noise[1]), 201: "\n".join(passage[:51] + noise[2]), 202: " ".join(noise[3] + passage[60:110] + noise[4]),
                         203: "  ".join([*noise[5], *passage[70:]]) + " ", 204: " ".join(noise[6] + noise[7][:50]), 205: " ".join(noise[7][:50])}
    words = {i: [(m.start(), m[0]) for m in re.finditer(rb"[^\x20\x09-\x0D]+", (t or "").encode())] for i, t in texts.items()}
    seen = Counter(tuple(w for _, w in own[i: i + length]) for own in words.values() for i in range(len(own) - length + 1))
    for row in remove_repeated_strings(corpus(texts), length, "words").collect():
        own, data = words[row["doc_id"]], (texts[row["doc_id"]] or "").encode()
        places, covered = [*(p for p, _ in own), len(data)], bytearray(len(data))
        for i in range(len(own) - length + 1):
            if seen[tuple(w for _, w in own[i: i + length])] > 1:
                covered[places[i]: places[i + length]] = b"\x01" * (places[i + length] - places[i])
        assert bytes(row["kept"]) == bytes(b for b, c in zip(data, covered) if not c)
        assert (row["n_removed"], row["n_spans"]) == (sum(covered), len(re.findall(b"\x01+", covered)))
