"""Secrets in made-up texts; every credential here is invented for the test."""

from __future__ import annotations

import pytest

from cyclewise.llm import secret_scan

KEY = "AKIA" + "ABCDEFGH12345678"
HEX = "0123456789abcdef" * 2
RANDOM = "aB3dE6gH9jK2mN5pQ8sT1vW4"


@pytest.fixture()
def scanned(spark):
    def scan(*texts):
        docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, secrets string")
        found = {r.doc_id: r.secrets for r in secret_scan.scan(docs).collect()}
        return [[(s.kind, texts[i][s.begin:s.end]) for s in found[i]] for i in range(len(texts))]
    return scan


def test_strong_parts_are_reported_alone(scanned):
    assert scanned(
        f'Password : "hunter2hunter2" and {KEY}, {HEX}!', "token=short", "secret = token = longenough", "ſecret=abcdefgh1", f"é😀 API_KEY='{HEX}'", None, "", " \n",
    ) == [
        [("assign", 'Password : "hunter2hunter2'), ("access", KEY), ("hex", HEX)], [], [], [],
        [("assign", f"API_KEY='{HEX}"), ("hex", HEX)], [], [], []]


def test_weak_parts_need_a_complement_nearby_in_their_paragraph(scanned):
    account, url = "eve@example.org", "https://db.example.org/x"
    assert scanned(
        f"mail {account}, see {url}", f"the id {RANDOM} alone", f"{account} uses {RANDOM}", f"{url} with token={HEX}",
        f"{account}\n \n token={HEX}", f"{account} {'. ' * 200} token={HEX}", f"login: eve, {RANDOM}",
    ) == [
        [], [], [("address", account), ("random", RANDOM)], [("endpoint", url), ("assign", f"token={HEX}"), ("hex", HEX)],
        [("assign", f"token={HEX}"), ("hex", HEX)], [("assign", f"token={HEX}"), ("hex", HEX)], [("login", "login: eve"), ("random", RANDOM)]]


def test_links_equal_a_comparison_of_all_pairs(spark):
    """Parts in random places, many of them close together, against a look at every pair."""
    import random

    pick = random.Random(11)
    kinds = list(secret_scan.ROLES)
    parts = sorted({(pick.randrange(3), pick.randrange(2), pick.randrange(6000), pick.choice(kinds)) for _ in range(250)})
    frame = spark.createDataFrame([(*p, secret_scan.ROLES[p[3]]) for p in parts], "row long, scope int, begin int, kind string, role string")

    def complement(a, b):
        secret = [secret_scan.ROLES[x[3]] == "secret" for x in (a, b)]
        return a[:2] == b[:2] and secret[0] != secret[1] and abs(a[2] - b[2]) <= secret_scan.REACH

    expected = {a for a in parts if a[3] not in secret_scan.BASE_KINDS and any(complement(a, b) for b in parts)}
    found = [tuple(r)[:4] for r in secret_scan.complete_credentials(frame).select("row", "scope", "begin", "kind").collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_very_long_text_and_no_rows(scanned, spark):
    long = "x" * 300_000 + f" token={HEX} " + "word " * 200_000 + "a@" * 50_000
    assert scanned(long) == [[("assign", f"token={HEX}"), ("hex", HEX)]]
    assert secret_scan.scan(spark.createDataFrame([], "doc_id long, text string")).count() == 0
