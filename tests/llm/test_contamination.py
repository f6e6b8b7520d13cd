"""Benchmark hits against a brute-force search, with one automaton and with several."""

import re

import pytest

from claimscope.llm.contamination import drop_contaminated, find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain(text, items):
    mine, hit, found = words(text), set(), set()
    for item, t in items:
        w = words(t)
        size = min(len(w), 10)
        grams = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if w else set()
        for i in range(len(mine) - size + 1):
            if tuple(mine[i : i + size]) in grams:
                hit |= set(range(i, i + size))
                found.add(str(item))
    return len(mine), len(hit), sorted(found)


ITEMS = [
    (1, "One two three four five six seven eight nine ten eleven twelve"),
    (2, "short ITEM"),
    (3, None),
    (4, "--- ..."),
    (5, "É é ß 漢 five six seven eight nine ten eleven"),
    (5, "É é ß 漢 five six seven eight nine ten eleven"),
    (10, "three four five six seven eight nine ten eleven twelve thirteen"),
]
TEXTS = [
    None,
    "",
    "...",
    "x ONE two, three-four five six\nseven eight nine ten! eleven twelve thirteen y short item",
    "one two three four five six seven eight nine",
    "shortitem short, item short item",
    "é é ß 漢 five six seven eight nine ten eleven. É é ß 漢 five six seven eight nine ten eleven.",
    "filler " * 50000 + "short item",
]


@pytest.mark.parametrize("shard_chars", [1_000_000, 60])
def test_hits_equal_a_brute_force_search(spark, shard_chars):
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(TEXTS + TEXTS)], "doc_id bigint, text string, n_hit string")
    items = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    rows = find_passages(docs, items, shard_chars=shard_chars).collect()
    assert len(rows) == 2 * len(TEXTS)
    for r in rows:
        text = (TEXTS + TEXTS)[r.document.doc_id]
        assert (r.n_words, r.n_hit, r["items"]) == plain(text, ITEMS)
        for p in r.passages:
            assert words(text[p.start : p.end]) == words(text)[p.first_word : p.last_word + 1]
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert {r.doc_id % len(TEXTS) for r in kept.collect()} == {i for i, t in enumerate(TEXTS) if not plain(t, ITEMS)[1]}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert find_passages(docs, none).first().n_hit == 0
    assert find_passages(docs.limit(0), none).count() == 0
