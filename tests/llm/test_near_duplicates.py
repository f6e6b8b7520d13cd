"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import pytest

from claimscope.llm import near_duplicates
from claimscope.llm.near_duplicates import document_groups, keep_one_of_each, near_duplicate_groups


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    group = {i: i for i, _ in rows}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 4 * min(len(a), len(b)) <= 5 * max(len(a), len(b)) and 100 * len(a & b) >= 80 * len(a | b):
                x, y = sorted((root(i), root(j)))
                group[y] = x
    return {i: (len(s), root(i)) for i, s in sets}


def variants(seed, families=25, copies=12):
    some, rows = random.Random(seed), [None, "", "  ", "a b", "A B", "a b c", "É é a b c", "é é a b c"]
    for _ in range(families):
        base = [f"w{some.randrange(400)}" for _ in range(some.choice([6, 12, 40, 200, 900]))]
        for _ in range(copies):
            copy = list(base)
            for _ in range(int(len(copy) * some.choice([0, 0.01, 0.02, 0.03, 0.05]))):
                copy[some.randrange(len(copy))] = f"x{some.randrange(10**6)}"
            rows.append(" ".join(copy[: some.choice([len(copy), len(copy) - 1, int(len(copy) * 0.85) + 1])]))
    some.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("part", [3000, 20])
def test_groups_equal_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(near_duplicates, "PART_DOCS", part)  # small parts split the blocks
    rows = variants(3)
    docs = spark.createDataFrame([(i, t, "mine") for i, t in rows], "doc_id bigint, text string, bands string")
    wanted = plain(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()} == wanted
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {c for _, c in wanted.values()}


def test_table(spark, small_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in document_groups(spark, small_dir).collect()} == plain(rows)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (None, "c"), (2, None)], "doc_id bigint, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in near_duplicate_groups(docs).collect())
    assert got == [(0, 0), (0, 1), (1, 1), (1, 1), (2, 2)]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_one_row_stays_of_repeated_and_unnamed_copies(spark):
    one, two, three = (" ".join(f"{w}{i}" for i in range(60)) for w in ("ab", "cd", "ef"))
    rows = [(1, one), (1, one), (2, one), (None, one), (None, two), (None, two), (5, three), (None, three + " more"), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = keep_one_of_each(docs).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, one), (None, two), (5, three), (7, "")], key=str)
