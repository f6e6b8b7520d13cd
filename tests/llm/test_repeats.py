"""Repeated passages against a table of all 200-byte strings."""

import hashlib
import random
from collections import Counter

import pytest

from claimscope.llm import repeats
from claimscope.llm.repeats import document_repeats, repeated_windows


def plain(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - 199):
            if seen[d[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        left = bytes(b for b, g in zip(d, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield len(d), sum(gone), spans, hashlib.sha256(left).hexdigest()


def invented(seed):
    some = random.Random(seed)

    def prose(n):
        return " ".join("".join(some.choices("abcdeé漢 ", k=some.randrange(2, 9))) for _ in range(n))

    shared = [prose(n) for n in (45, 60, 200)]
    rows = [None, "", "x" * 199, "x" * 200, "y" * 450, "ab" * 300, "z" * 100, prose(3000)]
    for _ in range(60):
        part = some.choice(shared)
        cut = some.randrange(len(part) // 3)
        rows.append(prose(some.randrange(80)) + part[cut : len(part) - some.randrange(len(part) // 3)] + prose(some.randrange(80)))
    return rows + [rows[-1]] * 3 + [rows[-1][:-1] + "!"]


def test_windows_of_joined_texts():
    texts = [(t or "").encode() for t in invented(1)]
    seen = Counter(d[i : i + 200] for d in texts for i in range(len(d) - 199))
    wanted = [seen[d[i : i + 200]] > 1 if i + 200 <= len(d) else False for d in texts for i in range(len(d) + 1)]
    assert repeated_windows(texts).tolist() == wanted


@pytest.mark.parametrize("task_bytes", [4_000_000, 3000])
def test_removal_equals_a_plain_search(spark, scratch, monkeypatch, task_bytes):
    monkeypatch.setattr(repeats, "TASK_BYTES", task_bytes)
    rows = invented(2)
    spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in document_repeats(spark, scratch).collect()}
    assert got == dict(enumerate(plain(rows)))


def test_no_search_task_gets_all_texts_that_share_a_passage(spark, monkeypatch):
    some, search = random.Random(3), repeats._search

    def prose(n):
        return "".join(some.choices("abcdefgh ", k=n))

    def bounded(rows):
        assert rows["text"].str.len().sum() <= 40_000
        return search(rows)

    monkeypatch.setattr(repeats, "TASK_BYTES", 40_000)
    monkeypatch.setattr(repeats, "_search", bounded)
    often, twice = prose(300), prose(300)
    rows = [prose(250) + often + prose(250) for _ in range(1000)] + [prose(250) + twice + prose(250) for _ in range(2)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "doc_id int, text string")
    got = {r.document.doc_id: r for r in repeats.without_repeats(docs).collect()}
    assert len(got) == len(rows) and all(r.n_spans == 1 and 300 <= r.n_removed < 320 for r in got.values())


def test_clashing_columns_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a", "mine"), (None, None, "mine")], "doc_id int, text string, kept string")
    assert [r.document.kept for r in repeats.without_repeats(docs).collect()] == ["mine", "mine"]
    assert repeats.without_repeats(docs.limit(0)).count() == 0
