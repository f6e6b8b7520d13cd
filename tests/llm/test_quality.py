"""Quality measures against plain Python, and the effect of a host's record."""

import re

import pytest

from claimscope.llm.quality import document_quality, judge, keep_good

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    words = WORD.findall(text or "")
    seen, dup = set(), 0
    for line in (text or "").split("\n"):
        if WORD.search(line):
            dup += line in seen
            seen.add(line)
    at = {}
    for i in range(len(words) - 7):
        at.setdefault(tuple(words[i : i + 8]), []).append(i)
    hit = {i + k for starts in at.values() if len(starts) > 1 for i in starts for k in range(8)}
    n = len(words)
    return n, sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), dup, len(hit), n < 20 or 100 * len(hit) > 30 * n


TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "é ü 漢字 😀 a b",
    "a b c d e f g h " * 5,
    "x " * 40,
    "\n".join(["same line here", "other", "same line here", "", "", "same line here\r"]),
    " ".join(f"w{i}" for i in range(50)) + "\n" + " ".join(f"w{i}" for i in range(9)),
    " ".join(f"long{i}" for i in range(60000)),
    "### $$$ word|" * 9,
]


def test_measures_equal_plain_python(spark, small_dir):
    docs = spark.createDataFrame([(i, t, "host") for i, t in enumerate(TEXTS * 2)], "doc_id bigint, text string, source string")
    got = {r.doc_id: r for r in judge(docs).select("document.doc_id", "*").drop("document").collect()}
    for i, t in enumerate(TEXTS * 2):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain(t), t
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    for r in document_quality(spark, small_dir).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain(texts[r.doc_id])


def test_a_weak_rule_binds_only_on_hosts_that_break_it_often(spark):
    clean = " ".join(f"word{i}" for i in range(30))
    noisy = clean.replace(" ", "### ")
    rows = [("bad", noisy)] * 60 + [("bad", clean)] * 40 + [("good", clean)] * 400 + [("good", noisy), (None, clean), (None, None)]
    docs = spark.createDataFrame([(i, h, t, i) for i, (h, t) in enumerate(rows)], "doc_id int, source string, text string, kept int")
    kept = keep_good(docs)
    assert kept.columns == docs.columns
    left = {(r.source, r.text == noisy): r["count"] for r in kept.groupBy("source", "text").count().collect()}
    assert left == {("bad", False): 40, ("good", False): 400, ("good", True): 1, (None, False): 1}


def test_chance_is_no_habit(spark):
    """Of many hosts with one document each some have a noisy one; only the host that often has them is strict."""
    clean = " ".join(f"word{i}" for i in range(30))
    noisy = clean.replace(" ", "### ")
    rows = [(f"host{i}", noisy if i % 50 == 0 else clean) for i in range(2000)]
    kept = keep_good(spark.createDataFrame(rows, "source string, text string"))
    assert kept.count() == 2000
    rows += [("habit", noisy)] * 45 + [("habit", clean)] * 5
    kept = keep_good(spark.createDataFrame(rows, "source string, text string"))
    assert kept.count() == 2005 and kept.filter("source = 'habit'").count() == 5


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, source string")
    assert keep_good(docs).count() == 0


@pytest.mark.parametrize("column", ["n_words", "host", "document", "strict_host"])
def test_clashing_columns_pass_through(spark, column):
    docs = spark.createDataFrame([(1, " ".join(map(str, range(30))), "h", "mine")], f"doc_id bigint, text string, source string, {column} string")
    assert keep_good(docs).first()[column] == "mine"
