"""Personal data against plain Python searches; words that give it away. All data here are invented."""

import hashlib
import re

from claimscope.llm.personal import KINDS, document_identifiers, find_personal_data, sanitise

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain(text):
    rows = []
    for kind in KINDS:
        for m in re.finditer(PLAIN[kind], text or ""):
            digits = re.sub("[^0-9]", "", m.group())
            ok = {
                "email": lambda: True,
                "ip": lambda: all(int(p) <= 255 for p in m.group().split(".")),
                "card": lambda: 13 <= len(digits) <= 19 and luhn(digits),
                "phone": lambda: 9 <= len(digits) <= 15,
            }[kind]()
            if ok:
                rows.append((kind, *m.span()))
    return rows


TEXTS = [
    None,
    "",
    "a@b.com_c@d.org é😀 x.y+z%q@mail-1.example.co.uk. a@b a@b@c.de",
    "1.2.3.4.5.6.7.8 256.1.1.1 001.002.003.0255 12345678901234567890.1.1.1 1.2.3",
    "4539 1488 0343 6467 4539-1488-0343-6467 4539148803436467 4539148803436468 45391488--03436467",
    "+1 (017) 555-7713 +12 +1 23 call +44.20.7946.0958- +123456789012345678",
    "5" * 2000 + " a@b.co",
    "x" * 2000 + "@",
    "10.0.0.1 " * 1200,
    "+" + "1 " * 1000,
]


def test_identifiers_equal_a_plain_search(spark, mid_dir):
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(TEXTS * 2)], "doc_id bigint, text string, identifiers string")
    rows = find_personal_data(docs).collect()
    assert len(rows) == 2 * len(TEXTS)
    for r in rows:
        text = (TEXTS * 2)[r.document.doc_id]
        assert [(s.kind, s.start, s.end) for s in r.identifiers] == plain(text)
        assert all(text[s.start : s.end] == s.value for s in r.identifiers)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{mid_dir}/documents.parquet").collect()}
    for r in document_identifiers(spark, mid_dir).collect():
        spans = ",".join(f"{k}:{s}:{e}" for k, s, e in plain(texts[r.doc_id]))
        assert r.base_sha256 == hashlib.sha256(spans.encode()).hexdigest() and r.spans.startswith(spans)


def test_long_runs_take_no_longer(spark):
    texts = ["5" * 300_000 + " a@b.co", "x" * 300_000 + "@", "+" + "1 " * 100_000, "1-" * 100_000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    assert {r.document.doc_id: len(r.identifiers) for r in find_personal_data(docs).collect()} == {0: 1, 1: 0, 2: 0, 3: 0}


def test_words_that_only_occur_near_an_identifier_go(spark):
    rows = [f"number {i} write to Zarathustra today ann@example.org or wait, entry {i}{i}x" for i in range(5)]
    rows += [f"number {i} write to someone today or wait, entry {i}{i}y" for i in range(95)] + ["write Zebediah at bob@example.org"] * 9
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(rows)], "doc_id int, text string, n_chars int")
    clean = {r.doc_id: r.text for r in sanitise(docs).collect()}
    assert sanitise(docs).columns == docs.columns
    assert clean[0] == "number 0 write to  today [EMAIL] or wait, entry "
    assert clean[5] == rows[5]
    assert clean[100] == "write  at [EMAIL]"


def test_a_single_mention_beside_an_identifier_is_enough(spark):
    rows = ["please write to Zebediah at bob@example.org today"] + ["please write to someone today"] * 99
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "doc_id int, text string")
    clean = {r.doc_id: r.text for r in sanitise(docs).collect()}
    assert clean[0] == "please write to  at [EMAIL] today" and clean[1] == rows[1]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert sanitise(docs).count() == 0
