"""Secrets in plain and wrapped form. All credentials here are invented for the tests."""

import base64
import gzip
import random
import re
import zlib
from urllib.parse import quote

import pytest

from claimscope.llm.secrets import find_in_text, find_secrets

KEY = "AKIA" + "ABCDEFGH12345678"


def test_plain_secrets_follow_the_patterns():
    text = f'PassWord = "abc123" token:short é {KEY} ' + "0a" * 12 + " secret=token:abcdefgh api_key:'A+/_.=-'"
    plain = [(k, text[s:e]) for k, s, e, via in find_in_text(text) if not via]
    assert plain == [("assign", 'PassWord = "abc123'), ("access", KEY), ("hex", "0a" * 12), ("assign", "api_key:'A+/_.=-")]


@pytest.mark.parametrize(
    "wrap",
    [
        lambda t: quote(t, safe=""),
        lambda t: quote(quote(t, safe="")),
        lambda t: "".join(f"\\u{ord(c):04x}" for c in t),
        lambda t: base64.b64encode(t.encode()).decode(),
        lambda t: base64.urlsafe_b64encode(gzip.compress(t.encode())).decode().rstrip("="),
        lambda t: quote(base64.b64encode(base64.b64encode(t.encode())).decode(), safe=""),
        lambda t: base64.b64encode(gzip.compress(("filler " * 400_000 + t).encode())).decode(),
    ],
)
def test_wrapped_secrets_are_placed_on_their_wrapping(wrap):
    inner = wrap('my password="hunter-two-42"')
    for text in (f"é before {inner} after", f"{inner} {inner}"):
        spans = [text[s:e] for k, s, e, via in find_in_text(text) if k == "assign" and via]
        assert len(spans) == text.count(inner) and all(s and s in inner for s in spans)


@pytest.mark.parametrize("width", [64, 76])
@pytest.mark.parametrize("pack", [bytes, gzip.compress, zlib.compress])
@pytest.mark.parametrize("around", ["{}", "data: {}\n", "short\n\n  {}\nThanks\n", "A" * 100 + "\n{}\n" + "B" * 30])
def test_base64_over_several_lines(width, pack, around):
    noise = "".join(random.Random(1).choices("abcdefgh é", k=150))
    coded = base64.b64encode(pack(f'{noise} password="hunter-two-42" {noise}'.encode())).decode()
    text = around.format("\r\n".join(coded[i : i + width] for i in range(0, len(coded), width)))
    assert "assign" in [kind for kind, _, _, via in find_in_text(text) if via]


@pytest.mark.parametrize("mark", ["\u00a0", "\ufeff", "\u200b", "\0"])
def test_unprintable_characters_hide_nothing(mark):
    text = base64.b64encode(f"{mark}password=hunter-two-42".encode()).decode()
    assert find_in_text(text) == [("assign", 0, len(text), "base64")]


@pytest.mark.parametrize("secret", ['pass\\u0077ord": "hunter-two-42', "api%5Fkey = abcdef123456", "toke\\x6e : 'abcdef123456"])
def test_an_escaped_name_still_belongs_to_its_value(secret):
    text = f'{{"{secret}"}}'
    assert [(kind, text[start:end]) for kind, start, end, via in find_in_text(text)] == [("assign", secret)]


def test_odd_texts(spark):
    texts = [None, "", "%", "%zz \\u12", "A" * 300_000, "%41" * 20_000, "a" * 100_000 + " " + KEY, base64.b64encode(b"\x1f\x8bnot gzip data here").decode()]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts * 2)], "doc_id int, text string, secrets string")
    rows = find_secrets(docs).collect()
    assert len(rows) == 2 * len(texts)
    assert {r.document.doc_id % len(texts) for r in rows if r.secrets} == {6}
    assert find_secrets(docs.limit(0)).count() == 0


def test_table_spans_equal_a_direct_search(spark, mid_dir):
    from claimscope.llm.secrets import document_secrets

    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{mid_dir}/documents.parquet").collect()}
    for r in document_secrets(spark, mid_dir).collect():
        assert r.n_hex == sum(len(m) >= 24 for m in re.findall("[0-9a-f]+", texts[r.doc_id]))
