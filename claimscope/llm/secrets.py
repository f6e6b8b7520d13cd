"""Credentials in documents, also behind layers of encoding.

Three patterns find assignments, access keys and long hexadecimal strings in the
text as it stands. A worklist then unwraps what may hide more: URL escapes,
Unicode escapes, base64, and zlib or gzip data inside base64. Every decoded layer
is scanned and may itself be unwrapped, until nothing new turns up; a layer that
was already seen at the same place is not opened again, which ends cycles. A
secret found in a layer is reported at the place in the original text that holds it.
"""

from __future__ import annotations

import base64
import binascii
import re
import zlib
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscope.llm.documents import annotate, read_table

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
MIN_VALUE = 6

#: Encoded parts of a layer.
URL_ESCAPE = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
UNICODE_ESCAPE = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+|(?:\\x[0-9A-Fa-f]{2})+")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
#: Lines of base64 below each other, and one of them.
BASE64_LINES = re.compile(r"""[A-Za-z0-9+/_-]{16,}+={0,2}+(?:[\x20\t]*+\r?\n[\x20\t]*+[A-Za-z0-9+/_-]++={0,2}+(?=[\x20\t]*+(?:[\r\n"'`<>,;)]|\Z)))*+""")
BASE64_LINE = re.compile(r"[A-Za-z0-9+/_-]+={0,2}")
#: Decompressed data is scanned in pieces of this size, each with the end of the one before.
PIECE, OVERLAP = 1 << 20, 1 << 12

SECRETS = [
    T.StructField(
        "secrets",
        T.ArrayType(
            T.StructType(
                [T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("via", T.StringType())]
            )
        ),
    )
]
ARROW_SECRETS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("via", pa.string())]))


def plain_secrets(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind and span of each secret that stands in the text itself."""
    for m in ASSIGN.finditer(text):
        if m.end(1) - m.start(1) >= MIN_VALUE:
            yield "assign", m.start(), m.end()
    for kind, pattern in (("access", ACCESS), ("hex", HEX)):
        for m in pattern.finditer(text):
            yield kind, m.start(), m.end()


class Layer:
    """A text with the place of each of its characters in the original text."""

    def __init__(self, text: str, starts: list[int] | range | None, ends: list[int] | range | None, whole: tuple[int, int], via: str):
        self.text, self.starts, self.ends, self.whole, self.via = text, starts, ends, whole, via

    def place(self, start: int, end: int) -> tuple[int, int]:
        """Span in the original; the whole encoded stretch where characters have no place of their own."""
        return (self.starts[start], self.ends[end - 1]) if self.starts is not None else self.whole


def _escapes(layer: Layer, pattern: re.Pattern, name: str) -> Layer:
    """The layer with its escapes replaced, each new character placed on the escapes it came from."""
    placed, pieces, starts, ends, at = layer.starts is not None, [], [], [], 0

    def copy(a: int, b: int) -> None:
        pieces.append(layer.text[a:b])
        if placed:
            starts.extend(layer.starts[a:b])
            ends.extend(layer.ends[a:b])

    for m in pattern.finditer(layer.text):
        copy(at, m.start())
        raw = m.group()
        if raw[0] == "%" or raw[1] == "x":
            made = bytes.fromhex(re.sub(r"%|\\x", "", raw)).decode("utf-8", "replace")
        else:
            made = bytes.fromhex(raw.replace("\\u", "")).decode("utf-16-be", "replace")
        s, e = layer.place(m.start(), m.end())
        pieces.append(made)
        if placed:
            starts += [s] * len(made)
            ends += [e] * len(made)
        at = m.end()
    copy(at, len(layer.text))
    return Layer("".join(pieces), starts if placed else None, ends if placed else None, layer.whole, f"{layer.via}>{name}".lstrip(">"))


def _inflated(data: bytes) -> Iterator[str]:
    """Text of compressed data, piece by piece, as far as it is sound."""
    engine, tail = zlib.decompressobj(zlib.MAX_WBITS | 32), b""
    try:
        while data and not engine.eof:
            part = engine.decompress(data, PIECE)
            data = engine.unconsumed_tail
            if not part:
                break
            yield (tail + part).decode("utf-8", "replace")
            tail = part[-OVERLAP:]
    except zlib.error:
        return


def _base64(raw: str) -> Iterator[tuple[str, str]]:
    """Name and text of what a base64 stretch holds, if it is compressed data or UTF-8."""
    body = raw.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        data = base64.b64decode(body[: len(body) - (len(body) % 4 == 1)] + "=" * (-len(body) % 4 % 3), validate=True)
    except binascii.Error:
        return
    if data[:2] in (b"\x1f\x8b", b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda"):
        for text in _inflated(data):
            yield "base64>zlib", text
        return
    try:
        yield "base64", data.decode("utf-8")
    except UnicodeDecodeError:
        return


def _wrapped(text: str) -> Iterator[tuple[int, int, list[str]]]:
    """Base64 that goes on over several lines: span and lines. All lines but the last are equally long."""
    for m in BASE64_LINES.finditer(text):
        lines = list(BASE64_LINE.finditer(text, m.start(), m.end()))
        size, first = [len(x.group()) for x in lines], 0
        while first < len(lines) - 1:
            # the first line may begin after other text
            width = size[first] if first else max(size[:2])
            last = first
            while last + 1 < len(lines) and lines[last].group()[-1] != "=" and (last == first or size[last] == width) and size[last + 1] <= width:
                last += 1
            if last > first:
                yield lines[first].start(), lines[last].end(), [x.group() for x in lines[first : last + 1]]
            if size[first] < width:
                first += 1
            else:  # a shorter line may also begin the next stretch
                first = last if last > first and size[last] < width else last + 1


def unwrap(layer: Layer) -> Iterator[Layer]:
    """The layers one decoding step below."""
    for pattern, name, sign in ((URL_ESCAPE, "url", "%"), (UNICODE_ESCAPE, "unicode", "\\")):
        if sign in layer.text and pattern.search(layer.text):
            yield _escapes(layer, pattern, name)  # whole: a name and its value may stand apart
    for m in BASE64.finditer(layer.text):
        for name, text in _base64(m.group()):
            yield Layer(text, None, None, layer.place(m.start(), m.end()), f"{layer.via}>{name}".lstrip(">"))
    for start, end, lines in _wrapped(layer.text):
        # a word on the line below may look like the last line
        for some in (lines, lines[:-1]):
            made = False
            for name, text in _base64("".join(some)):
                made = True
                yield Layer(text, None, None, layer.place(start, end), f"{layer.via}>{name}".lstrip(">"))
            if made:
                break


def find_in_text(text: str | None) -> list[tuple[str, int, int, str]]:
    """Kind, start, end and layers (``""``: none) of every secret, by start, then kind."""
    text = text or ""
    found: dict[tuple[str, int, int], str] = {}
    seen, work = set(), deque([Layer(text, range(len(text)), range(1, len(text) + 1), (0, len(text)), "")])
    while work:
        layer = work.popleft()
        for kind, start, end in plain_secrets(layer.text):
            found.setdefault((kind, *layer.place(start, end)), layer.via)
        for below in unwrap(layer):
            key = (below.whole, below.text)
            if key not in seen:
                seen.add(key)
                work.append(below)
    kept, reach = [], dict.fromkeys(KINDS, 0)
    for (kind, start, end), via in sorted(found.items(), key=lambda s: (s[0][1], -s[0][2])):
        if not via:
            kept.append((kind, start, end, via))
        elif end > reach[kind]:  # else it is inside a stretch that is already listed
            kept.append((kind, start, end, via))
            reach[kind] = end
    return sorted(kept, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def find_secrets(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every input row (in ``document``) with ``secrets``: kind, code-point span and the layers around it.

    Null text has no secrets. Texts of any length are scanned whole. An empty
    table gives an empty result.
    """

    def compute(text: pa.Array) -> dict[str, pa.Array]:
        rows = [[dict(zip(("kind", "start", "end", "via"), s)) for s in find_in_text(t)] for t in text.to_pylist()]
        return {"secrets": pa.array(rows, ARROW_SECRETS)}

    return annotate(docs, compute, SECRETS, keep)


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document of the table: counts, digest and spans."""
    found = find_secrets(read_table(spark, base_dir, "documents"), keep=["doc_id"])
    found = found.withColumn("plain", F.filter("secrets", lambda s: s["via"] == ""))

    def listed(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    return found.select(
        "document.doc_id",
        *[F.size(F.array_remove(F.transform("plain", lambda s: s["kind"] == F.lit(k)), False)).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(listed("plain"), 256).alias("base_sha256"),
        listed("secrets").alias("spans"),
    )
