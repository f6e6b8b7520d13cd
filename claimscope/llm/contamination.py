"""Benchmark passages inside training documents.

Benchmark items are cut into windows of ten consecutive normalised words (an item
with fewer words is one window). All windows go into one Aho-Corasick automaton,
which reads each document once and reports every window in it; the hits are
mapped back to words and character offsets of the original text.

The automaton is held by every task, so its size is bounded: a benchmark with more
than ``SHARD_CHARS`` characters is split into shards, each with an automaton of
its own, and the documents pass through one after the other.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscope.llm.documents import annotate, read_table

WINDOW_WORDS = 10
#: Characters of benchmark text in one automaton (about 60 bytes of memory each).
SHARD_CHARS = 4_000_000
#: A word is a run of lower-case ASCII letters, digits and characters beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

#: A passage: character offsets in the text, and its first and last word by number.
PASSAGE = ("start", "end", "first_word", "last_word")
FOUND = [
    T.StructField("n_words", T.LongType()),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("passages", T.ArrayType(T.StructType([T.StructField(c, T.LongType()) for c in PASSAGE]))),
]
ARROW_KINDS = (pa.int64(), pa.list_(pa.string()), pa.list_(pa.struct([(c, pa.int64()) for c in PASSAGE])))


def lowered(text: str | None) -> str:
    """The text with A-Z in lower case and all else, offsets included, as it was; null is empty."""
    return (text or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def windows(text: str | None) -> set[str]:
    """The windows of an item, each with a space before, between and after its words."""
    words = WORD.findall(lowered(text))
    return {" " + " ".join(words[k : k + WINDOW_WORDS]) + " " for k in range(max(1, len(words) - WINDOW_WORDS + 1))} if words else set()


def automaton(items: Iterable[tuple[str, str | None]]) -> ahocorasick.Automaton:
    """The automaton of all windows; each leads to its number of words and the ids of its items."""
    owners: dict[str, set[str]] = {}
    for item, text in items:
        for window in windows(text):
            owners.setdefault(window, set()).add(item)
    made = ahocorasick.Automaton()
    for window, ids in owners.items():
        made.add_word(window, (len(window), sorted(ids)))
    if owners:
        made.make_automaton()
    return made


def scan(text: str | None, machine: ahocorasick.Automaton) -> tuple[int, list[str], list[dict[str, int]]]:
    """Number of words, ids of the items found, and the hit passages of ``text``."""
    text = lowered(text)
    words = WORD.findall(text)
    if not words or not len(machine):
        return len(words), [], []
    hits = list(machine.iter(" " + " ".join(words) + " "))
    if not hits:
        return len(words), [], []
    begins = np.cumsum([1] + [len(w) + 1 for w in words])  # of each word in the joined text; the last is past the end
    ends = np.array([end for end, _ in hits])
    first = np.searchsorted(begins, ends - np.array([size for _, (size, _) in hits]) + 2)
    last = np.searchsorted(begins, ends + 1)
    cover = np.cumsum(np.bincount(first, minlength=len(words) + 1) - np.bincount(last, minlength=len(words) + 1)) > 0
    edges = np.flatnonzero(np.diff(np.concatenate(([0], cover.astype(np.int8), [0]))))
    spans = [m.span() for m in WORD.finditer(text)]
    passages = [dict(zip(PASSAGE, (spans[a][0], spans[b - 1][1], int(a), int(b) - 1))) for a, b in zip(edges[::2], edges[1::2])]
    return len(words), sorted({i for _, (_, ids) in hits for i in ids}), passages


def _searcher(shard: Broadcast):
    """The scan of a shard's windows over an array of texts; each Python worker builds the automaton once."""
    machines: list[ahocorasick.Automaton] = []

    def compute(text: pa.Array) -> dict[str, pa.Array]:
        if not machines:
            machines.append(automaton(shard.value))
        rows = [scan(t, machines[0]) for t in text.to_pylist()]
        return {f.name: pa.array([r[i] for r in rows], kind) for i, (f, kind) in enumerate(zip(FOUND, ARROW_KINDS))}

    return compute


def find_passages(docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None, shard_chars: int = SHARD_CHARS) -> DataFrame:
    """Every input row (in ``document``) with ``n_words``, ``n_hit``, ``items`` and ``passages``.

    Null or wordless text has no hits, a null or wordless item no windows; items
    without an id are left out. Repeated items count once. Hits that touch or
    overlap are one passage, unless they come from different shards.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string").alias("text")).dropna()
    shards = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // shard_chars + 1
    columns = docs.columns if keep is None else keep
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), "text")
    for k in range(shards):
        part = items if shards == 1 else items.filter(F.pmod(F.xxhash64("text"), F.lit(shards)) == k)
        held = spark.sparkContext.broadcast([tuple(r) for r in part.collect()])
        needed = [c for c in rows.columns if c != "text" or k + 1 < shards]
        rows = annotate(rows, _searcher(held), FOUND, needed).select("document.*", F.struct(*[f.name for f in FOUND]).alias(f"found_{k}"))
    every = [f"found_{k}" for k in range(shards)]
    return rows.select(
        F.col("row").alias("document"),
        "found_0.n_words",
        F.array_sort(F.array_distinct(F.concat(*[f"{f}.items" for f in every]))).alias("items"),
        F.array_sort(F.concat(*[f"{f}.passages" for f in every])).alias("passages"),
    ).withColumn(
        "n_hit",
        F.size(F.array_distinct(F.flatten(F.transform("passages", lambda p: F.sequence(p["first_word"], p["last_word"]))))).cast("long"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without a benchmark passage, with their columns as they came."""
    return find_passages(docs, benchmark).filter("n_hit = 0").select("document.*")


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark hits of every document of the table."""
    found = find_passages(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"), keep=["doc_id"])
    return found.select(
        "document.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "passages",
    )
