"""Groups of documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

1. Documents with equal sets form a class; one member stands for it.
2. Classes that agree in five MinHash values at once, in any of 40 bands, get into one block
   (two sets at exactly 0.8 miss each other with a probability of 1.2e-7).
3. Each block is searched with signature trees. A leaf is a document's shingles as a
   bitmap, a node the OR of the bitmaps below with their range of sizes. Two trees are
   descended together; a pair of nodes is dropped when even the greatest overlap that
   their bitmaps and sizes allow is too small, or when all below is linked already.
   What remains is compared exactly.
4. Links become components.

Large blocks are split into parts that are searched pair by pair, so no task holds
more than two parts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscope.llm.components import connected_components
from claimscope.llm.documents import annotate, join_stored, read_table, stored
from claimscope.llm.textarrays import TextBlock, Words, mix, span_hashes, window_hashes

SHINGLE_WORDS = 5
#: Linked if 100 * intersection >= LINK_PERCENT * union.
LINK_PERCENT = 80
BANDS, BAND_ROWS = 40, 5
#: Documents and shingles that one part of a block holds.
PART_DOCS, PART_SHINGLES = 3000, 3_000_000
FANOUT = 8
_MULTIPLIERS = (mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)

SKETCH = [T.StructField("n_shingles", T.LongType()), T.StructField("digest", T.BinaryType()), T.StructField("bands", T.ArrayType(T.LongType()))]


def shingle_sets(text: pa.Array) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of one to four words is one shingle."""
    block = TextBlock(text)
    words = Words(block)
    hashes = span_hashes(block.data, words.starts, words.ends, lower=True)
    shingles, at = window_hashes(hashes, words.first, SHINGLE_WORDS)
    sets = [np.unique(shingles[a:b]) for a, b in zip(at[:-1], at[1:])]
    for k in np.flatnonzero((words.counts() > 0) & (words.counts() < SHINGLE_WORDS)):
        whole = words.counts()[k : k + 1].astype(np.uint64)
        for word in range(words.first[k], words.first[k + 1]):
            whole = mix(whole + hashes[word : word + 1])
        sets[k] = whole
    return sets


def sketch(text: pa.Array) -> dict[str, pa.Array]:
    """Size, digest and MinHash bands of each text's shingle set; empty sets have no bands."""
    sets = shingle_sets(text)
    sizes = np.array([len(s) for s in sets], np.int64)
    filled = np.flatnonzero(sizes)
    digests, bands = [b""] * len(sets), [[]] * len(sets)
    if len(filled):
        every = np.concatenate([sets[k] for k in filled])
        starts = np.cumsum(sizes[filled]) - sizes[filled]
        one, two = (np.add.reduceat(mix(every * np.uint64(m)), starts) for m in (1, 0xD6E8FEB86659FD93))
        short = (every >> np.uint64(32)).astype(np.uint32)
        least = np.stack([np.minimum.reduceat(short * m, starts) for m in _MULTIPLIERS], 1).astype(np.uint64).reshape(-1, BANDS, BAND_ROWS)
        keys = np.arange(1, BANDS + 1, dtype=np.uint64)[None, :].repeat(len(filled), 0)
        for r in range(BAND_ROWS):
            keys = mix(keys + least[:, :, r] * np.uint64(0x9E3779B97F4A7C15))
        for row, k in enumerate(filled):
            digests[k] = one[row].tobytes() + two[row].tobytes()
            bands[k] = keys[row].view(np.int64)
    return {"n_shingles": pa.array(sizes), "digest": pa.array(digests, pa.binary()), "bands": pa.array(bands, pa.list_(pa.int64()))}


class Links:
    """Groups of linked items, by the smallest index in each."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def roots(self) -> np.ndarray:
        while True:
            up = self.parent[self.parent]
            if (up == self.parent).all():
                return up
            self.parent = up

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            i = self.parent[i]
        return int(i)

    def join(self, a: int, b: int) -> None:
        self.parent[max(a, b)] = min(a, b)


class SignatureTree:
    """Bitmaps of some shingle sets, and above them levels of nodes that each sum up ``FANOUT`` below."""

    def __init__(self, sets: list[np.ndarray], bits: int):
        rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        flags = np.zeros((len(sets), bits), bool)
        flags[rows, np.concatenate(sets) & np.uint64(bits - 1)] = True
        maps = np.packbits(flags, axis=1).view(np.uint64)
        size = np.array([len(s) for s in sets])
        # shingles that share a bit with another one of their set
        self.levels = [(maps, size, size, size - np.bitwise_count(maps).sum(1, dtype=np.int64))]
        while len(self.levels[-1][1]) > FANOUT:
            maps, low, high, hidden = self.levels[-1]
            at = np.arange(0, len(low), FANOUT)
            self.levels.append(
                (np.bitwise_or.reduceat(maps, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), np.maximum.reduceat(hidden, at))
            )

    def possible(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether some set below node ``a`` could be linked with one below node ``b``."""
        maps, low, high, hidden = self.levels[level]
        ok = (100 * high[a] >= LINK_PERCENT * low[b]) & (100 * high[b] >= LINK_PERCENT * low[a])
        least = LINK_PERCENT * (low[a] + low[b]) / (100 + LINK_PERCENT)
        step = max(1, 4_000_000 // maps.shape[1])
        for k in range(0, len(a), step):
            part = np.flatnonzero(ok[k : k + step]) + k
            common = np.bitwise_count(maps[a[part]] & maps[b[part]]).sum(1, dtype=np.int64)
            ok[part] = np.minimum(common + np.minimum(hidden[a[part]], hidden[b[part]]), np.minimum(high[a[part]], high[b[part]])) >= least[part] - 1e-9
        return ok

    def children(self, level: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of nodes one level below pairs of nodes, each pair once."""
        x = (a[:, None] * FANOUT + np.repeat(np.arange(FANOUT), FANOUT)).ravel()
        y = (b[:, None] * FANOUT + np.tile(np.arange(FANOUT), FANOUT)).ravel()
        there = (x <= y) & (y < len(self.levels[level - 1][1]))
        return x[there], y[there]


def _uniform(roots: np.ndarray) -> np.ndarray:
    """The group of each run of ``FANOUT`` items, or -1 if they are in several."""
    at = np.arange(0, len(roots), FANOUT)
    low, high = np.minimum.reduceat(roots, at), np.maximum.reduceat(roots, at)
    return np.where(low == high, low, -1)


def link_sets(sets: list[np.ndarray]) -> np.ndarray:
    """For each shingle set the smallest index of the sets that it is linked with, directly or not."""
    links, sizes = Links(len(sets)), np.array([len(s) for s in sets])
    for power in range(int(sizes.max(initial=0)).bit_length()):
        low, high = 1 << power, 2 << power
        if not ((sizes >= low) & (sizes < high)).any():
            continue
        # with the sets just below, every pair that the sizes allow is in some tree
        inside = np.flatnonzero((100 * sizes >= LINK_PERCENT * low) & (sizes < high))
        inside = inside[np.argsort(np.array([sets[i][0] for i in inside]), kind="stable")]
        tree = SignatureTree([sets[i] for i in inside], max(64, 16 * low))
        level = len(tree.levels) - 1
        a, b = (x.ravel() for x in np.meshgrid(*[np.arange(len(tree.levels[level][1]))] * 2, indexing="ij"))
        a, b = a[a <= b], b[a <= b]
        while level > 0:
            there = tree.possible(level, a, b)
            if level > 1:
                a, b = tree.children(level, a[there], b[there])
            else:
                a, b = a[there], b[there]
            level -= 1
        if len(tree.levels) == 1:
            _compare(tree, sets, inside, a, b, links)
            continue
        near = np.argsort(b - a, kind="stable")  # neighbours first: they link most
        a, b = a[near], b[near]
        step = 1000
        for k in range(0, len(a), step):
            group = _uniform(links.roots()[inside])
            x, y = a[k : k + step], b[k : k + step]
            open_ = (group[x] < 0) | (group[x] != group[y])
            _compare(tree, sets, inside, *tree.children(1, x[open_], y[open_]), links)
    return links.roots()


def _compare(tree: SignatureTree, sets: list[np.ndarray], inside: np.ndarray, a: np.ndarray, b: np.ndarray, links: Links) -> None:
    """Link the pairs of leaves that are similar, unless they are connected already."""
    roots = links.roots()
    apart = roots[inside[a]] != roots[inside[b]]
    a, b = a[apart], b[apart]
    there = tree.possible(0, a, b)
    for i, j in zip(inside[a[there]].tolist(), inside[b[there]].tolist()):
        x, y = links.root(i), links.root(j)
        if x == y:
            continue
        one, two = (sets[i], sets[j]) if len(sets[i]) < len(sets[j]) else (sets[j], sets[i])
        at = np.searchsorted(two, one)
        both = int((two[np.minimum(at, len(two) - 1)] == one).sum())
        if 100 * both >= LINK_PERCENT * (len(one) + len(two) - both):
            links.join(x, y)


def _search(rows: pd.DataFrame) -> pd.DataFrame:
    """Links of one task: each document tied to the first of its group."""
    sets = [s for k in range(0, len(rows), 500) for s in shingle_sets(pa.array(rows["text"].iloc[k : k + 500], pa.string()))]
    group, ids = link_sets(sets), rows["doc_id"].to_numpy()
    return pd.DataFrame({"a": ids, "b": ids[group]})


def _blocks(classes: DataFrame) -> DataFrame:
    """``rep, block`` of classes that share a MinHash band with another one, directly or not."""
    keys = classes.select("rep", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("rep").alias("first"), F.max("rep").alias("last")).filter("first < last")
    near = connected_components(keys.join(shared, "key").select(F.col("rep").alias("a"), F.col("first").alias("b")).filter("a <> b").distinct())
    return near.union(near.select("component", "component").distinct()).toDF("rep", "block")


def _tasks(classes: DataFrame) -> DataFrame:
    """``rep, task``: which search tasks get which class; small blocks share tasks, large ones are split."""
    members = stored(_blocks(classes).join(classes.select("rep", "n_shingles"), "rep"), "members")
    parts = F.greatest(F.ceil(F.count("*") / PART_DOCS), F.ceil(F.sum("n_shingles") / PART_SHINGLES)).cast("int")
    blocks = members.groupBy("block").agg(parts.alias("parts"))
    total = members.agg(F.count("*"), F.sum("n_shingles")).first()
    shares = int(max(total[0] / (PART_DOCS / 3), (total[1] or 0) / (PART_SHINGLES / 3))) + 1
    mine = F.pmod(F.xxhash64("rep"), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: F.concat_ws("-", F.col("block").cast("string"), F.least(k, mine).cast("string"), F.greatest(k, mine).cast("string")))
    tasks = F.when(F.col("parts") == 1, F.array(F.pmod(F.xxhash64("block"), F.lit(shares)).cast("string"))).otherwise(pairs)
    return members.join(blocks, "block").select("rep", F.explode(tasks).alias("task"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row; the component is its smallest ``doc_id``.

    Null, empty and wordless texts have no shingles and are alone. Rows with the same
    ``doc_id`` count as one document. A null ``doc_id`` joins the group of its text's
    equals and is named by no one. An empty table gives an empty result.
    """
    text = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = stored(annotate(text, sketch, SKETCH, ["doc_id"]).select("document.doc_id", *[f.name for f in SKETCH]), "sketches")
    filled = sketches.filter("n_shingles > 0 and doc_id is not null")
    classes = stored(filled.groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("rep"), F.first("bands").alias("bands")), "classes")
    chosen = join_stored(text, stored(_tasks(classes).withColumnRenamed("rep", "doc_id"), "tasks"), "doc_id")
    links = chosen.groupBy("task").applyInPandas(lambda rows: _search(rows), "a bigint, b bigint")
    groups = connected_components(links)
    named = classes.join(groups, classes.rep == groups.node, "left").select("digest", "n_shingles", F.coalesce("component", "rep").alias("component"))
    return sketches.join(named, ["digest", "n_shingles"], "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest ``doc_id`` stays, in one row.

    Rows without a ``doc_id`` are known by their text: equal ones are one document,
    which stays only where no document with a ``doc_id`` is in its group.
    """
    columns, text = [F.col(f"`{c}`") for c in docs.columns], F.col("text").cast("string")
    # ids made from texts come after all given ones, short of ids near the largest number
    made = F.lit((1 << 63) - 1) - F.shiftrightunsigned(F.xxhash64(text), 2)
    rows = docs.select(F.struct(*columns).alias("document"), F.coalesce(F.col("doc_id").cast("long"), made).alias("doc_id"), text.alias("text"))
    ids = near_duplicate_groups(rows).groupBy("doc_id").agg(F.max(F.col("doc_id") != F.col("component_id")).alias("gone"), F.count("*").alias("n"))
    marked = stored(ids.filter("gone or n > 1"), "near-duplicates")
    kept = join_stored(rows, marked.select("doc_id"), "doc_id", "left_anti").select("document")
    repeated = marked.filter("not gone").select("doc_id")
    if not repeated.isEmpty():
        one = join_stored(rows, repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.min_by("document", F.xxhash64("text")).alias("document"))
        kept = kept.union(one.select("document"))
    return kept.select(*[F.col(f"document.`{c}`") for c in docs.columns])


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole document table."""
    return near_duplicate_groups(read_table(spark, base_dir, "documents"))
