"""Near duplicates by SimHash: texts whose 64-bit fingerprints differ in few bits, found with vantage-point trees.

1. Each text gets a fingerprint: bit b is set if it is set in over half of the hashes of
   its three-word shingles. Equal fingerprints are one point from here on.
2. A vantage-point tree cuts the points into shards. Each of its nodes has a vantage
   point and a radius. Points within the radius go inside, the others outside. By the
   triangle inequality, two linked points lie at nearly the same distance from the vantage
   point, so copying the points just within the radius to the outside as well makes
   every linked pair meet in some shard. The tree is fitted on a sample of the points.
3. Each shard is cut further in the same way, until its cells are small enough to compare
   all of their points.
4. Links become components.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscope.llm.components import connected_components
from claimscope.llm.documents import annotate, join_stored, read_table, stored

SHINGLE_WORDS = 3
#: Fingerprints are linked if they differ in at most this many bits.
LINK_BITS = 2
HASH_SEED = 42
#: Texts are cut into words in slices of about this many bytes.
SLICE_BYTES = 1 << 20
#: The tree is fitted on at most one of ``SAMPLE_SHARE`` points, and on about ``SAMPLE_POINTS`` (8 MB) at most.
SAMPLE_SHARE, SAMPLE_POINTS = 16, 1_000_000
#: Points that a shard should hold, and the fewest that the sample shows of it.
SHARD_POINTS, SHARD_SAMPLE = 10_000, 32
#: Cells of up to this many points are compared pair by pair.
CELL_POINTS = 500
#: Vantage points tried for each node.
CANDIDATES = 12
_WHITE = re.compile(rb"[\x20\x09-\x0D]")


def _slices(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text slice by slice; each slice starts with the last words of the one before."""
    at, words = 0, []
    while at < len(text):
        gap = _WHITE.search(text, at + SLICE_BYTES)
        end = gap.start() if gap else len(text)
        words = words[1 - SHINGLE_WORDS :] + text[at:end].split()
        yield words
        at = end


def fingerprint(text: bytes) -> int:
    """SimHash of the words of a text without regard to the case of A-Z; 0 if it has none."""
    ones, total = np.zeros(64, np.int64), 0

    def add(joined: bytes, starts: list[int], ends: list[int]) -> int:
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends)], ">u8")
        ones[:] += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
        return len(hashes)

    words = []
    for words in _slices(text.lower()):
        if len(words) >= SHINGLE_WORDS:
            ends = np.cumsum([len(w) + 1 for w in words]) - 1
            starts = np.concatenate(([0], ends[:-1] + 1))
            total += add(b" ".join(words), starts[: 1 - SHINGLE_WORDS].tolist(), ends[SHINGLE_WORDS - 1 :].tolist())
    if not total and words:
        whole = b" ".join(words)
        total = add(whole, [0], [len(whole)])
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(text: pa.Array) -> dict[str, pa.Array]:
    """The fingerprint of each text as a signed number."""
    made = np.array([fingerprint(t.as_buffer().to_pybytes()) if t.is_valid else 0 for t in text.cast(pa.large_binary())], np.uint64)
    return {"print": pa.array(made.view(np.int64))}


def _split(points: np.ndarray) -> tuple[np.uint64, int] | None:
    """Vantage point and radius that leave the least to compare, or None if no split saves much."""
    tried = points[np.linspace(0, len(points) - 1, CANDIDATES).astype(int)]
    best, found = 0.9 * len(points) ** 2, None
    for vantage in tried:
        within = np.cumsum(np.bincount(np.bitwise_count(points ^ vantage), minlength=65))
        outside = len(points) - np.concatenate((np.zeros(LINK_BITS, np.int64), within[:-LINK_BITS]))
        work = within.astype(float) ** 2 + outside.astype(float) ** 2
        if work.min() < best:
            best, found = work.min(), (vantage, int(work.argmin()))
    return found


def _sides(far: np.ndarray, radius: int | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which points at these distances belong inside and outside; those just within the radius are on both sides."""
    return far <= radius, far > radius - LINK_BITS


class VantageTree:
    """A tree that deals points out to shards; linked points share one at least."""

    def __init__(self, sample: np.ndarray, least: int):
        """``sample`` shows how the points lie; cells with fewer than ``least`` of them aren't split."""
        self.vantage, self.radius, self.inside, self.outside = [], [], [], []
        waiting = [(self._node(), sample)]
        while waiting:
            node, points = waiting.pop()
            split = _split(points) if len(points) > least else None
            if split:
                self.vantage[node], self.radius[node] = split
                near, far = _sides(np.bitwise_count(points ^ split[0]).astype(int), split[1])
                self.inside[node], self.outside[node] = self._node(), self._node()
                waiting += [(self.inside[node], points[near]), (self.outside[node], points[far])]
        self.vantage, self.radius, self.inside, self.outside = map(np.array, (self.vantage, self.radius, self.inside, self.outside))

    def _node(self) -> int:
        for values, start in ((self.vantage, np.uint64(0)), (self.radius, 0), (self.inside, -1), (self.outside, -1)):
            values.append(start)
        return len(self.vantage) - 1

    def shards(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indexes into ``points``, each with a shard that the point belongs to."""
        at, node, done = np.arange(len(points)), np.zeros(len(points), int), []
        while len(at):
            end = self.inside[node] < 0
            done.append((at[end], node[end]))
            at, node = at[~end], node[~end]
            near, far = _sides(np.bitwise_count(points[at] ^ self.vantage[node]).astype(int), self.radius[node])
            at, node = np.concatenate((at[near], at[far])), np.concatenate((self.inside[node[near]], self.outside[node[far]]))
        return np.concatenate([a for a, _ in done] or [at]), np.concatenate([n for _, n in done] or [node])


def _least_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` items the smallest one that the links ``a``-``b`` lead to."""
    least = np.arange(n)
    while len(a):
        low = np.minimum(least[a], least[b])
        np.minimum.at(least, least[a], low)
        np.minimum.at(least, least[b], low)
        while (least[least] != least).any():
            least = least[least]
        apart = least[a] != least[b]
        a, b = a[apart], b[apart]
    return least


def link_points(points: np.ndarray) -> np.ndarray:
    """For each different fingerprint the index of the first one that links lead to."""
    waiting, links = [np.arange(len(points))], [np.zeros((2, 0), int)]
    while waiting:
        at = waiting.pop()
        split = _split(points[at]) if len(at) > CELL_POINTS else None
        if split:
            waiting += [at[side] for side in _sides(np.bitwise_count(points[at] ^ split[0]).astype(int), split[1])]
            continue
        found = [np.zeros((2, 0), int)]
        for k in range(0, len(at), CELL_POINTS):
            a, b = np.nonzero(np.bitwise_count(points[at[k : k + CELL_POINTS], None] ^ points[at[None, k:]]) <= LINK_BITS)
            found.append(np.stack((a, b))[:, a < b] + k)
        tied = _least_linked(len(at), *np.concatenate(found, 1))
        links.append(np.stack((at, at[tied]))[:, tied != np.arange(len(at))])
    return _least_linked(len(points), *np.concatenate(links, 1))


def _links(rows: pd.DataFrame) -> pd.DataFrame:
    """Links of one shard: each point tied to the first of its group."""
    points = rows["print"].to_numpy()
    first = link_points(points.view(np.uint64))
    tied = first != np.arange(len(points))
    return pd.DataFrame({"a": points[tied], "b": points[first[tied]]})


def _tree(points: DataFrame) -> VantageTree:
    """A tree for a stored table of points, fitted on a sample that their hashes choose."""
    n = points.count()
    share = max(SAMPLE_SHARE, n // SAMPLE_POINTS)
    sample = points.filter(F.pmod(F.xxhash64("print", F.lit("sample")), F.lit(share)) == 0).toPandas()
    order = np.sort(sample["print"].to_numpy(np.int64).view(np.uint64))
    return VantageTree(np.random.default_rng(HASH_SEED).permutation(order), max(SHARD_POINTS // share, SHARD_SAMPLE))


def linked_fingerprints(points: DataFrame) -> DataFrame:
    """``node, component`` of the fingerprints (column ``print``, each once) that others link with, but the smallest of each component."""
    tree = _tree(points)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            at, shard = tree.shards(values.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(shard, pa.int64()), pa.array(values[at], pa.int64())], ["shard", "print"])

    dealt = points.select("print").mapInArrow(deal, "shard bigint, print bigint")
    return connected_components(dealt.groupBy("shard").applyInPandas(_links, "a bigint, b bigint"))


def fingerprint_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, print, component_id`` for every row; the component is its smallest ``doc_id``.

    Null, empty and wordless texts have the fingerprint 0 and are linked like any other.
    Rows with the same ``doc_id`` each get a row. A row without a ``doc_id`` links others but
    names no group; a group of such rows alone has a null component. Texts of any length are
    read in slices. An empty table gives an empty result.
    """
    text = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = annotate(text, fingerprints, [T.StructField("print", T.LongType())], ["doc_id"])
    prints = stored(found.select("document.doc_id", "print"), "fingerprints")
    points = stored(prints.groupBy("print").agg(F.min("doc_id").alias("least"), F.count("*").alias("n")), "points")
    linked = linked_fingerprints(points)
    linked = stored(linked.union(linked.select("component", "component").distinct()).toDF("print", "component"), "linked")
    named = points.join(linked, "print").groupBy("component").agg(F.min("least").alias("component_id"))
    groups = linked.join(named, "component").select("print", "component_id")
    copies = points.filter("n > 1").join(linked, "print", "left_anti").select("print", F.col("least").alias("component_id"))
    shared = stored(groups.union(copies), "shared-fingerprints").withColumn("shared", F.lit(True))
    component = F.when(F.col("shared"), F.col("component_id")).otherwise(F.col("doc_id"))
    return join_stored(prints, shared, "print", "left").select("doc_id", "print", component.alias("component_id"))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint, in hexadecimal digits, and near-duplicate group of the whole document table."""
    groups = fingerprint_groups(read_table(spark, base_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
