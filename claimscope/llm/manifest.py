"""A Merkle manifest of a table: one digest for all rows, and a proof for each row.

Each row is a leaf. The leaves of a language, ordered by ``doc_id``, form a tree: every two
consecutive digests are hashed into their parent, until one is left. The trees' tops,
ordered by language, form a last tree in the same way, whose top is the root.

Only every ``STORED_LEVELS``-th level is written. To extract proofs, digests are grouped
by the written node above them. Such a subtree is built again from its stored digests,
the siblings on the way up are given out, and its inner nodes are forgotten. Proofs grow
from the top down: each subtree puts its part before the proof of the node above it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.llm.documents import join_stored, read_table, stored
from claimscope.operators.ranking import row_ranks

#: Levels from one written level to the next; a subtree between them has at most 1,024 digests.
STORED_LEVELS = 10
LEAF_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
#: A proof: for each level the digest that stands before or after the one below when they are hashed.
STEPS = "array<struct<before:string,after:string>>"


def leaf_digest(*values: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text; a dash for null."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def fold(leaf: Column, steps: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(steps, leaf, lambda below, s: F.sha2(F.concat(s["before"], below, s["after"]), 256))


def siblings(steps: Column) -> Column:
    """All digests of a proof as one text, from the leaf up."""
    return F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), "")


def _parents(level: Column) -> Column:
    pair = F.sequence(F.lit(0), F.size(level) - 1, F.lit(2))
    return F.transform(pair, lambda i: F.sha2(F.concat(F.get(level, i), F.coalesce(F.get(level, i + 1), F.lit(""))), 256))


def _levels(digests: Column, height: Column) -> Column:
    """The digests of a subtree and the ``height`` levels above them."""
    kind = "array<array<string>>"
    add = lambda levels, _: F.concat(levels, F.array(_parents(F.element_at(levels, -1)))).cast(kind)
    return F.aggregate(F.array_repeat(F.lit(0), height), F.array(digests).cast(kind), add)


def _steps(place: Column, levels: Column, height: Column) -> Column:
    """The proof of the digest at ``place`` of a subtree against its top."""

    def step(level: Column, up: Column) -> Column:
        at = F.call_function("shiftright", place, up)
        left, right = F.get(level, at - 1), F.coalesce(F.get(level, at + 1), F.lit(""))
        return F.struct(F.when(at % 2 == 1, left).otherwise("").alias("before"), F.when(at % 2 == 0, right).otherwise("").alias("after"))

    return F.transform(F.slice(levels, F.lit(1), height), step)


def _proof(node: Column, at: Column) -> Column:
    """A node of a subtree with its proof: up to the subtree's top, then on as the top's own."""
    steps = F.concat(_steps(at, F.col("levels"), F.col("between")), F.col("rest"))
    return F.struct(*[node[c].alias(c) for c in ("place", "digest", "document")], steps.alias("steps"))


def _subtrees(nodes: DataFrame, below: int) -> DataFrame:
    """Each written node (``tree, above``) with its ``nodes`` on the written level ``below`` and the ``levels`` built between them."""
    above = F.shiftright("place", STORED_LEVELS).alias("above")
    ordered = F.array_sort(F.collect_list(F.struct("place", "digest", "document")), lambda a, b: (a["place"] - b["place"]).cast("int"))
    groups = nodes.groupBy("tree", above).agg(ordered.alias("nodes"), F.first("height").alias("height"))
    between = F.least(F.lit(STORED_LEVELS), F.greatest(F.lit(0), F.col("height") - below))
    return groups.withColumn("between", between).withColumn("levels", _levels(F.col("nodes.digest"), F.col("between")))


class Forest:
    """Trees over ``tree, place, digest, document``, of which every ``STORED_LEVELS``-th level is written.

    ``place`` counts from 0 in each tree; ``document`` comes back with the proof of its leaf.
    No task holds more than one subtree between two written levels.
    """

    def __init__(self, leaves: DataFrame, name: str):
        size = F.count("*")
        heights = leaves.groupBy("tree").agg(F.when(size > 1, F.length(F.bin(size - 1))).otherwise(0).alias("height"))
        self.levels = [stored(join_stored(leaves, stored(heights, f"{name}-heights"), "tree"), f"{name}-level")]
        highest = self.levels[0].agg(F.max("height")).first()[0] or 0
        for below in range(0, highest, STORED_LEVELS):
            top = F.get(F.element_at("levels", -1), F.lit(0)).alias("digest")
            nodes = _subtrees(self.levels[-1].withColumn("document", F.lit(0)), below)
            self.levels.append(stored(nodes.select("tree", F.col("above").alias("place"), top, F.lit(0).alias("document"), "height"), f"{name}-level"))

    def tops(self) -> DataFrame:
        """``tree, digest`` of the top of each tree."""
        return self.levels[-1].select("tree", "digest")

    def proofs(self, rest: DataFrame) -> DataFrame:
        """``tree, place, digest, document, steps`` of all leaves; ``rest`` (tree, steps) leads on from the tops."""
        found = self.levels[-1].select("tree", "place", "digest", "document").join(rest, "tree")
        for k in reversed(range(len(self.levels) - 1)):
            further = found.select("tree", F.col("place").alias("above"), F.col("steps").alias("rest"))
            below = _subtrees(self.levels[k], k * STORED_LEVELS).join(further, ["tree", "above"])
            found = below.select("tree", F.inline(F.transform("nodes", _proof)))
        return found


def manifest(docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``document, leaf, subroot, root, steps`` for every row; ``steps`` proves the leaf against the root.

    ``document`` holds the columns that ``keep`` names; only ``LEAF_COLUMNS`` take part in the digests.
    Rows without a ``doc_id`` come first in their tree, rows with the same one are ordered by
    their digests, and those without a language are a tree of their own. A text of any
    length is hashed in place and never moved. An empty table gives an empty result.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit("")).alias("tree")  # null comes first
    kept = F.struct(*[F.col(f"`{c}`") for c in keep]).alias("document")
    leaves = docs.select(tree, F.col("doc_id").alias("id"), leaf_digest(*[F.col(c) for c in LEAF_COLUMNS]).alias("digest"), kept)
    placed = row_ranks(leaves, [F.col("id").asc_nulls_first(), F.col("digest")], ["tree"], "rank")
    trees = Forest(placed.select("tree", (F.col("rank") - 1).alias("place"), "digest", "document"), "manifest")
    tops = row_ranks(trees.tops(), ["tree"], (), "rank").select(F.lit("").alias("tree"), (F.col("rank") - 1).alias("place"), "digest", F.col("tree").alias("document"))
    last = Forest(tops, "manifest-root")
    end = last.tops().first()
    ways = last.proofs(last.tops().select("tree", F.array().cast(STEPS).alias("steps")))
    ways = stored(ways.select(F.col("document").alias("tree"), F.col("digest").alias("subroot"), "steps"), "manifest-root-proofs")
    found = join_stored(trees.proofs(ways.select("tree", "steps")), ways.select("tree", "subroot"), "tree")
    return found.select("document", F.col("digest").alias("leaf"), "subroot", F.lit(end and end.digest).cast("string").alias("root"), "steps")


def document_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests and proofs of the whole document table, and whether each row still proves the root after some were tampered with.

    Tampering adds 1 to ``n_chars`` where 7 divides the checksum of ``doc_id``.
    """
    docs = read_table(spark, base_dir, "documents")
    changed = [F.col("n_chars") + 1 if c == "n_chars" else F.col(c) for c in LEAF_COLUMNS]
    hit = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    found = manifest(docs.withColumn("tampered", F.when(hit, leaf_digest(*changed))), ["doc_id", "tampered"])
    folded = found.withColumn("folded_root", fold(F.coalesce("document.tampered", "leaf"), F.col("steps")))
    proof = F.sha2(siblings(F.col("steps")), 256).alias("proof_sha256")
    return folded.select("document.doc_id", "leaf", "subroot", "root", proof, "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
