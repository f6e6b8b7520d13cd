"""Merkle digests and proofs against trees that are built level by level."""

import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from claimscope.llm import manifest as mf


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(leaves):
    """Top of a tree and, for each leaf, its siblings level by level as (before, after)."""
    proofs, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for proof, k in zip(proofs, at):
            run = level[k - k % 2 : k - k % 2 + 2]
            proof.append(("".join(run[: k % 2]), "".join(run[k % 2 + 1 :])))
        at, level = [k // 2 for k in at], [digest(*level[k : k + 2]) for k in range(0, len(level), 2)]
    return level[0], proofs


def plain(rows):
    """All columns of ``document_manifest`` for rows of doc_id, source, lang, n_chars and text."""
    langs = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    members = {v: sorted((r for r in rows if r[2] == v), key=lambda r: (r[0] is not None, r[0] or 0, plain_leaf(*r))) for v in langs}
    trees = {v: plain_tree([plain_leaf(*r) for r in members[v]]) for v in langs}
    root, further = plain_tree([trees[v][0] for v in langs])
    out = []
    for v, rest in zip(langs, further):
        for r, proof in zip(members[v], trees[v][1]):
            steps, hit = proof + rest, r[0] is not None and zlib.crc32(str(r[0]).encode()) % 7 == 0
            folded = plain_leaf(*r[:3], r[3] + 1 if hit and r[3] is not None else r[3], r[4])
            for before, after in steps:
                folded = digest(before, folded, after)
            out.append((r[0], plain_leaf(*r), trees[v][0], root, digest(*[b + a for b, a in steps]), folded, folded == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("levels", [10, 2])
def test_table(spark, small_dir, monkeypatch, levels):
    monkeypatch.setattr(mf, "STORED_LEVELS", levels)
    rows = [tuple(r[c] for c in mf.LEAF_COLUMNS) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    got = sorted(map(tuple, mf.document_manifest(spark, small_dir).collect()), key=str)
    assert got == plain(rows) and {r[-1] for r in got} == {True, False}


ODD = [(1, "a", None, None, None), (2, None, "", 3, "é\n"), (2, None, "", 3, "é\n"), (2, None, "", 4, ""), (None, "", "en", 1, "x"), (7, "s", "de", 5, "y"), (-7, "s", "de", 5, "y"), (9, "s", "de", 5, "y")]


@pytest.mark.parametrize("n", [0, 1, 8])
def test_odd_rows(spark, n):
    docs = spark.createDataFrame([(*r, "extra") for r in ODD[:n]], "doc_id bigint, source string, lang string, n_chars int, text string, tree string")
    found = mf.manifest(docs, ["doc_id", "tree"])
    rows = found.select("document.doc_id", "leaf", "subroot", "root", F.sha2(mf.siblings(F.col("steps")), 256), mf.fold(F.col("leaf"), F.col("steps"))).collect()
    assert sorted((tuple(r)[:5] for r in rows), key=str) == (sorted((r[:5] for r in plain(ODD[:n])), key=str) if n else [])
    assert all(r[5] == r.root for r in rows)
