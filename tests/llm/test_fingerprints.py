"""SimHash fingerprints and their groups against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest
import xxhash

from claimscope.llm import fingerprints as fp


def plain_print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(" ".join(p).encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    group = {i: i for i in range(len(prints))}
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 2 and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    return [group[i] for i in range(len(prints))]


def crowd(n, seed=1):
    """Fingerprints around a few centres, so that many are close to others."""
    some = random.Random(seed)
    centres, out = [some.getrandbits(64) for _ in range(n // 30)], set()
    while len(out) < n:
        point = some.choice(centres) if some.random() < 0.6 else some.getrandbits(64)
        for _ in range(some.randrange(6)):
            point ^= 1 << some.randrange(64)
        out.add(point)
    return sorted(out, key=lambda _: some.random())


def test_fingerprints(monkeypatch):
    texts = ["", " \t\n", "One", "one two", "one  TWO\x0bthree", "É é É x Y z", "a b c d e f g " * 40, "x" * 300 + " b c"]
    for size in (1 << 20, 7):
        monkeypatch.setattr(fp, "SLICE_BYTES", size)
        assert [fp.fingerprint(t.encode()) for t in texts] == [plain_print(t) for t in texts]


@pytest.mark.parametrize("cell", [500, 20])
def test_links_of_a_shard_equal_all_pairs(monkeypatch, cell):
    monkeypatch.setattr(fp, "CELL_POINTS", cell)
    points = crowd(700)
    assert fp.link_points(np.array(points, np.uint64)).tolist() == plain_groups(points)


def test_linked_points_meet_in_a_shard():
    points = np.array(crowd(3000), np.uint64)
    at, shard = fp.VantageTree(points[:400], 32).shards(points)
    assert len(set(shard)) > 5 and set(at) == set(range(len(points)))
    homes = [set() for _ in points]
    for a, s in zip(at, shard):
        homes[a].add(s)
    a, b = np.nonzero(np.bitwise_count(points[:, None] ^ points[None]) <= 2)
    assert len(a) > len(points) and all(homes[i] & homes[j] for i, j in zip(a, b))


@pytest.mark.parametrize("share", [16, 2])
def test_table(spark, small_dir, monkeypatch, share):
    monkeypatch.setattr(fp, "SAMPLE_SHARE", share)
    monkeypatch.setattr(fp, "SHARD_SAMPLE", 8)
    monkeypatch.setattr(fp, "SHARD_POINTS", 16)  # several shards
    rows = sorted((r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect())
    prints = [plain_print(t) for _, t in rows]
    wanted = {i: (f"{p:016x}", rows[g][0]) for (i, _), p, g in zip(rows, prints, plain_groups(prints))}
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in fp.document_fingerprints(spark, small_dir).collect()} == wanted


def test_odd_rows(spark):
    rows = [(3, "a b"), (3, "a b"), (None, "A b"), (None, "c"), (2, None), (1, ""), (None, "")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id bigint, text string, print int")
    got = fp.fingerprint_groups(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 1), (0, 3), (1, 1), (2, 1), (3, 3), (3, 3)]
    assert fp.fingerprint_groups(docs.limit(0)).count() == 0
