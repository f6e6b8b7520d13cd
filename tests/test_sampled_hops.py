"""Sampled expansion of a network: what each node may and must pick."""

import random
from collections import Counter

from claimscope.plans.network import graph_sampled_hops, sampled_hops


def test_picks(spark):
    some = random.Random(8)
    # Made-up network: a hub with 300 neighbours, some of which know each other.
    pairs = [("hub", f"n{i}") for i in range(300)] + [(f"n{some.randrange(300)}", f"n{some.randrange(300)}") for _ in range(400)] + [("far", "away")]
    pairs = [(a, b) for a, b in pairs if a != b]
    edges = spark.createDataFrame(pairs + pairs[:50] + [(b, a) for a, b in pairs[:20]], "src string, dst string")
    near = {}
    for a, b in pairs:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    seeds = spark.createDataFrame([("hub",), ("hub",), ("nobody",)], "node string")
    rows = sampled_hops(edges, seeds, hops=3, fanout=7).collect()
    picks, hop = {}, {"hub": 0}
    for r in sorted(rows):
        picks.setdefault(r.node, []).append(r.neighbour)
        assert r.neighbour in near[r.node] and r.degree == len(near[r.node]) and hop[r.node] == r.hop - 1
        hop.setdefault(r.neighbour, r.hop)
    assert all(len(p) == len(set(p)) == min(7, len(near[n])) for n, p in picks.items())
    assert set(picks) == {n for n, h in hop.items() if h < 3} and len(picks) > 20
    assert sorted(rows) == sorted(sampled_hops(edges.repartition(5), seeds, hops=3, fanout=7).collect())


def test_every_neighbour_is_as_likely(spark):
    edges = spark.createDataFrame([("hub", f"n{i}") for i in range(20)], "src string, dst string").cache()
    seeds = spark.createDataFrame([("hub",)], "node string")
    found = Counter(r.neighbour for seed in range(12) for r in sampled_hops(edges, seeds, 1, 10, seed).collect())
    assert len(found) == 20 and max(found.values()) < 12


def test_claims(spark, small_dir):
    found = graph_sampled_hops(spark, small_dir)
    assert found.dtypes == [("hop", "int"), ("node", "string"), ("neighbour", "string"), ("degree", "bigint")]
    assert {r.hop for r in found.collect()} == {1, 2}
