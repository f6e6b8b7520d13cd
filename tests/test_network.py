"""Provider pairs of busy physicians, and fraud exposure against an exact solution."""

from itertools import combinations

import numpy as np

from claimscope.plans.network import provider_pairs, settled_exposure

CLAIM = "ClaimID string, Provider string, BeneID string, AttendingPhysician string, OperatingPhysician string, OtherPhysician string"


def test_pairs_of_a_busy_physician_are_whole(spark):
    use = [(f"P{i:03}", "busy") for i in range(120)] + [("P001", "calm"), ("P002", "calm"), ("P003", "alone")]
    got = {(r.provider_a, r.provider_b): r.shared for r in provider_pairs(spark.createDataFrame(use, "Provider string, physician string"), size=7).collect()}
    want = {pair: 1 for pair in combinations([f"P{i:03}" for i in range(120)], 2)}
    want["P001", "P002"] = 2
    assert got == want


def _exact(labels, claims):
    """Exposure by solving the equations of all nodes at once."""
    weight = {}
    for _, provider, *ends in claims:
        for end in {("b", ends[0]), *(("p", e) for e in ends[1:])}:
            if end[1] is not None:
                weight[("v", provider), end] = weight.get((("v", provider), end), 0) + 1
    nodes = sorted({("v", p) for p in labels} | {n for pair in weight for n in pair})
    at = {n: i for i, n in enumerate(nodes)}
    links = np.zeros((len(nodes), len(nodes)))
    for (a, b), w in weight.items():
        links[at[a], at[b]] = links[at[b], at[a]] = w
    fraud = [p for p, label in labels.items() if label == "Yes"]
    start = np.zeros(len(nodes))
    start[[at["v", p] for p in fraud]] = 1 / max(len(fraud), 1)
    exposure = np.linalg.solve(np.eye(len(nodes)) - 0.85 * links / np.maximum(links.sum(0), 1), 0.15 * start)
    return {p: exposure[at["v", p]] for p in labels}


def _check(spark, labels, claims):
    providers = spark.createDataFrame(list(labels.items()), "Provider string, PotentialFraud string")
    got = {r.Provider: r.exposure for r in settled_exposure(providers, spark.createDataFrame(claims, CLAIM)).collect()}
    want = _exact(labels, claims)
    assert got.keys() == want.keys()
    assert all(abs(got[p] - want[p]) <= 1e-3 * want[p] for p in want)


def test_exposure_along_a_chain_and_beyond_it(spark):
    # a chain of providers, each sharing one patient with the next; the last provider shares nothing
    claims = [(f"C{i}{k}", f"P{i + k}", f"B{i}", "D1" if i == 0 else None, "D1" if i == 0 else None, None) for i in range(6) for k in (0, 1)]
    claims.append(("C9", "P9", "P0", None, None, None))
    labels = {f"P{i}": None for i in range(7)} | {"P0": "Yes", "P3": "No", "P9": None}
    _check(spark, labels, claims)


def test_no_fraud_provider_means_no_exposure(spark):
    _check(spark, {"P0": "No", "P1": None}, [("C1", "P0", "B", None, None, None), ("C2", "P1", "B", None, None, None)])
