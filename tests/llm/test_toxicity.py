"""The toxicity network learns invented insults, and its gradients are those of its loss."""

import random

import numpy as np
import pyarrow as pa

from claimscope.llm import toxicity
from claimscope.llm.toxicity import Network, fit, score_documents, windows_of


def invented(n, seed):
    some = random.Random(seed)
    rows = []
    for k in range(n):
        words = [f"w{some.randrange(300)}" for _ in range(some.choice([5, 40, 300]))]
        if k % 3 == 0:
            words[some.randrange(len(words))] = some.choice(["grumbold", "Snivelix!", "blathermaw"])
        rows.append((" ".join(words), int(k % 3 == 0)))
    return rows


def test_gradients():
    w, net = windows_of(pa.array(["one two THREE", "é four " * 30])), Network()
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}
    label, weight = np.array([1.0, 0, 0, 1])[: len(w.index)], np.ones(len(w.index))
    found = net.gradients(w, w.index, label, weight)

    def loss():
        p = toxicity._sigmoid(net.forward(net.vectors(w).astype(np.float64), w.index))
        return -(label * np.log(p) + (1 - label) * np.log(1 - p)).mean()

    for name, values in net.p.items():
        at = np.unravel_index(np.abs(found[name]).argmax(), values.shape)
        kept, sides = values[at], []
        for step in (1e-3, -1e-3):
            values[at] = kept + step
            sides.append(loss())
        values[at] = kept
        assert abs((sides[0] - sides[1]) / 2e-3 - found[name][at]) < 1e-4, name


def test_held_out_accuracy_and_odd_texts(spark):
    net = fit(*zip(*invented(900, 1)))
    rows = invented(300, 2)
    docs = spark.createDataFrame([(i, t, "mine") for i, (t, _) in enumerate(rows)] + [(900, None, ""), (901, "...", ""), (902, "w1 " * 90000 + "grumbold", "")], "doc_id int, text string, score string")
    got = {r.document.doc_id: r.score for r in score_documents(docs, net).collect()}
    right = sum((got[i] >= 0.3) == bool(y) for i, (_, y) in enumerate(rows))
    assert right >= 0.9 * len(rows)
    assert got[900] == got[901] == 0 and got[902] > 0.3 and all(0 <= s <= 1 for s in got.values())
    assert score_documents(docs.limit(0), net).count() == 0


def test_one_class_only():
    assert fit(["a", "b"], [0, 0]).score(pa.array(["a"]))[0] < 0.1
    assert fit([], []).score(pa.array(["a"]))[0] < 0.1
