"""Toxicity of documents, scored by a small recurrent network over overlapping windows.

Words enter by a hashed word vector and the mean of their hashed character-trigram
vectors, so spellings that were never seen still resemble known ones. A gated
recurrent unit reads each window of 32 words forwards and one backwards; attention
pools their states into one score. Windows overlap by half, and the worst window
speaks for its document.

Labels belong to documents, not to windows. Training therefore alternates: the
network is fitted to one or two windows of each labelled document, then picks the
worst window of each anew. At last the scores are calibrated on whole documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscope.llm.documents import annotate, read_table, stored
from claimscope.llm.pieces import spread
from claimscope.llm.textarrays import TextBlock, Words, byte_set, mix, span_hashes

#: Labelled documents of each class that the fit may use at most; they are collected on the driver.
MAX_PER_CLASS = 1500
#: The longest text that is fitted to, in characters; longer labelled documents are scored, not learned from.
MAX_FIT_CHARS = 50_000
WINDOW, STRIDE = 32, 16
WORD_ROWS, GRAM_ROWS, WIDTH, STATES = 1 << 14, 1 << 12, 8, 8
#: A round has ``EPOCHS`` passes over the chosen windows, more if these are few.
ROUNDS, EPOCHS, MIN_STEPS, BATCH, RATE = 3, 5, 150, 128, 0.01
TOXIC_AT = 0.3
#: All ASCII but letters and digits separates words.
SEPARATORS = byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
SCORE = [T.StructField("score", T.DoubleType())]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Windows:
    """Distinct words of some texts as rows of the vector tables, and windows as word numbers (-1: past the end)."""

    word: np.ndarray
    grams: np.ndarray
    gram_starts: np.ndarray
    index: np.ndarray
    first: np.ndarray  # first window of each text


def _word_hashes(data: np.ndarray, words: Words, step: int = 100_000) -> np.ndarray:
    """The hash of each word. Hashing takes many times the memory of the text, so it goes some words at a time."""
    found = [np.zeros(0, np.uint64)]
    for k in range(0, len(words.starts), step):
        starts, ends = words.starts[k : k + step], words.ends[k : k + step]
        found.append(span_hashes(data[starts[0] : ends[-1]], starts - starts[0], ends - starts[0], lower=True))
    return np.concatenate(found)


def windows_of(text: pa.Array) -> Windows:
    """Words and windows of each text; a text without words has no window."""
    block = TextBlock(text)
    words = Words(block, SEPARATORS)
    hashes, at, which = np.unique(_word_hashes(block.data, words), return_index=True, return_inverse=True)
    size = (words.ends - words.starts)[at]
    place = spread(words.starts[at], size)
    lower = np.where((block.data >= 65) & (block.data <= 90), block.data + 32, block.data).astype(np.uint64)
    padded = np.concatenate((lower, np.zeros(2, np.uint64)))
    starts = np.cumsum(size) - size
    before, after = padded[place - 1], padded[place + 1]
    before[starts] = 0
    after[starts + size - 1] = 0
    grams = mix(before << np.uint64(16) | padded[place] << np.uint64(8) | after) % np.uint64(GRAM_ROWS)
    n = words.counts()
    windows = np.where(n > 0, np.maximum(0, -(-(n - WINDOW) // STRIDE)) + 1, 0)
    first = np.concatenate(([0], np.cumsum(windows)))
    begin = np.repeat(words.first[:-1], windows) + (np.arange(first[-1]) - np.repeat(first[:-1], windows)) * STRIDE
    index = begin[:, None] + np.arange(WINDOW)
    past = index >= np.repeat(words.first[1:], windows)[:, None]
    index = np.where(past, -1, which[np.minimum(index, max(len(which) - 1, 0))]) if len(which) else np.zeros((0, WINDOW), np.int64)
    return Windows((hashes % np.uint64(WORD_ROWS)).astype(np.int64), grams.astype(np.int64), starts, index, first)


class Network:
    """Weights of the network, with its forward and backward pass over batches of windows."""

    def __init__(self, seed: int = 7):
        some = np.random.default_rng(seed)

        def draw(*shape: int, scale: float = 0.3) -> np.ndarray:
            return (some.standard_normal(shape) * scale).astype(np.float32)

        self.p = {"word": draw(WORD_ROWS, WIDTH, scale=0.1), "gram": draw(GRAM_ROWS, WIDTH, scale=0.1), "look": draw(2 * STATES), "out": draw(2 * STATES), "bias": np.zeros(1, np.float32)}
        for way in ("f", "b"):
            self.p |= {f"in_{way}": draw(2 * WIDTH, 3 * STATES), f"rec_{way}": draw(STATES, 3 * STATES), f"add_{way}": np.zeros(3 * STATES, np.float32)}
        self.scale, self.shift = 1.0, 0.0

    def vectors(self, w: Windows) -> np.ndarray:
        """Input vector of each distinct word."""
        if not len(w.word):
            return np.zeros((0, 2 * WIDTH), np.float32)
        count = np.diff(np.append(w.gram_starts, len(w.grams)))[:, None]
        return np.concatenate((self.p["word"][w.word], np.add.reduceat(self.p["gram"][w.grams], w.gram_starts) / count), 1).astype(np.float32)

    def _read(self, x: np.ndarray, there: np.ndarray, way: str, trace: list | None) -> np.ndarray:
        """States after each word, from projected inputs ``x`` (window, word, gates)."""
        n, steps, s = len(x), x.shape[1], STATES
        states, h, rec = np.zeros((n, steps, s), np.float32), np.zeros((n, s), np.float32), self.p[f"rec_{way}"]
        for t in range(steps) if way == "f" else reversed(range(steps)):
            u = h @ rec
            gates = _sigmoid(x[:, t, : 2 * s] + u[:, : 2 * s])
            keep, reset = gates[:, :s], gates[:, s:]
            new = np.tanh(x[:, t, 2 * s :] + reset * u[:, 2 * s :])
            if trace is not None:
                trace.append((t, h, keep, reset, new, u[:, 2 * s :]))
            h = np.where(there[:, t, None], new + keep * (h - new), h)
            states[:, t] = h
        return states

    def forward(self, vectors: np.ndarray, index: np.ndarray, traces: dict | None = None) -> np.ndarray:
        """A raw score for each window."""
        there = index >= 0
        states = np.concatenate(
            [self._read((vectors @ self.p[f"in_{way}"] + self.p[f"add_{way}"])[index], there, way, None if traces is None else traces.setdefault(way, [])) for way in ("f", "b")], 2
        )
        look = np.where(there, states @ self.p["look"], -1e9)
        share = np.exp(look - look.max(1, keepdims=True))
        share /= share.sum(1, keepdims=True)
        pooled = np.einsum("nt,nts->ns", share, states)
        if traces is not None:
            traces |= {"states": states, "share": share, "pooled": pooled}
        return pooled @ self.p["out"] + self.p["bias"][0]

    def gradients(self, w: Windows, index: np.ndarray, label: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean weighted log loss for a batch of windows."""
        used, local = np.unique(index, return_inverse=True)
        local = local.reshape(index.shape) - (used[0] < 0)
        used = used[used >= 0]
        counts = np.diff(np.append(w.gram_starts, len(w.grams)))[used]
        grams = w.grams[spread(w.gram_starts[used], counts)]
        part = Windows(w.word[used], grams, np.cumsum(counts) - counts, local, w.first)
        vectors, t = self.vectors(part), {}
        error = (_sigmoid(self.forward(vectors, local, t)) - label) * weight / len(label)
        g = {"out": t["pooled"].T @ error, "bias": error.sum(keepdims=True)}
        d_pooled = error[:, None] * self.p["out"]
        d_share = np.einsum("nts,ns->nt", t["states"], d_pooled)
        d_look = t["share"] * (d_share - (t["share"] * d_share).sum(1, keepdims=True))
        g["look"] = np.einsum("nt,nts->s", d_look, t["states"])
        d_states = t["share"][:, :, None] * d_pooled[:, None] + d_look[:, :, None] * self.p["look"]
        there, d_vectors, s = local >= 0, np.zeros_like(vectors), STATES
        for k, way in enumerate(("f", "b")):
            rec, d_h = self.p[f"rec_{way}"], np.zeros((len(index), s), np.float32)
            d_x, d_rec = np.zeros((*index.shape, 3 * s), np.float32), np.zeros_like(rec)
            for step, h, keep, reset, new, u in reversed(t[way]):
                d_h = d_h + d_states[:, step, k * s : (k + 1) * s]
                real = d_h * there[:, step, None]
                d_new = real * (1 - keep) * (1 - new**2)
                d_gates = np.concatenate((real * (h - new) * keep * (1 - keep), d_new * u * reset * (1 - reset)), 1)
                d_x[:, step] = np.concatenate((d_gates, d_new), 1)
                d_u = np.concatenate((d_gates, d_new * reset), 1)
                d_rec += h.T @ d_u
                d_h = d_h - real + real * keep + d_u @ rec.T
            flat, rows = d_x[there], local[there]
            d_in = np.zeros((len(vectors), 3 * s), np.float32)
            np.add.at(d_in, rows, flat)
            g |= {f"rec_{way}": d_rec, f"add_{way}": flat.sum(0), f"in_{way}": vectors.T @ d_in}
            d_vectors += d_in @ self.p[f"in_{way}"].T
        g["word"], g["gram"] = np.zeros_like(self.p["word"]), np.zeros_like(self.p["gram"])
        np.add.at(g["word"], part.word, d_vectors[:, :WIDTH])
        np.add.at(g["gram"], grams, np.repeat(d_vectors[:, WIDTH:] / counts[:, None], counts, 0))
        return g

    def worst(self, w: Windows) -> tuple[np.ndarray, np.ndarray]:
        """Raw score and number of the worst window of each text; texts without words get -inf and -1."""
        vectors = self.vectors(w)
        raw = np.concatenate([self.forward(vectors, w.index[k : k + 4096]) for k in range(0, len(w.index), 4096)] or [np.zeros(0)])
        score, number = np.full(len(w.first) - 1, -np.inf), np.full(len(w.first) - 1, -1)
        filled = np.flatnonzero(np.diff(w.first))
        if len(filled):
            score[filled] = np.maximum.reduceat(raw, w.first[filled])
            for k in filled:
                number[k] = w.first[k] + raw[w.first[k] : w.first[k + 1]].argmax()
        return score, number

    def score(self, text: pa.Array) -> np.ndarray:
        """Probability of each text being toxic; 0 without words."""
        raw, _ = self.worst(windows_of(text))
        return np.where(np.isfinite(raw), _sigmoid(self.scale * np.where(np.isfinite(raw), raw, 0) + self.shift), 0.0)


def _first_guess(w: Windows, label: np.ndarray) -> np.ndarray:
    """For each text the window with the word that leans most towards toxic documents."""
    toxic, clean = np.zeros(len(w.word)), np.zeros(len(w.word))
    for k, toxic_text in enumerate(label):
        used = np.unique(w.index[w.first[k] : w.first[k + 1]])
        (toxic if toxic_text else clean)[used[used >= 0]] += 1
    lean = np.log((toxic + 0.5) / (label.sum() + 1)) - np.log((clean + 0.5) / ((1 - label).sum() + 1))
    each = np.concatenate([np.where(part >= 0, lean[part], -np.inf).max(1) for part in np.array_split(w.index, len(w.index) // 4096 + 1)])
    return np.array([w.first[k] + each[w.first[k] : w.first[k + 1]].argmax() for k in range(len(label))])


def fit(texts: list[str], labels: list[int], seed: int = 7) -> Network:
    """A calibrated network for labelled texts; with one class only, every score is near that class."""
    net, some = Network(seed), np.random.default_rng(seed)
    w = windows_of(pa.array(texts, pa.string()))
    label = np.array(labels, np.float64)
    if len(label) < 2 or label.min() == label.max():
        net.scale, net.shift = 0.0, 5.0 if label.sum() else -5.0
        return net
    weight = np.where(label > 0, 0.5 / label.mean(), 0.5 / (1 - label.mean()))
    mean = {k: np.zeros_like(v) for k, v in net.p.items()}
    square, step = {k: np.zeros_like(v) for k, v in net.p.items()}, 0
    chosen = _first_guess(w, label)
    for _ in range(ROUNDS):
        clean = np.flatnonzero(label == 0)
        other = w.first[clean] + (some.random(len(clean)) * np.diff(w.first)[clean]).astype(int)
        rows, owner = np.concatenate((chosen, other)), np.concatenate((np.arange(len(label)), clean))
        parts = len(rows) // BATCH + 1
        for _ in range(max(EPOCHS, MIN_STEPS // parts)):
            for batch in np.array_split(some.permutation(len(rows)), parts):
                step += 1
                for k, g in net.gradients(w, w.index[rows[batch]], label[owner[batch]], weight[owner[batch]]).items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g * g - square[k])
                    net.p[k] -= (RATE * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
        raw, chosen = net.worst(w)
    for _ in range(2000):  # logistic calibration of whole documents
        error = _sigmoid(net.scale * raw + net.shift) - label
        net.scale -= 0.05 * float((error * raw).mean())
        net.shift -= 0.05 * float(error.mean())
    return net


def fit_on_table(docs: DataFrame, labels: DataFrame) -> Network:
    """Fit to at most ``MAX_PER_CLASS`` labelled documents of each class, picked by a hash of their ids.

    Ids are picked before any text is read, so the driver gets only the texts that it fits to.
    """
    short = docs.filter(F.length("text") <= MAX_FIT_CHARS).filter(F.col("text").rlike("[A-Za-z0-9]")).select("doc_id", "text")
    known = labels.filter("toxic is not null").select("doc_id", "toxic").join(short.select("doc_id"), "doc_id")
    picked = [known.filter(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_PER_CLASS) for c in (0, 1)]
    ids = stored(picked[0].union(picked[1]).distinct(), "labelled-sample")
    rows = short.join(F.broadcast(ids), "doc_id").collect()
    rows.sort(key=lambda r: (r.toxic, r.doc_id, r.text))
    return fit([r.text for r in rows], [int(r.toxic) for r in rows])


def score_documents(docs: DataFrame, net: Network, keep: list[str] | None = None) -> DataFrame:
    """Every input row (in ``document``) with its toxicity ``score`` from 0 to 1.

    Null, empty and wordless texts score 0. Whole texts are read, in windows.
    Repeated rows get equal scores. An empty table gives an empty result.
    """
    held = docs.sparkSession.sparkContext.broadcast(net)
    return annotate(docs, lambda text: {"score": pa.array(held.value.score(text), pa.float64())}, SCORE, keep)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside a held-out quarter of the ids."""
    docs = read_table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    net = fit_on_table(docs, read_table(spark, base_dir, "labels").filter(~held_out))
    return score_documents(docs, net, keep=["doc_id"]).select(
        "document.doc_id",
        (F.crc32(F.col("document.doc_id").cast("string").cast("binary")) % 4 == 2).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_AT).cast("int").alias("predicted"),
    )
