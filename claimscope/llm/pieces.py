"""SentencePiece encoding and decoding in batches of equal-length words.

The pieces of a merge-based model are a fixed table, so a text can be cut wherever
no piece reaches across two neighbouring characters. What is left between the cuts
are short words, and every distinct word is encoded once, together with all others
of its length, by a Viterbi pass over the character positions: at each position
the hashes of the substrings that end there are looked up among the sorted hashes
of the pieces, and the admissible piece is kept with a pointer back to its start.

Merge-based models do not add up scores. A piece is admissible if the merges that
built it and its predecessor would not have joined characters across their common
border first; exactly one piece is at every position. The ids are therefore those
of the SentencePiece library, which the tests check.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscope.llm.documents import annotate, read_table
from claimscope.llm.textarrays import mix

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Distinct words whose ids a Python worker remembers (about 60 bytes each), and bytes of text that it encodes at once.
REMEMBERED_WORDS, BLOCK_BYTES = 1_000_000, 1 << 20
NEVER = np.int64(1) << 62
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

ENCODED = [T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("round_trip", T.BooleanType())]


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indexes ``start .. start + count - 1`` of all runs, one run after the other."""
    before = np.cumsum(counts) - counts
    return np.arange(int(counts.sum())) + np.repeat(starts - before, counts)


def hash_text(codes: np.ndarray) -> np.ndarray:
    """Hashes of the rows of a matrix of code points."""
    powers = np.cumprod(np.full(codes.shape[1], _BASE), dtype=np.uint64)
    return mix((mix(codes.astype(np.uint64) + np.uint64(1)) * powers).sum(1, dtype=np.uint64))


@dataclass(frozen=True)
class PieceTable:
    """Symbols (characters and merged pieces) of a model as arrays; ``-1`` stands for none."""

    ids: np.ndarray  # model id of each symbol
    rank: np.ndarray  # order in which merged symbols are built; -1 for characters
    left: np.ndarray  # the two symbols joined last
    right: np.ndarray
    hashes: np.ndarray  # sorted hashes of the symbols' texts, and their symbols
    hashed: np.ndarray
    pairs: np.ndarray  # sorted keys of symbol pairs that can merge, and the rank of the result
    pair_rank: np.ndarray
    char_class: np.ndarray  # by code point; 0 for characters of no piece
    joins: np.ndarray  # joins[a, b]: some piece has class a before class b
    byte_ids: np.ndarray
    texts: np.ndarray  # bytes of all ids back to back, and where each begins
    text_starts: np.ndarray
    longest: int


def load_table(model_file: str) -> PieceTable:
    """The table of a merge-based model with byte fallback."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    plain = [i for i in range(size) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i) or model.is_unused(i))]
    id_of = {model.id_to_piece(i): i for i in plain}
    chars = sorted({c for p in id_of for c in p})
    merged = sorted((p for p in id_of if len(p) > 1), key=lambda p: (-model.get_score(id_of[p]), len(p)))
    symbol, rank, left, right = {c: k for k, c in enumerate(chars)}, [-1] * len(chars), [-1] * len(chars), [-1] * len(chars)
    scores = {s: k for k, s in enumerate(sorted({-model.get_score(id_of[p]) for p in merged}))}
    ranks = {p: scores[-model.get_score(id_of[p])] for p in merged}
    text = list(chars)

    def stays_apart(x: int, y: int, limit: int) -> bool:
        while True:
            joined = ranks.get(text[x] + text[y])
            if joined is not None and 2 * joined < limit:
                return False
            if rank[x] < 0 and rank[y] < 0:
                return True
            if rank[y] >= rank[x]:
                limit, y = 2 * rank[y] + 1, left[y]
            else:
                limit, x = 2 * rank[x], right[x]

    for p in merged:  # its last merge joined the two parts that nothing would have joined before
        for k in range(1, len(p)):
            x, y = symbol.get(p[:k]), symbol.get(p[k:])
            if x is not None and y is not None and stays_apart(x, y, 2 * ranks[p]):
                symbol[p] = len(text)
                text.append(p)
                rank.append(ranks[p])
                left.append(x)
                right.append(y)
                break
    pairs = {
        symbol[p[:k]] * len(text) + symbol[p[k:]]: 2 * ranks[p] for p in merged for k in range(1, len(p)) if p[:k] in symbol and p[k:] in symbol
    }
    keys = np.array(sorted(pairs), np.int64)
    hashes = np.array([hash_text(np.array([[ord(c) for c in t]]))[0] for t in text], np.uint64)
    order = np.argsort(hashes)
    char_class = np.zeros(0x110000, np.uint16)
    char_class[[ord(c) for c in chars]] = np.arange(1, len(chars) + 1)
    joins = np.zeros((len(chars) + 1, len(chars) + 1), bool)
    for p in merged:
        at = char_class[[ord(c) for c in p]]
        joins[at[:-1], at[1:]] = True
    byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
    value = {int(i): bytes([b]) for b, i in enumerate(byte_ids)} | {i: p.replace(SPACE, " ").encode() for p, i in id_of.items()}
    texts = [value.get(i, b"") for i in range(size)]
    return PieceTable(
        np.array([id_of.get(t, -1) for t in text], np.int32),
        np.array(rank, np.int64),
        np.array(left),
        np.array(right),
        hashes[order],
        order,
        keys,
        np.array([pairs[int(k)] for k in keys], np.int64),
        char_class,
        joins,
        byte_ids,
        np.frombuffer(b"".join(texts), np.uint8),
        np.cumsum([0] + [len(t) for t in texts]),
        max(map(len, text), default=1),
    )


class Encoder:
    """Encodes arrays of texts; remembers the words it has met."""

    def __init__(self, table: PieceTable):
        self.table = table
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.starts = np.zeros(0, np.int64)
        self.counts = np.zeros(0, np.int64)
        self.tokens = np.zeros(0, np.int32)

    def _apart(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Whether no merge would have crossed the border between neighbours ``x`` and ``y``."""
        t, ok = self.table, np.ones(len(x), bool)
        at, limit = np.arange(len(x)), np.full(len(x), NEVER)
        while len(at):
            key = x * len(t.ids) + y
            found = np.minimum(np.searchsorted(t.pairs, key), len(t.pairs) - 1)
            crossed = (t.pairs[found] == key) & (t.pair_rank[found] < limit)
            ok[at[crossed]] = False
            rx, ry = t.rank[x], t.rank[y]
            go = ~crossed & ((rx >= 0) | (ry >= 0))
            at, x, y, rx, ry = at[go], x[go], y[go], rx[go], ry[go]
            late = ry >= rx
            limit = np.where(late, 2 * ry + 1, 2 * rx)
            x, y = np.where(late, x, t.right[x]), np.where(late, t.left[y], y)
        return ok

    def _viterbi(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words of one length (rows of ``codes``) back to back, and how many each has."""
        t, (n, length) = self.table, codes.shape
        if length == 1:
            known = t.char_class[codes[:, 0]].astype(np.int64) - 1
            ids = np.where(known >= 0, t.ids[known], -1)
            parts = [[i] if i >= 0 else t.byte_ids[list(chr(c).encode("utf-8", "surrogatepass"))] for i, c in zip(ids, codes[:, 0])]
            return np.concatenate(parts).astype(np.int32), np.array([len(p) for p in parts])
        powers = np.cumprod(np.full(length, _BASE), dtype=np.uint64)
        total = np.concatenate((np.zeros((n, 1), np.uint64), np.cumsum(mix(codes.astype(np.uint64) + np.uint64(1)) * powers, 1, dtype=np.uint64)), 1)
        last, back = np.zeros((n, length + 1), np.int64), np.zeros((n, length + 1), np.int64)
        shift = np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(length, _INVERSE))), dtype=np.uint64)
        for end in range(1, length + 1):
            for size in range(1, min(end, t.longest) + 1):
                key = mix((total[:, end] - total[:, end - size]) * shift[end - size])
                found = np.minimum(np.searchsorted(t.hashes, key), len(t.hashes) - 1)
                rows = np.flatnonzero(t.hashes[found] == key)
                piece = t.hashed[found[rows]]
                if end > size:
                    apart = self._apart(last[rows, end - size], piece)
                    rows, piece = rows[apart], piece[apart]
                better = size > back[rows, end]
                last[rows[better], end], back[rows[better], end] = piece[better], size
        position, columns = np.full(n, length), []
        while position.any():
            columns.append(np.where(position > 0, last[np.arange(n), position], -1))
            position = position - back[np.arange(n), position]
        symbols = np.stack(columns[::-1], 1)
        return self._as_ids(symbols)

    def _as_ids(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Model ids of each row's symbols, without the gaps (-1)."""
        there = symbols >= 0
        return self.table.ids[symbols[there]], there.sum(1)

    def _learn(self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, hashes: np.ndarray) -> None:
        """Encode words and remember them; ``hashes`` is sorted."""
        begin, count, tokens = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64), [self.tokens]
        used = len(self.tokens)
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            for some in np.array_split(rows, len(rows) * int(length) // 2_000_000 + 1):
                ids, n = self._viterbi(codes[starts[some][:, None] + np.arange(length)])
                begin[some], count[some] = used + np.cumsum(n) - n, n
                used += len(ids)
                tokens.append(ids)
        at = np.searchsorted(self.known, hashes)
        self.known, self.starts, self.counts = np.insert(self.known, at, hashes), np.insert(self.starts, at, begin), np.insert(self.counts, at, count)
        self.tokens = np.concatenate(tokens)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts back to back, and where each text begins (with the end at last)."""
        marked = [SPACE + t if t else "" for t in texts]
        codes = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), np.uint32)
        bounds = np.cumsum([0] + [len(t) for t in marked])
        if not len(codes):
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        codes = np.where(codes == 32, np.uint32(ord(SPACE)), codes)
        kind = self.table.char_class[codes]
        cut = np.ones(len(codes) + 1, bool)
        cut[1:-1] = ~self.table.joins[kind[:-1], kind[1:]]
        cut[bounds] = True
        edges = np.flatnonzero(cut)
        starts, lengths = edges[:-1], np.diff(edges)
        up = np.cumprod(np.full(len(codes), _BASE), dtype=np.uint64)
        down = np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(len(codes), _INVERSE))), dtype=np.uint64)
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(codes.astype(np.uint64) + np.uint64(1)) * up, dtype=np.uint64)))
        hashes, first, which = np.unique(mix((total[edges[1:]] - total[starts]) * down[starts]), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED_WORDS:
            self.forget()
        place = np.searchsorted(self.known, hashes)
        new = np.ones(len(hashes), bool)
        inside = place < len(self.known)
        new[inside] = self.known[place[inside]] != hashes[inside]
        if new.any():
            self._learn(codes, starts[first[new]], lengths[first[new]], hashes[new])
        at = np.searchsorted(self.known, hashes)[which]
        counts = self.counts[at]
        offsets = np.concatenate(([0], np.cumsum(counts)))[np.searchsorted(starts, bounds)]
        return self.tokens[spread(self.starts[at], counts)], offsets

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The texts of the ids between consecutive offsets; bytes that are no UTF-8 become U+FFFD."""
        t = self.table
        begin, size = t.text_starts[ids], np.diff(t.text_starts)[ids]
        data = t.texts[spread(begin, size)].tobytes()
        ends = np.concatenate(([0], np.cumsum(size)))[offsets]
        return [data[a:b].decode("utf-8", "replace").removeprefix(" ") for a, b in zip(ends[:-1], ends[1:])]


def model_path(folder: str | None = None) -> str:
    """The model file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


_ENCODERS: list[Encoder] = []


def worker_encoder(table: PieceTable) -> Encoder:
    """The encoder that this Python worker keeps from task to task."""
    if not _ENCODERS or _ENCODERS[0].table is not table:
        _ENCODERS[:] = [Encoder(table)]
    return _ENCODERS[0]


def encode_documents(docs: DataFrame, model_file: str, keep: list[str] | None = None) -> DataFrame:
    """Every input row (in ``document``) with its token ``ids`` and whether they decode to its text.

    Null and empty texts have no ids. As in the library, U+2581 stands for a space,
    so a text that holds it decodes with spaces instead (``round_trip`` is false).
    The driver reads the model and sends its table (under 30 MB) to the workers.
    """
    held = docs.sparkSession.sparkContext.broadcast(load_table(model_file))

    def compute(text: pa.Array) -> dict[str, pa.Array]:
        encoder, texts = worker_encoder(held.value), text.to_pylist()
        ids, offsets = encoder.encode(texts)
        back = encoder.decode(ids, offsets)
        return {
            "ids": pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids, pa.int32())),
            "round_trip": pa.array([a == (b or "") for a, b in zip(back, texts)]),
        }

    return annotate(docs, compute, ENCODED, keep, BLOCK_BYTES)


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids of every document of the table."""
    encoded = encode_documents(read_table(spark, base_dir, "documents"), model_path(), keep=["doc_id"])
    return encoded.select("document.doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "round_trip")
