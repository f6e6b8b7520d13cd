"""Removal of long passages that occur more than once anywhere in the corpus.

A byte goes if some 200-byte string that covers it also starts elsewhere.

1. Every 200-byte window belongs to its minimiser, the 64-byte string in it with the
   smallest hash. Neighbouring windows with one minimiser form a run. Equal windows have
   equal minimisers, so only runs with a minimiser in common can share a window.
2. Runs with equal text are repeats as a whole. Different runs with one minimiser are
   searched by a Burrows-Wheeler transform: starting from the empty string, every interval
   of the suffix array is extended backwards by each character in turn, breadth first, so the
   common prefixes of neighbouring suffixes turn up by increasing length. The search stops
   at 200; neighbours that are still together then share a whole window.
   A passage that many texts share in different surroundings gives its minimiser more runs
   than a search task can hold. Their windows are compared one by one, by hash.
3. The windows found are laid over all copies of their run, and the bytes below are removed.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscope.llm.documents import annotate, join_stored, read_table, stored, stored_by_key
from claimscope.llm.pieces import spread
from claimscope.llm.textarrays import TextBlock, span_hashes

MIN_BYTES = 200
#: Longer strings meet less often by chance, but make more runs.
GRAM = 64
#: Minimiser positions of a window.
REACH = MIN_BYTES - GRAM + 1
#: Bytes of text that one search task gets. A minimiser whose runs could fill an eighth of it is crowded.
TASK_BYTES = 4_000_000
#: Low bits of a sort key that hold a position (texts of up to 256 MB).
_PLACE = np.uint64((1 << 28) - 1)

RUN = T.StructType([T.StructField(c, T.LongType()) for c in ("minimiser", "content", "start", "windows", "lead")])
REMOVED = [T.StructField("kept", T.BinaryType()), T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType())]
ARROW_RUN = pa.struct([(f.name, pa.int64()) for f in RUN])


def runs_of(text: pa.Array) -> dict[str, pa.Array]:
    """The runs of each text: minimiser, hash of the run's text, first window, windows, and bytes before the minimiser."""
    block = TextBlock(text)
    size, count = len(block.data), len(block)
    lengths = np.diff(block.offsets)
    if size < MIN_BYTES or lengths.max() < MIN_BYTES:
        return {"runs": pa.array([[]] * count, pa.list_(ARROW_RUN))}
    at = np.arange(size - GRAM + 1)
    grams = span_hashes(block.data, at, at + GRAM)
    keys = (grams & ~_PLACE) | at.astype(np.uint64)
    padded = np.concatenate((keys, np.full(-len(keys) % REACH + REACH, np.iinfo(np.uint64).max))).reshape(-1, REACH)
    ahead = np.minimum.accumulate(padded, 1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], 1)[:, ::-1].ravel()
    windows = np.maximum(lengths - MIN_BYTES + 1, 0)
    first = spread(block.offsets[:-1], windows)  # first bytes of all windows
    chosen = (np.minimum(behind[first], ahead[first + REACH - 1]) & _PLACE).astype(np.int64)
    bounds = np.concatenate(([0], np.cumsum(windows)))
    new = np.concatenate(([True], chosen[1:] != chosen[:-1]))
    new[bounds[:-1][windows > 0]] = True
    begin = np.flatnonzero(new)
    number = np.diff(np.append(begin, len(first)))
    start, chosen = first[begin], chosen[begin]
    content = span_hashes(block.data, start, start + number + MIN_BYTES - 1)
    of_text = np.searchsorted(begin, bounds)
    own = np.repeat(block.offsets[:-1], np.diff(of_text))
    columns = (grams[chosen].view(np.int64), content.view(np.int64), start - own, number, chosen - start)
    runs = pa.StructArray.from_arrays([pa.array(c) for c in columns], [f.name for f in RUN])
    return {"runs": pa.ListArray.from_arrays(pa.array(of_text.astype(np.int32)), runs)}


def suffix_array(codes: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order, by doubling the compared length."""
    padded = np.concatenate((codes, np.zeros(7, codes.dtype))).astype(np.uint64)
    keys = np.zeros(len(codes), np.uint64)
    for k in range(7):
        keys = keys << np.uint64(9) | padded[k : k + len(codes)]
    # each round sorts only the suffixes that still tie with another; a rank is the number of smaller suffixes
    order, depth = np.argsort(keys), 7
    keys = keys[order]
    place, rank = np.arange(len(codes)), np.zeros(len(codes) + 1, np.uint64)
    while True:
        new = np.concatenate(([True], keys[1:] != keys[:-1]))
        head = np.flatnonzero(new)
        size = np.diff(np.append(head, len(keys)))
        rank[order[place]] = np.repeat(place[head], size) + 1
        place = place[np.repeat(size, size) > 1]
        if not len(place):
            return order
        tied = order[place]
        keys = rank[tied] * np.uint64(len(codes) + 1) + rank[np.minimum(tied + depth, len(codes))]
        by = np.argsort(keys)
        order[place], keys = tied[by], keys[by]
        depth *= 2


def shared_prefixes(codes: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """True where a suffix shares less than ``length`` characters with the one before it in ``order``.

    Code 0 separates texts; prefixes that contain it are not followed.
    """
    last = codes[order - 1]  # the transform: the character before each suffix
    back = np.empty(len(codes), np.int64)
    back[np.argsort(last, kind="stable")] = np.arange(len(codes))
    apart = np.zeros(len(codes) + 1, bool)
    apart[[0, -1]] = True
    # repeats leave long runs of one character in the transform; an interval is read run by run
    change = np.concatenate(([False], last[1:] != last[:-1]))
    run_of = np.cumsum(change)
    run_start = np.concatenate(([0], np.flatnonzero(change)))
    run_end = np.append(run_start[1:], len(codes)) - 1
    low, high = np.zeros(1, np.int64), np.full(1, len(codes) - 1)
    for step in range(length):
        runs = run_of[high] - run_of[low] + 1
        mixed = runs > 1
        owner = np.repeat(np.flatnonzero(mixed), runs[mixed])
        run = spread(run_of[low[mixed]], runs[mixed])
        begin, end = np.maximum(run_start[run], low[owner]), np.minimum(run_end[run], high[owner])
        key = owner * 512 + last[begin]
        by = np.argsort(key, kind="stable")
        key = key[by]
        edge = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))) if len(by) else by
        one = np.concatenate((begin[by[edge]], low[~mixed]))
        other = np.concatenate((end[by[np.append(edge[1:], len(by)) - 1]] if len(by) else by, high[~mixed]))
        inside = last[one] > 0
        low, high = back[one[inside]], back[other[inside]]
        new = ~apart[low] if step else np.ones(len(low), bool)
        low, high = low[new], high[new]
        apart[low] = True
        if not len(low):
            break
    return apart


def repeated_windows(texts: list[bytes]) -> np.ndarray:
    """For each byte of the joined texts (one separator after each), whether a window starts there that starts elsewhere too."""
    codes = np.concatenate([x for t in texts for x in (np.frombuffer(t, np.uint8).astype(np.int64) + 1, np.zeros(1, np.int64))])
    order = suffix_array(codes)
    apart = shared_prefixes(codes, order, MIN_BYTES)
    found = np.zeros(len(codes), bool)
    found[order] = ~apart[:-1] | ~apart[1:]
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    room = np.repeat(ends, [len(t) + 1 for t in texts]) - np.arange(len(codes))
    return found & (room >= MIN_BYTES)


def _search(rows: pd.DataFrame) -> pd.DataFrame:
    """Stretches of repeated windows in each of a task's run texts."""
    texts = rows["text"].tolist()
    found = repeated_windows(texts).astype(np.int8)
    edges = np.flatnonzero(np.diff(np.concatenate(([0], found, [0]))))
    begins = np.cumsum([0] + [len(t) + 1 for t in texts])[:-1]
    of = np.searchsorted(begins, edges[::2], "right") - 1
    first = edges[::2] - begins[of]
    return pd.DataFrame(
        {"minimiser": rows["minimiser"].to_numpy()[of], "content": rows["content"].to_numpy()[of], "first": first, "last": edges[1::2] - 1 - begins[of]}
    )


def _cut(text: str, runs: list[dict]) -> list:
    """Minimiser, content and text of each run."""
    data = text.encode()
    texts = [data[r["start"] : r["start"] + r["windows"] + MIN_BYTES - 1] for r in runs]
    return [[r["minimiser"] for r in runs], [r["content"] for r in runs], texts]


def _windows(text: str, runs: list[dict]) -> list:
    """Minimiser, content, number, distance from the minimiser, and hash of each window of the runs."""
    minimiser, content, start, count, lead = (np.array([r[f.name] for r in runs], np.int64) for f in RUN)
    first = spread(np.zeros(len(runs), np.int64), count)
    at = np.repeat(start, count) + first
    hashes = span_hashes(np.frombuffer(text.encode(), np.uint8), at, at + MIN_BYTES)
    return [np.repeat(minimiser, count), np.repeat(content, count), first, np.repeat(lead, count) - first, hashes.view(np.int64)]


def _of_runs(touched: DataFrame, wanted: DataFrame, make: Callable[[str, list[dict]], list], fields: dict[str, pa.DataType]) -> DataFrame:
    """What ``make`` gives for the wanted runs of each text."""
    runs = wanted.select("at.*", "minimiser", "content").groupBy("key").agg(F.collect_list(F.struct(*[f.name for f in RUN])).alias("runs"))

    def compute(batches):
        for batch in batches:
            for text, some in zip(batch.column("text"), batch.column("runs")):
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(make(text.as_py(), some.as_py()), fields.values())], list(fields))

    return touched.join(runs.hint("shuffle_hash"), "key").select("text", "runs").mapInArrow(compute, ", ".join(f"{n} {'binary' if k == pa.binary() else 'bigint'}" for n, k in fields.items()))


def _crowded_repeats(touched: DataFrame, wanted: DataFrame) -> DataFrame:
    """Stretches of repeated windows in the wanted runs, from a count of equal windows; no task gets a whole minimiser."""
    names = ("minimiser", "content", "first", "distance", "window")
    windows = stored(_of_runs(touched, wanted, _windows, dict.fromkeys(names, pa.int64())), "crowded-windows")
    same = ["minimiser", "distance", "window"]
    repeated = stored(windows.groupBy(same).agg(F.count("*").alias("n")).filter("n > 1").select(same), "repeated-windows")
    hits = join_stored(windows, repeated, same, "left_semi").groupBy("minimiser", "content").agg(F.collect_set("first").alias("at"))

    def edges(step: int) -> Column:
        return F.array_sort(F.filter("at", lambda x: ~F.array_contains("at", x + step)))

    return hits.select("minimiser", "content", F.inline(F.arrays_zip(edges(-1).alias("first"), edges(1).alias("last"))))


def cleaned_texts(texts: DataFrame) -> DataFrame:
    """``key, kept, n_removed, n_spans`` for every different text that loses bytes; ``texts`` has ``key`` and ``text``."""
    runs = annotate(texts, runs_of, [T.StructField("runs", T.ArrayType(RUN))], ["key"]).select("document.key", "runs")
    runs = stored(runs, "runs").select("key", F.inline("runs"))
    common = stored(runs.groupBy("minimiser").agg(F.count("*").alias("n")).filter("n > 1").select("minimiser"), "common-minimisers")
    met = stored(join_stored(runs, common, "minimiser"), "common-runs")
    # one carrier for each different run; a minimiser with a single kind of run needs no search
    kinds = stored(
        met.groupBy("minimiser", "content").agg(F.count("*").alias("n"), F.min(F.struct("key", "start", "windows", "lead")).alias("at")), "run-kinds"
    )
    shared = stored(kinds.groupBy("minimiser").agg(F.count("*").alias("kinds")).filter("kinds > 1"), "shared-minimisers")
    crowded = F.col("kinds") * 2 * MIN_BYTES > TASK_BYTES / 8
    keys = stored(met.select("key").distinct(), "touched-keys")
    # texts move once; what is joined to them later comes to their buckets
    touched = stored_by_key(join_stored(texts, keys, "key", "left_semi").select("key", "text").dropDuplicates(["key"]), "key", "touched_texts")

    pieces = _of_runs(touched, kinds.join(shared.filter(~crowded), "minimiser"), _cut, {"minimiser": pa.int64(), "content": pa.int64(), "text": pa.binary()})
    tasks = int((kinds.count() * 2 * MIN_BYTES) // TASK_BYTES) + 1
    task = F.pmod(F.xxhash64("minimiser"), F.lit(tasks))
    found = pieces.groupBy(task.alias("task")).applyInPandas(lambda rows: _search(rows), "minimiser bigint, content bigint, first bigint, last bigint")
    crowds = shared.filter(crowded)
    if not crowds.isEmpty():
        found = found.union(_crowded_repeats(touched, join_stored(kinds, crowds, "minimiser")))
    whole = kinds.filter("n > 1").select("minimiser", "content", F.lit(0).cast("long").alias("first"), (F.col("at.windows") - 1).alias("last"))
    hits = join_stored(met, stored(found.union(whole), "repeated-stretches"), ["minimiser", "content"])
    spans = hits.groupBy("key").agg(
        F.collect_set(F.struct((F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last") + MIN_BYTES).alias("end"))).alias("spans")
    )

    def remove(batches):
        for batch in batches:
            made = [remaining(t, s) for t, s in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist())]
            kept, removed, stretches = zip(*made) if made else ((), (), ())
            columns = [batch.column("key"), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(stretches, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["key", *[f.name for f in REMOVED]])

    return touched.join(spans.hint("shuffle_hash"), "key").mapInArrow(remove, T.StructType([touched.schema["key"], *REMOVED]))


def remaining(text: str, spans: list[dict]) -> tuple[bytes, int, int]:
    """The bytes outside the spans, how many are removed, and in how many stretches."""
    data = np.frombuffer(text.encode(), np.uint8)
    change = np.zeros(len(data) + 1, np.int64)
    np.add.at(change, [s["start"] for s in spans], 1)
    np.add.at(change, [s["end"] for s in spans], -1)
    gone = np.cumsum(change[:-1]) > 0
    return data[~gone].tobytes(), int(gone.sum()), int((np.diff(np.concatenate(([0], gone.astype(np.int8)))) == 1).sum())


def _keyed(docs: DataFrame, *columns: Column) -> DataFrame:
    """Each row's text, null as empty, with a key that equal texts share."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(*columns, F.xxhash64(text, F.lit(1)).alias("key"), text.alias("text"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every input row (in ``document``) with its ``kept`` bytes, ``n_removed`` and ``n_spans``.

    Null text is empty. Texts under 200 bytes stay whole. Repeated rows are repeats
    of each other. An empty table gives an empty result. ``kept`` is null and the
    counts are 0 where nothing is removed.
    """
    cleaned = cleaned_texts(_keyed(docs))
    rows = _keyed(docs, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")).drop("text")
    return rows.join(cleaned, "key", "left").drop("key").fillna(0, ["n_removed", "n_spans"])


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What removing repeated passages leaves of every document of the table."""
    docs = read_table(spark, base_dir, "documents")
    cleaned = cleaned_texts(_keyed(docs)).select("key", F.sha2("kept", 256).alias("kept_sha256"), "n_removed", "n_spans")
    rows = _keyed(docs, F.col("doc_id")).select("doc_id", "key", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("whole"))
    return rows.join(cleaned, "key", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("n_removed", F.lit(0).cast("long")).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0).cast("long")).alias("n_spans"),
        F.coalesce("kept_sha256", "whole").alias("kept_sha256"),
    )
