"""Quality rules for web documents, judged together with the record of their host.

Two rules reject a document on its own: under 20 words, or more than 30% of its
words inside repeated eight-word windows. Two weaker rules, too many symbols and
too many repeated lines, also hit honest pages, so they count only on hosts where
they are a habit: failures are summed by host, each host's rate is drawn towards
the rate of all hosts by a beta prior fitted to the hosts themselves, and a
document that breaks a weak rule is rejected where that shrunk rate is high.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscope.llm.documents import annotate, read_table, stored
from claimscope.llm.textarrays import TextBlock, Words, byte_set, mix, span_hashes, window_hashes

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
#: Weak rules: symbols per 100 word characters, repeated lines per 100 lines with words.
MAX_SYMBOL_PERCENT = 10
MAX_DUP_LINE_PERCENT = 30
#: A weak rule binds on hosts whose shrunk failure rate reaches this share.
HOST_RATE = 0.05
#: Documents that the prior of a host's failure rate weighs at most.
MOST_WEIGHT = 100.0
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
BREAKS = byte_set((0x0A, 0x0A))
WEAK_RULES = ("symbols", "dup_lines")

MEASURES = [T.StructField(c, T.LongType()) for c in ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")]


def _keyed(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hashes made distinct between documents."""
    owner = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    return mix(hashes + mix(owner + np.uint64(1)))


def measure(text: pa.Array) -> dict[str, pa.Array]:
    """Word, symbol, line and repetition counts of each text."""
    block = TextBlock(text)
    words = Words(block)
    # lines that hold a word, and those equal to an earlier line of their document
    lines = Words(block, BREAKS)
    filled = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    bounds = np.concatenate(([0], np.cumsum(filled)))[lines.first]
    keys = _keyed(span_hashes(block.data, lines.starts[filled], lines.ends[filled]), bounds)
    first = np.zeros(len(keys), bool)
    first[np.unique(keys, return_index=True)[1]] = True
    repeated = np.concatenate(([0], np.cumsum(~first)))[bounds]
    # words covered by windows that occur twice or more in their document
    hashes, at = window_hashes(span_hashes(block.data, words.starts, words.ends), words.first, REPEAT_WINDOW)
    keys = _keyed(hashes, at)
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    shift = np.repeat(words.first[:-1] - at[:-1], np.diff(at))
    begun = (np.arange(len(keys)) + shift)[twice]
    cover = np.bincount(begun, minlength=len(words.starts) + 1) - np.bincount(begun + REPEAT_WINDOW, minlength=len(words.starts) + 1)[: len(words.starts) + 1]
    covered = np.concatenate(([0], np.cumsum(np.cumsum(cover)[: len(words.starts)] > 0)))[words.first]
    made = {
        "n_words": words.counts(),
        "word_chars": block.per_document(words.inside & block.characters()),
        "n_symbols": block.per_document(SYMBOLS[block.data]),
        "n_lines": np.diff(bounds),
        "n_dup_lines": np.diff(repeated),
        "n_repeat_words": np.diff(covered),
    }
    return {k: pa.array(v.astype(np.int64)) for k, v in made.items()}


def _with_rules(measured: DataFrame) -> DataFrame:
    return measured.withColumns(
        {
            "base_failed": (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
            "symbols": 100 * F.col("n_symbols") > MAX_SYMBOL_PERCENT * F.col("word_chars"),
            "dup_lines": 100 * F.col("n_dup_lines") > MAX_DUP_LINE_PERCENT * F.col("n_lines"),
        }
    )


def host_rates(measured: DataFrame, host: str = "host") -> DataFrame:
    """Documents, weak-rule failures and shrunk failure rates of each host.

    The beta prior of a rule has the mean of the hosts' failure rates. Its weight, in
    documents, follows from how much more the hosts differ than chance alone would make
    them: the less, the more a host's rate is drawn to the mean. The prior never weighs more
    than ``MOST_WEIGHT`` documents, so that a host with a habit soon speaks for itself.
    """
    hosts = stored(
        measured.groupBy(host).agg(F.count("*").alias("n_docs"), *[F.count_if(r).alias(f"failed_{r}") for r in WEAK_RULES]), "hosts"
    )
    docs, failed = F.col("n_docs").cast("double"), {r: F.col(f"failed_{r}").cast("double") for r in WEAK_RULES}
    squares = [F.sum(failed[r] * failed[r] / docs).alias(r) for r in WEAK_RULES]
    total = hosts.agg(F.count("*").alias("hosts"), F.sum(docs).alias("docs"), F.sum(docs * docs).alias("sizes"), *squares, *[F.sum(failed[r]).alias(f"failed_{r}") for r in WEAK_RULES], *[F.avg(failed[r] / docs).alias(f"rate_{r}") for r in WEAK_RULES]).first()
    for r in WEAK_RULES:
        mean = total[f"failed_{r}"] / total.docs if total.docs else 0.0
        # spread of the hosts' rates, weighted by documents: what chance explains, and what real differences could add
        chance, room = mean * (1 - mean) * (total.hosts - 1), mean * (1 - mean) * (total.docs - total.sizes / total.docs - total.hosts + 1) if total.docs else 0.0
        alike = (total[r] - total.docs * mean**2 - chance) / room if room > 1e-9 else 0.0
        weight = min(max(1 / alike - 1, 1.0), MOST_WEIGHT) if alike > 0 else MOST_WEIGHT
        hosts = hosts.withColumn(f"rate_{r}", (F.col(f"failed_{r}") + (total[f"rate_{r}"] or 0.0) * weight) / (F.col("n_docs") + weight))
    return hosts


def judge(docs: DataFrame, host: str = "source", keep: list[str] | None = None) -> DataFrame:
    """Every input row (in ``document``) with its measures, ``base_failed`` and the verdict ``kept``.

    Null text counts as empty and fails for want of words. Rows without a host
    are judged together as one host. Repeated rows are judged and counted one by
    one. An empty table gives an empty result.
    """
    hosted = docs.withColumn("text", F.col("text").cast("string"))
    tallied = _with_rules(annotate(hosted.select("text", F.col(host).alias("host")), measure, MEASURES, ["host"])).select("document.host", *WEAK_RULES)
    rates = host_rates(tallied)
    strict = stored(
        rates.select(F.col("host").alias("strict_host"), *[(F.col(f"rate_{r}") >= HOST_RATE).alias(f"strict_{r}") for r in WEAK_RULES]).filter(
            " or ".join(f"strict_{r}" for r in WEAK_RULES)
        ),
        "strict-hosts",
    )
    columns = docs.columns if keep is None else list(dict.fromkeys([*keep, host]))
    rows = _with_rules(annotate(docs, measure, MEASURES, columns))
    judged = rows.join(strict, F.col(f"document.{host}").eqNullSafe(F.col("strict_host")), "left")
    broken = F.lit(False)
    for r in WEAK_RULES:
        broken = broken | (F.col(r) & F.coalesce(F.col(f"strict_{r}"), F.lit(False)))
    return judged.withColumn("kept", ~F.col("base_failed") & ~broken).drop("strict_host", *[f"strict_{r}" for r in WEAK_RULES])


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their columns as they came."""
    return judge(docs).filter("kept").select("document.*")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdict for every document of the table."""
    judged = judge(read_table(spark, base_dir, "documents"), keep=["doc_id"])
    return judged.select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", *WEAK_RULES
    )
