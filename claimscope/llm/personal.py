"""Removal of personal data, and of the words around it that give it away.

E-mail, IP and card numbers and phone numbers are found by pattern. Hiding them is
not enough where the words next to them appear nowhere else: whoever knows the
corpus can tell who is meant. So the corpus is counted. For an identifier ``e`` and
a word ``t`` that stands near it, the disclosure of ``t`` is the pointwise mutual
information of the two over the information of ``e`` itself:

    log2(n(e, t) * N / (n(e) * n(t))) / log2(N / n(e))

with document counts ``n`` and ``N`` documents in all. It is 1 if the word never
occurs without the identifier near it, also where both occur only once: most
identifiers do, and a single mention is enough to tell who is meant. Words above a
first threshold are generalised to a class, words above a second one removed.

All of it is DataFrame work; nothing runs in Python workers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.llm.documents import join_stored, read_table, stored

#: Patterns by kind, in reporting order. Possessive quantifiers and the anchors before a
#: run of word characters keep the search linear; they change no match.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = tuple(PATTERNS)
TERM = r"[\p{L}\p{N}]{3,}+"

#: Characters on each side of an identifier in which words count as near.
NEAR_CHARS = 60
GENERALISE_AT = 0.8
REMOVE_AT = 0.95

SPAN = "struct<kind:string,start:bigint,end:bigint,value:string>"
_BLOCK = 512


def _long(value: int) -> Column:
    return F.lit(value).cast("long")


def running_total(lengths: Column) -> Column:
    """Running totals of an array of integers, in blocks so that long arrays stay cheap."""

    def cumulate(values: Column, of=lambda x: x) -> Column:
        return F.aggregate(values, F.array(_long(0)), lambda s, x: F.concat(s, F.array(F.element_at(s, -1) + of(x))))

    count = F.ceil(F.size(lengths) / _BLOCK).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), count - 1), lambda i: cumulate(F.slice(lengths, i * _BLOCK + 1, _BLOCK)))
    before = cumulate(blocks, lambda b: F.element_at(b, -1))
    joined = F.transform(
        F.arrays_zip(blocks.alias("block"), before.alias("before")),
        lambda z: F.transform(F.slice(z["block"], 2, _BLOCK), lambda x: x + z["before"]),
    )
    return F.flatten(F.filter(joined, lambda b: b.isNotNull()))


def with_matches(df: DataFrame, text: str, pattern: str, name: str, kind: str) -> DataFrame:
    """Column ``name``: all leftmost matches of a pattern with their code-point spans."""
    found, between, ends = f"{name}_found", f"{name}_between", f"{name}_ends"
    has = F.col(text).rlike(pattern)
    df = df.withColumn(found, F.when(has, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))))
    df = df.withColumn(between, F.when(F.col(found).isNotNull(), F.split(text, pattern, -1)))
    lengths = F.zip_with(F.slice(between, 1, F.size(found)), found, lambda b, m: (F.length(b) + F.length(m)).cast("long"))
    df = df.withColumn(ends, F.when(F.col(found).isNotNull(), running_total(lengths)))
    span = F.zip_with(
        found, ends, lambda m, e: F.struct(F.lit(kind).alias("kind"), (e - F.length(m)).alias("start"), e.alias("end"), m.alias("value"))
    )
    return df.withColumn(name, F.coalesce(span, F.array().cast(f"array<{SPAN}>"))).drop(found, between, ends)


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: F.coalesce(p.try_cast("int") <= 255, F.lit(False)))
    if kind == "card":
        return F.length(digits).between(13, 19) & F.when(F.length(digits).between(13, 19), F.call_function("luhn_check", digits)).otherwise(F.lit(False))
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def find_identifiers(rows: DataFrame, text: str = "text") -> DataFrame:
    """Column ``identifiers``: kind, span and value of personal data, by kind, then start."""
    for kind, pattern in PATTERNS.items():
        rows = with_matches(rows, text, pattern, f"found_{kind}", kind)
    valid = [F.filter(f"found_{k}", lambda s: _valid(k, s["value"])) for k in KINDS]
    return rows.withColumn("identifiers", F.concat(*valid)).drop(*[f"found_{k}" for k in KINDS])


def _surrounded(text: str) -> Column:
    """Each identifier with the text around it and where that begins."""

    def around(s: Column) -> Column:
        begin = F.greatest(s["start"] - NEAR_CHARS, _long(0))
        size = s["end"] + NEAR_CHARS - begin
        return F.struct(s["kind"], s["start"], s["end"], s["value"], begin.alias("begin"), F.substring(F.col(text), (begin + 1).cast("int"), size.cast("int")).alias("around"))

    return F.transform("identifiers", around)


def revealing_terms(rows: DataFrame, words: DataFrame) -> DataFrame:
    """Spans of words near identifiers that disclose them: ``row, start, end, value, disclosure``.

    ``rows`` has ``row`` and ``identifiers`` with their surroundings; ``words`` has the text of all documents.
    """
    near = rows.select("row", F.explode("identifiers").alias("id")).select(
        "row", F.concat_ws(":", "id.kind", "id.value").alias("entity"), "id.start", "id.end", "id.begin", "id.around"
    )
    near = with_matches(near, "around", TERM, "terms", "term").select("row", "entity", "start", "end", "begin", F.explode("terms").alias("term"))
    # whole words only: not those that the window cuts, nor the identifier itself
    first, last = F.col("begin") + F.col("term.start"), F.col("begin") + F.col("term.end")
    near = near.select("row", "entity", F.lower("term.value").alias("term"), "term.value", first.alias("first"), last.alias("last"), "start", "end", "begin")
    near = near.filter(f"(last <= start or first >= end) and (first > begin or begin = 0) and last < end + {NEAR_CHARS}")
    near = stored(near.select("row", "entity", "term", "value", F.col("first").alias("start"), F.col("last").alias("end")), "near-terms")
    together = stored(near.groupBy("entity", "term").agg(F.countDistinct("row").alias("n_both")), "near-pairs")
    entities = rows.select("row", F.explode("identifiers").alias("id")).groupBy(F.concat_ws(":", "id.kind", "id.value").alias("entity")).agg(F.countDistinct("row").alias("n_entity"))
    terms = words.select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0)))).alias("term"))
    # counted before the join, which then meets each word once and not once a document
    counts = terms.groupBy("term").agg(F.count("*").alias("n_term")).join(together.select("term").distinct(), "term")
    total = float(max(rows.count(), 2))
    rated = join_stored(join_stored(together, stored(counts, "near-words"), "term"), stored(entities, "entities"), "entity")
    information = F.log2(F.lit(total) / F.col("n_entity"))
    shared = F.log2(F.col("n_both") * total / (F.col("n_entity").cast("double") * F.greatest("n_term", "n_both")))
    rated = rated.select("entity", "term", F.when(information > 0, shared / information).otherwise(0.0).alias("disclosure"))
    flagged = stored(rated.filter(F.col("disclosure") >= GENERALISE_AT), "revealing-terms")
    return join_stored(near, flagged, ["entity", "term"]).groupBy("row", "start", "end", "value").agg(F.max("disclosure").alias("disclosure"))


def find_personal_data(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every input row (in ``document``) with ``identifiers`` and ``terms``, the words that disclose them.

    Null text has neither. Repeated rows are repeated in the result and count as
    documents each. An empty table gives an empty result. Texts of any length are
    read whole.
    """
    columns = docs.columns if keep is None else keep
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("document"), F.col("text").cast("string").alias("text"))
    rows = find_identifiers(rows).select("document", _surrounded("text").alias("identifiers"), F.monotonically_increasing_id().alias("row"))
    rows = stored(rows, "identifiers")
    spans = revealing_terms(rows, docs.select(F.col("text").cast("string").alias("text")))
    terms = stored(spans.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "end", "value", "disclosure"))).alias("terms")), "terms-by-row")
    none = F.array().cast("array<struct<start:bigint,end:bigint,value:string,disclosure:double>>")
    # only texts with identifiers can have such words, so no others are moved
    some = F.size("identifiers") > 0
    found = rows.filter(some).join(terms, "row", "left").unionByName(rows.filter(~some).withColumn("terms", none))
    return found.select(
        "document",
        F.transform("identifiers", lambda s: F.struct(s["kind"], s["start"], s["end"], s["value"])).alias("identifiers"),
        F.coalesce("terms", none).alias("terms"),
    )


def sanitised_text(text: Column, identifiers: Column, terms: Column) -> Column:
    """The text with identifiers replaced by their kind and revealing words generalised or removed."""
    hide = F.transform(identifiers, lambda s: F.struct(s["start"], s["end"], F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")).alias("put")))

    def blur(t: Column) -> Column:
        kind = F.when(t["value"].rlike(r"\p{N}"), F.lit("[NUMBER]")).otherwise(F.lit("[WORD]"))
        return F.struct(t["start"], t["end"], F.when(t["disclosure"] >= REMOVE_AT, F.lit("")).otherwise(kind).alias("put"))

    changes = F.array_sort(F.concat(hide, F.transform(terms, blur)))
    start = F.struct(_long(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def replace(state: Column, c: Column) -> Column:
        gap = F.substring(text, (state["at"] + 1).cast("int"), (c["start"] - state["at"]).cast("int"))
        parts = F.when(c["start"] >= state["at"], F.concat(state["parts"], F.array(gap, c["put"]))).otherwise(state["parts"])
        return F.struct(F.greatest(state["at"], c["end"]).alias("at"), parts.alias("parts"))

    def finish(state: Column) -> Column:
        return F.concat(F.array_join(state["parts"], ""), F.substring(text, (state["at"] + 1).cast("int"), F.length(text)))

    return F.when(F.size(changes) > 0, F.aggregate(changes, start, replace, finish)).otherwise(text)


def sanitise(docs: DataFrame) -> DataFrame:
    """The documents with their columns as they came and sanitised text."""
    found = find_personal_data(docs).select("document", sanitised_text(F.col("document.text"), F.col("identifiers"), F.col("terms")).alias("clean"))
    return found.select(*[F.col("clean").alias("text") if c == "text" else F.col(f"document.`{c}`") for c in docs.columns])


def document_identifiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data of every document of the table: counts, digest and spans."""
    found = find_personal_data(read_table(spark, base_dir, "documents"), keep=["doc_id"])

    def listed(spans: Column, kind=lambda s: s["kind"]) -> Column:
        return F.transform(spans, lambda s: F.concat_ws(":", kind(s), s["start"].cast("string"), s["end"].cast("string")))

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("identifiers", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = listed(F.col("identifiers"))
    return found.select(
        "document.doc_id",
        *[of_kind(k) for k in KINDS],
        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
        F.array_join(F.concat(base, listed(F.col("terms"), lambda _: F.lit("term"))), ",").alias("spans"),
    )
