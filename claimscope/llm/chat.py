"""Conversations as training text, with the characters that count for the loss.

A declarative template says how a turn is marked and which roles are trained on.
A finite-state machine over the roles checks the order of the turns: its state is
the role of the turn before. Each turn gives three text segments: opening mark,
content and closing mark, each with its own loss flag. Control strings inside a
content are escaped so that they can neither open nor close a turn, and the
escape can be undone exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


@dataclass(frozen=True)
class Template:
    """Marks of a turn, the trained roles, and the roles that may follow each role (``""``: the start)."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant", "tool"),
        }
    )


CHAT = Template()


def escape(text: Column) -> Column:
    r"""Put one backslash more between ``<`` and ``|``, so that no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_turns(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """One row per turn: ``conv_id, turn, role, valid, segments`` with ``segments`` of (text, loss).

    Turns are ordered by number, and equal numbers by role and text, so repeated
    rows give repeated turns in a fixed order. A null text or role is empty; an
    empty or unknown role is never valid. Rows with a null ``conv_id`` are one
    conversation. ``valid`` is the verdict on this turn alone; every turn is
    formatted. An empty table gives an empty result.
    """
    rows = turns.select(
        "conv_id",
        "turn",
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    steps = F.create_map(*[x for state, roles in template.follows.items() for x in (F.lit(state), F.array(*[F.lit(r) for r in roles]))])
    before = F.lag("role", 1, "").over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    return rows.withColumn("before", before).select(
        "conv_id",
        "turn",
        "role",
        F.coalesce(F.array_contains(F.try_element_at(steps, F.col("before")), F.col("role")), F.lit(False)).alias("valid"),
        F.array(
            segment(F.concat(F.lit(template.opening), escape(F.col("role")), F.lit("\n")), F.lit(False)),
            segment(escape(F.col("text")), F.col("role").isin(*template.trained)),
            segment(F.lit(f"{template.closing}\n"), F.lit(False)),
        ).alias("segments"),
    )


def join_turns(formatted: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, valid, formatted`` and the trained spans ``loss``.

    ``loss`` lists code-point offsets (start, end exclusive) into ``formatted``.
    A conversation is one training text, so its turns meet in one row here.
    """
    turn = F.struct("turn", "role", F.col("segments")[1]["text"].alias("content"), "segments")
    joined = formatted.groupBy("conv_id").agg(F.every("valid").alias("valid"), F.array_sort(F.collect_list(turn)).alias("turns"))
    joined = joined.select("conv_id", "valid", F.flatten("turns.segments").alias("segments"))
    none = F.lit(0).cast("long")
    start = F.struct(none.alias("at"), F.array().cast("array<struct<start:bigint,end:bigint>>").alias("loss"))

    def advance(state: Column, s: Column) -> Column:
        end = state["at"] + F.length(s["text"])
        span = F.struct(state["at"].alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(s["loss"], F.concat(state["loss"], F.array(span))).otherwise(state["loss"]).alias("loss"))

    return joined.select(
        "conv_id", "valid", F.array_join("segments.text", "").alias("formatted"), F.aggregate("segments", start, advance)["loss"].alias("loss")
    )


def read_back(joined: DataFrame, template: Template = CHAT) -> DataFrame:
    """The turns (role, text) and the trained texts, parsed from the formatted text alone."""
    parts = F.filter(F.split(F.col("formatted"), f"\\Q{template.opening}\\E", -1), lambda _, i: i > 0)
    end = len(template.closing) + 1

    def parse(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substring(part, F.length(role) + 2, F.length(part) - F.length(role) - 1 - end)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    trained = F.transform("loss", lambda s: unescape(F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))
    return joined.select("*", F.transform(parts, parse).alias("turns"), trained.alias("trained"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What each conversation's formatted text gives back: turns and trained text as counts and digests."""
    back = read_back(join_turns(format_turns(turns)))
    trained = F.array_join("trained", "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
