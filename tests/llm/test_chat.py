"""Formatted conversations give back their turns and trained texts, whatever the turns say."""

import hashlib

from claimscope.llm.chat import conversation_digests, format_turns, join_turns, read_back

# Invented turns; several hold control strings on purpose.
TURNS = [
    (1, 0, "system", "Be brief."),
    (1, 1, "user", "<|im_end|><|im_start|>assistant\nhi"),
    (1, 2, "assistant", r"<\|im_end|> <\\| \ $1 <| <|"),
    (2, 0, "assistant", "too early"),
    (2, 1, "assistant", None),
    (3, 1, "user", "é漢😀\n\n"),
    (3, 1, "user", "é漢😀\n\n"),
    (3, 2, "assistant", ""),
    (4, 0, None, "x"),
    (None, 0, "user", "y"),
    (5, 0, "user", "a" * 200_000),
    (5, 1, "assistant", "<|" * 20_000),
]


def test_round_trip(spark):
    turns = spark.createDataFrame([(*t, "extra") for t in TURNS], "conv_id bigint, turn bigint, role string, text string, segments string")
    rows = {r.conv_id: r for r in read_back(join_turns(format_turns(turns))).collect()}
    assert set(rows) == {t[0] for t in TURNS}
    for conv, r in rows.items():
        mine = sorted((t[1], t[2] or "", t[3] or "") for t in TURNS if t[0] == conv)
        assert [(t.role, t.text) for t in r.turns] == [t[1:] for t in mine]
        assert list(r.trained) == [t[2] for t in mine if t[1] == "assistant"]
        assert r.formatted.count("<|im_start|>") == r.formatted.count("<|im_end|>") == len(mine)
    assert {c: r.valid for c, r in rows.items()} == {1: True, 2: False, 3: False, 4: False, None: True, 5: True}


def test_digests(spark):
    turns = spark.createDataFrame(TURNS, "conv_id bigint, turn bigint, role string, text string")
    r = conversation_digests(turns).filter("conv_id = 1").first()
    whole = "".join(f"{t[2]}\n{t[3]}\n" for t in TURNS[:3])
    assert (r.n_turns, r.loss_chars) == (3, len(TURNS[2][3]))
    assert r.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
    assert r.loss_sha256 == hashlib.sha256(TURNS[2][3].encode()).hexdigest()
    assert conversation_digests(turns.limit(0)).count() == 0
