"""Token ids equal those of the SentencePiece library, and decode to the text."""

import os
import random

import pytest
import sentencepiece

from claimscope.llm.pieces import Encoder, encode_documents, load_table, model_path

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR names no folder of models")


def texts():
    some = random.Random(5)
    letters = "".join(some.choice("etaoin shrdlu.,'-\n0= é漢ß") for _ in range(40000))
    return [None, "", " ", "a", "x\r\n\ty", "漢字 😀 ﬁ", "internationalization " * 3, "=" * 70, letters] + [
        f"a{' ' * k}{c}" for k in range(40) for c in ("b", "漢", "")
    ] + [letters[k : k + 50] for k in range(0, 20000, 50)]


def test_ids_equal_the_library():
    library = sentencepiece.SentencePieceProcessor(model_file=model_path())
    encoder, rows = Encoder(load_table(model_path())), texts()
    for _ in range(2):  # the second time from memory
        ids, at = encoder.encode(rows)
        for k, t in enumerate(rows):
            assert ids[at[k] : at[k + 1]].tolist() == library.encode(t or ""), t
        assert encoder.decode(ids, at) == [t or "" for t in rows]


def test_documents(spark):
    docs = spark.createDataFrame([(k, t, "mine") for k, t in enumerate(["a b", None, "a b", "x▁y"])], "doc_id int, text string, ids string")
    rows = {r.document.doc_id: r for r in encode_documents(docs, model_path()).collect()}
    assert rows[0].ids == rows[2].ids and rows[1].ids == [] and rows[0].document.ids == "mine"
    assert [rows[k].round_trip for k in range(4)] == [True, True, True, False]
    assert encode_documents(docs.limit(0), model_path()).count() == 0
