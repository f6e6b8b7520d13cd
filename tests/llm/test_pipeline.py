"""The corpus pipeline from table to token ids."""

import os

import pytest
import sentencepiece

import corpus_pipeline
from claimscope.llm.pieces import model_path

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR names no folder of models")


def test_stages_filter_and_encode(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = corpus_pipeline.run(spark, small_dir).collect()
    assert 0 < len(rows) < docs.count() and len({r.doc_id for r in rows}) == len(rows)
    texts = {r.doc_id: r.text for r in docs.collect()}
    model = sentencepiece.SentencePieceProcessor(model_file=model_path())
    same = sum(model.decode(list(r.ids)) == texts[r.doc_id] for r in rows)
    assert same > 0.8 * len(rows)  # the others had personal data


def test_stages_keep_the_columns(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        if name != "benchmark decontamination":
            assert stage(spark, docs, "").columns == docs.columns
