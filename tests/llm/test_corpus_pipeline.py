"""The corpus pipeline, from documents to piece ids."""

from __future__ import annotations

import os

import corpus_pipeline
from hearth.llm.pieces import decode_pieces


def test_pipeline_keeps_each_text_once_per_source_copy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    given = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    result = corpus_pipeline.run(spark, folder)
    assert set(result.columns) == (set(docs.columns) - {"text"}) | {"piece_ids"}
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = decode_pieces(result, model).collect()
    assert rows
    owners: dict[str, int] = {}
    for row in rows:
        whole = given[row["doc_id"]]
        assert row["text"] == whole
        assert owners.setdefault(whole.lower(), row["doc_id"]) == row["doc_id"]
