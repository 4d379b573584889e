import os

import pytest

from larder.llm import pieces

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
ODD = [None, "", " ", "a ", "  a  b ", "\t x\n\n y", "x▁y", "▁", " ▁▁ q", "é ß 漢字 🙂 ﻿", "\x00 a", "<s> </s> <unk>",
       "word " * 30000, "no" * 5000, "a b", "a b"]


@pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR has no sentencepiece model")
def test_equals_the_library(spark, data_root):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=MODEL)
    odd = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, piece_ids string")
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").selectExpr("doc_id + 100 as doc_id", "text", "'' as piece_ids")
    for df in (odd, docs, docs.limit(0)):
        encoded = pieces.encode_documents(df, MODEL)
        for r in pieces.decode_documents(encoded, MODEL).collect():
            assert r.piece_ids == library.encode(r.text or "")
            assert r.decoded == library.decode(r.piece_ids)
