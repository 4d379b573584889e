import os
from zlib import crc32

import numpy as np
import pytest

from larder.llm import jobs, token_files

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
ODD = [None, "", " ", "a ", "  a  b ", "\t x \n\n y", "it's  we'll 12 3", "\0 a \0", "é 漢字 🙂   x", "<|endoftext|> a", "b  <|endoftext|>  c d<|endoftext|>",
       "word " * 30000, "no" * 5000, "a \x85b \x1c c", "same", "same"]


def test_blocks_round_trip():
    rng = np.random.default_rng(0)
    for n in (0, 1, 63, 64, 65, 4096):
        for top in (1, 2, 300, 2**16, 2**32):
            ids = rng.integers(0, top, n, dtype=np.uint32)
            ids[::37] = rng.integers(0, 2**32, len(ids[::37]), dtype=np.uint32)
            assert (token_files.read_block(memoryview(token_files.write_block(ids)), 0) == ids).all()


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR has no tokenizer")
def test_files_equal_the_library(spark, data_root, tmp_path):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(TOKENIZER)
    texts = [(i - 1 if i else None, t, "x") for i, t in enumerate(ODD)]
    for df in (spark.createDataFrame(texts, "doc_id long, text string, start string"),
               spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")):
        want, at = [], 0
        for r in sorted(df.collect(), key=lambda r: -1 if r.doc_id is None else r.doc_id):
            ids = library.encode(r.text or "", add_special_tokens=False).ids + [2]
            want.append((r.doc_id, at, ids))
            at += len(ids)
        manifest = token_files.write_token_files(df, TOKENIZER, 2, folder=f"{tmp_path}/{len(want)}")
        got = [(r.doc_id, r.start, r.ids) for r in token_files.read_token_files(manifest).orderBy("start").collect()]
        assert got == want
    assert token_files.read_token_files(token_files.write_token_files(df.limit(0), TOKENIZER, 2)).count() == 0
    first = jobs.token_file_documents(spark, f"{data_root}/sf0.001").orderBy("start").first()
    assert first.ids_crc32 == crc32(np.array(want[0][2], "<u4").tobytes())


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR has no tokenizer")
def test_new_words_are_encoded_together(monkeypatch):
    import tokenizers

    library, calls = tokenizers.Tokenizer.from_file(TOKENIZER), []

    class Counting:
        from_str = staticmethod(lambda text: Counting())
        get_vocab = staticmethod(library.get_vocab)

        def encode_batch_fast(self, texts, **options):
            calls.extend(texts)
            return library.encode_batch_fast(texts, **options)

    monkeypatch.setattr(tokenizers, "Tokenizer", Counting)
    with open(TOKENIZER, encoding="utf-8") as f:
        table = token_files._table.__wrapped__(f.read())
    texts = [" ".join(f"w{i}é{k}" for i in range(500)) for k in range(3)] + [t or "" for t in ODD[:9]]
    ids, starts = table.encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert len(calls) < 50


def test_a_full_table_forgets_rare_chunks_and_keeps_all_results():
    from larder.llm.chunks import ChunkTable

    encoded = []

    def encode(chunks):
        encoded.extend(chunks)
        return [[len(c), *map(ord, c)] for c in chunks]

    table = ChunkTable(str.split, encode, max_chunks=50)
    for k in range(40):
        texts = [f"often so {k * 7 + i} often" for i in range(7)] + [""]
        ids, starts = table.encode(texts)
        assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == [[x for c in t.split() for x in (len(c), *map(ord, c))] for t in texts]
        assert len(table) <= 60
    assert encoded.count("often") == encoded.count("so") == 1
