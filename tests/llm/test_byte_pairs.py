"""Tokens of distinct words, joined back, are those of whole texts; decoding gives the texts back."""

import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from patchledger.llm import byte_pairs, corpus

TEXTS = ["The end. Don't, stop!", " a  b\n\n c ", "\n x", "é à la", "x ", "", None, "a  b, c", "tab\t tab",
         "语言 текст ok,no", "I'll we're ' s", "a.b .c ...d 12,5 (x)/y=z", "x  y　 z  w",
         "one <|endoftext|> two<|endoftext|>", "<|endo", "ftext|> <|endoftext |>", "🙂 🙂🙂 é \x00 \x7f a",
         "long " * 3000 + "x" * 5000, "same text", "same text"]


@pytest.fixture(scope="module")
def model():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.mark.parametrize("frequent", [1 << 18, 5, 0])
def test_whole_texts(spark, model, frequent, monkeypatch):
    monkeypatch.setattr(byte_pairs, "SLICE_BYTES", 1000)
    rows = [(i if i else None, text, i, "x") for i, text in enumerate(TEXTS)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, ids int, word string").repartition(3)
    got = byte_pairs.encode_texts(table, frequent=frequent).select(
        "doc_id", "ids", byte_pairs.decode_ids(F.col("ids")).alias("text")).collect()
    found = {r.doc_id or 0: r for r in got}
    assert len(got) == len(TEXTS) == len(found)
    for i, text in enumerate(TEXTS):
        assert found[i].ids == model.encode(text or "", add_special_tokens=False).ids
        assert found[i].text == (text or "")


def test_decoding_odd_ids(spark, model):
    # Half a character, an id beyond the vocabulary and a special token.
    half = model.encode("语", add_special_tokens=False).ids[:1]
    rows = [(1, [*half, 64, 50256]), (2, [10 ** 6, -1]), (3, []), (4, None)]
    table = spark.createDataFrame(rows, "doc_id int, ids array<int>")
    got = dict(table.select("doc_id", byte_pairs.decode_ids(F.col("ids"))).collect())
    assert got == {1: model.decode([*half, 64, 50256], skip_special_tokens=False), 2: "", 3: "", 4: None}


def test_digests(spark, model, tmp_path):
    spark.createDataFrame([(1, "a b, a"), (2, None)], "doc_id bigint, text string").write.parquet(
        f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in byte_pairs.token_digests(spark, str(tmp_path)).collect()}
    ids = np.array(model.encode("a b, a", add_special_tokens=False).ids, "<u4")
    assert got[1].n_tokens == len(ids) and got[2].n_tokens == 0
    assert got[1].ids_sha256 == hashlib.sha256(ids.tobytes()).hexdigest()
    assert got[1].decoded_sha256 == hashlib.sha256(b"a b, a").hexdigest()
    assert got[2].decoded_sha256 == got[2].ids_sha256 == hashlib.sha256(b"").hexdigest()
    none = corpus.documents(spark, str(tmp_path)).limit(0)
    assert byte_pairs.encode_texts(none).count() == 0
