"""Jobs over a small made-up corpus: what is held out of training, packing, mixing and the pipeline."""

import math
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from patchledger.llm import language_id, mixing, packing, quality

ENGLISH = "the river and a stone of green paper under walk night over light with seven clouds".split()
GERMAN = "der fluss und ein stein aus grünem papier unter nacht über licht mit sieben wolken".split()


def held_out(i, parts, rest):
    return zlib.crc32(str(i).encode()) % parts == rest


def text(i, words=ENGLISH, n=60):
    return " ".join(np.random.default_rng(i).choice(words, n)) + "."


def write(spark, folder, docs, labels=()):
    docs = [(*d, "web" if d[0] is None or d[0] % 3 else "books", 1, "extra") for d in docs]
    for name, rows, schema in (
            ("documents", docs, "doc_id bigint, text string, lang string, source string, n_chars int, copy string"),
            ("labels", labels, "doc_id bigint, quality int, toxic int")):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_languages_are_not_learned_from_documents_held_out(spark, tmp_path):
    # Documents held out carry the other language's name.
    names = ["en", "de"]
    rows = [(i, text(i, (ENGLISH, GERMAN)[i % 2]), names[(i + held_out(i, 4, 2)) % 2]) for i in range(80)]
    got = language_id.document_languages(spark, write(spark, tmp_path, [*rows, (90, "12 !", "en"), (91, None, None)])).collect()
    assert len(got) == 82
    for r in got:
        assert r.held_out == held_out(r.doc_id, 4, 2) and 0 <= r.score <= 1
        assert r.lang_pred == (names[r.doc_id % 2] if r.doc_id < 80 else "und")


def test_quality_is_not_learned_from_documents_held_out(spark, tmp_path):
    # Made-up junk on even ids; labels held out say the opposite.
    rows = [(i, text(i, n=40 + i) if i % 2 else text(i, n=40 + i).upper().replace(" ", "%% "), "en") for i in range(100)]
    labels = [(i, (i + held_out(i, 5, 0)) % 2, 0) for i in range(100)]
    got = quality.document_quality(spark, write(spark, tmp_path, [*rows, (200, None, None)], labels)).collect()
    assert len(got) == 101
    for r in got:
        assert r.held_out == held_out(r.doc_id, 5, 0) and r.predicted == int(r.score >= 0.3)
        assert r.doc_id == 200 or r.predicted == r.doc_id % 2


def test_pieces_hold_the_tokens_of_their_texts(spark):
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {i: text(i, n=5 + 9 * i) for i in range(30)} | {50: None, 51: ""}
    table = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    rows = packing.pack_documents(table, most=64).collect()
    total = 0
    for i, one in texts.items():
        ids = np.array([*model.encode(one or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]]
        assert [r.ids_crc32 for r in own] == [zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in own]
        total += len(ids)
    assert sum(r.length for r in rows) == total
    assert len({r.sequence_id for r in rows}) <= math.ceil(total / 64) + 1


def test_copies_invert_the_poisson_distribution(spark):
    table = spark.range(300).selectExpr("id as doc_id", "concat('text ', id) as text", "'a' as source", "'x' as copy")
    chance = F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(5), F.lit(1).cast("bigint")), 11) / 2.0 ** 53
    rate, expected = 1.7, {}
    for i, u in table.select("doc_id", chance).collect():
        n, term = 0, math.exp(-rate)
        below = term
        while below <= u:
            n += 1
            term *= rate / n
            below += term
        expected[i] = n
    rates = spark.createDataFrame([("a", rate)], "source string, rate double")
    got = dict(map(tuple, mixing.mix_sources(table, rates, 5).groupBy("doc_id").count().collect()))
    assert got == {i: n for i, n in expected.items() if n}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Sixty good texts, forty of junk, exact and near copies, and odd rows."""
    good = {i: text(i, [f"{w}{i % 7}" for w in ENGLISH] + ENGLISH, 80) for i in range(60)}
    junk = {i: text(i, n=60).upper().replace(" ", "%% ") for i in range(100, 140)}
    copies = {200: good[1], 201: good[2].replace(" ", "  "), 202: good[3] + " end"}
    rows = [(i, t, "en") for i, t in (good | junk | copies).items()] + [(300, None, None), (None, good[4], "en")]
    labels = [(i, int(i < 100), 0) for i in good | junk]
    return write(spark, tmp_path_factory.mktemp("corpus"), rows, labels)


def test_pipeline(spark, corpus):
    docs = corpus_pipeline.documents(spark, corpus)
    names, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, corpus).checkpoint()
        kept[name] = [r.doc_id for r in docs.collect()]
        assert docs.columns == names or name == "packing"
    assert not {*kept["quality"]} & {*range(100, 140)} and {*range(60)} <= {*kept["quality"]}
    assert {200, 201} <= {*kept["quality"]} - {*kept["exact copies"]}
    assert {*kept["exact copies"]} - {*kept["near copies"]} == {202}
    assert {*kept["packing"]} == {*kept["mixing"]} <= {*kept["near copies"]}
    assert len(kept["mixing"]) > 30


def test_pipeline_without_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, write(spark, tmp_path, [])).count() == 0
