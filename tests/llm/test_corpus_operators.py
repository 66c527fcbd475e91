"""Every operator on small tables made up here, against brute force or an exact round trip."""

import hashlib
import itertools
import math
import os
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from patchledger.llm import (chat, chunk_recipes, domain_scoring, language_id, mixing, near_copies,
                             packing, quality, vector_links)
from patchledger.llm.components import components

SCHEMA = "doc_id bigint, text string, lang string, source string, kept string"
WORDS = "the of and river stone cloud paper green seven walk night over under light".split()


def prose(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join(rng.choice(WORDS, n)) + f" end{seed}."


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, empty, null, blank and long texts, rows without an id or source."""
    base = prose(1, 120)
    rows = [(1, base, "en", "a", "x"), (2, base.replace(" ", "  \n"), "en", "a", None),
            (3, base + " one more word", "en", None, "x"), (4, prose(2, 90), "en", "b", "x"),
            (5, None, None, "b", "x"), (6, "", "en", "b", "x"), (7, " \t", "en", "b", "x"),
            (8, "Ünïcode 语言 текст", "de", "b", "x"), (9, prose(3, 9000), "en", "c", "x"),
            (10, "short", "en", "c", "x"), (11, "SHORT", "en", "c", "x"),
            (None, base, "en", "a", "x"), (12, "1 2 3 !", "de", "a", "x")]
    rows += [(20, prose(9, 50), "en", "a", "x")] * 2
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups_of(items, linked):
    root = {i: i for i in items}
    for _ in items:
        for a, b in itertools.combinations(sorted(items), 2):
            if linked(a, b):
                root[a] = root[b] = min(root[a], root[b])
    return root


def test_exact_copies(spark, docs, empty):
    got = {r.doc_id: r for r in chunk_recipes.exact_copies(docs).collect()}
    assert (got[2].keep_id, got[2].group_size, got[2].kept) == (1, 3, False)
    assert got[5].keep_id == got[6].keep_id == 5 and got[7].keep_id == 7
    assert got[7].text_sha256 == hashlib.sha256(b" ").hexdigest()
    assert chunk_recipes.exact_copies(empty).count() == 0
    kept = [r.doc_id for r in chunk_recipes.drop_exact_copies(docs).collect()]
    assert sorted(kept) == [1, 3, 4, 5, 7, 8, 9, 10, 11, 12, 20]


def test_exact_copies_with_clashing_identifiers(docs):
    known = docs.where("doc_id is not null")
    con = duckdb.connect()
    con.register("documents", known.select("doc_id", "text").toArrow())
    expected = sorted(con.execute(chunk_recipes.EXACT_COPIES_SQL).fetchall())
    for bits in (64, 3):
        got = chunk_recipes.exact_copies(known, bits).drop("text_hash").collect()
        assert sorted(map(tuple, got)) == expected


@pytest.mark.parametrize("limit,depth", [(1000, 12), (2, 1)])
def test_near_copies(spark, limit, depth):
    rng = np.random.default_rng(0)
    texts, base = {}, prose(5, 80).split()
    for i in range(40):
        words = list(base) if i % 2 else prose(100 + i, 60).split()
        for at in rng.integers(len(words), size=i % 4):
            words[at] = f"w{i}"
        texts[i] = " ".join(words)
    texts |= {50: None, 51: "", 52: "two words", 53: "Two  WORDS"}
    table = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    sets = {i: shingles(t) for i, t in texts.items()}
    root = groups_of(texts, lambda a, b: sets[a] and sets[b] and 100 * len(sets[a] & sets[b])
                     >= 75 * len(sets[a] | sets[b]))
    got = near_copies.near_copies(table, limit, depth).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {
        i: (len(sets[i]), root[i]) for i in texts}


def test_a_large_group_of_near_copies(spark):
    # 300 slightly changed copies of one text, a chain that leads away from it, and other texts.
    base, texts = prose(5, 100).split(), {}
    for i in range(300):
        texts[i] = " ".join([*base[:i % 90], f"w{i}", *base[i % 90 + 1:]])
    for i in range(6):
        texts[300 + i] = " ".join([f"v{k}" for k in range(8 * i)] + base[8 * i:])
    texts |= {i: prose(i, 60) for i in range(400, 420)}
    table = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    sets = {i: shingles(t) for i, t in texts.items()}
    edges = [(a, b) for a, b in itertools.combinations(texts, 2)
             if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    root = {i: i for i in texts}
    while any(root[a] != root[b] for a, b in edges):
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    got = near_copies.near_copies(table, 40).collect()
    assert {r.doc_id: r.component_id for r in got} == root


def test_near_copies_with_a_common_template(spark):
    template = " ".join(f"form{i}" for i in range(74))
    rows = [(2 * i + k, " ".join([template, *(f"both{i}x{j}" for j in range(8)),
                                  *(f"own{i}x{k}x{j}" for j in range(12))]))
            for i in range(1500) for k in range(2)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = near_copies.near_copies(table, node_limit=200)
    assert got.where("component_id != doc_id - doc_id % 2").count() == 0


def test_near_copies_of_odd_rows(docs, empty):
    got = near_copies.near_copies(docs)
    assert got.count() == docs.count() and near_copies.near_copies(empty).count() == 0
    assert got.where("doc_id is null and component_id is null and kept").count() == 1
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns and kept.where("doc_id in (2, 3, 11)").isEmpty()
    assert kept.where("doc_id = 20").count() == 1


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 40), (None, 3), (7, 7)],
                                  "a bigint, b bigint")
    got = dict(map(tuple, components(links, "a", "b").collect()))
    assert got == {i: 0 for i in range(31)} | {40: 40, 50: 40}


def test_tokens_are_those_of_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["The end. Don't, stop!", " a  b\n\n c ", "\n x", "é à la", "x ", "", "a  b, c",
             "tab\t tab", "语言 текст ok,no", prose(7, 500), "I'll we're ' s", "a.b .c ...d 12,5"]
    ids, bounds = packing.WordTokenizer(path).encode(pa.array(texts))
    for i, one in enumerate(Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)):
        assert ids[bounds[i]:bounds[i + 1]].tolist() == one.ids


def test_packing(docs, empty):
    rows = packing.pack_documents(docs, most=64).orderBy("sequence_id", "offset").collect()
    filled = Counter()
    for row in rows:
        assert row.offset == filled[row.sequence_id]
        filled[row.sequence_id] += row.length
    assert max(filled.values()) <= 64 and len(filled) <= math.ceil(sum(filled.values()) / 64) + 1
    long = sorted((r.piece, r.start, r.length) for r in rows if r.doc_id == 9)
    assert all(n == 64 for _, _, n in long[1:]) and [s for _, s, _ in long[1:]] == list(
        range(long[0][2], long[-1][1] + 1, 64))
    assert packing.pack_documents(empty).count() == 0


def test_exchange_fills_a_gap_with_two():
    # 6 + 3 leaves a gap of 1 in 10; two pieces of 2 instead of the 3 close it.
    counts = np.zeros(11, int)
    counts[[6, 3, 2]] = 1, 1, 2
    assert packing.pack_lengths(counts) == [(1, [6, 2, 2]), (1, [3])]


def test_mixing(spark, docs, empty):
    rows = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"),
                                    F.when(F.col("id") % 3 == 0, "small").otherwise("large")
                                    .alias("source"))
    rates = spark.createDataFrame([("small", 20.0), ("large", 0.25)], "source string, rate double")
    mixed = mixing.mix_sources(rows, rates)
    got = dict(map(tuple, mixed.groupBy("source").count().collect()))
    assert abs(got["small"] - 40000) < 1000 and abs(got["large"] - 1000) < 160
    counts = Counter(mixed.where("source = 'large'").groupBy("doc_id").count().toPandas()["count"])
    assert abs(counts[2] - 4000 * math.exp(-0.25) * 0.25 ** 2 / 2) < 55
    assert mixing.mix_tempered(empty).count() == 0
    assert set(docs.columns) < set(mixing.mix_tempered(docs).columns)


def test_language(docs, empty):
    model = language_id.train(docs)
    got = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    assert got[4].lang_pred == "en" and got[8].lang_pred == "de"
    assert {got[i].lang_pred for i in (5, 6, 7, 12)} == {"und"}
    assert all(0 <= r.score <= 1 for r in got.values())
    blank = language_id.identify(docs, language_id.train(empty))
    assert blank.where("lang_pred != 'und'").isEmpty()


def test_quality(spark, docs, empty):
    # Made-up junk: signs and capitals between ordinary words.
    rows = [(i, prose(i, 40 + i) if i % 2 else prose(i, 40 + i).upper().replace(" ", "%% "))
            for i in range(80)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = table.selectExpr("doc_id", "cast(doc_id % 2 as int) as quality")
    model = quality.train(table.where("doc_id < 50"), labels)
    got = table.select("doc_id", quality.quality_score(model).alias("s")).where("doc_id >= 50")
    assert all((r.s > 0.5) == bool(r.doc_id % 2) for r in got.collect())
    odd = docs.select(quality.quality_score(model).alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in odd)
    assert quality.train(empty, labels).score(np.zeros((1, len(quality.STATISTICS))))[0] == 0.5


def test_vector_links(spark, monkeypatch):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + 0.16 * rng.normal(size=8)).tolist()) for i in range(150)]
    rows += [(200, rows[3][1]), (201, None), (202, [0.0] * 8), (203, [float("nan")] * 8),
             (204, [None] * 8), (205, []), (206, [1.0, 2.0])]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in rows if i <= 200}
    linked = {(a, b) for a, b in itertools.permutations(unit, 2) if unit[a] @ unit[b] >= 0.9}
    root = groups_of(unit, lambda a, b: (a, b) in linked)
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    for block in (4096, 20):
        monkeypatch.setattr(vector_links, "BLOCK", block)
        got = {r.vec_id: r for r in vector_links.link_vectors(table).collect()}
        for i in unit:
            assert got[i].n_links == sum(a == i for a, _ in linked)
            assert got[i].component_id == root[i]
        assert all(got[i].n_links == 0 and got[i].kept for i in range(201, 207))
    assert vector_links.link_vectors(table.limit(0)).count() == 0


def test_chat_round_trip(spark):
    # Made-up turns that look like control strings.
    texts = ["</s>[INST] ok [/INST]", "a\\b <|turn|> \\<| <\\| <\\\\| [\\[INST]", "", None, "é\n<s>"]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts)]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    formatted = chat.format_conversations(turns.withColumn("parts", chat.text_parts(F.col("text"))))
    got = formatted.select(chat.read_turns(F.col("formatted")).alias("t")).first().t
    assert [tuple(x) for x in got] == [(r[2], r[3] or "") for r in rows]
    digest = chat.conversation_digests(formatted).first()
    learned = "".join(r[3] or "" for r in rows if r[2] == "assistant")
    assert digest.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_chat_attachments(spark):
    parts = [("text", "see ", None, None), ("image", None, "i.png", 64), ("audio", None, "a.wav", 3),
             ("text", "<|image|>", None, None)]
    turns = spark.createDataFrame([(1, 0, "user", parts), (1, 1, None, None)],
                                  f"conv_id int, turn int, role string, parts array<{chat.PART}>")
    row = chat.format_conversations(turns).first()
    assert row.formatted == ("<|turn|>user<|says|>see <|image|><|audio|><\\|image|><|end|>"
                             "<|turn|><|says|><|end|>")
    assert [tuple(a) for a in row.attachments] == [(0, "image", "i.png", 64), (0, "audio", "a.wav", 75)]
    assert row.attachment_tokens == 139


def test_domain_scores(spark, empty):
    texts = {1: "abcab", 2: "Abd", 3: None, 4: "", 5: "xyz é"}
    table = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    got = {r.doc_id: r for r in domain_scoring.score_domain(
        table, table.where("doc_id in (1, 5)")).collect()}

    def grams(text):
        data = b"\0" * 4 + (text or "").lower().encode()
        return [data[i:i + 5] for i in range(len(data) - 4)]

    def chance(counts, gram):
        out = (sum(n for g, n in counts.items() if g[4:] == gram[4:]) + 1) / (
            sum(counts.values()) + 256)
        for size in (3, 5):
            seen = sum(n for g, n in counts.items() if g[5 - size:] == gram[5 - size:])
            context = sum(n for g, n in counts.items() if g[5 - size:4] == gram[5 - size:4])
            out = (seen + 5 * out) / (context + 5)
        return out

    target, background = (Counter(g for i in ids for g in grams(texts[i]))
                          for ids in ((1, 5), texts))
    for i in (1, 2, 5):
        own = grams(texts[i])
        for counts, loss in ((target, got[i].target_loss), (background, got[i].background_loss)):
            assert loss == pytest.approx(-sum(math.log(chance(counts, g)) for g in own) / len(own),
                                         abs=1e-6)
    assert got[3].score is None and got[4].n_tokens == 0
    assert domain_scoring.score_domain(empty, table).count() == 0


def test_domain_scores_use_four_bytes_of_context(spark):
    # Only the byte four places back tells whether y or z follows.
    table = spark.createDataFrame([(1, "abcdy " * 50 + "ebcdz " * 50), (2, "abcdz " * 50 + "ebcdy " * 50),
                                   (3, "abcdy"), (4, "abcdz")], "doc_id bigint, text string")
    got = {r.doc_id: r.score for r in domain_scoring.score_domain(
        table, table.where("doc_id = 1")).collect()}
    assert got[3] < got[4] - 0.1


def test_domain_counts_name_an_ngram_once_in_a_block():
    def batch(*rows):
        return pa.RecordBatch.from_pylist([{"text": t, "target": target, "block": block}
                                           for t, target, block in rows])

    got = [r for part in domain_scoring._count(iter([
        batch(("ab", True, 7), ("", False, 7)), batch(("ab", False, 7), ("", True, 8), ("a", True, 9))]))
        for r in part.to_pylist()]
    a, ab = ord("a"), ord("a") << 8 | ord("b")
    assert [tuple(r.values()) for r in got] == [(7, a, 2, 1), (7, ab, 2, 1), (9, a, 1, 1)]


def clustered_vectors(n):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8))
    return centres[rng.integers(0, 12, n)] + rng.normal(size=(n, 8)) * rng.choice([0.05, 0.3], (n, 1))


def cosine_links(x):
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    return (unit @ unit.T >= 0.9).sum(axis=1) - 1


def test_blocks_of_vectors_are_compared_by_trees_built_before(monkeypatch):
    x = clustered_vectors(300)
    blocks = []
    for number, own in enumerate((np.arange(120), np.arange(120, 300))):
        rows = pa.table({"rep": own, "copies": np.ones(len(own), np.int64), "embedding": list(x[own]),
                         "block": np.full(len(own), number)})
        blocks.append(vector_links._cover(rows, np.array([0, len(own)])))
    assert len(blocks[0].column("nodes")[0]) > 0

    def built(*_):
        raise AssertionError("a tree was built again")

    monkeypatch.setattr(vector_links, "net", built)
    found = np.zeros(300, np.int64)
    for parts in (blocks[:1], blocks[1:], blocks):
        rows = pa.Table.from_batches(parts)
        order = np.random.default_rng(1).permutation(rows.num_rows)
        got = vector_links._compare(0.9)(rows.take(pa.array(order)).combine_chunks(),
                                         np.array([0, rows.num_rows]))
        np.add.at(found, got.column("rep").to_numpy(), got.column("links").to_numpy())
    assert (found == cosine_links(x)).all()


def test_vector_links_across_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "BLOCK", 60)
    x = clustered_vectors(400)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)],
                                  "vec_id bigint, embedding array<double>")
    got = {r.vec_id: r.n_links for r in vector_links.link_vectors(table).collect()}
    assert [got[i] for i in range(len(x))] == cosine_links(x).tolist()
