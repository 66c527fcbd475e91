"""Encoding texts as byte-pair tokens, each distinct word once, and decoding them again.

The tokens of a text are those of its words in order, so the cluster counts the distinct words of
the corpus and encodes them once. Ids then return to the places of their words. The table that every
task holds for this is limited to a stated number of the most frequent words; the few places of rarer
ones aren't worth a shuffle of the texts, and such a word is encoded with the texts around it.
Decoding joins ids to their pieces, a table as large as the vocabulary.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from patchledger.llm.corpus import SLICE_BYTES, documents, slices
from patchledger.llm.shingles import span_hashes, text_bytes

# Words in the table that every task holds, and the longest of them in characters: 20 MB or so.
FREQUENT_WORDS = 1 << 18
FREQUENT_LENGTH = 64

_LETTER, _SIGN = np.zeros((2, 256), dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_SIGN[[ord(c) for c in ".,;:!?)]}\"/=@&%_-"]] = True


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> Tokenizer:
    """A byte-level tokenizer from its file, one for each worker process."""
    # Spark has a task for each core already.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_file(path)


def default_tokenizer() -> str:
    """byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def word_starts(data: np.ndarray, bounds: np.ndarray, whole: list[bytes]) -> np.ndarray:
    """Where words begin in the bytes of texts: at places that no token spans.

    A byte-level tokenizer cuts before the first space after a character that isn't white space,
    and between a letter and a sign. Strings in ``whole`` have a token of their own and stay whole.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    # The last bytes before each place; no white space ends like these.
    back = [np.r_[np.zeros(k, np.uint8), data[:-k]][:len(data)] for k in (1, 2, 3)]
    solid = ((back[0] > 32) & (back[0] < 127)) | (
        (back[0] > 127) & (((back[1] >= 0xC3) & (back[1] < 0xE0)) | (back[2] >= 0xE4)))
    cut = (data == 32) & solid | _SIGN[data] & _LETTER[back[0]]
    raw = data.tobytes() if whole else b""
    for string in whole:
        at = raw.find(string)
        while at >= 0:
            cut[at + 1:at + len(string)] = False
            at = raw.find(string, at + 1)
    cut[bounds[:-1][bounds[:-1] < len(data)]] = True
    return np.flatnonzero(cut)


def distinct_words(data: np.ndarray, begin: np.ndarray) -> tuple[list[str], np.ndarray]:
    """The different words of some texts, and which of them stands at each place."""
    end = np.append(begin[1:], len(data))
    names, first = np.zeros(len(begin), np.uint64), 0
    while first < len(begin):  # hashing takes many times the memory of the bytes hashed
        last = max(first + 1, int(np.searchsorted(end, begin[first] + SLICE_BYTES, "right")))
        start = begin[first]
        names[first:last] = span_hashes(data[start:end[last - 1]], begin[first:last] - start,
                                        end[first:last] - start)
        first = last
    _, at, which = np.unique(names, return_index=True, return_inverse=True)
    raw = data.tobytes()
    return [raw[a:b].decode() for a, b in zip(begin[at].tolist(), end[at].tolist())], which


def _added_strings(tokenizer: str) -> list[bytes]:
    return [t.content.encode() for t in load_tokenizer(tokenizer).get_added_tokens_decoder().values()]


def word_table(docs: DataFrame, tokenizer: str, most: int = FREQUENT_WORDS) -> DataFrame:
    """The ``most`` most frequent words of all texts, each once, with its token ids."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = _added_strings(tokenizer)
        for batch in batches:
            for part in slices(batch, "text", 2 * SLICE_BYTES):
                data, bounds = text_bytes(part.column("text"))
                words, which = distinct_words(data, word_starts(data, bounds, whole))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words, pa.string()),
                     pa.array(np.bincount(which, minlength=len(words)), pa.int64())],
                    ["word", "count"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = _encode_words(batch.column("word").to_pylist(), tokenizer)
            yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(ids, pa.list_(pa.int32()))],
                                             ["word", "ids"])

    words = docs.select("text").mapInArrow(count, "word string, count bigint")
    return (words.groupBy("word").agg(F.sum("count").alias("count"))
            .where(F.length("word") <= FREQUENT_LENGTH).orderBy(F.desc("count"), "word").limit(most)
            .repartition("word").mapInArrow(encode, "word string, ids array<int>"))


def _encode_words(words: list[str], tokenizer: str) -> list[list[int]]:
    return [one.ids for one in load_tokenizer(tokenizer).encode_batch(words, add_special_tokens=False)]


def encode_texts(docs: DataFrame, tokenizer: str | None = None, frequent: int = FREQUENT_WORDS,
                 then: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None,
                 schema: str = "doc_id bigint, ids array<int>") -> DataFrame:
    """The token ids of whole texts, as the tokenizer gives them without special tokens around.

    Reads doc_id and text and returns doc_id and ids, a row for each row, repeated ones too. Null
    and empty texts have no ids. The string of a special token in a text becomes that token.
    ``frequent`` says how many words the table holds; it changes the work, not the result. ``then``
    may turn each batch of rows into those of another ``schema`` while they are still in the task.
    """
    path = tokenizer or default_tokenizer()
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    table = docs.sparkSession.sparkContext.broadcast(word_table(docs, path, frequent).toArrow())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = _added_strings(path)
        number = {word: i for i, word in enumerate(table.value.column("word").to_pylist())}
        column = table.value.column("ids")
        ids = pa.concat_arrays([pa.array([], pa.int32()), *(c.flatten() for c in column.chunks)])
        sizes = pc.list_value_length(column).to_numpy().astype(np.int64)
        ids, firsts = ids.to_numpy(), np.cumsum(sizes) - sizes
        for batch in batches:
            for part in slices(batch, "text", 2 * SLICE_BYTES):
                data, bounds = text_bytes(part.column("text"))
                begin = word_starts(data, bounds, whole)
                words, which = distinct_words(data, begin)
                rows = np.array([number.get(word, -1) for word in words], np.int64)
                rare = np.flatnonzero(rows < 0)
                new = _encode_words([words[i] for i in rare], path)
                rows[rare] = len(sizes) + np.arange(len(rare))
                new_sizes = np.array([len(x) for x in new], np.int64)
                size = np.concatenate([sizes, new_sizes])[rows[which]]
                first = np.concatenate([firsts, len(ids) + np.cumsum(new_sizes) - new_sizes])[rows[which]]
                known = np.concatenate([ids, np.array([i for x in new for i in x], np.int32)])
                total = np.r_[0, np.cumsum(size)]
                own = known[np.repeat(first - total[:-1], size) + np.arange(total[-1])]
                ends = total[np.searchsorted(begin, bounds)]
                encoded = pa.RecordBatch.from_arrays(
                    [part.column("doc_id"),
                     pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(own))],
                    ["doc_id", "ids"])
                yield then(encoded) if then else encoded

    return docs.mapInArrow(run, schema)


@lru_cache(maxsize=2)
def token_pieces(tokenizer: str) -> pa.Array:
    """The bytes that each id stands for, by id; the last row is empty, for ids without a token.

    Byte-level vocabularies write each byte as a printed character: itself if it has one, else the
    next one from U+0100 on.
    """
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printed]
    byte = {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(others)}
    vocabulary = load_tokenizer(tokenizer).get_vocab(with_added_tokens=True)
    pieces = [b""] * (max(vocabulary.values(), default=-1) + 2)
    for token, i in vocabulary.items():
        pieces[i] = bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode()
    return pa.array(pieces, pa.large_binary())


def _list_ends(rows: pa.Array) -> np.ndarray:
    return np.r_[0, np.cumsum(pc.list_value_length(rows).fill_null(0).to_numpy(), dtype=np.int64)]


def decoded_texts(rows: pa.Array, tokenizer: str) -> pa.Array:
    """The texts of lists of token ids, by looking each id up among the pieces."""
    pieces, ends, out, start = token_pieces(tokenizer), _list_ends(rows), [pa.array([], pa.string())], 0
    flat = rows.flatten().to_numpy(zero_copy_only=False)
    while start < len(rows):  # some rows at a time, as a token takes many times its bytes here
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + SLICE_BYTES, "right")) - 1)
        own = flat[ends[start]:ends[stop]]
        own = np.where((own < 0) | (own >= len(pieces)), len(pieces) - 1, own)
        joined = pieces.take(pa.array(own))
        at = np.frombuffer(joined.buffers()[1], np.int64, len(own) + 1)[ends[start:stop + 1] - ends[start]]
        texts = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), stop - start, [None, pa.py_buffer(at), joined.buffers()[2]])
        try:
            out.append(texts.cast(pa.string()))
        except pa.ArrowInvalid:  # half a character
            out.append(pa.array([t.decode(errors="replace") for t in texts.to_pylist()], pa.string()))
        start = stop
    return pc.if_else(rows.is_valid(), pa.concat_arrays(out), None)


def decode_ids(ids: Column, tokenizer: str | None = None) -> Column:
    """The text that token ids stand for, special tokens included.

    Bytes that aren't UTF-8 become U+FFFD, ids without a token give nothing, null gives null."""
    path = tokenizer or default_tokenizer()

    @F.arrow_udf("string")
    def run(rows: pa.Array) -> pa.Array:
        return decoded_texts(rows, path)

    return run(ids)


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode the whole corpus and decode it again: token counts and check sums of both.

    Ids are summed as little-endian unsigned 32-bit numbers, decoded texts in UTF-8."""
    path = default_tokenizer()

    def digest(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, ends = batch.column("ids"), _list_ends(batch.column("ids")).tolist()
        raw = ids.flatten().to_numpy(zero_copy_only=False).astype("<u4")
        sums = [[hashlib.sha256(raw[a:b]).hexdigest() for a, b in zip(ends[:-1], ends[1:])],
                [hashlib.sha256(text.as_buffer()).hexdigest()
                 for text in decoded_texts(ids, path).cast(pa.binary())]]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pc.list_value_length(ids).cast(pa.int64()),
             *(pa.array(x, pa.string()) for x in sums)],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encode_texts(documents(spark, base_dir), path, then=digest, schema=(
        "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"))
