"""Packing tokenized documents into as few sequences of fixed length as possible.

Only the number of pieces of each length matters to the packing, and there are no more lengths
than tokens in a sequence. So the cluster tokenizes and counts, one small histogram is packed
into patterns ("so many sequences made of these lengths"), and the cluster then deals its
pieces out to the places of the patterns.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from patchledger.llm.corpus import SLICE_BYTES, documents, slices, store
from patchledger.llm.shingles import span_hashes, text_bytes
from patchledger.sources.tables import small

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
# Pieces of one length are numbered in groups of about this many.
NUMBERED_ROWS = 100_000
# Words whose tokens a worker remembers.
REMEMBERED_WORDS = 1 << 20


_LETTER, _STOP = np.zeros((2, 256), dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_STOP[[ord(c) for c in ".,;:!?"]] = True


class WordTokenizer:
    """Tokenizes texts word by word, each different word once.

    A byte-level tokenizer always cuts between a printed ASCII character (or a Latin-1 letter)
    and a following space, and between an ASCII letter and a stop. So a text's tokens are those
    of its parts between such cuts, and parts that begin with a space and end with a printed
    character can be put into one text and tokenized together.
    """

    def __init__(self, path: str) -> None:
        self.model = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.names = np.zeros(0, np.uint64)
        self.places = np.zeros((0, 2), np.int64)
        self.ids = np.zeros(1 << 18, np.uint32)
        self.used = 0

    def _learn(self, names: np.ndarray, words: list[str], joint: np.ndarray) -> None:
        """Remember the ids of new words; ``joint`` marks those that can share a text."""
        order = np.r_[np.flatnonzero(joint), np.flatnonzero(~joint)]
        shared = int(joint.sum())
        groups = [order[i:min(i + 256, shared)] for i in range(0, shared, 256)]
        texts = ["".join([words[i] for i in g]) for g in groups]
        found = self.model.encode_batch(texts + [words[i] for i in order[shared:]],
                                        add_special_tokens=False)
        sizes = []
        for group, one in zip(groups, found):
            ends = np.cumsum([len(words[i]) for i in group])
            begins = np.array([a for a, _ in one.offsets])
            sizes.append(np.diff(np.r_[0, np.searchsorted(begins, ends)]))
        sizes.append(np.array([len(one.ids) for one in found[len(groups):]], dtype=np.int64))
        size = np.concatenate(sizes)
        ids = np.concatenate([np.array(one.ids, dtype=np.uint32) for one in found])
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used:self.used + len(ids)] = ids
        places = np.empty((len(names), 2), np.int64)
        places[order] = np.stack([self.used + np.cumsum(size) - size, size], axis=1)
        self.used += len(ids)
        at = np.searchsorted(self.names, names)
        self.names = np.insert(self.names, at, names)
        self.places = np.insert(self.places, at, places, axis=0)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in order, and the bounds of each text's ids."""
        data, bounds = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), bounds
        before = np.r_[np.uint8(0), data[:-1]]
        printed = ((data > 32) & (data < 127)) | ((data > 127) & (before == 195))
        cut = np.r_[True, (data[1:] == 32) & printed[:-1] | _STOP[data[1:]] & _LETTER[data[:-1]]]
        cut[bounds[:-1][bounds[:-1] < len(data)]] = True
        begin = np.flatnonzero(cut)
        end = np.r_[begin[1:], len(data)]
        names, first, which = np.unique(span_hashes(data, begin, end), return_index=True,
                                        return_inverse=True)
        if len(self.names) > REMEMBERED_WORDS:
            self._forget()
        at = np.searchsorted(self.names, names)
        new = np.ones(len(names), bool)
        there = at < len(self.names)
        new[there] = self.names[at[there]] != names[there]
        if new.any():
            a, b = begin[first[new]], end[first[new]]
            raw = data.tobytes()
            self._learn(names[new], [raw[i:j].decode() for i, j in zip(a.tolist(), b.tolist())],
                        (data[a] == 32) & printed[b - 1])
            at = np.searchsorted(self.names, names)
        start, size = self.places[at[which]].T
        total = np.r_[0, np.cumsum(size)]
        ids = self.ids[np.repeat(start - total[:-1], size) + np.arange(total[-1])]
        return ids, total[np.searchsorted(begin, bounds)]


_tokenizers: dict[str, WordTokenizer] = {}


def token_pieces(docs: DataFrame, tokenizer: str, most: int = SEQUENCE_TOKENS,
                 with_ids: bool = True) -> DataFrame:
    """Tokenize texts and cut those longer than ``most`` ids: one row per piece.

    A document is its text's ids and END_OF_TEXT. If it is longer than ``most``, its first piece
    takes the remainder and all others are full. Returns doc_id, piece (from 0), start, length,
    ids_crc32 (of the piece's ids as little-endian 32-bit numbers) and, on demand, these ids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark has a task for each core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if tokenizer not in _tokenizers:
            _tokenizers[tokenizer] = WordTokenizer(tokenizer)
        for batch in batches:
            for part in slices(batch, "text", 2 * SLICE_BYTES):
                ids, bounds = _tokenizers[tokenizer].encode(part.column("text"))
                row, piece, start, length, raw = [], [], [], [], []
                for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                    own = np.append(ids[a:b], np.uint32(END_OF_TEXT)).astype("<u4")
                    ends = [*range(len(own) % most or most, len(own), most), len(own)]
                    for k, (x, y) in enumerate(zip([0, *ends], ends)):
                        row.append(i)
                        piece.append(k)
                        start.append(x)
                        length.append(y - x)
                        raw.append(own[x:y].tobytes())
                columns = [part.column("doc_id").take(pa.array(row, pa.int64())),
                           pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                           pa.array(length, pa.int64()),
                           pa.array([zlib.crc32(x) for x in raw], pa.int64())]
                columns += [pa.array(raw, pa.binary())] if with_ids else []
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
             + ", ids binary" * with_ids)


def pack_lengths(counts: np.ndarray) -> list[tuple[int, list[int]]]:
    """Best-two-fit over a histogram: counts[n] pieces of length n, sequences of len(counts) - 1.

    A sequence is filled greedily with the longest piece that fits. If a gap is left, its smallest
    piece is exchanged for the two unpacked ones that fill the widened gap best, if they fill it
    better. The same choice is repeated for as many sequences as the counts allow. Returns
    (number of sequences, their lengths).
    """
    left = counts.astype(np.int64).copy()
    room, patterns = len(left) - 1, []
    lengths = np.arange(room + 1)
    while left.any():
        # below[n]: the longest unpacked piece of at most n tokens, 0 if none.
        below = np.maximum.accumulate(np.where(left > 0, lengths, 0))
        one: list[int] = []
        gap = room
        while (take := int(below[gap])) > 0:
            free = int(left[take]) - one.count(take)
            if free <= 0:
                take = next((n for n in range(take - 1, 0, -1) if left[n] > one.count(n)), 0)
                if not take:
                    break
                free = int(left[take]) - one.count(take)
            fits = min(free, gap // take)
            one += [take] * fits
            gap -= take * fits
        if gap and len(one) > 1:
            wide = gap + one[-1]
            spare = left.copy()
            np.subtract.at(spare, one[:-1], 1)
            under = np.maximum.accumulate(np.where(spare > 0, lengths, 0))
            a = np.flatnonzero(spare[:wide + 1] > 0)
            b = under[wide - a]
            b = np.where((b == a) & (spare[a] < 2), 0, b)
            best = int(np.argmax(a + b)) if len(a) else 0
            if len(a) and b[best] and a[best] + b[best] > one[-1]:
                one = one[:-1] + [int(a[best]), int(b[best])]
        kinds, uses = np.unique(one, return_counts=True)
        times = int((left[kinds] // uses).min())
        left[kinds] -= times * uses
        patterns.append((times, one))
    return patterns


def pack(pieces: DataFrame, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece its sequence_id and its offset there; offsets leave no gaps.

    ``pieces`` has a ``length`` from 1 to ``most``; all its columns are kept. It should be a stored
    table, as it is read twice. Pieces of a very common length are numbered in several groups.
    """
    counts = np.zeros(most + 1, dtype=np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    places, first = [], 0
    used = np.zeros(most + 1, dtype=np.int64)
    for times, lengths in pack_lengths(counts):
        for offset, length in zip(np.r_[0, np.cumsum(lengths)], lengths):
            places.append((length, used[length], first, offset))
            used[length] += times
        first += times
    table = np.array(sorted(places), dtype=np.int64).reshape(-1, 4)

    groups = int(counts.max() // NUMBERED_ROWS) + 1
    order = [F.col(c).asc_nulls_first() for c in ("doc_id", "piece")]
    numbered = pieces.withColumn("__group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    sizes = numbered.groupBy("length", "__group").count()
    before = Window.partitionBy("length").orderBy("__group").rowsBetween(
        Window.unboundedPreceding, -1)
    sizes = small(store(sizes.select("length", "__group", F.coalesce(
        F.sum("count").over(before), F.lit(0)).alias("__before")), "packing"))
    numbered = numbered.withColumn("__index", F.row_number().over(
        Window.partitionBy("length", "__group").orderBy(*order))).join(sizes, ["length", "__group"])

    @F.arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def place(length: pa.Array, index: pa.Array) -> pa.Array:
        # Rows of the table are in order of length and first index; so are these joint keys.
        keys = table[:, 0].astype(float) * 2.0**40 + table[:, 1]
        n, i = length.to_numpy(), index.to_numpy()
        row = table[np.searchsorted(keys, n * 2.0**40 + i, "right") - 1]
        return pa.StructArray.from_arrays([pa.array(row[:, 2] + i - row[:, 1]),
                                           pa.array(row[:, 3])], ["sequence_id", "offset"])

    index = (F.col("__before") + F.col("__index") - 1).cast("bigint")
    return numbered.withColumn("__place", place(F.col("length").cast("bigint"), index)).select(
        *pieces.columns, "__place.sequence_id", "__place.offset")


def pack_documents(docs: DataFrame, tokenizer: str | None = None,
                   most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack whole documents: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    ``tokenizer`` is the path of a tokenizer file; by default byte_bpe_50k.json in the folder that
    TOKENIZER_DIR names. Null and empty texts take one token. Rows that repeat are packed like
    others. The tokens themselves come from :func:`token_pieces`, for :func:`pack` to place.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(store(token_pieces(docs, path, most, with_ids=False), "packing"), most)


def packed_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole corpus in sequences of 2,048 tokens, one row per piece."""
    return pack_documents(documents(spark, base_dir))
