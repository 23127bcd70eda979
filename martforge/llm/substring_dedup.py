"""Level-wise search for word sequences that documents share, and their removal.

Short windows come first: only where a window of half the length recurs in
another document is the full length tried, and only what recurs there is
doubled again.  At the first level each full window is represented by the
short window of smallest hash inside it, so equal full windows pick equal
representatives and a quarter of all positions suffices.

Within a batch of documents equal windows are merged before they are
shuffled: only the batch's smallest document speaks for a window, so a
passage found in a third of all documents sends one entry per batch.

Disk is the scarce thing here.  The words are shuffled once, and every level
reads them from there; windows are sent compressed, those of the first level by
a part of their hash, as a window taken for a repeat by mistake is found out at
the next level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.llm import common
from martforge.session import stored

#: Words taken together when windows are merged before the shuffle.
BATCH_WORDS = 1_000_000
#: Bytes of text whose windows one group answers for; groups are as many as the input needs.
GROUP_TEXT = 64 << 20
#: Bits dropped from the hashes of the short windows of the first level.
DROPPED_BITS = np.uint64(24)

#: Answers to documents, packed for many documents of one group, or windows that a group is asked about.
_ANSWER = "place int, docs binary, owner binary, hashes binary"
_MESSAGE = f"{_ANSWER}, asks boolean"
_NO_DOC = np.iinfo(np.int64).max

Candidates = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@cache
def _press() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=1)


def _shrunk(values: np.ndarray) -> bytes:
    """Compressed numbers: all first bytes, then all second ones and so on, so that unused high bytes cost nothing."""
    return _press().compress(np.ascontiguousarray(values).reshape(-1, 1).view(np.uint8).T.tobytes())


def _grown(blob: bytes, kind: type) -> np.ndarray:
    """The numbers that :func:`_shrunk` compressed."""
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(blob), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).reshape(-1).view(kind)


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id, row, words``: the words of each text, joined by blanks and compressed.

    Dealt out by ``row``, which is never null: searches and joins by ``row`` within one query then share this shuffle.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in common.groups(batches):
            words = [_press().compress(b" ".join(t.split())) for t in common.text_bytes(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["row"], pa.array(words, pa.binary())],
                                             names=["doc_id", "row", "words"])

    ids = docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("row"), "text")
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("row", T.LongType(), False),
                           T.StructField("words", T.BinaryType(), False)])
    return ids.mapInArrow(run, schema).repartition("row")


def _groups(docs: DataFrame) -> int:
    """How many groups windows are spread over: one per core at least, and more as the texts grow."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // GROUP_TEXT))


def _unpack(blob: bytes) -> list[bytes]:
    return zstandard.ZstdDecompressor().decompress(blob).split()


def _batches(batches: Iterator[pa.RecordBatch], replies: bool) -> Iterator[tuple]:
    """Documents in runs of about BATCH_WORDS words: ids, rows, word hashes, owners, earlier answers."""
    ids, rows, words, answers, size = [], [], [], [], 0
    for batch in common.groups(batches, "words", common.GROUP_BYTES // 4):
        told = batch["replies"].to_pylist() if replies else [None] * batch.num_rows
        for doc, row, blob, reply in zip(batch["doc_id"].to_pylist(), batch["row"].to_pylist(),
                                         batch["words"].to_pylist(), told, strict=True):
            if replies and not reply:
                continue
            hashes = common.hash_words(_unpack(blob))
            ids.append(_NO_DOC if doc is None else doc)
            rows.append(row)
            words.append(hashes)
            answers.append(_grown(reply, np.uint64) if reply else None)
            size += len(hashes)
            if size >= BATCH_WORDS:
                yield np.array(ids), np.array(rows), words, answers
                ids, rows, words, answers, size = [], [], [], [], 0
    if ids:
        yield np.array(ids), np.array(rows), words, answers


def smallest_windows(words: np.ndarray, short: int, length: int) -> np.ndarray:
    """Distinct hashes, shortened, of the ``short`` windows that represent the windows of ``length`` words."""
    hashes = common.window_hashes(words, short) >> DROPPED_BITS
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    least = hashes[:n].copy()
    for shift in range(1, length - short + 1):
        np.minimum(least, hashes[shift:shift + n], out=least)
    return np.unique(least)


def extended_windows(words: np.ndarray, repeated: np.ndarray, short: int, length: int, first: bool) -> np.ndarray:
    """Distinct hashes of the windows of ``length`` words that hold a repeated ``short`` window.

    ``first`` says that ``repeated`` comes from the first level, with shortened hashes.
    """
    hit = np.isin(common.window_hashes(words, short) >> (DROPPED_BITS if first else np.uint64(0)), repeated)
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    before = np.concatenate([[0], np.cumsum(hit)])
    return np.unique(common.window_hashes(words, length)[before[length - short + 1:][:n] > before[:n]])


def _entries(ids: np.ndarray, rows: np.ndarray, windows: list[np.ndarray], buckets: int,
             later_only: bool) -> Iterator[dict]:
    """Merge a batch's windows: answers known at once, and one entry per distinct window."""
    owner = np.repeat(np.arange(len(ids), dtype=np.uint32), [len(w) for w in windows])
    hashes = np.concatenate(windows)
    order = np.lexsort((ids[owner], hashes))
    owner, hashes = owner[order], hashes[order]
    if not len(hashes):
        return
    first = np.concatenate([[True], hashes[1:] != hashes[:-1]])
    least = ids[owner[first]][np.cumsum(first) - 1]
    later = ids[owner] > least
    known = later
    if not later_only:
        shared = np.logical_or.reduceat(later, np.flatnonzero(first))
        known = shared[np.cumsum(first) - 1]
    yield from _answers(rows, owner[known], hashes[known], buckets)
    # Rows that repeat the smallest id each wait for their own answer.
    asks = first | (~known & ~later)
    owner, hashes = owner[asks], hashes[asks]
    bucket = (hashes % np.uint64(buckets)).astype(np.int32)
    yield from _packed_by(bucket, np.stack([ids, rows]), owner, hashes, True)


def _packed_by(place: np.ndarray, docs: np.ndarray, owner: np.ndarray, hashes: np.ndarray, asks: bool) -> Iterator[dict]:
    """One message per distinct ``place``: columns of ``docs`` it needs, and for each hash the index of its owner there."""
    order = np.argsort(place, kind="stable")
    key, owner, hashes = place[order], owner[order], hashes[order]
    if len(key):
        starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        for start, stop in zip(starts, [*starts[1:], len(key)], strict=True):
            used, local = np.unique(owner[start:stop], return_inverse=True)
            yield {"place": int(key[start]), "docs": _shrunk(docs[..., used]), "owner": _shrunk(local.astype(np.uint32)),
                   "hashes": _shrunk(hashes[start:stop]), "asks": asks}


def _answers(rows: np.ndarray, owner: np.ndarray, hashes: np.ndarray, shards: int) -> Iterator[dict]:
    return _packed_by((rows % shards).astype(np.int32)[owner], rows, owner, hashes, False)


def _unpacked(pdf: pd.DataFrame, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents, owners and hashes of all messages of a group."""
    docs = [_grown(d, np.int64).reshape(width, -1) for d in pdf.docs]
    base = np.cumsum([0, *[d.shape[1] for d in docs]])
    owner = [_grown(o, np.uint32) + b for o, b in zip(pdf.owner, base, strict=False)]
    return np.concatenate(docs, axis=1), np.concatenate(owner), np.concatenate([_grown(h, np.uint64) for h in pdf.hashes])


def _repeats(packed: DataFrame, buckets: int, candidates: Candidates, replies: bool, later_only: bool) -> DataFrame:
    """``row, replies``: hashes of a document's candidate windows that also start in another one.

    With ``later_only`` the other document must have a smaller id.
    """
    schema = pa.schema([("place", pa.int32()), ("docs", pa.binary()), ("owner", pa.binary()), ("hashes", pa.binary()),
                        ("asks", pa.bool_())])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, rows, words, answers in _batches(batches, replies):
            windows = [candidates(w, a) for w, a in zip(words, answers, strict=True)]
            found = [*_entries(ids, rows, windows, buckets, later_only)]
            if found:
                yield pa.RecordBatch.from_pylist(found, schema=schema)

    def answer(pdf: pd.DataFrame) -> pd.DataFrame:
        asked, known = pdf[pdf.asks], pdf[~pdf.asks].drop(columns="asks")
        if asked.empty:
            return known
        (ids, rows), owner, hashes = _unpacked(asked, 2)
        order = np.argsort(hashes, kind="stable")
        owner, hashes = owner[order], hashes[order]
        starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
        group = np.repeat(np.arange(len(starts)), np.diff([*starts, len(hashes)]))
        own = ids[owner]
        repeated = own > np.minimum.reduceat(own, starts)[group]
        if not later_only:
            repeated = np.logical_or.reduceat(repeated, starts)[group]
        found = pd.DataFrame([*_answers(rows, owner[repeated], hashes[repeated], buckets)], columns=known.columns)
        return pd.concat([known, found]) if len(known) else found

    def gather(pdf: pd.DataFrame) -> pd.DataFrame:
        rows, owner, hashes = _unpacked(pdf, 1)
        told = rows[0][owner]
        order = np.argsort(told, kind="stable")
        told, hashes = told[order], hashes[order]
        starts = np.flatnonzero(np.concatenate([[True], told[1:] != told[:-1]]))
        return pd.DataFrame({"row": told[starts], "replies": [_shrunk(hashes[a:b]) for a, b in
                                                              zip(starts, [*starts[1:], len(told)], strict=True)]})

    # Answers known early take the way of the questions, so that nothing is computed or kept twice.
    answers = packed.mapInArrow(ask, _MESSAGE).groupBy("place").applyInPandas(answer, _ANSWER)
    return answers.groupBy("place").applyInPandas(gather, "row long, replies binary")


def repeated_windows(docs: DataFrame, length: int = 13, doublings: int = 0) -> tuple[DataFrame, DataFrame]:
    """Packed documents and, per row, the hashes of windows that also start in a document of smaller id.

    Windows of half of ``length`` are searched first, then ``length``, then ``doublings`` times twice
    the last; a level looks only at windows that hold a repeat of the level before.
    """
    packed, groups = _packed(docs), _groups(docs)
    short = (length + 1) // 2
    found = _repeats(packed, groups, lambda w, _: smallest_windows(w, short, length), False, False)
    for level in range(doublings + 1):
        told = packed.join(found, "row")
        found = _repeats(told, groups, lambda w, a, s=short, n=length, f=level == 0: extended_windows(w, a, s, n, f), True,
                         level == doublings)
        short, length = length, 2 * length
    return packed, found


def longest_repeats(docs: DataFrame, length: int = 13) -> DataFrame:
    """``row, repeated_length``: the longest of ``length``, twice that, ... at which a document repeats another.

    Doubles until no candidate survives.  ``row`` is ``xxhash64(doc_id, text)``.
    """
    packed, groups, short, found = _packed(docs), _groups(docs), (length + 1) // 2, None
    replies = _repeats(packed, groups, lambda w, _: smallest_windows(w, short, length), False, False)
    while True:
        replies = stored(_repeats(packed.join(replies, "row"), groups, lambda w, a, s=short, n=length, f=found is None:
                                extended_windows(w, a, s, n, f), True, False), "level")
        if replies.isEmpty():
            break
        level = replies.select("row", F.lit(length).alias("repeated_length"))
        found = level if found is None else found.unionByName(level)
        short, length = length, 2 * length
    if found is None:
        return replies.select("row", F.lit(0).alias("repeated_length"))
    return found.groupBy("row").agg(F.max("repeated_length").alias("repeated_length"))


def remove_repeats(docs: DataFrame, length: int = 13, with_text: bool = True) -> DataFrame:
    """Remove every word covered by a window of ``length`` words that also starts in a document of smaller id.

    ``docs`` has ``doc_id`` (a number) and ``text``.  Returns ``doc_id``, ``n_words``, ``n_removed``,
    ``kept_sha256`` and, with ``with_text``, ``kept_text`` (words kept, joined by one blank).  Words are
    parted by ASCII white space.  Null and empty texts have no words.  A row without id counts as the
    last one.  Repeated rows are one document and are treated alike.  Other columns are ignored.
    """
    common.require(docs, "doc_id", "text")
    packed, found = repeated_windows(docs, length)
    told = packed.join(found, "row", "left")
    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string" + ", kept_text string" * with_text
    names = ["doc_id", "n_words", "n_removed", "kept_sha256", *["kept_text"] * with_text]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in common.groups(batches, "words", common.GROUP_BYTES // 4):
            total, removed, digests, texts = [], [], [], []
            for blob, reply in zip(batch["words"].to_pylist(), batch["replies"].to_pylist(), strict=True):
                words = _unpack(blob)
                kept = words
                if reply:
                    starts = np.isin(common.window_hashes(common.hash_words(words), length),
                                     _grown(reply, np.uint64))
                    edges = np.zeros(len(words) + 1, np.int64)
                    edges[:len(starts)] += starts
                    edges[length:length + len(starts)] -= starts
                    kept = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
                text = b" ".join(kept)
                total.append(len(words))
                removed.append(len(words) - len(kept))
                digests.append(hashlib.sha256(text).hexdigest())
                texts.append(text.decode())
            columns = [batch["doc_id"], pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                       pa.array(digests, pa.string()), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns[:len(names)], names=names)

    return told.mapInArrow(cut, schema)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """For every document: words, words removed as repeats of earlier documents, and a digest of the rest."""
    return remove_repeats(spark.read.parquet(f"{root}/documents.parquet"), with_text=False)
