"""Benchmark decontamination with a broadcast set of test n-grams.

Benchmark texts are cut into windows of normalised words.  The windows, in
blocks of bounded size, are broadcast one after the other; each document is
scanned once per block.  A window whose hash is in the set is compared word by
word before it counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.llm import common
from martforge.session import stored

#: Benchmark windows broadcast at once; a larger benchmark takes several scans.
BLOCK_WINDOWS = 200_000

#: Upper-case letters become lower-case; every other ASCII character but digits and letters parts words.
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
_WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")

HIT_COLUMNS = [T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
               T.StructField("hit_words", T.BinaryType()),
               T.StructField("hit_items", T.ArrayType(T.StringType()))]


def normal_words(text: bytes) -> list[bytes]:
    """Lower-cased words of letters, digits and non-ASCII characters."""
    return text.translate(_NORMAL).split()


class BenchmarkWindows:
    """Windows of benchmark words, by length and hash, with the items that hold them."""

    def __init__(self, items: list[tuple[str | None, bytes]], width: int):
        self.by_length: dict[int, dict[int, dict[tuple[bytes, ...], set]]] = {}
        for item, text in items:
            words = normal_words(text)
            length = min(width, len(words))
            if length:
                table = self.by_length.setdefault(length, {})
                for at, h in enumerate(common.window_hashes(common.hash_words(words), length).tolist()):
                    table.setdefault(h, {}).setdefault(tuple(words[at:at + length]), set()).add(item)
        # A bit per leading 20 hash bits dismisses nearly all corpus windows before any look-up.
        self.filters = {}
        for length, table in self.by_length.items():
            self.filters[length] = bits = np.zeros(1 << 20, bool)
            bits[np.fromiter(table, np.uint64, len(table)) >> np.uint64(44)] = True

    def scan(self, words: list[bytes], hashes: np.ndarray) -> tuple[np.ndarray, set]:
        """Which words lie in a test window, and the items met."""
        hit, items = np.zeros(len(words), bool), set()
        for length, table in self.by_length.items():
            found = common.window_hashes(hashes, length)
            for at in np.flatnonzero(self.filters[length][found >> np.uint64(44)]).tolist():
                holders = table.get(int(found[at]), {}).get(tuple(words[at:at + length]))
                if holders:
                    hit[at:at + length] = True
                    items |= holders
        return hit, items


def _blocks(benchmark: DataFrame, width: int) -> Iterator[BenchmarkWindows]:
    rows, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        text = (row[1] or "").encode()
        rows.append((row[0], text))
        size += len(normal_words(text)) + 1
        if size >= BLOCK_WINDOWS:
            yield BenchmarkWindows(rows, width)
            rows, size = [], 0
    if rows:
        yield BenchmarkWindows(rows, width)


def mark_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_words`` and ``hit_items`` to ``docs`` (needs ``text``).

    ``hit_words`` holds one byte per word, 1 where the word lies in a window of ``width`` consecutive
    words of a benchmark text (``item_id, text``; a shorter text is one window); ``hit_items`` lists
    those items' ids as sorted strings.  Null or empty texts have no words and match nothing; an item
    without id marks words but is not listed.  Columns of ``docs`` with these names are replaced, all
    others kept, as are repeated rows.
    """
    common.require(docs, "text")
    common.require(benchmark, "item_id", "text")
    spark = docs.sparkSession
    marked = docs.drop(*[f.name for f in HIT_COLUMNS])
    first, blocks = True, _blocks(benchmark, width)
    block = next(blocks, None) or BenchmarkWindows([], width)
    while block:
        tests = spark.sparkContext.broadcast(block)

        def compute(batch: pa.RecordBatch, tests=tests, first=first) -> list[pa.Array]:
            counts, sums, hits, items = [], [], [], []
            before = [(None, None)] * batch.num_rows if first else zip(
                batch["hit_words"].to_pylist(), batch["hit_items"].to_pylist(), strict=True)
            for text, (old_hit, old_items) in zip(common.text_bytes(batch["text"]), before, strict=True):
                words = normal_words(text)
                hit, found = tests.value.scan(words, common.hash_words(words))
                if old_hit:
                    hit |= np.frombuffer(old_hit, bool)
                counts.append(len(words))
                sums.append(int(hit.sum()))
                hits.append(hit.tobytes() if hit.any() else b"")
                items.append(sorted({i for i in found if i is not None} | set(old_items or ())))
            return [pa.array(counts, pa.int64()), pa.array(sums, pa.int64()), pa.array(hits, pa.binary()),
                    pa.array(items, pa.list_(pa.string()))]

        marked = common.add_columns(marked, compute, HIT_COLUMNS)
        first, block = False, next(blocks, None)
        if block:  # one block at a time takes memory, here and on the executors
            marked = stored(marked, "marked")
            tests.destroy()
    return marked


def decontaminate(docs: DataFrame, benchmark: DataFrame, width: int = 10, remove: str = "documents") -> DataFrame:
    """Drop what ``docs`` shares with a benchmark, keeping the columns of ``docs``.

    ``remove="documents"`` drops each document with a benchmark window, ``"spans"`` cuts only the words
    in such windows, with what stands between them, and keeps the document.  Null texts stay null.
    """
    marked = mark_leaks(docs, benchmark, width)
    if remove == "documents":
        return marked.filter(F.col("n_hit") == 0).select(*docs.columns)
    if remove != "spans":
        raise ValueError("remove is 'documents' or 'spans'")

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([cut_words(t, h) if h else t for t, h in
                          zip(batch["text"].to_pylist(), batch["hit_words"].to_pylist(), strict=True)], pa.string())]

    return common.add_columns(marked, compute, [docs.schema["text"]]).select(*docs.columns)


def full_width(benchmark: DataFrame, width: int = 10) -> DataFrame:
    """The rows of ``benchmark`` whose ``text`` has at least ``width`` words, so that each window of it is that long."""
    words = F.regexp_extract_all("text", F.lit(r"([^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+)"), F.lit(1))
    return benchmark.filter(F.size(words) >= width)


def cut_words(text: str, hit: bytes) -> str:
    """``text`` without each run of hit words, from the run's first character to its last."""
    kept, end, run = [], 0, None
    for word, flag in zip(_WORD.finditer(text), hit, strict=True):
        if flag:
            run = (run[0] if run else word.start(), word.end())
        elif run:
            kept.append(text[end:run[0]])
            end, run = run[1], None
    if run:
        kept.append(text[end:run[0]])
        end = run[1]
    return "".join(kept) + text[end:]


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """For every document: words shared with ``benchmark`` in runs of ten, and a digest of the items met."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    marked = mark_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return marked.select("doc_id", "n_words", "n_hit",
                         F.size("hit_items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
                         (F.col("n_hit") > 0).alias("contaminated"))
