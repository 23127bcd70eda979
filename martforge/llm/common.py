"""Shared pieces of the corpus operators: Arrow passes over documents, word hashes, scratch tables.

The operators hash words and word windows to 64 bits.  Two different windows
of a corpus of n windows collide with probability n^2 / 2^65.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Distinct words a worker remembers before it starts afresh.
WORD_MEMO = 200_000
#: Bytes of text worked on at once within an Arrow batch; a longer text is still taken whole.
GROUP_BYTES = 8 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FINISH = np.uint64(0xBF58476D1CE4E5B9)


class Memo(dict):
    """What a worker remembers for one operator; the next operator's memo takes its memory."""

    used: Memo | None = None

    def use(self) -> Memo:
        if Memo.used is not self:
            if Memo.used is not None:
                Memo.used.clear()
            Memo.used = self
        return self


class WordHashes(Memo):
    """Maps a word to its 64-bit hash and remembers it."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORD_MEMO:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


word_hashes = WordHashes()


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(word_hashes.use().__getitem__, words), np.uint64, len(words))


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every window of ``length`` consecutive word hashes."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = words[:n].copy()
    for shift in range(1, length):
        out *= _MULTIPLIER
        out += words[shift:shift + n]
    out ^= out >> np.uint64(32)
    out *= _FINISH
    out ^= out >> np.uint64(29)
    return out


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; null counts as empty."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [t or b"" for t in column.cast(kind).to_pylist()]


def groups(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = GROUP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``limit`` bytes of text, or one longer row."""
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0), np.int64)
        ends = np.cumsum(sizes)
        start = 0
        while start < len(sizes):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def add_columns(df: DataFrame, compute: Callable[[pa.RecordBatch], list[pa.Array]],
                fields: Sequence[T.StructField], text: str = "text") -> DataFrame:
    """Append ``fields`` derived from each Arrow batch; a column already so named is replaced.

    ``compute`` sees all columns of ``df`` and returns one array per field.
    """
    replaced = {f.name.lower() for f in fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in replaced]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches, text):
            columns = [batch[n] for n in names] + list(compute(batch))
            yield pa.RecordBatch.from_arrays(columns, names=names + [f.name for f in fields])

    return df.mapInArrow(run, T.StructType(kept + list(fields)))


def require(df: DataFrame, *columns: str) -> None:
    missing = [c for c in columns if c.lower() not in {n.lower() for n in df.columns}]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
