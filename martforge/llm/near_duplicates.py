"""Jaccard join of documents on word n-grams with adaptive multi-match prefixes.

Each document is the set of its distinct word n-grams, ordered from rare to
common.  Two sets with Jaccard similarity t or more share at least ``m`` tokens
among their first ``n - ceil(t * n) + m`` ones, for any m.  A document whose
first tokens are common would meet many candidates, so its prefix is made
longer and more shared tokens are asked for before its sets are compared.

Documents with equal sets are one class from the start.  Classes that share a
prefix token meet in the group of the token's smallest holder; a group is
compared in pairs of bounded blocks, and of the links found only those that
connect its classes leave a task.  So the rows that travel grow with the
documents and not with the number of similar pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm import common
from martforge.operators.graph import connected_components
from martforge.session import stored

#: Hash slots in which token frequencies are counted; the counts are broadcast, so this bounds them.
SLOT_BITS = 22
#: Slots counted in one row of partial counts.
SEGMENT = 1 << 16
#: Partial counts of one segment that a task adds up.
MERGED_COUNTS = 256
#: Bytes of text or tokens that a task works on at once; a longer row is still taken whole.
BATCH_BYTES = 2 << 20
#: Every prefix asks for one shared token more per so many tokens that two similar sets may differ in.
SLACK_PER_MATCH = 2
#: Further shared tokens that a prefix of common tokens may ask for.
MORE_MATCHES = 6
#: Classes in a block, and their tokens, of which two blocks are compared at once; one longer text is still taken whole.
BLOCK = 512
BLOCK_TOKENS = 1 << 20
#: Columns of the token matrix multiplied at once.
MATRIX_COLUMNS = 4096


def shingles(text: bytes, width: int) -> np.ndarray:
    """Hashes of a text's distinct ``width``-word sequences; a shorter text is one sequence, one without words none."""
    words = common.hash_words(text.lower().split())
    if not len(words):
        return words
    return np.unique(common.window_hashes(words, min(width, len(words))))


def _signatures(docs: DataFrame, width: int) -> DataFrame:
    """One row per document (``row, doc_id, class, n_shingles``) and, per task, rows of token counts (``segment, part, counts``)."""
    schema = (f"row long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, class long, n_shingles long, "
              "segment int, part int, counts binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SLOT_BITS, np.uint16)
        kind = None
        for batch in common.groups(batches, limit=BATCH_BYTES):
            kind = batch["doc_id"].type
            classes, sizes = [], []
            for text in common.text_bytes(batch["text"]):
                found = shingles(text, width)
                slots = found >> np.uint64(64 - SLOT_BITS)
                counts[slots] = np.minimum(counts[slots], 65534) + 1
                classes.append(int(common.xxhash.xxh3_64_intdigest(found.tobytes())) - (1 << 63) if len(found) else None)
                sizes.append(len(found))
            n = len(sizes)
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["doc_id"], pa.array(classes, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.nulls(n, pa.int32()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())],
                names=["row", "doc_id", "class", "n_shingles", "segment", "part", "counts"])
        if kind is not None:
            parts = counts.reshape(-1, SEGMENT)
            n = len(parts)
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(n, pa.int64()), pa.nulls(n, kind), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()),
                 pa.array(range(n), pa.int32()), pa.array([TaskContext.get().partitionId()] * n, pa.int32()),
                 pa.array([p.astype(np.uint32).tobytes() for p in parts], pa.binary())],
                names=["row", "doc_id", "class", "n_shingles", "segment", "part", "counts"])

    return stored(docs.mapInArrow(run, schema), "signatures")


def _rarity(signatures: DataFrame) -> np.ndarray:
    """Token counts of all documents by hash slot, added up in rounds so that no task reads those of all others."""
    def add(pdf):
        total = np.zeros(SEGMENT, np.uint64)
        for counts in pdf.counts:
            total += np.frombuffer(counts, np.uint32)
        return pdf.head(1).assign(counts=np.minimum(total, 2**32 - 1).astype(np.uint32).tobytes())

    rows = signatures.filter("segment is not null").select("segment", "part", "counts")
    last = rows.agg(F.max("part")).first()[0]
    while last:
        rows = (rows.withColumn("part", F.floor(F.col("part") / MERGED_COUNTS).cast("int"))
                    .groupBy("segment", "part").applyInPandas(add, "segment int, part int, counts binary"))
        last //= MERGED_COUNTS
    counts = np.zeros(((1 << SLOT_BITS) // SEGMENT, SEGMENT), np.uint32)
    for row in rows.collect():
        counts[row.segment] = np.frombuffer(row.counts, np.uint32)
    return counts.reshape(-1)


def usual_matches(n, percent: int):
    """Shared prefix tokens that any set of ``n`` tokens asks for (a number or a Spark column)."""
    return 1 + ((100 - percent) * n / (100 * SLACK_PER_MATCH)).cast("long") if isinstance(n, Column) else (
        1 + (100 - percent) * n // (100 * SLACK_PER_MATCH))


def prefix(tokens: np.ndarray, counts: np.ndarray, usual: int, percent: int) -> tuple[np.ndarray, int, int]:
    """Tokens from rare to common, the prefix length and the number of matches it asks for.

    At most ``s / m`` documents share ``m`` of the prefix tokens if ``s`` is the sum of their counts.
    The prefix grows as long as that saves more comparisons, each as long as the document, than the
    added token costs in look-ups.  ``usual`` is what a slot counts by chance.
    """
    held = counts[tokens >> np.uint64(64 - SLOT_BITS)]
    order = np.lexsort((tokens, held))
    n = len(tokens)
    least = -(-percent * n // 100)
    matches = min(usual_matches(n, percent), least)
    most = min(matches + MORE_MATCHES, least)
    found = np.cumsum(np.maximum(held[order[:n - least + most]].astype(np.int64) - usual, 0))
    while matches < most:
        now, longer = found[n - least + matches - 1], found[n - least + matches]
        if longer + n * longer / (matches + 1) >= now + n * now / matches:
            break
        matches += 1
    return tokens[order], n - least + matches, matches


def _prefixes(docs: DataFrame, counts, usual: int, width: int, percent: int) -> DataFrame:
    """``row`` and the upper 48 bits of the tokens of its prefix, enough to find candidates."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in common.groups(batches, limit=BATCH_BYTES):
            found = [prefix(shingles(t, width), counts.value, usual, percent) for t in common.text_bytes(batch["text"])]
            tokens = pa.array([(t[:n] >> np.uint64(16)).view(np.int64) for t, n, _ in found], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["row"], tokens], names=["row", "tokens"])

    return docs.select("row", "text").mapInArrow(run, "row long, tokens array<long>")


def pack_tokens(tokens: np.ndarray) -> bytes:
    """The upper 48 bits of each hash, enough to tell the tokens of two documents apart."""
    return np.ascontiguousarray(tokens.astype("<u8").view("<u2").reshape(-1, 4)[:, 1:]).tobytes()


def unpack_tokens(packed: bytes) -> np.ndarray:
    parts = np.zeros((len(packed) // 6, 4), "<u2")
    parts[:, 1:] = np.frombuffer(packed, "<u2").reshape(-1, 3)
    return parts.view("<u8").reshape(-1)


def _sets(texts: DataFrame, counts, usual: int, width: int, percent: int) -> DataFrame:
    """``class, blocks`` with the whole ordered set, prefix length and matches asked for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in common.groups(batches, limit=BATCH_BYTES):
            found = [prefix(shingles(t, width), counts.value, usual, percent) for t in common.text_bytes(batch["text"])]
            tokens, lengths, matches = zip(*found, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch["class"], batch["blocks"], pa.array(map(pack_tokens, tokens), pa.binary()),
                 pa.array(lengths, pa.int32()), pa.array(matches, pa.int32())],
                names=["class", "blocks", "tokens", "length", "matches"])

    kept = texts.select("class", "blocks", "text")
    return kept.mapInArrow(run, f"class long, blocks {kept.schema['blocks'].dataType.simpleString()}, "
                                "tokens binary, length int, matches int")


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many tokens each two sets share."""
    tokens = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(tokens, return_inverse=True, return_counts=True)
    common_tokens = count > 1
    place = np.cumsum(common_tokens) - 1
    kept = common_tokens[column]
    owner, column = owner[kept], place[column[kept]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, MATRIX_COLUMNS):
        a, b = np.searchsorted(column, [start, start + MATRIX_COLUMNS])
        matrix = np.zeros((len(sets), min(MATRIX_COLUMNS, int(column[b - 1]) - start + 1)), np.float32)
        matrix[owner[a:b], column[a:b] - start] = 1
        shared += matrix @ matrix.T
    return shared


def linked(sets: list[np.ndarray], lengths: np.ndarray, matches: np.ndarray, percent: int) -> np.ndarray:
    """Pairs (i < j) of sets whose similarity reaches ``percent``, one row each."""
    asked = np.minimum(matches[:, None], matches[None])
    candidate = np.triu(overlaps([s[:n] for s, n in zip(sets, lengths, strict=True)]) >= asked, 1)
    met = np.flatnonzero(candidate.any(axis=0) | candidate.any(axis=1))
    if not len(met):
        return np.empty((0, 2), np.int64)
    shared = overlaps([sets[i] for i in met]).astype(np.int64)
    sizes = np.array([len(sets[i]) for i in met])
    close = 100 * shared >= percent * (sizes[:, None] + sizes[None] - shared)
    return met[np.argwhere(close & candidate[np.ix_(met, met)])]


def _roots(n: int, links: np.ndarray) -> np.ndarray:
    """The smallest member of each item's component."""
    root = np.arange(n)
    while len(links):
        low = np.minimum(root[links[:, 0]], root[links[:, 1]])
        new = root.copy()
        np.minimum.at(new, root[links[:, 0]], low)
        np.minimum.at(new, root[links[:, 1]], low)
        new = new[new]
        if (new == root).all():
            break
        root = new[root]
    return root


def _compare(members: DataFrame, percent: int) -> DataFrame:
    """``class, link``: classes connected within a pair of blocks name the same ``link``."""
    schema = "class long, link long"

    def finish(rows: list[dict]) -> Iterator[pa.RecordBatch]:
        rows = [*{r["class"]: r for r in rows}.values()]
        if len(rows) < 2:
            return
        sets = [unpack_tokens(r.pop("tokens")) for r in rows]
        links = linked(sets, np.array([r["length"] for r in rows]), np.array([r["matches"] for r in rows]), percent)
        root = _roots(len(rows), links)
        at = np.unique(links)
        if len(at):
            classes = np.array([r["class"] for r in rows])
            yield pa.RecordBatch.from_arrays([pa.array(classes[at]), pa.array(classes[root[at]])], names=["class", "link"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows = None, []
        for batch in common.groups(batches, "tokens", BATCH_BYTES):
            for row in batch.to_pylist():
                if (row["leader"], row["first"], row["second"]) != key:
                    yield from finish(rows)
                    key, rows = (row["leader"], row["first"], row["second"]), []
                rows.append(row)
        yield from finish(rows)

    keys = ["leader", "first", "second"]
    return members.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def _grouped(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``row, doc_id, n_shingles, component_id, label`` per row; ``label`` names the component, null without words."""
    spark = docs.sparkSession
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    signatures = _signatures(keyed, width)
    known = signatures.filter("segment is null").select("row", "doc_id", "class", "n_shingles")
    rarity = _rarity(signatures)
    usual = int(np.median(rarity))
    counts = spark.sparkContext.broadcast(rarity)

    classes = stored(known.filter("class is not null").groupBy("class")
                          .agg(F.min("row").alias("row"), F.min("doc_id").alias("doc_id"),
                               F.min("n_shingles").alias("n_shingles")), "classes")
    tokens = stored(_prefixes(keyed, counts, usual, width, percent)
                    .join(classes.select("row", "class"), "row")
                    .select("class", F.explode("tokens").alias("token")), "prefixes")
    shared = stored(tokens.groupBy("token").agg(F.min("class").alias("leader"), F.max("class").alias("last"))
                          .filter("leader < last").select("token", "leader"), "shared")
    met = stored(tokens.join(shared, "token").select("leader", "class"), "met")
    # A partner has at least ``percent`` of a set's size, and so asks for at least so many shared tokens.
    enough = (met.groupBy("class").agg(F.count(F.lit(1)).alias("matches")).join(classes, "class")
                 .filter(F.col("matches") >= usual_matches(F.floor(percent * F.col("n_shingles") / 100), percent)))
    wanted = stored(enough.select("row", "class", "n_shingles"), "wanted")
    groups = stored(met.join(wanted.select("class", "n_shingles"), "class").distinct(), "groups")

    # Blocks: a group of k blocks is compared in k * (k + 1) / 2 pairs of blocks.
    sizes = stored(groups.groupBy("leader").agg(F.count(F.lit(1)).alias("members"), F.sum("n_shingles").alias("tokens"))
                         .filter("members > 1")
                         .select("leader", F.ceil(F.greatest(F.col("members") / BLOCK, F.col("tokens") / BLOCK_TOKENS))
                                            .cast("int").alias("blocks")), "blocks")
    own = F.pmod(F.xxhash64("class", "leader"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.col("leader"), F.least(own, other).alias("first"), F.greatest(own, other).alias("second")))
    members = (groups.join(sizes, "leader").groupBy("class").agg(F.flatten(F.collect_list(pairs)).alias("blocks"))
                     .join(wanted.select("row", "class"), "class"))
    # The join is on rows of full texts, of which each is needed once however many groups it is in.
    texts = keyed.hint("merge").join(members, "row")
    links = _compare(_sets(texts, counts, usual, width, percent)
                     .select("class", "tokens", "length", "matches", F.inline("blocks")), percent)

    labels = connected_components(links, [], "class", "link")
    components = classes.join(labels, "class", "left").select(
        "class", "doc_id", F.coalesce("label", "class").alias("label"))
    smallest = stored(components.groupBy("label").agg(F.min("doc_id").alias("component_id")), "components")
    named = stored(components.join(smallest, "label").select("class", "label", "component_id"), "named")
    return (known.join(named, "class", "left")
                 .select("row", "doc_id", "n_shingles", "label",
                         F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
                          .alias("component_id")))


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``).

    Documents link when their sets of distinct ``width``-word sequences (ASCII letters lower-cased,
    words parted by ASCII white space) have a Jaccard similarity of ``percent`` / 100 or more;
    ``component_id`` is the smallest id reachable by links, its own included.  Null and empty texts
    have no set and link with nothing; repeated rows each keep their row.  A row without id can link
    others and takes their component, or none.  Other columns are ignored.
    """
    common.require(docs, "doc_id", "text")
    return _grouped(docs, width, percent).select("doc_id", "n_shingles", "component_id")


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Keep one row of each group of similar documents, that of the smallest id; all columns stay.

    Rows with the same id and text count once.  Rows without words are kept, as are rows that share
    an id but are not similar.
    """
    common.require(docs, "doc_id", "text")
    grouped = stored(_grouped(docs, width, percent), "grouped")
    first = (grouped.filter("label is not null").groupBy("label")
                    .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
                    .select("first.row"))
    kept = first.unionByName(grouped.filter("label is null").select("row").distinct())
    key = "_near_duplicate_row"
    return (docs.withColumn(key, F.xxhash64("doc_id", "text"))
                .join(kept.withColumnRenamed("row", key), key, "left_semi")
                .dropDuplicates([key]).select(*docs.columns))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of all ``documents`` that share nine tenths of their three-word sequences."""
    return similar_documents(spark.read.parquet(f"{root}/documents.parquet"), width=3, percent=90)
