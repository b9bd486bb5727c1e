"""Near-duplicate texts by SimHash fingerprints, found with pigeonring filtering."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from ..session import new_run_dir, work_dir
from .components import connected_components
from .runs import CELL_ROWS, into_cells, matches, spanning_edges, whole_runs

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text as a signed integer; 0 if it has no word.

    Words are what ASCII white space separates, with A-Z in lower case.  A bit
    is set if it is set in more than half of the shingles' hashes, repeats
    included; a text of fewer words is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_digest
    join = b" ".join
    shingles = zip(*(words[k:] for k in range(shingle_words))) if len(words) > shingle_words else [words]
    hashes = np.frombuffer(b"".join([digest(join(s), HASH_SEED) for s in shingles]), np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16)], axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprint_column(text: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column."""
    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return of(text)


class Ring:
    """The 64 bits in ``max_distance + 1`` segments, arranged in a ring.

    If two fingerprints differ in at most d bits, some segment starts a chain
    in which the first l segments differ in at most l * d / (d + 1) bits, for
    every l: none in the first, at most one in the first two, and so on.  So
    it is enough to compare fingerprints that agree in a segment and differ in
    at most one bit of the next.
    """

    def __init__(self, max_distance: int):
        self.distance, self.count = max_distance, max_distance + 1
        cuts = [64 * i // self.count for i in range(self.count + 1)]
        self.bits = [range(a, b) for a, b in zip(cuts, cuts[1:])]
        masks = [sum(1 << b for b in bits) for bits in self.bits]
        # chains[l - 1][s]: the bits of the l segments from s on
        self.chains = np.array([[sum(masks[(s + k) % self.count] for k in range(length))
                                 for s in range(self.count)]
                                for length in range(1, self.count + 1)], np.uint64)

    def key(self, fingerprints: np.ndarray, start: int) -> np.ndarray:
        """Keys that agree where the two segments from ``start`` agree (others rarely do)."""
        mixed = (fingerprints & self.chains[1][start]) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed + np.uint64(start)).view(np.int64)

    def near_keys(self, fingerprints: np.ndarray, start: int) -> list[np.ndarray]:
        """The keys after changing no bit or one bit of the second segment."""
        flips = [0, *(1 << b for b in self.bits[(start + 1) % self.count])]
        return [self.key(fingerprints ^ np.uint64(f), start) for f in flips]

    def within(self, a: np.ndarray, b: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Positions of the pairs within the distance; longer and longer chains prune first."""
        differ, left = a ^ b, np.arange(len(a))
        for length in range(2, self.count + 1):
            bits = np.bitwise_count(differ[left] & self.chains[length - 1][start[left]])
            left = left[bits <= length * self.distance // self.count]
        return left


def _keyed(ring: Ring, seek: bool = True) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Right rows under each fingerprint's own keys and, to ``seek``, left rows under the near ones."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("id").to_numpy().view(np.uint64)
            for start in range(ring.count):
                sought = ring.near_keys(own, start) if seek else []
                keys = np.concatenate([ring.key(own, start), *sought])
                right = np.arange(len(keys)) < len(own)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), pa.array(np.tile(own.view(np.int64), 1 + len(sought))),
                     pa.array(np.full(len(keys), start, np.int32)), pa.array(~right), pa.array(right)],
                    ["key", "id", "start", "left", "right"])
    return rows


def _linked(ring: Ring) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches):
            ids, start = table["id"].to_numpy(), table["start"].to_numpy()
            left = table["left"].to_numpy()
            for i, j in matches(table["key"].to_numpy(), left, table["right"].to_numpy()):
                once = (ids[i] < ids[j]) & (start[i] == start[j])
                i, j = i[once], j[once]
                near = ring.within(ids[i].view(np.uint64), ids[j].view(np.uint64), start[i])
                if len(near):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x) for x in spanning_edges(ids[i[near]], ids[j[near]])], ["a", "b"])
    return links


def fingerprint_links(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE,
                      cell_rows: int = CELL_ROWS) -> DataFrame:
    """Edges ``a``, ``b`` that connect fingerprints at most ``max_distance`` bits apart.

    ``fingerprints`` has one column of distinct 64-bit integers.  Within a
    group of near ones only spanning edges are returned, never all its pairs.
    """
    if max_distance < 1:
        raise ValueError("equal fingerprints need no links; max_distance starts at 1")
    ring = Ring(max_distance)
    fingerprints, schema = fingerprints.toDF("id"), "key long, id long, start int, left boolean, right boolean"
    # a key gets many rows only if many fingerprints hold it or one near it
    held = (fingerprints.mapInArrow(_keyed(ring, seek=False), schema).groupBy("key", "start")
            .agg(F.count("*").alias("n"), F.min("id").alias("id")).where(F.col("n") > cell_rows))
    sizes = held.mapInArrow(_around(ring), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    dealt = into_cells(fingerprints.mapInArrow(_keyed(ring), schema), sizes, cell_rows).repartition("key").sortWithinPartitions("key")
    return dealt.mapInArrow(_linked(ring), "a long, b long")


def _around(ring: Ring) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The keys that seek or hold a key's fingerprints, each with their number."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key_id, start, n in zip(batch.column("id").to_numpy(), batch.column("start").to_numpy(),
                                        batch.column("n").to_numpy()):
                keys = np.concatenate(ring.near_keys(np.array([key_id]).view(np.uint64), int(start)))
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.full(len(keys), n))], ["key", "n"])
    return rows


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle_words: int = SHINGLE_WORDS,
                          max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Groups of near-duplicate texts.

    Returns one row for each document with ``row_id``, ``id``, ``fingerprint``
    (long), ``group`` (a fingerprint that names its group) and
    ``component_id``, the smallest id in the group.  Texts that are null,
    empty or white space have the fingerprint 0 and are linked like any other.
    Documents without an id take part; ``component_id`` is null only where a
    whole group has none.  Repeated rows and ids are kept.  Copies are
    compared once for all of them.
    """
    return _groups(docs.withColumn("row_id", F.monotonically_increasing_id()), doc_id, text, shingle_words, max_distance)


def _groups(numbered: DataFrame, doc_id: str, text: str, shingle_words: int, max_distance: int) -> DataFrame:
    """Groups of documents that have a ``row_id``."""
    work_dir(numbered.sparkSession)
    marked = numbered.select("row_id", F.col(doc_id).alias("id"),
                             fingerprint_column(text, shingle_words).alias("fingerprint")).checkpoint()
    single = marked.groupBy("fingerprint").agg(F.min("id").alias("least")).checkpoint()
    links = fingerprint_links(single.select("fingerprint"), max_distance)
    linked = (connected_components(links).withColumnsRenamed({"node": "fingerprint", "component": "group"})
              .join(single, "fingerprint").checkpoint())
    least = linked.groupBy("group").agg(F.min("least").alias("component_id"))
    named = linked.join(least, "group").select("fingerprint", "group", "component_id").union(
        single.join(linked, "fingerprint", "left_anti").select("fingerprint", "fingerprint", "least"))
    return marked.join(named.checkpoint(), "fingerprint")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         shingle_words: int = SHINGLE_WORDS,
                         max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: the first with the smallest id.

    The documents are stored once with their row numbers.  Numbers given in
    two scans can differ, as files are split by the cores at hand.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "numbered")
    docs.select(F.monotonically_increasing_id().alias("row_id"), F.struct(*docs.columns).alias("doc")).write.parquet(folder)
    rows = spark.read.parquet(folder)
    groups = _groups(rows, f"doc.{doc_id}", f"doc.{text}", shingle_words, max_distance)
    first = F.min(F.struct(F.col("id").isNull(), "id", "row_id"))
    kept = groups.groupBy("group").agg(first.alias("first")).select("first.row_id")
    return rows.join(kept.hint("shuffle_hash"), "row_id", "left_semi").select("doc.*")
