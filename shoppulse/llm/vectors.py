"""Near-duplicate embeddings by Euclidean locality-sensitive hashing and exact cosines."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ..session import work_dir
from .components import connected_components
from .runs import CELL_ROWS, into_cells, matches, spanning_edges, whole_runs

MIN_COSINE = 0.9
# Width of a quantisation step for vectors of length 1, chosen for a good
# trade between near and unrelated vectors at a cosine of 0.9.
STEP = 2.0
# Share of pairs at exactly the smallest cosine that meet in some table.
RECALL = 0.95
# Unrelated vectors that a vector may meet in a table, on average.
CROWD = 50
SEED = 7


def meet_probability(distance: float, step: float = STEP) -> float:
    """Chance that one quantised Gaussian projection is equal for two vectors this far apart."""
    r = step / distance
    return math.erf(r / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


def table_plan(n: int, min_cosine: float = MIN_COSINE, recall: float = RECALL) -> tuple[int, int]:
    """Projections in a table, and tables, for ``n`` vectors.

    More vectors need longer keys to keep buckets of unrelated (orthogonal)
    vectors small, and longer keys need more tables to keep the recall.
    """
    near = meet_probability(math.sqrt(2 - 2 * min_cosine))
    far = meet_probability(math.sqrt(2))
    length = max(6, math.ceil(math.log(max(n, 1) / CROWD + 1) / -math.log(far)))
    return length, math.ceil(math.log(1 - recall) / math.log(1 - near ** length))


def _hashed(length: int, tables: int, seed: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add to each vector its bucket in every table, as 32-bit numbers."""
    def projections(dims: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rng = np.random.default_rng([seed, dims])
        return (rng.standard_normal((dims, length * tables)), rng.uniform(0, STEP, length * tables),
                rng.integers(1, 1 << 62, length, dtype=np.int64) | 1)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector")
            flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            sizes = np.diff(vectors.offsets.to_numpy())
            starts = np.cumsum(sizes) - sizes
            buckets = np.zeros((len(sizes), tables), np.int32)
            for dims in np.unique(sizes):
                of = np.flatnonzero(sizes == dims)
                x = flat[starts[of][:, None] + np.arange(dims)]
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                a, shift, mix = projections(int(dims))
                steps = np.floor((x @ a + shift) / STEP).astype(np.int64).reshape(len(of), tables, length)
                buckets[of] = (steps * mix).sum(2) >> 32
            lists = pa.ListArray.from_arrays(np.arange(0, buckets.size + 1, tables, dtype=np.int32), buckets.ravel())
            yield pa.RecordBatch.from_arrays([batch.column("id"), vectors, batch.column("copies"), lists],
                                             ["id", "vector", "copies", "buckets"])
    return rows


def _linked(min_cosine: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per task: how many vectors each is linked to (rows a = b), and edges that connect them.

    A pair that meets in several tables counts in the first of them.
    """
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches):
            table = table.combine_chunks()
            ids, copies, nth = (table[c].to_numpy() for c in ("id", "copies", "nth"))
            vectors, lists = table["vector"].chunk(0), table["buckets"].chunk(0)
            flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            sizes = np.diff(vectors.offsets.to_numpy())
            starts = np.cumsum(sizes) - sizes
            buckets = lists.flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
            norms = np.sqrt(np.add.reduceat(flat * flat, starts))
            for i, j in matches(table["key"].to_numpy(), table["left"].to_numpy(zero_copy_only=False),
                                table["right"].to_numpy(zero_copy_only=False)):
                near = []
                for at in range(0, len(i), 1 << 14):
                    a, b = i[at:at + (1 << 14)], j[at:at + (1 << 14)]
                    same = np.flatnonzero(sizes[a] == sizes[b])
                    for dims in np.unique(sizes[a[same]]):
                        of = same[sizes[a[same]] == dims]
                        x, y = (flat[starts[v[of]][:, None] + np.arange(dims)] for v in (a, b))
                        cosine = np.einsum("nd,nd->n", x, y) / (norms[a[of]] * norms[b[of]])
                        near.append(at + of[cosine >= min_cosine])
                near = np.concatenate(near) if near else np.zeros(0, np.int64)
                first = (buckets[i[near]] == buckets[j[near]]).argmax(1)
                near = near[first == nth[i[near]]]
                if not len(near):
                    continue
                a, b = i[near], j[near]
                own, where = np.unique(a, return_inverse=True)
                number = np.bincount(where, copies[b]).astype(np.int64)
                x, y = spanning_edges(ids[a], ids[b])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([ids[own], x])), pa.array(np.concatenate([ids[own], y])),
                     pa.array(np.concatenate([number, np.zeros(len(x), np.int64)]))], ["a", "b", "n"])
    return links


def near_duplicate_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
                           min_cosine: float = MIN_COSINE, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Vectors linked by a cosine of at least ``min_cosine``.

    Returns one row for each vector: ``vec_id``, ``n_links`` (other vectors
    linked directly), ``component_id`` (the smallest id reachable by links,
    its own included) and ``kept`` (it has the smallest id).  Vectors are
    scaled to length 1, projected at random and quantised; those that agree in
    all projections of some table are compared exactly, in double precision.
    Equal vectors are compared once for all of them.  Vectors of different
    lengths never link; nor do vectors that are null, empty or zero or have a
    null or non-finite component, which get no link and their own id.
    """
    work_dir(vectors.sparkSession)
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    usable = (F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
              & F.exists("vector", lambda x: x != 0))
    rows = rows.withColumn("vector", F.when(usable, F.col("vector")))
    single = (rows.where("vector is not null").groupBy("vector")
              .agg(F.count("*").alias("copies"), F.min("vec_id").alias("least"))
              .withColumn("id", F.monotonically_increasing_id()).checkpoint())
    length, tables = table_plan(single.count(), min_cosine)
    hashed = single.select("id", "vector", "copies").mapInArrow(
        _hashed(length, tables, SEED), "id long, vector array<double>, copies long, buckets array<int>").checkpoint()

    def keyed(*columns: str) -> DataFrame:
        return (hashed.select(*columns, F.posexplode("buckets").alias("nth", "bucket"))
                .withColumn("key", F.shiftleft(F.col("nth").cast("long"), 32) + F.col("bucket")).drop("bucket"))

    sizes = keyed().groupBy("key").agg(F.count("*").alias("n"))
    both = keyed("id", "vector", "copies", "buckets").withColumns({"left": F.lit(True), "right": F.lit(True)})
    found = (into_cells(both, sizes, cell_rows).repartition("key").sortWithinPartitions("key")
             .mapInArrow(_linked(min_cosine), "a long, b long, n long").checkpoint())
    groups = connected_components(found.where("a != b").select("a", "b"))
    counts = found.where("a = b").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    named = (single.join(groups, single["id"] == groups["node"], "left").join(counts, "id", "left")
             .select("vector", "least", F.coalesce("component", "id").alias("component"),
                     (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.join(least, "component").select("vector", "n_links", "component_id").checkpoint()
    component = F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return rows.join(named, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))
