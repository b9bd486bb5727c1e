"""Comparing the rows that share a key, inside tasks and in bounded memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

# Rows of one key that meet in one task; a larger group is cut into cells of this size.
CELL_ROWS = 1000
# Pairs that are compared at once.
PAIR_SLICE = 1 << 17


def lookup(rows: DataFrame, small: DataFrame, on: str | list[str], how: str = "left",
           most: int = 200_000) -> DataFrame:
    """Join ``rows`` with a table that is usually small.

    The table is counted first.  Up to ``most`` rows it is broadcast; beyond
    that both sides are shuffled.  The result is the same.
    """
    small = small.checkpoint()
    return rows.join(F.broadcast(small) if small.count() <= most else small, on, how)


def into_cells(rows: DataFrame, sizes: DataFrame, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Cut large groups into cells so that no task compares a whole one.

    ``rows`` has ``key`` and ``id`` (long) and the booleans ``left`` and
    ``right``: every left row of a key is to meet every right row of it.
    ``sizes`` has ``key`` and ``n``, its number of rows, for at least every
    key of more than ``cell_rows`` rows.  A group of p parts becomes p * p
    cells under keys of their own; a left row goes to the p cells of its row,
    a right row to the p cells of its column, so each pair meets once.
    """
    large = (sizes.where(F.col("n") > cell_rows)
             .select("key", F.ceil(F.col("n") / cell_rows).cast("int").alias("parts")).checkpoint())
    if large.isEmpty():
        return rows
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    cells = F.concat(
        F.when(F.col("left"), F.transform(every, lambda b: F.struct(
            own.alias("a"), b.alias("b"), F.lit(True).alias("l"),
            (F.col("right") & (b == own)).alias("r")))).otherwise(F.array()),
        F.when(F.col("right"), F.filter(F.transform(every, lambda a: F.struct(
            a.alias("a"), own.alias("b"), F.lit(False).alias("l"), F.lit(True).alias("r"))),
            lambda c: ~F.col("left") | (c["a"] != own))).otherwise(F.array()))
    spread = lookup(rows, large, "key")
    whole = F.array(F.struct(F.lit(-1).alias("a"), F.lit(-1).alias("b"),
                             F.col("left").alias("l"), F.col("right").alias("r")))
    cell = F.explode(F.when(F.col("parts").isNull(), whole).otherwise(cells))
    spread = spread.select("*", cell.alias("cell"))
    key = F.when(F.col("parts").isNull(), F.col("key")).otherwise(
        F.xxhash64("key", "cell.a", "cell.b"))
    return spread.select(*[{"key": key, "left": F.col("cell.l"), "right": F.col("cell.r")}
                           .get(c, F.col(c)).alias(c) for c in rows.columns])


def whole_runs(batches: Iterator[pa.RecordBatch], key: str = "key") -> Iterator[pa.Table]:
    """Cut a stream of batches sorted by ``key`` anew, so that no key is in two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def matches(keys: np.ndarray, left: np.ndarray, right: np.ndarray,
            most: int = PAIR_SLICE) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of every left row with every other right row of the same key, in slices."""
    lefts, rights = np.flatnonzero(left), np.flatnonzero(right)
    first = np.searchsorted(keys[rights], keys[lefts], "left")
    count = np.searchsorted(keys[rights], keys[lefts], "right") - first
    lefts, first, count = lefts[count > 0], first[count > 0], count[count > 0]
    ends = np.cumsum(count)
    at = 0
    while at < len(lefts):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + most, "right")))
        n = count[at:to]
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        i, j = np.repeat(lefts[at:to], n), rights[np.repeat(first[at:to], n) + within]
        yield i[i != j], j[i != j]
        at = to


def spanning_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect what the given ones connect: at most one for each node."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[:len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[x], label[y])
        new = label.copy()
        np.minimum.at(new, x, low)
        np.minimum.at(new, y, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    own = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[own], nodes[label[own]]
