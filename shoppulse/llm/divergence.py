"""How differently the sources of a language use its words, exactly."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from ..session import work_dir

# What each byte of UTF-8 text becomes: terms are ASCII letters, in lower case, and all that is beyond ASCII.
LETTERS = np.frombuffer(bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256)),
                        np.uint8)
# Bytes of texts that a task counts at a time; a longer text is counted alone.
COUNTED_BYTES = 16 << 20
# A term counts if so many documents of its language have it.
MIN_DOCUMENTS = 30
# Probabilities are parts of this; every count is taken to be larger by SMOOTHING.
UNIT = 1_000_000_000
SMOOTHING = 5
# Side of a leaf of the tree, and about how many terms one tree has.
LEAF = 16
TREE_TERMS = 1024
COUNTS = "lang string, source string, term string, n long, docs long"


def _batch_counts(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Counts of each term in the documents of a batch, and in how many of them it is."""
    lang, source, text = docs.columns[0].dictionary_encode(), docs.columns[1].dictionary_encode(), docs.columns[2]
    words = pc.ascii_split_whitespace(text)
    found = words.flatten().dictionary_encode()
    term, size, sources = found.indices.to_numpy(), len(found.dictionary), len(source.dictionary)
    held = pc.binary_length(found.dictionary).to_numpy() > 0  # an empty one stands before a first space
    of_doc, n = np.unique((pc.list_parent_indices(words).to_numpy() * size + term)[held[term]], return_counts=True)
    group = lang.indices.to_numpy().astype(np.int64) * sources + source.indices.to_numpy()
    cells, at = np.unique(group[of_doc // size] * size + of_doc % size, return_inverse=True)
    return pa.RecordBatch.from_arrays(
        [lang.dictionary.take(pa.array(cells // size // sources)), source.dictionary.take(pa.array(cells // size % sources)),
         found.dictionary.take(pa.array(cells % size)), pa.array(np.bincount(at, n).astype(np.int64)),
         pa.array(np.bincount(at).astype(np.int64))], ["lang", "source", "term", "n", "docs"])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts over the texts that a task reads, ``COUNTED_BYTES`` at a time."""
    for batch in batches:
        text = batch.column(2)
        _, ends, data = text.buffers()
        letters = pa.py_buffer(LETTERS[np.frombuffer(data or b"", np.uint8)])
        batch = batch.set_column(2, "text", pa.Array.from_buffers(pa.string(), len(text), [None, ends, letters],
                                                                  offset=text.offset))
        part = np.cumsum(pc.binary_length(text).to_numpy().astype(np.int64)) // COUNTED_BYTES
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(text)]):
            yield _batch_counts(batch.slice(start, end - start))


def pair_excess(row: np.ndarray, column: np.ndarray, price: np.ndarray, unused: np.ndarray) -> np.ndarray:
    """Sums over columns of ``|price a - price b| - |unused a - unused b|`` for every two rows a < b.

    A cell that is not listed has its row's price ``unused``.  The matrix is a
    quadtree: a quadrant is kept if it has a listed cell.  For two groups of
    rows the tree is walked jointly, and a quadrant that neither has is left
    at once, as it adds nothing.
    """
    n = len(unused)
    unused = np.concatenate([unused, np.zeros(-n % LEAF, np.int64)])
    leaves: dict[tuple[int, int], np.ndarray] = {}
    for r, c, p in zip(row.tolist(), column.tolist(), price.tolist()):
        place = r // LEAF, c // LEAF
        if place not in leaves:
            leaves[place] = np.repeat(unused[place[0] * LEAF:(place[0] + 1) * LEAF, None], LEAF, axis=1)
        leaves[place][r % LEAF, c % LEAF] = p
    levels = [set(leaves)]
    while any(r or c for r, c in levels[-1]):
        levels.append({(r // 2, c // 2) for r, c in levels[-1]})
    found = np.zeros((len(unused), len(unused)), np.int64)

    def visit(level: int, a: int, b: int, c: int) -> None:
        kept = levels[level]
        if (a, c) not in kept and (b, c) not in kept:
            return
        if level:
            for x in (2 * a, 2 * a + 1):
                for y in (2 * b, 2 * b + 1):
                    if x <= y:
                        visit(level - 1, x, y, 2 * c)
                        visit(level - 1, x, y, 2 * c + 1)
            return
        at_a, at_b = slice(a * LEAF, (a + 1) * LEAF), slice(b * LEAF, (b + 1) * LEAF)
        own_a, own_b = unused[at_a, None], unused[at_b, None]
        prices = np.abs(leaves.get((a, c), own_a)[:, None, :] - leaves.get((b, c), own_b)[None, :, :])
        found[at_a, at_b] += prices.sum(axis=2) - LEAF * np.abs(own_a - own_b.T)

    if leaves:
        visit(len(levels) - 1, 0, 0, 0)
    return np.triu(found[:n, :n], 1)


def _tree_pairs(cells: pd.DataFrame) -> pd.DataFrame:
    """What the terms of one tree add to the distance of every two sources; each source has a row without a term."""
    row, sources = pd.factorize(cells["source"], sort=True)
    column, _ = pd.factorize(cells["term"])
    unused = np.zeros(len(sources), np.int64)
    unused[row[column < 0]] = cells["p"][column < 0]
    used = column >= 0
    excess = pair_excess(row[used], column[used], cells["p"].to_numpy(np.int64)[used], unused)
    a, b = np.nonzero(excess)
    return pd.DataFrame({"lang": cells["lang"].iloc[0], "a": sources[a], "b": sources[b], "excess": excess[a, b]})


def _price(count: str, total: str) -> Column:
    """The probability of a term with ``count`` of ``total`` occurrences; null if the language has no terms."""
    return F.expr(f"1 + ({UNIT}BD * ({count} + {SMOOTHING})) div nullif({total} + {SMOOTHING} * terms, 0)")


def source_divergence(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text",
                      top: int = 50) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source.

    Returns ``(lang, source, part, item, value, rank)``.  In part ``pair`` the
    items are the other sources of the language, by falling distance: the sum
    over the language's terms of the difference of their probabilities.  In
    part ``term`` they are the ``top`` terms that the source uses more than
    its language does, by the difference.  Equal values rank by item.

    Nulls count as empty text, and repeated rows as documents of their own.  A
    source without terms has the smoothed probabilities; a language without
    terms has distances of 0.  An empty table gives no rows.

    Tasks count terms before they are shuffled.  The matrix of counts is cut
    by terms into trees of about ``TREE_TERMS``, so a tree grows only with the
    number of sources.  Terms that neither of two sources uses are all priced
    at once.
    """
    work_dir(docs.sparkSession)
    named = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(a)
                          for c, a in ((lang, "lang"), (source, "source"), (text, "text"))])
    counts = (named.mapInArrow(_count_terms, COUNTS).repartition("lang", "term")
              .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    of_term = Window.partitionBy("lang", "term")
    cells = (counts.withColumns({"in_docs": F.sum("docs").over(of_term), "in_lang": F.sum("n").over(of_term)})
             .where(F.col("in_docs") >= MIN_DOCUMENTS).drop("docs", "in_docs").checkpoint())
    langs = cells.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("lang_total"))
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = (named.select("lang", "source").distinct().join(langs, "lang", "left")
               .join(totals, ["lang", "source"], "left").fillna(0, ["terms", "total"])
               .withColumn("unused", _price("0", "total")).checkpoint())
    priced = cells.join(sources, ["lang", "source"]).withColumn("p", _price("n", "total"))

    trees = F.ceil(F.col("terms") / TREE_TERMS)
    every_source = sources.where("terms > 0").select("lang", "source", F.lit(None).cast("string").alias("term"),
                                                     F.col("unused").alias("p"), F.explode(F.sequence(F.lit(0), trees - 1)))
    excess = (priced.select("lang", "source", "term", "p", F.pmod(F.xxhash64("term"), trees).alias("tree"))
              .union(every_source).groupBy("lang", "tree")
              .applyInPandas(_tree_pairs, "lang string, a string, b string, excess long")
              .groupBy("lang", "a", "b").agg(F.sum("excess").alias("excess")))
    a = sources.select("lang", "terms", F.col("source").alias("a"), F.col("unused").alias("at_a"))
    b = sources.select("lang", F.col("source").alias("b"), F.col("unused").alias("at_b"))
    alike = F.coalesce(F.col("terms") * F.abs(F.col("at_a") - F.col("at_b")), F.lit(0))
    pairs = (a.join(b, "lang").where("a < b").join(excess, ["lang", "a", "b"], "left")
             .withColumn("value", alike + F.coalesce("excess", F.lit(0))))
    both = F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
                   F.struct(F.col("b").alias("source"), F.col("a").alias("item")))
    pairs = pairs.select("lang", F.explode(both).alias("x"), "value").select("lang", "x.*", "value")

    marks = priced.withColumn("value", F.col("p") - _price("in_lang", "lang_total")).where("value > 0")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value",
                           F.row_number().over(order).alias("rank"))

    marked = ranked(marks.select("lang", "source", F.col("term").alias("item"), "value"), "term")
    return ranked(pairs, "pair").unionByName(marked.where(F.col("rank") <= top))
