"""Contiguous shards of nearly equal byte size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ..session import work_dir

SHARDS = 24
# Bytes that a stored row takes besides its text.
ROW_BYTES = 8


def _numbered(before: dict[int, tuple[int, int]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add to each row the bytes and rows before it, given those before each partition."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = None
        for batch in batches:
            if not batch.num_rows:
                continue
            at = at or before[batch.column("part")[0].as_py()]
            size = batch.column("size").to_numpy()
            ends = at[0] + np.cumsum(size)
            yield (batch.append_column("offset", pa.array(ends - size))
                   .append_column("row", pa.array(at[1] + np.arange(len(size)))))
            at = int(ends[-1]), at[1] + len(size)
    return rows


def byte_shards(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shards: int = SHARDS) -> DataFrame:
    """Put documents into ``shards`` contiguous shards of nearly equal size.

    Documents are ordered by id (nulls first; ties by their text's checksum).
    Each partition's total gives the bytes before it, so every row knows its
    place in the whole; the order is cut at equal targets.  A shard's size is
    off the target by less than one row at either end, however the rows are
    skewed.  Returns ``doc_id``, ``size`` (UTF-8 bytes of the text, none if it
    is null, plus 8), ``text_crc32`` (0 if null), ``law``, ``shard`` from 0
    and ``slot``, the gapless place in the shard.  ``grown_shard`` is null: it
    belongs to laws by key.
    """
    work_dir(docs.sparkSession)
    content = F.coalesce(F.col(text), F.lit(""))
    order = ["doc_id", "text_crc32", "size", "tie"]
    placed = (docs.select(F.col(doc_id).alias("doc_id"), (F.octet_length(content) + ROW_BYTES).cast("long").alias("size"),
                          F.crc32(content).alias("text_crc32"), F.monotonically_increasing_id().alias("tie"))
              .repartitionByRange(*order).sortWithinPartitions(*order).drop("tie")
              .withColumn("part", F.spark_partition_id()).checkpoint())
    before, at = {}, (0, 0)
    totals = placed.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    for part in sorted(totals.collect()):
        before[part["part"]] = at
        at = at[0] + part["bytes"], at[1] + part["rows"]
    schema = "doc_id {}, size long, text_crc32 long, part int, offset long, row long"
    numbered = placed.mapInArrow(_numbered(before), schema.format(placed.schema["doc_id"].dataType.simpleString()))
    shard = F.floor(F.col("offset") / (F.lit(max(at[0], 1)) / shards)).cast("int")
    numbered = numbered.withColumn("shard", F.least(shard, F.lit(shards - 1)))
    first = numbered.groupBy("shard").agg(F.min("row").alias("first"))
    return numbered.join(F.broadcast(first), "shard").select(  # one row for each shard
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("row") - F.col("first")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
