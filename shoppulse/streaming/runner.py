"""Starting, bounding and reporting streaming queries."""

from __future__ import annotations

import json
import sys
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery, StreamingQueryListener

from ..sources.keyed import folder_names

# Micro-batch interval of the live jobs.
DEFAULT_TRIGGER = "5 seconds"
# Bounded runs process what is there and stop.
AVAILABLE_NOW = "available_now"


def with_trigger(writer: DataStreamWriter, trigger: str) -> DataStreamWriter:
    """``trigger`` is an interval such as ``"5 seconds"`` or ``"available_now"``."""
    if trigger == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


# Micro-batches whose counts are remembered.
KEPT_BATCHES = 1_000


@dataclass
class BatchCounts:
    """Rows written, failed and held in state per micro-batch (kept on the Spark driver)."""

    written: dict[int, int] = field(default_factory=dict)
    failed: dict[int, int] = field(default_factory=dict)
    state: dict[int, int] = field(default_factory=dict)

    def record(self, batch_id: int, written: int, failed: int = 0) -> None:
        self.written[batch_id] = written
        self.failed[batch_id] = failed
        for counts in (self.written, self.failed, self.state):
            counts.pop(batch_id - KEPT_BATCHES, None)


def counts_after_restart(spark: SparkSession, checkpoint: str) -> BatchCounts:
    """Counts for a query with one aggregation, which know the rows that its checkpoint holds in state."""
    finished = [int(n) for n in folder_names(spark, f"{checkpoint}/commits") if n.isdigit()]
    if not finished:
        return BatchCounts()
    return BatchCounts(state={max(finished): spark.read.format("statestore").load(checkpoint).count()})


REPORT_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("input_rows", T.LongType()),
    T.StructField("written_rows", T.LongType()),
    T.StructField("failed_rows", T.LongType()),
    T.StructField("state_rows", T.LongType()),
    T.StructField("state_rows_added", T.LongType()),
    T.StructField("dropped_by_watermark", T.LongType()),
    T.StructField("watermark", T.StringType()),
])


def batch_report(progress, counts: BatchCounts) -> dict:
    """One micro-batch as in ``REPORT_SCHEMA``.

    ``state_rows_added`` is the growth of the first stateful operator plus the
    rows it evicted: its new keys, such as new device-days.  It is NULL if the
    state before the batch is not known.
    """
    batch, ops = progress.batchId, progress.stateOperators
    added = None
    if ops:
        before = counts.state.get(batch - 1, None if batch else 0)
        counts.state[batch] = ops[0].numRowsTotal
        added = None if before is None else ops[0].numRowsTotal - before + ops[0].numRowsRemoved
    return {"batch_id": batch, "input_rows": progress.numInputRows, "written_rows": counts.written.get(batch),
            "failed_rows": counts.failed.get(batch), "state_rows": ops[0].numRowsTotal if ops else None,
            "state_rows_added": added, "dropped_by_watermark": sum(o.numRowsDroppedByWatermark for o in ops),
            "watermark": (progress.eventTime or {}).get("watermark")}


def progress_report(spark: SparkSession, query: StreamingQuery, counts: BatchCounts | None = None) -> DataFrame:
    """The query's recent micro-batches, one row each."""
    counts = counts or BatchCounts()
    return spark.createDataFrame([batch_report(p, counts) for p in query.recentProgress], REPORT_SCHEMA)


def run(query: StreamingQuery, trigger: str, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for a bounded query to finish; a live query is returned running."""
    if trigger == AVAILABLE_NOW:
        query.awaitTermination(timeout_s)
        if query.exception() is not None:
            raise query.exception()
    return query


class ProgressPrinter(StreamingQueryListener):
    """Prints one JSON line per micro-batch (see :func:`batch_report`).

    ``counts`` holds the :class:`BatchCounts` of queries by their id.
    """

    def __init__(self, out=None):
        self.out = out or sys.stdout
        self.counts: dict[str, BatchCounts] = {}

    def onQueryStarted(self, event):
        pass

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        pass

    def onQueryProgress(self, event):
        p = event.progress
        counts = self.counts.setdefault(str(p.id), BatchCounts())
        print(json.dumps({"query": p.name, **batch_report(p, counts)}), file=self.out, flush=True)
