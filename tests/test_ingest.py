import datetime as dt
import json

from shoppulse.operators import quality
from shoppulse.schemas import RAW_LOG

RECEIVED = dt.datetime(2024, 6, 1, 0, 0, 5, tzinfo=dt.timezone.utc)
MS = 1717200005000


def _raw(spark, values):
    return spark.createDataFrame([(i, RECEIVED, v) for i, v in enumerate(values)], RAW_LOG)


def _entry(seq, table, event, rows, db="shop", kind="ROWDATA"):
    return (kind, db, table, event, [[{"name": n, "value": v} for n, v in r] for r in rows], seq)


def test_repeats_are_counted_only_after_rows_are_dealt_out(spark):
    counts = quality.duplicate_counts("raw_log", _raw(spark, ["a", "a", None, None, "b"]))
    assert [tuple(r) for r in counts.collect()] == [("raw_log", 5, 3, 2)]
    plan = counts._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.rindex("Exchange") > plan.rindex("HashAggregate")
