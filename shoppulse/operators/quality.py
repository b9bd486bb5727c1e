"""Data-quality reports on the inputs: repeats, lateness, rejected lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

# Columns that differ between deliveries of the same message, per input;
# everything else is the message content.
DELIVERY_COLUMNS = {
    "launch_log": ["seq"],
    "action_log": ["seq"],
    "raw_log": ["seq", "received_at"],
    "order_info": ["arrival_ts"],
    "order_detail": ["arrival_ts"],
    "user_info": [],
    "change_entry": [],
}

# Lateness buckets: label and inclusive upper bound in milliseconds.
LATENESS_BUCKETS = [("0", 0), ("1s", 1_000), ("1m", 60_000), ("1h", 3_600_000),
                    ("1d", 86_400_000)]

# Rows per block of the blocked running maximum below.
SEQ_BLOCK = 1 << 20


def duplicate_counts(source: str, df: DataFrame) -> DataFrame:
    """One row ``(source, rows, distinct_rows, repeats)`` for one input.

    Rows are dealt out by content before they are counted.  Counting first, in
    the tasks that read the files, would hold nearly every row of a large file
    in memory, as few are repeated.
    """
    content = [c for c in df.columns if c not in DELIVERY_COLUMNS.get(source, [])]
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = df.select(*content).repartition(tasks, *content).groupBy(*content).agg(F.count("*").alias("n"))
    return groups.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
                      F.count("*").alias("distinct_rows")).select(
        F.lit(source).alias("source"), "rows", "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeats"))


def duplicate_messages(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated deliveries in each input: rows, distinct contents, repeats."""
    parts = [duplicate_counts(name, df) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def running_lateness(log: DataFrame) -> DataFrame:
    """``(seq, lateness)``: newest ``ts`` among earlier ``seq`` minus own ``ts``, floored at 0.

    A running maximum in ``seq`` order is computed in blocks of ``SEQ_BLOCK``
    consecutive ``seq`` values: a window inside each block, plus the maximum
    of all earlier blocks from a small per-block table.  No task ever sorts
    more than one block, whatever the table size.
    """
    rows = log.select("seq", "ts", F.floor(F.col("seq") / SEQ_BLOCK).alias("block"))
    block_max = rows.groupBy("block").agg(F.max("ts").alias("bmax"))
    # one row per block: tiny next to the log itself
    before = block_max.select("block", F.max("bmax").over(
        Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)).alias("prior"))
    inner = Window.partitionBy("block").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    with_inner = rows.withColumn("inner", F.max("ts").over(inner))
    joined = with_inner.join(before, "block", "left")
    newest = F.greatest(F.col("inner"), F.col("prior"))
    late = F.when(newest.isNull(), F.lit(0)).otherwise(F.greatest(newest - F.col("ts"), F.lit(0)))
    return joined.select("seq", late.cast("long").alias("lateness"))


def lateness_bucket(ms: F.Column) -> F.Column:
    expr = F.when(ms == 0, LATENESS_BUCKETS[0][0])
    for label, bound in LATENESS_BUCKETS[1:]:
        expr = expr.when(ms <= bound, label)
    return expr.otherwise("more")


def log_lateness(logs: dict[str, DataFrame]) -> DataFrame:
    """Rows per lateness bucket for each log, to choose a watermark delay."""
    out = None
    for name, df in logs.items():
        part = (running_lateness(df).groupBy(lateness_bucket(F.col("lateness")).alias("bucket"))
                .agg(F.count("*").alias("rows")).select(F.lit(name).alias("source"), "bucket", "rows"))
        out = part if out is None else out.unionByName(part)
    return out
