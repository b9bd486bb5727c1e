"""Connected rings of devices and accounts linked by coupon activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..session import new_run_dir


def coupon_edges(action_log: DataFrame) -> DataFrame:
    """Distinct ``(mid, uid)`` pairs of coupon actions with both ids present."""
    return (action_log.where((F.col("evid") == "coupon") & F.col("mid").isNotNull()
                             & F.col("uid").isNotNull())
            .select("mid", "uid").distinct())


class _Stored:
    """Keeps steps as Parquet in a new shared folder, so that plans stay short and joins can split frequent keys."""

    def __init__(self, spark: SparkSession):
        self.spark, self.folder, self.steps = spark, new_run_dir(spark, "device_rings"), 0

    def __call__(self, rows: DataFrame) -> DataFrame:
        self.steps += 1
        path = f"{self.folder}/{self.steps}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)


def _merge_neighbours(links: DataFrame, turn: int) -> DataFrame:
    """For each linked device ``a``, the device ``into`` that it is merged into.

    That is the first of itself and its neighbours in an order that is drawn
    anew for each ``turn``; so long chains merge as fast as dense groups.
    """
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    rank = lambda device: F.struct(F.xxhash64(device, F.lit(turn)).alias("rank"), F.col(device).alias("mid"))
    first = both.groupBy("a").agg(F.min(rank("b")).alias("first"))
    return first.select("a", F.least("first", rank("a"))["mid"].alias("into"))


def merged_devices(links: DataFrame, stored: _Stored) -> DataFrame:
    """Per device of ``links`` (a, b): one device ``into`` of its component, the same for all of them.

    In each turn every device is merged into a neighbour, and only the links
    between merged devices are left for the next.  So the turns get shorter
    quickly, and all of them together move little more than the first.
    """
    turns = []
    while not links.isEmpty():
        into = stored(_merge_neighbours(links, len(turns)))
        turns.append(into)
        links = stored(links.join(into, "a").select(F.col("into").alias("a"), "b")
                       .join(into.withColumnRenamed("a", "b"), "b").select("a", F.col("into").alias("b"))
                       .where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    if not turns:
        return links.select("a", F.col("b").alias("into"))
    found = turns.pop()
    while turns:
        later = found.select(F.col("a").alias("into"), F.col("into").alias("last"))
        found = stored(turns.pop().join(later, "into", "left").select("a", F.coalesce("last", "into").alias("into")))
    return found


def device_account_components(action_log: DataFrame) -> DataFrame:
    """Per device: its component (smallest device id in it) and the component's size.

    Each account links its devices to the smallest of them.  That leaves a
    graph of devices alone, which :func:`merged_devices` merges.  Steps are
    joins and map-side-combined aggregations, so an account with very many
    devices is combined within each task.
    """
    stored = _Stored(action_log.sparkSession)
    edges = stored(coupon_edges(action_log))
    accounts = stored(edges.groupBy("uid").agg(F.min("mid").alias("b")))
    links = stored(edges.join(accounts, "uid").where("mid != b").select(F.col("mid").alias("a"), "b").distinct())
    held = accounts.groupBy(F.col("b").alias("mid")).agg(F.count("*").alias("held"))
    devices = stored(edges.select("mid").distinct().join(held, "mid", "left")
                     .join(merged_devices(links, stored).withColumnRenamed("a", "mid"), "mid", "left")
                     .select("mid", F.coalesce("into", "mid").alias("into"), "held"))
    sizes = stored(devices.groupBy("into").agg(F.min("mid").alias("component"), F.count("*").alias("devices"),
                                               F.sum("held").alias("accounts")))
    return devices.join(sizes, "into").select("mid", "component", "devices", "accounts")
