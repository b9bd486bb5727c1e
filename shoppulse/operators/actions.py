"""Reports over in-app actions: accounts, coupons, pages and the hourly mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..functions import log_date, log_hour


def shared_accounts(action_log: DataFrame, min_devices: int = 3) -> DataFrame:
    """Accounts acting on ``min_devices`` or more devices, with coupon count and time span."""
    acts = action_log.where(F.col("uid").isNotNull() & F.col("mid").isNotNull())
    per_pair = acts.groupBy("uid", "mid").agg(
        F.count_if(F.col("evid") == "coupon").alias("coupons"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    per_uid = per_pair.groupBy("uid").agg(
        F.count("*").alias("devices"), F.sum("coupons").alias("coupons"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
    return per_uid.where(F.col("devices") >= min_devices)


def coupon_items_daily(action_log: DataFrame) -> DataFrame:
    """Coupon takes per day and item, with distinct accounts and devices."""
    coupons = action_log.where(F.col("evid") == "coupon")
    return (coupons.groupBy(log_date("ts").alias("log_date"), "itemid")
            .agg(F.count("*").alias("coupons"), F.count_distinct("uid").alias("accounts"),
                 F.count_distinct("mid").alias("devices")))


def page_transitions(action_log: DataFrame) -> DataFrame:
    """Actions and distinct devices per (page, next page)."""
    return (action_log.groupBy("pgid", "npgid")
            .agg(F.count("*").alias("actions"), F.count_distinct("mid").alias("devices")))


def hourly_action_mix(action_log: DataFrame) -> DataFrame:
    """Actions and distinct devices per UTC day, hour and action type."""
    return (action_log.groupBy(log_date("ts").alias("log_date"), log_hour("ts").alias("log_hour"), "evid")
            .agg(F.count("*").alias("actions"), F.count_distinct("mid").alias("devices")))


# Devices' histories are cut into blocks of this length, so that no task holds a busy device whole.
HISTORY_BLOCK_MS = 3_600_000


def actions_per_launch(launch_log: DataFrame, action_log: DataFrame) -> DataFrame:
    """What follows each launch: the device's actions until its next launch.

    An action belongs to the latest launch at or before it: one of its own
    block of time, or else the last one of the device's earlier blocks.
    Actions before any launch form one row with a NULL ``launch_ts``.
    """
    block = F.floor(F.col("ts") / HISTORY_BLOCK_MS).alias("block")
    launches = (launch_log.where(F.col("mid").isNotNull()).groupBy("mid", "ts")
                .agg(F.min_by(F.struct("uid", "ch", "vs"), "seq").alias("about"))
                .select("mid", "ts", block, F.col("ts").alias("launched"), "about"))
    acts = action_log.where(F.col("mid").isNotNull()).select(
        "mid", "ts", block, F.lit(True).alias("acted"), "evid", F.col("uid").alias("account"))
    # equal times are peers in this window, so an action meets a launch of its own millisecond
    so_far = Window.partitionBy("mid", "block").orderBy("ts").rangeBetween(Window.unboundedPreceding, 0)
    rows = (launches.unionByName(acts, allowMissingColumns=True)
            .withColumn("latest", F.max("launched").over(so_far)))
    before = Window.partitionBy("mid").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    seen = (launches.select("mid", "block", "launched").unionByName(acts.select("mid", "block"), allowMissingColumns=True)
            .groupBy("mid", "block").agg(F.max("launched").alias("last"))
            .select("mid", "block", F.max("last").over(before).alias("earlier")))
    return (rows.join(seen, ["mid", "block"])
            .groupBy("mid", F.coalesce("latest", "earlier").alias("launch_ts"))
            .agg(F.max("about").alias("about"), F.count("acted").alias("actions"),
                 *[F.count_if(F.col("evid") == evid).alias(name)
                   for name, evid in (("coupons", "coupon"), ("carts", "addCart"), ("clicks", "clickItem"))],
                 F.count_distinct("account").alias("accounts"),
                 F.max(F.when(F.col("acted"), F.col("ts"))).alias("last_action_ts"))
            .select("mid", "launch_ts", "about.*", "actions", "coupons", "carts", "clicks", "accounts", "last_action_ts"))
