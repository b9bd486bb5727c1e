"""Estimated distinct counts for dashboards over very large logs.

Daily and hourly device counts use HyperLogLog sketches
(``hll_sketch_agg``): each task keeps one compact sketch per group and the
sketches are merged after the shuffle, so a day's device count moves a few
kilobytes per task instead of every distinct device.  Sketches are
mergeable, so hourly sketches could also be rolled up into days.  For many
small groups (accounts per device) an exact two-step distinct count moves
less data than a sketch per group, and is used there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions import log_date, log_hour

# Sketch sizes: 2**lg_k buckets, relative standard error about 1.04 / 2**(lg_k / 2)
# (0.4% for 16, 0.8% for 14); the stated bounds (2% per day, 5% per hour) are
# five and six standard errors.
DAILY_LG_K = 16
HOURLY_LG_K = 14


def _estimate(col: str, lg_k: int) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def approx_daily_active_devices(launches: DataFrame, lg_k: int = DAILY_LG_K) -> DataFrame:
    return (launches.groupBy(log_date("ts").alias("log_date"))
            .agg(_estimate("mid", lg_k).alias("devices_est")))


def approx_hourly_active_devices(launches: DataFrame, lg_k: int = HOURLY_LG_K) -> DataFrame:
    return (launches.groupBy(log_date("ts").alias("log_date"), log_hour("ts").alias("log_hour"))
            .agg(_estimate("mid", lg_k).alias("devices_est")))


def coupon_accounts_per_device(action_log: DataFrame) -> DataFrame:
    """Distinct coupon accounts per device, counted exactly in two aggregation steps."""
    pairs = (action_log.where((F.col("evid") == "coupon") & F.col("mid").isNotNull()
                              & F.col("uid").isNotNull())
             .groupBy("mid", "uid").agg(F.count("*").alias("n")))
    return pairs.groupBy("mid").agg(F.count("*").cast("double").alias("accounts_est"))
