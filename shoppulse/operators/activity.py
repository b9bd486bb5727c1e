"""Active devices: first launches per device and day, and what is counted from them.

A device's launches are the launch rows with a device id.  Its first launch
of a UTC day is the row with the smallest ``ts``, ties broken by the
smallest ``seq``; a device is active on a day when it has a launch that day.
Every count here is exact and does not depend on arrival order, so late
rows count under their own day and repeated messages never add.

All per-device steps are aggregations with a map-side partial step, so a
device holding a large share of the rows is combined inside each task
before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..functions import log_date, log_hour, share_pct, ts_on_days
from ..schemas import LAUNCH_FIELDS


def device_launches(launch_log: DataFrame, day: str | None = None, days: int = 1) -> DataFrame:
    """Launch rows with a device, with ``log_date`` and ``log_hour``.

    With ``day`` only ``days`` days from it are kept, as a ``ts`` range that
    Parquet can prune by.
    """
    df = launch_log.where(F.col("mid").isNotNull())
    if day is not None:
        df = df.where(ts_on_days("ts", day, days))
    return df.withColumns({"log_date": log_date("ts"), "log_hour": log_hour("ts")})


def first_launches(launches: DataFrame) -> DataFrame:
    """One row per ``(log_date, mid)``: the whole launch row with the smallest ``(ts, seq)``."""
    fields = [c for c in LAUNCH_FIELDS]
    first = (launches.groupBy("log_date", "mid")
             .agg(F.min_by(F.struct(*fields, "log_hour"), F.struct("ts", "seq")).alias("f")))
    return first.select(*[F.col(f"f.{c}").alias(c) for c in fields], "log_date",
                        F.col("f.log_hour").alias("log_hour"))


def first_launch_hours(launches: DataFrame) -> DataFrame:
    """``(log_date, mid, log_hour)`` of each device's first launch of each day.

    Ties on ``ts`` cannot change the hour, so only ``min(ts)`` is needed,
    which aggregates in a fixed-width hash buffer.
    """
    return (launches.groupBy("log_date", "mid").agg(F.min("ts").alias("first_ts"))
            .select("log_date", "mid", log_hour("first_ts").alias("log_hour")))


def dau_total(launches: DataFrame, day: str) -> DataFrame:
    """One row ``(day, dau)``: distinct devices launching on ``day``; 0 when none."""
    on_day = launches.where(ts_on_days("ts", day))
    return on_day.agg(F.count_distinct("mid").alias("dau")).select(
        F.lit(day).alias("day"), F.col("dau"))


def dau_hourly(launches: DataFrame, day: str) -> DataFrame:
    """Devices per hour of their first launch on ``day``; empty hours are absent."""
    firsts = first_launch_hours(launches.where(ts_on_days("ts", day)))
    return firsts.groupBy("log_hour").agg(F.count("*").alias("dau"))


def device_first_days(launches: DataFrame) -> DataFrame:
    """``(mid, first_date)``: the earliest launch day of every device."""
    return (launches.groupBy("mid").agg(F.min("ts").alias("first_ts"))
            .select("mid", log_date("first_ts").alias("first_date")))


def new_devices(launches: DataFrame) -> DataFrame:
    """Devices per first-seen day; the counts sum to the distinct devices."""
    return (device_first_days(launches).groupBy("first_date")
            .agg(F.count("*").alias("new_devices")))


def dedup_funnel(launch_log: DataFrame) -> DataFrame:
    """Per day: launch rows, rows with a device, and distinct devices (first launches)."""
    per_device = (launch_log.withColumn("log_date", log_date("ts"))
                  .groupBy("log_date", "mid").agg(F.count("*").alias("n")))
    return per_device.groupBy("log_date").agg(
        F.sum("n").alias("launches"),
        F.coalesce(F.sum(F.when(F.col("mid").isNotNull(), F.col("n"))), F.lit(0)).alias("with_device"),
        F.count("mid").alias("first_launches"))


def hour_comparison(per_hour_today: DataFrame, per_hour_yesterday: DataFrame,
                    hour_col: str, value: str, zero) -> DataFrame:
    """Two hourly series side by side over all 24 hours, gaps filled with ``zero``."""
    spark = per_hour_today.sparkSession
    hours = spark.range(24).select(F.lpad(F.col("id").cast("string"), 2, "0").alias("hour"))
    today = per_hour_today.select(F.col(hour_col).alias("hour"), F.col(value).alias("today"))
    yesterday = per_hour_yesterday.select(F.col(hour_col).alias("hour"),
                                          F.col(value).alias("yesterday"))
    return (hours.join(today, "hour", "left").join(yesterday, "hour", "left")
            .select("hour", F.coalesce("today", zero).alias("today"),
                    F.coalesce("yesterday", zero).alias("yesterday")))


def dau_hour_comparison(launches: DataFrame, day: str) -> DataFrame:
    """Active devices by first-launch hour for ``day`` and the day before, 24 rows."""
    from ..functions import shift_day

    before = shift_day(day, -1)
    firsts = first_launch_hours(launches.where(ts_on_days("ts", before, 2)))
    per_hour = (firsts.groupBy("log_hour").agg(
        F.count_if(F.col("log_date") == day).alias("today"),
        F.count_if(F.col("log_date") == before).alias("yesterday")))
    return hour_comparison(per_hour.select("log_hour", F.col("today").alias("n")),
                           per_hour.select("log_hour", F.col("yesterday").alias("n")),
                           "log_hour", "n", F.lit(0).cast("long"))


def launches_per_device_daily(launches: DataFrame) -> DataFrame:
    """Per day, how many devices launched exactly 1, 2, ... times."""
    per_device = launches.groupBy("log_date", "mid").agg(F.count("*").alias("launches"))
    return per_device.groupBy("log_date", "launches").agg(F.count("*").alias("devices"))


def first_launch_attributes(launches: DataFrame, attrs: list[str],
                            per_day: bool = True) -> DataFrame:
    """Attributes of the first launch per device and day (or overall when ``per_day`` is False)."""
    keys = ["log_date", "mid"] if per_day else ["mid"]
    first = launches.groupBy(*keys).agg(
        F.min_by(F.struct("ts", *attrs), F.struct("ts", "seq")).alias("f"))
    out = first.select(*keys, *[F.col(f"f.{a}").alias(a) for a in attrs],
                       F.col("f.ts").alias("first_ts"))
    if not per_day:
        out = out.withColumn("first_date", log_date("first_ts"))
    return out


def active_devices_by_segment(launches: DataFrame) -> DataFrame:
    """Daily active devices by area, platform, channel and version of their first launch."""
    segs = ["area", "os", "ch", "vs"]
    firsts = first_launch_attributes(launches, segs)
    return firsts.groupBy("log_date", *segs).agg(F.count("*").alias("devices"))


def version_adoption(launches: DataFrame) -> DataFrame:
    """Share of each day's active devices on each app version (of the first launch)."""
    firsts = first_launch_attributes(launches, ["vs"])
    per_version = firsts.groupBy("log_date", "vs").agg(F.count("*").alias("devices"))
    day_total = F.sum("devices").over(Window.partitionBy("log_date"))
    return per_version.select("log_date", "vs", "devices",
                              share_pct(F.col("devices"), day_total).alias("share"))


def channel_new_devices(launches: DataFrame) -> DataFrame:
    """New devices per first-seen day by channel and platform of their very first launch."""
    firsts = first_launch_attributes(launches, ["os", "ch"], per_day=False)
    return firsts.groupBy("first_date", "os", "ch").agg(F.count("*").alias("new_devices"))


def device_retention(launches: DataFrame) -> DataFrame:
    """Cohort retention: of the devices first seen on a day, how many are active N days later.

    Every offset from 0 to the last active day in the data is listed, with
    zero counts where no device came back.
    """
    active = launches.select("mid", log_date("ts").alias("log_date")).distinct()
    cohorts = active.groupBy("mid").agg(F.min("log_date").alias("cohort_date"))
    returns = (active.join(cohorts, "mid")
               .select("cohort_date",
                       F.datediff(F.to_date("log_date"), F.to_date("cohort_date")).alias("day_offset"))
               .groupBy("cohort_date", "day_offset").agg(F.count("*").alias("active")))
    last_day = active.select(F.max(F.to_date("log_date"))).scalar()
    sizes = cohorts.groupBy("cohort_date").agg(F.count("*").alias("cohort_size"))
    grid = sizes.select("cohort_date", "cohort_size", F.explode(
        F.sequence(F.lit(0), F.datediff(last_day, F.to_date("cohort_date")))).alias("day_offset"))
    out = grid.join(returns, ["cohort_date", "day_offset"], "left")
    return out.select("cohort_date", F.col("day_offset").cast("int").alias("day_offset"),
                      "cohort_size", F.coalesce("active", F.lit(0)).cast("long").alias("active"),
                      share_pct(F.coalesce("active", F.lit(0)), F.col("cohort_size")).alias("rate"))
