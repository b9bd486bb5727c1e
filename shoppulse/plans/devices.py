"""Active-device queries over ``launch_log``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions import parse_day, shift_day
from ..operators import activity as act
from ..operators import estimates, orders as ords
from ..schemas import MONEY_SUM
from ..sources import read_table
from . import DEFAULT_DAY, DEFAULT_REBUILD_DAYS


def _launches(spark: SparkSession, base_dir: str, **kw) -> DataFrame:
    return act.device_launches(read_table(spark, base_dir, "launch_log"), **kw)


def dau_total(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Distinct devices active on ``day``."""
    return act.dau_total(_launches(spark, base_dir, day=day), day)


def dau_hourly(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """``day``'s active devices by the hour of their first launch."""
    return act.dau_hourly(_launches(spark, base_dir, day=day), day)


def new_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Devices per first-seen day."""
    return act.new_devices(_launches(spark, base_dir))


def dedup_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: launch rows, rows with a device, first launches."""
    return act.dedup_funnel(read_table(spark, base_dir, "launch_log"))


def dau_hour_comparison(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """24 rows: devices by first-launch hour for ``day`` and the day before."""
    parse_day(day)
    return act.dau_hour_comparison(_launches(spark, base_dir, day=shift_day(day, -1), days=2), day)


def first_launch_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily active-device table in batch: first launch per device and day."""
    return act.first_launches(_launches(spark, base_dir))


def new_dau_rows(spark: SparkSession, base_dir: str, cutoff: int | None = None) -> DataFrame:
    """First launches in the batch ``seq > cutoff`` of device-days not already stored.

    A device-day is stored when any row with ``seq <= cutoff`` has it; an
    earlier late launch of a stored device-day is dropped, not replaced.
    Without ``cutoff`` the middle of the ``seq`` range is used.
    """
    launches = _launches(spark, base_dir)
    if cutoff is None:
        seqs = read_table(spark, base_dir, "launch_log").select(
            F.floor((F.min("seq") + F.max("seq")) / 2).cast("long"))
        cutoff_col = seqs.scalar()
    else:
        cutoff_col = F.lit(cutoff)
    seen = launches.where(F.col("seq") <= cutoff_col).select("log_date", "mid").distinct()
    batch = launches.where(F.col("seq") > cutoff_col)
    unseen = batch.join(seen, ["log_date", "mid"], "left_anti")
    return act.first_launches(unseen)


def rebuild_dau_days(spark: SparkSession, base_dir: str,
                     days: tuple[str, ...] | list[str] = DEFAULT_REBUILD_DAYS) -> DataFrame:
    """First launches of the listed days recomputed from all launches.

    Only the listed days' ``ts`` ranges are read.  Use
    :func:`shoppulse.streaming.jobs.rebuild_device_days` to replace those
    partitions of a stored table.
    """
    launches = read_table(spark, base_dir, "launch_log").where(F.col("mid").isNotNull())
    cond = None
    for d in days:
        c = act.ts_on_days("ts", d)
        cond = c if cond is None else cond | c
    return act.first_launches(act.device_launches(launches.where(cond)))


def launches_per_device_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return act.launches_per_device_daily(_launches(spark, base_dir))


def active_devices_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    return act.active_devices_by_segment(_launches(spark, base_dir))


def version_adoption(spark: SparkSession, base_dir: str) -> DataFrame:
    return act.version_adoption(_launches(spark, base_dir))


def channel_new_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    return act.channel_new_devices(_launches(spark, base_dir))


def device_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return act.device_retention(_launches(spark, base_dir))


def approx_daily_active_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    return estimates.approx_daily_active_devices(_launches(spark, base_dir))


def approx_hourly_active_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    return estimates.approx_hourly_active_devices(_launches(spark, base_dir))


def realtime_totals(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Three labelled rows for ``day``: active devices, new devices, order amount."""
    parse_day(day)
    launches = _launches(spark, base_dir)
    dau = act.dau_total(launches, day).select(F.col("dau").cast(MONEY_SUM).alias("value"))
    new = (act.device_first_days(launches).agg(F.count_if(F.col("first_date") == day)
                                               .cast(MONEY_SUM).alias("value")))
    orders = ords.orders_slim(read_table(spark, base_dir, "order_info"), day=day,
                              fields=["create_date", "amount"])
    amount = ords.order_amount_total(orders, day).select(F.col("order_amount").alias("value"))
    # labels shown on the dashboard: daily active, new devices, new sales
    rows = [("dau", "新增日活", dau), ("new_add", "新增设备数", new), ("order_amount", "新增交易额", amount)]
    out = None
    for key, label, df in rows:
        part = df.select(F.lit(key).alias("id"), F.lit(label).alias("name"), "value")
        out = part if out is None else out.unionByName(part)
    return out


def daily_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per day: active devices, new devices, orders and order amount."""
    launches = _launches(spark, base_dir)
    zero_l, zero_m = F.lit(0).cast("long"), F.lit(0).cast(MONEY_SUM)
    dau = (launches.groupBy("log_date").agg(F.count_distinct("mid").alias("dau"))
           .select(F.col("log_date").alias("day"), "dau", zero_l.alias("new_devices"),
                   zero_l.alias("orders"), zero_m.alias("order_amount")))
    new = (act.new_devices(launches)
           .select(F.col("first_date").alias("day"), zero_l.alias("dau"), "new_devices",
                   zero_l.alias("orders"), zero_m.alias("order_amount")))
    orders = ords.orders_slim(read_table(spark, base_dir, "order_info"),
                              fields=["create_date", "amount"])
    sales = (orders.where(F.col("create_date").isNotNull()).groupBy("create_date")
             .agg(F.count("*").alias("orders"),
                  F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM).alias("order_amount"))
             .select(F.col("create_date").alias("day"), zero_l.alias("dau"),
                     zero_l.alias("new_devices"), "orders", "order_amount"))
    return (dau.unionByName(new).unionByName(sales).groupBy("day")
            .agg(F.sum("dau").alias("dau"), F.sum("new_devices").alias("new_devices"),
                 F.sum("orders").alias("orders"),
                 F.sum("order_amount").cast(MONEY_SUM).alias("order_amount")))


def hour_comparison(spark: SparkSession, base_dir: str, metric: str = "dau",
                    day: str = DEFAULT_DAY) -> DataFrame:
    """The dashboard's hourly chart for ``metric`` (``dau`` or ``order_amount``), 24 rows."""
    if metric == "dau":
        return dau_hour_comparison(spark, base_dir, day)
    if metric == "order_amount":
        from .orders import order_amount_hour_comparison

        return order_amount_hour_comparison(spark, base_dir, day)
    raise ValueError(f"unknown hourly metric {metric!r}; use 'dau' or 'order_amount'")
