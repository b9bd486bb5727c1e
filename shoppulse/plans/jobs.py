"""The streaming jobs run over stored input tables, returning what they keep.

Each query runs its job as a bounded stream (``available_now``) in a fresh
folder under the shared working folder, then reads back the table or topic
folder the job maintains.  The live jobs are the same functions with a
5-second trigger (see ``python -m shoppulse.streaming``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions import parse_day
from ..schemas import INPUTS, LAUNCH_FIELDS, MONEY_SUM, SALE_DETAIL_FIELDS
from ..session import new_run_dir
from ..sources import read_table, read_table_stream
from ..sources.keyed import scan_day
from ..sources.topics import decode_topic, read_topic_folder_stream
from ..streaming import jobs
from ..streaming.runner import AVAILABLE_NOW
from ..streaming.tables import (alert_index, device_day_table, hourly_device_table,
                                hourly_order_table, new_device_table, order_fact_table, sale_index, user_table)
from ..streaming.totals import RunningTotals
from ..operators.orders import ORDER_FACT_FIELDS
from ..operators.search import search_sales
from . import DEFAULT_DAY, DEFAULT_KEYWORD, DEFAULT_PAGE, DEFAULT_PAGE_SIZE
from .sales import sale_detail_table


def daily_active_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily active-device table: first launch per device and UTC day."""
    run_dir = new_run_dir(spark, "daily_active_devices")
    jobs.run_daily_active_devices(read_table_stream(spark, base_dir, "launch_log"),
                                  f"{run_dir}/table", f"{run_dir}/checkpoint", AVAILABLE_NOW)
    return device_day_table(f"{run_dir}/table").read(spark).select(*LAUNCH_FIELDS, "log_date", "log_hour")


def device_days_from_raw_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Collector lines to active devices: stamped, published by topic, read back, first launch per day kept."""
    run_dir = new_run_dir(spark, "device_days_from_raw_logs")
    jobs.run_collect_app_logs(read_table_stream(spark, base_dir, "raw_log"), f"{run_dir}/out",
                              f"{run_dir}/checkpoint-collector", AVAILABLE_NOW)
    launches = decode_topic(read_topic_folder_stream(spark, f"{run_dir}/out/topics", "startup"), INPUTS["launch_log"])
    jobs.run_daily_active_devices(launches, f"{run_dir}/table", f"{run_dir}/checkpoint", AVAILABLE_NOW)
    return device_day_table(f"{run_dir}/table").read(spark).select(
        "log_date", "mid", "log_hour", "seq", "type", "uid", "appid", "area", "os", "ch", "vs", "ts")


def stream_hourly_active_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Devices per day and hour of their first launch, kept by the streaming job."""
    run_dir = new_run_dir(spark, "hourly_active_devices")
    jobs.run_hourly_active_devices(read_table_stream(spark, base_dir, "launch_log"),
                                   f"{run_dir}/devices", f"{run_dir}/hourly",
                                   f"{run_dir}/checkpoint", AVAILABLE_NOW)
    return hourly_device_table(f"{run_dir}/hourly").read(spark)


def order_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order fact table kept by the streaming order job."""
    run_dir = new_run_dir(spark, "order_facts")
    jobs.run_order_facts(read_table_stream(spark, base_dir, "order_info"), f"{run_dir}/table",
                         f"{run_dir}/checkpoint", AVAILABLE_NOW)
    return order_fact_table(f"{run_dir}/table").read(spark).select(*ORDER_FACT_FIELDS)


def stream_order_amount_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and amount per creation day and hour, kept by the streaming job."""
    run_dir = new_run_dir(spark, "order_amount_hourly")
    jobs.run_order_amount_hourly(read_table_stream(spark, base_dir, "order_info"),
                                 f"{run_dir}/table", f"{run_dir}/checkpoint", AVAILABLE_NOW)
    return hourly_order_table(f"{run_dir}/table").read(spark)


def dashboard_totals(spark: SparkSession, devices: RunningTotals, new_devices: RunningTotals, orders: RunningTotals,
                     day: str) -> DataFrame:
    """Three labelled rows for ``day`` from the totals that the live jobs keep: devices, new devices, order amount."""
    # labels shown on the dashboard: daily active, new devices, new sales
    rows = [("dau", "新增日活", devices.read(spark, F.col("log_date") == day), "devices"),
            ("new_add", "新增设备数", new_devices.read(spark, F.col("first_date") == day), "new_devices"),
            ("order_amount", "新增交易额", orders.read(spark, F.col("create_date") == day), "order_amount")]
    parts = [of_day.agg(F.coalesce(F.sum(value), F.lit(0)).cast(MONEY_SUM).alias("value"))
             .select(F.lit(key).alias("id"), F.lit(label).alias("name"), "value") for key, label, of_day, value in rows]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def realtime_totals(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """The dashboard's totals for ``day``, read from the small tables that three live jobs keep."""
    parse_day(day)
    run_dir = new_run_dir(spark, "realtime_totals")
    launches = read_table_stream(spark, base_dir, "launch_log")
    jobs.run_hourly_active_devices(launches, f"{run_dir}/devices", f"{run_dir}/hourly", f"{run_dir}/checkpoint-hourly",
                                   AVAILABLE_NOW)
    jobs.run_new_devices(launches, f"{run_dir}/new", f"{run_dir}/checkpoint-new", AVAILABLE_NOW)
    jobs.run_order_amount_hourly(read_table_stream(spark, base_dir, "order_info"), f"{run_dir}/orders",
                                 f"{run_dir}/checkpoint-orders", AVAILABLE_NOW)
    return dashboard_totals(spark, hourly_device_table(f"{run_dir}/hourly", f"{run_dir}/devices"),
                            new_device_table(f"{run_dir}/new"), hourly_order_table(f"{run_dir}/orders"), day)


def maintain_user_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current user table kept by the user-dimension job."""
    run_dir = new_run_dir(spark, "user_dimension")
    jobs.run_user_dimension(read_table_stream(spark, base_dir, "user_info"), f"{run_dir}/users",
                            f"{run_dir}/checkpoint", AVAILABLE_NOW)
    return user_table(f"{run_dir}/users").read(spark).drop("id_hash", "id_bucket")


def sale_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sale index kept by the sale-detail job; users are loaded first."""
    run_dir = new_run_dir(spark, "sale_details")
    jobs.run_user_dimension(read_table_stream(spark, base_dir, "user_info"), f"{run_dir}/users",
                            f"{run_dir}/checkpoint-users", AVAILABLE_NOW)
    jobs.run_sale_details(read_table_stream(spark, base_dir, "order_info"),
                          read_table_stream(spark, base_dir, "order_detail"),
                          f"{run_dir}/users", f"{run_dir}/index", f"{run_dir}/checkpoint",
                          AVAILABLE_NOW)
    return sale_index(f"{run_dir}/index").read(spark).select(*SALE_DETAIL_FIELDS)


def search_sale_index(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY, keyword: str = DEFAULT_KEYWORD,
                      page: int = DEFAULT_PAGE, size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """The dashboard's search over the stored sale index, of which it reads only the day."""
    index = sale_index(f"{new_run_dir(spark, 'search_sale_index')}/index")
    jobs.backfill_sale_index(index.path, sale_detail_table(spark, base_dir))
    return search_sales(scan_day(spark, index, day), day, keyword, page, size)


def coupon_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The alert index, filled from the stored action history.

    Stored history is backfilled in batch (the live stream would hold the
    whole history in window state at once); the index is the one the live
    job :func:`shoppulse.streaming.jobs.run_coupon_alerts` keeps current.
    """
    run_dir = new_run_dir(spark, "coupon_alerts")
    jobs.backfill_coupon_alerts(read_table(spark, base_dir, "action_log"), f"{run_dir}/index")
    return alert_index(f"{run_dir}/index").read(spark).drop("log_date")


def coupon_alerts_streamed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The alert index kept by the live coupon-alert job replaying the stored input."""
    run_dir = new_run_dir(spark, "coupon_alerts_streamed")
    stored = lambda start, end: read_table(spark, base_dir, "action_log").where(F.col("ts").between(start, end))
    jobs.run_coupon_alerts(read_table_stream(spark, base_dir, "action_log"), stored, f"{run_dir}/index",
                           f"{run_dir}/checkpoint", AVAILABLE_NOW)
    return alert_index(f"{run_dir}/index").read(spark).drop("log_date")


def collect_app_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stamped and routed collector logs, as published by the collector job."""
    run_dir = new_run_dir(spark, "collect_app_logs")
    jobs.run_collect_app_logs(read_table_stream(spark, base_dir, "raw_log"), f"{run_dir}/out",
                              f"{run_dir}/checkpoint", AVAILABLE_NOW)
    topics = spark.read.parquet(f"{run_dir}/out/topics")
    return topics.select("seq", F.col("topic").alias("route"), "log_date", F.col("value").alias("log"))


def route_change_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flattened change records, as published by the change router."""
    run_dir = new_run_dir(spark, "route_change_feed")
    jobs.run_route_change_feed(read_table_stream(spark, base_dir, "change_entry"),
                               f"{run_dir}/out", f"{run_dir}/checkpoint", AVAILABLE_NOW)
    topics = spark.read.parquet(f"{run_dir}/out/topics")
    return topics.select("seq", "row_pos", "topic", "event_type", "fields")
