"""Sales queries over ``order_info``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions import parse_day, shift_day
from ..operators import orders as ords
from ..sources import read_table
from . import DEFAULT_DAY


def _orders(spark: SparkSession, base_dir: str, **kw) -> DataFrame:
    return ords.orders_slim(read_table(spark, base_dir, "order_info"), **kw)


def order_facts_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order fact table in batch: masked phone, decimal amount, date and hour."""
    return ords.order_facts(read_table(spark, base_dir, "order_info"))


AMOUNTS = ["create_date", "create_hour", "amount"]


def order_amount_total(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    return ords.order_amount_total(_orders(spark, base_dir, day=day, fields=AMOUNTS), day)


def order_amount_hourly(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    return ords.order_amount_hourly(_orders(spark, base_dir, day=day, fields=AMOUNTS), day)


def order_amount_hour_comparison(spark: SparkSession, base_dir: str,
                                 day: str = DEFAULT_DAY) -> DataFrame:
    parse_day(day)
    orders = _orders(spark, base_dir, day=shift_day(day, -1), days=2, fields=AMOUNTS)
    return ords.order_amount_hour_comparison(orders, day)


def first_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return ords.first_orders(_orders(spark, base_dir))


def first_orders_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return ords.first_orders_daily(_orders(spark, base_dir))


def sales_by_province(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    fields = ["province_id", "create_date", "amount"]
    return ords.sales_by_province(_orders(spark, base_dir, day=day, fields=fields), day)


def order_amount_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return ords.order_amount_by_status(_orders(spark, base_dir))


def repeat_buyers_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return ords.repeat_buyers_daily(_orders(spark, base_dir))


def launch_to_order_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    return ords.launch_to_order_conversion(read_table(spark, base_dir, "launch_log"),
                                           _orders(spark, base_dir))


def approx_order_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return ords.order_amount_quantiles(_orders(spark, base_dir))


def order_amount_forecast(spark: SparkSession, base_dir: str, history_days: int = 7) -> DataFrame:
    return ords.hourly_amount_forecast(_orders(spark, base_dir), history_days)


def revenue_by_install_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    return ords.revenue_by_install_channel(read_table(spark, base_dir, "launch_log"),
                                           read_table(spark, base_dir, "order_info"))
