"""Queries over in-app actions: coupon-abuse windows and alerts, and action reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import actions, alerts, estimates, graph
from ..sources import read_table


def _actions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "action_log")


def device_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return alerts.device_activity(_actions(spark, base_dir))


def coupon_abuse_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    return alerts.coupon_abuse_windows(_actions(spark, base_dir))


def coupon_alert_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """All coupon-abuse alerts computed in batch over the whole action log."""
    return alerts.coupon_alerts(_actions(spark, base_dir))


def alerted_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return alerts.alerted_accounts(coupon_alert_table(spark, base_dir))


def alerts_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return alerts.alerts_by_day(coupon_alert_table(spark, base_dir))


def top_alerted_devices(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    return alerts.top_alerted_devices(coupon_alert_table(spark, base_dir), k)


def approx_coupon_accounts_per_device(spark: SparkSession, base_dir: str) -> DataFrame:
    return estimates.coupon_accounts_per_device(_actions(spark, base_dir))


def device_account_components(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.device_account_components(_actions(spark, base_dir))


def shared_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return actions.shared_accounts(_actions(spark, base_dir))


def coupon_items_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return actions.coupon_items_daily(_actions(spark, base_dir))


def page_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    return actions.page_transitions(_actions(spark, base_dir))


def hourly_action_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return actions.hourly_action_mix(_actions(spark, base_dir))


def actions_per_launch(spark: SparkSession, base_dir: str) -> DataFrame:
    return actions.actions_per_launch(read_table(spark, base_dir, "launch_log"), _actions(spark, base_dir))
