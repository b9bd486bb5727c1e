from pyspark.sql import functions as F

from shoppulse.operators import activity as act
from shoppulse.plans import devices
from shoppulse.sources import read_table

from .helpers import T0, launch, launches_df

H9 = T0 + 9 * 3_600_000


def test_earliest_launch_wins_whatever_the_order(spark):
    rows = [launch(1, "mid_1", H9 + 50_000), launch(2, "mid_1", H9 + 10_000),
            launch(3, "mid_1", H9 + 5_000), launch(4, "mid_1", H9 + 5_000),
            launch(5, None, H9)]
    first = act.first_launches(act.device_launches(launches_df(spark, rows))).collect()
    assert [(r.seq, r.log_date, r.log_hour) for r in first] == [(3, "2024-06-01", "09")]


def test_midnight_splits_days(spark):
    rows = [launch(1, "mid_1", T0 + 86_400_000 - 1_000), launch(2, "mid_1", T0 + 86_400_000 + 1_000)]
    first = act.first_launches(act.device_launches(launches_df(spark, rows)))
    assert sorted((r.log_date, r.seq) for r in first.collect()) == [("2024-06-01", 1), ("2024-06-02", 2)]


def test_hours_sum_to_day_total(spark, small_dir):
    day = "2024-06-05"
    total = devices.dau_total(spark, small_dir, day).first()["dau"]
    hourly = devices.dau_hourly(spark, small_dir, day).agg(F.sum("dau")).first()[0]
    comparison = devices.dau_hour_comparison(spark, small_dir, day)
    assert comparison.count() == 24
    assert total == hourly == comparison.agg(F.sum("today")).first()[0]


def test_new_devices_sum_to_distinct_devices(spark, small_dir):
    launches = read_table(spark, small_dir, "launch_log")
    distinct = launches.where("mid IS NOT NULL").select("mid").distinct().count()
    assert devices.new_devices(spark, small_dir).agg(F.sum("new_devices")).first()[0] == distinct


def test_funnel_is_monotone(spark, odd_dir):
    rows = devices.dedup_funnel(spark, odd_dir).collect()
    assert rows and all(r.first_launches <= r.with_device <= r.launches for r in rows)


def test_day_must_parse(spark, small_dir):
    import pytest

    with pytest.raises(ValueError):
        devices.dau_hour_comparison(spark, small_dir, "2024-13-01")


def test_estimates_within_bounds(spark, odd_dir):
    launches = act.device_launches(read_table(spark, odd_dir, "launch_log"))
    exact = launches.groupBy("log_date").agg(F.count_distinct("mid").alias("n"))
    est = devices.approx_daily_active_devices(spark, odd_dir).join(exact, "log_date")
    assert all(abs(r.devices_est - r.n) <= 0.02 * r.n for r in est.collect())
    exact_h = launches.groupBy("log_date", "log_hour").agg(F.count_distinct("mid").alias("n"))
    est_h = devices.approx_hourly_active_devices(spark, odd_dir).join(exact_h, ["log_date", "log_hour"])
    assert all(abs(r.devices_est - r.n) <= 0.05 * r.n for r in est_h.collect())


def test_hour_comparison_dispatch(spark, small_dir):
    import pytest

    assert devices.hour_comparison(spark, small_dir, "order_amount", "2024-06-05").count() == 24
    with pytest.raises(ValueError):
        devices.hour_comparison(spark, small_dir, "visits", "2024-06-05")


def test_empty_day_gives_zeros(spark, small_dir):
    from shoppulse.plans import orders

    day = "2030-01-01"
    totals = {r.id: r.value for r in devices.realtime_totals(spark, small_dir, day).collect()}
    assert {k: float(v) for k, v in totals.items()} == {"dau": 0.0, "new_add": 0.0, "order_amount": 0.0}
    assert devices.dau_total(spark, small_dir, day).first()["dau"] == 0
    assert str(orders.order_amount_total(spark, small_dir, day).first()["order_amount"]) == "0.00"
    hours = devices.dau_hour_comparison(spark, small_dir, day).collect()
    assert len(hours) == 24 and all(r.today == 0 and r.yesterday == 0 for r in hours)
