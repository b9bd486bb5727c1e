"""Every query with a SQL statement gives the same rows as DuckDB running it."""

import pytest
from pyspark.sql import functions as F
from shoppulse.plans import actions, devices, orders

from .compare import duck


@pytest.fixture(scope="module")
def connections(small_dir, odd_dir):
    return {"small": duck(small_dir), "odd": duck(odd_dir)}


def test_quantiles_within_rank_bound(spark, odd_dir):
    got = {r.create_date: r for r in orders.approx_order_amount_quantiles(spark, odd_dir).collect()}
    slim = orders._orders(spark, odd_dir).where("amount IS NOT NULL AND create_date IS NOT NULL")
    per_day = {}
    for r in slim.select("create_date", F.col("amount").cast("double").alias("a")).collect():
        per_day.setdefault(r.create_date, []).append(r.a)
    assert set(got) == set(per_day)
    for day, values in per_day.items():
        values.sort()
        n = len(values)
        assert got[day].orders == n
        for q, v in ((0.5, got[day].p50), (0.9, got[day].p90), (0.99, got[day].p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1)


def test_forecast_is_mean_of_past_week(spark, small_dir):
    got = {r.hour: r for r in orders.order_amount_forecast(spark, small_dir).collect()}
    slim = orders._orders(spark, small_dir).where("create_date IS NOT NULL AND create_hour IS NOT NULL")
    rows = slim.groupBy("create_date", "create_hour").agg(F.sum("amount").alias("v")).collect()
    series = {(r.create_date, r.create_hour): float(r.v or 0) for r in rows}
    last = max(d for d, _ in series)
    import datetime as dt

    days = [(dt.date.fromisoformat(last) - dt.timedelta(days=i)).isoformat() for i in range(7)]
    assert len(got) == 24
    for hour, r in got.items():
        values = [series.get((d, hour), 0.0) for d in days]
        assert abs(float(r.forecast) - sum(values) / 7) < 0.01
        assert r.forecast_date == (dt.date.fromisoformat(last) + dt.timedelta(days=1)).isoformat()
