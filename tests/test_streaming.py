"""Streaming jobs agree with their batch form, across batches, late rows and restarts."""

import datetime
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoppulse.operators import activity as act
from shoppulse.operators import orders as ords
from shoppulse.operators import sales as sl
from shoppulse.schemas import ACTION_LOG, INPUTS, LAUNCH_LOG, ORDER_DETAIL, ORDER_INFO, USER_INFO
from shoppulse.sources import read_table
from shoppulse.streaming import jobs
from shoppulse.streaming.runner import AVAILABLE_NOW, progress_report
from shoppulse.streaming.tables import (alert_index, device_day_table, hourly_device_table,
                                        hourly_order_table, mirror_table, new_device_table, order_fact_table, sale_index,
                                        user_table)

from .helpers import T0, launch, order

H9 = T0 + 9 * 3_600_000


def _folder():
    return tempfile.mkdtemp(prefix="stream-", dir="/tmp")


def _append_files(df, folder, order_col, parts):
    """Write ``df`` as ``parts`` files in ``order_col`` order, one file per later micro-batch."""
    keyed = df.withColumn("_k", F.col(order_col).cast("double"))
    bounds = keyed.approxQuantile("_k", [i / parts for i in range(1, parts)], 0.0) if parts > 1 else []
    edges = [None] + bounds + [None]
    for lo, hi in zip(edges, edges[1:]):
        chunk = keyed
        if lo is not None:
            chunk = chunk.where(F.col("_k") > lo)
        if hi is not None:
            chunk = chunk.where(F.col("_k") <= hi)
        chunk.drop("_k").coalesce(1).write.mode("append").parquet(folder)


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def _stored_actions(spark, folder):
    return lambda start, end: spark.read.schema(ACTION_LOG).parquet(folder).where(F.col("ts").between(start, end))


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_device_days_late_rows_and_restart(spark):
    src, out = _folder(), _folder()
    first = [launch(1, "mid_1", H9 + 50_000), launch(2, "mid_1", H9 + 10_000), launch(3, "mid_2", H9)]
    spark.createDataFrame(first, LAUNCH_LOG).coalesce(1).write.mode("append").parquet(src)
    # a late, earlier launch of mid_1 arrives in a later file
    spark.createDataFrame([launch(4, "mid_1", H9 + 5_000)], LAUNCH_LOG).coalesce(1).write.mode("append").parquet(src)
    q, counts = jobs.run_daily_active_devices(_stream(spark, src, LAUNCH_LOG), out + "/t", out + "/cp", AVAILABLE_NOW)
    report = progress_report(spark, q, counts).collect()
    assert sum(r.input_rows for r in report) == 4 and sum(r.written_rows or 0 for r in report) >= 2
    table = device_day_table(out + "/t")
    assert sorted((r.mid, r.seq) for r in table.read(spark).collect()) == [("mid_1", 4), ("mid_2", 3)]
    before = _sorted(table.read(spark))
    # restart with no new input: nothing changes
    jobs.run_daily_active_devices(_stream(spark, src, LAUNCH_LOG), out + "/t", out + "/cp", AVAILABLE_NOW)
    assert _sorted(table.read(spark)) == before
    # restart with a new file: only its rows are added
    spark.createDataFrame([launch(5, "mid_3", H9 + 86_400_000)], LAUNCH_LOG).coalesce(1).write.mode("append").parquet(src)
    jobs.run_daily_active_devices(_stream(spark, src, LAUNCH_LOG), out + "/t", out + "/cp", AVAILABLE_NOW)
    assert len(table.read(spark).collect()) == 3
    # another restart reports only the new device, and the state held before it
    spark.createDataFrame([launch(6, "mid_4", H9 + 86_400_000)], LAUNCH_LOG).coalesce(1).write.mode("append").parquet(src)
    q, counts = jobs.run_daily_active_devices(_stream(spark, src, LAUNCH_LOG), out + "/t", out + "/cp", AVAILABLE_NOW)
    report = progress_report(spark, q, counts).where("input_rows > 0").collect()
    assert [(r.input_rows, r.written_rows, r.state_rows, r.state_rows_added) for r in report] == [(1, 1, 4, 1)]


def test_device_days_equal_batch(spark, small_dir):
    src, out = _folder(), _folder()
    launches = read_table(spark, small_dir, "launch_log")
    _append_files(launches, src, "seq", 4)
    jobs.run_daily_active_devices(_stream(spark, src, LAUNCH_LOG), out + "/t", out + "/cp", AVAILABLE_NOW)
    expected = act.first_launches(act.device_launches(launches))
    assert _sorted(device_day_table(out + "/t").read(spark).select(*expected.columns)) == _sorted(expected)
    # repair two days from all launches: same rows
    jobs.rebuild_device_days(out + "/t", launches, ["2024-06-03", "2024-06-04"])
    assert _sorted(device_day_table(out + "/t").read(spark).select(*expected.columns)) == _sorted(expected)


def test_hourly_devices_follow_earlier_launch(spark):
    src, out = _folder(), _folder()
    spark.createDataFrame([launch(1, "mid_1", H9 + 3_600_000), launch(2, "mid_2", H9)], LAUNCH_LOG) \
        .coalesce(1).write.mode("append").parquet(src)
    spark.createDataFrame([launch(3, "mid_1", H9 + 60_000)], LAUNCH_LOG).coalesce(1).write.mode("append").parquet(src)
    jobs.run_hourly_active_devices(_stream(spark, src, LAUNCH_LOG), out + "/d", out + "/h", out + "/cp", AVAILABLE_NOW)
    got = sorted(tuple(r) for r in hourly_device_table(out + "/h").read(spark).collect())
    assert got == [("2024-06-01", "09", 2)]


def test_order_facts_equal_batch_and_mask(spark, small_dir):
    src, out = _folder(), _folder()
    orders = read_table(spark, small_dir, "order_info")
    _append_files(orders, src, "seq", 3)
    jobs.run_order_facts(_stream(spark, src, ORDER_INFO), out + "/t", out + "/cp", AVAILABLE_NOW)
    stored = order_fact_table(out + "/t").read(spark)
    expected = ords.order_facts(orders)
    assert _sorted(stored.select(*expected.columns)) == _sorted(expected)
    assert stored.where(F.col("consignee_tel").rlike(r"^\d{8,}$")).count() == 0


def test_order_amount_stream_ignores_repeats(spark):
    src, out = _folder(), _folder()
    rows = [order("1", T0, amount="10.00"), order("2", T0 + 1000, amount=" 5.50 ")]
    spark.createDataFrame(rows, ORDER_INFO).coalesce(1).write.mode("append").parquet(src)
    spark.createDataFrame([order("1", T0 + 60_000, amount="10.00")], ORDER_INFO).coalesce(1) \
        .write.mode("append").parquet(src)
    jobs.run_order_amount_hourly(_stream(spark, src, ORDER_INFO), out + "/t", out + "/cp", AVAILABLE_NOW)
    got = [(r.orders, str(r.order_amount)) for r in hourly_order_table(out + "/t").read(spark).collect()]
    assert got == [(2, "15.50")]


def test_a_newer_order_version_replaces_the_old_one_however_late(spark):
    src, out, week = _folder(), _folder(), 7 * 86_400_000
    batches = [[order("1", T0, amount="10.00", seq=1), order("2", T0, amount="20.00", seq=2)],
               [order("1", T0 + week, amount="10.00", seq=1)],
               [order("2", T0 + week, amount="25.00", create_time="2024-06-02 11:00:00", seq=3)],
               [order("2", T0 + 2 * week, amount="20.00", seq=2), order("3", T0, amount="x", create_time=" 10:00:00")]]
    for rows in batches:
        spark.createDataFrame(rows, ORDER_INFO).coalesce(1).write.mode("append").parquet(src)
        jobs.run_order_amount_hourly(_stream(spark, src, ORDER_INFO), out + "/t", out + "/cp", AVAILABLE_NOW)
    got = {(r.create_date, r.create_hour): (r.orders, str(r.order_amount))
           for r in hourly_order_table(out + "/t").read(spark).collect()}
    assert got == {("2024-06-01", "10"): (1, "10.00"), ("2024-06-02", "11"): (1, "25.00"), ("", "10"): (1, "0.00")}


def test_totals_stay_exact_when_a_batch_is_done_again(spark):
    totals = hourly_order_table(_folder())
    rows = lambda *orders: spark.createDataFrame(
        [(i, seq, None, "d", hour, Decimal(amount)) for i, seq, hour, amount in orders],
        "id string, seq long, arrival_ts timestamp, create_date string, create_hour string, amount decimal(18,2)")
    batches = [rows(("a", 1, "08", 1), ("b", 1, "08", 2)), rows(("a", 2, "09", 3), ("c", 1, None, 5)), rows(("a", 3, None, 3))]
    expected = [{"08": (2, 3)}, {"08": (1, 2), "09": (1, 3)}, {"08": (1, 2)}]
    for number, (batch, total) in enumerate(zip(batches, expected)):
        for _ in range(2):
            totals.add(batch, number)
            assert {r.create_hour: (r.orders, r.order_amount) for r in totals.read(spark).collect()} == total
        totals.compact(spark, 0)
        totals.add(batch, number)
        assert {r.create_hour: (r.orders, r.order_amount) for r in totals.read(spark).collect()} == total


def test_a_failed_batch_leaves_no_half_of_a_total(spark, monkeypatch):
    totals = hourly_order_table(_folder())
    batch = spark.createDataFrame([("a", 1, None, "d", "08", None)], "id string, seq long, arrival_ts timestamp, "
                                  "create_date string, create_hour string, amount decimal(18,2)")
    with monkeypatch.context() as m:
        m.setattr(totals.things, "write", lambda rows: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            totals.add(batch, 0)
    totals.add(batch, 0)
    assert [(r.orders, r.order_amount) for r in totals.read(spark).collect()] == [(1, 0)]


def test_a_late_earlier_launch_moves_the_first_day_of_a_device(spark):
    src, out, day = _folder(), _folder(), 86_400_000
    for seq, (mid, ts) in enumerate([("m1", H9 + day), ("m2", H9 + day), ("m1", H9 + 2 * day), ("m1", H9), (None, H9)]):
        spark.createDataFrame([launch(seq, mid, ts)], LAUNCH_LOG).coalesce(1).write.mode("append").parquet(src)
    jobs.run_new_devices(_stream(spark, src, LAUNCH_LOG), out + "/t", out + "/cp", AVAILABLE_NOW)
    assert sorted(map(tuple, new_device_table(out + "/t").read(spark).collect())) == [("2024-06-01", 1), ("2024-06-02", 1)]


def test_a_missing_user_table_is_an_error(spark):
    with pytest.raises(Exception, match="no table at"):
        user_table(_folder() + "/none").read(spark, must_exist=True)


def test_user_versions_never_go_back(spark):
    src, out = _folder(), _folder()
    spark.createDataFrame([("1", "a", "3", None, "F", 5)], USER_INFO).coalesce(1).write.mode("append").parquet(src)
    spark.createDataFrame([("1", "a", "2", None, "F", 4), ("1", "a", "3", None, "F", 5)], USER_INFO) \
        .coalesce(1).write.mode("append").parquet(src)
    jobs.run_user_dimension(_stream(spark, src, USER_INFO), out + "/u", out + "/cp", AVAILABLE_NOW)
    assert [(r.user_level, r.seq) for r in user_table(out + "/u").read(spark).collect()] == [("3", 5)]


def test_sale_details_equal_batch(spark, small_dir):
    users_src, orders_src, lines_src, out = _folder(), _folder(), _folder(), _folder()
    users = read_table(spark, small_dir, "user_info")
    orders = read_table(spark, small_dir, "order_info")
    lines = read_table(spark, small_dir, "order_detail")
    users.coalesce(1).write.parquet(users_src + "/x")
    _append_files(orders, orders_src, "arrival_ts", 3)
    _append_files(lines, lines_src, "arrival_ts", 3)
    jobs.run_user_dimension(_stream(spark, users_src + "/x", USER_INFO), out + "/u", out + "/cpu", AVAILABLE_NOW)
    jobs.run_sale_details(_stream(spark, orders_src, ORDER_INFO), _stream(spark, lines_src, ORDER_DETAIL),
                          out + "/u", out + "/idx", out + "/cp", AVAILABLE_NOW)
    expected = sl.sale_details(orders, lines, users)
    assert _sorted(sale_index(out + "/idx").read(spark).select(*expected.columns)) == _sorted(expected)
    # a backfill of the same rows leaves the index as it is
    jobs.backfill_sale_index(out + "/idx", expected)
    assert _sorted(sale_index(out + "/idx").read(spark).select(*expected.columns)) == _sorted(expected)


def test_the_mirror_follows_changes_in_feed_order(spark):
    src, out = _folder(), _folder()

    def entry(seq, event, *rows, table="cart_info", kind="ROWDATA"):
        return (kind, "shop", table, event, [[{"name": n, "value": v} for n, v in row] for row in rows], seq)

    first = [entry(1, "INSERT", [("id", "a"), ("n", "1")], [("id", "b"), ("n", "1"), ("n", None)]),
             entry(5, "DELETE", [("id", "a")]), entry(6, "INSERT", [("n", "7")]), entry(6, "INSERT", [("n", "7")]),
             entry(7, "DELETE", [("n", "7")]), entry(8, "INSERT", [("id", "a")], table=None),
             entry(9, "INSERT", [("id", "z")], kind="TRANSACTIONEND")]
    later = [entry(3, "UPDATE", [("id", "a"), ("n", "2")]), entry(10, "UPDATE", [("id", "b"), (None, "x")]),
             entry(11, "INSERT", [("id", "c")], [("id", "c"), ("n", "9")])]
    for rows in (first, later, later):
        spark.createDataFrame(rows, INPUTS["change_entry"]).coalesce(1).write.mode("append").parquet(src)
        q, counts = jobs.run_mirror_tables(_stream(spark, src, INPUTS["change_entry"]), out + "/t", out + "/cp", AVAILABLE_NOW)
        assert sum(counts.written.values()) > 0 and not any(counts.failed.values())
    held = {(r.seq, r.row_pos): (r.table_name, r.id, r.fields) for r in mirror_table(out + "/t").read(spark).collect()}
    assert held == {(6, 0): ("cart_info", None, {"n": "7"}), (8, 0): (None, "a", {"id": "a"}),
                    (10, 0): ("cart_info", "b", {"id": "b"}), (11, 1): ("cart_info", "c", {"id": "c", "n": "9"})}
    # merged rows remember removals, so an older change cannot bring a row back
    table = mirror_table(out + "/t")
    assert table.compact(spark, 0) > 0
    older = [("cart_info", "a", 4), ("cart_info", "new", 4)]
    table.write(spark.createDataFrame([(seq, 0, "shop", name, key, {}, None, f"shop.{name}") for name, key, seq in older],
                                      table.schema))
    assert {r.id for r in table.read(spark).where("table_name = 'cart_info'").collect()} == {None, "b", "c", "new"}


def test_collector_restart_does_not_rearchive(spark, small_dir):
    from shoppulse.schemas import RAW_LOG

    src, out = _folder(), _folder()
    raw = read_table(spark, small_dir, "raw_log")
    _append_files(raw, src, "seq", 2)
    jobs.run_collect_app_logs(_stream(spark, src, RAW_LOG), out + "/o", out + "/cp", AVAILABLE_NOW)
    archived = spark.read.text(out + "/o/archive").count()
    jobs.run_collect_app_logs(_stream(spark, src, RAW_LOG), out + "/o", out + "/cp", AVAILABLE_NOW)
    assert spark.read.text(out + "/o/archive").count() == archived
    topics = spark.read.parquet(out + "/o/topics").count()
    rejects = spark.read.parquet(out + "/o/quarantine").count()
    assert topics == archived and topics + rejects == raw.count()


def test_the_archive_holds_the_published_logs_and_stamps_none_again(spark):
    from shoppulse.schemas import RAW_LOG

    src, out = _folder(), _folder()
    # lines made up for the test
    lines = ['{"type":"startup","ts":5,"mid":"a"}', '{"z":1.5,"mid":"b","A":[null]}', "[1]", "", None]
    raw = spark.createDataFrame([(k, v, datetime.datetime(2024, 6, 1, k)) for k, v in enumerate(lines)],
                                "seq long, value string, received_at timestamp")
    raw.select(*RAW_LOG.names).write.mode("append").parquet(src)
    archive = jobs.run_collect_app_logs(_stream(spark, src, RAW_LOG), out + "/o", out + "/cp", AVAILABLE_NOW)[0]
    assert "/o/topics" in archive.recentProgress[0].sources[0].description
    published = sorted(r.value for r in spark.read.parquet(out + "/o/topics").collect())
    assert len(published) == 2 and sorted(r.value for r in spark.read.text(out + "/o/archive").collect()) == published
