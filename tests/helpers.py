"""Small helpers to build input rows in tests."""

from __future__ import annotations

from shoppulse.schemas import ACTION_LOG, LAUNCH_LOG, ORDER_DETAIL, ORDER_INFO, USER_INFO

# 2024-06-01 00:00:00 UTC in epoch milliseconds
T0 = 1_717_200_000_000


def launch(seq, mid, ts, uid=None, vs="1.0", os_="android", ch="huawei", area="beijing"):
    return (seq, "startup", mid, uid, "shop_app", area, os_, ch, vs, ts)


def action(seq, mid, ts, evid="coupon", uid=None, itemid=None, pgid="1", npgid="2"):
    return (seq, "event", mid, uid, "shop_app", "beijing", "android", evid, pgid, npgid, itemid, ts)


def launches_df(spark, rows):
    return spark.createDataFrame(rows, LAUNCH_LOG)


def actions_df(spark, rows):
    return spark.createDataFrame(rows, ACTION_LOG)


# phone numbers in these helpers are made up for the tests
def order(oid, arrival, create_time="2024-06-01 10:00:00", user_id="1", amount="10.00",
          tel="13800000000", status="1001", seq=None, province="1"):
    import datetime as dt

    values = {f.name: None for f in ORDER_INFO.fields}
    values.update(id=oid, province_id=province, consignee_tel=tel, order_status=status,
                  user_id=user_id, total_amount=amount, create_time=create_time,
                  seq=seq if seq is not None else int(oid),
                  arrival_ts=dt.datetime.fromtimestamp(arrival / 1000, dt.timezone.utc))
    return tuple(values[f.name] for f in ORDER_INFO.fields)


def line(lid, oid, arrival, sku_name="Nordly red 台灯", sku_id="7", price="9.99", seq=None):
    import datetime as dt

    return (lid, oid, sku_name, sku_id, price, None, "1", seq if seq is not None else sum(map(ord, lid)),
            dt.datetime.fromtimestamp(arrival / 1000, dt.timezone.utc))


def orders_df(spark, rows):
    return spark.createDataFrame(rows, ORDER_INFO)


def lines_df(spark, rows):
    return spark.createDataFrame(rows, ORDER_DETAIL)


def users_df(spark, rows):
    return spark.createDataFrame(rows, USER_INFO)
