from pyspark.sql import functions as F

from shoppulse.operators import sales

from .helpers import T0, line, lines_df, order, orders_df, users_df

USERS = [("1", "ann", "2", "2000-01-20", "F", 0), ("1", "ann", "3", "2000-01-20", "F", 5),
         ("2", "bob", "1", "1990/05/07", "M", 1)]


def test_lines_join_within_tolerance_inclusive(spark):
    orders = orders_df(spark, [order("1", T0, create_time="2020-01-15 10:00:00")])
    lines = lines_df(spark, [line("a", "1", T0 - 100_000), line("b", "1", T0 + 300_000),
                             line("c", "1", T0 + 301_000)])
    got = sales.sale_details(orders, lines, users_df(spark, USERS)).collect()
    assert sorted(r.order_detail_id for r in got) == ["a", "b"]
    r = got[0]
    # latest user version; 7,300 days since birth is age 20
    assert (r.user_level, r.user_gender, r.user_age, r.dt) == ("3", "F", 20, "2020-01-15")


def test_repeated_line_gives_one_row(spark):
    orders = orders_df(spark, [order("1", T0)])
    lines = lines_df(spark, [line("a", "1", T0 + 1_000, seq=9), line("a", "1", T0 + 90_000, seq=9)])
    assert sales.sale_details(orders, lines, users_df(spark, USERS)).count() == 1


def test_unknown_user_and_bad_birthday(spark):
    orders = orders_df(spark, [order("1", T0, user_id="99"), order("2", T0, user_id="2")])
    lines = lines_df(spark, [line("a", "1", T0), line("b", "2", T0)])
    got = {r.order_detail_id: r for r in
           sales.sale_details(orders, lines, users_df(spark, USERS), keep_flag=True).collect()}
    assert (got["a"].user_age, got["a"].user_gender, got["a"].user_level, got["a"].user_found) == (0, None, None, False)
    assert (got["b"].user_age, got["b"].user_gender, got["b"].user_found) == (None, "M", True)


def test_bad_price_is_null(spark):
    orders = orders_df(spark, [order("1", T0)])
    lines = lines_df(spark, [line("a", "1", T0, price="N/A")])
    assert sales.sale_details(orders, lines, users_df(spark, USERS)).first().sku_price is None


def test_match_orders_statuses(spark):
    orders = orders_df(spark, [order("1", T0), order("2", T0)])
    lines = lines_df(spark, [line("a", "1", T0), line("b", "3", T0), line("c", None, T0)])
    got = {(r.order_id, r.order_detail_id, r.status) for r in sales.match_orders(orders, lines).collect()}
    assert got == {("1", "a", "matched"), ("2", None, "order_only"), ("3", "b", "line_only"),
                   (None, "c", "line_only")}


def test_orphan_reasons(spark):
    orders = orders_df(spark, [order("1", T0)])
    lines = lines_df(spark, [line("a", "1", T0), line("b", "1", T0 + 3_600_000), line("c", "7", T0)])
    got = {r.order_detail_id: r.reason for r in sales.orphan_order_lines(orders, lines).collect()}
    assert got == {"b": "outside_window", "c": "no_order"}


def test_top_skus_ties_by_id(spark):
    rows = [("l1", "o", "1001", "t", "u", "b", None, 0, None, None, "x", "2024-06-01"),
            ("l2", "o", "1001", "t", "u", "a", None, 0, None, None, "x", "2024-06-01"),
            ("l3", "o", "1001", "t", "u", "a", None, 0, None, None, "x", "2024-06-01"),
            ("l4", "o", "1001", "t", "u", "c", None, 0, None, None, "x", "2024-06-01")]
    df = spark.createDataFrame(rows, "order_detail_id string, order_id string, order_status string, "
                               "create_time string, user_id string, sku_id string, user_gender string, "
                               "user_age int, user_level string, sku_price decimal(18,2), sku_name string, dt string")
    got = [(r["rank"], r.sku_id) for r in sales.top_skus_daily(df, 2).orderBy("rank").collect()]
    assert got == [(1, "a"), (2, "b")]
    assert sales.heavy_skus(df, 0.3).select(F.sort_array(F.collect_list("sku_id"))).first()[0] == ["a"]
