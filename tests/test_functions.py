from shoppulse.functions import (age_years, alert_id, create_parts, has_all_tokens, log_date,
                                 log_hour, mask_phone, parse_amount, search_tokens, share_pct)


def _one(spark, col, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(col).collect()]


def test_mask_phone(spark):
    # made-up phone numbers
    got = _one(spark, mask_phone("t"), [("17312341282",), ("12345",), ("",), (None,)], "t string")
    assert got == ["173****1282", "123****", "****", None]


def test_create_parts(spark):
    rows = [("2020-08-08 07:28:40",), ("2020-08-08",), ("2024-06-01T15:04:38",), (None,),
            ("2024-06-01  12:00:00",), ("",)]
    date, hour = create_parts("c")
    got = [tuple(r) for r in spark.createDataFrame(rows, "c string").select(date, hour).collect()]
    assert got == [("2020-08-08", "07"), (None, None), (None, None), (None, None), (None, None),
                   (None, None)]


def test_age_uses_whole_365_day_periods(spark):
    rows = [("2000-01-20", "2020-01-15"), ("1990/05/07", "2020-01-01"), ("2000-01-01", None),
            ("2021-01-01", "2020-01-01")]
    got = _one(spark, age_years("b", "d"), rows, "b string, d string")
    # 7,300 days is 20 periods although the calendar age is 19; -366 days truncates to -1
    assert got == [20, None, None, -1]


def test_share_pct_rounds_half_up(spark):
    rows = [(1, 3), (1, 8), (2, 3), (0, 0), (5, 5), (1, 6)]
    got = _one(spark, share_pct("n", "t"), rows, "n long, t long")
    assert got == [33.3, 12.5, 66.7, 0.0, 100.0, 16.7]


def test_parse_amount(spark):
    got = _one(spark, parse_amount("a"), [("  79.98 ",), ("",), ("N/A",), (None,), ("12",)], "a string")
    assert [None if g is None else str(g) for g in got] == ["79.98", None, None, None, "12.00"]


def test_log_date_and_hour_ignore_session_zone(spark):
    rows = [(1717200210105,), (1717199999999,), (1717286399999,)]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
        got = [tuple(r) for r in spark.createDataFrame(rows, "ts long")
               .select(log_date("ts"), log_hour("ts")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [("2024-06-01", "00"), ("2024-05-31", "23"), ("2024-06-01", "23")]


def test_search_tokens(spark):
    rows = [("小米8 全面屏手机",), ("Nordly  RED  笔记本电脑",), ("Kavo ＡＢＣ café-2",)]
    got = _one(spark, search_tokens("s"), rows, "s string")
    assert got == [["小", "米", "8", "全", "面", "屏", "手", "机"],
                   ["nordly", "red", "笔", "记", "本", "电", "脑"],
                   ["kavo", "ａｂｃ", "café", "2"]]


def test_keyword_match(spark):
    df = spark.createDataFrame([("小米8 全面屏手机",)], "s string")
    got = [df.select(has_all_tokens("s", k)).first()[0] for k in ["手机小米", "手机华为", "", "  "]]
    assert got == [True, False, False, False]


def test_alert_id(spark):
    got = _one(spark, alert_id("m", "ts"), [("mid_1", 1718357635000)], "m string, ts long")
    assert got == ["mid_1_28639293"]
