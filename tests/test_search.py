from pyspark.sql import functions as F

from shoppulse.operators import search
from shoppulse.plans import jobs as job_plans
from shoppulse.plans import sales as sale_plans

SCHEMA = ("order_detail_id string, order_id string, order_status string, create_time string, "
          "user_id string, sku_id string, user_gender string, user_age int, user_level string, "
          "sku_price decimal(18,2), sku_name string, dt string")


def _hits(spark, ages=(), genders=()):
    rows = []
    for i, (age, gender) in enumerate(zip(ages, genders)):
        rows.append((f"l{i}", "o", "1001", "t", "u", "s", gender, age, "1", None, "青禾 手机", "2024-06-01"))
    return spark.createDataFrame(rows, SCHEMA)


def test_age_bands_by_rows_and_by_distinct_ages(spark):
    hits = _hits(spark, [19, 19, 20, 29, 30], ["M"] * 5)
    rows = [(r.band, r.rate) for r in search.age_band_share(hits).orderBy("pos").collect()]
    assert rows == [("20岁以下", 40.0), ("20-30岁", 40.0), ("30岁以上", 20.0)]
    rows = [(r.band, r.rate) for r in search.age_band_share(hits, "distinct_ages").orderBy("pos").collect()]
    assert rows == [("20岁以下", 20.0), ("20-30岁", 40.0), ("30岁以上", 20.0)]


def test_empty_day_gives_zero_shares(spark):
    hits = _hits(spark)
    assert [r.rate for r in search.age_band_share(hits).collect()] == [0.0, 0.0, 0.0]


def test_gender_share_keeps_unknown_in_total(spark):
    hits = _hits(spark, [1, 2, 3], ["M", "F", None])
    got = sorted((r.name, r.rate) for r in search.gender_share(hits).collect())
    assert got == [("女", 33.3), ("男", 33.3)]


def test_pages_cover_hits_once(spark, small_dir):
    sales = sale_plans.sale_detail_table(spark, small_dir)
    hits = search.keyword_matches(sales, None, "red")
    n = hits.count()
    seen = []
    for page in range(1, n // 7 + 3):
        seen += [r.order_detail_id for r in search.page_hits(hits, page, 7).collect()]
    assert n > 0 and len(seen) == n == len(set(seen))


def test_search_result_shape(spark, small_dir):
    r = sale_plans.search_sales(spark, small_dir, "2024-06-05", "red", 1, 5).first()
    assert r.total >= len(r.saleList) and len(r.saleList) <= 5
    assert [x.name for x in r.rateList][-3:] == ["20岁以下", "20-30岁", "30岁以上"]


def test_search_totals_shares_and_pages_of_known_sales(spark):
    ages, genders = [19, 25, 25, 40, None, 31], ["M", "F", "F", "F", None, "M"]
    hits = _hits(spark, ages, genders)
    others = hits.withColumns({"order_detail_id": F.concat(F.lit("x"), "order_detail_id"), "sku_name": F.lit("青禾 电饭煲")})
    other_day = hits.withColumns({"order_detail_id": F.concat(F.lit("y"), "order_detail_id"), "dt": F.lit("2024-06-02")})
    sales = hits.union(others).union(other_day)
    r = search.search_sales(sales, "2024-06-01", "手机", page=2, size=4).first()
    assert r.total == 6 and [x.order_detail_id for x in r.saleList] == ["l4", "l5"]
    assert [tuple(x) for x in r.rateList] == [("女", 50.0), ("男", 33.3), ("20岁以下", 16.7), ("20-30岁", 33.3), ("30岁以上", 33.3)]


def test_a_search_without_hits(spark):
    r = search.search_sales(_hits(spark), "2024-06-01", "手机").first()
    assert (r.total, r.saleList) == (0, []) and [x.value for x in r.rateList] == [0.0, 0.0, 0.0]


def test_a_search_joins_sales_once(spark, small_dir):
    found = sale_plans.search_sales(spark, small_dir, "2024-06-05", "red", 1, 5)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1 and "parquet" not in plan.lower()  # only the two parts of the result are joined


def test_the_stored_index_gives_the_same_search_result(spark, small_dir):
    args = (spark, small_dir, "2024-06-05", "red", 1, 5)
    assert job_plans.search_sale_index(*args).collect() == sale_plans.search_sales(*args).collect()


def test_a_keyword_is_tested_on_the_newest_version_of_a_line(spark, odd_dir):
    for keyword in ("red", "手机", "none of these"):
        found = sale_plans.sale_detail_table(spark, odd_dir, keyword=keyword)
        expected = search.keyword_matches(sale_plans.sale_detail_table(spark, odd_dir), None, keyword)
        assert sorted(map(repr, found.collect())) == sorted(map(repr, expected.select(*found.columns).collect()))


def test_relevance_matches_brute_force(spark, small_dir):
    import math
    import re

    day, keyword = "2024-06-05", "red"
    sales = sale_plans.sale_detail_table(spark, small_dir).collect()
    tok = re.compile(r"[^\W\d_]+|\d+", re.UNICODE)

    def tokens(text):
        out = []
        for m in tok.finditer(text.lower()):
            out += list(m.group()) if all("一" <= c <= "鿿" for c in m.group()) else [m.group()]
        return out

    docs = {r.order_detail_id: tokens(r.sku_name) for r in sales if r.sku_name is not None}
    n, avg = len(docs), sum(len(t) for t in docs.values()) / len(docs)
    df = sum(1 for t in docs.values() if "red" in t)
    idf = math.log(1 + (n - df + 0.5) / (df + 0.5))
    scores = {}
    for r in sales:
        if r.dt == day and r.sku_name is not None and "red" in docs[r.order_detail_id]:
            t = docs[r.order_detail_id]
            tf = t.count("red")
            scores[r.order_detail_id] = idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(t) / avg))
    expected = sorted(scores, key=lambda k: (-round(scores[k], 9), k))[:10]
    got = sale_plans.search_sales_by_relevance(spark, small_dir, day, keyword, 1, 10).collect()
    assert [r.order_detail_id for r in got] == expected
    assert [r["rank"] for r in got] == list(range(1, len(expected) + 1))
