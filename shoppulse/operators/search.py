"""Keyword search over sale detail, with the dashboard's facets.

A row matches a keyword when the keyword has at least one token and every
keyword token is among the product name's tokens (see
:data:`shoppulse.functions.TOKEN_PATTERN`): case, spacing and token order
do not matter.  The keyword's tokens are a constant that Catalyst folds, so
matching is one JVM-side predicate over the day's rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions import has_all_tokens, search_tokens, share_pct
from ..schemas import MONEY_SUM, SALE_DETAIL_FIELDS
from ..session import work_dir

# Age bands of the dashboard's pie chart: below 20, 20 to 29, 30 or more.
AGE_BANDS = [("20岁以下", None, 20), ("20-30岁", 20, 30), ("30岁以上", 30, None)]
# Gender labels of the dashboard: M is male, any other value female.
GENDER_LABELS = {"M": "男", "other": "女"}


def keyword_matches(sales: DataFrame, day: str | None, keyword: str) -> DataFrame:
    """Sale rows (of ``day``, or all days when None) whose product name has all keyword tokens."""
    df = sales if day is None else sales.where(F.col("dt") == day)
    return df.where(has_all_tokens("sku_name", keyword)).select(*SALE_DETAIL_FIELDS)


def top_values(hits: DataFrame, column: str, k: int, name: str = "hits") -> DataFrame:
    """The ``k`` commonest non-NULL values of ``column`` (ties by value)."""
    counts = hits.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias(name))
    return counts.orderBy(F.desc(name), column).limit(k)


def gender_counts(hits: DataFrame, k: int = 2) -> DataFrame:
    return top_values(hits, "user_gender", k)


def age_counts(hits: DataFrame, k: int = 100) -> DataFrame:
    return top_values(hits, "user_age", k)


def _bands(spark) -> DataFrame:
    rows = [(i, name, lo, hi) for i, (name, lo, hi) in enumerate(AGE_BANDS)]
    return spark.createDataFrame(rows, "pos int, band string, lo int, hi int")


def age_band_share(hits: DataFrame, count: str = "rows", k: int = 100) -> DataFrame:
    """Percent of all hits per age band; always the three bands, in order.

    ``count="rows"`` counts hits in the band.  ``count="distinct_ages"``
    counts the distinct ages (among the ``k`` commonest) that fall in the
    band, over all hits, which is how the dashboard's age chart is computed.
    """
    spark = hits.sparkSession
    total = hits.select(F.count("*")).scalar()
    if count == "rows":
        per_age = hits.where(F.col("user_age").isNotNull()).groupBy("user_age").agg(
            F.count("*").alias("n"))
    elif count == "distinct_ages":
        per_age = age_counts(hits, k).select("user_age", F.lit(1).alias("n"))
    else:
        raise ValueError(f"count must be 'rows' or 'distinct_ages', got {count!r}")
    bands = _bands(spark)
    in_band = ((F.col("lo").isNull() | (F.col("user_age") >= F.col("lo")))
               & (F.col("hi").isNull() | (F.col("user_age") < F.col("hi"))))
    # three band rows against the per-age counts, at most one row per age
    joined = bands.join(per_age, in_band, "left")
    per_band = joined.groupBy("pos", "band").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
    return per_band.select("band", share_pct(F.col("n"), total).alias("rate"), "pos")


def gender_share(hits: DataFrame) -> DataFrame:
    """Percent of all hits for the two commonest genders, labelled male or female."""
    total = hits.select(F.count("*")).scalar()
    top = gender_counts(hits)
    label = F.when(F.col("user_gender") == "M", GENDER_LABELS["M"]).otherwise(GENDER_LABELS["other"])
    return top.select(label.alias("name"), share_pct(F.col("hits"), total).alias("rate"),
                      F.col("user_gender"))


def keyword_hits_by_day(sales: DataFrame, keyword: str) -> DataFrame:
    """Per day: matching sale lines, distinct buyers, revenue."""
    hits = keyword_matches(sales.where(F.col("dt").isNotNull()), None, keyword)
    return hits.groupBy("dt").agg(F.count("*").alias("hits"),
                                  F.count_distinct("user_id").alias("buyers"),
                                  F.coalesce(F.sum("sku_price"), F.lit(0)).cast(MONEY_SUM).alias("revenue"))


def sale_token_index(sales: DataFrame) -> DataFrame:
    """Per day and product-name token: lines containing it and distinct products."""
    toks = (sales.where(F.col("dt").isNotNull() & F.col("sku_name").isNotNull())
            .select("dt", "sku_id", F.explode(F.array_distinct(search_tokens("sku_name"))).alias("token")))
    return toks.groupBy("dt", "token").agg(F.count("*").alias("lines"),
                                           F.count_distinct("sku_id").alias("skus"))


def page_hits(hits: DataFrame, page: int, size: int) -> DataFrame:
    """1-based page of hits ordered by line id; planned as a bounded top-k."""
    if page < 1 or size < 1:
        raise ValueError("page and size start at 1")
    return hits.orderBy("order_detail_id").offset((page - 1) * size).limit(size)


def facet_rates(hits: DataFrame) -> DataFrame:
    """One row for all hits: ``total`` and ``rateList``, the shares of two genders and of the age bands.

    Hits are counted by gender, by age and in all in one pass; what follows
    works on those few counts.
    """
    counts = (hits.groupingSets([["user_gender"], ["user_age"], []], "user_gender", "user_age")
              .agg(F.count("*").alias("n"), F.grouping_id().alias("left_out")))
    gender = (F.col("left_out") == 1) & F.col("user_gender").isNotNull()

    def band(lo: int | None, hi: int | None) -> Column:
        inside = (F.col("left_out") == 2) & (F.col("user_age") >= (lo or -(1 << 31)))
        return F.coalesce(F.sum(F.when(inside & (F.col("user_age") < hi) if hi else inside, F.col("n"))), F.lit(0))

    one = counts.agg(
        F.coalesce(F.max(F.when(F.col("left_out") == 3, F.col("n"))), F.lit(0)).alias("total"),
        F.slice(F.array_sort(F.collect_list(F.when(gender, F.struct((-F.col("n")).alias("n"), "user_gender")))), 1, 2).alias("top"),
        *[band(lo, hi).alias(f"band{k}") for k, (_, lo, hi) in enumerate(AGE_BANDS)])
    total = F.col("total")
    label = lambda g: F.when(g == "M", GENDER_LABELS["M"]).otherwise(GENDER_LABELS["other"])
    genders = F.transform("top", lambda g: F.struct(label(g["user_gender"]).alias("name"), share_pct(-g["n"], total).alias("value")))
    bands = [F.struct(F.lit(name).alias("name"), share_pct(F.col(f"band{k}"), total).alias("value"))
             for k, (name, _, _) in enumerate(AGE_BANDS)]
    return one.select("total", F.concat(F.array_sort(genders), F.array(*bands)).alias("rateList"))


def search_sales(sales: DataFrame, day: str, keyword: str, page: int = 1,
                 size: int = 20) -> DataFrame:
    """One result row: ``total``, ``rateList`` (gender shares, then age bands), ``saleList``.

    The day's hits are found once and kept in the shared working folder; shares
    and page are taken from there.  The page is a bounded top-k.
    """
    work_dir(sales.sparkSession)
    hits = keyword_matches(sales, day, keyword).checkpoint()
    page_rows = page_hits(hits, page, size).agg(
        F.array_sort(F.collect_list(F.struct(*SALE_DETAIL_FIELDS))).alias("saleList"))
    # each part has exactly one row; a constant key lines them up
    one = F.lit(1).alias("k")
    return facet_rates(hits).withColumn("k", one).join(page_rows.withColumn("k", one), "k").drop("k")


def relevance_search(sales: DataFrame, day: str, keyword: str, page: int = 1, size: int = 20,
                     k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """Keyword hits of ``day`` ranked by BM25 relevance of the product name, one page.

    Term statistics (document frequency, average name length) come from all
    sale rows, as a search index over the whole table would hold them; they
    are one small row.  A hit must still contain every keyword token.  Ties
    are broken by line id.
    """
    terms = sales.sparkSession.range(1).select(F.array_distinct(search_tokens(F.lit(keyword)))).first()[0]
    names = sales.where(F.col("sku_name").isNotNull()).select(search_tokens("sku_name").alias("toks"))
    n, avg_len, *found = names.agg(F.count("*"), F.avg(F.size("toks")), *[
        F.count_if(F.array_contains("toks", t)) for t in terms]).first()
    length = F.size("toks")
    score = F.lit(0.0)
    for term, df in zip(terms, found):
        tf = F.size(F.filter("toks", lambda t: t == F.lit(term)))
        weight = math.log(1 + (n - df + 0.5) / (df + 0.5))
        score = score + F.lit(weight) * tf * (k1 + 1) / (tf + k1 * (1 - b + b * length / F.lit(avg_len)))
    hits = keyword_matches(sales, day, keyword).withColumn("toks", search_tokens("sku_name")).withColumn("score", score)
    top = hits.orderBy(F.desc("score"), "order_detail_id").offset((page - 1) * size).limit(size)
    rank = F.row_number().over(Window.orderBy(F.desc("score"), "order_detail_id"))
    return top.withColumn("rank", (rank + (page - 1) * size).cast("int")).select(
        "rank", F.round("score", 6).alias("score"), *SALE_DETAIL_FIELDS)
