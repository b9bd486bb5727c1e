"""Sale-detail and search queries over ``order_info``, ``order_detail`` and ``user_info``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions import parse_day
from ..operators import sales as sl
from ..operators import search as se
from ..sources import read_table
from . import DEFAULT_DAY, DEFAULT_KEYWORD, DEFAULT_PAGE, DEFAULT_PAGE_SIZE


def sale_detail_table(spark: SparkSession, base_dir: str, tolerance_s: int | None = 300,
                      keep_flag: bool = False, day: str | None = None, keyword: str | None = None) -> DataFrame:
    """Lines joined to orders arriving within ``tolerance_s``, with buyer fields (of one ``day`` or ``keyword``)."""
    return sl.sale_details(read_table(spark, base_dir, "order_info"),
                           read_table(spark, base_dir, "order_detail"),
                           read_table(spark, base_dir, "user_info"), tolerance_s, keep_flag, day, keyword)


def sale_details_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sale detail with no time bound: every line whose order exists."""
    return sale_detail_table(spark, base_dir, tolerance_s=None)


def sale_details_processing_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sale detail from processing-time buffering of orders and lines (5-second batches, renewing caches)."""
    return sl.sale_details_processing_time(read_table(spark, base_dir, "order_info"),
                                           read_table(spark, base_dir, "order_detail"),
                                           read_table(spark, base_dir, "user_info"))


def match_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return sl.match_orders(read_table(spark, base_dir, "order_info"),
                           read_table(spark, base_dir, "order_detail"))


def orphan_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return sl.orphan_order_lines(read_table(spark, base_dir, "order_info"),
                                 read_table(spark, base_dir, "order_detail"))


def line_arrival_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    return sl.line_arrival_lag(read_table(spark, base_dir, "order_info"),
                               read_table(spark, base_dir, "order_detail"))


def sale_lines_without_user(spark: SparkSession, base_dir: str) -> DataFrame:
    return sl.sale_lines_without_user(sale_detail_table(spark, base_dir, keep_flag=True))


def user_level_upgrades(spark: SparkSession, base_dir: str) -> DataFrame:
    return sl.user_level_upgrades(read_table(spark, base_dir, "user_info"))


def sales_by_user_level(spark: SparkSession, base_dir: str) -> DataFrame:
    return sl.sales_by_user_level(sale_detail_table(spark, base_dir))


def buyer_demographics_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return sl.buyer_demographics_daily(sale_detail_table(spark, base_dir))


def top_skus_daily(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return sl.top_skus_daily(sale_detail_table(spark, base_dir), k)


def approx_top_skus(spark: SparkSession, base_dir: str, min_share: float = 0.01) -> DataFrame:
    return sl.heavy_skus(sale_detail_table(spark, base_dir), min_share)


def _hits(spark, base_dir, day, keyword):
    parse_day(day)
    return se.keyword_matches(sale_detail_table(spark, base_dir, day=day, keyword=keyword), day, keyword)


def keyword_matches(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY,
                    keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    return _hits(spark, base_dir, day, keyword)


def gender_counts(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY,
                  keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    return se.gender_counts(_hits(spark, base_dir, day, keyword))


def age_counts(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY,
               keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    return se.age_counts(_hits(spark, base_dir, day, keyword))


def age_band_share_distinct_ages(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY,
                                 keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    return se.age_band_share(_hits(spark, base_dir, day, keyword), count="distinct_ages").drop("pos")


def age_band_share(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY,
                   keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    return se.age_band_share(_hits(spark, base_dir, day, keyword), count="rows").drop("pos")


def gender_share(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY,
                 keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    return se.gender_share(_hits(spark, base_dir, day, keyword))


def keyword_hits_by_day(spark: SparkSession, base_dir: str,
                        keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    return se.keyword_hits_by_day(sale_detail_table(spark, base_dir, keyword=keyword), keyword)


def sale_token_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return se.sale_token_index(sale_detail_table(spark, base_dir))


def search_sales(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY,
                 keyword: str = DEFAULT_KEYWORD, page: int = DEFAULT_PAGE,
                 size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    parse_day(day)
    return se.search_sales(sale_detail_table(spark, base_dir, day=day, keyword=keyword), day, keyword, page, size)


def search_sales_by_relevance(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY,
                              keyword: str = DEFAULT_KEYWORD, page: int = DEFAULT_PAGE,
                              size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    parse_day(day)
    return se.relevance_search(sale_detail_table(spark, base_dir), day, keyword, page, size)


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    return sl.products_bought_together(read_table(spark, base_dir, "order_detail"))
