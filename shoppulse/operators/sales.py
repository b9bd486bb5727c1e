"""Sale detail: order lines joined to their orders and enriched with the buyer.

A line matches an order when ``order_id = id`` and their arrival times in
the change feed differ by at most the tolerance (300 s), either side first;
any delivery of either counts.  Lines carry no time of their own, so the
arrival time is the only way to bound how long each side waits for the
other.  The buyer is the ``user_info`` version with the largest ``seq``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions import age_years, create_parts, has_all_tokens, parse_amount
from ..schemas import SALE_DETAIL_FIELDS, USER_FIELDS

DEFAULT_TOLERANCE_S = 300


def latest_users(user_info: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """The current version of every user: the row with the largest ``seq``.

    ``fields`` limits the columns kept (and read), e.g. to those a lookup needs.
    """
    cols = (fields or USER_FIELDS) + ["seq"]
    return (user_info.groupBy("id").agg(F.max_by(F.struct(*cols), "seq").alias("u"))
            .select(*[F.col(f"u.{c}").alias(c) for c in cols]))


def order_side(order_info: DataFrame) -> DataFrame:
    """Order columns the sale row needs, one row per delivery."""
    date, _ = create_parts("create_time")
    return order_info.select(F.col("id").alias("order_id"), "order_status", "create_time",
                             "user_id", date.alias("dt"),
                             F.col("arrival_ts").alias("order_arrival"), F.col("seq").alias("order_seq"))


def line_side(order_detail: DataFrame) -> DataFrame:
    """Line columns the sale row needs, one row per delivery."""
    return order_detail.select(F.col("id").alias("order_detail_id"), "order_id", "sku_id",
                               "sku_name", parse_amount("order_price").alias("sku_price"),
                               F.col("arrival_ts").alias("line_arrival"), F.col("seq").alias("line_seq"))


def within(a: Column, b: Column, tolerance_s: int) -> Column:
    """``|a - b| <= tolerance_s`` seconds, inclusive, for two timestamps."""
    lo = b - F.make_dt_interval(secs=F.lit(tolerance_s))
    hi = b + F.make_dt_interval(secs=F.lit(tolerance_s))
    return (a >= lo) & (a <= hi)


def match_lines(orders: DataFrame, lines: DataFrame,
                tolerance_s: int | None = DEFAULT_TOLERANCE_S) -> DataFrame:
    """One row per line id with a matching order; ``tolerance_s=None`` drops the time bound.

    The join is an equi-join on the order id with the time bound as a
    residual condition.  When several deliveries match, the pair of the
    latest line version and then the latest order version is kept (for
    identical repeats any pair gives the same row).
    """
    cond = [lines["order_id"] == orders["order_id"]]
    if tolerance_s is not None:
        cond.append(within(lines["line_arrival"], orders["order_arrival"], tolerance_s))
    pairs = lines.join(orders, cond).select(
        lines["order_detail_id"], lines["order_id"], "order_status", "create_time", "user_id",
        "sku_id", "sku_price", "sku_name", "dt", "line_seq", "line_arrival", "order_seq",
        "order_arrival")
    keep = ["order_id", "order_status", "create_time", "user_id", "sku_id", "sku_price",
            "sku_name", "dt"]
    newest = F.struct("line_seq", "line_arrival", "order_seq", "order_arrival")
    return (pairs.groupBy("order_detail_id")
            .agg(F.max_by(F.struct(*keep), newest).alias("p")).select("order_detail_id", "p.*"))


def enrich_users(matched: DataFrame, users: DataFrame, keep_flag: bool = False) -> DataFrame:
    """Add buyer gender, level and age; an unknown buyer gets age 0 and NULLs.

    ``users`` must hold one row per id.  The join is left outer on
    ``user_id``; adaptive execution splits a very frequent buyer's partition.
    """
    u = users.select(F.col("id").alias("user_id"), F.col("gender").alias("user_gender"),
                     "user_level", "birthday", F.lit(True).alias("user_found"))
    joined = matched.join(u, "user_id", "left")
    age = F.when(F.col("user_found").isNull(), F.lit(0)).otherwise(age_years("birthday", "dt"))
    out = joined.withColumn("user_age", age.cast("int"))
    cols = SALE_DETAIL_FIELDS + (["user_found"] if keep_flag else [])
    if keep_flag:
        out = out.withColumn("user_found", F.coalesce("user_found", F.lit(False)))
    return out.select(*cols)


LOOKUP_FIELDS = ["id", "gender", "user_level", "birthday"]


def sale_details(order_info: DataFrame, order_detail: DataFrame, user_info: DataFrame,
                 tolerance_s: int | None = DEFAULT_TOLERANCE_S,
                 keep_flag: bool = False, day: str | None = None, keyword: str | None = None) -> DataFrame:
    """The wide sale-detail table: one row per matched line id.

    With ``day``, only orders with a version created that day take part (all
    versions of those ids, so the choice among versions is unchanged); the
    day test is a prefix filter the Parquet scan applies, and the rows are
    then those whose ``dt`` is ``day``.  With ``keyword``, likewise only lines
    with a version whose product name matches take part.
    """
    orders, lines = order_info, order_detail
    if day is not None:
        from ..functions import created_on

        ids = order_info.where(created_on("create_time", day)).select("id").distinct()
        orders = order_info.join(ids, "id", "left_semi")
    if keyword is not None:
        ids = order_detail.where(has_all_tokens("sku_name", keyword)).select("id").distinct()
        lines = order_detail.join(ids, "id", "left_semi")
    matched = match_lines(order_side(orders), line_side(lines), tolerance_s)
    if keyword is not None:
        matched = matched.where(has_all_tokens("sku_name", keyword))
    out = enrich_users(matched, latest_users(user_info, LOOKUP_FIELDS), keep_flag)
    return out if day is None else out.where(F.col("dt") == day)


def match_orders(order_info: DataFrame, order_detail: DataFrame) -> DataFrame:
    """Full matching of orders and lines by order id: matched, order-only and line-only rows."""
    orders = order_info.select(F.col("id").alias("oid")).distinct()
    lines = order_detail.select(F.col("id").alias("order_detail_id"),
                                F.col("order_id").alias("lid")).distinct()
    joined = orders.join(lines, orders["oid"] == lines["lid"], "full_outer")
    status = (F.when(F.col("oid").isNull(), "line_only")
              .when(F.col("order_detail_id").isNull(), "order_only").otherwise("matched"))
    return joined.select(F.coalesce("oid", "lid").alias("order_id"), "order_detail_id",
                         status.alias("status"))


def orphan_order_lines(order_info: DataFrame, order_detail: DataFrame,
                       tolerance_s: int = DEFAULT_TOLERANCE_S) -> DataFrame:
    """Lines that never reach sale detail: ``no_order`` or ``outside_window``."""
    orders = order_side(order_info)
    lines = line_side(order_detail)
    matched = match_lines(orders, lines, tolerance_s).select("order_detail_id")
    distinct_lines = (lines.groupBy("order_detail_id")
                      .agg(F.max_by("order_id", F.struct("line_seq", "line_arrival")).alias("order_id")))
    known = orders.select("order_id").distinct().withColumn("known", F.lit(True))
    orphans = (distinct_lines.join(matched, "order_detail_id", "left_anti")
               .join(known, "order_id", "left"))
    reason = F.when(F.col("known").isNull(), "no_order").otherwise("outside_window")
    return orphans.select("order_detail_id", "order_id", reason.alias("reason"))


def line_arrival_lag(order_info: DataFrame, order_detail: DataFrame) -> DataFrame:
    """Lines per minute of lag between a line's first arrival and its order's first arrival."""
    orders = order_info.groupBy(F.col("id").alias("order_id")).agg(
        F.min("arrival_ts").alias("order_arrival"))
    lines = order_detail.groupBy("id").agg(
        F.min_by("order_id", "arrival_ts").alias("order_id"), F.min("arrival_ts").alias("line_arrival"))
    micros = F.unix_micros("line_arrival") - F.unix_micros("order_arrival")
    return (lines.join(orders, "order_id")
            .groupBy(F.floor(micros / 60_000_000).alias("lag_minutes"))
            .agg(F.count("*").alias("lines")))


def sale_lines_without_user(sales_flagged: DataFrame) -> DataFrame:
    """Per day: sale rows and those whose buyer has no user record."""
    return sales_flagged.groupBy("dt").agg(F.count("*").alias("lines"),
                                           F.count_if(~F.col("user_found")).alias("unknown_user"))


def _money_sum(c: str) -> Column:
    from ..schemas import MONEY_SUM

    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM)


def sales_by_user_level(sales: DataFrame) -> DataFrame:
    """Sale lines and revenue per day and buyer level."""
    return sales.groupBy("dt", "user_level").agg(F.count("*").alias("lines"),
                                                  _money_sum("sku_price").alias("revenue"))


def age_band(age: Column) -> Column:
    """``under_20``, ``20_29`` or ``30_plus``; NULL for a NULL age."""
    return (F.when(age < 20, "under_20").when(age < 30, "20_29").when(age >= 30, "30_plus"))


def buyer_demographics_daily(sales: DataFrame) -> DataFrame:
    """Sale lines per day, buyer gender and age band."""
    return (sales.groupBy("dt", "user_gender", age_band(F.col("user_age")).alias("age_band"))
            .agg(F.count("*").alias("lines")))


def top_skus_daily(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with most sale lines per day (ties by sku id), with revenue."""
    from pyspark.sql import Window

    per_sku = (sales.where(F.col("dt").isNotNull()).groupBy("dt", "sku_id")
               .agg(F.count("*").alias("lines"), _money_sum("sku_price").alias("revenue")))
    rank = F.row_number().over(Window.partitionBy("dt").orderBy(F.desc("lines"),
                                                                F.asc_nulls_first("sku_id")))
    return (per_sku.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("dt", F.col("rank").cast("int"), "sku_id", "lines", "revenue"))


def heavy_skus(sales: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of all sale lines, with their line counts.

    Counts are exact: a per-product count is one map-side-combined
    aggregation, no more costly than a sketch, and the total is a scalar
    subquery rather than a global window.
    """
    per_sku = sales.groupBy("sku_id").agg(F.count("*").alias("lines_est"))
    total = sales.select(F.count("*")).scalar()
    basis_points = int(round(min_share * 10_000))
    return per_sku.where(F.col("lines_est") * 10_000 >= total * basis_points)


def user_level_upgrades(user_info: DataFrame) -> DataFrame:
    """Users with two or more versions, with their first and latest level."""
    versions = user_info.dropDuplicates(["id", "seq"])
    per_user = versions.groupBy("id").agg(F.count("*").alias("versions"),
                                          F.min_by("user_level", "seq").alias("first_level"),
                                          F.max_by("user_level", "seq").alias("last_level"))
    return per_user.where(F.col("versions") >= 2)


def processing_time_matches(orders: DataFrame, lines: DataFrame, batch_ms: int = 5_000,
                            expiry_ms: int = 300_000) -> DataFrame:
    """Line-order pairs as a processing-time buffering join emits them, last pair per line.

    Arrival time is cut into ``batch_ms`` micro-batches.  In a batch, lines
    and orders with the same order id pair up.  An order is then cached for
    ``expiry_ms`` (renewed when it arrives again) and pairs with the lines
    buffered for its id; a line whose batch had no order is added to its
    order id's buffer, whose expiry every new addition renews for the whole
    buffer, and pairs with a cached order.  A buffer that expires is
    dropped whole, and the next addition starts a new one.  Per line id the
    pair emitted last is kept, of its newest line, then its newest order.

    Every step is a join or aggregation on the order id with a bounded time
    condition; an id's rows are only its few deliveries.
    """
    def batch(col: str) -> Column:
        return F.floor(F.unix_millis(col) / batch_ms) * batch_ms

    o = order_side(orders).withColumn("T", batch("order_arrival"))
    li = (line_side(lines).where(F.col("order_id").isNotNull())
          .withColumn("T", batch("line_arrival")))
    order_fields = ["order_status", "create_time", "user_id", "dt", "order_seq", "order_arrival"]
    line_fields = ["order_detail_id", "sku_id", "sku_price", "sku_name", "line_seq", "line_arrival"]
    # the order a batch leaves in the cache: the newest version in that batch
    cached = (o.groupBy("order_id", "T")
              .agg(F.max_by(F.struct(*order_fields), F.struct("order_seq", "order_arrival")).alias("o")))
    same = (li.join(cached, ["order_id", "T"])
            .select("order_id", *line_fields, "o.*", F.col("T").alias("emit")))
    alone = li.join(cached.select("order_id", "T"), ["order_id", "T"], "left_anti")
    # a line alone in its batch meets an order cached by an earlier batch
    c = cached.select("order_id", F.col("T").alias("Tc"), "o")
    older = (alone.join(c, (alone["order_id"] == c["order_id"]) & (c["Tc"] < alone["T"])
                        & (alone["T"] - c["Tc"] < expiry_ms))
             .groupBy(alone["order_id"], *[alone[f] for f in line_fields], alone["T"])
             .agg(F.max_by("o", "Tc").alias("o"))
             .select("order_id", *line_fields, "o.*", F.col("T").alias("emit")))
    # buffers: additions closer than the expiry keep one buffer alive
    adds = alone.select("order_id", "T").distinct()
    by_time = Window.partitionBy("order_id").orderBy("T")
    gens = (adds.withColumn("gap", F.col("T") - F.lag("T").over(by_time))
            .withColumn("gen", F.sum(F.when(F.col("gap").isNull() | (F.col("gap") >= expiry_ms), 1)
                                     .otherwise(0)).over(by_time.rowsBetween(Window.unboundedPreceding, 0))))
    a = gens.select("order_id", F.col("T").alias("Ta"), "gen")
    last_add = (c.join(a, (c["order_id"] == a["order_id"]) & (a["Ta"] < c["Tc"]))
                .groupBy(c["order_id"], c["Tc"]).agg(F.max_by(F.struct("Ta", "gen"), "Ta").alias("la"))
                .where(F.col("Tc") - F.col("la.Ta") < expiry_ms)
                .select("order_id", "Tc", F.col("la.Ta").alias("upto"), F.col("la.gen").alias("gen")))
    buffered = alone.join(gens.select("order_id", "T", "gen"), ["order_id", "T"])
    visible = last_add.join(c, ["order_id", "Tc"])
    later = (buffered.join(visible, (buffered["order_id"] == visible["order_id"])
                           & (buffered["gen"] == visible["gen"]) & (buffered["T"] <= visible["upto"]))
             .select(buffered["order_id"], *[buffered[f] for f in line_fields], "o.*",
                     F.col("Tc").alias("emit")))
    pairs = same.unionByName(older).unionByName(later)
    keep = ["order_id", "order_status", "create_time", "user_id", "sku_id", "sku_price",
            "sku_name", "dt"]
    return (pairs.groupBy("order_detail_id")
            .agg(F.max_by(F.struct(*keep), F.struct("emit", "line_seq", "line_arrival", "order_seq",
                                                    "order_arrival")).alias("p"))
            .select("order_detail_id", "p.*"))


def sale_details_processing_time(order_info: DataFrame, order_detail: DataFrame,
                                 user_info: DataFrame, batch_ms: int = 5_000,
                                 expiry_ms: int = 300_000) -> DataFrame:
    """Sale detail as the processing-time buffering join indexes it."""
    matched = processing_time_matches(order_info, order_detail, batch_ms, expiry_ms)
    return enrich_users(matched, latest_users(user_info))


def products_bought_together(order_detail: DataFrame) -> DataFrame:
    """Pairs of products that orders hold together, with their share and lift.

    An order holds a product once, whatever its lines, so only the few
    distinct products of one order are paired.
    """
    held = (order_detail.where("order_id is not null and sku_id is not null")
            .select("order_id", "sku_id").distinct())
    sizes = held.groupBy("sku_id").agg(F.count("*").alias("n"))
    everything = held.select(F.count_distinct("order_id")).first()[0]
    other = held.withColumnRenamed("sku_id", "other_sku_id")
    pairs = (held.join(other, "order_id").where("sku_id != other_sku_id").groupBy("sku_id", "other_sku_id")
             .agg(F.count("*").alias("orders_together")))
    both = pairs.join(sizes, "sku_id").join(
        sizes.select(F.col("sku_id").alias("other_sku_id"), F.col("n").alias("other_n")), "other_sku_id")
    together = F.col("orders_together").cast("double")
    return both.select("sku_id", "other_sku_id", "orders_together", (together / F.col("n")).alias("share"),
                       (together * everything / (F.col("n").cast("double") * F.col("other_n"))).alias("lift"))
