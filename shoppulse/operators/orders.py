"""Orders: the order fact table and the sales figures computed from it.

An order is an ``order_info`` row taken once per ``id``; repeated
deliveries carry the same content.  Its creation date and hour come from
``create_time`` (see :func:`shoppulse.functions.create_parts`), its amount
is ``total_amount`` as DECIMAL(18,2).  Every status counts, because the
change feed only carries inserts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions import create_parts, created_on, log_date, mask_phone, parse_amount, share_pct
from ..schemas import MONEY_SUM, ORDER_FIELDS

ORDER_FACT_FIELDS = ORDER_FIELDS + ["create_date", "create_hour"]
WELL_FORMED_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def latest_version(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per ``key``: the version with the largest ``seq``, then the latest ``arrival_ts``.

    Repeated deliveries of a change are identical, so this only decides
    between genuinely different versions, as the keyed upsert of a stream
    does (the later change overwrites the earlier one).
    """
    rest = [c for c in columns if c != key]
    return (df.groupBy(key)
            .agg(F.max_by(F.struct(*rest), F.struct("seq", "arrival_ts")).alias("v"))
            .select(key, *[F.col(f"v.{c}").alias(c) for c in rest]))


def typed_orders(order_info: DataFrame) -> DataFrame:
    """Every delivered version with masked phone, decimal amount, creation date and hour."""
    date, hour = create_parts("create_time")
    return order_info.select(
        *[c for c in ORDER_FIELDS if c not in ("consignee_tel", "total_amount")],
        mask_phone("consignee_tel").alias("consignee_tel"),
        parse_amount("total_amount").alias("total_amount"),
        date.alias("create_date"), hour.alias("create_hour"), "seq", "arrival_ts")


def order_facts(order_info: DataFrame) -> DataFrame:
    """The newest version of every order; see :func:`typed_orders`."""
    return latest_version(typed_orders(order_info), "id", ORDER_FACT_FIELDS).select(*ORDER_FACT_FIELDS)


SLIM_FIELDS = ["user_id", "province_id", "order_status", "create_time", "create_date",
               "create_hour", "amount"]


def orders_slim(order_info: DataFrame, day: str | None = None, days: int = 1,
                fields: list[str] | None = None) -> DataFrame:
    """One row per order id with ``fields`` (default: all of ``SLIM_FIELDS``).

    The newest version of an id wins.  With ``day``, only orders created on
    ``days`` days from it; the day test is first a prefix filter that the
    Parquet scan applies.  Naming only the needed ``fields`` keeps the scan
    to their source columns.
    """
    df = order_info
    if day is not None:
        from ..functions import shift_day

        prefixes = [created_on("create_time", shift_day(day, i)) for i in range(days)]
        cond = prefixes[0]
        for p in prefixes[1:]:
            cond = cond | p
        df = df.where(cond)
    date, hour = create_parts("create_time")
    exprs = {"user_id": F.col("user_id"), "province_id": F.col("province_id"),
             "order_status": F.col("order_status"), "create_time": F.col("create_time"),
             "create_date": date, "create_hour": hour,
             "amount": parse_amount("total_amount")}
    cols = ["id"] + [f for f in SLIM_FIELDS if fields is None or f in fields]
    slim = df.select("id", *[exprs[c].alias(c) for c in cols[1:]], "seq", "arrival_ts")
    return latest_version(slim, "id", cols)


def _money_sum(c: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM)


def order_amount_total(orders: DataFrame, day: str) -> DataFrame:
    """One row ``(day, order_amount)``: amounts of orders created on ``day``; 0.00 when none."""
    return (orders.where(F.col("create_date") == day)
            .agg(_money_sum("amount").alias("order_amount"))
            .select(F.lit(day).alias("day"), "order_amount"))


def order_amount_hourly(orders: DataFrame, day: str) -> DataFrame:
    """Order amount per creation hour of ``day``; hours without orders are absent."""
    return (orders.where(F.col("create_date") == day)
            .groupBy("create_hour").agg(_money_sum("amount").alias("order_amount")))


def order_amount_hour_comparison(orders: DataFrame, day: str) -> DataFrame:
    """Order amount by creation hour for ``day`` and the day before, all 24 hours."""
    from ..functions import shift_day
    from .activity import hour_comparison

    before = shift_day(day, -1)
    per_hour = (orders.where(F.col("create_date").isin(day, before) & F.col("create_hour").isNotNull())
                .groupBy("create_hour").agg(
                    _money_sum(F.when(F.col("create_date") == day, F.col("amount"))).alias("today"),
                    _money_sum(F.when(F.col("create_date") == before, F.col("amount"))).alias("yesterday")))
    zero = F.lit(0).cast(MONEY_SUM)
    return hour_comparison(per_hour.select("create_hour", F.col("today").alias("v")),
                           per_hour.select("create_hour", F.col("yesterday").alias("v")),
                           "create_hour", "v", zero)


def first_orders(orders: DataFrame) -> DataFrame:
    """Each buyer's earliest well-formed order (smallest ``create_time``, then ``id``)."""
    ok = orders.where(F.col("user_id").isNotNull() & F.col("create_time").rlike(WELL_FORMED_TIME))
    first = ok.groupBy("user_id").agg(F.min(F.struct(
        "create_time", F.col("id").alias("order_id"), "create_date",
        F.col("amount").alias("total_amount"))).alias("f"))
    return first.select("user_id", "f.order_id", "f.create_time", "f.create_date", "f.total_amount")


def first_orders_daily(orders: DataFrame) -> DataFrame:
    """New buyers per day and the value of their first orders."""
    return (first_orders(orders).groupBy("create_date")
            .agg(F.count("*").alias("new_buyers"),
                 _money_sum("total_amount").alias("first_order_amount")))


def sales_by_province(orders: DataFrame, day: str) -> DataFrame:
    """Order count and amount per province for ``day``."""
    return (orders.where(F.col("create_date") == day).groupBy("province_id")
            .agg(F.count("*").alias("orders"), _money_sum("amount").alias("order_amount")))


def order_amount_by_status(orders: DataFrame) -> DataFrame:
    """Orders and amount per creation day and order status."""
    return (orders.groupBy("create_date", "order_status")
            .agg(F.count("*").alias("orders"), _money_sum("amount").alias("order_amount")))


def repeat_buyers_daily(orders: DataFrame) -> DataFrame:
    """Per day: distinct buyers and buyers with two or more orders that day."""
    per_buyer = (orders.where(F.col("create_date").isNotNull())
                 .groupBy("create_date", "user_id").agg(F.count("*").alias("n")))
    return per_buyer.groupBy("create_date").agg(
        F.count("user_id").alias("buyers"),
        F.count_if(F.col("user_id").isNotNull() & (F.col("n") >= 2)).alias("repeat_buyers"))


def launch_to_order_conversion(launch_log: DataFrame, orders: DataFrame) -> DataFrame:
    """Per day: logged-in launching accounts, those who ordered that day, and the rate."""
    launching = (launch_log.where(F.col("uid").isNotNull())
                 .select(log_date("ts").alias("day"), F.col("uid").alias("account")).distinct())
    ordering = (orders.where(F.col("user_id").isNotNull() & F.col("create_date").isNotNull())
                .select(F.col("create_date").alias("day"), F.col("user_id").alias("account"))
                .distinct().withColumn("ordered", F.lit(1)))
    joined = launching.join(ordering, ["day", "account"], "left")
    per_day = joined.groupBy("day").agg(F.count("*").alias("launch_accounts"),
                                        F.count("ordered").alias("ordering_accounts"))
    return per_day.withColumn("rate", share_pct("ordering_accounts", "launch_accounts"))


def order_amount_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 order amount per creation day.

    ``percentile_approx`` keeps a mergeable quantile summary per day, whose
    rank error is at most ``1 / accuracy`` of the day's orders.
    """
    amounts = orders.where(F.col("amount").isNotNull() & F.col("create_date").isNotNull())
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (amounts.groupBy("create_date")
            .agg(F.count("*").alias("orders"), q.alias("q"))
            .select("create_date", "orders", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def hourly_amount_forecast(orders: DataFrame, history_days: int = 7) -> DataFrame:
    """Next-day order amount per hour, as the mean of the same hour over the last days.

    The series is made dense first (a missing hour counts as 0.00), then for
    each hour the mean over the ``history_days`` days before the day after
    the last order day is the forecast; ``low`` and ``high`` are the smallest
    and largest of those values.
    """
    dated = orders.where(F.col("create_date").isNotNull() & F.col("create_hour").isNotNull())
    per_hour = dated.groupBy("create_date", "create_hour").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).alias("amount"))
    last_day = dated.select(F.max(F.try_to_date("create_date", "yyyy-MM-dd"))).scalar()
    spark = orders.sparkSession
    # history_days x 24 (day, hour) cells, numbered 0 .. 24 * history_days - 1
    dense = spark.range(history_days * 24).select(
        F.date_format(F.date_sub(last_day, (F.col("id") / 24).cast("int")),
                      "yyyy-MM-dd").alias("create_date"),
        F.lpad((F.col("id") % 24).cast("string"), 2, "0").alias("create_hour"))
    filled = dense.join(per_hour, ["create_date", "create_hour"], "left").select(
        "create_date", "create_hour", F.coalesce("amount", F.lit(0)).cast(MONEY_SUM).alias("amount"))
    return (filled.groupBy("create_hour")
            .agg(F.avg("amount").cast(MONEY_SUM).alias("forecast"),
                 F.min("amount").alias("low"), F.max("amount").alias("high"),
                 F.count("*").alias("history_days"))
            .select(F.date_format(F.date_add(last_day, 1), "yyyy-MM-dd").alias("forecast_date"),
                    F.col("create_hour").alias("hour"), "forecast", "low", "high", "history_days"))


def revenue_by_install_channel(launch_log: DataFrame, order_info: DataFrame) -> DataFrame:
    """Accounts, buyers, orders and revenue by the channel of each account's first launch.

    Orders are summed by buyer before the join, so a frequent buyer is one row in it.
    """
    accounts = (launch_log.where("uid is not null").groupBy("uid")
                .agg(F.min_by(F.struct("ch"), F.struct("ts", "seq")).alias("first")).select("uid", "first.ch"))
    bought = (orders_slim(order_info, fields=["user_id", "amount"]).where("user_id is not null")
              .groupBy(F.col("user_id").alias("uid")).agg(F.count("*").alias("orders"), F.sum("amount").alias("amount")))
    return accounts.join(bought, "uid", "left").groupBy("ch").agg(
        F.count("*").alias("accounts"), F.count("orders").alias("buyers"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM).alias("order_amount"))
