"""The long-running Structured Streaming jobs.

Every job reads its input as a stream with an explicit schema, runs in
5-second micro-batches (``trigger``) and keeps its progress in a
``checkpoint`` folder, so a restarted job resumes where it stopped.  Sinks
are idempotent: ``foreachBatch`` jobs upsert into keyed tables (a replayed
batch only writes the same rows again), and the collector and change-feed
jobs use Spark's file sink, which commits each batch exactly once.

Late data: the device and alert jobs keep state in event time with a
``lateness`` watermark (a device's day and an alert's window can change for
that long); rows later than that are counted as
``dropped_by_watermark`` in the report and are repaired by the batch jobs
(:func:`rebuild_device_days`, :func:`rebuild_coupon_alerts`,
:func:`backfill_sale_index`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions import create_parts, log_date, log_hour, parse_amount
from ..operators import alerts as al
from ..operators import ingest
from ..operators.orders import ORDER_FACT_FIELDS, latest_version, typed_orders
from ..operators.sales import (DEFAULT_TOLERANCE_S, enrich_users, latest_users, line_side,
                               order_side, within)
from ..schemas import INPUTS, LAUNCH_FIELDS, SALE_DETAIL_FIELDS
from ..sources.keyed import REMOVED, KeyedTable
from ..sources.topics import (decode_topic, read_topic_folder, read_topic_folder_stream, read_topic_logs_stream,
                              rejected_messages, sent, start_topic_folder)
from .alerts import StoredActions, alerts_of_windows, coupon_takers, judged_windows
from .runner import DEFAULT_TRIGGER, BatchCounts, counts_after_restart, run, with_trigger
from .tables import (alert_index, device_day_table, hourly_device_table, hourly_order_table,
                     mirror_table, new_device_table, order_fact_table, sale_index, user_place, user_table)
from .totals import MOST_LOOKED_UP, RunningTotals

# Logs arrive up to a day late; a device's day stays open a little longer.
LOG_LATENESS = "26 hours"
# Change-feed rows: repeats and join partners arrive within minutes.
FEED_LATENESS = "10 minutes"
# Rows per file written by a micro-batch upsert.
ROWS_PER_FILE = 1_000_000


def _upsert_sink(table: KeyedTable, counts: BatchCounts, prepare=None, reduce=None):
    """A ``foreachBatch`` function that upserts each micro-batch into ``table``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        # the micro-batch, or what ``reduce`` leaves of it, is computed once, whatever ``prepare`` runs on it
        source = (reduce(batch) if reduce else batch).persist()
        rows = (prepare(source) if prepare else source).persist()
        try:
            n = rows.count()
            if n:
                # about one file per million rows, not one per state partition
                try:
                    table.write(rows.coalesce(max(1, -(-n // ROWS_PER_FILE))))
                except Exception:
                    # a write is kept whole or not at all; the restarted job repeats it
                    counts.record(batch_id, 0, failed=n)
                    raise
            counts.record(batch_id, n)
        finally:
            rows.unpersist()
            source.unpersist()

    return sink


def _start(df: DataFrame, sink, checkpoint: str, trigger: str, mode: str, name: str):
    writer = (df.writeStream.outputMode(mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint).queryName(name))
    return with_trigger(writer, trigger).start()


# -- active devices -------------------------------------------------------------


def first_launch_stream(launches: DataFrame, lateness: str = LOG_LATENESS) -> DataFrame:
    """Running first launch per device and UTC day, updated as launches arrive.

    State is keyed by (one-day event-time window, device) and holds the
    launch with the smallest ``(ts, seq)`` so far, so a late earlier launch
    replaces the stored one whatever the arrival order.  A day's state is
    dropped once the watermark passes the end of the day.
    """
    ev = launches.where(F.col("mid").isNotNull()).withColumn("event_time", F.timestamp_millis("ts"))
    firsts = (ev.withWatermark("event_time", lateness)
              .groupBy(F.window("event_time", "1 day").alias("day"), "mid")
              .agg(F.min_by(F.struct(*LAUNCH_FIELDS), F.struct("ts", "seq")).alias("f")))
    return firsts.select(*[F.col(f"f.{c}").alias(c) for c in LAUNCH_FIELDS]).withColumns(
        {"log_date": log_date("ts"), "log_hour": log_hour("ts")})


def run_daily_active_devices(launches: DataFrame, table_path: str, checkpoint: str,
                             trigger: str = DEFAULT_TRIGGER, lateness: str = LOG_LATENESS):
    """Keep the daily active-device table current; returns ``(query, counts)``."""
    table = device_day_table(table_path)
    counts = counts_after_restart(launches.sparkSession, checkpoint)
    q = _start(first_launch_stream(launches, lateness), _upsert_sink(table, counts), checkpoint,
               trigger, "update", "daily_active_devices")
    return run(q, trigger), counts


def rebuild_device_days(table_path: str, launches: DataFrame, days: list[str]) -> None:
    """Replace exactly the listed days of the stored device table from all launches."""
    from ..operators.activity import device_launches, first_launches
    from ..functions import ts_on_days

    cond = None
    for d in days:
        c = ts_on_days("ts", d)
        cond = c if cond is None else cond | c
    rebuilt = first_launches(device_launches(launches.where(cond)))
    device_day_table(table_path).write(rebuilt, replace_partitions=list(days))


def _run_totals(events: DataFrame, totals: RunningTotals, checkpoint: str, trigger: str, name: str):
    counts = BatchCounts()
    q = _start(events, lambda batch, batch_id: counts.record(batch_id, totals.add(batch, batch_id)), checkpoint,
               trigger, "append", name)
    return run(q, trigger), counts


def run_hourly_active_devices(launches: DataFrame, device_path: str, hourly_path: str,
                              checkpoint: str, trigger: str = DEFAULT_TRIGGER):
    """Running device counts per day and hour of first launch.

    A device that turns out to have launched earlier leaves its later hour,
    however late the launch arrives.
    """
    events = launches.where(F.col("mid").isNotNull()).select(
        "mid", "ts", "seq", log_date("ts").alias("day"), log_date("ts").alias("log_date"), log_hour("ts").alias("log_hour"))
    return _run_totals(events, hourly_device_table(hourly_path, device_path), checkpoint, trigger, "hourly_active_devices")


def run_new_devices(launches: DataFrame, table_path: str, checkpoint: str, trigger: str = DEFAULT_TRIGGER):
    """Running counts of devices by the day on which they were first seen.

    A late launch of an earlier day moves its device there.
    """
    events = launches.where(F.col("mid").isNotNull()).select("mid", "ts", log_date("ts").alias("first_date"))
    return _run_totals(events, new_device_table(table_path), checkpoint, trigger, "new_devices")


# -- orders -------------------------------------------------------------------------


def run_order_facts(orders: DataFrame, table_path: str, checkpoint: str,
                    trigger: str = DEFAULT_TRIGGER):
    """Store every inserted order, masked and typed, keyed by id and partitioned by day.

    The phone is masked in the stream itself, so no unmasked phone is ever
    cached or stored.
    """
    table = order_fact_table(table_path)
    counts = BatchCounts()
    newest = lambda batch: latest_version(batch, "id", ORDER_FACT_FIELDS)
    q = _start(typed_orders(orders), _upsert_sink(table, counts, newest), checkpoint, trigger, "append", "order_facts")
    return run(q, trigger), counts


def run_order_amount_hourly(orders: DataFrame, table_path: str, checkpoint: str,
                            trigger: str = DEFAULT_TRIGGER):
    """Keep order counts and amounts per creation day and hour.

    The version with the largest ``seq`` counts, then the latest arrival.  A
    newer version moves its order from the old hour to the new one, and a
    repeated or older one changes nothing, however late it comes.
    """
    date, hour = create_parts("create_time")
    events = orders.select("id", "seq", "arrival_ts", date.alias("create_date"), hour.alias("create_hour"),
                           parse_amount("total_amount").alias("amount"))
    return _run_totals(events, hourly_order_table(table_path), checkpoint, trigger, "order_amount_hourly")


# -- users and sale detail ----------------------------------------------------------


def run_user_dimension(users: DataFrame, table_path: str, checkpoint: str,
                       trigger: str = DEFAULT_TRIGGER):
    """Keep the current version of every user; the largest ``seq`` wins, with no expiry."""
    table = user_table(table_path)
    counts = BatchCounts()
    def prepare(batch: DataFrame) -> DataFrame:
        return latest_users(batch).withColumns(user_place("id"))

    q = _start(users, _upsert_sink(table, counts, prepare), checkpoint, trigger, "append",
               "user_dimension")
    return run(q, trigger), counts


def sale_match_stream(orders: DataFrame, lines: DataFrame,
                      tolerance_s: int = DEFAULT_TOLERANCE_S,
                      lateness: str = FEED_LATENESS) -> DataFrame:
    """Lines joined to orders whose arrival is within ``tolerance_s``, either side first.

    Both sides are buffered in join state until the watermark passes their
    arrival plus the tolerance, then dropped; unmatched rows are never
    emitted.
    """
    o = order_side(orders).withColumnRenamed("order_id", "oid").withWatermark("order_arrival", lateness)
    li = line_side(lines).withWatermark("line_arrival", lateness)
    cond = (li["order_id"] == o["oid"]) & within(li["line_arrival"], o["order_arrival"], tolerance_s)
    return li.join(o, cond).select(
        "order_detail_id", "order_id", "order_status", "create_time", "user_id", "sku_id",
        "sku_price", "sku_name", "dt", "line_seq", "line_arrival", "order_seq", "order_arrival")


def run_sale_details(orders: DataFrame, lines: DataFrame, users_path: str, index_path: str,
                     checkpoint: str, trigger: str = DEFAULT_TRIGGER,
                     tolerance_s: int = DEFAULT_TOLERANCE_S, lateness: str = FEED_LATENESS):
    """Join lines to orders within the tolerance, add the buyer, upsert one row per line id.

    The user table is read afresh in every micro-batch (as of that batch),
    so it must be loaded by :func:`run_user_dimension` first; the job fails
    if there is none.
    """
    index = sale_index(index_path)
    users = user_table(users_path)
    counts = BatchCounts()

    def prepare(batch: DataFrame) -> DataFrame:
        newest = F.struct("line_seq", "line_arrival", "order_seq", "order_arrival")
        keep = ["order_id", "order_status", "create_time", "user_id", "sku_id", "sku_price",
                "sku_name", "dt"]
        matched = (batch.groupBy("order_detail_id").agg(F.max_by(F.struct(*keep), newest).alias("p"))
                   .select("order_detail_id", "p.*"))
        # a batch with few buyers reads only their buckets, and there only the pages that may hold them
        buyers = (matched.select(*user_place("user_id").values()).distinct().limit(MOST_LOOKED_UP + 1).collect())
        few = len(buyers) <= MOST_LOOKED_UP
        current = users.read(batch.sparkSession, must_exist=True,
                             where=F.col("id_bucket").isin(list({b for _, b in buyers})) if few else None,
                             keys_where=F.col("id_hash").isin([h for h, _ in buyers]) if few else None)
        return enrich_users(matched, current).select(*SALE_DETAIL_FIELDS)

    q = _start(sale_match_stream(orders, lines, tolerance_s, lateness),
               _upsert_sink(index, counts, prepare), checkpoint, trigger, "append", "sale_details")
    return run(q, trigger), counts


def backfill_sale_index(index_path: str, sales: DataFrame, days: list[str] | None = None) -> list[str]:
    """Replace the sale index partitions (order days) ``days``, or those that ``sales`` covers; returns them."""
    if days is None:
        days = [r[0] for r in sales.select("dt").distinct().collect()]
    sale_index(index_path).write(sales.select(*SALE_DETAIL_FIELDS), replace_partitions=days)
    return days


def run_sale_index_from_changes(entries: DataFrame, out_dir: str, checkpoint_dir: str,
                                trigger: str = DEFAULT_TRIGGER) -> dict:
    """Database changes to the searchable sale index; returns ``(query, counts)`` per table kept.

    The router publishes inserted orders and lines and changed users by
    topic.  From there come the order facts (``orders/`` of ``out_dir``), the
    current users (``users/``) and the joined sale rows (``index/``).
    """
    spark, topics = entries.sparkSession, f"{out_dir}/topics"
    start_topic_folder(spark, topics)
    run_route_change_feed(entries, out_dir, f"{checkpoint_dir}/router", trigger)
    for table in ("order_info", "order_detail", "user_info"):
        run_rejected_messages(read_topic_folder_stream(spark, topics, table), table, f"{out_dir}/rejects/{table}",
                              f"{checkpoint_dir}/rejects-{table}", trigger)

    def feed(table: str) -> DataFrame:
        return decode_topic(read_topic_folder_stream(spark, topics, table), INPUTS[table])

    # so that the sale job finds a user table before the first user arrives
    users = user_table(f"{out_dir}/users")
    users.write(spark.createDataFrame([], users.schema))
    return {"users": run_user_dimension(feed("user_info"), users.path, f"{checkpoint_dir}/users", trigger),
            "orders": run_order_facts(feed("order_info"), f"{out_dir}/orders", f"{checkpoint_dir}/orders", trigger),
            "index": run_sale_details(feed("order_info"), feed("order_detail"), users.path, f"{out_dir}/index",
                                      f"{checkpoint_dir}/index", trigger)}


# -- mirror of the shop's tables -----------------------------------------------------


def run_mirror_tables(entries: DataFrame, table_path: str, checkpoint: str, trigger: str = DEFAULT_TRIGGER):
    """Keep a current copy of every database table in the change feed; returns ``(query, counts)``.

    Changes apply by their position in the feed, whatever order they arrive
    in, so repeated entries and replayed micro-batches change nothing.
    """
    table = mirror_table(table_path)
    counts = BatchCounts()

    def prepare(changes: DataFrame) -> DataFrame:
        rows = F.struct(*table.columns, F.col("removes").alias(REMOVED))
        return (changes.groupBy(*table.keys).agg(F.max_by(rows, F.struct(*table.winner)).alias("newest"))
                .select("newest.*"))

    q = _start(ingest.table_changes(entries), _upsert_sink(table, counts, prepare), checkpoint, trigger,
               "append", "mirror_tables")
    return run(q, trigger), counts


# -- coupon alerts ------------------------------------------------------------------


def _dated(alerts: DataFrame) -> DataFrame:
    return alerts.withColumn("log_date", log_date("ts"))


def run_coupon_alerts(actions: DataFrame, stored: StoredActions, index_path: str, checkpoint: str,
                      trigger: str = DEFAULT_TRIGGER, lateness: str = LOG_LATENESS,
                      min_accounts: int = 3):
    """Alert on device windows breaking the coupon rule; upsert alerts by id.

    An alert is written in the micro-batch that completes it.  Late actions
    correct it or, as an item click does, withdraw it.  Actions later than
    ``lateness`` are left to :func:`rebuild_coupon_alerts`.  ``stored`` gives
    the actions of a time range from where the stream reads them.
    """
    index = alert_index(index_path)
    counts = BatchCounts()
    sink = _upsert_sink(index, counts, lambda windows: alerts_of_windows(windows, stored),
                        lambda takers: judged_windows(takers, min_accounts))
    q = _start(coupon_takers(actions, lateness), sink, checkpoint, trigger, "update", "coupon_alerts")
    return run(q, trigger), counts


def run_coupon_alerts_from_raw_logs(raw: DataFrame, out_dir: str, checkpoint_dir: str,
                                    trigger: str = DEFAULT_TRIGGER):
    """Raw collector lines to coupon alerts, in ``alerts/`` of ``out_dir``.

    The collector publishes the actions to their topic, and the alert job
    reads them from there.
    """
    spark, topics = raw.sparkSession, f"{out_dir}/topics"
    run_collect_app_logs(raw, out_dir, f"{checkpoint_dir}/collector", trigger)
    actions = decode_topic(read_topic_folder_stream(spark, topics, ingest.ACTION_TOPIC), INPUTS["action_log"])
    return run_coupon_alerts(actions, stored_topic_actions(spark, topics), f"{out_dir}/alerts",
                             f"{checkpoint_dir}/alerts", trigger)


def stored_topic_actions(spark: SparkSession, topics: str) -> StoredActions:
    """The actions in a topic folder by time; other days are skipped by the dates that Parquet keeps."""
    def of_range(start_ms: int, end_ms: int) -> DataFrame:
        start, end = (log_date(F.lit(ms)) for ms in (start_ms, end_ms))
        messages = read_topic_folder(spark, topics, ingest.ACTION_TOPIC).where(F.col("log_date").between(start, end))
        return decode_topic(messages, INPUTS["action_log"]).where(F.col("ts").between(start_ms, end_ms))

    return of_range


def backfill_coupon_alerts(actions: DataFrame, index_path: str, min_accounts: int = 3) -> None:
    """Alert on stored history in batch and upsert into the alert index.

    Replaying a long history through the stream would hold every action of
    it in window state at once; the batch plan computes the same alerts in
    one pass (see :mod:`shoppulse.operators.alerts`).  Alerts that the
    stream writes later for the same minutes merge by id.
    """
    alert_index(index_path).write(_dated(al.coupon_alerts(actions, min_accounts)))


def rebuild_coupon_alerts(index_path: str, actions: DataFrame, days: list[str], min_accounts: int = 3) -> None:
    """Replace the alerts of the listed days from all stored actions.

    Adds alerts that late actions complete and removes those that a late item
    click cancels.
    """
    # a day's first windows begin on the day before
    near = None
    for day in days:
        start = F.unix_millis(F.to_timestamp(F.lit(f"{day} 00:00:00 UTC"), "yyyy-MM-dd HH:mm:ss z"))
        on_day = F.col("ts").between(start - 2 * al.WINDOW_MS, start + 86_400_000)
        near = on_day if near is None else near | on_day
    rebuilt = _dated(al.coupon_alerts(actions.where(near), min_accounts))
    alert_index(index_path).write(rebuilt.where(F.col("log_date").isin(days)), replace_partitions=list(days))


# -- collector and change feed ------------------------------------------------------


def run_collect_app_logs(raw: DataFrame, out_dir: str, checkpoint_dir: str,
                         trigger: str = DEFAULT_TRIGGER,
                         bootstrap_servers: str | None = None) -> list:
    """Stamp, route, archive and quarantine collector lines; three exactly-once file sinks.

    * ``topics/topic=<startup|event>/``: the routed messages (Kafka when
      ``bootstrap_servers`` is given).
    * ``archive/log_date=<day>/``: stamped logs as JSON lines.  They are read
      from the topic folder, so that lines are stamped once.
    * ``quarantine/``: rejected lines with their reason.
    """
    spark, topics_dir = raw.sparkSession, f"{out_dir}/topics"
    parsed = ingest.parse_raw_logs(raw)
    stamped = ingest.stamp_logs(parsed)
    messages = stamped.select(F.col("route").alias("topic"), F.get_json_object("log", "$.mid").alias("key"),
                              F.col("log").alias("value"), "seq", "log_date", F.current_timestamp().alias("arrival_ts"))
    if bootstrap_servers:
        topics = (sent(messages).writeStream.format("kafka")
                  .option("kafka.bootstrap.servers", bootstrap_servers))
    else:
        start_topic_folder(spark, topics_dir)
        topics = messages.writeStream.format("parquet").partitionBy("topic").option("path", topics_dir)
    topics = topics.option("checkpointLocation", f"{checkpoint_dir}/topics").queryName("log_topics")
    rejects = (ingest.rejected_logs(parsed).writeStream.format("parquet")
               .option("path", f"{out_dir}/quarantine")
               .option("checkpointLocation", f"{checkpoint_dir}/quarantine").queryName("log_quarantine"))
    started = [with_trigger(writer, trigger).start() for writer in (topics, rejects)]
    queries = [run(q, trigger) for q in started]
    logs = stamped.withColumnRenamed("log", "value") if bootstrap_servers else read_topic_logs_stream(spark, topics_dir)
    archive = (logs.select("value", "log_date").writeStream
               .format("text").partitionBy("log_date").option("path", f"{out_dir}/archive")
               .option("checkpointLocation", f"{checkpoint_dir}/archive").queryName("log_archive"))
    return [run(with_trigger(archive, trigger).start(), trigger), *queries]


def run_rejected_messages(messages: DataFrame, table: str, out_dir: str, checkpoint: str,
                          trigger: str = DEFAULT_TRIGGER):
    """Note each message of a topic that holds no record of ``table``, by its position and with the reason.

    The jobs that read the topic leave these messages out.
    """
    writer = (rejected_messages(messages, INPUTS[table]).writeStream.format("parquet").option("path", out_dir)
              .option("checkpointLocation", checkpoint).queryName(f"rejected_{table}"))
    return run(with_trigger(writer, trigger).start(), trigger)


def run_route_change_feed(entries: DataFrame, out_dir: str, checkpoint: str,
                          trigger: str = DEFAULT_TRIGGER, db: str = "shop",
                          bootstrap_servers: str | None = None):
    """Flatten and route decoded change entries; each row is published as a JSON object.

    A row's arrival time is that of its entry (``arrival_ts``), or now if entries have none.
    """
    flat = ingest.flatten_changes(ingest.route_changes(entries, db), "arrival_ts")
    arrival = F.col("arrival_ts") if "arrival_ts" in flat.columns else F.current_timestamp()
    messages = flat.select("topic", F.try_element_at("fields", F.lit("id")).alias("key"), F.to_json("fields").alias("value"),
                           "seq", "row_pos", "event_type", "fields", arrival.alias("arrival_ts"))
    if bootstrap_servers:
        writer = (sent(messages).writeStream.format("kafka")
                  .option("kafka.bootstrap.servers", bootstrap_servers))
    else:
        writer = messages.writeStream.format("parquet").partitionBy("topic").option("path", f"{out_dir}/topics")
    writer = writer.option("checkpointLocation", checkpoint).queryName("change_router")
    return run(with_trigger(writer, trigger).start(), trigger)
