"""Run one streaming job: ``python -m shoppulse.streaming <job> [options]``.

Inputs are Parquet folders watched as streams (``--input``), or topics: of
Kafka when ``--kafka`` names the brokers, or of the folder ``--topics`` that the
collector or change router writes (``--input`` is then the topic).  Jobs run
in 5-second micro-batches until stopped; ``--trigger available_now``
processes what is there and stops.  The checkpoint folder must be on shared
storage; restarting with the same one resumes where the job stopped.
"""

from __future__ import annotations

import argparse

from pyspark.sql import functions as F

from ..schemas import INPUTS
from ..session import build_session
from ..sources.topics import decode_topic, read_topic, read_topic_folder_stream, read_topic_since
from . import jobs
from .runner import AVAILABLE_NOW, DEFAULT_TRIGGER, ProgressPrinter, progress_report


def _source(spark, args, table: str, path: str):
    if args.kafka or args.topics:
        read = lambda: read_topic(spark, path, args.kafka) if args.kafka else read_topic_folder_stream(spark, args.topics, path)
        if args.rejects:
            jobs.run_rejected_messages(read(), table, f"{args.rejects}/{path}", f"{args.checkpoint}-rejects-{path}", args.trigger)
        return decode_topic(read(), INPUTS[table])
    reader = spark.readStream.schema(INPUTS[table])
    if args.max_files:
        reader = reader.option("maxFilesPerTrigger", args.max_files)
    return reader.parquet(path)


def _stored_actions(spark, args):
    """The actions of a time range, from where the job reads them."""
    if args.topics:
        return jobs.stored_topic_actions(spark, args.topics)

    def of_range(start_ms: int, end_ms: int):
        if args.kafka:
            actions = decode_topic(read_topic_since(spark, args.input, args.kafka, start_ms), INPUTS["action_log"])
        else:
            actions = spark.read.schema(INPUTS["action_log"]).parquet(args.input)
        return actions.where(F.col("ts").between(start_ms, end_ms))

    return of_range


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="python -m shoppulse.streaming")
    p.add_argument("job", choices=["daily-active-devices", "hourly-active-devices", "new-devices", "order-facts",
                                   "order-amount-hourly", "user-dimension", "sale-details",
                                   "coupon-alerts", "collect-app-logs", "route-change-feed",
                                   "coupon-alerts-from-logs", "sale-index-from-changes", "mirror-tables"])
    p.add_argument("--input", help="input folder (or topic with --kafka)")
    p.add_argument("--orders", help="order stream for sale-details")
    p.add_argument("--lines", help="order-line stream for sale-details")
    p.add_argument("--users", help="user table kept by user-dimension, for sale-details")
    p.add_argument("--output", required=True, help="table, index or output folder")
    p.add_argument("--output2", help="second table (hourly counts of hourly-active-devices)")
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--trigger", default=DEFAULT_TRIGGER)
    p.add_argument("--kafka", help="Kafka bootstrap servers")
    p.add_argument("--topics", help="topic folder written by collect-app-logs or route-change-feed")
    p.add_argument("--rejects", help="folder that notes the messages of a topic that hold no record")
    p.add_argument("--max-files", type=int, default=None)
    args = p.parse_args(argv)

    spark = build_session(f"shoppulse-{args.job}")
    printer = ProgressPrinter()
    spark.streams.addListener(printer)
    out, cp, trig = args.output, args.checkpoint, args.trigger
    counts = None
    if args.job == "daily-active-devices":
        q, counts = jobs.run_daily_active_devices(_source(spark, args, "launch_log", args.input), out, cp, trig)
    elif args.job == "hourly-active-devices":
        q, counts = jobs.run_hourly_active_devices(_source(spark, args, "launch_log", args.input), out,
                                              args.output2, cp, trig)
    elif args.job == "new-devices":
        q, counts = jobs.run_new_devices(_source(spark, args, "launch_log", args.input), out, cp, trig)
    elif args.job == "order-facts":
        q, counts = jobs.run_order_facts(_source(spark, args, "order_info", args.input), out, cp, trig)
    elif args.job == "order-amount-hourly":
        q, counts = jobs.run_order_amount_hourly(_source(spark, args, "order_info", args.input), out, cp, trig)
    elif args.job == "user-dimension":
        q, counts = jobs.run_user_dimension(_source(spark, args, "user_info", args.input), out, cp, trig)
    elif args.job == "sale-details":
        q, counts = jobs.run_sale_details(_source(spark, args, "order_info", args.orders),
                                     _source(spark, args, "order_detail", args.lines),
                                     args.users, out, cp, trig)
    elif args.job == "coupon-alerts":
        q, counts = jobs.run_coupon_alerts(_source(spark, args, "action_log", args.input), _stored_actions(spark, args),
                                           out, cp, trig)
    elif args.job == "mirror-tables":
        q, counts = jobs.run_mirror_tables(_source(spark, args, "change_entry", args.input), out, cp, trig)
    elif args.job == "coupon-alerts-from-logs":
        q, counts = jobs.run_coupon_alerts_from_raw_logs(_source(spark, args, "raw_log", args.input), out, cp, trig)
    elif args.job == "sale-index-from-changes":
        q, counts = jobs.run_sale_index_from_changes(_source(spark, args, "change_entry", args.input), out, cp,
                                                     trig)["index"]
    elif args.job == "collect-app-logs":
        jobs.run_collect_app_logs(_source(spark, args, "raw_log", args.input), out, cp,
                                            trig, bootstrap_servers=args.kafka)
        if trig != AVAILABLE_NOW:
            spark.streams.awaitAnyTermination()
        return
    else:
        q = jobs.run_route_change_feed(_source(spark, args, "change_entry", args.input), out, cp, trig,
                                       bootstrap_servers=args.kafka)
    if counts is not None:
        printer.counts[str(q.id)] = counts
    if trig != AVAILABLE_NOW:
        # some jobs run several queries; one that fails ends the job, to be restarted whole
        spark.streams.awaitAnyTermination()
    elif counts is not None:
        progress_report(spark, q, counts).show(truncate=False)


if __name__ == "__main__":
    main()
