"""Look after the tables of the live jobs: ``python -m shoppulse.streaming.maintain <command> <table folder>``.

``compact`` merges what a job has written so far, so that reads stay fast; run
it about hourly.  The ``rebuild`` commands repair days from all stored
messages, after rows came too late for the job.  All of them may run while
the job does.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame

from ..operators.sales import sale_details
from ..schemas import INPUTS
from ..session import build_session
from ..sources.keyed import WRITE_LIMIT_S
from . import jobs, tables

TABLES = {
    "device-days": tables.device_day_table,
    "hourly-devices": tables.hourly_device_table,
    "orders": tables.order_fact_table,
    "hourly-orders": tables.hourly_order_table,
    "new-devices": tables.new_device_table,
    "users": tables.user_table,
    "sale-index": tables.sale_index,
    "alerts": tables.alert_index,
    "mirror": tables.mirror_table,
}


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="python -m shoppulse.streaming.maintain")
    commands = p.add_subparsers(dest="command", required=True)
    compact = commands.add_parser("compact")
    compact.add_argument("path")
    compact.add_argument("--table", required=True, choices=TABLES)
    compact.add_argument("--settled", type=float, default=WRITE_LIMIT_S, help="seconds since a write that is merged")
    for name, feeds in (("rebuild-device-days", ["launches"]), ("rebuild-coupon-alerts", ["actions"]),
                        ("rebuild-sale-index", ["orders", "lines", "users"])):
        rebuild = commands.add_parser(name)
        rebuild.add_argument("path")
        rebuild.add_argument("--days", nargs="+", required=True, help="days to replace, as 2024-06-01")
        for feed in feeds:
            rebuild.add_argument(f"--{feed}", required=True, help=f"Parquet folder with all {feed}")
    args = p.parse_args(argv)
    spark = build_session(f"shoppulse-{args.command}")

    def feed(path: str, table: str) -> DataFrame:
        return spark.read.schema(INPUTS[table]).parquet(path)

    if args.command == "compact":
        print(f"merged {TABLES[args.table](args.path).compact(spark, args.settled)} versions")
    elif args.command == "rebuild-device-days":
        jobs.rebuild_device_days(args.path, feed(args.launches, "launch_log"), args.days)
    elif args.command == "rebuild-coupon-alerts":
        jobs.rebuild_coupon_alerts(args.path, feed(args.actions, "action_log"), args.days)
    else:
        for day in args.days:
            sales = sale_details(feed(args.orders, "order_info"), feed(args.lines, "order_detail"),
                                 feed(args.users, "user_info"), tolerance_s=None, day=day)
            jobs.backfill_sale_index(args.path, sales, [day])


if __name__ == "__main__":
    main()
