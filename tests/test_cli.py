"""The live jobs' command line runs a bounded job end to end."""

import os
import subprocess
import sys
import tempfile

from shoppulse.streaming import maintain
from shoppulse.streaming.tables import alert_index, device_day_table, order_fact_table, sale_index


def test_order_job_from_the_command_line(spark, small_dir):
    work = tempfile.mkdtemp(prefix="cli-", dir="/tmp")
    feed = os.path.join(work, "feed")
    spark.read.parquet(os.path.join(small_dir, "order_info.parquet")).coalesce(1).write.parquet(feed)
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    result = subprocess.run(
        [sys.executable, "-m", "shoppulse.streaming", "order-facts", "--input", feed,
         "--output", os.path.join(work, "orders"), "--checkpoint", os.path.join(work, "cp"),
         "--trigger", "available_now"],
        cwd=repo, capture_output=True, text=True, timeout=600,
        env={**os.environ, "PYTHONPATH": repo})
    assert result.returncode == 0, result.stderr[-2000:]
    assert '"query": "order_facts"' in result.stdout
    stored = order_fact_table(os.path.join(work, "orders")).read(spark)
    expected = spark.read.parquet(feed).select("id").distinct().count()
    assert stored.count() == expected


def test_compaction_and_repairs_from_the_command_line(spark, small_dir, capsys):
    out, days = tempfile.mkdtemp(prefix="cli-", dir="/tmp"), ["2024-06-03", "2024-06-08"]
    table = lambda name: os.path.join(small_dir, f"{name}.parquet")
    for command, feeds, kept, day in (
            ("rebuild-device-days", {"launches": "launch_log"}, device_day_table, "log_date"),
            ("rebuild-coupon-alerts", {"actions": "action_log"}, alert_index, "log_date"),
            ("rebuild-sale-index", {"orders": "order_info", "lines": "order_detail", "users": "user_info"}, sale_index, "dt")):
        path = os.path.join(out, command)
        args = [a for name, source in feeds.items() for a in (f"--{name}", table(source))]
        maintain.main([command, path, *args, "--days", *days])
        before = sorted(map(repr, kept(path).read(spark).collect()))
        assert {r[0] for r in kept(path).read(spark).select(day).distinct().collect()} == set(days)
        name = next(n for n, make in maintain.TABLES.items() if make is kept)
        maintain.main(["compact", path, "--table", name, "--settled", "0"])
        assert "merged 0" not in capsys.readouterr().out
        assert sorted(map(repr, kept(path).read(spark).collect())) == before
