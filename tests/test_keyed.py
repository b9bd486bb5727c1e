import re
import tempfile

import pytest
from pyspark.sql import functions as F, types as T

from shoppulse.sources import keyed
from shoppulse.sources.keyed import KeyedTable, scan_day

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType()),
                       T.StructField("day", T.StringType())])


def _table(winner=()):
    return KeyedTable(tempfile.mkdtemp(prefix="keyed-", dir="/tmp") + "/t", SCHEMA, ("k",), "day", winner)


def _sorted(rows):
    return sorted(rows, key=lambda r: r[0])


def _rows(table, spark):
    return _sorted(tuple(r) for r in table.read(spark).collect())


def test_latest_write_wins_and_replay_changes_nothing(spark):
    t = _table()
    assert _rows(t, spark) == []
    t.write(spark.createDataFrame([("a", 1, "d1"), ("b", 2, "d2")], SCHEMA))
    update = spark.createDataFrame([("a", 5, "d1")], SCHEMA)
    t.write(update)
    after = _rows(t, spark)
    t.write(update)
    assert after == _rows(t, spark) == [("a", 5, "d1"), ("b", 2, "d2")]
    assert [tuple(r) for r in scan_day(spark, t, "d2").collect()] == [("b", 2, "d2")]


def test_winner_column_beats_arrival_order(spark):
    t = _table(winner=("v",))
    t.write(spark.createDataFrame([("a", 9, "d1")], SCHEMA))
    t.write(spark.createDataFrame([("a", 3, "d1")], SCHEMA))
    assert _rows(t, spark) == [("a", 9, "d1")]


def test_replace_partitions_drops_older_rows(spark):
    t = _table()
    t.write(spark.createDataFrame([("a", 1, "d1"), ("b", 2, "d2"), ("c", 3, "d3")], SCHEMA))
    t.write(spark.createDataFrame([("x", 7, "d1")], SCHEMA), replace_partitions=["d1", "d3"])
    assert _rows(t, spark) == [("b", 2, "d2"), ("x", 7, "d1")]
    t.write(spark.createDataFrame([("a", 4, "d1")], SCHEMA))
    assert _rows(t, spark) == [("a", 4, "d1"), ("b", 2, "d2"), ("x", 7, "d1")]


def _folders(table, spark, kind="kv_version"):
    """Folders of a kind that a read of the table opens."""
    return {m.group() for f in table.read(spark).inputFiles() if (m := re.search(rf"{kind}=\d+", f))}


def test_compaction_keeps_the_rows_and_leaves_merged_folders_unread(spark):
    t = _table()
    assert t.compact(spark, 0) == 0
    t.write(spark.createDataFrame([("a", 1, "d1"), ("b", 2, "d2"), ("n", 0, None)], SCHEMA))
    t.write(spark.createDataFrame([("a", 3, "d1")], SCHEMA))
    expected = _sorted([("a", 3, "d1"), ("b", 2, "d2"), ("n", 0, None)])
    assert len(_folders(t, spark)) == 2 and _rows(t, spark) == expected
    assert t.compact(spark) == 0  # such new versions may have others beside them that still run
    assert t.compact(spark, 0) == 2 and t.compact(spark, 0) == 0
    assert _folders(t, spark) == set() and _rows(t, spark) == expected
    # writers go on; the next compaction merges only the partitions they wrote to
    t.write(spark.createDataFrame([("b", 9, "d2"), ("c, d", 1, "d2")], SCHEMA))
    expected = _sorted([("a", 3, "d1"), ("b", 9, "d2"), ("c, d", 1, "d2"), ("n", 0, None)])
    assert len(_folders(t, spark)) == 1 and _rows(t, spark) == expected
    assert t.compact(spark, 0) == 1 and _rows(t, spark) == expected
    assert len(_folders(t, spark, "kv_merged")) == 2
    t.write(spark.createDataFrame([("z", 0, "d2")], SCHEMA), replace_partitions=["d2"])
    expected = _sorted([("a", 3, "d1"), ("n", 0, None), ("z", 0, "d2")])
    assert _rows(t, spark) == expected
    assert t.compact(spark, 0) == 1 and _rows(t, spark) == expected


def test_a_failed_or_running_write_is_never_read(spark):
    t = _table()
    t.write(spark.createDataFrame([("a", 1, "d1"), ("b", 1, "d1")], SCHEMA))
    # the first of two tasks finishes, the second fails
    half = spark.range(0, 2, 1, 2).select(F.lit("a").alias("k"), F.when(F.col("id") == 1, F.raise_error(F.lit("lost")).cast("long"))
                                          .otherwise(9).alias("v"), F.lit("d1").alias("day"))
    with pytest.raises(Exception, match="lost"):
        t.write(half, replace_partitions=["d1"])
    # a write that still runs has files, but no mark that it is finished
    running = f"{t.path}/kv_version={keyed._next_version()}"
    spark.createDataFrame([("a", 7, False)], "k string, v long, kv_removed boolean").write \
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{running}/day=d1")
    for _ in range(2):
        assert _rows(t, spark) == [("a", 1, "d1"), ("b", 1, "d1")]
        t.compact(spark, 0)


def test_a_write_that_takes_too_long_is_an_error(spark, monkeypatch):
    monkeypatch.setattr(keyed, "WRITE_LIMIT_S", 0)
    with pytest.raises(TimeoutError):
        _table().write(spark.createDataFrame([("a", 1, "d1")], SCHEMA))


def test_a_read_of_some_keys_keeps_replacements(spark):
    t = _table()
    t.write(spark.createDataFrame([("a", 1, "d1"), ("b", 2, "d2")], SCHEMA))
    t.write(spark.createDataFrame([("c", 3, "d1")], SCHEMA), replace_partitions=["d1"])
    for _ in range(2):
        found = t.read(spark, keys_where=F.col("k").isin("a", "b")).collect()
        assert [tuple(r) for r in found] == [("b", 2, "d2")]
        t.compact(spark, 0)


def test_a_table_without_partitions_compacts(spark):
    t = _table()
    t.partition_by = None
    for v in (1, 2):
        t.write(spark.createDataFrame([("a", v, "d1"), (f"k{v}", v, None)], SCHEMA))
        t.compact(spark, 0)
    assert _folders(t, spark) == set() and _rows(t, spark) == [("a", 2, "d1"), ("k1", 1, None), ("k2", 2, None)]
