"""shoppulse: real-time analytics for an online shop, built on PySpark.

The package turns app logs (launches and in-app actions) and the shop
database's change feed (orders, order lines, users) into the tables behind
a sales dashboard: daily active devices, hourly sales against the previous
day, coupon-abuse alerts, a wide sale-detail table and keyword search over
it.

Layout:

* ``functions``  -- column expressions (dates, masking, parsing, tokens).
* ``sources``    -- explicit-schema table readers, keyed upsert tables,
  topic readers and writers.
* ``operators``  -- DataFrame-to-DataFrame building blocks, shared by batch
  and streaming jobs.
* ``plans``      -- ready-made queries ``(spark, base_dir, **params)`` that
  read the input tables and return a result DataFrame.
* ``streaming``  -- the long-running Structured Streaming jobs.
"""

__version__ = "0.1.0"
