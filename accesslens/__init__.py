"""accesslens: web server access-log analytics on Apache Spark.

Parse Common Log Format lines into typed records (or a reject reason), rank
each day's URLs and visitors with ties kept and pair them by rank, and run the
traffic, quality, ingest and streaming jobs built on that core.  Start with
:mod:`accesslens.jobs` for ready-made jobs over a folder of tables, or
:mod:`accesslens.operators.parse` and :mod:`accesslens.plans.report` to build
your own.
"""
