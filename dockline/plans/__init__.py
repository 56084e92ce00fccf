"""Named jobs of the feed: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the feed's Parquet tables (``station_raw``, ``feed_files``,
``dim_history``, ``fact_history``). Where a job can be stated in plain SQL,
its module carries that SQL as a constant named after what it computes;
the tests run it in DuckDB over the same tables and compare.
"""
