"""Structured Streaming forms of the crawler, scraper and writer jobs.

Sources are folders of Parquet files read with explicit schemas; every query
has a checkpoint, so a stopped query resumes where it left off.  Sinks that
must stay exactly-once across restarts are either Spark's file sink or a
``foreachBatch`` that overwrites one sub-folder per batch id, so a replayed
batch replaces its own earlier attempt instead of adding to it.
"""
