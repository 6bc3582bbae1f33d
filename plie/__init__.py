"""plie: batch and streaming analytics for a class-scheduling academy, on Spark.

The library turns the academy's stored tables (accounts, profiles, classes,
enrolments, attendance marks, clock-in rows, payments, events) and its raw
request log into reports, listings, rule-checked change batches, counters and
integrity audits. Every job is a DataFrame plan; nothing is collected to the
driver.

Layout:

* ``plie.sources``   typed table schemas, snapshot loading and writing, JSON export
* ``plie.functions`` reusable column expressions (rounding, time zones, text)
* ``plie.operators`` the reports, listings, change batches, counters and audits
* ``plie.plans``     one job per query: ``job(spark, source_dir) -> DataFrame``
* ``plie.streaming`` Structured Streaming versions of the keyed request flows
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
