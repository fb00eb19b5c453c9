"""tidemark: activity and growth analytics over hourly event archives, built on Spark.

The library counts repository creations (and other activity) in a public event
feed per hour, day, week, month, quarter and year, derives calendar-correct
period-over-period growth, lands raw hourly archives into a day-partitioned
table, tracks what has been ingested in a ledger, refreshes stored history
incrementally, and publishes report tables.

Layout:

- ``tidemark.functions``: column expressions (time parsing, predicates, labels).
- ``tidemark.operators``: ``DataFrame -> DataFrame`` transformations.
- ``tidemark.sources``: readers and writers (archives, landing table, ledger, JDBC).
- ``tidemark.plans``: complete jobs of the form ``job(spark, tables_dir) -> DataFrame``.
- ``tidemark.streaming``: Structured Streaming jobs over arriving archives.
"""

__version__ = "0.1.0"
