"""tidings: Spark-native analytics for dated, categorised news headlines.

The package is a set of lazy ``DataFrame -> DataFrame`` operators plus a few
jobs that chain them:

* ``tidings.sources``   read the article export, JSON Lines files and the
  word-list tables; publish tables to Parquet, the catalog or JDBC.
* ``tidings.functions`` column expressions: strict date parsing, labels,
  tokenizer patterns, JSON-line member extraction.
* ``tidings.operators`` cleaning, category rankings, calendar trends,
  rule-based sentiment, word statistics, approximate summaries, per-request
  reports, wire-feed parsing and version merging.
* ``tidings.plans``     whole batch jobs: full refresh, incremental refresh,
  dashboard report, ad hoc SQL.
* ``tidings.streaming`` Structured Streaming ingest of the wire feed and its
  live aggregates.
* ``tidings.jobs``      one function per named result, taking
  ``(spark, folder)`` where the folder holds the input tables as Parquet.
"""

__version__ = "0.1.0"
