"""Stored monthly summaries, from which any categories and period are answered.

* Word and word-pair counts per category and month. Counts add up, so the word
  cloud of a selection follows from their sums as it would from its headlines.
* Sketches of headlines (HyperLogLog) and sentiment (KLL) per category and
  month. Sketches merge without losing accuracy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.operators import terms as trm
from tidings.sources.sinks import ParquetTarget

TERM_TABLE, SUMMARY_TABLE = "term_rollup", "monthly_summaries"
#: Sketch sizes: about 0.8 % standard error of distinct counts, and of ranks well below 0.5 %.
HLL_BITS, KLL_SIZE = 14, 2000


def store_terms(spark: SparkSession, target: ParquetTarget, rows: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Store how often each word and pair occurs per category and month; return the table read back.

    ``rows`` has ``category``, ``publish_date`` and ``headline``. The table has ``category``,
    ``publish_date`` (last day of the month), ``form`` (a pair has a space) and ``count``.
    It is sorted by month, so that a period reads only its own part.
    """
    monthly = rows.select("category", F.last_day("publish_date").alias("publish_date"), "headline")
    forms = trm.form_counts(monthly, stop_words, ["category", "publish_date"]).drop("kind")
    target.publish(forms.repartitionByRange("publish_date", "category", "form").sortWithinPartitions("publish_date", "category"),
                   TERM_TABLE)
    return target.read(spark, TERM_TABLE)


def terms_of(rollup: DataFrame, categories: list[str] | None = None, since: dt.date | None = None,
             until: dt.date | None = None, limit: int = 200) -> DataFrame:
    """The weighted terms of ``categories`` (default all) in the months from ``since`` to ``until``."""
    rows = rollup if categories is None else rollup.where(F.col("category").isin(categories))
    if since:
        rows = rows.where(F.col("publish_date") >= F.last_day(F.lit(since)))
    if until:
        rows = rows.where(F.col("publish_date") <= F.last_day(F.lit(until)))
    kind = F.when(F.contains("form", F.lit(" ")), trm.PAIR).otherwise(trm.UNIGRAM)
    stats = trm.TermStats(rows.select(kind.alias("kind"), "form", "count"))
    return stats.finished(stats.top_terms(limit))


def store_summaries(spark: SparkSession, target: ParquetTarget, scored: DataFrame) -> DataFrame:
    """Store a row for each category and month with ``n`` and both sketches; return the table read back."""
    target.publish(scored.groupBy("category", F.last_day("publish_date").alias("publish_date")).agg(
        F.count(F.lit(1)).alias("n"), F.hll_sketch_agg("headline", HLL_BITS).alias("headlines"),
        F.kll_sketch_agg_double("sentiment", KLL_SIZE).alias("sentiments")), SUMMARY_TABLE)
    return target.read(spark, SUMMARY_TABLE)


def rolling_summaries(summaries: DataFrame, months: int = 12) -> DataFrame:
    """For each category and month, the figures of that month and those before it, ``months`` in all.

    Returns ``category, publish_date, n, distinct_headlines, p50, p90`` from each
    category's first month to its last; months with nothing in their window are left out.
    """
    last = F.max("publish_date").over(Window.partitionBy("category"))
    windows = F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda k: F.last_day(F.add_months("publish_date", k)))
    spread = (summaries.withColumn("last", last)
              .withColumn("window", F.explode(windows)).where("window <= last"))
    merged = spread.groupBy("category", "window").agg(
        F.sum("n").alias("n"), F.hll_union_agg("headlines").alias("headlines"),
        F.kll_merge_agg_double("sentiments", KLL_SIZE).alias("sentiments"))
    quantile = lambda q: F.kll_sketch_get_quantile_double("sentiments", F.lit(q))
    return merged.select("category", F.col("window").alias("publish_date"), "n",
                         F.hll_sketch_estimate("headlines").alias("distinct_headlines"),
                         quantile(0.5).alias("p50"), quantile(0.9).alias("p90"))
