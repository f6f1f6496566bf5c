"""Approximate summaries for large archives.

* Distinct headlines per category: HyperLogLog++ (``approx_count_distinct``)
  with a 1% relative standard deviation; each partition keeps a fixed-size
  sketch and sketches merge in the shuffle.
* Sentiment quantiles per category: Greenwald-Khanna summaries
  (``percentile_approx``) with accuracy 10,000, i.e. rank error at most n/10,000.
* Heavy-hitter words: every lower-cased content token is counted with a
  partial (map-side) aggregate and only tokens reaching the support threshold
  are kept, so the reported counts are exact, which satisfies any error bound;
  memory per task is bounded because the aggregation spills.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions.text import word_tokens
from tidings.operators.lookup import bounded_broadcast


def approx_distinct_headlines(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row count and estimated distinct headlines per category."""
    rows = clean.where(F.col("category").isNotNull() & F.col("headline").isNotNull())
    return (rows.groupBy("category")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.approx_count_distinct("headline", rsd).cast("bigint").alias("distinct_headlines")))


def approx_sentiment_quantiles(scored: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate median and 90th percentile of sentiment per category."""
    rows = scored.where(F.col("category").isNotNull())
    q = F.percentile_approx("sentiment", [0.5, 0.9], accuracy)
    return (rows.groupBy("category")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("category", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def frequent_tokens(rows: DataFrame, stop_words: DataFrame, support: float = 0.001,
                    text_col: str = "headline") -> DataFrame:
    """Lower-cased content tokens whose count reaches ``support`` of all occurrences."""
    stop = bounded_broadcast(stop_words.select(F.lower("word").alias("stop")).distinct())
    toks = rows.select(F.explode(F.transform(word_tokens(text_col), F.lower)).alias("token"))
    content = toks.join(stop, toks["token"] == stop["stop"], "left_anti")
    counts = content.groupBy("token").agg(F.count(F.lit(1)).alias("est_count"))
    # The grand total is a scalar subquery: computed once, then a constant of
    # the filter, with no join.
    total = counts.agg(F.sum("est_count")).scalar()
    return (counts.where(F.col("est_count") >= F.lit(support) * total)
            .select("token", F.col("est_count").cast("bigint")))
