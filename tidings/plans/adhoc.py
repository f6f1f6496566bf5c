"""Ad hoc SQL over the published tables.

The published tables are registered as temporary views under their names,
then any Spark SQL runs over them; Catalyst plans it like any DataFrame query,
pushing filters and projections into the Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The documented post-load inspection: the ten largest categories.
TOP_CATEGORIES_SQL = """
SELECT category, count
FROM category_stats
ORDER BY count DESC, category ASC
LIMIT 10
"""

# A per-category sentiment breakdown straight from the published article table.
SENTIMENT_BREAKDOWN_SQL = """
SELECT category,
       count(*) AS articles,
       sum(CASE WHEN sentiment_label = 'Positive' THEN 1 ELSE 0 END) AS positive,
       sum(CASE WHEN sentiment_label = 'Neutral' THEN 1 ELSE 0 END) AS neutral,
       sum(CASE WHEN sentiment_label = 'Negative' THEN 1 ELSE 0 END) AS negative,
       round(avg(sentiment), 4) AS mean_sentiment
FROM sentiment_news
WHERE category IS NOT NULL
GROUP BY category
"""


def register(tables: dict[str, DataFrame]) -> None:
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def sql_over_tables(spark: SparkSession, tables: dict[str, DataFrame], sql: str) -> DataFrame:
    """Register ``tables`` as views and run ``sql`` over them."""
    register(tables)
    return spark.sql(sql)
