"""Cleaning the article export and data-quality reports over it.

The only row-level cleaning is dropping undated records; repeated records,
repeated ids, null headlines and null categories are kept as exported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions.dates import strict_day
from tidings.schemas import ARTICLE_COLUMNS

# Reference SQL (DuckDB dialect, over a view named ``articles``) for the
# results below; the tests compare each operator with it.

# The strict day of ``date``: exactly yyyy-MM-dd and a real day (no year 0).
_SQL_DAY = """CASE WHEN length(date) = 10
          AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
          AND substr(date, 1, 4) <> '0000'
         THEN try_strptime(date, '%Y-%m-%d')::DATE END"""

RECORD_COUNT_SQL = "SELECT count(*)::BIGINT AS records FROM articles"

PUBLISH_DATE_SQL = f"SELECT article_id, date, {_SQL_DAY} AS publish_date FROM articles"

DATED_ARTICLES_SQL = f"""
SELECT headline, category, publish_date
FROM (SELECT headline, category, {_SQL_DAY} AS publish_date FROM articles)
WHERE publish_date IS NOT NULL"""

UNDATED_RECORDS_SQL = f"""
SELECT article_id, link, headline, category, short_description, authors, date
FROM articles WHERE ({_SQL_DAY}) IS NULL"""

DUPLICATE_RECORDS_SQL = """
SELECT article_id, link, headline, category, short_description, authors, date,
       count(*)::BIGINT AS copies
FROM articles
GROUP BY article_id, link, headline, category, short_description, authors, date
HAVING count(*) >= 2"""

ARTICLE_VERSIONS_SQL = """
SELECT article_id, count(*)::BIGINT AS versions, sum(copies)::BIGINT AS records
FROM (SELECT article_id, count(*) AS copies FROM articles
      GROUP BY article_id, link, headline, category, short_description, authors, date)
GROUP BY article_id
HAVING count(*) >= 2"""


def with_publish_date(articles: DataFrame, date_col: str = "date") -> DataFrame:
    """Add ``publish_date``: the strict day of ``date``, or null."""
    return articles.withColumn("publish_date", strict_day(date_col))


def parse_publish_date(articles: DataFrame) -> DataFrame:
    """One row per input row: ``article_id``, the raw ``date`` and its ``publish_date``."""
    return articles.select("article_id", "date", strict_day("date").alias("publish_date"))


def dated_articles(articles: DataFrame) -> DataFrame:
    """Rows whose date names a real day, with ``publish_date`` added.

    Written as a filter on the raw string so Catalyst can push the
    ``date IS NOT NULL`` part into the scan.
    """
    return (with_publish_date(articles)
            .where(F.col("date").isNotNull() & F.col("publish_date").isNotNull()))


def clean_articles(articles: DataFrame) -> DataFrame:
    """Dated records projected to ``headline, category, publish_date``."""
    return dated_articles(articles).select("headline", "category", "publish_date")


def undated_records(articles: DataFrame) -> DataFrame:
    """The records dropped by cleaning, all seven columns as stored."""
    return articles.where(strict_day("date").isNull()).select(*ARTICLE_COLUMNS)


def input_record_count(articles: DataFrame) -> DataFrame:
    """Number of records read, before any cleaning."""
    return articles.agg(F.count(F.lit(1)).cast("bigint").alias("records"))


def duplicate_records(articles: DataFrame) -> DataFrame:
    """Records exported more than once, with their number of copies.

    A null equals a null here, as in SQL grouping. Grouping on all seven
    columns is a hash aggregate with a map-side partial count, so a record
    copied millions of times is combined before the shuffle.
    """
    return (articles.groupBy(*ARTICLE_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def article_versions(articles: DataFrame) -> DataFrame:
    """Ids exported with at least two differing records.

    First collapse identical records (partial aggregate), then count distinct
    records and all records per id. Both steps aggregate, so a hot id is
    combined map-side rather than collected into one task.
    """
    distinct_rows = (articles.groupBy(*ARTICLE_COLUMNS)
                     .agg(F.count(F.lit(1)).alias("_copies")))
    return (distinct_rows.groupBy("article_id")
            .agg(F.count(F.lit(1)).alias("versions"), F.sum("_copies").alias("records"))
            .where(F.col("versions") >= 2))
