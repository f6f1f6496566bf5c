"""Declared schemas of the inputs and published tables.

Declaring them saves Spark an inference pass over the JSON export and pins the
published column types.
"""

from pyspark.sql import types as T

# One exported article record as it appears in the JSON Lines export; other
# members of a line are ignored by the reader.
ARTICLE_RECORD = T.StructType([
    T.StructField("article_id", T.LongType()),
    T.StructField("link", T.StringType()),
    T.StructField("headline", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("short_description", T.StringType()),
    T.StructField("authors", T.StringType()),
    T.StructField("date", T.StringType()),
])

ARTICLE_COLUMNS = [f.name for f in ARTICLE_RECORD.fields]

# The scored article table, published as raw_news and sentiment_news.
SCORED_ARTICLE = T.StructType([
    T.StructField("headline", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("publish_date", T.DateType()),
    T.StructField("sentiment", T.DoubleType()),
    T.StructField("sentiment_label", T.StringType()),
])

SCORED_COLUMNS = [f.name for f in SCORED_ARTICLE.fields]

CATEGORY_STATS = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("count", T.LongType()),
])

# One raw line of the wire feed.
WIRE_LINE = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("feed_file", T.StringType()),
    T.StructField("line", T.StringType()),
])

TREND = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("publish_date", T.DateType()),
    T.StructField("count", T.LongType()),
])
