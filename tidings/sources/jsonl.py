"""JSON Lines article files.

The batch job's native input is a JSON Lines export with one article object
per line. Reading uses a declared schema (no inference pass), and by default
fails the run on a malformed line, as a strict loader should; ``mode`` can be
set to ``PERMISSIVE`` or ``DROPMALFORMED`` when a partial load is acceptable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidings.schemas import ARTICLE_RECORD

# Member names of the export, mapped to the archive column names.
_JSON_RECORD = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("link", T.StringType()),
    T.StructField("headline", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("short_description", T.StringType()),
    T.StructField("authors", T.StringType()),
    T.StructField("date", T.StringType()),
])


def read_articles_jsonl(spark: SparkSession, path: str, mode: str = "FAILFAST") -> DataFrame:
    """Read an article export in JSON Lines form into the archive columns."""
    raw = (spark.read.schema(_JSON_RECORD)
           .option("mode", mode)
           .option("multiLine", "false")
           .json(path))
    return raw.select(F.col("id").alias("article_id"),
                      *[F.col(f.name) for f in ARTICLE_RECORD.fields[1:]])


def write_articles_jsonl(df: DataFrame, path: str) -> None:
    """Write archive rows back out as a JSON Lines export (overwrite)."""
    (df.select(F.col("article_id").alias("id"), *[c for c in df.columns if c != "article_id"])
     .write.mode("overwrite").option("ignoreNullFields", "false").json(path))
