"""Reading the input tables.

Every input table lives as ``<folder>/<name>.parquet``. Reads are lazy and
prune columns: callers select what they need and Catalyst pushes the
projection and any filter into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.schemas import ARTICLE_RECORD


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily scan one input table stored as Parquet."""
    return spark.read.parquet(table_path(folder, name))


def articles(spark: SparkSession, folder: str) -> DataFrame:
    """The article export: one row per exported record, repeats included.

    Read with the declared record schema, so the columns and types are pinned
    whatever the file carries beyond them.
    """
    return spark.read.schema(ARTICLE_RECORD).parquet(table_path(folder, "articles"))


def lexicon(spark: SparkSession, folder: str) -> DataFrame:
    """Word valences: ``token`` (lower case) and ``valence``."""
    return read_table(spark, folder, "lexicon").select("token", "valence")


def modifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Rule words: ``word`` and ``role`` (booster, dampener, negator, contrast)."""
    return read_table(spark, folder, "modifiers").select("word", "role")


def stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words ignored by the word statistics, compared in lower case."""
    return read_table(spark, folder, "stop_words").select(F.lower("word").alias("word"))


def wire_lines(spark: SparkSession, folder: str, name: str = "wire_lines") -> DataFrame:
    """A raw wire feed: ``line_id, arrived_at, feed_file, line``."""
    return read_table(spark, folder, name)


def report_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Logged dashboard selections: ``request_id, categories, grain`` and more."""
    return read_table(spark, folder, "report_requests")
