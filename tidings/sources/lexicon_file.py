"""The word-valence lexicon as a tab-separated text file.

Each line holds four fields separated by tabs: the token exactly as it is
matched, its mean valence, the standard deviation of its ratings, and the
list of individual ratings written as ``[a, b, ...]``. Tokens may contain
quotes and other punctuation (emoticons), so lines are split on tabs only,
never unquoted as CSV. Blank lines are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lexicon_tsv(spark: SparkSession, path: str) -> DataFrame:
    """``(token, valence, stdev, ratings)`` from a lexicon text file or folder."""
    lines = spark.read.text(path).where(F.length(F.trim("value")) > 0)
    parts = F.split(F.col("value"), "\t", 4)
    return lines.select(
        parts[0].alias("token"),
        parts[1].cast("double").alias("valence"),
        parts[2].cast("double").alias("stdev"),
        F.from_json(parts[3], "array<int>").alias("ratings"))


def write_lexicon_tsv(lexicon: DataFrame, path: str) -> None:
    """Write ``(token, valence, stdev, ratings)`` in the same tab-separated layout."""
    line = F.concat_ws("\t", F.col("token"), F.col("valence").cast("string"),
                       F.col("stdev").cast("string"), F.to_json("ratings"))
    lexicon.select(line.alias("value")).write.mode("overwrite").text(path)
