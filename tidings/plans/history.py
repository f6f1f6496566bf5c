"""The history of every article, kept in a table that grows with the feeds.

An article's versions are its archive record, then the records of each feed in
turn, by ``line_id`` within a feed. The order of versions is that of the feeds,
not of the arrival times, which may disagree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.operators.versions import current_versions
from tidings.session import stored
from tidings.sources.releases import KeptTable, Releases
from tidings.sources.sinks import ParquetTarget

HISTORY_TABLE = "article_versions"
HISTORY_SCHEMA = ("article_id bigint, link string, headline string, category string, publish_date date, "
                  "source string, line_id bigint, valid_from timestamp, feed int")
_FIELDS = ["article_id", "link", "headline", "category", "publish_date", "source", "line_id", "valid_from"]


def all_versions(articles: DataFrame, feeds: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """All versions that the inputs hold, with ``feed``: 0 for the archive, then 1, 2, ..."""
    no_records = feeds[0][1].where(F.lit(False))
    out = current_versions(articles, no_records).select(
        *_FIELDS[:-1], F.lit(None).cast("timestamp").alias("valid_from"), F.lit(0).alias("feed"))
    for number, (source, records) in enumerate(feeds, 1):
        out = out.unionByName(records.where(F.col("article_id").isNotNull()).select(
            *_FIELDS[:5], F.lit(source).alias("source"), "line_id", F.col("arrived_at").alias("valid_from"),
            F.lit(number).alias("feed")))
    return out


def update_history(spark: SparkSession, target: ParquetTarget, articles: DataFrame,
                   feeds: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Add the versions that the history table in ``target`` lacks, and return the history.

    ``feeds`` lists at least one source name with its parsed records, resends
    left out. A version is known by its article, feed and ``line_id``, so the
    same input changes nothing, and only new ones are written. The table holds
    versions as they came; their numbers and time spans follow from it when it is read.
    """
    releases = Releases(target, {HISTORY_TABLE: KeptTable(HISTORY_SCHEMA)}, catalog=f"{HISTORY_TABLE}_releases")
    key = lambda df: [df["article_id"], df["feed"], F.coalesce(df["line_id"], F.lit(-1))]
    found, known = all_versions(articles, feeds), releases.read(spark, HISTORY_TABLE)
    new = stored(found.join(known, [a == b for a, b in zip(key(found), key(known))], "left_anti"), "new-versions")
    if not new.isEmpty():
        draft = releases.draft(spark)
        draft.change(HISTORY_TABLE, new)
        draft.publish()
    return with_spans(releases.read(spark, HISTORY_TABLE))


def last_versions(versions: DataFrame) -> DataFrame:
    """Each article's last version, whenever it arrived."""
    last = F.max(F.struct("feed", "line_id", *(f for f in _FIELDS if f not in ("article_id", "line_id"))))
    return versions.groupBy("article_id").agg(last.alias("last")).select("article_id", "last.*")


def with_spans(versions: DataFrame) -> DataFrame:
    """Number each article's versions; each is valid until the next one came."""
    in_order = Window.partitionBy("article_id").orderBy("feed", "line_id")
    return versions.select(
        "article_id", F.row_number().over(in_order).alias("version"), *_FIELDS[1:],
        F.lead("valid_from").over(in_order).alias("valid_to"))
