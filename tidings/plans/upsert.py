"""Upserting wire records into an article table keyed by article id.

The table holds one current version per article id (``operators.versions``).
An upsert merges the table's rows with the incoming archive and wire
versions by taking, per id, the greatest version; that choice is a maximum,
so upserting the same input again leaves the table as it is, and a table
lost mid-write is rebuilt from the inputs to the same rows.

Only rows that the merge changes are written, as changes beside the table
(``sources/releases.py``); when there are none, nothing is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators.versions import VERSION_COLUMNS, current_versions
from tidings.session import stored
from tidings.sources.releases import KeptTable, Releases
from tidings.sources.sinks import ParquetTarget

CURRENT_TABLE = "current_articles"


CURRENT_SCHEMA = ("article_id bigint, link string, headline string, category string, publish_date date, "
                  "source string, line_id bigint")


def upsert_articles(spark: SparkSession, target: ParquetTarget, articles: DataFrame, wire_records: DataFrame,
                    name: str = CURRENT_TABLE) -> DataFrame:
    """Merge ``articles`` and ``wire_records`` into the table ``name``; return it read back."""
    releases = Releases(target, {name: KeptTable(CURRENT_SCHEMA, "article_id")}, catalog=f"{name}_releases")
    old = releases.read(spark, name)
    merged = current_versions(articles, wire_records, old).select(*VERSION_COLUMNS)
    was = old.select(F.col("article_id").alias("id"), F.struct(*VERSION_COLUMNS).alias("was"))
    changed = stored(merged.join(was, F.col("article_id").eqNullSafe(F.col("id")), "left")
                     .where(~F.struct(*VERSION_COLUMNS).eqNullSafe(F.col("was"))).select(*VERSION_COLUMNS), "changed-versions")
    if not (releases.numbers(spark) and changed.isEmpty()):
        draft = releases.draft(spark)
        draft.change(name, changed.withColumn("removed", F.lit(False)))
        draft.publish()
    return releases.read(spark, name)
