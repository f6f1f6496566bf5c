"""Incremental refresh: archive plus wire corrections, keyed by article id.

The published article table holds one row per article id: the current
version (``operators.versions``) when it has a valid publish day, scored.
A refresh compares the current versions with the published ones by article id:

* ids whose row changed or that are new are updates,
* ids that vanished (their current version became undated) are removals.

Only changed articles are scored and written, as changes beside the table
(``sources/releases.py``), and ``category_stats`` is published in the same
release. When there is nothing to change, there is no new release. A changed
lexicon scores every article anew. The comparison is with the inputs each time, so
a run stopped at any point and restarted converges to the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators import categories as cat
from tidings.operators import sentiment as snt
from tidings.operators.versions import current_versions
from tidings.session import stored
from tidings.sources.releases import KeptTable, Releases
from tidings.sources.sinks import ParquetTarget

ARTICLE_SCHEMA = ("article_id bigint, headline string, category string, publish_date date, sentiment double, "
                  "sentiment_label string, rules bigint")
COLUMNS = ["article_id", "headline", "category", "publish_date", "sentiment", "sentiment_label"]
FACTS = ["headline", "category", "publish_date"]


@dataclass
class RefreshResult:
    articles: DataFrame
    category_stats: DataFrame
    updated: int
    removed: int


def article_releases(target: ParquetTarget) -> Releases:
    """The published tables; ``rules`` tells with which lexicon a row was scored."""
    articles = KeptTable(ARTICLE_SCHEMA, "article_id")
    return Releases(target, {"raw_news": articles, "sentiment_news": articles,
                             "category_stats": KeptTable("category string, count bigint")})


def _current(articles: DataFrame, wire_records: DataFrame) -> DataFrame:
    return (current_versions(articles, wire_records).where(F.col("publish_date").isNotNull())
            .select("article_id", *FACTS))


def _scored(current: DataFrame, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    scores = snt.score_headlines(current.select("headline"), lexicon, modifiers)
    return snt.attach_scores(current, scores).select(*COLUMNS)


def current_scored(articles: DataFrame, wire_records: DataFrame, lexicon: DataFrame,
                   modifiers: DataFrame) -> DataFrame:
    """Dated current versions, one per id, with their headline scores."""
    return _scored(_current(articles, wire_records), lexicon, modifiers)


def _rules(lexicon: DataFrame, modifiers: DataFrame) -> int:
    """A number that changes with the words that decide scores."""
    digest = lambda df: df.agg(F.coalesce(F.bit_xor(F.xxhash64(*sorted(df.columns))), F.lit(0))).first()[0]
    return digest(lexicon) ^ (digest(modifiers) >> 1)


def changes(new: DataFrame, old: DataFrame, rules: int) -> DataFrame:
    """Articles to insert, update or remove: ``article_id``, the new facts and ``action``."""
    was = old.select("article_id", F.struct(*FACTS, "rules").alias("was"))
    now = new.select("article_id", F.struct(*FACTS, F.lit(rules).cast("bigint").alias("rules")).alias("now"))
    action = (F.when(F.col("was").isNull(), "insert").when(F.col("now").isNull(), "remove")
              .when(F.col("was") != F.col("now"), "update"))
    return (now.join(was, "article_id", "full_outer").withColumn("action", action).where("action is not null")
            .select("article_id", *(f"now.{c}" for c in FACTS), "action"))


def release_articles(spark: SparkSession, current: DataFrame, lexicon: DataFrame, modifiers: DataFrame,
                     releases: Releases) -> dict[str, int]:
    """Publish ``current`` as the next release unless the last one holds the same articles.

    ``current`` has ``article_id``, once each, ``headline``, ``category`` and
    ``publish_date``. Returns how many articles were inserted, updated and removed.
    """
    rules = _rules(lexicon, modifiers)
    changed = stored(changes(current, releases.read(spark, "sentiment_news"), rules), "changed-articles")
    tally = {r["action"]: r["count"] for r in changed.groupBy("action").count().collect()}  # three rows at most
    if tally or not releases.numbers(spark):
        scored = _scored(changed.where("action <> 'remove'"), lexicon, modifiers).withColumn("rules", F.lit(rules))
        removed = changed.where("action = 'remove'").select("article_id", F.lit(True).alias("removed"))
        draft = releases.draft(spark)
        draft.change("sentiment_news", scored.withColumn("removed", F.lit(False)).unionByName(removed, allowMissingColumns=True))
        draft.share("raw_news", "sentiment_news")
        draft.replace("category_stats", cat.category_counts(draft.read("sentiment_news")))
        draft.publish()
    return tally


def refresh(spark: SparkSession, articles: DataFrame, wire_records: DataFrame,
            lexicon: DataFrame, modifiers: DataFrame, target: ParquetTarget) -> RefreshResult:
    """Bring the published article and category tables up to date."""
    releases = article_releases(target)
    tally = release_articles(spark, _current(articles, wire_records), lexicon, modifiers, releases)
    return RefreshResult(releases.read(spark, "sentiment_news").select(*COLUMNS), releases.read(spark, "category_stats"),
                         tally.get("insert", 0) + tally.get("update", 0), tally.get("remove", 0))


def release_comparison(spark: SparkSession, releases: Releases) -> DataFrame:
    """How each release differs from the one before, by category and sentiment label.

    Returns ``release, category, sentiment_label, articles, entered, departed``: the
    articles of the group, those that weren't in it before and those that left it.
    """
    group = F.struct("category", "sentiment_label")
    parts, before = [], None
    for number in releases.numbers(spark):
        articles = releases.read(spark, "sentiment_news", number)
        now = articles.select("article_id", group.alias("now"))
        pairs = (now.withColumn("was", F.lit(None).cast(now.schema["now"].dataType)) if before is None else
                 now.join(before.withColumnRenamed("now", "was"), "article_id", "full_outer"))
        moved = (~F.col("now").eqNullSafe(F.col("was"))).cast("bigint")
        steps = F.array(F.when(F.col("now").isNotNull(), F.struct("now.*", F.lit(1).alias("here"), moved.alias("came"), F.lit(0).cast("bigint").alias("went"))),
                        F.when(F.col("was").isNotNull(), F.struct("was.*", F.lit(0).alias("here"), F.lit(0).cast("bigint").alias("came"), moved.alias("went"))))
        parts.append(pairs.select(F.inline(F.array_compact(steps))).groupBy("category", "sentiment_label")
                     .agg(F.sum("here").alias("articles"), F.sum("came").alias("entered"), F.sum("went").alias("departed"))
                     .select(F.lit(number).alias("release"), "*"))
        before = now
    return reduce(DataFrame.unionAll, parts)
