"""Live counts over current article versions.

The counts start from the archive. Each wire record is a new version of its
article; when it becomes the current one, the article leaves the counts of its
old version and joins those of the new one. Every micro-batch writes
partitions of its own:

* ``versions``: the records it brought, as ids, line keys and the facts that are counted;
* one table for each kind of count: by how much its groups grew or shrank.

A running count is the sum over its table. A batch looks only at versions of
earlier batches and its own, and a replayed batch overwrites its partitions, so a
restart counts nothing twice. Versions may arrive in any order: an article's
place before and after a batch is chosen from all its versions so far.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators import wire
from tidings.operators.versions import current_versions
from tidings.sources.paths import path_exists

#: The batch number of the archive, before those of the stream.
START = -1

FACTS = {"headline": "string", "category": "string", "publish_date": "date"}

#: From articles that come (``step`` 1) or go (-1) to the change of each group's count.
Counter = Callable[[DataFrame], DataFrame]


def _facts(names: list[str]) -> F.Column:
    """What is counted of a version; undated ones and those without a category count nowhere."""
    return F.when(F.col("publish_date").isNotNull() & F.col("category").isNotNull(), F.struct(*names)).alias("facts")


def _write(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def _count(root: str, changed: DataFrame, counters: dict[str, Counter], batch_id: int) -> None:
    """Write the part of each table of counts that batch ``batch_id`` adds."""
    changed = changed.persist()
    for name, counter in counters.items():
        _write(counter(changed), f"{root}/{name}", batch_id)
    changed.unpersist()


def start_from_archive(spark: SparkSession, root: str, articles: DataFrame, facts: list[str],
                       counters: dict[str, Counter]) -> None:
    """Store the archive's current versions and their counts, unless an earlier run did."""
    if path_exists(spark, f"{root}/{list(counters)[-1]}/batch_id={START}/_SUCCESS"):
        return
    no_wire = spark.createDataFrame([], "article_id bigint, line_id bigint, publish_date date, headline string, "
                                        "category string, link string")
    current_versions(articles, no_wire).select("article_id", _facts(facts)).write.mode("overwrite").parquet(
        f"{root}/archive")
    archive = spark.read.parquet(f"{root}/archive").where("facts is not null")
    _count(root, archive.select("facts.*", F.lit(1).alias("step")), counters, START)


def changes(versions: DataFrame, archive: DataFrame, batch_id: int) -> DataFrame:
    """The facts that batch ``batch_id`` makes current, with ``step`` 1, and those that it replaces, with -1.

    Copies of a line within a feed are one version, that of the smallest
    ``line_id``. The version of the highest feed number and then the largest
    ``line_id`` is current; without one, the archive's.
    """
    touched = versions.where(F.col("batch_id") == batch_id).select("article_id").distinct()
    earlier = F.when(F.col("batch_id") < batch_id, F.col("line_id"))
    texts = (versions.where(F.col("batch_id") <= batch_id).join(touched, "article_id", "left_semi")
             .groupBy("article_id", "feed", "line_key")
             .agg(F.min("line_id").alias("now"), F.min(earlier).alias("before"), F.first("facts").alias("facts")))
    newest = lambda line_id: F.max(F.when(F.col(line_id).isNotNull(), F.struct("feed", line_id, "facts")))
    chosen = texts.groupBy("article_id").agg(newest("now").alias("now"), newest("before").alias("before"))
    old = F.when(F.col("before").isNull(), F.col("archived")).otherwise(F.col("before.facts"))
    archived = (archive.join(touched, "article_id", "left_semi")
                .select("article_id", F.col("facts").alias("archived")))
    steps = F.array(F.struct(old.alias("facts"), F.lit(-1).alias("step")),
                    F.struct(F.col("now.facts").alias("facts"), F.lit(1).alias("step")))
    return (chosen.join(archived, "article_id", "left").where(~old.eqNullSafe(F.col("now.facts")))
            .select(F.inline(steps)).where("facts is not null").select("facts.*", "step"))


def summed(changed: DataFrame, *groups: str, step: str | F.Column = "step") -> DataFrame:
    """By how much each group's count changes; those that stay the same are left out."""
    return changed.groupBy(*groups).agg(F.sum(step).alias("change")).where("change <> 0")


def follow(spark: SparkSession, root: str, articles: DataFrame, feeds: list[DataFrame], facts: list[str],
           counters: dict[str, Counter]) -> None:
    """Bring the tables of ``counters`` in ``root`` up to date with ``feeds``.

    ``feeds`` are streams of wire lines; versions of a later feed overrule those
    of the ones before it. ``facts`` are the columns that the counters need. Reads what is available, then
    stops; the next call goes on from the checkpoint.
    """
    start_from_archive(spark, root, articles, facts, counters)
    fields = ", ".join(f"{name}: {FACTS[name]}" for name in facts)
    schema = f"article_id bigint, feed int, line_key binary, line_id bigint, facts struct<{fields}>, batch_id int"

    def step(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.withColumn("line_key", F.unhex(F.sha2("line", 256)))
        found = (wire.parse_lines(keyed, "feed", "line_key").where(F.col("article_id").isNotNull())
                 .select("article_id", "feed", "line_key", "line_id", _facts(facts)))
        _write(found, f"{root}/versions", batch_id)
        versions = spark.read.schema(schema).parquet(f"{root}/versions")
        _count(root, changes(versions, spark.read.parquet(f"{root}/archive"), batch_id), counters, batch_id)

    lines = None
    for number, feed in enumerate(feeds):
        numbered = feed.withColumn("feed", F.lit(number))
        lines = numbered if lines is None else lines.unionByName(numbered)
    (lines.writeStream.foreachBatch(step).option("checkpointLocation", f"{root}/_checkpoint")
     .trigger(availableNow=True).start().awaitTermination())


def totals(spark: SparkSession, root: str, name: str, *groups: str) -> DataFrame:
    """The counts of table ``name`` as of the last batch, without emptied groups."""
    return (spark.read.parquet(f"{root}/{name}").groupBy(*groups)
            .agg(F.sum("change").cast("bigint").alias("count")).where("count > 0"))


def run_current_counts(spark: SparkSession, root: str, articles: DataFrame, feeds: list[DataFrame]) -> DataFrame:
    """Bring the counts per category in ``root`` up to date with ``feeds``, see ``follow``, and return them."""
    follow(spark, root, articles, feeds, ["category"], {"counts": lambda changed: summed(changed, "category")})
    return totals(spark, root, "counts", "category")
