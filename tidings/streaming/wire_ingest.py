"""Structured Streaming ingest of the wire feed.

The stream reads raw wire lines (declared schema) and, in each micro-batch:

1. quarantines lines that are not exactly one JSON object (never failing the
   stream on a bad line);
2. drops resends. In the stream this happens before the batch work, in a
   streaming aggregate keyed by a SHA-256 of the line text: the state store
   remembers every line already kept, and within a batch the copy with the
   smallest ``line_id`` is kept. Lookups touch only the batch's own keys,
   so the cost per batch does not grow with the history. A copy that comes
   late but has a smaller ``line_id`` than the kept one replaces it, so the
   order of arrival does not matter. (``WireIngest`` can also run on raw batches
   in ``line_id`` order: then copies inside a batch are reduced with a partial
   aggregate and earlier batches are consulted through a seen-line table.)
3. drops records without a valid publish day, scores headline sentiment and
   appends the records;
4. appends per-batch deltas of the live aggregates: category counts, on-time
   daily counts, sentiment mix, daily totals and word/pair counts for the word
   cloud.

Exactly once: every output of batch ``b`` is written to the partition
``batch_id=b`` of its table with overwrite semantics, and the streaming
checkpoint records which batches are committed. A batch replayed after a
crash rewrites the same partitions, and the seen-line lookup only consults
batches before ``b``, so a restart at any point yields the same final rows.
The live aggregates are the sum of their deltas, so their final values do not
depend on how the feed was split into batches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions import jsonline as J
from tidings.functions.dates import day_label
from tidings.operators import sentiment as snt
from tidings.operators import terms as trm
from tidings.operators import wire
from tidings.schemas import WIRE_LINE
from tidings.sources.paths import is_folder, path_exists

RECORD_COLUMNS = ["line_id", "article_id", "headline", "category", "publish_date", "arrived_at",
                  "sentiment", "sentiment_label"]
AGGREGATES = ("category_counts", "daily_counts", "sentiment_mix", "daily_totals", "term_forms")


@dataclass
class IngestPaths:
    root: str

    def table(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def checkpoint(self) -> str:
        return self.table("_checkpoint")


def read_wire_stream(spark: SparkSession, folder: str, file_name: str = "wire_lines.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The wire feed ``file_name`` in ``folder`` as a stream: one Parquet file or a folder of part files."""
    reader = spark.readStream.schema(WIRE_LINE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_folder(spark, f"{folder}/{file_name}"):
        return reader.parquet(f"{folder}/{file_name}")
    # A stream reads folders, so a single file is picked by its name.
    return reader.option("pathGlobFilter", file_name).parquet(folder)


def first_copies_stream(lines: DataFrame) -> DataFrame:
    """A wire-line stream without resends of JSON-object lines, for output mode ``update``.

    An aggregate per line text keeps its smallest copy with the time of that copy's
    batch, and the times of the first and the latest batch that held any copy. A
    line goes out if its smallest copy came in this batch; ``replaces`` tells that
    an earlier batch put out a larger one. Spark gives a replayed batch its first
    time again.

    Lines that are not a JSON object bypass the aggregate, so every copy of a bad
    line still reaches the quarantine.
    """
    is_object = J.json_object("line").isNotNull()
    firsts = (lines.where(is_object)
              .withColumn("_at", F.current_timestamp())
              .groupBy(F.unhex(F.sha2("line", 256)).alias("_key"))
              .agg(F.min(F.struct(*WIRE_LINE.names, "_at")).alias("f"),
                   F.min("_at").alias("_first"), F.max("_at").alias("_latest"))
              .where("f._at = _latest")
              .select(*[f"f.{name}" for name in WIRE_LINE.names], F.expr("_first < _latest").alias("replaces")))
    return firsts.unionByName(lines.where(~is_object).withColumn("replaces", F.lit(False)))


def _write_partition(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


class WireIngest:
    """The per-batch work of the ingest stream (used with ``foreachBatch``)."""

    def __init__(self, spark: SparkSession, paths: IngestPaths, lexicon: DataFrame,
                 modifiers: DataFrame, stop_words: DataFrame, late_after_hours: int = 72,
                 deduplicated: bool = False):
        self.spark = spark
        # True when resends were already dropped upstream (first_copies_stream).
        self.deduplicated = deduplicated
        self.paths = paths
        self.lexicon = lexicon
        self.modifiers = modifiers
        self.stop_words = stop_words
        self.late_after_hours = late_after_hours

    def _seen_before(self, batch_id: int) -> DataFrame | None:
        path = self.paths.table("seen")
        if not path_exists(self.spark, path):
            return None
        seen = self.spark.read.parquet(path)
        return seen.where(F.col("batch_id") < batch_id).select("line_key")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        batch = batch.persist()
        try:
            _write_partition(wire.quarantine(batch), self.paths.table("quarantine"), batch_id)

            if self.deduplicated:
                firsts = batch.withColumn("line_key", F.sha2("line", 256))
            else:
                firsts = (batch.withColumn("line_key", F.sha2("line", 256))
                          .groupBy("line_key")
                          .agg(F.min(F.struct("line_id", "arrived_at", "feed_file", "line")).alias("f"))
                          .select("line_key", "f.*", F.lit(False).alias("replaces")))
                seen = self._seen_before(batch_id)
                if seen is not None:
                    firsts = firsts.join(seen, "line_key", "left_anti")
                firsts = firsts.persist()
                _write_partition(firsts.select("line_key", "line_id"), self.paths.table("seen"), batch_id)

            records = wire.parse_lines(firsts, "line_key", "replaces")
            dated = records.where(F.col("publish_date").isNotNull())
            scores = snt.score_headlines(dated.select("headline"), self.lexicon, self.modifiers)
            scored = snt.attach_scores(dated, scores).select(*RECORD_COLUMNS, "line_key", "replaces")
            _write_partition(scored, self.paths.table("records"), batch_id)

            kept = spark.read.parquet(f"{self.paths.table('records')}/batch_id={batch_id}")
            self._write_aggregates(kept, batch_id)
            if not self.deduplicated:
                firsts.unpersist()
        finally:
            batch.unpersist()

    def _on_time(self, kept: DataFrame, batch_id: int) -> DataFrame:
        """By how much the batch changes each category's on-time records of a day.

        A replaced record no longer counts. Earlier batches are read for it only
        if the batch replaces any, and then only for those lines.
        """
        counted = kept.select("category", "publish_date", "arrived_at", F.lit(1).alias("step"))
        replaced = kept.where("replaces").select("line_key")
        if not replaced.isEmpty():
            old = (self.spark.read.parquet(self.paths.table("records")).where(F.col("batch_id") < batch_id)
                   .join(replaced, "line_key", "left_semi").groupBy("line_key")
                   .agg(F.min(F.struct("line_id", "category", "publish_date", "arrived_at")).alias("r")))
            counted = counted.unionByName(old.select("r.category", "r.publish_date", "r.arrived_at",
                                                     F.lit(-1).alias("step")))
        return (counted.where(F.col("category").isNotNull())
                .where(~wire.is_late("arrived_at", "publish_date", self.late_after_hours))
                .groupBy("category", "publish_date").agg(F.sum("step").alias("count")))

    def _write_aggregates(self, kept: DataFrame, batch_id: int) -> None:
        # A replacement has the text of the record before it, so only its arrival can change a count.
        named = kept.where(F.col("category").isNotNull() & ~F.col("replaces"))
        deltas = {
            "category_counts": named.groupBy("category").agg(F.count(F.lit(1)).alias("count")),
            "daily_counts": self._on_time(kept, batch_id),
            "sentiment_mix": named.groupBy("category", "sentiment_label").agg(F.count(F.lit(1)).alias("count")),
            "daily_totals": named.groupBy("publish_date").agg(F.count(F.lit(1)).alias("count")),
            "term_forms": trm.form_counts(named, self.stop_words),
        }
        for name, df in deltas.items():
            _write_partition(df, self.paths.table(name), batch_id)


def run_ingest(spark: SparkSession, stream: DataFrame, paths: IngestPaths, lexicon: DataFrame,
               modifiers: DataFrame, stop_words: DataFrame, once: bool = True,
               late_after_hours: int = 72):
    """Start the ingest stream; with ``once`` process what is available and stop.

    Returns the ``StreamingQuery`` (already finished when ``once``).
    """
    step = WireIngest(spark, paths, lexicon, modifiers, stop_words, late_after_hours, deduplicated=True)
    writer = (first_copies_stream(stream).writeStream.outputMode("update")
              .foreachBatch(step)
              .option("checkpointLocation", paths.checkpoint))
    if once:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


# ------------------------------------------------------------ final results


def _read(spark: SparkSession, paths: IngestPaths, name: str, schema: str) -> DataFrame:
    path = paths.table(name)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


def records(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """The appended, scored records (one per kept dated record), without replaced ones."""
    schema = ("line_id bigint, article_id bigint, headline string, category string, publish_date date, "
              "arrived_at timestamp, sentiment double, sentiment_label string, line_key string, replaces boolean")
    stored = _read(spark, paths, "records", schema)
    newer = (stored.where("replaces").groupBy(F.col("line_key").alias("_key"))
             .agg(F.min("line_id").alias("_line_id")))
    replaced = (F.col("line_key") == F.col("_key")) & (F.col("line_id") > F.col("_line_id"))
    return stored.join(newer, replaced, "left_anti").select(*RECORD_COLUMNS)


def quarantined(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    return _read(spark, paths, "quarantine", "line_id bigint, feed_file string, line string") \
        .select("line_id", "feed_file", "line")


def _summed(spark: SparkSession, paths: IngestPaths, name: str, keys: list, schema: str) -> DataFrame:
    deltas = _read(spark, paths, name, schema)
    return deltas.groupBy(*keys).agg(F.sum("count").cast("bigint").alias("count"))


def category_counts(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    return _summed(spark, paths, "category_counts", ["category"], "category string, count bigint")


def daily_counts(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    return _summed(spark, paths, "daily_counts", ["category", "publish_date"],
                   "category string, publish_date date, count bigint").where("count > 0")


def sentiment_mix(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    return _summed(spark, paths, "sentiment_mix", ["category", "sentiment_label"],
                   "category string, sentiment_label string, count bigint")


def busiest_days(spark: SparkSession, paths: IngestPaths, k: int = 10) -> DataFrame:
    from tidings.operators.trends import busiest_days as top_days
    totals = _summed(spark, paths, "daily_totals", ["publish_date"], "publish_date date, count bigint")
    out = top_days(totals, k)
    return out.select("rank", "publish_date", day_label("publish_date").alias("day_label"), "count")


def top_terms(spark: SparkSession, paths: IngestPaths, limit: int = 200) -> DataFrame:
    forms = _summed(spark, paths, "term_forms", ["kind", "form"], "kind string, form string, count bigint")
    stats = trm.TermStats(forms)
    return stats.finished(stats.top_terms(limit))
