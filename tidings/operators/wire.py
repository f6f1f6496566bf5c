"""The wire feed: raw JSON Lines as delivered, with resends and bad lines.

* A *record* is a line that, ignoring surrounding whitespace, is exactly one
  JSON object; other lines are quarantined verbatim.
* A *resend* is a line byte-identical to a line with a smaller ``line_id``;
  only the first copy is kept.
* A kept record is *late* when it arrived more than 72 hours after 00:00 UTC of
  its publish day.

Resends are found with one aggregate keyed by the line text:
``min(struct(line_id, ...))`` per distinct line. It combines copies map-side,
so even a line repeated millions of times is reduced before the shuffle, and
each distinct line is parsed once afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions import jsonline as J
from tidings.functions.dates import day_start

LATE_AFTER_HOURS = 72

RECORD_COLUMNS = ["line_id", "arrived_at", "feed_file", "article_id", "link", "headline",
                  "category", "publish_date"]


def _parsed(lines: DataFrame) -> DataFrame:
    obj = J.json_object("line")
    return lines.withColumn("_obj", obj)


def _fields(df: DataFrame, *also: str) -> DataFrame:
    o = F.col("_obj")
    return df.select(
        *also,
        "line_id", "arrived_at", "feed_file",
        J.member_bigint(o, "id").alias("article_id"),
        J.member_string(o, "link").alias("link"),
        J.member_string(o, "headline").alias("headline"),
        J.member_string(o, "category").alias("category"),
        J.member_day(o, "date").alias("publish_date"))


def parse_lines(lines: DataFrame, *also: str) -> DataFrame:
    """One record per JSON-object line, resends included; columns ``also`` come first."""
    return _fields(_parsed(lines).where(F.col("_obj").isNotNull()), *also)


def quarantine(lines: DataFrame) -> DataFrame:
    """Lines that are not exactly one JSON object, verbatim."""
    return (_parsed(lines).where(F.col("_obj").isNull())
            .select("line_id", "feed_file", "line"))


def first_copies(lines: DataFrame) -> DataFrame:
    """The first copy (smallest ``line_id``) of every distinct line text."""
    first = F.min(F.struct("line_id", "arrived_at", "feed_file"))
    return (lines.groupBy("line").agg(first.alias("f"))
            .select("f.line_id", "f.arrived_at", "f.feed_file", "line"))


def kept_records(lines: DataFrame) -> DataFrame:
    """Records without resends: first copies that are JSON objects, parsed."""
    return parse_lines(first_copies(lines))


def dated_records(lines: DataFrame) -> DataFrame:
    """Kept records with a valid publish day (what the ingest stream keeps)."""
    return kept_records(lines).where(F.col("publish_date").isNotNull())


def lag_hours(arrived_at, publish_date) -> F.Column:
    """Hours from 00:00 UTC of the publish day to the arrival instant."""
    micros = F.unix_micros(F.col(arrived_at)) - F.unix_micros(day_start(publish_date))
    return micros / F.lit(3_600_000_000.0)


def is_late(arrived_at: str = "arrived_at", publish_date: str = "publish_date",
            hours: int = LATE_AFTER_HOURS) -> F.Column:
    return lag_hours(arrived_at, publish_date) > F.lit(float(hours))


def late_arrivals(records: DataFrame, hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Dated records that arrived more than ``hours`` after their day began."""
    return (records.withColumn("lag_hours", lag_hours("arrived_at", "publish_date"))
            .where(F.col("lag_hours") > F.lit(float(hours)))
            .select("line_id", "article_id", "publish_date", "arrived_at", "lag_hours"))


def file_summary(lines: DataFrame) -> DataFrame:
    """Per feed file: lines, bad lines, resends, records and undated records.

    Every line is parsed once; first copies are found by one aggregate over
    the JSON-object lines, and both sides are reduced to one row per file
    before they are joined.
    """
    parsed = _parsed(lines).select(
        "line_id", "feed_file", "line",
        F.col("_obj").isNotNull().alias("is_record"),
        J.member_day(F.col("_obj"), "date").isNull().alias("undated"))
    per_file = (parsed.groupBy("feed_file")
                .agg(F.count(F.lit(1)).alias("lines"),
                     F.sum(F.when(~F.col("is_record"), 1).otherwise(0)).alias("bad_lines")))
    firsts = (parsed.where("is_record")
              .groupBy("line")
              .agg(F.min(F.struct("line_id", "feed_file", "undated")).alias("f"))
              .groupBy(F.col("f.feed_file").alias("feed_file"))
              .agg(F.count(F.lit(1)).alias("records"),
                   F.sum(F.when(F.col("f.undated"), 1).otherwise(0)).alias("undated")))
    joined = per_file.join(firsts, "feed_file", "left")
    records = F.coalesce("records", F.lit(0))
    return joined.select(
        "feed_file", F.col("lines").cast("bigint"), F.col("bad_lines").cast("bigint"),
        (F.col("lines") - F.col("bad_lines") - records).cast("bigint").alias("resends"),
        records.cast("bigint").alias("records"),
        F.coalesce("undated", F.lit(0)).cast("bigint").alias("undated"))
