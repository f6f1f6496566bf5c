"""Cleaning rules and data-quality reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidings import jobs
from tidings.operators import cleaning

COLS = "article_id bigint, link string, headline string, category string, " \
       "short_description string, authors string, date string"


def _articles(spark, rows):
    return spark.createDataFrame(rows, COLS)


def test_strict_dates(spark):
    dates = {"2020-02-29": dt.date(2020, 2, 29), "2022-02-30": None, "2021-13-01": None,
             "0000-00-00": None, "2019-7-4": None, " 2019-07-04": None,
             "2019-07-04 10:00:00": None, "2019-07-04T08:15:00Z": None, "07/04/2019": None,
             "2019": None, "n/a": None, "": None, "2019-07-04\n": None}
    rows = [(i, None, "h", "C", None, None, d) for i, d in enumerate(dates)] + [(99, None, "h", "C", None, None, None)]
    out = {r["date"]: r["publish_date"] for r in cleaning.parse_publish_date(_articles(spark, rows)).collect()}
    for raw, want in dates.items():
        assert out[raw] == want, raw
    assert out[None] is None


def test_clean_keeps_duplicates_and_nulls(spark):
    rows = [(1, "l", "Same", "A", "", "", "2020-01-01"),
            (1, "l", "Same", "A", "", "", "2020-01-01"),
            (2, "l", None, None, "", "", "2020-01-02"),
            (3, "l", "x", "A", "", "", "nope")]
    df = _articles(spark, rows)
    clean = cleaning.clean_articles(df).collect()
    assert len(clean) == 3
    assert cleaning.undated_records(df).count() == 1
    dup = cleaning.duplicate_records(df).collect()
    assert len(dup) == 1 and dup[0]["copies"] == 2


def test_article_versions(spark):
    rows = [(1, "l", "A", "X", "", "", "2020-01-01"),
            (1, "l", "A", "X", "", "", "2020-01-01"),
            (1, "l", "B", "X", "", "", "2020-01-01"),
            (2, "l", "A", "X", "", "", "2020-01-01"),
            (2, "l", "A", "X", "", "", "2020-01-01"),
            (3, None, None, None, None, None, None),
            (3, None, None, None, None, None, None)]
    out = {r["article_id"]: (r["versions"], r["records"])
           for r in cleaning.article_versions(_articles(spark, rows)).collect()}
    assert out == {1: (2, 3)}


def test_partition_of_rows_on_odd_tables(spark, odd_dir):
    total = jobs.input_record_count(spark, odd_dir).collect()[0]["records"]
    dated = jobs.clean_articles(spark, odd_dir).count()
    undated = jobs.undated_records(spark, odd_dir).count()
    assert dated + undated == total
    parsed = jobs.parse_publish_date(spark, odd_dir)
    assert parsed.count() == total
    assert parsed.where(F.col("publish_date").isNotNull()).count() == dated
