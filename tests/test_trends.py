"""Category counts, rankings and calendar resampling."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidings import jobs
from tidings.operators import categories as cat

D = dt.date


def _clean(spark):
    rows = [("a", "A", D(2020, 1, 15)), ("b", "A", D(2020, 1, 15)), ("c", "A", D(2020, 3, 2)),
            ("d", "B", D(2019, 12, 31)), ("e", "B", D(2021, 1, 1)), ("f", None, D(2020, 5, 5))]
    return spark.createDataFrame(rows, "headline string, category string, publish_date date")


def test_category_ranking_and_labels(spark):
    counts = cat.category_counts(_clean(spark))
    ranked = cat.category_preview(counts, 5).collect()
    assert [(r["rank"], r["category"], r["count"]) for r in ranked] == [(1, "A", 3), (2, "B", 2)]
    labels = spark.createDataFrame([("POLITICS",), ("EN SPORTS",)], "c string")
    out = [r[0] for r in labels.select(cat.short_category("c")).collect()]
    assert out == ["POLITICS", "EN SPORT.."]


def test_totals_agree_on_odd_tables(spark, odd_dir):
    counts = jobs.category_counts(spark, odd_dir).agg(F.sum("count")).collect()[0][0]
    monthly = jobs.monthly_counts(spark, odd_dir).agg(F.sum("count")).collect()[0][0]
    yearly = jobs.yearly_counts(spark, odd_dir).agg(F.sum("count")).collect()[0][0]
    totals = jobs.daily_totals(spark, odd_dir).agg(F.sum("count")).collect()[0][0]
    labels = jobs.sentiment_by_category(spark, odd_dir).agg(F.sum("count")).collect()[0][0]
    assert counts == monthly == yearly == totals == labels
