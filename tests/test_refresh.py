"""Publishing jobs: full refresh, incremental refresh, ad hoc SQL."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tidings import jobs
from tidings.operators import wire
from tidings.plans import incremental as inc
from tidings.sources import tables as tb
from tidings.sources.jsonl import read_articles_jsonl, write_articles_jsonl
from tidings.sources.sinks import ParquetTarget


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_jsonl_round_trip(spark, tiny_dir):
    path = tempfile.mkdtemp(prefix="jsonl-") + "/export"
    src = tb.articles(spark, tiny_dir)
    write_articles_jsonl(src, path)
    assert _rows(read_articles_jsonl(spark, path)) == _rows(src)


def test_incremental_rerun_and_restart(spark, odd_dir):
    target = ParquetTarget(tempfile.mkdtemp(prefix="incr-"))
    lex, mods = jobs._words(spark, odd_dir)
    arts = tb.articles(spark, odd_dir)
    recs = wire.kept_records(tb.wire_lines(spark, odd_dir))
    # The archive alone first, then the wire corrections arrive.
    first = inc.refresh(spark, arts, recs.where(F.lit(False)), lex, mods, target)
    assert first.updated > 0
    second = inc.refresh(spark, arts, recs, lex, mods, target)
    assert second.updated > 0
    snap = _rows(second.articles)
    third = inc.refresh(spark, arts, recs, lex, mods, target)
    assert third.updated == 0 and third.removed == 0
    assert _rows(third.articles) == snap
    assert snap == _rows(inc.current_scored(arts, recs, lex, mods))
    assert _rows(third.category_stats) == _rows(jobs.current_category_counts(spark, odd_dir))
    ids = second.articles.select("article_id")
    assert ids.count() == ids.distinct().count()


def test_refresh_writes_only_changed_articles(spark, odd_dir, tmp_path):
    target, (lex, mods) = ParquetTarget(str(tmp_path)), jobs._words(spark, odd_dir)
    arts, recs = tb.articles(spark, odd_dir), wire.kept_records(tb.wire_lines(spark, odd_dir))
    releases = inc.article_releases(target)
    inc.refresh(spark, arts, recs, lex, mods, target)
    before = _rows(releases.read(spark, "sentiment_news"))
    ids = [r[0] for r in releases.read(spark, "sentiment_news").select("article_id").orderBy("article_id").limit(2).collect()]
    # Made-up corrections: one article gets a new headline, another loses its date.
    new = spark.createDataFrame([(2 ** 62, ids[0], "Made up good news", "TEST", "2022-01-05"), (2 ** 62 + 1, ids[1], "x", "TEST", None)],
                                "line_id bigint, article_id bigint, headline string, category string, day string")
    more = recs.unionByName(new.withColumn("publish_date", F.to_date("day")).drop("day"), allowMissingColumns=True)
    result = inc.refresh(spark, arts, more, lex, mods, target)
    assert (result.updated, result.removed) == (1, 1)
    last = releases.folders(spark)[2]
    assert spark.read.parquet(last["sentiment_news"][-1]).count() == 2 and len(last["sentiment_news"]) == 2
    assert _rows(result.articles) == _rows(inc.current_scored(arts, more, lex, mods))
    assert sum(r["count"] for r in result.category_stats.collect()) == result.articles.where("category is not null").count()
    assert _rows(releases.read(spark, "sentiment_news", 1)) == before
    # Other word scores reach every article.
    louder = lex.withColumn("valence", F.col("valence") / 2)
    assert _rows(inc.refresh(spark, arts, more, louder, mods, target).articles) == _rows(inc.current_scored(arts, more, louder, mods))


def test_unfinished_version_is_not_read(spark, tmp_path):
    target = ParquetTarget(str(tmp_path))
    assert not target.exists(spark, "t")
    target.publish(spark.range(3), "t")
    unfinished = tmp_path / "t" / "version-000000002"
    unfinished.mkdir()
    (unfinished / "part-0.parquet").write_bytes(b"made up: half a file")
    assert target.exists(spark, "t") and target.read(spark, "t").count() == 3
    target.publish(spark.range(5), "t")
    assert target.read(spark, "t").count() == 5


@pytest.mark.parametrize("grain", ["daily", "monthly"])
def test_published_report_equals_the_single_results(spark, tiny_dir, grain):
    got = {}
    for r in jobs.published_report(spark, tiny_dir, grain=grain).collect():
        got.setdefault(r["section"], set()).add(tuple(r)[1:])
    pick = lambda df, *cols: {tuple(r[c] for c in cols) for r in df.collect()}
    cols = lambda section, *at: {tuple(row[i] for i in at) for row in got[section]}
    counts = jobs.category_counts(spark, tiny_dir)
    trend = jobs.daily_counts(spark, tiny_dir).where("category is not null") if grain == "daily" else jobs.monthly_counts(spark, tiny_dir)
    assert cols("category", 1, 5) == pick(counts, "category", "count")
    assert cols("trend", 1, 2, 5) == pick(trend, "category", "publish_date", "count")
    assert cols("sentiment", 1, 3, 5) == pick(jobs.sentiment_by_category(spark, tiny_dir), "category", "sentiment_label", "count")
    assert cols("day", 0, 2, 5) == pick(jobs.busiest_days(spark, tiny_dir), "rank", "publish_date", "count")
    assert cols("term", 0, 4, 5, 6) == pick(jobs.top_terms(spark, tiny_dir), "rank", "term", "count", "weight")
    assert jobs.published_report(spark, tiny_dir, names=[]).count() == 0
