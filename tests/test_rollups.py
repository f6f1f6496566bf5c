"""Reports as of any day, for any period and for all requests, against plain counts of the same rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from tidings import jobs
from tidings.operators import cleaning, terms
from tidings.plans import rollups
from tidings.sources import tables as tb


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_terms_of_any_period_equal_those_of_its_headlines(spark, odd_dir):
    rollup = jobs.term_rollup(spark, odd_dir)
    assert _rows(rollup.where("not contains(form, ' ')").groupBy("form").sum("count")) == _rows(jobs.content_tokens(spark, odd_dir))
    top = [r["category"] for r in jobs.top_categories(spark, odd_dir).collect()][:2]
    rows = jobs._selected(spark, odd_dir).where("publish_date between '2016-02-01' and '2017-06-30'").where(
        f"category in ('{top[0]}', '{top[1]}')")
    want = terms.top_terms(rows, tb.stop_words(spark, odd_dir))
    assert _rows(rollups.terms_of(rollup, top, dt.date(2016, 2, 10), dt.date(2017, 6, 1))) == _rows(want)
    assert _rows(rollups.terms_of(rollup)) == _rows(jobs.top_terms(spark, odd_dir))


@pytest.mark.parametrize("threshold", [5.0, 30.0])
def test_pairs_that_cannot_score_are_the_only_ones_left_out(spark, small_dir, monkeypatch, threshold):
    # The made-up rows hold pairs rarer than by chance and a word next to itself.
    more = ["no no no yes"] * 40 + ["alpha x", "beta y"] * 300 + ["alpha beta"] + ["no no"] * 5
    made_up = spark.createDataFrame([("TEST", dt.date(2020, 1, 1), h) for h in more], "category string, publish_date date, headline string")
    clean = cleaning.clean_articles(tb.articles(spark, small_dir)).select("category", "publish_date", "headline")
    for rows in (made_up, clean.unionByName(made_up)):
        stats = terms.term_stats(rows, tb.stop_words(spark, small_dir), threshold=threshold)
        pruned = _rows(stats.collocations().drop("score"))
        with monkeypatch.context() as patch:
            patch.setattr(terms.TermStats, "_possible", lambda self, pairs: pairs)
            assert pruned == _rows(stats.collocations().drop("score")) and pruned
        stats.release()


def test_term_results_leave_nothing_cached(spark, tiny_dir):
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    jobs.top_terms(spark, tiny_dir).count()
    jobs.request_top_terms(spark, tiny_dir).count()
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == before


def test_rolling_year_within_its_bounds(spark, odd_dir):
    rows = defaultdict(lambda: defaultdict(list))
    for r in jobs.scored_articles(spark, odd_dir).where("category is not null").collect():
        rows[r["category"]][r["publish_date"].year * 12 + r["publish_date"].month - 1].append((r["headline"], r["sentiment"]))
    found = {(r["category"], r["publish_date"].year * 12 + r["publish_date"].month - 1): r
             for r in jobs.approx_rolling_year(spark, odd_dir).collect()}
    for category, months in rows.items():
        for month in range(min(months), max(months) + 1):
            window = [x for m in range(month - 11, month + 1) for x in months.get(m, [])]
            r = found.pop((category, month), None)
            if not window:
                assert r is None
                continue
            assert r["n"] == len(window) and (r["publish_date"] + dt.timedelta(days=1)).day == 1
            distinct = len({h for h, _ in window if h is not None})
            assert abs(r["distinct_headlines"] - distinct) <= math.ceil(0.05 * distinct)
            values, slack = sorted(s for _, s in window), math.ceil(0.01 * len(window))
            for q, name in ((0.5, "p50"), (0.9, "p90")):
                at = math.ceil(q * len(values))
                assert r[name] in values[max(0, at - slack - 1):at + slack]
    assert not found


def test_request_reports_make_no_table_of_each_selections_pairs(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(terms, "TermStats", None)  # it holds all words and pairs of each group
    reports = jobs.request_reports(spark, tiny_dir)
    assert _rows(reports.where("section = 'term'").drop("section", "category", "publish_date", "sentiment_label")) == _rows(
        jobs.request_top_terms(spark, tiny_dir))
