"""Word statistics: hand-worked cases and a brute-force comparison."""

from __future__ import annotations

import calendar
from collections import Counter

import pytest

from plain_models import llr, merge, tokens, word_cloud
from tidings import jobs
from tidings.operators import terms as trm
from tidings.sources import tables as tb


@pytest.fixture(scope="module")
def stop(spark):
    return spark.createDataFrame([("the",), ("of",)], "word string")


def _stats(spark, stop, headlines):
    rows = spark.createDataFrame([(h,) for h in headlines], "headline string")
    return trm.term_stats(rows, stop)


def _terms(spark, stop, headlines):
    return {r["term"]: r["count"] for r in _stats(spark, stop, headlines).term_counts().collect()}


def test_tokens_and_merges(spark, stop):
    assert _terms(spark, stop, ["The Mayor's plan of 2020"]) == {"Mayor": 1, "plan": 1}
    assert _terms(spark, stop, ["Vote", "Vote", "vote"]) == {"Vote": 3}
    assert _terms(spark, stop, ["cat", "cats", "dogs", "boss", "bos"]) == \
        {"cat": 2, "dogs": 1, "boss": 1, "bos": 1}
    assert _terms(spark, stop, ["Café opens"]) == {"Café": 1, "opens": 1}
    assert _terms(spark, stop, ["the of"]) == {}


def test_pairs(spark, stop):
    assert _stats(spark, stop, ["bank of england"]).collocations().count() == 0
    assert _stats(spark, stop, ["new", "york"]).collocations().count() == 0
    many = ["new york"] * 10 + ["alpha"] * 80
    col = _stats(spark, stop, many).collocations().collect()
    assert len(col) == 1 and col[0]["term"] == "new york"
    assert col[0]["score"] == pytest.approx(65.02, abs=0.01)
    top = {r["term"]: (r["count"], r["weight"]) for r in _stats(spark, stop, many).top_terms().collect()}
    assert top == {"alpha": (80, 1.0), "new york": (10, 0.125)}
    few = ["new york"] * 2 + ["alpha"] * 96
    top = {r["term"]: r["count"] for r in _stats(spark, stop, few).top_terms().collect()}
    assert top == {"alpha": 96, "new": 2, "york": 2}
    assert _stats(spark, stop, ["the of"]).top_terms().count() == 0


@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_plain_model_on_tables(spark, small_dir, odd_dir, which):
    folder = small_dir if which == "small" else odd_dir
    stop = {r["word"] for r in tb.stop_words(spark, folder).collect()}
    heads = [r["headline"] for r in jobs.clean_articles(spark, folder)
             .where("category IS NOT NULL").select("headline").collect()]
    want, orig, colloc = word_cloud(heads, stop)
    got = [(r["rank"], r["term"], r["count"], r["weight"]) for r in jobs.top_terms(spark, folder).collect()]
    assert sorted(got) == [(a, b, c, pytest.approx(d)) for a, b, c, d in want]
    counts = {r["term"]: r["count"] for r in jobs.term_counts(spark, folder).collect()}
    assert counts == orig
    pairs = {r["term"]: (r["count"], r["score"]) for r in jobs.collocations(spark, folder).collect()}
    assert set(pairs) == set(colloc)
    for t, (c, s) in colloc.items():
        assert pairs[t][0] == c and pairs[t][1] == pytest.approx(s)


def test_grouped_terms_equal_per_group_runs(spark, tiny_dir):
    stop = {r["word"] for r in tb.stop_words(spark, tiny_dir).collect()}
    rows = jobs.clean_articles(spark, tiny_dir).where("category IS NOT NULL").collect()
    by_cat = {}
    for r in rows:
        by_cat.setdefault(r["category"], []).append(r["headline"])
    got = {}
    for r in jobs.top_terms_by_category(spark, tiny_dir).collect():
        got.setdefault(r["category"], []).append((r["rank"], r["term"], r["count"]))
    for c, heads in by_cat.items():
        want = [(a, b, n) for a, b, n, _ in word_cloud(heads, stop)[0]]
        assert sorted(got.get(c, [])) == want, c


def test_distinctive_terms_match_plain_counts(spark, tiny_dir):
    rows = jobs._selected(spark, tiny_dir).collect()
    stop = {r["word"] for r in tb.stop_words(spark, tiny_dir).collect()}
    found = [(r["publish_date"], w) for r in rows for w in tokens(r["headline"]) if w.lower() not in stop]
    _, standard = merge([w for _, w in found])
    name_of = lambda w: standard[w.lower()]
    month_end = lambda d: d.replace(day=calendar.monthrange(d.year, d.month)[1])
    inside = Counter((month_end(d), name_of(w)) for d, w in found)
    everywhere, size, total = Counter(name_of(w) for _, w in found), Counter(month_end(d) for d, _ in found), len(found)
    want = {}
    for month in size:
        scored = [(-llr(a, size[month], everywhere[t], total), t, a) for (m, t), a in inside.items()
                  if m == month and a * (total - size[month]) > (everywhere[t] - a) * size[month]]
        want[month] = sorted((round(s, 6), t, a) for s, t, a in scored)[:30]
    got = {}
    for r in sorted(jobs.monthly_distinctive_terms(spark, tiny_dir).collect(), key=lambda r: (r["publish_date"], r["rank"])):
        got.setdefault(r["publish_date"], []).append((round(-r["score"], 6), r["term"], r["count"]))
    assert got == {m: rows for m, rows in want.items() if rows}
