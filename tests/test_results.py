"""Named results against plain loops over the same articles."""

from __future__ import annotations

import calendar
from collections import Counter, defaultdict

import pytest

from plain_models import label, tokens, vader_like, word_cloud
from tidings import jobs
from tidings.sources import tables as tb


def _month_end(day):
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


def _got(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _counted(counter):
    return sorted(((*(k if isinstance(k, tuple) else (k,)), n) for k, n in counter.items()), key=repr)


@pytest.fixture(scope="module")
def scored(spark, odd_dir):
    """Dated articles with a category: category, day, headline, score."""
    words = {r["token"]: r["valence"] for r in tb.lexicon(spark, odd_dir).collect()}
    roles = {r["word"]: r["role"] for r in tb.modifiers(spark, odd_dir).collect()}
    rows = [r for r in jobs.clean_articles(spark, odd_dir).collect() if r["category"] is not None]
    return [(r["category"], r["publish_date"], r["headline"], vader_like(r["headline"] or "", words, roles)) for r in rows]


@pytest.fixture(scope="module")
def stop(spark, odd_dir):
    return {r["word"] for r in tb.stop_words(spark, odd_dir).collect()}


@pytest.fixture(scope="module")
def selected(spark, odd_dir):
    """The categories that each request selects."""
    chosen = defaultdict(set)
    for r in jobs.request_selected_categories(spark, odd_dir).collect():
        chosen[r["request_id"]].add(r["category"])
    return chosen


def test_monthly_sentiment(spark, odd_dir, scored):
    mix = Counter((c, _month_end(d), label(s)) for c, d, _, s in scored)
    assert _got(jobs.monthly_sentiment_mix(spark, odd_dir)) == _counted(mix)
    months = defaultdict(list)
    for c, d, _, s in scored:
        months[c, _month_end(d)].append(s)
    got = {(r["category"], r["publish_date"]): (r["articles"], r["mean_sentiment"])
           for r in jobs.monthly_mean_sentiment(spark, odd_dir).collect()}
    assert got == {k: (len(v), pytest.approx(sum(v) / len(v))) for k, v in months.items()}


@pytest.mark.parametrize("name", ["Positive", "Neutral", "Negative"])
def test_label_slice(spark, odd_dir, scored, name):
    want = Counter(c for c, _, _, s in scored if label(s) == name)
    assert _got(jobs.label_slice(spark, odd_dir, name)) == _counted(want)


def test_tokens(spark, odd_dir, scored, stop):
    words = Counter(w for _, _, h, _ in scored for w in tokens(h))
    assert _got(jobs.headline_tokens(spark, odd_dir)) == _counted(words)
    assert _got(jobs.content_tokens(spark, odd_dir)) == _counted({w: n for w, n in words.items() if w.lower() not in stop})


def test_first_headlines_and_their_terms(spark, odd_dir, scored, stop):
    first = sorted(((d, h is not None, h or "", c) for c, d, h, _ in scored))[:100]
    rows = [(i, d, h if known else None, c) for i, (d, known, h, c) in enumerate(first, 1)]
    assert sorted(tuple(r) for r in jobs.first_headlines(spark, odd_dir).collect()) == rows
    terms = sorted((r["rank"], r["term"], r["count"]) for r in jobs.preview_terms(spark, odd_dir).collect())
    assert terms == [t[:3] for t in word_cloud([r[2] for r in rows], stop, 30)[0]]


def test_terms_of_each_year(spark, odd_dir, scored, stop):
    got = defaultdict(list)
    for r in jobs.top_terms_by_year(spark, odd_dir).collect():
        got[r["year"]].append((r["rank"], r["term"], r["count"]))
    for year in {d.year for _, d, _, _ in scored}:
        heads = [h for _, d, h, _ in scored if d.year == year]
        assert sorted(got[year]) == [t[:3] for t in word_cloud(heads, stop)[0]]


def test_series_of_the_largest_category(spark, odd_dir, scored):
    sizes = Counter(c for c, *_ in scored)
    largest = min(sizes, key=lambda c: (-sizes[c], c))
    assert _got(jobs.category_series(spark, odd_dir)) == _counted(Counter(d for c, d, *_ in scored if c == largest))


def test_counts_of_published_and_current_articles(spark, odd_dir, scored):
    dated = jobs.clean_articles(spark, odd_dir).count()
    assert dict(_got(jobs.published_row_counts(spark, odd_dir))) == {
        "raw_news": dated, "sentiment_news": dated, "category_stats": len({c for c, *_ in scored})}
    current = [r for r in jobs.wire_upsert_articles(spark, odd_dir).collect() if r["publish_date"]]
    assert _got(jobs.current_daily_counts(spark, odd_dir)) == _counted(Counter((r["category"], r["publish_date"]) for r in current))


def test_requests(spark, odd_dir, scored, selected):
    sizes = Counter(c for c, *_ in scored)
    ranked = {(q, i, c, sizes[c]) for q, cs in selected.items()
              for i, c in enumerate(sorted(cs, key=lambda c: (-sizes[c], c)), 1)}
    assert {tuple(r) for r in jobs.request_category_counts(spark, odd_dir).collect()} == ranked
    labels = Counter((c, label(s)) for c, _, _, s in scored)
    mix = Counter({(q, c, name): n for q, cs in selected.items() for (c, name), n in labels.items() if c in cs})
    assert _got(jobs.request_sentiment_mix(spark, odd_dir)) == _counted(mix)
    totals = Counter()
    for (q, _, name), n in mix.items():
        totals[q, name, name[:3]] += n
    assert _got(jobs.request_sentiment_totals(spark, odd_dir)) == _counted(totals)


def test_preview_series_is_the_trend_of_the_first_category(spark, odd_dir):
    first = {r["request_id"]: r["category"] for r in jobs.request_selected_categories(spark, odd_dir).collect()
             if r["position"] == 1}
    trend = [r.asDict() for r in jobs.request_trend(spark, odd_dir).collect()]
    want = {(r["request_id"], r["publish_date"], r["count"]) for r in trend if r["category"] == first[r["request_id"]]}
    got = {(r["request_id"], r["publish_date"], r["count"]) for r in jobs.request_preview_series(spark, odd_dir).collect()}
    assert got == want and got
