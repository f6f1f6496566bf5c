"""A whole dashboard run for one selection, against brute-force models of its rows."""

from __future__ import annotations

from collections import Counter

from plain_models import word_cloud
from tidings import jobs
from tidings.plans import dashboard
from tidings.sources import tables as tb


def _selection(spark, folder, k=3):
    top = jobs.top_categories(spark, folder).orderBy("rank").limit(k).collect()
    # A name that is not an option and a repeat are part of the selection on purpose.
    return [r["category"] for r in top] + ["NO SUCH CATEGORY", top[0]["category"]]


def test_report_for_a_selection(spark, odd_dir):
    names = _selection(spark, odd_dir)
    clean = jobs._clean(spark, odd_dir)
    lex, mods = jobs._words(spark, odd_dir)
    stop = tb.stop_words(spark, odd_dir)
    rep = dashboard.report(clean, lex, mods, stop, names, "monthly")

    rows = [r for r in clean.collect() if r["category"] in set(names)]
    counts = Counter(r["category"] for r in rows)
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    assert [(r["rank"], r["category"], r["count"]) for r in rep.category_counts.orderBy("rank").collect()] \
        == [(i + 1, c, n) for i, (c, n) in enumerate(ranked)]

    per_day = Counter(r["publish_date"] for r in rows)
    busiest = sorted(per_day.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert [(r["publish_date"], r["count"]) for r in rep.busiest_days.orderBy("rank").collect()] == busiest

    first = names[0]
    months = Counter(r["publish_date"].replace(day=1) for r in rows if r["category"] == first)
    series = {r["publish_date"].replace(day=1): r["count"] for r in rep.preview_series.collect()}
    assert {m: n for m, n in series.items() if n} == dict(months)
    assert sum(series.values()) == counts[first]

    stop_set = {r["word"].lower() for r in stop.collect()}
    want, _, _ = word_cloud([r["headline"] for r in rows], stop_set, 200)
    got = [(r["rank"], r["term"], r["count"]) for r in rep.top_terms.orderBy("rank").collect()]
    assert got == [(i, t, c) for i, t, c, _ in want]

    totals = {r["sentiment_label"]: r["count"] for r in rep.sentiment_totals.collect()}
    assert sum(totals.values()) == len(rows)
    long = dashboard.long_form(rep)
    assert long.where("result = 'top_terms'").count() == len(want)


def test_report_of_nothing_is_empty(spark, tiny_dir):
    clean = jobs._clean(spark, tiny_dir)
    lex, mods = jobs._words(spark, tiny_dir)
    rep = dashboard.report(clean, lex, mods, tb.stop_words(spark, tiny_dir), [], "daily")
    for name, df in rep.as_dict().items():
        assert df.isEmpty(), name
