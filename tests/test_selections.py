"""Per-request reports against brute-force selections of the same tables."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest

from plain_models import word_cloud
from tidings import jobs
from tidings.operators import terms
from tidings.sources import tables as tb


def _expected_selection(requests, counts):
    ranked = [c for c, _ in sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))]
    out = {}
    for r in requests:
        names = r["categories"]
        if names is None:
            chosen = ranked
        else:
            chosen = list(dict.fromkeys(n for n in names if n in counts))
        out[r["request_id"]] = chosen
    return out


@pytest.fixture(scope="module")
def world(spark, odd_dir):
    clean = [r.asDict() for r in jobs.clean_articles(spark, odd_dir).collect()]
    counts = Counter(r["category"] for r in clean if r["category"] is not None)
    requests = [r.asDict() for r in tb.report_requests(spark, odd_dir).collect()]
    return clean, counts, requests, _expected_selection(requests, counts)


def test_selected_categories(spark, odd_dir, world):
    _, _, _, expected = world
    got = defaultdict(list)
    for r in jobs.request_selected_categories(spark, odd_dir).collect():
        got[r["request_id"]].append((r["position"], r["category"]))
    want = {rid: list(enumerate(cs, 1)) for rid, cs in expected.items() if cs}
    assert {k: sorted(v) for k, v in got.items()} == want


def test_busiest_days_and_totals(spark, odd_dir, world):
    clean, _, _, expected = world
    got = defaultdict(list)
    for r in jobs.request_busiest_days(spark, odd_dir).collect():
        got[r["request_id"]].append((r["rank"], r["publish_date"], r["count"]))
    for rid, cats in expected.items():
        days = Counter(r["publish_date"] for r in clean if r["category"] in set(cats))
        top = sorted(days.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        assert sorted(got.get(rid, [])) == [(i + 1, d, n) for i, (d, n) in enumerate(top)]


def test_top_terms_per_request(spark, odd_dir, world):
    clean, _, _, expected = world
    stop = {r["word"] for r in tb.stop_words(spark, odd_dir).collect()}
    got = defaultdict(list)
    for r in jobs.request_top_terms(spark, odd_dir).collect():
        got[r["request_id"]].append((r["rank"], r["term"], r["count"]))
    for rid, cats in expected.items():
        heads = [r["headline"] for r in clean if r["category"] in set(cats)]
        want = [(a, b, c) for a, b, c, _ in word_cloud(heads, stop)[0]]
        assert sorted(got.get(rid, [])) == want, rid


def test_trend_follows_grain(spark, odd_dir, world):
    _, _, requests, expected = world
    trend = defaultdict(list)
    for r in jobs.request_trend(spark, odd_dir).collect():
        trend[r["request_id"]].append(r)
    grains = {r["request_id"]: r["grain"] for r in requests}
    for rid, rows in trend.items():
        if grains[rid] == "yearly":
            assert all(r["publish_date"].month == 12 and r["publish_date"].day == 31 for r in rows)
        assert {r["category"] for r in rows} <= set(expected[rid])
    for rid, cats in expected.items():
        if not cats or grains[rid] not in ("daily", "monthly", "yearly"):
            assert rid not in trend


def test_small_charts_of_each_request(spark, odd_dir):
    counts = {(r.request_id, r.rank): r for r in jobs.request_category_counts(spark, odd_dir).collect() if r["rank"] <= 5}
    preview = jobs.request_category_preview(spark, odd_dir).collect()
    assert {(r.request_id, r["rank"]): (r.category, r["count"]) for r in preview} == {
        k: (r.category, r["count"]) for k, r in counts.items()}
    assert all(r.short_label == (r.category if len(r.category) <= 8 else r.category[:8] + "..") for r in preview)

    bars = {}
    for r in jobs.request_sentiment_mix(spark, odd_dir).collect():
        bars.setdefault((r.request_id, r.sentiment_label), []).append((r.category, r["count"]))
    order = ["Positive", "Neutral", "Negative"]
    want = {(q, order.index(label) + 1, label, i + 1, *bar) for (q, label), own in bars.items()
            for i, bar in enumerate(sorted(own, key=lambda b: b[0].encode()))}
    assert {tuple(r) for r in jobs.request_label_slices(spark, odd_dir).collect()} == want

    full = {tuple(r) for r in jobs.request_top_terms(spark, odd_dir).collect() if r["rank"] <= 30}
    assert {tuple(r) for r in jobs.request_preview_terms(spark, odd_dir).collect()} == full


def _random_selections(spark):
    """Made-up counts of 12 categories with many rare pairs, and all selections of two and three of them."""
    random.seed(5)
    words = [f"word{chr(97 + i)}{'s' * (i % 3 == 0)}" for i in range(26)]
    heads = [(f"C{random.randrange(12)}", " ".join(random.choices(words, range(26, 0, -1), k=6))) for _ in range(1500)]
    heads += [("C3", "New York")] * 30 + [("C4", "new yorks")] * 9
    forms = terms.form_counts(spark.createDataFrame(heads, "category string, headline string"),
                              spark.createDataFrame([("the",)], "word string"), ["category"])
    chosen = [s for k in (2, 3) for s in itertools.combinations(range(12), k)]
    return forms, spark.createDataFrame([(i, f"C{c}") for i, s in enumerate(chosen) for c in s], "selection int, category string")
