"""Approximate summaries stay inside their stated error bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from plain_models import tokens
from tidings import jobs
from tidings.sources import tables as tb


def test_distinct_headlines_within_five_percent(spark, small_dir):
    rows = jobs.clean_articles(spark, small_dir).where("category IS NOT NULL AND headline IS NOT NULL").collect()
    heads, n = defaultdict(set), Counter()
    for r in rows:
        heads[r["category"]].add(r["headline"])
        n[r["category"]] += 1
    for r in jobs.approx_distinct_headlines(spark, small_dir).collect():
        assert r["row_count"] == n[r["category"]]
        assert abs(r["distinct_headlines"] - len(heads[r["category"]])) <= 0.05 * len(heads[r["category"]])


def test_quantiles_rank_error(spark, small_dir):
    values = defaultdict(list)
    for r in jobs.scored_articles(spark, small_dir).where("category IS NOT NULL").collect():
        values[r["category"]].append(r["sentiment"])
    for r in jobs.approx_sentiment_quantiles(spark, small_dir).collect():
        vs = sorted(values[r["category"]])
        n = len(vs)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            rank, slack = math.ceil(q * n), math.ceil(0.01 * n)
            allowed = {vs[i - 1] for i in range(max(1, rank - slack), min(n, rank + slack) + 1)}
            assert got in allowed


def test_frequent_tokens_guarantee(spark, small_dir):
    stop = {r["word"] for r in tb.stop_words(spark, small_dir).collect()}
    heads = [r["headline"] for r in jobs.clean_articles(spark, small_dir).where("category IS NOT NULL").collect()]
    counts = Counter(w.lower() for h in heads for w in tokens(h) if w.lower() not in stop)
    total = sum(counts.values())
    got = {r["token"]: r["est_count"] for r in jobs.approx_frequent_tokens(spark, small_dir).collect()}
    e, t = 0.0001, 0.001
    assert all(tok in got for tok, c in counts.items() if c >= t * total)
    assert all(counts[tok] >= (t - e) * total for tok in got)
    assert all(abs(got[tok] - counts[tok]) <= e * total for tok in got)
