"""Suggested categories against the formula worked out in plain Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tidings import jobs
from tidings.functions.text import word_tokens
from tidings.operators import suggestions
from tidings.sources import tables as tb


def test_suggestions_match_the_formula(spark, odd_dir):
    stop = {r["word"].lower() for r in tb.stop_words(spark, odd_dir).collect()}
    rows = jobs._clean(spark, odd_dir).where("headline is not null").select("headline", "category", word_tokens("headline").alias("t")).collect()
    words = {r["headline"]: [w.lower() for w in r["t"] or [] if w.lower() not in stop] for r in rows}
    articles, counts = Counter(), defaultdict(Counter)
    for r in rows:
        if r["category"] is not None:
            articles[r["category"]] += 1
            counts[r["category"]].update(words[r["headline"]])
    known = set().union(*counts.values())
    wanted = Counter(r["headline"] for r in rows if r["category"] is None)
    got = {r["headline"]: r for r in jobs.suggested_categories(spark, odd_dir).collect()}
    assert got.keys() == wanted.keys() and len(got) > 5
    for headline, n in wanted.items():
        score = {c: math.log(a / sum(articles.values())) + sum(
            math.log((counts[c][w] + 1) / (sum(counts[c].values()) + len(known))) for w in words[headline] if w in known)
            for c, a in articles.items()}
        best = min(score, key=lambda c: (-round(score[c], 9), c.encode()))
        r = got[headline]
        assert (r["articles"], r["category"]) == (n, best)
        assert math.isclose(r["probability"], 1 / sum(math.exp(s - score[best]) for s in score.values()), rel_tol=1e-9)


def test_hit_rate_and_nothing_known(spark):
    # Made-up headlines whose words tell their category.
    rows = [(f"{w} {i}x", c) for i in range(60) for w, c in (("goal match", "SPORT"), ("vote law", "STATE"))]
    known = spark.createDataFrame([*rows, (None, "SPORT"), ("goal", None)], "headline string, category string")
    stop = spark.createDataFrame([("the",)], "word string")
    r = suggestions.hit_rate(known, stop).first()
    assert r["hit_rate"] == 1 and 0 < r["articles"] == r["hits"] < 60
    assert suggestions.suggest_categories(known.select("headline").dropna(), known.where(F.lit(False)), stop).count() == 0
