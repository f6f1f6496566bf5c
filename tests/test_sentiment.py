"""Headline sentiment: hand-worked rule cases and a brute-force comparison."""

from __future__ import annotations

import pytest

from plain_models import label, vader_like
from tidings import jobs
from tidings.operators import sentiment as snt
from tidings.sources import tables as tb

# Invented valences for the rule cases.
LEXICON = [("good", 2.0), ("great", 3.0), ("win", 2.5), ("wins", 2.5), ("bad", -2.5),
           ("awful", -2.0), ("(^_^)", 3.7), ("kind", 2.4)]
ROLES = [("very", "booster"), ("slightly", "dampener"), ("not", "negator"), ("but", "contrast")]

CASES = {
    "good news": 0.4588,
    "not good": -0.3570,
    "very bad day": -0.5849,
    "GREAT win!!": 0.8695,
    "GREAT WIN": 0.8176,
    "good but awful": -0.4588,
    "not very good": -0.4013,
    "good news??": 0.5204,
    "council meets!!!": 0.0,
    "": 0.0,
    "a": 0.0,
    "kind of bad": -0.5423,
    "(^_^) today": 0.6908,
}


@pytest.fixture(scope="module")
def words(spark):
    return (spark.createDataFrame(LEXICON, "token string, valence double"),
            spark.createDataFrame(ROLES, "word string, role string"))


def test_rule_cases(spark, words):
    heads = spark.createDataFrame([(h,) for h in CASES] + [(None,)], "headline string")
    out = {r["headline"]: (r["sentiment"], r["sentiment_label"])
           for r in snt.score_headlines(heads, *words).collect()}
    assert None not in out
    lex, roles = dict(LEXICON), dict(ROLES)
    for h, want in CASES.items():
        assert out[h][0] == pytest.approx(want, abs=1e-9), h
        assert out[h][0] == vader_like(h, lex, roles), h
        assert out[h][1] == label(want)


def test_labels_at_bounds(spark):
    from tidings.functions.labels import sentiment_label
    df = spark.createDataFrame([(0.05,), (-0.05,), (float("nan"),), (None,), (0.0501,), (-0.0501,)], "s double")
    assert [r[0] for r in df.select(sentiment_label("s")).collect()] == \
        ["Neutral", "Neutral", "Neutral", "Neutral", "Positive", "Negative"]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_plain_model_on_tables(spark, small_dir, odd_dir, which):
    folder = small_dir if which == "small" else odd_dir
    lex = {r["token"]: r["valence"] for r in tb.lexicon(spark, folder).collect()}
    roles = {r["word"]: r["role"] for r in tb.modifiers(spark, folder).collect()}
    got = {r["headline"]: (r["sentiment"], r["sentiment_label"])
           for r in jobs.headline_sentiment(spark, folder).collect()}
    heads = {r["headline"] for r in tb.articles(spark, folder).select("headline").collect()} - {None}
    assert set(got) == heads
    bad = [(h, got[h][0], vader_like(h, lex, roles)) for h in heads
           if got[h][0] != vader_like(h, lex, roles)]
    assert not bad[:5]


def test_scored_rows_keep_every_dated_row(spark, odd_dir):
    clean = jobs.clean_articles(spark, odd_dir)
    scored = jobs.scored_articles(spark, odd_dir)
    assert scored.count() == clean.count()
    nulls = scored.where("headline IS NULL").select("sentiment", "sentiment_label").distinct().collect()
    assert all(r["sentiment"] == 0.0 and r["sentiment_label"] == "Neutral" for r in nulls)
