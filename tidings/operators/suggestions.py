"""Suggesting a category for articles that have none, from the words of their headlines.

Naive Bayes with add-one smoothing: a category's score is its share of the known
articles times, for each word of the headline, the word's smoothed share of the
category's words. Words that no known article has say nothing and are skipped.

Plan: known headlines are counted per category and word with a map-side partial
aggregate. Each word becomes one row with its counts by category, at most as
many as there are categories, and joins the words of the headlines in question.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.operators.terms import token_rows


def _words(rows: DataFrame, stop_words: DataFrame, key: str) -> DataFrame:
    """How often each lower-case content word occurs under each ``key``."""
    return (token_rows(rows, stop_words, [key]).where(~F.col("is_stop"))
            .groupBy(key, F.lower("token").alias("word")).agg(F.count(F.lit(1)).alias("n")))


def suggest_categories(headlines: DataFrame, known: DataFrame, stop_words: DataFrame) -> DataFrame:
    """The likeliest category of each of ``headlines``, learned from ``known``.

    ``headlines`` has a column ``headline`` without repeats or nulls; ``known`` has ``headline`` and
    ``category``, and its rows without either are left out. Returns the columns of
    ``headlines``, ``category`` and ``probability``. Scores whose logarithms agree in nine decimals
    are equal; the first category by name wins. Without known articles there are no rows.
    """
    known = known.where("headline is not null and category is not null")
    counted = _words(known, stop_words, "category")
    totals = (known.groupBy("category").agg(F.count(F.lit(1)).alias("articles"))
              .join(counted.groupBy(F.col("category").alias("of")).agg(F.sum("n").alias("words")), F.col("category") == F.col("of"), "left"))
    # A row for each category, as one array.
    categories = totals.agg(F.collect_list(F.struct("category", "articles", F.coalesce("words", F.lit(0)).alias("words")))).scalar()
    rows = known.agg(F.count(F.lit(1))).scalar()
    by_word = counted.groupBy("word").agg(F.collect_list(F.struct("category", "n")).alias("counts"))
    distinct_words = counted.agg(F.count_distinct("word")).scalar()

    keyed = headlines.withColumn("key", F.unhex(F.sha2("headline", 256)))
    matched = _words(keyed, stop_words, "key").join(by_word, "word")
    gains = (matched.select("key", "n", F.explode("counts").alias("c"))
             .groupBy("key", "c.category").agg(F.sum(F.col("n") * F.log(F.col("c.n") + 1)).alias("gain"))
             .groupBy("key").agg(F.map_from_entries(F.collect_list(F.struct("category", "gain"))).alias("gains")))
    lengths = matched.groupBy("key").agg(F.sum("n").alias("size"))
    score = lambda c: (F.log(c["articles"] / F.col("known")) + F.coalesce(F.try_element_at("gains", c["category"]), F.lit(0.0))
                       - F.coalesce("size", F.lit(0)) * F.log(c["words"] + F.col("vocabulary")))
    scored = (keyed.join(gains, "key", "left").join(lengths, "key", "left")
              .withColumns({"categories": categories, "known": rows, "vocabulary": F.greatest(distinct_words, F.lit(1))})
              .where(F.size("categories") > 0)
              .withColumn("scores", F.transform("categories", lambda c: F.struct((-F.round(score(c), 9)).alias("rank"), c["category"].alias("category"),
                                                                                 score(c).alias("score"))))
              .withColumn("best", F.array_min("scores")))
    share = F.aggregate("scores", F.lit(0.0), lambda total, s: total + F.exp(s["score"] - F.col("best.score")))
    return scored.select(*headlines.columns, F.col("best.category").alias("category"), (1 / share).alias("probability"))


def hit_rate(known: DataFrame, stop_words: DataFrame, parts: int = 5) -> DataFrame:
    """How often the suggestion is right: one row with ``articles``, ``hits`` and ``hit_rate``.

    The articles of every ``parts``-th headline, by hash, are held back from learning and then judged.
    """
    known = known.where("headline is not null and category is not null").select("headline", "category")
    held_back = F.pmod(F.xxhash64("headline"), F.lit(parts)) == 0
    judged = known.where(held_back)
    found = suggest_categories(judged.select("headline").distinct(), known.where(~held_back), stop_words)
    hit = (F.col("category") == F.col("suggested")).cast("bigint")
    return (judged.join(found.select("headline", F.col("category").alias("suggested")), "headline")
            .agg(F.count(F.lit(1)).alias("articles"), F.sum(hit).alias("hits"), F.avg(hit).alias("hit_rate")))
