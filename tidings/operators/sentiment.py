"""Rule-based headline sentiment and the sentiment reports.

The scorer is a lexicon-and-rules model in the style of Hutto and Gilbert's
VADER (ICWSM 2014), expressed as one Spark plan:

1. Split the headline on Unicode whitespace and drop one-character tokens.
   A token whose lower-case form is a lexicon entry (an emoticon such as
   ``(^_^)``) is kept whole; other tokens lose leading and trailing ASCII
   punctuation. Tokens are looked up in lower case.
2. A token scores its lexicon valence. Unknown words, booster and dampener
   words, and the ``kind`` of ``kind of`` score 0.
3. A scored all-caps word moves 0.733 away from zero, but only when some and
   not all tokens are in capitals.
4. Each of the three preceding tokens, nearest first, that is not itself a
   lexicon entry may shift the valence: a booster 0.293 away from zero, a
   dampener 0.293 towards it, an all-caps booster 0.733 further; the shift is
   scaled 1, 0.95, 0.9 by distance. Then a negator (a negator word, or any
   token containing ``n't``) multiplies the valence by -0.74.
5. Valences before the first contrast word (``but``) are halved and those
   after it multiplied by 1.5.
6. Sum. A non-zero sum moves away from zero by 0.292 per ``!`` (at most four)
   and by 0.18 per ``?`` when there are two or three, 0.96 when more.
7. ``compound = s / sqrt(s*s + 15)``, rounded half away from zero to four
   decimals; a headline with no scored token scores 0.0.

Every token uses its own position, so a repeated word gets its own context.

Plan: the score depends only on the headline text, so only distinct headlines
are scored. Each token takes its three predecessors and its successor along from
the headline's token array, so no window or sort is needed. The lexicon is looked
up first; only tokens with a valence go on to the lookups of their predecessors.
``distinct`` has partitioned the headlines by text, and the broadcast lookups keep
that, so the sum per headline needs no second shuffle. Contributions are summed
as DECIMAL so the rounded score cannot depend on the order of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.functions.labels import NEUTRAL, sentiment_label
from tidings.functions.text import is_all_caps, strip_edge_punct, whitespace_tokens
from tidings.operators.lookup import bounded_broadcast

# Rule constants of the scoring model (Hutto and Gilbert, 2014).
BOOST_STEP = 0.293          # booster / dampener shift
CAPS_STEP = 0.733           # all-caps emphasis
NEGATION_FACTOR = -0.74     # negator multiplier
DISTANCE_SCALE = (1.0, 0.95, 0.9)   # shift scale for predecessors 1, 2, 3 back
BEFORE_CONTRAST, AFTER_CONTRAST = 0.5, 1.5
EXCLAIM_STEP, EXCLAIM_MAX = 0.292, 4
QUESTION_STEP, QUESTION_SMALL_MAX, QUESTION_LARGE = 0.18, 3, 0.96
NORMALIZE_ALPHA = 15.0

_SUM_TYPE = "decimal(38,12)"


def vocabulary(lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """One row per key: its ``valence`` (or null) and rule ``role`` (or null).

    Lexicon tokens are keys exactly as stored. Tokens are looked up in lower
    case, so an entry holding capitals (an emoticon such as ``o_O``) can never
    be matched; that is the model's documented behaviour, kept on purpose.
    """
    lex = lexicon.select(F.col("token").alias("key"), F.col("valence").cast("double"))
    lex = lex.groupBy("key").agg(F.first("valence").alias("valence"))
    mods = modifiers.select(F.lower("word").alias("key"), "role")
    mods = mods.groupBy("key").agg(F.first("role").alias("role"))
    return lex.join(mods, "key", "full_outer")


def _count_char(text: Column, ch: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))


def score_headlines(headlines: DataFrame, lexicon: DataFrame, modifiers: DataFrame,
                    column: str = "headline") -> DataFrame:
    """Score a set of headlines: ``(headline, sentiment, sentiment_label)``.

    ``headlines`` may hold repeats and nulls; the result has one row per
    distinct non-null headline.
    """
    words = vocabulary(lexicon, modifiers)
    vocab = bounded_broadcast(words)
    # Two short lists that whole token arrays are compared with: lexicon entries
    # that stripping would change (emoticons), and the contrast words.
    whole = words.where(F.col("valence").isNotNull() & (strip_edge_punct("key") != F.col("key")))
    contrast = words.where(F.col("role") == "contrast")
    listed = lambda rows: rows.agg(F.collect_set("key")).scalar()

    heads = (headlines.select(F.col(column).alias("headline"))
             .where(F.col("headline").isNotNull())
             .distinct()
             .select("headline", F.filter(whitespace_tokens("headline"), lambda t: F.length(t) > 1).alias("raw"),
                     listed(whole).alias("whole"), listed(contrast).alias("contrast")))
    caps = F.size(F.filter("raw", is_all_caps))
    stripped = lambda t: F.when(F.array_contains("whole", F.lower(t)), t).otherwise(strip_edge_punct(t))
    heads = heads.select("headline", "contrast", ((caps > 0) & (caps < F.size("raw"))).alias("cap_diff"),
                         F.transform("raw", stripped).alias("words"))
    at = lambda i: F.get("words", i)
    in_context = lambda w, i: F.struct(w.alias("word"), at(i - 1).alias("w1"), at(i - 2).alias("w2"),
                                       at(i - 3).alias("w3"), at(i + 1).alias("next"))
    is_contrast = lambda w: F.array_contains("contrast", F.lower(w))
    tokens = (heads.select("headline", "cap_diff",
                           (F.array_position(F.transform("words", is_contrast), F.lit(True)) - 1).alias("contrast_pos"),
                           F.posexplode_outer(F.transform("words", in_context)).alias("pos", "t"))
              .select("headline", "cap_diff", "contrast_pos", "pos", "t.*")
              .withColumn("key", F.lower("word"))
              .join(vocab, "key", "left")
              # The first token stays in any case, for headlines without a scored one.
              .where(F.col("valence").isNotNull() | (F.coalesce("pos", F.lit(0)) == 0)))

    for i in (1, 2, 3):
        word, role = F.col(f"w{i}"), F.col("_role")
        known = vocab.select(F.col("key").alias("_key"), F.col("valence").alias("_valence"), F.col("role").alias("_role"))
        boost = (F.when(role == "booster", F.lit(BOOST_STEP))
                 .when(role == "dampener", F.lit(-BOOST_STEP))
                 .otherwise(F.lit(0.0)))
        negates = F.coalesce(role == "negator", F.lit(False)) | F.lower(word).contains("n't")
        context = F.when(word.isNotNull(), F.struct(
            F.col("_valence").isNotNull().alias("in_lexicon"), is_all_caps(word).alias("caps"),
            boost.alias("boost"), negates.alias("negates")))
        tokens = (tokens.join(known, F.lower(word) == F.col("_key"), "left")
                  .withColumn(f"p{i}", context).drop("_key", "_valence", "_role", f"w{i}"))

    scored = (F.col("valence").isNotNull()
              & ~F.coalesce(F.col("role").isin("booster", "dampener"), F.lit(False))
              & ~((F.col("key") == "kind") & F.coalesce(F.lower("next") == "of", F.lit(False))))

    # Each rule step reads the previous step's valence several times, so the
    # steps are staged as successive columns; nesting them as one expression
    # would grow exponentially and overflow generated code.
    tokens = tokens.withColumn("scored", scored).withColumn("v", F.col("valence"))
    v = F.col("v")
    tokens = tokens.withColumn("v", F.when(is_all_caps("word") & F.col("cap_diff"),
                                           F.when(v > 0, v + CAPS_STEP).otherwise(v - CAPS_STEP))
                               .otherwise(v))
    for name, scale in zip(("p1", "p2", "p3"), DISTANCE_SCALE):
        p = F.col(name)
        active = p.isNotNull() & ~p["in_lexicon"]
        shift = F.when(v < 0, -p["boost"]).otherwise(p["boost"])
        shift = shift + F.when((p["boost"] > 0) & p["caps"] & F.col("cap_diff"),
                               F.when(v > 0, F.lit(CAPS_STEP)).otherwise(F.lit(-CAPS_STEP))
                               ).otherwise(F.lit(0.0))
        tokens = tokens.withColumn("v", F.when(active, v + shift * F.lit(scale)).otherwise(v))
        tokens = tokens.withColumn("v", F.when(active & p["negates"], v * F.lit(NEGATION_FACTOR))
                                   .otherwise(v))

    cpos = F.col("contrast_pos")
    weight = (F.when(F.coalesce(cpos, F.lit(-1)) < 0, F.lit(1.0))
              .when(F.col("pos") < cpos, F.lit(BEFORE_CONTRAST))
              .when(F.col("pos") > cpos, F.lit(AFTER_CONTRAST))
              .otherwise(F.lit(1.0)))
    tokens = tokens.withColumn(
        "contribution",
        F.when(F.col("scored"), F.round(v * weight, 12)).otherwise(F.lit(0.0)).cast(_SUM_TYPE))

    sums = tokens.groupBy("headline").agg(F.sum("contribution").alias("s"))

    h = F.col("headline")
    bangs = F.least(_count_char(h, "!"), F.lit(EXCLAIM_MAX))
    questions = _count_char(h, "?")
    amp = (bangs * F.lit(EXCLAIM_STEP)
           + F.when(questions <= 1, F.lit(0.0))
           .when(questions <= QUESTION_SMALL_MAX, questions * F.lit(QUESTION_STEP))
           .otherwise(F.lit(QUESTION_LARGE)))
    s = F.col("s").cast("double")
    s = F.when(s > 0, s + amp).when(s < 0, s - amp).otherwise(F.lit(0.0))
    compound = F.round(s / F.sqrt(s * s + F.lit(NORMALIZE_ALPHA)), 4)
    return (sums.select("headline", compound.alias("sentiment"))
            .withColumn("sentiment_label", sentiment_label("sentiment")))


def headline_sentiment(articles: DataFrame, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """Score and label of every distinct non-null headline of the export."""
    return score_headlines(articles.select("headline"), lexicon, modifiers)


def attach_scores(rows: DataFrame, scores: DataFrame) -> DataFrame:
    """Left-join headline scores onto rows; a null or unscored headline gets 0.0, Neutral.

    A hot headline (a third of all rows, say) lands in one shuffle partition;
    adaptive execution splits such a partition of the row side for the join.
    """
    joined = rows.join(scores, "headline", "left")
    return (joined
            .withColumn("sentiment", F.coalesce("sentiment", F.lit(0.0)))
            .withColumn("sentiment_label", F.coalesce("sentiment_label", F.lit(NEUTRAL))))


def score_articles(clean: DataFrame, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """Every cleaned row with its headline's ``sentiment`` and ``sentiment_label``."""
    scores = score_headlines(clean.select("headline"), lexicon, modifiers)
    return attach_scores(clean, scores).select(
        "headline", "category", "publish_date", "sentiment", "sentiment_label")


def tally_scores(clean: DataFrame, lexicon: DataFrame, modifiers: DataFrame,
                 keys: list) -> DataFrame:
    """Scored row counts per ``keys`` without joining scores onto every row.

    Rows are first counted per (headline, keys) with a map-side partial
    aggregate, and only those counts are joined with the headline scores. For
    reports that only count or average, this shrinks the join input by the
    number of repeated (headline, key) rows.
    Result: ``keys..., sentiment, sentiment_label, n``.
    """
    pre = clean.groupBy("headline", *keys).agg(F.count(F.lit(1)).alias("n"))
    scores = score_headlines(pre.select("headline"), lexicon, modifiers)
    return attach_scores(pre, scores).select(*keys, "sentiment", "sentiment_label", "n")


def sentiment_by_category(clean: DataFrame, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """Dated articles per observed (category, sentiment_label); null categories excluded."""
    selected = clean.where(F.col("category").isNotNull())
    tallies = tally_scores(selected, lexicon, modifiers, ["category"])
    return (tallies.groupBy("category", "sentiment_label")
            .agg(F.sum("n").cast("bigint").alias("count")))


def sentiment_totals(by_category: DataFrame) -> DataFrame:
    """Label totals over the selected categories, with three-letter labels."""
    from tidings.functions.labels import short_label
    return (by_category.groupBy("sentiment_label")
            .agg(F.sum("count").cast("bigint").alias("count"))
            .select("sentiment_label", short_label("sentiment_label").alias("short_label"), "count"))


def label_slice(by_category: DataFrame, label: str = "Positive") -> DataFrame:
    """Per-category counts of one label: one bar series of the sentiment chart."""
    return by_category.where(F.col("sentiment_label") == label).select("category", "count")


def monthly_sentiment_mix(clean: DataFrame, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """Articles per (category, month end, sentiment_label), observed triples only."""
    selected = (clean.where(F.col("category").isNotNull())
                .withColumn("month", F.last_day("publish_date")))
    tallies = tally_scores(selected, lexicon, modifiers, ["category", "month"])
    return (tallies.groupBy("category", F.col("month").alias("publish_date"), "sentiment_label")
            .agg(F.sum("n").cast("bigint").alias("count")))


def monthly_mean_sentiment(clean: DataFrame, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """Mean headline sentiment and article count per (category, month end).

    Sums are taken as DECIMAL (scores have four decimals), so the mean is
    exact up to the final division whatever the row order.
    """
    selected = (clean.where(F.col("category").isNotNull())
                .withColumn("month", F.last_day("publish_date")))
    tallies = tally_scores(selected, lexicon, modifiers, ["category", "month"])
    weighted = F.col("sentiment").cast("decimal(10,4)") * F.col("n")
    agg = (tallies.groupBy("category", "month")
           .agg(F.sum("n").cast("bigint").alias("articles"), F.sum(weighted).alias("total")))
    return agg.select("category", F.col("month").alias("publish_date"), "articles",
                      (F.col("total").cast("double") / F.col("articles")).alias("mean_sentiment"))
