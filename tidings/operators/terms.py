"""Word statistics of headlines: the weighted terms of a word cloud.

Rules (the counting stages of a word-cloud generator):

1. Tokens are word runs (a Unicode letter, digit or underscore followed by
   letters, digits, underscores or ASCII apostrophes); a trailing ``'s`` is
   removed, then all-digit tokens are dropped.
2. Adjacent pairs are formed *before* stop words are removed and kept only if
   neither word is a stop word. Pairs never span two headlines.
3. Case variants merge; the display spelling is the most frequent one (ties:
   lowest in binary order).
4. A form ending in ``s`` but not ``ss`` merges into its singular only if the
   singular occurs in the same selection. Rules 3 and 4 apply to pairs too.
5. Pairs are scored with Dunning's log-likelihood ratio (Computational
   Linguistics 19(1), 1993) against the word counts; a pair scoring above the
   threshold becomes a term and its count is subtracted from both words (all
   scores use the counts before any subtraction). Terms whose count is no
   longer positive are dropped.
6. Keep the top ``k`` by count (ties by term); ``weight = count / max``.

Every function takes ``keys``: grouping columns whose groups are computed
independently (a category, a year, a request). With no keys the whole input
is one selection.

Plan: tokens are exploded where the headlines are read and immediately
aggregated per (keys, kind, form) with a map-side partial count, so only
vocabulary-sized partials are shuffled; a frequent word or a hot group is
combined before the shuffle. Everything after that (case and plural merges,
pair scoring, subtraction, top-k) works on vocabulary-sized tables. Steps 3-5
depend on the whole selection, so callers filter rows first; raw form counts
are additive across row subsets, which lets a selection of several groups be
summed from per-group form counts before the merges are applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.functions.text import word_tokens
from tidings.operators.lookup import bounded_broadcast
from tidings.session import stored

COLLOCATION_THRESHOLD = 30.0
LOG_FLOOR = 1e-10
UNIGRAM, PAIR = "w", "p"
_ONE_GROUP = "_selection"


def _stop_table(stop_words: DataFrame) -> DataFrame:
    return bounded_broadcast(stop_words.select(F.lower("word").alias("stop")).distinct())


def token_rows(rows: DataFrame, stop_words: DataFrame, keys: list | None = None,
               text_col: str = "headline") -> DataFrame:
    """One row per token occurrence: ``keys..., token, next, is_stop, next_stop``.

    ``next`` is the following token of the same headline (null for the last).
    Pairs are zipped inside each headline's array before the explode, so a
    long headline is not copied once per token.
    """
    keys = keys or []
    toks = F.col("_t")
    pairs = F.arrays_zip(toks.alias("token"), F.slice(toks, 2, F.greatest(F.size(toks), F.lit(1))).alias("next"))
    # explode_outer: a plain explode makes Catalyst infer a non-empty-array
    # filter that inlines the tokenizer a second time.
    exploded = (rows.select(*keys, word_tokens(text_col).alias("_t"))
                .select(*keys, F.explode_outer(pairs).alias("t")).where(F.col("t").isNotNull())
                .select(*keys, F.col("t.token").alias("token"), F.col("t.next").alias("next")))
    stop = _stop_table(stop_words)
    s1 = stop.select(F.col("stop").alias("s1"))
    s2 = stop.select(F.col("stop").alias("s2"))
    flagged = (exploded
               .join(s1, F.lower(exploded["token"]) == s1["s1"], "left")
               .join(s2, F.lower(exploded["next"]) == s2["s2"], "left"))
    return flagged.select(*keys, "token", "next",
                          F.col("s1").isNotNull().alias("is_stop"),
                          F.col("s2").isNotNull().alias("next_stop"))


def form_counts(rows: DataFrame, stop_words: DataFrame, keys: list | None = None,
                text_col: str = "headline") -> DataFrame:
    """Raw counts of non-stop words and of allowed pairs: ``keys..., kind, form, count``.

    ``kind`` is ``w`` for a word and ``p`` for a pair (two tokens joined by one
    space). These counts are additive over any split of the rows.
    """
    keys = keys or []
    t = token_rows(rows, stop_words, keys, text_col)
    word = F.when(~F.col("is_stop"), F.struct(F.lit(UNIGRAM).alias("kind"), F.col("token").alias("form")))
    pair = F.when(F.col("next").isNotNull() & ~F.col("is_stop") & ~F.col("next_stop"),
                  F.struct(F.lit(PAIR).alias("kind"), F.concat_ws(" ", "token", "next").alias("form")))
    forms = t.select(*keys, F.explode(F.filter(F.array(word, pair), lambda x: x.isNotNull())).alias("f"))
    return (forms.groupBy(*keys, F.col("f.kind").alias("kind"), F.col("f.form").alias("form"))
            .agg(F.count(F.lit(1)).alias("count")))


def headline_tokens(rows: DataFrame, keys: list | None = None, text_col: str = "headline") -> DataFrame:
    """Occurrences of every token (stop words included): ``keys..., token, count``."""
    keys = keys or []
    return (rows.select(*keys, F.explode(word_tokens(text_col)).alias("token"))
            .groupBy(*keys, "token").agg(F.count(F.lit(1)).alias("count")))


def content_tokens(token_counts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Token counts without stop words (compared in lower case)."""
    stop = _stop_table(stop_words)
    return token_counts.join(stop, F.lower(token_counts["token"]) == stop["stop"], "left_anti")


def stem_of(form: Column) -> Column:
    """The merge key of a form: its lower case, minus a plural ``s``."""
    lc = F.lower(form)
    return F.when(lc.endswith("s") & ~lc.endswith("ss"),
                  F.substring(lc, F.lit(1), F.length(lc) - 1)).otherwise(lc)


def merge_forms(counts: DataFrame, keys: list | None = None) -> DataFrame:
    """Apply the case and plural merges to ``(keys..., form, count)``.

    Returns ``keys..., stem, term, count``: one row per merged term.

    A plural and its singular share a *stem* (the lower-case form without a
    final ``s``, unless it ends in ``ss``), and every form of a stem merges
    into the same term: the singular when it occurs, else the plural. So a
    term is exactly one (keys, stem) group. The three steps below (does the
    singular occur; per-spelling totals; best spelling and total) all run on
    one hash partitioning by (keys, stem): a single shuffle. ``counts`` may
    hold several rows per form (partial counts); they are summed here.
    """
    keys = keys or []
    lc = F.lower("form")
    base = counts.select(*keys, "form", "count", lc.alias("lc"), stem_of(F.col("form")).alias("stem"))
    by_stem = Window.partitionBy(*keys, "stem")
    base = base.withColumn("has_singular", F.max((F.col("lc") == F.col("stem")).cast("int")).over(by_stem))
    merged = (F.col("lc") != F.col("stem")) & (F.col("has_singular") == 1)
    spelled = base.select(
        *keys, "stem", "count", "has_singular",
        F.when(merged, F.substring("form", F.lit(1), F.length("form") - 1))
        .otherwise(F.col("form")).alias("spelling"))
    per_spelling = (spelled.groupBy(*keys, "stem", "spelling")
                    .agg(F.sum("count").alias("n")))
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("spelling").alias("s")))
    return (per_spelling.groupBy(*keys, "stem")
            .agg(best["s"].alias("term"), F.sum("n").cast("bigint").alias("count")))


def _ll(k: Column, n: Column, x: Column) -> Column:
    return (F.log(F.greatest(x, F.lit(LOG_FLOOR))) * k
            + F.log(F.greatest(F.lit(1.0) - x, F.lit(LOG_FLOOR))) * (n - k))


def likelihood_score(c12: Column, c1: Column, c2: Column, n: Column) -> Column:
    """Dunning log-likelihood ratio of a pair; 0 when either word count reaches N."""
    c12, c1, c2, n = (c.cast("double") for c in (c12, c1, c2, n))
    p = c2 / n
    p1 = c12 / c1
    p2 = F.try_divide(c2 - c12, n - c1)
    s = (_ll(c12, c1, p) + _ll(c2 - c12, n - c1, p)
         - _ll(c12, c1, p1) - _ll(c2 - c12, n - c1, p2))
    return F.when((n <= c1) | (n <= c2), F.lit(0.0)).otherwise(F.lit(-2.0) * s)


def _materialize(df: DataFrame) -> DataFrame:
    """Cache ``df`` (memory, spilling to disk) and compute it once.

    The cached blocks keep the plan's hash partitioning by (group, stem), so
    the later joins on (group, stem) do not shuffle this side again; files
    read back would lose it. A lost executor recomputes only its blocks.
    """
    cached = df.persist()
    cached.count()
    return cached


def frequent_words(word_terms: DataFrame, keys: list, threshold: float) -> DataFrame:
    """Words (``keys..., stem, frequent``) so frequent that a pair of them can score for being rare.

    With ``s`` the top word's share of the ``n`` words, such a pair's expected
    count is over ``threshold (1 - s)^2 / 2``, so each of its words occurs over ``threshold (1 - s)^2 / (2 s)`` times.
    A pair that overlaps itself ("no no no") can break that rule only if its words make up all of the group,
    hence the second bound.
    """
    totals = word_terms.groupBy(*keys).agg(F.sum("count").alias("n_words"), F.max("count").alias("most"))
    share = F.col("most") / F.col("n_words")
    least = F.least(0.999 * threshold * (1 - share) ** 2 / (2 * share), F.col("n_words") - F.col("most"))
    return (word_terms.join(bounded_broadcast(totals), keys).where(F.col("count") >= least)
            .select(*keys, "stem", F.lit(True).alias("frequent")))


class TermStats:
    """All word statistics of one selection (or one selection per key group).

    Built from raw form counts (``keys..., kind, form, count``; several rows per
    form are allowed). The merged words and pairs are computed once and cached, because
    every statistic reads them. ``finished()`` stores a result and frees that cache.
    """

    def __init__(self, forms: DataFrame, keys: list | None = None,
                 threshold: float = COLLOCATION_THRESHOLD):
        self.keys = keys or []
        # With no grouping keys the whole input is one group; a constant key
        # keeps every step an equi-join on the group.
        if not self.keys:
            forms = forms.withColumn(_ONE_GROUP, F.lit(0))
        k = self._k = self.keys or [_ONE_GROUP]
        # Words and pairs come from one pass over the rows: keep the form
        # counts while both merged tables are written, then release them.
        self.threshold = threshold
        forms = forms.persist()
        words = forms.where(F.col("kind") == UNIGRAM).select(*k, "form", "count")
        self.word_terms = _materialize(merge_forms(words, k))
        self.pair_terms = _materialize(merge_forms(forms.where(F.col("kind") == PAIR).select(*k, "form", "count"), k))
        forms.unpersist()

    def release(self) -> None:
        """Drop the cached words and pairs (results read afterwards recompute them)."""
        self.word_terms.unpersist()
        self.pair_terms.unpersist()

    def finished(self, result: DataFrame) -> DataFrame:
        """``result``, which was built from these statistics, as a stored table; frees the cache."""
        out = stored(result, "terms")
        self.release()
        return out

    def _with_total(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` with ``n_words``, the words in their group, and ``most``, the count of its top word."""
        totals = self.word_terms.groupBy(*self._k).agg(F.sum("count").alias("n_words"), F.max("count").alias("most"))
        return pairs.join(bounded_broadcast(totals), self._k)

    def _public(self, df: DataFrame) -> DataFrame:
        return df if self.keys else df.drop(_ONE_GROUP)

    def term_counts(self) -> DataFrame:
        """Single-word terms with their merged counts (before collocation subtraction)."""
        return self._public(self.word_terms.select(*self._k, "term", "count"))

    def _scored_pairs(self) -> DataFrame:
        k = self._k
        parts = F.split(F.col("term"), " ", 2)
        pairs = self.pair_terms.select(*k, "term", F.col("count").alias("c12"),
                                       stem_of(parts[0]).alias("stem1"), stem_of(parts[1]).alias("stem2"))
        w1 = self.word_terms.select(*k, F.col("stem").alias("stem1"), F.col("count").alias("c1"))
        w2 = self.word_terms.select(*k, F.col("stem").alias("stem2"), F.col("count").alias("c2"))
        joined = self._possible(self._with_total(pairs)).join(w1, [*k, "stem1"]).join(w2, [*k, "stem2"])
        return joined.withColumn("score", likelihood_score(F.col("c12"), F.col("c1"), F.col("c2"),
                                                           F.col("n_words")))

    def _possible(self, pairs: DataFrame) -> DataFrame:
        """The pairs that can score above the threshold, whatever the counts of their words.

        A pair that occurs ``k`` times among ``n`` words, and more often than by chance, scores
        most if its words occur nowhere else: at most ``2 k (ln(n / k) + 1)``.
        One that is rarer than by chance scores at most twice its chi-square
        value, so both its words must be frequent, see ``frequent_words``.
        """
        frequent = bounded_broadcast(frequent_words(self.word_terms, self._k, self.threshold))
        flagged = lambda df, i: df.join(frequent.withColumnsRenamed({"stem": f"stem{i}", "frequent": f"frequent{i}"}),
                                        [*self._k, f"stem{i}"], "left")
        most = 2 * F.col("c12") * (F.log(F.col("n_words") / F.col("c12")) + 1)
        return flagged(flagged(pairs, 1), 2).where((most > 0.999 * self.threshold) | F.col("frequent1") & F.col("frequent2"))

    def collocations(self) -> DataFrame:
        """Pairs scoring above the threshold: ``keys..., term, count, score``."""
        sp = self._scored_pairs()
        return self._public(sp.where(F.col("score") > self.threshold)
                            .select(*self._k, "term", F.col("c12").alias("count"), "score"))

    def _terms(self) -> DataFrame:
        k = self._k
        hits = stored(self._scored_pairs().where(F.col("score") > self.threshold)
                      .select(*k, "term", "stem1", "stem2", "c12"), "word-pairs")
        debits = (hits.select(*k, F.explode(F.array("stem1", "stem2")).alias("stem"), "c12")
                  .groupBy(*k, "stem").agg(F.sum("c12").alias("debit")))
        words = (self.word_terms.join(debits, [*k, "stem"], "left")
                 .select(*k, "term", (F.col("count") - F.coalesce("debit", F.lit(0))).alias("count")))
        pairs = hits.select(*k, "term", F.col("c12").alias("count"))
        return words.unionByName(pairs).where(F.col("count") > 0)

    def terms(self) -> DataFrame:
        """Final terms after collocation subtraction: ``keys..., term, count``."""
        return self._public(self._terms())

    def top_terms(self, limit: int = 200) -> DataFrame:
        """Top ``limit`` terms per group with rank and weight relative to rank 1."""
        return rank_terms(self.terms(), self.keys, limit)


def rank_terms(terms: DataFrame, keys: list, limit: int, spread: int = 16) -> DataFrame:
    """Rank ``(keys..., term, count)`` by count desc, term asc; keep ``limit`` per group.

    Without keys it is a global top-k (partition-local top ``limit`` first).
    With keys the top-k runs in two phases: first within (group, hash bucket of
    the term), then within the group over at most ``spread * limit`` rows, so
    one group with a huge vocabulary is not sorted in a single task.
    """
    order = [F.desc("count"), F.asc("term")]
    if not keys:
        top = terms.orderBy(*order).limit(limit)
        w = Window.orderBy(*order)
        ranked = top.select(F.row_number().over(w).alias("rank"), "term", "count")
        first = F.first("count").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        return ranked.select("rank", "term", F.col("count").cast("bigint").alias("count"),
                             (F.col("count") / first).alias("weight"))
    bucket = F.pmod(F.xxhash64("term"), F.lit(spread))
    local = Window.partitionBy(*keys, bucket).orderBy(*order)
    pre = (terms.withColumn("_r", F.row_number().over(local))
           .where(F.col("_r") <= limit).drop("_r"))
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = pre.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= limit)
    top = F.max("count").over(Window.partitionBy(*keys))
    return ranked.select(*keys, "rank", "term", F.col("count").cast("bigint").alias("count"),
                         (F.col("count") / top).alias("weight"))


def term_stats(rows: DataFrame, stop_words: DataFrame, keys: list | None = None,
               text_col: str = "headline", threshold: float = COLLOCATION_THRESHOLD) -> TermStats:
    """Word statistics of ``rows`` (already filtered to the selection)."""
    return TermStats(form_counts(rows, stop_words, keys, text_col), keys, threshold)


def top_terms(rows: DataFrame, stop_words: DataFrame, limit: int = 200, keys: list | None = None) -> DataFrame:
    """The ``limit`` weighted terms of ``rows``, or of each of their groups by ``keys``."""
    stats = term_stats(rows, stop_words, keys)
    return stats.finished(stats.top_terms(limit))


def distinctive_terms(rows: DataFrame, stop_words: DataFrame, day_col: str = "publish_date",
                      limit: int = 30) -> DataFrame:
    """Words that are far more frequent in a month's headlines than in the others.

    Case variants and plurals are merged once over all rows, so a term has the
    same spelling in every month. A term's score is the log-likelihood ratio of
    its count inside and outside the month; only terms with a higher share
    inside qualify. Returns ``publish_date`` (last day of the month), ``rank``,
    ``term``, ``count`` and ``score`` for the ``limit`` best terms of each month.
    """
    forms = (form_counts(rows.withColumn("_month", F.last_day(day_col)), stop_words, ["_month"])
             .where(F.col("kind") == UNIGRAM))
    monthly = (forms.groupBy("_month", stem_of(F.col("form")).alias("stem"))
               .agg(F.sum("count").alias("a")))
    merged = merge_forms(forms.select("form", "count")).select("stem", "term", F.col("count").alias("everywhere"))
    in_month = monthly.groupBy("_month").agg(F.sum("a").alias("n"))
    total = in_month.agg(F.sum("n")).scalar()
    scored = (monthly.join(merged, "stem").join(bounded_broadcast(in_month), "_month")
              .withColumn("total", total)
              # In whole numbers a / n > b / m is a * total > everywhere * n.
              .where((F.col("n") < F.col("total"))
                     & (F.col("a") * F.col("total") > F.col("everywhere") * F.col("n")))
              .withColumn("score", likelihood_score(F.col("a"), F.col("n"), F.col("everywhere"), F.col("total"))))
    best = Window.partitionBy("_month").orderBy(F.desc("score"), F.asc("term"))
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= limit)
            .select(F.col("_month").alias("publish_date"), "rank", "term",
                    F.col("a").cast("bigint").alias("count"), "score"))
