"""A live dashboard: the report over current article versions, kept up to date by the feeds.

Two tables of counts hold all that the report needs, and grow only by what a
batch changes: articles per category, day and sentiment label, and the word and pair
counts of their headlines. Only headlines that come or go are scored and split into words.
The report follows from sums over both tables, also while the feeds run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators import sentiment as snt
from tidings.operators import terms as trm
from tidings.plans.dashboard import report_from_counts
from tidings.streaming import current_counts as live

ARTICLES, FORMS = "articles", "forms"


def run_live_report(spark: SparkSession, root: str, articles: DataFrame, feeds: list[DataFrame], lexicon: DataFrame,
                    modifiers: DataFrame, stop_words: DataFrame) -> None:
    """Bring the counts in ``root`` up to date with ``feeds``, as ``current_counts.follow`` does."""

    def labelled(changed: DataFrame) -> DataFrame:
        scores = snt.score_headlines(changed.select("headline"), lexicon, modifiers)
        return live.summed(snt.attach_scores(changed, scores), "category", "publish_date", "sentiment_label")

    def forms(changed: DataFrame) -> DataFrame:
        return live.summed(trm.form_counts(changed, stop_words, ["step"]), "kind", "form", step=F.col("count") * F.col("step"))

    live.follow(spark, root, articles, feeds, list(live.FACTS), {ARTICLES: labelled, FORMS: forms})


def read_live_report(spark: SparkSession, root: str, grain: str = "daily") -> DataFrame:
    """The report of every category as of the last batch, with the columns of ``dashboard.published_report``."""
    counts = live.totals(spark, root, ARTICLES, "category", "publish_date", "sentiment_label")
    stats = trm.TermStats(live.totals(spark, root, FORMS, "kind", "form"))
    return report_from_counts(counts, stats.finished(stats.top_terms(200)), grain)
