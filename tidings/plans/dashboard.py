"""One dashboard run: every result for one category selection and time grain.

All results are lazy DataFrames derived from one loaded set of inputs: the
cleaned articles, the headline scores and the word lists. The selection is
applied to the rows first (a pushed-down ``IN`` filter), then each result is
its own small plan: ranking, trend, sentiment mix and totals, busiest days,
word-cloud terms and their previews.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.operators import categories as cat
from tidings.operators import selections as sel
from tidings.operators import sentiment as snt
from tidings.operators import terms as trm
from tidings.operators import trends as trd
from tidings.session import stored


@dataclass
class Report:
    category_counts: DataFrame
    category_preview: DataFrame
    trend: DataFrame
    preview_series: DataFrame
    sentiment_mix: DataFrame
    sentiment_totals: DataFrame
    busiest_days: DataFrame
    top_terms: DataFrame
    preview_terms: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return dict(self.__dict__)


@dataclass
class Inputs:
    """The three published inputs of the dashboard, loaded once per session."""
    category_stats: DataFrame   # category, count
    trend: DataFrame            # category, publish_date, count
    labels: DataFrame           # category, sentiment_label (one row per article)
    headlines: DataFrame        # category, headline (one row per article)


def load_inputs(spark, target, persist: bool = False) -> Inputs:
    """Load the dashboard inputs from the published tables of ``target``.

    With ``persist`` the three frames are kept in executor memory (spilling to
    disk) so that many selections reuse them; the caller unpersists them.
    """
    scored = target.read(spark, "sentiment_news")
    inputs = Inputs(
        category_stats=target.read(spark, "category_stats").select("category", "count"),
        trend=trd.daily_counts(scored.select("category", "publish_date")),
        labels=scored.select("category", "sentiment_label"),
        headlines=scored.select("category", "headline"))
    if persist:
        for df in (inputs.category_stats, inputs.trend, inputs.labels):
            df.persist()
    return inputs


def first_rows(rows: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` rows by publish day, headline (null first), category."""
    order = [F.asc("publish_date"), F.asc_nulls_first("headline"), F.asc_nulls_first("category")]
    return rows.orderBy(*order).limit(n)


def report(clean: DataFrame, lexicon: DataFrame, modifiers: DataFrame, stop_words: DataFrame,
           categories: list[str] | None = None, grain: str = "daily") -> Report:
    """All dashboard results for a selection (``None`` = every option)."""
    rows = cat.filter_categories(clean, categories)
    counts = cat.category_counts(rows)
    daily = trd.daily_counts(rows)
    if categories is None:
        first = cat.rank_categories(counts, 1).select("category")
        preview = trd.trend(daily.join(first, "category"), grain)
    else:
        names = [c for c in dict.fromkeys(categories)]
        preview = trd.category_series(daily, names[0] if names else None, grain)
    by_category = snt.sentiment_by_category(rows, lexicon, modifiers)
    return Report(
        category_counts=cat.rank_categories(counts, None),
        category_preview=cat.category_preview(counts, 5),
        trend=trd.trend(daily, grain),
        preview_series=preview.select("publish_date", "count"),
        sentiment_mix=by_category,
        sentiment_totals=snt.sentiment_totals(by_category),
        busiest_days=trd.busiest_days(trd.daily_totals(daily), 10),
        top_terms=trm.top_terms(rows, stop_words),
        preview_terms=trm.top_terms(first_rows(rows), stop_words, 30),
    )


def published_report(spark, target, stop_words: DataFrame, names: list[str] | None = None,
                     grain: str = "daily") -> DataFrame:
    """One selection's report from the published tables, without the export.

    ``names`` are categories (``None``: all of them). The scored articles are
    looked up once, so all sections describe the same state of the table.
    Returns one row per item of the sections ``category`` (ranking), ``trend``
    (at ``grain``), ``sentiment``, ``day`` (the ten busiest) and ``term`` (the
    200 weighted ones); columns that a section doesn't have are null.
    """
    rows = cat.filter_categories(target.read(spark, "sentiment_news"), names)
    counts = rows.groupBy("category", "publish_date", "sentiment_label").agg(F.count(F.lit(1)).alias("count"))
    return report_from_counts(counts, trm.top_terms(rows, stop_words), grain)


def report_from_counts(counts: DataFrame, terms: DataFrame, grain: str = "daily") -> DataFrame:
    """The report in one table, from articles per ``category, publish_date, sentiment_label`` and weighted terms."""
    added = lambda *groups: counts.groupBy(*groups).agg(F.sum("count").alias("count"))
    daily = added("category", "publish_date")
    return _long({
        "category": cat.rank_categories(added("category"), None),
        "trend": trd.trend(daily, grain),
        "sentiment": added("category", "sentiment_label"),
        "day": trd.busiest_days(trd.daily_totals(daily), 10),
        "term": terms,
    })


def _long(sections: dict[str, DataFrame], *keys: str) -> DataFrame:
    """All ``sections`` in one table; columns that a section doesn't have are null."""
    columns = {"rank": "int", "category": "string", "publish_date": "date", "sentiment_label": "string",
               "term": "string", "count": "bigint", "weight": "double"}
    parts = [df.select(*keys, F.lit(name).alias("section"),
                       *((F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in columns.items()))
             for name, df in sections.items()]
    return reduce(DataFrame.unionByName, parts)


def request_reports(spark, target, requests: DataFrame, stop_words: DataFrame) -> DataFrame:
    """The report of every logged selection, as ``published_report`` gives it, with its ``request_id``.

    The published articles are looked up once, and their counts by category, day
    and label are stored, so that all requests share one pass over the table and one state of it.
    Word statistics are computed once for each distinct selection.
    """
    inputs = load_inputs(spark, target)
    daily = stored(inputs.trend.where(F.col("category").isNotNull()), "daily")
    labels = stored(inputs.labels.where(F.col("category").isNotNull()).groupBy("category", "sentiment_label")
                    .agg(F.count(F.lit(1)).alias("count")), "labels")
    counts = daily.groupBy("category").agg(F.sum("count").alias("count"))
    selected = stored(sel.selected_categories(requests, counts), "selected")
    forms = trm.form_counts(inputs.headlines.where(F.col("category").isNotNull()), stop_words, ["category"])
    return _long({
        "category": sel.request_category_counts(selected, counts),
        "trend": sel.request_trend(requests, selected, daily),
        "sentiment": sel.request_sentiment_mix(selected, labels),
        "day": sel.request_busiest_days(selected, daily, 10),
        "term": sel.request_top_terms(selected, forms, 200),
    }, "request_id")


def report_summary(rep: Report) -> DataFrame:
    """One row per result: its name and row count (a compact run summary)."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
             .select(F.lit(name).alias("result"), "rows")
             for name, df in rep.as_dict().items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def long_form(rep: Report) -> DataFrame:
    """All results of a report in one table: ``result, rank, item, detail, count, weight``.

    ``item`` is the category, label, day or term a row is about; ``detail``
    the second key (a day, a label, a short label) where there is one.
    """
    def part(name, df, item, detail=None, rank=None, weight=None):
        return df.select(
            F.lit(name).alias("result"),
            (F.col(rank) if rank else F.lit(None)).cast("int").alias("rank"),
            F.col(item).cast("string").alias("item"),
            (F.col(detail) if detail else F.lit(None)).cast("string").alias("detail"),
            F.col("count").cast("bigint").alias("count"),
            (F.col(weight) if weight else F.lit(None)).cast("double").alias("weight"))

    parts = [
        part("category_counts", rep.category_counts, "category", rank="rank"),
        part("category_preview", rep.category_preview, "category", "short_label", rank="rank"),
        part("trend", rep.trend, "category", "publish_date"),
        part("preview_series", rep.preview_series, "publish_date"),
        part("sentiment_mix", rep.sentiment_mix, "category", "sentiment_label"),
        part("sentiment_totals", rep.sentiment_totals, "sentiment_label", "short_label"),
        part("busiest_days", rep.busiest_days, "day_label", rank="rank"),
        part("top_terms", rep.top_terms, "term", rank="rank", weight="weight"),
        part("preview_terms", rep.preview_terms, "term", rank="rank", weight="weight"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
