"""Named results, one function each, taking ``(spark, folder)``.

``folder`` holds the input tables as ``<name>.parquet`` (``articles``,
``wire_lines``, ``lexicon``, ``modifiers``, ``stop_words``,
``report_requests``). Every function returns a DataFrame over the whole
tables; nothing is collected. Most are lazy. Word statistics, which read their
counts several times, store their result, and functions that must write (the refresh jobs and
the streams) write under a fresh folder inside ``spark.checkpoint.dir`` and
return the published result read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators import approx as apx
from tidings.operators import categories as cat
from tidings.operators import cleaning as cln
from tidings.operators import related as rel
from tidings.operators import selections as sel
from tidings.operators import sentiment as snt
from tidings.operators import suggestions as sug
from tidings.operators import terms as trm
from tidings.operators import trends as trd
from tidings.operators import versions as ver
from tidings.operators import wire as wr
from tidings.plans import adhoc, etl
from tidings.plans import quarantine as qt
from tidings.plans import upsert as ups
from tidings.plans import dashboard as dash
from tidings.plans import history as his
from tidings.plans import incremental as inc
from tidings.plans import rollups as rol
from tidings.session import fresh_work_dir
from tidings.sources import tables as tb
from tidings.sources.sinks import ParquetTarget
from tidings.streaming import current_counts as live
from tidings.streaming import live_report as report
from tidings.streaming import wire_ingest as stream

# ---------------------------------------------------------------- cleaning


def input_record_count(spark: SparkSession, folder: str) -> DataFrame:
    """Records in the export before any cleaning."""
    return cln.input_record_count(tb.articles(spark, folder))


def parse_publish_date(spark: SparkSession, folder: str) -> DataFrame:
    """Every record's raw date string and its strict publish day (or null)."""
    return cln.parse_publish_date(tb.articles(spark, folder))


def clean_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Dated records projected to headline, category, publish_date."""
    return cln.clean_articles(tb.articles(spark, folder))


def undated_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records the batch job drops because their date is not a valid day.

    They are written to a quarantine table in a fresh folder, which is
    returned read back.
    """
    target = ParquetTarget(fresh_work_dir(spark, "quarantine"))
    return qt.publish_quarantine(spark, cln.undated_records(tb.articles(spark, folder)),
                                 target, "undated_records")


def duplicate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records exported more than once, with their number of copies."""
    return cln.duplicate_records(tb.articles(spark, folder))


def article_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Ids exported with at least two differing records."""
    return cln.article_versions(tb.articles(spark, folder))


# -------------------------------------------------------------- categories


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return cln.clean_articles(tb.articles(spark, folder))


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Dated articles per non-null category."""
    return cat.category_counts(_clean(spark, folder))


def category_options(spark: SparkSession, folder: str) -> DataFrame:
    """Selectable categories: distinct non-null categories of dated rows."""
    return cat.category_options(_clean(spark, folder))


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The ten categories with the most dated articles."""
    return cat.rank_categories(cat.category_counts(_clean(spark, folder)), 10)


def category_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The five top categories with labels shortened to eight characters."""
    return cat.category_preview(cat.category_counts(_clean(spark, folder)), 5, 8)


def filter_categories(spark: SparkSession, folder: str, names=None) -> DataFrame:
    """Scored dated articles restricted to ``names`` (default: every option)."""
    return snt.score_articles(cat.filter_categories(_clean(spark, folder), names), *_words(spark, folder))


# ------------------------------------------------------------------ trends


def _daily(spark: SparkSession, folder: str) -> DataFrame:
    return trd.daily_counts(_clean(spark, folder))


def daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Articles per (category, publish_date), null category kept as a group."""
    return _daily(spark, folder)


def monthly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly counts per category, zero-filled within each category's span."""
    return trd.monthly_counts(_daily(spark, folder))


def yearly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly counts per category, zero-filled within each category's span."""
    return trd.yearly_counts(_daily(spark, folder))


def daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Articles per publish day over every selectable category."""
    return trd.daily_totals(_daily(spark, folder))


def busiest_days(spark: SparkSession, folder: str) -> DataFrame:
    """The ten days with the most articles, with the day as text."""
    return trd.busiest_days(trd.daily_totals(_daily(spark, folder)), 10)


def category_series(spark: SparkSession, folder: str, name: str | None = None,
                    grain: str = "daily") -> DataFrame:
    """One category's series at a grain; default the top-ranked category, daily.

    The default name is resolved with a top-1 query (one row reaches the
    driver) so the series itself is a filter the scan can push down.
    """
    clean = _clean(spark, folder)
    if name is None:
        top = cat.rank_categories(cat.category_counts(clean), 1).select("category").take(1)
        name = top[0]["category"] if top else None
    return trd.category_series(trd.daily_counts(clean), name, grain)


# --------------------------------------------------------------- sentiment


def _words(spark: SparkSession, folder: str):
    return tb.lexicon(spark, folder), tb.modifiers(spark, folder)


def headline_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Score and label of every distinct non-null headline."""
    return snt.headline_sentiment(tb.articles(spark, folder), *_words(spark, folder))


def scored_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Every dated record with its headline's sentiment and label."""
    return snt.score_articles(_clean(spark, folder), *_words(spark, folder))


def sentiment_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Dated articles per observed (category, sentiment_label)."""
    return snt.sentiment_by_category(_clean(spark, folder), *_words(spark, folder))


def sentiment_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Label totals over all categories with three-letter labels."""
    return snt.sentiment_totals(sentiment_by_category(spark, folder))


def label_slice(spark: SparkSession, folder: str, label: str = "Positive") -> DataFrame:
    """Per-category counts of one sentiment label."""
    return snt.label_slice(sentiment_by_category(spark, folder), label)


def monthly_sentiment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Articles per (category, month end, sentiment_label)."""
    return snt.monthly_sentiment_mix(_clean(spark, folder), *_words(spark, folder))


def monthly_mean_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Mean sentiment and article count per (category, month end)."""
    return snt.monthly_mean_sentiment(_clean(spark, folder), *_words(spark, folder))


# ------------------------------------------------------------------- terms


def _selected(spark: SparkSession, folder: str) -> DataFrame:
    """Dated rows of the default selection (every non-null category)."""
    return cat.filter_categories(_clean(spark, folder), None)


def headline_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token occurrences of the selected headlines."""
    return trm.headline_tokens(_selected(spark, folder))


def content_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token occurrences without stop words."""
    return trm.content_tokens(trm.headline_tokens(_selected(spark, folder)),
                              tb.stop_words(spark, folder))


def term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Single-word terms with case and plural merges."""
    stats = trm.term_stats(_selected(spark, folder), tb.stop_words(spark, folder))
    return stats.finished(stats.term_counts())


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Adjacent word pairs that score above the collocation threshold."""
    stats = trm.term_stats(_selected(spark, folder), tb.stop_words(spark, folder))
    return stats.finished(stats.collocations())


def top_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The 200 weighted word-cloud terms of all selected headlines."""
    return trm.top_terms(_selected(spark, folder), tb.stop_words(spark, folder))


def _first_headlines(selected: DataFrame, n: int = 100) -> DataFrame:
    from pyspark.sql import Window
    order = [F.asc("publish_date"), F.asc_nulls_first("headline"), F.asc_nulls_first("category")]
    top = selected.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "publish_date", "headline", "category")


def first_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """The first hundred selected headlines in a fixed order."""
    return _first_headlines(_selected(spark, folder))


def preview_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The 30 top terms of the first hundred selected headlines."""
    first = _first_headlines(_selected(spark, folder))
    return trm.top_terms(first, tb.stop_words(spark, folder), 30)


def top_terms_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Word-cloud terms of each category, computed within the category."""
    return trm.top_terms(_selected(spark, folder), tb.stop_words(spark, folder), keys=["category"])


def top_terms_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Word-cloud terms of each publication year, computed within the year."""
    rows = _selected(spark, folder).withColumn("year", F.year("publish_date"))
    return trm.top_terms(rows, tb.stop_words(spark, folder), keys=["year"])


def monthly_distinctive_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The words that mark each month against the rest of the archive."""
    return trm.distinctive_terms(_selected(spark, folder), tb.stop_words(spark, folder))


def suggested_categories(spark: SparkSession, folder: str) -> DataFrame:
    """A likely category for each headline of the articles that have none."""
    clean = _clean(spark, folder)
    without = (clean.where("category is null and headline is not null").groupBy("headline")
               .agg(F.count(F.lit(1)).alias("articles")))
    return sug.suggest_categories(without, clean, tb.stop_words(spark, folder)).select(
        "headline", "articles", "category", "probability")


# ---------------------------------------------------------------- requests


def _requests(spark: SparkSession, folder: str):
    clean = _clean(spark, folder)
    counts = cat.category_counts(clean)
    requests = tb.report_requests(spark, folder)
    return requests, sel.selected_categories(requests, counts), clean, counts


def request_selected_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Each logged selection resolved into its categories, in selection order."""
    return _requests(spark, folder)[1]


def request_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each selection's categories ranked by dated article count."""
    _, selected, _, counts = _requests(spark, folder)
    return sel.request_category_counts(selected, counts)


def request_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Each selection's per-category trend at its grain."""
    requests, selected, clean, _ = _requests(spark, folder)
    return sel.request_trend(requests, selected, trd.daily_counts(clean))


def request_preview_series(spark: SparkSession, folder: str) -> DataFrame:
    """The trend of each selection's first category."""
    requests, selected, clean, _ = _requests(spark, folder)
    return sel.request_preview_series(requests, selected, trd.daily_counts(clean))


def request_busiest_days(spark: SparkSession, folder: str) -> DataFrame:
    """The ten busiest days of each selection."""
    _, selected, clean, _ = _requests(spark, folder)
    return sel.request_busiest_days(selected, trd.daily_counts(clean), 10)


def request_sentiment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Each selection's per-category sentiment label counts."""
    _, selected, clean, _ = _requests(spark, folder)
    return sel.request_sentiment_mix(selected, snt.sentiment_by_category(clean, *_words(spark, folder)))


def request_sentiment_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Each selection's label totals with three-letter labels."""
    _, selected, clean, _ = _requests(spark, folder)
    return sel.request_sentiment_totals(selected, snt.sentiment_by_category(clean, *_words(spark, folder)))


def request_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Each selection's 200 word-cloud terms over its whole selection."""
    _, selected, clean, _ = _requests(spark, folder)
    rows = clean.where(F.col("category").isNotNull())
    forms = trm.form_counts(rows, tb.stop_words(spark, folder), ["category"])
    return sel.request_top_terms(selected, forms, 200)


def request_category_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Each selection's five top categories with shortened labels."""
    _, selected, _, counts = _requests(spark, folder)
    return sel.request_category_preview(selected, counts, 5)


def request_label_slices(spark: SparkSession, folder: str) -> DataFrame:
    """Each selection's category bars for every sentiment label."""
    _, selected, clean, _ = _requests(spark, folder)
    return sel.request_label_slices(selected, snt.sentiment_by_category(clean, *_words(spark, folder)))


def request_preview_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Each selection's 30 word-cloud terms over its whole selection."""
    _, selected, clean, _ = _requests(spark, folder)
    rows = clean.where(F.col("category").isNotNull())
    forms = trm.form_counts(rows, tb.stop_words(spark, folder), ["category"])
    return sel.request_top_terms(selected, forms, 30)


# ------------------------------------------------------------- approximate


def approx_distinct_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Exact rows and estimated distinct headlines per category."""
    return apx.approx_distinct_headlines(_clean(spark, folder))


def approx_sentiment_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of sentiment per category."""
    return apx.approx_sentiment_quantiles(scored_articles(spark, folder))


def approx_frequent_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased content words with at least 0.1% of all occurrences."""
    return apx.frequent_tokens(_selected(spark, folder), tb.stop_words(spark, folder), 0.001)


# -------------------------------------------------------------------- wire


def wire_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Wire lines that are one JSON object, parsed into article records."""
    return wr.parse_lines(tb.wire_lines(spark, folder))


def wire_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Wire lines that are not one JSON object, verbatim, written to a quarantine table."""
    target = ParquetTarget(fresh_work_dir(spark, "quarantine"))
    return qt.publish_quarantine(spark, wr.quarantine(tb.wire_lines(spark, folder)),
                                 target, "wire_quarantine")


def wire_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: lines, bad lines, resends, records, undated."""
    return wr.file_summary(tb.wire_lines(spark, folder))


def wire_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Kept dated records that arrived more than 72 hours after their day began."""
    return wr.late_arrivals(wr.dated_records(tb.wire_lines(spark, folder)))


def wire_upsert_articles(spark: SparkSession, folder: str) -> DataFrame:
    """One current version per article id: archive and wire corrections upserted
    into an article table in a fresh folder, returned read back."""
    target = ParquetTarget(fresh_work_dir(spark, "upsert"))
    return ups.upsert_articles(spark, target, tb.articles(spark, folder),
                               wr.kept_records(tb.wire_lines(spark, folder)))


def _current_dated(spark: SparkSession, folder: str) -> DataFrame:
    current = ver.current_versions(tb.articles(spark, folder),
                                   wr.kept_records(tb.wire_lines(spark, folder)))
    return current.where(F.col("publish_date").isNotNull())


def current_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Articles per category over current dated versions."""
    return cat.category_counts(_current_dated(spark, folder))


def current_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Articles per (category, day) over current dated versions."""
    return trd.daily_counts(_current_dated(spark, folder))


def related_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Links from each current article to the five with the most similar headlines."""
    return rel.related_articles(_current_dated(spark, folder).select("article_id", "headline"), tb.stop_words(spark, folder))


# ------------------------------------------------------------ publish jobs


def etl_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the batch job into a fresh target; return the published sentiment_news."""
    target = ParquetTarget(fresh_work_dir(spark, "full-refresh"))
    tables = etl.run_full_refresh(spark, tb.articles(spark, folder), *_words(spark, folder), target)
    return tables["sentiment_news"]


def published_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each table the batch job publishes."""
    target = ParquetTarget(fresh_work_dir(spark, "full-refresh"))
    tables = etl.run_full_refresh(spark, tb.articles(spark, folder), *_words(spark, folder), target)
    return etl.row_counts(spark, tables)


def sql_over_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Ad hoc SQL over the published tables: a per-category sentiment breakdown."""
    target = ParquetTarget(fresh_work_dir(spark, "full-refresh"))
    tables = etl.run_full_refresh(spark, tb.articles(spark, folder), *_words(spark, folder), target)
    return adhoc.sql_over_tables(spark, tables, adhoc.SENTIMENT_BREAKDOWN_SQL)


def incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the published article table from archive plus wire corrections."""
    target = ParquetTarget(fresh_work_dir(spark, "incremental"))
    result = inc.refresh(spark, tb.articles(spark, folder), wr.kept_records(tb.wire_lines(spark, folder)),
                         *_words(spark, folder), target)
    return result.articles


def request_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The full report of every logged selection, all from one state of the published tables."""
    target = ParquetTarget(fresh_work_dir(spark, "full-refresh"))
    etl.run_full_refresh(spark, tb.articles(spark, folder), *_words(spark, folder), target)
    return dash.request_reports(spark, target, tb.report_requests(spark, folder), tb.stop_words(spark, folder))


def dashboard_report(spark: SparkSession, folder: str, categories=None, grain: str = "monthly") -> DataFrame:
    """Every dashboard result for one selection, as one long table."""
    rep = dash.report(_clean(spark, folder), *_words(spark, folder), tb.stop_words(spark, folder),
                      categories, grain)
    return dash.long_form(rep)


def published_report(spark: SparkSession, folder: str, names: list[str] | None = None,
                     grain: str = "daily") -> DataFrame:
    """A dashboard report for one selection, read from published tables only."""
    target = ParquetTarget(fresh_work_dir(spark, "full-refresh"))
    etl.run_full_refresh(spark, tb.articles(spark, folder), *_words(spark, folder), target)
    return dash.published_report(spark, target, tb.stop_words(spark, folder), names, grain)


def _feeds(spark: SparkSession, folder: str) -> list[tuple[str, DataFrame]]:
    return [("wire", wr.kept_records(tb.wire_lines(spark, folder))),
            ("correction", wr.kept_records(tb.wire_lines(spark, folder, "wire_corrections")))]


def article_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every article with the time in which it was current."""
    target = ParquetTarget(fresh_work_dir(spark, "history"))
    return his.update_history(spark, target, tb.articles(spark, folder), _feeds(spark, folder))


def category_counts_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Articles per category as they stood at the end of each day."""
    return ver.counts_as_of(article_history(spark, folder))


def term_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Stored counts of words and pairs per category and month."""
    return rol.store_terms(spark, ParquetTarget(fresh_work_dir(spark, "rollup")), _selected(spark, folder),
                           tb.stop_words(spark, folder))


def approx_rolling_year(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct headlines and sentiment quantiles of each category over twelve months, month by month."""
    summaries = rol.store_summaries(spark, ParquetTarget(fresh_work_dir(spark, "rollup")),
                                    scored_articles(spark, folder).where(F.col("category").isNotNull()))
    return rol.rolling_summaries(summaries, months=12)


def published_releases(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the archive, then with the wire feed, then with its corrections, and compare the three releases."""
    releases = inc.article_releases(ParquetTarget(fresh_work_dir(spark, "releases")))
    feeds = _feeds(spark, folder)
    nothing = [(source, records.where(F.lit(False))) for source, records in feeds]
    for known in range(len(feeds) + 1):
        versions = his.all_versions(tb.articles(spark, folder), feeds[:known] + nothing[known:])
        current = his.last_versions(versions).where(F.col("publish_date").isNotNull())
        inc.release_articles(spark, current, *_words(spark, folder), releases)
    return inc.release_comparison(spark, releases)


# --------------------------------------------------------------- streaming

_INGESTS: dict = {}


def _ingested(spark: SparkSession, folder: str):
    """Bring the folder's wire ingest up to date: its stream goes on from its
    checkpoint and reads the files that arrived since the last call."""
    key = (spark.sparkContext.applicationId, folder)
    if key not in _INGESTS:
        _INGESTS[key] = stream.IngestPaths(fresh_work_dir(spark, "wire-ingest"))
    lex, mods = _words(spark, folder)
    stream.run_ingest(spark, stream.read_wire_stream(spark, folder), _INGESTS[key], lex, mods,
                      tb.stop_words(spark, folder))
    return _INGESTS[key]


def wire_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming ingest: kept, dated, scored wire records."""
    return stream.records(spark, _ingested(spark, folder))


def wire_stream_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming per-category counts over the wire feed."""
    return stream.category_counts(spark, _ingested(spark, folder))


def wire_stream_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming per-category daily counts of on-time records."""
    return stream.daily_counts(spark, _ingested(spark, folder))


def wire_stream_sentiment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming per-category sentiment label counts."""
    return stream.sentiment_mix(spark, _ingested(spark, folder))


def wire_stream_busiest_days(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming busiest publish days."""
    return stream.busiest_days(spark, _ingested(spark, folder))


def wire_stream_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming word-cloud terms of the wire headlines."""
    return stream.top_terms(spark, _ingested(spark, folder))


def _live_feeds(spark: SparkSession, folder: str) -> list[DataFrame]:
    return [stream.read_wire_stream(spark, folder, f"{name}.parquet") for name in ("wire_lines", "wire_corrections")]


def wire_stream_current_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming per-category counts over current versions: archive, wire feed and corrections."""
    return live.run_current_counts(spark, fresh_work_dir(spark, "current-counts"), tb.articles(spark, folder),
                                   _live_feeds(spark, folder))


def live_report(spark: SparkSession, folder: str) -> DataFrame:
    """The whole dashboard over current versions, kept up to date by both feeds as streams."""
    root = fresh_work_dir(spark, "live-report")
    report.run_live_report(spark, root, tb.articles(spark, folder), _live_feeds(spark, folder), *_words(spark, folder),
                           tb.stop_words(spark, folder))
    return report.read_live_report(spark, root)
