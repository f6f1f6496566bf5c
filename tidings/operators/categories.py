"""Category counts, options, rankings and selections.

Categories compare exactly as stored (case, blanks and Unicode matter). A
null category is kept in the article tables but is never a selectable option.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidings.functions.labels import short_category
from tidings.operators.cleaning import DATED_ARTICLES_SQL

# Reference SQL (DuckDB dialect, over a view named ``articles``) for the
# results below; the tests compare each operator with it.

CATEGORY_COUNTS_SQL = f"""
SELECT category, count(*)::BIGINT AS "count"
FROM ({DATED_ARTICLES_SQL})
WHERE category IS NOT NULL
GROUP BY category"""

CATEGORY_OPTIONS_SQL = f"""
SELECT DISTINCT category FROM ({DATED_ARTICLES_SQL}) WHERE category IS NOT NULL"""

TOP_CATEGORIES_SQL = f"""
SELECT (row_number() OVER (ORDER BY "count" DESC, category))::INT AS rank, category, "count"
FROM ({CATEGORY_COUNTS_SQL})
ORDER BY "count" DESC, category
LIMIT 10"""

CATEGORY_PREVIEW_SQL = f"""
SELECT rank, category, "count",
       CASE WHEN length(category) > 8 THEN substr(category, 1, 8) || '..' ELSE category END
         AS short_label
FROM ({TOP_CATEGORIES_SQL})
WHERE rank <= 5"""


def category_counts(clean: DataFrame) -> DataFrame:
    """Dated articles per non-null category (the published category statistics)."""
    return (clean.where(F.col("category").isNotNull())
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("count")))


def category_options(clean: DataFrame) -> DataFrame:
    """Distinct non-null categories of dated rows: the selectable options."""
    return clean.where(F.col("category").isNotNull()).select("category").distinct()


def rank_categories(counts: DataFrame, k: int | None = 10) -> DataFrame:
    """Categories by count descending, ties by name; ``rank`` 1, 2, ...

    With ``k`` the sort is a top-k (each partition keeps its best ``k`` before
    one merge), and the ranks are numbered over those ``k`` rows only.
    Without ``k`` every category is ranked; the input is one row per category,
    so this is sized by the number of categories, not articles.
    """
    order = [F.desc("count"), F.asc("category")]
    if k is not None:
        counts = counts.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return counts.select(F.row_number().over(w).alias("rank"), "category", "count")


def category_preview(counts: DataFrame, k: int = 5, width: int = 8) -> DataFrame:
    """The top ``k`` categories with labels shortened to ``width`` characters."""
    return (rank_categories(counts, k)
            .withColumn("short_label", short_category("category", width)))


def filter_categories(df: DataFrame, names: Iterable[str] | None = None,
                      column: str = "category") -> DataFrame:
    """Rows whose category equals one of ``names`` exactly.

    ``None`` selects every non-null category (the default selection); an empty
    list selects nothing but keeps the columns. Names are a short list chosen
    by a reader, so they become an ``IN`` predicate that Parquet can push down.
    """
    if names is None:
        return df.where(F.col(column).isNotNull())
    unique = list(dict.fromkeys(n for n in names if n is not None))
    if not unique:
        return df.where(F.lit(False))
    return df.where(F.col(column).isin(unique))
