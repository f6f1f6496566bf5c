"""Licence scan: canonical digests of whole texts and lines, looked up by hash join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.licence_texts import KNOWN, long_texts
from tidings.operators.lookup import bounded_broadcast

#: Spellings that mean the same in a licence, as (pattern, replacement) on lower-case text.
SPELLINGS = [
    ("licence", "license"),
    ("copyright owner", "copyright holder"),
    ("sub-license", "sublicense"),
    ("non-infringement", "noninfringement"),
    ("https:", "http:"),
    ("&", " and "),
]
# The bare word and "(c)" also begin wrapped lines and list items of licences, so these need a year.
_COPYRIGHT_LINE = (r"(?m)^[^\w\n]*(?:(?:copyright[ \t]*(?:\(c\)|©)|©).*"
                   r"|(?:copyright|\(c\))\W.*(?:[0-9]{4}|\[yyyy\]).*)$")
# What copies of a licence have or lack around its sentences, on canonical lines: a title,
# "all rights reserved" and the numbers of list items.
_FRAME = r"(?m)^ *(?:all rights reserved *$|(?:\w+ ){0,5}license(?: version[ \w]*| \w+)? *$|[0-9]{1,2} )"


def canonical(text: Column) -> Column:
    """``text`` in the form in which licences are compared, with its line ends.

    Lower case, one spelling for equivalent words, no copyright lines (those
    that have the sign or name a year), and every run of other characters than letters and
    digits as one blank. A line keeps its own place; blank lines may remain.
    """
    out = F.lower(F.coalesce(text, F.lit("")))
    out = F.when(F.contains(out, F.lit("copyright")) | F.contains(out, F.lit("(c)")) | F.contains(out, F.lit("©")),
                 F.regexp_replace(out, _COPYRIGHT_LINE, "")).otherwise(out)
    for spelling, same in SPELLINGS:
        out = F.replace(out, F.lit(spelling), F.lit(same))
    return F.regexp_replace(out, r"[^\p{L}\p{N}\n]+", " ")


def _joined(lines: Column) -> Column:
    """Canonical lines as one text: line ends and doubled blanks don't count."""
    return F.trim(F.regexp_replace(lines, r"\s+", " "))


def _whole_forms(lines: Column) -> Column:
    """The forms in which whole texts are looked up: as they are, and without what may frame a licence."""
    return F.array_distinct(F.array(_joined(lines), _joined(F.regexp_replace(lines, _FRAME, ""))))


def known_licences(spark: SparkSession) -> DataFrame:
    """The built-in licences: ``licence``, ``kind`` and ``text``."""
    return spark.createDataFrame(KNOWN + long_texts(), "licence string, kind string, text string")


def find_licences(docs: DataFrame, known: DataFrame | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Name the licence that a document is, and those that its lines refer to.

    ``known`` has ``licence`` and ``text``, by default the built-in ones.
    Returns one row per document: the id, ``licence`` (the whole text is a known
    licence or notice; the first by name if several agree), ``notices`` (sorted
    names of the known texts that are a line of their own) and ``notice_lines``
    (how many lines did so). The whole text and each line are compared entire,
    by the SHA-256 of their canonical form, never by a part of it; the title, a line "All rights
    reserved." and the marks of list items may differ.

    Null and empty documents match nothing. Rows with null or equal ids have results
    of their own. Only ids, text hashes and matching lines are shuffled.
    """
    known = known_licences(docs.sparkSession) if known is None else known
    digests = (known.select("licence", F.explode(_whole_forms(canonical(F.col("text")))).alias("form")).filter("form <> ''")
               .groupBy(F.sha2("form", 256).alias("digest")).agg(F.min("licence").alias("name")))
    row = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"), F.length(text_col).alias("size"))
    lines = docs.select(row.alias("_row"), canonical(F.col(text_col)).alias("_lines"))
    unit = lambda whole: lambda form: F.struct(F.lit(whole).alias("whole"), F.trim(form).alias("form"))
    units = (lines.select("_row", F.posexplode(F.concat(F.transform(_whole_forms(F.col("_lines")), unit(True)),
                                                     F.transform(F.split("_lines", "\n"), unit(False)))).alias("place", "unit"))
             .select("_row", "place", "unit.whole", F.sha2("unit.form", 256).alias("digest")))
    # Rows that are equal in id and text find the same lines, so places are counted.
    found = (units.join(bounded_broadcast(digests), "digest")
             .groupBy("_row").agg(F.min(F.when(F.col("whole"), F.col("name"))).alias("licence"),
                                  F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("name")))).alias("notices"),
                                  F.count_distinct(F.when(~F.col("whole"), F.col("place"))).alias("notice_lines")))
    every = docs.select(row.alias("_doc"))
    return (every.join(found, F.col("_doc").eqNullSafe(F.col("_row")), "left")
            .select(F.col("_doc.id").alias(id_col), "licence",
                    F.coalesce("notices", F.array().cast("array<string>")).alias("notices"),
                    F.coalesce("notice_lines", F.lit(0)).alias("notice_lines")))
