"""Exact duplicates, found by combining equal texts in three skew-safe steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.llm.stored import keep_documents

WHITESPACE = " \t\n\x0b\f\r"

# A row's rank packs its length and id into one decimal, so that the winner of
# a group is a plain max() of a fixed-width value: longest text first, then the
# smallest id, and a null id last.
_ID_SPAN = 2 ** 65
_ID_TOP = 2 ** 63


def squeezed(text: Column) -> Column:
    """``text`` without blanks, tabs and line ends; null counts as empty."""
    out = F.coalesce(text, F.lit(""))
    for ch in WHITESPACE:
        out = F.replace(out, F.lit(ch), F.lit(""))
    return out


def _rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Id, length, text without whitespace and its digest, for each document."""
    squeezed_rows = docs.select(
        F.col(id_col).cast("bigint").alias("_id"),
        F.char_length(F.coalesce(F.col(text_col), F.lit(""))).alias("_chars"),
        squeezed(F.col(text_col)).alias("_text"))
    return squeezed_rows.select("_id", "_chars", "_text", F.sha2("_text", 256).alias("_digest"))


def _groups(rows: DataFrame, salts: int) -> DataFrame:
    """The digest, text, best rank and size of each group of equal texts."""
    by_salt = (rows.select("_digest", "_text", _rank("_chars", "_id").alias("_rank"),
                           F.pmod(F.spark_partition_id(), F.lit(salts)).alias("_salt"))
               .groupBy("_digest", "_salt", "_text")
               .agg(F.max("_rank").alias("_rank"), F.count(F.lit(1)).alias("_n")))
    return by_salt.groupBy("_digest", "_text").agg(F.max("_rank").alias("_rank"), F.sum("_n").alias("group_size"))


def _rank(n_chars: str, doc_id: str) -> Column:
    return F.expr(f"cast({n_chars} as decimal(11,0)) * cast({_ID_SPAN} as decimal(20,0)) "
                  f"+ coalesce(cast({_ID_TOP} as decimal(20,0)) - cast({doc_id} as decimal(20,0)), 0)")


def _ranked_id(rank: str) -> Column:
    rest = f"({rank} % cast({_ID_SPAN} as decimal(20,0)))"
    return F.expr(f"if({rest} = 0, null, cast(cast({_ID_TOP} as decimal(20,0)) - {rest} as bigint))")


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     salts: int = 32) -> DataFrame:
    """Group documents whose texts are equal apart from whitespace.

    Returns one row per input row: the id, ``keep_id`` (the row that stays: the
    longest original text, then the smallest id), ``group_size``, ``kept`` and
    ``text_sha256`` of the text without whitespace.

    Every step groups by the digest and the whole text, so two texts are merged
    only if they are equal character by character:

    1. each task combines its own copies (the partial aggregate);
    2. the copies of a digest meet in up to ``salts`` groups, one per set of tasks;
    3. the winners of those groups meet once more, at most ``salts`` a text.

    Null and empty texts are equal to each other. Rows repeated with the same
    id count each and are all marked as kept if that id stays. A null id loses
    to any other. Other columns of ``docs`` are ignored.
    """
    rows = _rows(docs, id_col, text_col)
    groups = _groups(rows, salts).select("_digest", F.xxhash64("_text").alias("_check"), "group_size",
                                         _ranked_id("_rank").alias("keep_id"))

    # Texts stay behind here: rows find their group by SHA-256 and XXH64 together.
    members = rows.select("_id", "_digest", F.xxhash64("_text").alias("_check"))
    return (members.join(groups, ["_digest", "_check"])
            .select(F.col("_id").alias(id_col), "keep_id", "group_size",
                    F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.col("_digest").alias("text_sha256")))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    salts: int = 32) -> DataFrame:
    """One document of each group of equal texts, with its own columns.

    It is the longest, then the one with the smallest id. Documents are told
    apart by text and id together, so null and repeated ids lose no text.
    """
    key = lambda digest, rank: F.concat_ws(":", digest, rank.cast("string"))
    best = _groups(_rows(docs, id_col, text_col), salts).select(key(F.col("_digest"), F.col("_rank")))
    rank = _rank(f"char_length(coalesce(`{text_col}`, ''))", f"cast(`{id_col}` as bigint)")
    return keep_documents(docs, key(F.sha2(squeezed(F.col(text_col)), 256), rank), best)
