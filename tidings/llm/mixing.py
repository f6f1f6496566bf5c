"""Mixing sources to target weights with weighted sampling without replacement.

Sizes are counted in words. Each source gets a share of all words; it is read
in whole passes as often as the share allows, and the rest of the share is
filled by documents in the order of exponential keys (Efraimidis and Spirakis),
which favours documents of a higher quality weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.llm.stored import stored
from tidings.operators.lookup import bounded_broadcast


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII whitespace; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1),
                   max_epochs: float = 3) -> DataFrame:
    """Words to take from each source, from a table of ``source`` and ``source_size``.

    Sources in code point order, null last, take the ``weights`` in turn. All
    words are shared out by weight; no source gets more than ``max_epochs``
    times its size, and what it can't take is shared again among the others.

    In order of size per unit of weight, the sources that hit their limit come
    first. What is left of the total over the weights that are left rises up to
    the first source that stays below its limit, and falls from there on, so its
    maximum is the share per unit of weight.
    """
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    by_need = everything.orderBy("need", F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*(F.lit(float(w)) for w in weights)),
                        ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    rows = (sizes.withColumn("weight", turn)
            .withColumn("most", F.col("source_size") * F.lit(float(max_epochs)))
            .withColumn("need", F.col("most") / F.col("weight"))
            .withColumn("left", F.sum("source_size").over(everything)
                        - F.sum("most").over(by_need.rowsBetween(Window.unboundedPreceding, 0)) + F.col("most"))
            .withColumn("level", F.col("left") / F.sum("weight").over(
                by_need.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("settled", F.max("level").over(everything)))
    return rows.select("source", "source_size",
                       F.least("most", F.col("settled") * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: float = 3,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                quality: DataFrame | None = None, seed: int = 7, cells: int = 65_536) -> DataFrame:
    """Decide how many words the mix takes of each document.

    Returns one row per document: the id, ``text_hash`` (XXH64 of the text), ``source``, ``size``, ``source_size``,
    ``target`` (of its source), ``epochs`` (whole passes) and ``taken`` (words,
    repeats counted). The last document taken of a source is cut where the
    target is reached, so a source's words miss its target by less than one.

    ``quality`` has the id and a column ``weight``; documents without a positive
    weight count as 1. Keys depend on the id, the source, the text and ``seed`` only, so
    reruns agree. Keys are first summed in ``cells`` cells a source; only the
    documents of the cell where the target is reached are sorted, so no task
    ever sorts a whole source.

    Empty and null texts have size 0 and are taken 0 words. A null source is a
    source of its own. Rows with null or equal ids are
    documents of their own; only rows equal in id, source and text are interchangeable.
    """
    rows = docs.select(F.col(id_col).alias("_id"), F.col(source_col).alias("source"),
                       F.xxhash64(text_col).alias("text_hash"), word_count(F.col(text_col)).alias("size"))
    if quality is None:
        rows = rows.withColumn("weight", F.lit(1.0))
    else:
        weights_of = quality.select(F.col(id_col).alias("_id"), F.col("weight").cast("double").alias("weight"))
        rows = rows.join(weights_of.groupBy("_id").agg(F.max("weight").alias("weight")), "_id", "left")
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "_id", "source", "text_hash"), F.lit(2 ** 52)) + 0.5) / float(2 ** 52)
    weight = F.when(F.col("weight") > 0, F.col("weight")).otherwise(1.0)
    rows = rows.withColumn("key", -F.log(uniform) / weight)
    rows = stored(rows.select("_id", "source", "text_hash", "size", "key",
                              F.floor((1 - F.exp(-F.col("key"))) * cells).alias("cell")), "mix-sizes")

    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_epochs)
    targets = stored(targets.withColumn(
        "epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("bigint")),
        "mix-targets")
    same_source = lambda other: F.col("source").eqNullSafe(F.col(other))

    before = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    sums = (rows.groupBy("source", "cell").agg(F.sum("size").alias("cell_size"))
            .withColumn("cell_start", F.coalesce(F.sum("cell_size").over(before), F.lit(0))))
    # One cell a source at most: the one in which its target is reached.
    last = (sums.join(bounded_broadcast(targets.select(F.col("source").alias("_of"), "rest")), same_source("_of"))
            .filter("cell_start < rest and cell_start + cell_size >= rest")
            .groupBy(F.col("source").alias("_in"))
            .agg(F.min("cell").alias("last_cell"), F.min("cell_start").alias("cell_start")))
    plan = (targets.join(last, same_source("_in"), "left")
            .select(F.col("source").alias("_from"), "source_size", "target", "epochs", "rest",
                    "last_cell", "cell_start"))
    placed = rows.join(bounded_broadcast(plan), same_source("_from"))

    in_cell = (Window.partitionBy("source").orderBy("key", "_id", "text_hash", "size")
               .rowsBetween(Window.unboundedPreceding, -1))
    start = F.col("cell_start") + F.coalesce(F.sum("size").over(in_cell), F.lit(0))
    in_last = F.col("cell").eqNullSafe(F.col("last_cell"))
    cut = placed.filter(in_last).withColumn(
        "extra", F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - start)))
    clear = placed.filter(~in_last).withColumn(
        "extra", F.when(F.col("cell") < F.col("last_cell"), F.col("size")).otherwise(0))
    return cut.unionByName(clear).select(
        F.col("_id").alias(id_col), "text_hash", "source", "size", "source_size", "target",
        F.col("epochs").cast("int").alias("epochs"), (F.col("epochs") * F.col("size") + F.col("extra")).alias("taken"))


def take_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             **options) -> DataFrame:
    """The documents that the mix takes words of, with ``mix_epochs`` and ``mix_words``.

    ``options`` are those of ``mix_sources``. A reader repeats a document
    ``mix_epochs`` times, and adds its first words until ``mix_words`` is reached.
    Rows equal in id, source and text share their words evenly. Columns of
    ``docs`` called ``mix_epochs`` or ``mix_words`` are replaced.
    """
    mix = mix_sources(docs, id_col=id_col, text_col=text_col, source_col=source_col, **options)
    taken = stored(mix.groupBy(F.struct(F.col(id_col).alias("id"), "text_hash", F.col("source")).alias("row"))
                   .agg(F.first("epochs").alias("mix_epochs"), F.floor(F.avg("taken")).alias("mix_words"))
                   .filter("mix_words > 0"), "mix")
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("mix_epochs", "mix_words")]
    row = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(source_col).alias("source"))
    # As one struct, the documents' columns can't clash with those of the join.
    return (docs.select(F.struct(*kept).alias("doc"), row.alias("of")).join(taken, F.col("of") == F.col("row"))
            .select("doc.*", "mix_epochs", "mix_words"))
