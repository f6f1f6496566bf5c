"""Spelling variants: words one letter apart, and for each word the common form it stems from.

The search walks all words down a prefix tree at once. The tree is a table with
a row for each prefix that several words share and the edges that leave it. In
the first round every word spends its one edit, at each of its prefixes: it takes an edge with
another letter, or skips a letter. Each later round moves the states one edge
further, along their word's own next letter. A state ends where its subtree
holds a single word, which is the neighbour if its end agrees.

An edit in the first half of a word is found from its end, with the same tree
over reversed words. So no walk starts near the root, where all words would meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.llm.stored import stored

#: Letters that a word may have to be found in the prefix tree, whose size grows with their square.
TREE_LETTERS = 64
_PRIME, _BASE = 2 ** 61 - 1, 1_000_003


def words_of(text: Column, least: int = 1) -> Column:
    """Runs of at least ``least`` Latin letters (ASCII and U+00C0 to U+00FF), with ASCII capitals lowered."""
    runs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{least},}}"), F.lit(0))
    capitals, small = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    ascii_only = lambda w: F.length(w) == F.octet_length(w)
    return F.transform(runs, lambda w: F.when(ascii_only(w), F.lower(w)).otherwise(F.translate(w, capitals, small)))


def _letter(word: str, at: str) -> Column:
    """The letter at a place counted from 1, empty behind the end."""
    return F.expr(f"substring({word}, {at}, 1)")


def _tree_neighbours(words: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of ``word`` one letter apart, each in one direction at least."""
    ways = words.select(F.lit(False).alias("back"), F.col("word").alias("text")).unionAll(
        words.select(F.lit(True), F.reverse("word")))
    half = F.when(F.col("back"), F.ceil(F.length("text") / 2)).otherwise(F.floor(F.length("text") / 2)).cast("int")
    places = (ways.select("back", "text", F.explode(F.sequence(half, F.length("text"))).alias("depth"))
              .select("back", F.expr("substring(text, 1, depth)").alias("prefix"), "text", "depth"))
    edges = (places.groupBy("back", "prefix", _letter("text", "depth + 1").alias("letter"))
             .agg(F.count(F.lit(1)).alias("words"), F.min("text").alias("word")))
    # At most one edge for each letter and the end. Where one word is left, nothing branches off.
    tree = stored(edges.groupBy("back", "prefix")
                  .agg(F.collect_list(F.struct("letter", "words", "word")).alias("edges"), F.sum("words").alias("words"))
                  .filter("words > 1").drop("words"), "prefix-tree")

    # ``next`` is the place of the letter to be read after the edit.
    own, after = _letter("text", "depth + 1"), _letter("text", "depth + 2")
    replaced = F.when((own != "") & (F.col("edge.letter") > own), F.col("depth") + 2)
    skipped = F.when((own != "") & (own != after) & (F.col("edge.letter") == after), F.col("depth") + 3)
    states = (places.filter("depth < length(text)").join(tree, ["back", "prefix"])
              .select("back", "prefix", "text", "depth", F.explode("edges").alias("edge"))
              .select("back", "prefix", "text", "edge", F.explode(F.array_compact(F.array(replaced, skipped))).alias("next")))
    found = []
    while True:
        states = stored(states.withColumn("rest", F.expr("substring(text, next)"))
                        .filter("edge.words > 1 or edge.word = concat(prefix, edge.letter, rest)")
                        .select("back", F.expr("concat(prefix, edge.letter)").alias("prefix"), "text", "next",
                                F.when(F.col("edge.words") == 1, F.col("edge.word")).alias("word")), "edits")
        found.append(states.filter("word is not null").select("back", "text", "word"))
        walking = states.filter("word is null")
        if walking.isEmpty():
            break
        states = (walking.drop("word").join(tree, ["back", "prefix"])
                  .withColumn("edge", F.explode(F.filter("edges", lambda e: e["letter"] == _letter("text", "next"))))
                  .select("back", "prefix", "text", "edge", (F.col("next") + 1).alias("next")))
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionAll(more)
    as_word = lambda c: F.when(F.col("back"), F.reverse(c)).otherwise(F.col(c))
    return pairs.select(as_word("text").alias("a"), as_word("word").alias("b"))


def _letters_left_out(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A hash of each word (``place`` -1) and of the word without each of its letters, in steady time a letter."""
    for batch in rows:
        for word, number in zip(batch["word"], batch["number"]):
            ahead = [0]
            for c in word:
                ahead.append((ahead[-1] * _BASE + ord(c)) % _PRIME)
            places, hashes, behind, power = [-1], [ahead[-1]], 0, 1
            for i in range(len(word) - 1, -1, -1):
                places.append(i)
                hashes.append((ahead[i] * power + behind) % _PRIME)
                behind, power = (behind + ord(word[i]) * power) % _PRIME, power * _BASE % _PRIME
            letters = ["", *reversed(word)]
            yield pd.DataFrame({"number": number, "size": len(word), "place": places, "hash": hashes, "letter": letters,
                                "run_end": [x != y for x, y in zip(letters, ["", *letters])]})


def _long_neighbours(words: DataFrame, over: int) -> DataFrame:
    """Pairs ``a``, ``b`` of ``word`` one letter apart, the longer one with more than ``over`` letters.

    Two such words agree once the letter in which they differ is left out, or one is the
    other without a letter. Both are looked up by hash and then compared whole.
    """
    rows = stored(words.filter(F.length("word") >= over).select("word", F.xxhash64("word").alias("number")), "long-words")
    forms = stored(rows.mapInPandas(
        _letters_left_out, "number long, size long, place long, hash long, letter string, run_end boolean"),
                   "long-word-forms")
    one, other = (forms.select(*(F.col(c).alias(f"{c}_{side}") for c in forms.columns)) for side in "ab")
    cut = F.col("place_a") >= 0
    replaced = one.filter(cut).join(other, F.expr(
        "hash_a = hash_b and place_a = place_b and size_a = size_b and letter_a < letter_b"))
    # Leaving out any letter of a run of equal ones gives the same word, so the last stands for all.
    left_out = one.filter(cut & F.col("run_end_a")).join(other.filter("place_b = -1"), F.expr(
        "hash_a = hash_b and size_a = size_b + 1"))
    pairs = replaced.unionAll(left_out).selectExpr("number_a", "number_b", "size_a > size_b as longer", "place_a + 1 as place")
    texts = lambda side: rows.select(F.col("word").alias(side), F.col("number").alias(f"number_{side}"))
    without = lambda c: F.expr(f"concat(substring({c}, 1, place - 1), substring({c}, place + 1))")
    return (pairs.join(texts("a"), "number_a").join(texts("b"), "number_b")
            .filter(without("a") == F.when(F.col("longer"), F.col("b")).otherwise(without("b"))).select("a", "b"))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of distinct ``word`` that differ by one inserted, deleted or replaced letter.

    Returns ``word`` and ``near``, each pair in both directions. Words of one letter count
    as near to every other such word. Null and empty words have no partners.
    """
    words = words.select("word").filter("word <> ''")
    pairs = _tree_neighbours(words.filter(F.length("word") <= TREE_LETTERS))
    pairs = pairs.unionAll(_long_neighbours(words, TREE_LETTERS))
    return pairs.unionAll(pairs.select("b", "a")).distinct().toDF("word", "near")


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms; each round doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        moved = stored(roots.join(further, "root", "left"), "roots")
        roots = moved.select("word", F.coalesce("beyond", "root").alias("root"))
        if moved.filter("beyond is not null").isEmpty():
            return roots


def group_spellings(occurrences: DataFrame, least_letters: int = 7, least_count: int = 2,
                    times: int = 10) -> DataFrame:
    """Group words with their rare spellings.

    ``occurrences`` has a row for each occurrence of a ``word``. Words with
    ``least_letters`` and ``least_count`` occurrences count. A word's form is the
    most frequent word one letter apart (of equal ones the first by code point), if it
    is at least ``times`` as frequent; ``times`` must be above 1. Returns ``word``, its occurrences ``n``,
    ``n_near`` (words one letter apart), ``form`` and its occurrences ``form_n``, null
    without one, and ``root``, where the forms lead in the end (the word itself without one).

    Null words are left out. No words give no rows.
    """
    words = stored(occurrences.select("word").filter(F.length("word") >= least_letters)
                   .groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least_count), "words")
    best = (near_words(words).join(words.toDF("near", "near_n"), "near")
            .groupBy("word").agg(F.count(F.lit(1)).alias("n_near"),
                                 F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")))
    found = stored(words.join(best, "word", "left")
                   .withColumn("frequent", -F.col("best.n") >= times * F.col("n"))
                   .select("word", "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
                           F.when(F.col("frequent"), F.col("best.word")).alias("form"),
                           F.when(F.col("frequent"), -F.col("best.n")).alias("form_n")), "spellings")
    return (found.join(_last_forms(found.filter("form is not null")), "word", "left")
            .withColumn("root", F.coalesce("root", "word")))
