"""Benchmark leaks: rare word sequences find passages, local alignment scores them."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD = re.compile(r"\w+")
SEED_WORDS = 3

#: The words of each item, by its number in a block.
Items = dict[int, list[str]]
#: An item's number, the share of its words found, and where the passage starts and ends.
Leak = tuple[int, float, int, int]


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def word_frequencies(docs: DataFrame, vocabulary: frozenset[str], text_col: str = "text") -> dict[str, int]:
    """In how many documents each word of ``vocabulary`` occurs, over all documents."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(vocabulary.intersection(words_of(text)))
        yield pd.DataFrame(list(seen.items()), columns=["word", "n"])

    rows = (docs.select(F.col(text_col).alias("text")).mapInPandas(counted, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")))
    return {r["word"]: r["n"] for r in rows.collect()}  # no larger than the vocabulary


def unbroken_words(length: int, similarity: float) -> int:
    """The longest run of words that any leak of an item of ``length`` words keeps.

    A leak changes at most a share of ``1 - similarity`` of the words. However
    these are spread, one of the stretches between them has this many words.
    """
    kept = math.ceil(length * similarity - 1e-9)
    return max(1, math.ceil(kept / (length - kept + 1)))


def rare_seeds(items: Items, frequency: dict[str, int],
               similarity: float = 0.8) -> dict[tuple[str, ...], list[tuple[int, int]]]:
    """Short word sequences that stand for the items, with where they start in them.

    Seeds have up to three words. Of those in any run of ``unbroken_words``, the
    rarest is a seed, so a passage with enough of an item's words, some changed
    or left out, has one. Rarity is judged by the words, not by the sequence, so
    that a passage copied into very many documents doesn't become common by that.
    """
    seeds = defaultdict(list)
    rarity = {w: math.log1p(n) for w, n in frequency.items()}
    for item, words in items.items():
        run = unbroken_words(len(words), similarity)
        width = min(SEED_WORDS, run)
        cost = [(sum(rarity.get(w, 0.0) for w in words[i:i + width]), i) for i in range(len(words) - width + 1)]
        span = run - width + 1
        for i in {min(cost[k:k + span])[1] for k in range(len(cost) - span + 1)}:
            seeds[tuple(words[i:i + width])].append((item, i))
    return dict(seeds)


def best_end(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Smith-Waterman over word numbers: where the best local alignment ends in both.

    A match scores 2, a changed, added or missing word -1.
    """
    steps = np.arange(len(passage) + 1)
    row, best, ends = np.zeros(len(passage) + 1, np.int64), 0, (0, 0)
    for i, word in enumerate(item, 1):
        new = np.zeros_like(row)
        new[1:] = row[:-1] + np.where(passage == word, 2, -1)
        np.maximum(new, row - 1, out=new)
        np.maximum(new, 0, out=new)
        row = np.maximum.accumulate(new + steps) - steps  # gaps along the passage
        if row.max() > best:
            best, ends = int(row.max()), (i, int(row.argmax()))
    return ends


def in_order(item: list[int], passage: list[int]) -> tuple[int, int]:
    """How many words of ``item`` stand in ``passage`` in order, and how far into it the last one is.

    The longest common subsequence, with a bit for each word of the item.
    """
    places = defaultdict(int)
    for i, word in enumerate(item):
        places[word] |= 1 << i
    full = (1 << len(item)) - 1
    open_, most, reach = full, 0, 0
    for j, word in enumerate(passage, 1):
        if hit := open_ & places.get(word, 0):
            open_ = ((open_ + hit) | (open_ - hit)) & full
            if (n := len(item) - open_.bit_count()) > most:
                most, reach = n, j
    return most, reach


def align(item: list[int], passage: list[int]) -> tuple[int, int, int]:
    """How many words of the whole item match in order, and where their passage starts and ends.

    The best local alignment places the item. It ends where a run of edits costs
    more than the words behind it bring, so from there the words are counted to
    both ends of the item.
    """
    i, j = best_end(np.array(item), np.array(passage))
    before, back = in_order(item[:i][::-1], passage[:j][::-1])
    after, ahead = in_order(item[i:], passage[j:])
    return before + after, j - back, j + ahead


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, id_col: str = "doc_id",
               text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
               block_words: int = 2_000_000) -> DataFrame:
    """Documents that hold a benchmark item, whole or edited.

    Returns a row per document and item: the id, ``item_id``, ``similarity``
    (the share of all the item's words that stand in order in the best passage)
    and ``start`` and ``end`` of that passage in words. Every document is
    searched whole.

    The test items go to the executors in blocks of up to about ``block_words``
    words, and all documents are compared with each block, so any benchmark
    fits. Items without words match nothing. Rows with the same id and item
    give a row each, and so do items with the same or a null ``item_id``. Null
    texts count as empty.
    """
    found = None
    for items, ids in _blocks(benchmark, item_col, item_text_col, block_words):
        part = _leaks_of(docs, items, ids, similarity, id_col, text_col)
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = docs.sparkSession.createDataFrame(
            [], f"{id_col} bigint, item_id bigint, similarity double, start int, end int")
    return found


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, most: int) -> Iterator[tuple[Items, list[int | None]]]:
    """Items by number, and the id of each, streamed from Spark; a block ends once it has ``most`` words."""
    items, ids, size = {}, [], 0
    rows = benchmark.select(F.col(item_col).cast("bigint"), text_col).orderBy(item_col, text_col)
    for item, text in rows.toLocalIterator():
        if words := words_of(text):
            items[len(ids)] = words
            ids.append(item)
            size += len(words)
        if size >= most:
            yield items, ids
            items, ids, size = {}, [], 0
    if items:
        yield items, ids


def _searcher(docs: DataFrame, items: Items, similarity: float,
              text_col: str) -> Callable[[str | None], Iterator[Leak]]:
    """A function that finds ``items`` in a text; their seeds are rare in all of ``docs``."""
    frequency = word_frequencies(docs, frozenset(w for ws in items.values() for w in ws), text_col)
    seeds = rare_seeds(items, frequency, similarity)
    anchor = {g: min(range(len(g)), key=lambda i: (frequency.get(g[i], 0), i)) for g in seeds}
    shapes = defaultdict(set)  # by a seed's rarest word: where it stands in the seed, and the seed's length
    for g, i in anchor.items():
        shapes[g[i]].add((i, len(g)))
    shapes = dict(shapes)
    anchors = frozenset(shapes)

    def search(text: str | None) -> Iterator[Leak]:
        words = words_of(text)
        if anchors.isdisjoint(words):
            return
        starts = defaultdict(set)
        for i, word in enumerate(words):
            for back, width in shapes.get(word, ()):
                for item, at in seeds.get(tuple(words[i - back:i - back + width]), ()) if i >= back else ():
                    starts[item].add(i - back - at)
        for item, shifts in starts.items():
            own = items[item]
            slack = len(own) // 4 + 2
            numbers = {w: k for k, w in enumerate(dict.fromkeys(own))}
            target, best, done = [numbers[w] for w in own], None, -math.inf
            for shift in sorted(shifts):
                if shift + slack <= done:
                    continue
                low, done = max(0, shift - slack), shift + 2 * slack
                near = words[low:done + len(own)]
                if sum(map(set(near).__contains__, own)) / len(own) < similarity:
                    continue  # too few of the item's words stand here, in any order
                matches, start, end = align(target, [numbers.get(w, -1) for w in near])
                share = matches / len(own)
                if best is None or share > best[0]:
                    best = (share, low + start, low + end)
            if best is not None and best[0] >= similarity:
                yield item, *best

    return search


def _leaks_of(docs: DataFrame, items: Items, ids: list[int | None], similarity: float, id_col: str,
              text_col: str) -> DataFrame:
    search = _searcher(docs, items, similarity, text_col)

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(doc, ids[item], *place) for doc, text in zip(batch["id"], batch["text"])
                    for item, *place in search(text)]
            yield pd.DataFrame(rows, columns=["id", "item", "similarity", "start", "end"], dtype=object).astype(
                {"item": "Int64", "similarity": "float64", "start": "int32", "end": "int32"})

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInPandas(searched, f"id {docs.schema[id_col].dataType.simpleString()}, item bigint, "
                                   "similarity double, start int, end int")
            .withColumnsRenamed({"id": id_col, "item": "item_id"}))


def _is_clean(text: Column, search: Callable[[str | None], Iterator[Leak]]) -> Column:
    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([next(search(t), None) is None for t in texts], dtype=bool)

    return clean(text)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", block_words: int = 2_000_000) -> DataFrame:
    """The documents in which no benchmark item is found, unchanged.

    Finds what ``find_leaks`` finds, but judges each row by its own text, so null
    and repeated ids don't matter, of documents or items. Null and empty texts stay.
    """
    kept = docs
    for items, _ in _blocks(benchmark, item_col, item_text_col, block_words):
        kept = kept.filter(_is_clean(F.col(text_col), _searcher(docs, items, similarity, text_col)))
    return kept
