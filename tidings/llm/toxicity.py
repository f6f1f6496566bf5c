"""Toxicity scores from dense text features, with trees fitted to labelled documents."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.llm.boosting import Trees, fit_trees
from tidings.llm.stored import stored

#: Forms of "you" and "your" in English, German, French and Spanish.
SECOND_PERSON = frozenset("""you your yours yourself u ur du dich dir dein deine deiner ihr euch euer
tu toi ton tes vous votre vos tú ti tus usted ustedes vosotros vuestro""".split())

#: Digits and signs that stand for letters in disguised words.
DISGUISES = str.maketrans("013457@$!", "oieastasi")

_WORD = re.compile(r"\w+")
_DISGUISED = re.compile(r"\b[^\W\d_]+(?:[013457@$!*]+[^\W\d_]+)+")
_SHOUTED = re.compile(r"\b[A-Z]{3,}\b")
STEM = 4
NEAR = 5


def terms(text: str) -> set[str]:
    """The distinct lower-case words of ``text``, and the stems of the longer ones."""
    words = set(_WORD.findall(text.lower()))
    return words | {w[:STEM] + "*" for w in words if len(w) > STEM}


def features(text: str, lexicon: dict[str, float]) -> list[float]:
    """Rates that describe ``text``; ``lexicon`` gives terms and their log-odds."""
    words = _WORD.findall(text.lower())
    n, size = max(len(words), 1), max(len(text), 1)
    hits = [(i, lexicon.get(w) or lexicon[w[:STEM] + "*"]) for i, w in enumerate(words)
            if w in lexicon or len(w) > STEM and w[:STEM] + "*" in lexicon]
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR):i + NEAR + 1]) for i, _ in hits)
    disguised = _DISGUISED.findall(text)
    unmasked = sum(w.lower().translate(DISGUISES) in lexicon for w in disguised)
    odds = [x for _, x in hits]
    return [math.log1p(n), len(hits) + unmasked, 100 * (len(hits) + unmasked) / n, max(odds, default=0.0),
            sum(odds) / n, 100 * near / n, 100 * len(_SHOUTED.findall(text)) / n,
            1000 * (text.count("!") + text.count("?")) / size, 1000 * text.count(",") / size,
            100 * len(disguised) / n]


@dataclass
class ToxicityModel:
    lexicon: dict[str, float]
    trees: Trees

    def score(self, texts: pd.Series) -> pd.Series:
        rows = np.array([features(t or "", self.lexicon) for t in texts], float).reshape(len(texts), -1)
        return pd.Series(self.trees.probability(rows), dtype=float)


def toxic_terms(rows: DataFrame) -> dict[str, float]:
    """Terms that mark labelled documents as toxic, with their log-odds.

    A term counts once a document. It is taken if its log-likelihood ratio is
    so high that, among all terms seen twice, about one would reach it by
    chance. ``rows`` are the bounded labelled rows of a fit, and so bound the lexicon.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            toxic, clean = Counter(), Counter()
            for text, label in zip(batch["text"], batch["label"]):
                (toxic if label else clean).update(terms(text or ""))
            yield pd.DataFrame([(t, toxic[t], clean[t]) for t in toxic], columns=["term", "toxic", "clean"])
            yield pd.DataFrame([(t, 0, n) for t, n in clean.items() if t not in toxic],
                               columns=["term", "toxic", "clean"])

    totals = rows.agg(F.count(F.when(F.col("label") == 1, 1)), F.count(F.when(F.col("label") == 0, 1))).first()
    n_toxic, n_clean = totals[0], totals[1]
    if not n_toxic or not n_clean:
        return {}
    both = n_toxic + n_clean
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    a, b = F.col("toxic"), F.col("clean")
    ratio = 2 * (part(a, (a + b) * n_toxic / both) + part(b, (a + b) * n_clean / both)
                 + part(n_toxic - a, (both - a - b) * n_toxic / both)
                 + part(n_clean - b, (both - a - b) * n_clean / both))
    odds = F.log((a + 0.5) / (n_toxic + 1.0)) - F.log((b + 0.5) / (n_clean + 1.0))
    seen = stored(rows.select("text", "label").mapInPandas(counted, "term string, toxic bigint, clean bigint")
                  .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
                  .filter("toxic + clean > 1").select("term", odds.alias("odds"), ratio.alias("ratio")), "toxic-terms")
    found = seen.filter((F.col("odds") > 1.5) & (F.col("ratio") >= 2 * math.log(max(seen.count(), 2)))).orderBy("term")
    return {r["term"]: r["odds"] for r in found.collect()}


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", max_rows: int = 20_000) -> ToxicityModel:
    """Learn lexicon, trees and calibration from labelled documents.

    At most about ``max_rows`` labelled rows are used, chosen by a hash of their
    id, so the fit costs the same for any corpus. A quarter of them is kept for
    the calibration. Rows without a label or without a document are ignored.
    Without any labelled row every score is 0.
    """
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label")).dropna()
    share = min(1.0, max_rows / max(known.count(), 1))
    place = F.pmod(F.xxhash64(F.lit("fit"), "_id"), F.lit(1_000_000)) / 1e6
    chosen = known.withColumn("place", place).filter(F.col("place") < share)
    rows = stored(docs.select(F.col(id_col).alias("_doc"), F.col(text_col).alias("text"))
                  .join(F.broadcast(chosen), F.col("_doc") == F.col("_id"))
                  .select("text", "label", (F.col("place") >= 0.75 * share).alias("calibrate")), "toxicity-fit")
    lexicon = toxic_terms(rows.filter("not calibrate"))

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t or "", lexicon) for t in texts])

    return ToxicityModel(lexicon, fit_trees(rows.select(measured("text").alias("features"), "label", "calibrate")))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The probability (0 to 1) that ``text`` is toxic; null counts as empty."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return model.score(texts)

    return scored(text)


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", limit: float = 0.5) -> DataFrame:
    """The documents that score below ``limit``, unchanged."""
    return docs.filter(toxicity(F.col(text_col), model) < limit)
