"""Spelling variants against a plain comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from tidings.llm import spelling


def _one_apart(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def _expected(occurrences: list[str | None], letters: int, times: int) -> set:
    n = {w: c for w, c in Counter(filter(None, occurrences)).items() if len(w) >= letters and c >= 2}
    near = {w: [v for v in n if _one_apart(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: v for w, v in best.items() if n[v] >= times * n[w]}

    def root(w):
        while w in form:
            w = form[w]
        return w

    return {(w, n[w], len(near[w]), form.get(w), n.get(form.get(w)), root(w)) for w in n}


def _grouped(spark, occurrences, **options) -> list:
    found = spelling.group_spellings(spark.createDataFrame([(w,) for w in occurrences], "word string"), **options)
    return [tuple(r) for r in found.select("word", "n", "n_near", "form", "form_n", "root").collect()]


def _check(spark, occurrences, letters=3, times=2):
    found = _grouped(spark, occurrences, least_letters=letters, times=times)
    assert len(found) == len(set(found))
    assert set(found) == _expected(occurrences, letters, times)


def test_spellings_match_all_pairs(spark):
    # Made-up words over few letters, so that most have neighbours, doubled letters and chains of forms.
    draw = random.Random(3)
    words = ["".join(draw.choice("abé") for _ in range(draw.randint(2, 9))) for _ in range(400)]
    _check(spark, [w for w in words for _ in range(int(draw.paretovariate(0.7)) % 50 + 1)] + [None, None, "", ""])


def test_long_words_match_all_pairs(spark):
    # Made-up words around and far above the length that the prefix tree takes.
    draw = random.Random(5)
    words = []
    for size in (62, 63, 64, 65, 66, 300):
        word = "".join(draw.choice("ab") for _ in range(size))
        for at in (0, 1, size // 2, size - 1):
            words += [word, word[:at] + word[at + 1:], word[:at] + "c" + word[at + 1:], word[:at] + "b" + word[at:]]
    words += ["a" * n for n in range(60, 70)] + ["x" * 100_000, "x" * 99_999]
    small = [w for w in words if len(w) < 1000]
    _check(spark, small * 2)
    assert {(len(w), near) for w, _, near, *_ in _grouped(spark, words[-2:] * 2)} == {(100_000, 1), (99_999, 1)}


def test_no_words(spark):
    assert _grouped(spark, []) == []
    assert _grouped(spark, [None, "once", "short", "short"]) == []


def test_words_of_text(spark):
    rows = spark.createDataFrame([("Éclair-ÉCLAIR, l'été x2 Naïve",), (None,), ("",)], "text string")
    found = [r[0] for r in rows.select(spelling.words_of(F.col("text"))).collect()]
    assert found == [["Éclair", "Éclair".replace("clair", "clair"), "l", "été", "x", "naïve"], [], []]
    assert [r[0] for r in rows.select(spelling.words_of(F.col("text"), least=5)).collect()][0] == ["Éclair", "Éclair", "naïve"]
