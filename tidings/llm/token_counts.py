"""Token counts under a unigram vocabulary, without building the tokens."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS = re.compile(r" *[^ ]+| +")
UNKNOWN_PENALTY = 10.0


def read_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a SentencePiece file, with blanks for its blank mark.

    Control, unknown and byte pieces never match text and are left out.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    skip = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
    return [(model.id_to_piece(i).replace("▁", " "), model.get_score(i))
            for i in range(model.vocab_size()) if not skip(i)]


class PieceCounter:
    """Counts the pieces of the best-scoring segmentation of a text.

    The rules are those of unigram tokenizers: a blank is put before the text;
    the sum of scores decides; of equal sums at a position, the one whose last
    piece is longest wins. A character without a piece of its own scores ten
    less than the worst piece and counts one token per UTF-8 byte.
    """

    def __init__(self, pieces: list[tuple[str, float]]) -> None:
        unknown = min((s for _, s in pieces), default=0.0) - UNKNOWN_PENALTY
        entries = {p: (len(p), s, 1) for p, s in pieces if p}
        self.alphabet = {c for p in entries for c in p}
        for c in self.alphabet:
            entries.setdefault(c, (1, unknown, len(c.encode("utf-8", "surrogatepass"))))
        self.matches = ahocorasick.Automaton()
        for piece, entry in entries.items():
            self.matches.add_word(piece, entry)
        self.matches.make_automaton()
        # No piece runs over the start of a word, so words can be counted one by one.
        self.by_word = not any(" " in p.lstrip(" ") for p in entries)
        self.short = lru_cache(maxsize=400_000)(self.unit)

    def unit(self, text: str) -> int:
        """The pieces of one stretch of text, blanks included."""
        if not self.alphabet.issuperset(text):
            known = "".join(c if c in self.alphabet else "\0" for c in text).split("\0")
            return (sum(self.unit(k) for k in known if k)
                    + sum(len(c.encode("utf-8", "surrogatepass")) for c in text if c not in self.alphabet))
        best, count = [0.0], [0]
        # Matches come by their end, the longest first; only a better sum replaces one.
        for end, (length, score, n) in self.matches.iter(text):
            start = end + 1 - length
            total = best[start] + score
            if end + 1 == len(best):
                best.append(total)
                count.append(count[start] + n)
            elif total > best[-1]:
                best[-1] = total
                count[-1] = count[start] + n
        return count[-1]

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        text = " " + text.replace("▁", " ")
        if not self.by_word:
            return self.unit(text)
        return sum(self.short(u) if len(u) <= 64 else self.unit(u) for u in _UNITS.findall(text))


def token_count(text: Column, pieces: list[tuple[str, float]]) -> Column:
    """The number of tokens of ``text`` (bigint); null and empty texts have none."""

    @F.pandas_udf("bigint")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = PieceCounter(pieces)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    return counted(text)
