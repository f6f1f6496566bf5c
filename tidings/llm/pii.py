"""Personal data and secrets: exact formats, and candidates judged by boosted trees."""

from __future__ import annotations

import math
import random
import re
from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.boosting import Trees, fit_trees

Span = tuple[str, int, int]

# Formats with a fixed definition. Possessive repeats keep long runs linear: a
# shorter repeat could never match where the longest one fails.
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
BASE_KINDS = ("email", "ip", "card", "phone")


def luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def _emails(text: str) -> list[Span]:
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at + 1)):
            found.append(("email", start, m.end()))
            last = m.end()
        at = text.find("@", max(at + 1, last))
    return found


def base_spans(text: str) -> list[Span]:
    """Addresses, card and phone numbers by format: kind, start and end in characters.

    Matches are the leftmost non-overlapping ones of each kind; those that fail
    a check (an address part over 255, a wrong length or check digit) are dropped.
    """
    found = _emails(text) if "@" in text else []
    if _DIGIT.search(text) is None:
        return found
    found += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in _CARD.finditer(text)
              if 13 <= len(d := m[0].replace(" ", "").replace("-", "")) <= 19 and luhn(d)]
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text)
                  if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


# High-recall generators: each proposes spans of one kind, many of them wrong.
_PROPOSALS = {
    "secret": re.compile(r"(?i)(?:pass|pwd|token|secret|key|auth|commit|version|order|ref)\w{0,10}[\"']?\s{0,2}[:=]\s{0,2}"
                         r"[\"']?([^\s\"',;]{6,}+)"),
    "access_key": re.compile(r"(?<![\w/+=-])([A-Za-z0-9_/+-]{16,}+)(?![\w/+=-])"),
    "iban": re.compile(r"\b([A-Z]{2}[0-9]{2}(?:[ ]?[A-Z0-9]{4}){3,7}(?:[ ]?[A-Z0-9]{1,3})?)\b"),
    "number": re.compile(r"(?<![\w.])(\(?[0-9][0-9()./ -]{5,20}[0-9])(?![\w])"),
    "spelled_email": re.compile(r"(?i)\b([\w.+-]{1,64}\s?[\[(]\s?at\s?[\])]\s?[\w-]{1,64}"
                                r"(?:\s?(?:\.|[\[(]\s?dot\s?[\])])\s?[\w-]{1,24}){1,4})"),
}
MODEL_KINDS = tuple(_PROPOSALS)
#: What a text must have for a generator to find anything; the others search every text.
_NEEDED = {"secret": re.compile("[:=]"), "iban": _DIGIT, "number": _DIGIT, "spelled_email": re.compile(r"[\[(]")}
_PERSONAL_HINT = re.compile(r"(?i)\b(?:call|phone|tel|mobil|fax|contact|ssn|social|passport|pass|pwd|secret|token|key|auth"
                            r"|login|mail|account|iban|bank|tax|born)")
_OTHER_HINT = re.compile(r"(?i)\b(?:commit|sha|version|build|order|invoice|isbn|part|model|page|price|total|ref|row|date"
                         r"|chapter|http|www|eur|usd)")


def proposals(text: str) -> list[Span]:
    """Every span that a generator proposes; they may overlap, also with base spans."""
    return [(kind, *m.span(1)) for kind, pattern in _PROPOSALS.items()
            if kind not in _NEEDED or _NEEDED[kind].search(text) for m in pattern.finditer(text)]


def span_features(text: str, span: Span) -> list[float]:
    """Format of the span and hints in the 30 characters before it."""
    kind, start, end = span
    value, before = text[start:end], text[max(0, start - 30):start]
    n = len(value)
    digits = sum(c.isdigit() for c in value)
    letters = sum(c.isalpha() for c in value)
    upper = sum(c.isupper() for c in value)
    groups = re.findall(r"[0-9]+", value)
    entropy = -sum(k / n * math.log2(k / n) for k in Counter(value).values())
    own, other = ([m.end() for m in hint.finditer(before)] for hint in (_PERSONAL_HINT, _OTHER_HINT))
    return [float(x) for x in (
        MODEL_KINDS.index(kind), n, digits, digits / n, upper / n, (letters - upper) / n, (n - digits - letters) / n,
        entropy, len(groups), max(map(len, groups), default=0), min(map(len, groups), default=0),
        value.count("/") + value.count("."), value.startswith("("), before.rstrip(" \"'").endswith(("=", ":")),
        max(own, default=-1), max(other, default=-1), max(own, default=-1) > max(other, default=-1))]


class _Taken:
    """Stretches of a text that spans cover, in order and without overlaps."""

    def __init__(self, spans: list[Span]) -> None:
        self.starts: list[int] = []
        self.ends: list[int] = []
        for start, end in sorted(s[1:] for s in spans):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def is_free(self, start: int, end: int) -> bool:
        i = bisect_left(self.starts, end)
        return i == 0 or self.ends[i - 1] <= start

    def add(self, start: int, end: int) -> None:
        i = bisect_left(self.starts, start)
        self.starts.insert(i, start)
        self.ends.insert(i, end)


@dataclass
class SpanModel:
    """Trees that score proposed spans, and the score from which a kind is personal."""

    trees: Trees = field(default_factory=Trees)
    thresholds: dict[str, float] = field(default_factory=dict)

    def select(self, text: str, base: list[Span]) -> list[Span]:
        """The proposals to redact beside ``base``: the best-scored ones without overlaps.

        A span inside a wider one comes after it, so no part of a secret hides the rest.
        """
        taken = _Taken(base)
        open_ = [p for p in proposals(text) if taken.is_free(*p[1:])]
        if not open_:
            return []
        scores = self.trees.probability(np.array([span_features(text, p) for p in open_]))
        passed = [(s, p) for s, p in zip(scores, open_) if s >= self.thresholds.get(p[0], 1.1)]
        ranked, widest = [], (0, 0)
        for score, span in sorted(passed, key=lambda x: (x[1][1], -x[1][2])):
            inside = span[2] <= widest[1] and span[1:] != widest
            widest = widest if span[2] <= widest[1] else span[1:]
            ranked.append((inside, -score, span[1], span))
        kept = []
        for *_, span in sorted(ranked):
            if taken.is_free(*span[1:]):
                taken.add(*span[1:])
                kept.append(span)
        return kept


def practice_texts(count: int = 3_000, seed: int = 11) -> list[tuple[str, list[Span]]]:
    """Made-up texts for fitting the model, with the spans that are personal data.

    All values are drawn at random for this purpose: secrets, keys, bank and
    identity numbers, and as many harmless look-alikes such as commit digests,
    order numbers, dates and prices.
    """
    rng = random.Random(seed)
    pick = lambda chars, n: "".join(rng.choices(chars, k=n))
    digits, hexa, caps, mixed = "0123456789", "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", \
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    word = lambda: pick("aeinorstlu", rng.randint(2, 9))
    personal = [
        ("secret", lambda: (rng.choice(["password=", "pwd: ", "token = \"", "secret=", "api_key = '", "auth_token: "]),
                            pick(rng.choice([hexa, mixed]), rng.randint(8, 40)))),
        ("access_key", lambda: (rng.choice(["", "key ", "access key "]),
                                rng.choice(["AKIA", "ASIA", "ghp_", "sk-", "xoxb-"]) + pick(caps, rng.randint(16, 32)))),
        ("iban", lambda: (rng.choice(["IBAN ", "account ", ""]), rng.choice(["DE", "FR", "ES", "GB"]) + pick(digits, 2)
                          + " " + " ".join(pick(digits, 4) for _ in range(4)) + " " + pick(digits, 2))),
        ("number", lambda: (rng.choice(["call ", "phone ", "tel. ", "", "mobile: "]),
                            rng.choice([f"({pick(digits, 3)}) {pick(digits, 3)}-{pick(digits, 4)}",
                                        f"{pick(digits, 3)}-{pick(digits, 3)}-{pick(digits, 4)}"]))),
        ("number", lambda: (rng.choice(["SSN ", "social security ", ""]),
                            f"{pick(digits, 3)}-{pick(digits, 2)}-{pick(digits, 4)}")),
        ("spelled_email", lambda: (rng.choice(["mail ", ""]), f"{word()}.{word()} [at] {word()} [dot] com")),
    ]
    harmless = [
        lambda: rng.choice(["commit ", "sha1 "]) + pick(hexa, 40), lambda: "commit=" + pick(hexa, 12),
        lambda: "version = " + ".".join(pick(digits, 2) for _ in range(3)), lambda: "order: " + pick(digits, 9),
        lambda: rng.choice(["invoice ", "part ", "order ", "", "ref "]) + pick(digits, rng.randint(7, 12)),
        lambda: f"{rng.randint(1900, 2030)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}",
        lambda: f"{rng.randint(1900, 2000)} - {rng.randint(2001, 2030)}", lambda: "ISBN 978-" + pick(digits, 9) + "-1",
        lambda: f"{rng.randint(1, 28):02}/{rng.randint(1, 12):02}/{rng.randint(1900, 2030)}",
        lambda: "www/" + "/".join(word() for _ in range(5)), lambda: "-".join(word() for _ in range(5)),
        lambda: "key: " + word() + word() + word(), lambda: pick("aeinorstlu", rng.randint(16, 40)),
        lambda: " ".join(pick(digits, rng.randint(1, 4)) for _ in range(6)), lambda: "order=" + word() + word(),
    ]
    texts = []
    for i in range(count):
        left, right = (" ".join(word() for _ in range(rng.randint(0, 6))) for _ in range(2))
        if i % 2:
            texts.append((f"{left} {rng.choice(harmless)()} {right}", []))
        else:
            kind, make = rng.choice(personal)
            lead, value = make()
            start = len(left) + 1 + len(lead)
            close = lead.strip()[-1:] if lead.strip()[-1:] in ("\"", "'") else ""
            texts.append((f"{left} {lead}{value}{close} {right}", [(kind, start, start + len(value))]))
    return texts


def _judged_proposals(texts: list[tuple[str, list[Span]]]) -> list[tuple[list[float], float, int]]:
    """The features of every proposal in ``texts``, whether it is personal data, and its text's number."""
    rows = []
    for i, (text, spans) in enumerate(texts):
        for p in proposals(text):
            covered = max((min(p[2], e) - max(p[1], s) for _, s, e in spans), default=0)
            close = any(covered >= 0.8 * max(p[2] - p[1], e - s) for _, s, e in spans)
            rows.append((span_features(text, p), float(close), i))
    return rows


def fit_span_model(spark: SparkSession, precision: float = 0.95, examples: int = 3_000) -> SpanModel:
    """Fit the trees to proposals in ``practice_texts`` and set each kind's threshold.

    Thresholds come from other texts than the trees and their calibration. From its threshold on, at
    least ``precision`` of a kind's proposals there are personal data; it lies halfway to the
    best score below. A kind that can't reach the precision is unused.
    """
    learned = [(x, y, i % 4 == 3) for x, y, i in _judged_proposals(practice_texts(examples))]
    trees = fit_trees(spark.createDataFrame(learned, "features array<double>, label double, calibrate boolean"))
    held_back = _judged_proposals(practice_texts(examples, seed=12))
    x, y = np.array([r[0] for r in held_back]), np.array([r[1] for r in held_back])
    scores, thresholds = trees.probability(x), {}
    for k, kind in enumerate(MODEL_KINDS):
        own, right = scores[x[:, 0] == k], y[x[:, 0] == k]
        reached = [s for s in np.unique(own) if s >= 0.5 and right[own >= s].mean() >= precision]
        if reached:
            below = own[own < min(reached)].max(initial=0.0)
            thresholds[kind] = float(min(reached) + below) / 2
    return SpanModel(trees, thresholds)


def personal_spans(text: Column, model: SpanModel) -> Column:
    """All spans of ``text`` as array<struct<kind, start, end, base>>, by kind and start.

    Positions count characters, the end is exclusive. Base spans always stay;
    spans of the model never overlap them and have kinds of their own. Null and
    empty texts have no spans. Whole texts are searched, whatever their length.
    """
    order = {k: i for i, k in enumerate(BASE_KINDS + MODEL_KINDS)}

    @F.pandas_udf("array<struct<kind:string,start:int,end:int,base:boolean>>")
    def found(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            base = base_spans(text or "")
            spans = [(*s, True) for s in base] + [(*s, False) for s in model.select(text or "", base)]
            spans.sort(key=lambda s: (order[s[0]], s[1]))
            out.append([dict(zip(("kind", "start", "end", "base"), s)) for s in spans])
        return pd.Series(out)

    return found(text)


def redact(docs: DataFrame, model: SpanModel, text_col: str = "text") -> DataFrame:
    """``docs`` with every span in ``text_col`` replaced by its kind in brackets."""

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            if text:
                base = base_spans(text)
                parts, at = [], 0
                for kind, start, end in sorted(base + model.select(text, base), key=lambda s: s[1:]):
                    if end > at:
                        parts += [text[at:max(at, start)], f"[{kind}]"]
                        at = end
                text = "".join(parts) + text[at:]
            out.append(text)
        return pd.Series(out, dtype=object)

    return docs.withColumn(text_col, cleaned(F.col(text_col)))
