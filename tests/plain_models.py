"""Small plain-Python versions of the scoring and word-statistics rules.

They follow the rules as documented in ``tidings.operators.sentiment`` and
``tidings.operators.terms``, written as straightforward loops over one
headline or one list of headlines, and serve as brute-force checks of the
Spark plans on small inputs.
"""

from __future__ import annotations

import math
import re
import string
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

PUNCT = string.punctuation


def _isupper(w: str) -> bool:
    return w.isupper()


def vader_like(text: str, lexicon: dict, roles: dict) -> float:
    raw = [t for t in text.split() if len(t) > 1]
    words = [t if t.lower() in lexicon else t.strip(PUNCT) for t in raw]
    n_caps = sum(1 for w in words if _isupper(w))
    cap_diff = 0 < n_caps < len(words)
    sentiments = []
    for i, w in enumerate(words):
        lw = w.lower()
        role = roles.get(lw)
        nxt = words[i + 1].lower() if i + 1 < len(words) else None
        if lw not in lexicon or role in ("booster", "dampener") or (lw == "kind" and nxt == "of"):
            sentiments.append(0.0)
            continue
        v = lexicon[lw]
        if _isupper(w) and cap_diff:
            v = v + 0.733 if v > 0 else v - 0.733
        for k, scale in ((1, 1.0), (2, 0.95), (3, 0.9)):
            if i - k < 0:
                break
            p = words[i - k]
            lp = p.lower()
            if lp in lexicon:
                continue
            s = 0.0
            prole = roles.get(lp)
            if prole in ("booster", "dampener"):
                s = 0.293 if prole == "booster" else -0.293
                if v < 0:
                    s = -s
                if prole == "booster" and _isupper(p) and cap_diff:
                    s = s + 0.733 if v > 0 else s - 0.733
            v = v + s * scale
            if prole == "negator" or "n't" in lp:
                v = v * -0.74
        sentiments.append(v)
    contrast = [i for i, w in enumerate(words) if roles.get(w.lower()) == "contrast"]
    if contrast:
        b = contrast[0]
        sentiments = [s * 0.5 if i < b else s * 1.5 if i > b else s for i, s in enumerate(sentiments)]
    total = sum(sentiments)
    ep = min(text.count("!"), 4) * 0.292
    qm = text.count("?")
    qa = 0.0 if qm <= 1 else qm * 0.18 if qm <= 3 else 0.96
    if total > 0:
        total += ep + qa
    elif total < 0:
        total -= ep + qa
    compound = total / math.sqrt(total * total + 15)
    return float(Decimal(repr(compound)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))


def label(score: float) -> str:
    if score > 0.05:
        return "Positive"
    if score < -0.05:
        return "Negative"
    return "Neutral"


def tokens(text: str) -> list[str]:
    out = []
    for w in re.findall(r"\w[\w']*", text or ""):
        if w.lower().endswith("'s"):
            w = w[:-2]
        if w.isdigit():
            continue
        out.append(w)
    return out


def merge(forms: list[str]):
    d = defaultdict(lambda: defaultdict(int))
    for f in forms:
        d[f.lower()][f] += 1
    merged = {}
    for key in list(d):
        if key.endswith("s") and not key.endswith("ss") and key[:-1] in d:
            merged[key] = key[:-1]
    target = defaultdict(lambda: defaultdict(int))
    for key, cases in d.items():
        t = merged.get(key, key)
        for spelling, n in cases.items():
            target[t][spelling[:-1] if key in merged else spelling] += n
    fused, standard = {}, {}
    for t, cases in target.items():
        best = min(cases.items(), key=lambda kv: (-kv[1], kv[0]))[0]
        fused[best] = sum(cases.values())
        standard[t] = best
    for key, t in merged.items():
        standard[key] = standard[t]
    return fused, standard


def llr(c12, c1, c2, n):
    if n <= c1 or n <= c2:
        return 0.0

    def ll(k, nn, x):
        return math.log(max(x, 1e-10)) * k + math.log(max(1 - x, 1e-10)) * (nn - k)

    p, p1, p2 = c2 / n, c12 / c1, (c2 - c12) / (n - c1)
    return -2 * (ll(c12, c1, p) + ll(c2 - c12, n - c1, p) - ll(c12, c1, p1) - ll(c2 - c12, n - c1, p2))


def word_cloud(headlines: list, stop: set, k: int = 200, threshold: float = 30.0):
    unigrams, bigrams = [], []
    for h in headlines:
        if h is None:
            continue
        ws = tokens(h)
        for a, b in zip(ws, ws[1:]):
            if a.lower() not in stop and b.lower() not in stop:
                bigrams.append(a + " " + b)
        unigrams.extend(w for w in ws if w.lower() not in stop)
    n = len(unigrams)
    counts, standard = merge(unigrams)
    pair_counts, _ = merge(bigrams)
    orig = dict(counts)
    colloc = {}
    for pair, c12 in pair_counts.items():
        a, b = pair.split(" ")
        w1, w2 = standard[a.lower()], standard[b.lower()]
        sc = llr(c12, orig[w1], orig[w2], n)
        if sc > threshold:
            colloc[pair] = (c12, sc)
            counts[w1] -= c12
            counts[w2] -= c12
            counts[pair] = c12
    final = {t: c for t, c in counts.items() if c > 0}
    ranked = sorted(final.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
    top = ranked[0][1] if ranked else 1
    return ([(i + 1, t, c, c / top) for i, (t, c) in enumerate(ranked)], orig, colloc)
