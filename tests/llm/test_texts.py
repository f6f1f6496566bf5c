"""Personal data, licences, token counts, toxicity and leaks, on small made-up rows."""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from tidings.llm import decontaminate, jobs, licence_texts, licences, pii, token_counts, toxicity

BASE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    def right(kind, value):
        digits = re.sub("[^0-9]", "", value)
        if kind == "ip":
            return all(int(p) <= 255 for p in value.split("."))
        if kind == "card":
            odd = sum(int(d) for d in digits[::-2]) + sum(sum(map(int, str(2 * int(d)))) for d in digits[-2::-2])
            return 13 <= len(digits) <= 19 and odd % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    return [(kind, *m.span()) for kind, p in BASE.items() for m in re.finditer(p, text) if right(kind, m[0])]


def test_base_spans_match_the_plain_patterns():
    rng = random.Random(5)
    parts = ["a.b@c.de", "@", ".", "x@y", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "+49 (30) 123-4567", "+", " ", "-",
             "é", "12", "007", "a@b.c_d@e.f", "....", "1.2.3.4.5.6.7.8"]
    for _ in range(3_000):  # made-up mixtures of valid and broken values
        text = "".join(rng.choices(parts, k=rng.randint(1, 8)))
        assert pii.base_spans(text) == plain_spans(text), text
    assert pii.base_spans("9" * 200_000 + "." + "a" * 200_000) == []


def test_span_model_on_fresh_examples(spark):
    model = pii.fit_span_model(spark)
    hits = found = planted = 0
    for text, spans in pii.practice_texts(600, seed=99):
        base = pii.base_spans(text)
        chosen = {s[1:] for s in model.select(text, base)} | {s[1:] for s in base}
        near = {c for c in chosen for _, a, b in spans if min(b, c[1]) - max(a, c[0]) >= 0.8 * (b - a)}
        hits, found, planted = hits + len(near), found + len(chosen), planted + len(spans)
    assert hits >= 0.9 * planted and hits >= 0.85 * found
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "mail a.b@c.de now")], "doc_id bigint, text string")
    assert [r.text for r in pii.redact(docs, model).orderBy("doc_id").collect()] == [None, "", "mail [email] now"]


def test_secrets_are_redacted_to_their_end(spark):
    model = pii.fit_span_model(spark)
    rng = random.Random(12)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
    drawn = lambda n, chars=letters + "0123456789": "".join(rng.choices(chars, k=n))
    # Made-up secrets: encoded keys, signed tokens of three parts, and a key of letters only.
    values = [drawn(201), drawn(900), *(f"eyJ{drawn(33)}.eyJ{drawn(n)}.{drawn(n // 2)}" for n in (60, 180, 400))]
    texts = [f"login {lead}{v} end" for v in values for lead in ("token=", "secret: ")]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")
    for row in pii.redact(docs, model).collect():
        assert re.fullmatch(r"login (token=|secret: )\[\w+\] end", row.text), row.text
    key = "AKIA" + drawn(20, letters[:26])
    assert pii.proposals(f"key {key} end") == [("access_key", 4, 28)]
    assert pii.proposals("k" * 300) == [("access_key", 0, 300)]


def test_licences(spark):
    mit = next(t for n, k, t in licences.KNOWN if (n, k) == ("MIT", "text"))
    rows = [(1, mit.replace("MIT License", "MIT LICENCE\n\nCopyright (c) 2020 Some One", 1).replace(",", " ")), (2, None),
            (3, "text\nReleased under the  MIT licence\nmore"), (4, mit + " and more"), (5, ""), (6, "All rights reserved.")]
    got = {r.doc_id: (r.licence, r.notices) for r in licences.find_licences(
        spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {1: ("MIT", []), 2: (None, []), 3: (None, ["MIT"]), 4: (None, []), 5: (None, []),
                   6: ("LicenseRef-Proprietary", ["LicenseRef-Proprietary"])}


@pytest.mark.parametrize("line", ["Copyright (c) Jane Doe", "Copyright (c) Example, Inc. and its affiliates.", "© Jane Doe",
                                  " * Copyright © Jane Doe", "Copyright 2020 Jane Doe"])
def test_licences_with_any_copyright_line(spark, line):  # made-up owners
    rows = [(n, t.replace("\n", f"\n\n{line}\n\n", 1)) for n, k, t in licences.KNOWN if k == "text" and n != "Apache-2.0"]
    apache = dict((n, t) for n, _, t in reversed(licence_texts.long_texts()))["Apache-2.0"]
    rows.append(("Apache-2.0", apache.replace("Copyright [yyyy] [name of copyright owner]", line)))
    got = licences.find_licences(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert len(got) == len(rows) == 8 and all(r.licence == r.doc_id for r in got)


def test_long_licences(spark):
    names = ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"]
    texts = {n: t for n, _, t in reversed(licence_texts.long_texts())}
    rows = [(i, " ".join(texts[n].split("  "))) for i, n in enumerate(names)]
    rows.append((10, texts["Apache-2.0"].partition("END OF TERMS")[0] + "END OF TERMS AND CONDITIONS\n"))
    got = licences.find_licences(spark.createDataFrame(rows, "doc_id bigint, text string")).orderBy("doc_id")
    assert [r.licence for r in got.collect()] == names + ["Apache-2.0"]


def test_token_counts_equal_the_tokenizer(small_dir, spark):
    pieces = token_counts.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    low = min(s for _, s in pieces)
    whole = Tokenizer(models.Unigram([("<unk>", low), *((f"<0x{i:02X}>", low) for i in range(256)),
                                      *((p.replace(" ", "▁"), s) for p, s in pieces)], 0, True))
    texts = [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").limit(150).collect()]
    counter = token_counts.PieceCounter(pieces)
    for text in texts + ["  a  b ", "\n\n", "一\U0001f600x", "ﬁ▁▁b", "a" * 5_000]:
        assert counter.count(text) == len(whole.encode("▁" + text.replace(" ", "▁")).ids)
    assert counter.count(None) == counter.count("") == 0


def test_token_ties_prefer_the_longer_last_piece():
    counter = token_counts.PieceCounter([(" ", -1.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), (" ab", -4.0)])
    assert counter.count("ab") == 2  # " " and "ab" tie with three single pieces


def test_toxicity_on_held_out_labels(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(300)]
    rows = []
    for i in range(900):  # made-up texts; "zonk" words play the insults
        text = rng.choices(words, k=60)
        if i % 5 == 0:
            text[7], text[30] = rng.choice(["zonkig", "zonkul"]), "zonker"
        rows.append((i, " ".join(text), int(i % 5 == 0)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.fit_toxicity(docs.drop("toxic"), docs.filter("doc_id < 600"))
    scored = docs.filter("doc_id >= 600").withColumn("score", toxicity.toxicity(F.col("text"), model))
    assert scored.filter("(score >= 0.5) <> (toxic = 1)").count() <= 3
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id bigint, text string")
    assert toxicity.drop_toxic(odd, model).count() == 2
    assert toxicity.drop_toxic(odd, toxicity.fit_toxicity(docs, docs.limit(0))).count() == 2


def test_toxicity_scores_of_documents(spark, small_dir):
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    scored = jobs.document_toxicity(spark, small_dir).join(labels, "doc_id").filter("held_out")
    assert scored.filter("predicted = toxic").count() >= 0.95 * scored.count()


@pytest.mark.parametrize("block_words", [2_000_000, 30])
def test_leaks(spark, block_words):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghij", k=4)) for _ in range(500)]
    text = lambda n: rng.choices(words, k=n)
    items = [(i, text(rng.randint(12, 50))) for i in range(6)] + [(8, [])]
    rows, want = [], set()
    for i in range(60):
        doc = text(200)
        if i % 3 == 0:  # made-up leaks, every other one with some words changed
            item, own = items[i // 3 % 6][0], list(items[i // 3 % 6][1])
            if i % 2:
                for k in range(9, len(own), 10):
                    own[k] = "changed"
            at = rng.choice([0, 100, 200])
            doc[at:at] = own
            want.add((i, item))
        rows.append((i, " ".join(doc).title()))
    rows += [(90, None), (91, ""), (92, " ".join(items[0][1][:len(items[0][1]) // 2]))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in items] + [(9, None)], "item_id bigint, text string")
    found = decontaminate.find_leaks(docs, bench, block_words=block_words).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want
    assert decontaminate.drop_leaks(docs, bench).count() == len(rows) - len(want)
    assert decontaminate.drop_leaks(docs, bench.limit(0)).count() == len(rows)
    # Each row counts by its own text, whatever its id.
    leak, clean = " ".join(items[0][1]), " ".join(text(200))
    same = spark.createDataFrame([(None, leak), (None, clean), (1, leak), (1, clean)], "doc_id bigint, text string")
    kept = decontaminate.drop_leaks(same, bench, block_words=block_words).collect()
    assert sorted(((r.doc_id, r.text) for r in kept), key=str) == [(1, clean), (None, clean)]


@pytest.mark.parametrize("changed", [range(4, 13), range(37, 46), [*range(2, 7), *range(44, 48)]])
def test_leaks_with_edits_near_an_end(spark, changed):
    item = [f"w{i}" for i in range(50)]
    leak = ["changed" if i in changed else w for i, w in enumerate(item)]  # a made-up leak
    docs = spark.createDataFrame([(1, " ".join(["x"] * 30 + leak + ["y"] * 30))], "doc_id bigint, text string")
    bench = spark.createDataFrame([(7, " ".join(item))], "item_id bigint, text string")
    assert [tuple(r) for r in decontaminate.find_leaks(docs, bench).collect()] == [(1, 7, 0.82, 30, 80)]
    assert decontaminate.drop_leaks(docs, bench).count() == 0


def test_leaks_of_items_with_null_and_repeated_ids(spark):
    texts = [" ".join(f"{c}{i}" for i in range(20)) for c in "abcd"]
    large = 2 ** 60 + 1
    bench = spark.createDataFrame(list(zip([None, None, large, large], texts)), "item_id bigint, text string")
    docs = spark.createDataFrame([*enumerate(texts), (9, "clean")], "doc_id bigint, text string")
    found = decontaminate.find_leaks(docs, bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, None), (1, None), (2, large), (3, large)} and len(found) == 4
    assert [r.doc_id for r in decontaminate.drop_leaks(docs, bench).collect()] == [9]
    assert len(list(decontaminate._blocks(bench, "item_id", "text", 1_000))) == 1  # one pass over the documents


@pytest.mark.parametrize("length", [1, 2, 5, 9, 14, 15, 31, 59])
def test_every_leak_has_a_seed(length):
    rng = random.Random(length)
    item = [f"w{i}" for i in range(length)]
    seeds = decontaminate.rare_seeds({1: item}, {w: rng.randrange(1_000) for w in item}, 0.8)
    for _ in range(300):
        leak = list(item)
        for k in rng.sample(range(length), length // 5):
            leak[k] = "changed"
        assert any(tuple(leak[i:i + len(s)]) == s for s in seeds for i in range(length))
    if length > 5:  # changes as evenly spread as can be
        leak = ["changed" if i % 5 == 4 else w for i, w in enumerate(item)]
        assert any(tuple(leak[i:i + len(s)]) == s for s in seeds for i in range(length))


def test_licences_in_their_usual_forms(spark):  # made-up owners
    text = {n: t.split("\n", 1) for n, k, t in licences.KNOWN if k == "text" and n != "Apache-2.0"}
    owner = "\n\nCopyright (c) 2020, Example Corp.\nAll rights reserved.\n\n"
    mit, bsd = text["MIT"][1], text["BSD-3-Clause"][1]
    rows = [("MIT", mit), ("MIT", "The MIT License (MIT)" + owner + mit), ("MIT", owner + mit), ("BSD-3-Clause", owner + bsd),
            ("BSD-3-Clause", "BSD 3-Clause License" + owner + bsd),
            ("BSD-3-Clause", owner + re.sub("(?m)^[123][.]", " *", bsd)), ("Zlib", text["Zlib"][1]), ("BSL-1.0", text["BSL-1.0"][1]),
            (None, "own words"), (None, bsd + "\nand more"), (None, "The MIT License"), (None, None)]
    # Null and repeated ids keep the results of their own texts.
    for ids in (range(len(rows)), [None] * len(rows), [1] * len(rows)):
        docs = spark.createDataFrame([(i, t) for i, (_, t) in zip(ids, rows)], "doc_id long, text string")
        got = licences.find_licences(docs).collect()
        assert Counter(r["licence"] for r in got) == Counter(n for n, _ in rows)


def test_licence_scan_of_many_short_lines(spark):
    docs = spark.createDataFrame([(1, "copyright\n" + "-\n" * 200_000)] * 2, "doc_id long, text string")
    assert [tuple(r) for r in licences.find_licences(docs).collect()] == [(1, None, [], 0)] * 2


def test_span_selection_grows_with_the_text_only():
    class Sure:
        def probability(self, rows):
            return [1.0] * len(rows)

    model = pii.SpanModel(Sure(), {"secret": 0.5})
    line = "user a.b@c.de from 10.0.0.1 token=abcdef123456\n"  # an invented log line
    text = line * 20_000
    start = time.process_time()
    spans = model.select(text, pii.base_spans(text))
    assert len(spans) == 20_000 and time.process_time() - start < 20
