"""Packed sequences give back the tokens that the tokenizer makes of each text."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidings.llm import packing

TEXTS = [
    None, "", " ", "\n\n", "Hello, world!  It's  fine.", "It's 'quoted' (really?!), isn't it...", "word " * 3000,
    "ÉTÉ Straße ΣΑΣ İstanbul été.", "no break space\x1cseparator\x85line", "<|endoftext|> <|ENDOFTEXT|> a<|startoftext|>b.",
    "日本語、テスト。 1,234.56 x2", "é ́ combining", "a" * 5000, "tail.,;:!? ?!;:,. .", "\U0001f600\U0001f600 smile!",
    "Hello, world!  It's  fine.", "tab\tand\rreturn\x0bfeed\x0c",
]


@pytest.mark.parametrize("name, length", [("word_bpe_49k.json", 64), ("byte_bpe_50k.json", 50), ("word_bpe_49k.json", 1 << 20)])
def test_sequences_give_back_the_tokens(spark, name, length):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    docs = spark.createDataFrame([(i if i % 4 else None, t, 1) for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, ids int").repartition(3)
    pieces = packing.pack_documents(docs, path, end_id=1, length=length).collect()

    sequences = defaultdict(list)
    for p in pieces:
        sequences[p["sequence_id"]].append((p["offset"], p["ids"]))
    sizes = []
    whole = b""
    for k in range(len(sequences)):
        at = 0
        for offset, ids in sorted(sequences[k]):
            assert offset == at and ids
            at += len(ids) // 4
            whole += ids
        sizes.append(at)
    full = [s for s in sizes if s == length]
    assert sizes[:len(full)] == full and all(s < length and s & (s - 1) == 0 for s in sizes[len(full):])

    tokenizer = Tokenizer.from_file(path)
    expected = [tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for t in TEXTS]
    by_id = defaultdict(list)
    for p in pieces:
        by_id[p["doc_id"]].append((p["sequence_id"], p["offset"], p["start"], p["ids"], p["doc_tokens"]))
    for i, ids in enumerate(expected):
        if i % 4:
            own = sorted(by_id[i])
            assert b"".join(p[3] for p in own) == np.array(ids, "<u4").tobytes()
            assert [p[2] for p in own] == np.cumsum([0] + [len(p[3]) // 4 for p in own])[:-1].tolist()
            assert {p[4] for p in own} == {len(ids)}
    assert Counter(np.frombuffer(whole, "<u4").tolist()) == Counter(x for ids in expected for x in ids)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1).collect() == []
