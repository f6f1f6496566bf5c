"""Lexicon text files and the dashboard's published inputs."""

from __future__ import annotations

import tempfile
from tidings.plans import dashboard
from tidings.sources import tables as tb
from tidings.sources.lexicon_file import read_lexicon_tsv, write_lexicon_tsv


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_lexicon_text_round_trip(spark, small_dir):
    lex = tb.read_table(spark, small_dir, "lexicon").select("token", "valence", "stdev", "ratings")
    path = tempfile.mkdtemp(prefix="lexicon-") + "/lexicon"
    write_lexicon_tsv(lex, path)
    back = read_lexicon_tsv(spark, path)
    assert _rows(back) == _rows(lex)


def test_lexicon_text_keeps_quotes_and_skips_blank_lines(spark):
    # Made-up lexicon lines for the test: emoticon tokens with quotes and commas.
    path = tempfile.mkdtemp(prefix="lexicon-") + "/lexicon.txt"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('"-)\t-0.5\t0.5\t[-1, 0]\n\n:\'(\t-2.2\t0.6\t[-2, -3]\nhappy,\t2.7\t0.64\t[3, 2]\n')
    got = {r["token"]: (r["valence"], list(r["ratings"])) for r in read_lexicon_tsv(spark, path).collect()}
    assert got == {'"-)': (-0.5, [-1, 0]), ":'(": (-2.2, [-2, -3]), "happy,": (2.7, [3, 2])}
