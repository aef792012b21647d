"""Collocations against a count over plain Python lists."""

import random
import re
from collections import Counter

import pytest

from rentgrid.llm import phrases
from rentgrid.llm.phrases import mine_phrases

LOWER = {c: c + 32 for c in range(65, 91)}


def plain_phrases(rows, longest, least, best):
    counts, words = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in range(1, longest + 1):
                counts.update((lang, *found[k : k + size]) for k in range(len(found) - size + 1))
    common = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}

    def covered(p):
        return any(
            q[0] == p[0] and len(q) > len(p) and 100 * b >= 80 * common[p] and any(q[k : k + len(p) - 1] == p[1:] for k in range(1, len(q)))
            for q, b in common.items()
        )

    out = []
    for lang in words:
        ranked = []
        for p, a in common.items():
            if p[0] == lang and not covered(p):
                cuts = [(counts[p[: k + 1]], counts[(lang, *p[k + 1 :])]) for k in range(1, len(p) - 1)]
                score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
                ranked.append((-score, -a, " ".join(p[1:]).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:best], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


def made_up_rows():
    """Invented texts with frequent runs of words, copies and odd rows."""
    rng = random.Random(5)
    runs = ["New York City hall", "a b", "a a a", "b a b a", "École du soir", "x y z", "of the", "of the day"]
    rows = [(None, None), ("en", ""), (None, " \t "), ("en", "...!"), ("en", "solo"), ("", "a b a b")]
    for k in range(300):
        parts = [rng.choice(runs) if rng.random() < 0.7 else f"w{rng.randrange(40)}" for _ in range(rng.randrange(1, 30))]
        text = "".join(part + rng.choice([" ", " ", "  ", "\t", ". ", ",", "\n", "\x0b", "-"]) for part in parts)
        rows.append((rng.choice(["en", "en", "fr", None]), text if k % 3 else text.upper()))
    return rows + rows[-20:] + [("en", "of the day " * 5000)]


@pytest.mark.parametrize("sent,block", [(1 << 20, 1 << 22), (0, 1000)])
def test_phrases_equal_plain_counts(spark, monkeypatch, sent, block):
    monkeypatch.setattr(phrases, "BROADCAST_GROUPS", sent)
    monkeypatch.setattr(phrases, "BLOCK_BYTES", block)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, phrase string").repartition(3)
    found = sorted(tuple(r) for r in mine_phrases(docs, least=5, best=25).collect())
    assert found == plain_phrases(rows, 4, 5, 25)


def test_no_rows_and_no_words(spark):
    assert mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
    assert mine_phrases(spark.createDataFrame([("en", None)], "lang string, text string")).count() == 0
