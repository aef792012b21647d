"""Periodic runs against a direct search, with irregular texts."""

import hashlib
import random
import re

import numpy as np

from rentgrid.llm.repetitions import find_repetitions, summarize_repetitions, text_runs
from rentgrid.llm.suffixes import SuffixIndex

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(words):
    """All runs by comparing every word with the one q places on, for every q."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end + q - at
            if end > at and length >= max(6, 4 * q) and not any(q % p == 0 and words[at : at + length - p] == words[at + p : at + length] for p in range(1, q)):
                found[at, length] = q
            at = end + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def made_up_texts():
    """Invented words with repeated stretches inside each other, copies and odd texts."""
    rng = random.Random(11)
    texts = [None, "", " \n\t", "a", "a a a a a a", "a a a a a", "a b " * 3, "a b " * 4, "é é " * 9, "A a " * 7, "x" * 50_000, "\x0ba\x0c" * 8]
    for _ in range(150):
        words = []
        while len(words) < rng.choice([10, 40, 150]):
            part = [rng.choice("abcde") for _ in range(rng.randrange(1, 9))]
            part = part * rng.choice([1, 1, 2, 5]) + [rng.choice("xyz")] * rng.randrange(2)
            words += part * rng.choice([1, 1, 1, 4, 6]) + part[: rng.randrange(len(part))]
        texts.append("".join(w + rng.choice([" ", "  ", "\n"]) for w in words))
    return texts + texts[20:25] + [" ".join(f"w{k % 3000}" for k in range(14_000))]


def test_runs_equal_a_direct_search(spark):
    texts = made_up_texts()
    rows = [(k, t, "clash", 1) for k, t in enumerate(texts)] + [(None, "b b b b b b b", "clash", 1), (4, texts[4], "clash", 1)]
    found = find_repetitions(spark.createDataFrame(rows, "doc_id int, text string, runs string, n_words int").repartition(3))
    flat = {r.doc_id: r for r in summarize_repetitions(found).collect()}
    result = found.collect()
    assert len(result) == len(rows)
    for row in result:
        words = WORD.findall((rows[-2][1] if row.doc_id is None else texts[row.doc_id]) or "")
        want = plain_runs(words) if len(words) < 10_000 else [(0, 14_000, 3000)]
        assert row.n_words == len(words) and [tuple(r) for r in row.runs] == want
        dropped = {i for start, length, q in want for i in range(start + q, start + length)}
        kept = " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert row.collapsed == kept
        line = flat[row.doc_id]
        listed = "".join(f"{a},{b},{c}\n" for a, b, c in want)
        assert line.runs_sha256 == hashlib.sha256(listed.encode()).hexdigest() and line.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()
        best = min(want, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        exponent = 1000 * best[1] // best[2] if want else None
        assert (line.n_runs, line.start, line.length, line.period, line.exponent_milli) == (len(want), *best, exponent)


def test_runs_do_not_depend_on_the_texts_indexed_together():
    codes = np.random.default_rng(9).integers(0, 2, 3000)
    first = np.array([0, 0, 40, 45, 1000, 2999, 3000])
    want = [(start + a, length, q) for a, b in zip(first, first[1:]) for start, length, q in plain_runs(codes[a:b].tolist())]
    for together in (1, 50, 1 << 17):
        assert [tuple(r) for r in text_runs(codes, first, together).tolist()] == want


def test_no_rows(spark):
    assert summarize_repetitions(find_repetitions(spark.createDataFrame([], "doc_id long, text string"))).count() == 0


def test_next_occurrences_equal_a_scan():
    symbols = np.append(np.random.default_rng(3).integers(1, 4, 500), 0)
    index = SuffixIndex(symbols)
    text = symbols.tolist()
    assert [text[i:] for i in index.suffixes] == sorted(text[i:] for i in range(len(text)))
    for level in (0, 1, 2, 3):
        width = 1 << level
        start = np.arange(0, 480, 3)
        want = [next((k for k in range(i + 1, len(text)) if text[k : k + width] == text[i : i + width]), -1) for i in start.tolist()]
        assert index.next_occurrences(level, start).tolist() == want
