"""Exact duplicates against a dictionary of normalised texts, with tiny tables and clashing hashes."""

import hashlib
import random
import re

import numpy as np
import pytest

from rentgrid.llm import exact_copies as module
from rentgrid.llm.exact_copies import ContentTable, even_blanks, exact_copies


def made_up_rows():
    """Invented texts: copies with other blanks, one very frequent text and odd rows."""
    rng = random.Random(7)
    texts = [None, "", " ", "\n\n", "a b", "a\t\tb", "a b ", "A b", "a b", "é", "x" * 3000, "x" * 3000, "x" * 2999 + "y"]
    pool = [" ".join(rng.choices(["one", "two", "drei"], k=rng.randrange(1, 9))) for _ in range(80)]
    texts += [rng.choice(pool).replace(" ", rng.choice([" ", "\n", " \t"])) for _ in range(400)] + ["very common"] * 500
    order = rng.sample(range(len(texts)), len(texts))
    return list(zip(order, texts)) + [(None, "a b"), (None, "only here"), (None, "only here"), (order[0], texts[0])]


@pytest.mark.parametrize("table_bytes,crowd,sent,key_bytes", [(1 << 26, 64, 1 << 20, 8), (1500, 3, 0, 1)])
def test_groups_equal_a_dictionary(spark, monkeypatch, table_bytes, crowd, sent, key_bytes):
    monkeypatch.setattr(module, "CROWD_ROWS", crowd)
    monkeypatch.setattr(module, "BROADCAST_KEYS", sent)
    rows = made_up_rows()
    groups = {}
    for doc, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc)
    want = []
    for text, docs in groups.items():
        named = [d for d in docs if d is not None]
        keep = min(named, default=None)
        stays = [d == keep and d not in docs[:k] for k, d in enumerate(docs)]
        want += [(d, keep, len(docs), s, hashlib.sha256(text.encode()).hexdigest()) for d, s in zip(docs, stays)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id int, text string, row int, key string").repartition(5)
    found = [tuple(r) for r in exact_copies(docs, table_bytes=table_bytes, key_bytes=key_bytes).collect()]
    assert sorted(found, key=str) == sorted(want, key=str)


def test_no_rows(spark):
    assert exact_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_full_table_refuses_only_new_texts():
    table = ContentTable(10)
    assert table.first_with(5, b"longer than ten", 1) == 1
    assert table.first_with(5, b"other", 2) is None and table.first_with(5, b"longer than ten", 3) == 1
    table = ContentTable(1 << 20)
    assert [table.first_with(k % 7, str(k).encode(), k) for k in range(5000)] == list(range(5000))
    assert [table.first_with(k % 7, str(k).encode(), -1) for k in range(5000)] == list(range(5000))


def test_blanks_at_the_edges_of_texts():
    texts = ["a  ", "  b", "", " \n", "\n", "c"]
    offsets = np.cumsum([0, *map(len, texts)])
    data, ends = even_blanks(np.frombuffer("".join(texts).encode(), np.uint8), offsets)
    assert [bytes(data[a:b]).decode() for a, b in zip(ends, ends[1:])] == ["a ", " b", "", " ", " ", "c"]
