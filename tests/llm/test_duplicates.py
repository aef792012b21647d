"""Near-duplicate documents and vectors against brute force, with irregular rows."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from rentgrid.llm import near_text, near_vectors
from rentgrid.llm.arrow_text import whole_groups
from rentgrid.llm.components import connected_components
from rentgrid.llm.near_text import near_duplicates, similar_classes, super_minhash, without_near_duplicates
from rentgrid.llm.near_vectors import near_vectors as link_vectors

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def components(nodes, linked):
    """Smallest reachable node by repeated passes over all pairs."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if root[a] != root[b] and linked(a, b):
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def shingles(text):
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def made_up_texts():
    """Invented words: copies, edited copies, a shared passage and odd texts."""
    rng = random.Random(3)
    words = [f"w{k}" for k in range(300)] + ["É", "ß", "naïve"]
    passage = " ".join(rng.choices(words, k=40))
    texts = [None, "", " \t\n", "one", "One", "one two three four", "x" * 70_000, "a b c d e", "A b\u00a0c d e"]
    for _ in range(12):
        base = rng.choices(words, k=rng.choice([9, 60, 200]))
        texts += [" ".join(base), "\n".join(base).upper(), passage + " " + " ".join(base)]
        for edits in range(1, 7):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "new"
            texts.append("  ".join(copy))
    return texts


@pytest.mark.parametrize("rows_in_block,shingles_in_block", [(1000, 2_000_000), (4, 500)])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, rows_in_block, shingles_in_block):
    monkeypatch.setattr(near_text, "BLOCK_ROWS", rows_in_block)
    monkeypatch.setattr(near_text, "BLOCK_SHINGLES", shingles_in_block)
    texts = made_up_texts()
    rows = [(k, t, "extra", -1) for k, t in enumerate(texts)]
    rows += [rows[12], (None, texts[12], "extra", -1)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, band string, component_id int")).collect()
    sets = [shingles(t) for t in texts]
    root = components(range(len(texts)), lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]))
    assert len(found) == len(rows)
    for row in found:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert (row.n_shingles, row.component_id, row.kept) == (len(sets[row.doc_id]), root[row.doc_id], root[row.doc_id] == row.doc_id)


def test_pairs_dealt_into_different_blocks_meet(spark, monkeypatch):
    monkeypatch.setattr(near_text, "BLOCK_ROWS", 1)
    rows = []
    for k in range(2000):  # made-up words; 30 of 40 shingles are shared
        words = [f"w{k}x{j}" for j in range(44)]
        rows += [(2 * k, " ".join(words[:39])), (2 * k + 1, " ".join(words[:34] + words[39:]))]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [r.doc_id for r in found.filter("component_id <> doc_id - doc_id % 2").collect()] == []


def test_one_document_of_each_group_stays(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(5, text), (2, text.upper()), (2, text.upper()), (7, "other"), (8, None), (None, text)], "doc_id long, text string")
    assert sorted(str(r.doc_id) for r in without_near_duplicates(docs).collect()) == ["2", "7", "8", "None"]


def test_signatures_estimate_the_shared_part():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    a, b = super_minhash([pool[:2000], pool[500:2500]])
    assert abs((a == b).mean() - 0.6) < 0.13
    assert (super_minhash([pool[:1]])[0] < 2**64 - 1).all()


def test_similar_classes_follow_chains():
    sets = [np.arange(k, k + 100, dtype=np.uint64) for k in (0, 10, 20, 30, 500, 40)]
    assert similar_classes(sets).tolist() == [0, 0, 0, 0, 4, 0]


def test_components_of_a_chain_a_star_and_loops(spark):
    chain = [(k, k + 1) for k in range(60)]
    star = [(1000, k) for k in range(1001, 1300)]
    found = connected_components(spark.createDataFrame([*chain, *star, (7, 7), (5000, 5000), (None, 3)], "a long, b long"))
    result = {r.node: r.component for r in found.collect()}
    assert result == {**{k: 0 for k in range(61)}, **{k: 1000 for k in range(1000, 1300)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_empty_tables(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


@pytest.mark.parametrize("block", [2048, 16])
def test_vector_links_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", block)
    rng = np.random.default_rng(4)
    rows = []
    for group in range(25):
        base = rng.normal(size=24)
        for _ in range(60 if group == 0 else rng.integers(1, 5)):
            rows.append((base * rng.uniform(0.5, 2) + rng.normal(size=24) * 0.03).tolist())
    rows = [(k, v, k % 2 if k > 60 else 0) for k, v in enumerate(rows)]
    rows += [(900 + k, rows[3][1], 0) for k in range(3)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None, *[1.0] * 23], [float("inf")] * 24]
    rows += [(950 + k, v, 0) for k, v in enumerate(odd)] + [(960, rows[0][1], None), (961, [1e200] * 3, 0), (962, [1e200] * 3, 0), (963, [1.0] * 2, 0)]
    found = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))

    def usable(row):
        return row[2] is not None and row[1] and all(x is not None and np.isfinite(x) for x in row[1]) and any(row[1])

    by_id = {r[0]: r for r in rows}

    def linked(a, b):
        a, b = by_id[a], by_id[b]
        if a[0] == b[0] or not usable(a) or not usable(b) or a[2] != b[2] or len(a[1]) != len(b[1]):
            return False
        x, y = (np.array(v) / max(map(abs, v)) for v in (a[1], b[1]))
        return x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.98

    root = components(by_id, linked)
    want = {k: (sum(linked(k, j) for j in by_id), root[k], root[k] == k) for k in by_id}
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found.collect()} == want


def test_isolated_pairs_in_a_dense_label_are_found(spark):
    rng = np.random.default_rng(8)
    centre = rng.normal(size=64)
    base = centre / np.linalg.norm(centre) * 3 + rng.normal(size=(10_000, 64)) / 8  # cosines of about 0.9
    base /= np.linalg.norm(base, axis=1)[:, None]
    aside = rng.normal(size=(500, 64))
    aside -= (aside * base[:500]).sum(axis=1)[:, None] * base[:500]
    near = 0.981 * base[:500] + np.sqrt(1 - 0.981**2) * aside / np.linalg.norm(aside, axis=1)[:, None]
    vectors = np.concatenate([base, near])
    want = {}
    for a in range(0, len(vectors), 3000):
        x, y = np.nonzero(vectors[a : a + 3000] @ vectors.T >= near_vectors.SIMILAR)
        want |= {int(k): int(n) - 1 for k, n in zip(*np.unique(x + a, return_counts=True)) if n > 1}
    found = link_vectors(spark.createDataFrame(pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors), "label": np.zeros(len(vectors), int)})))
    assert len(want) >= 1000
    assert {r.vec_id: r.n_links for r in found.filter("n_links > 0").collect()} == want


def test_whole_groups_never_split():
    keys = np.repeat(np.arange(50), np.random.default_rng(2).integers(1, 40, 50))
    batches = pa.table({"k": keys}).to_batches(max_chunksize=7)
    tables = list(whole_groups(iter(batches), ["k"], rows=30))
    assert np.concatenate([t.column("k").to_numpy() for t in tables]).tolist() == keys.tolist()
    assert all(a.column("k")[-1] != b.column("k")[0] for a, b in zip(tables, tables[1:]))
