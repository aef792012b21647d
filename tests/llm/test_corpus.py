"""Mixing, packing, URL verdicts, preference pairs and the whole pipeline."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rentgrid.llm.hosts import judge_urls, spread_trust
from rentgrid.llm.mixing import mix_documents, mix_sources, source_targets, word_count
from rentgrid.llm.packing import cut_windows, pack_documents
from rentgrid.llm.preferences import format_preferences


def test_targets_share_the_excess_by_weight(spark):
    sizes = {"a": 10, "b": 1000, "B": 500, "c": 40, None: 300, "d": 0}
    found = {r.source: r.target for r in source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()}
    order = ["B", "a", "b", "c", "d", None]
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(order)}
    full, level = set(), 0.0
    while True:
        free = [s for s in order if s not in full]
        level = (1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)) / sum(weight[s] for s in free)
        above = {s for s in free if level * weight[s] > 2 * sizes[s]}
        if not above:
            break
        full |= above
    assert found == pytest.approx({s: 2 * sizes[s] if s in full else level * weight[s] for s in order})


def test_word_count_of_irregular_texts(spark):
    texts = [None, "", "  ", "a", " a\t\tb\r\n", "a\u00a0b c", "\x0bx\x0cy"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(word_count(F.col("text"))).collect()
    assert [r[0] for r in rows] == [0, 0, 0, 1, 2, 2, 2]


def test_mix_comes_near_its_targets(spark):
    rng = np.random.default_rng(1)
    rows = [(k, "w " * int(rng.integers(0, 60)), ["big", "small", None][int(rng.integers(0, 10)) // 5 if k % 9 else 2], "x") for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies string")
    found = mix_sources(docs).toPandas()
    assert len(found) == len(rows) and (found.taken <= 2 * found["size"]).all()
    by_source = found.groupby("source_size").agg(taken=("taken", "sum"), target=("target", "first"))
    assert (abs(by_source.taken - by_source.target) <= 60).all()
    again = mix_sources(docs.repartition(7)).toPandas()
    assert found.sort_values("doc_id").taken.tolist() == again.sort_values("doc_id").taken.tolist()
    repeated = mix_documents(docs).groupBy("doc_id").count().toPandas().set_index("doc_id")["count"]
    taken = found[found["size"] > 0].set_index("doc_id")
    assert (taken.taken // taken["size"])[lambda n: n > 0].to_dict() == repeated[repeated.index.isin(taken.index)].to_dict()
    assert repeated.max() <= 2
    assert mix_sources(docs.limit(0)).count() == 0


def test_cheapest_cuts_equal_full_search():
    rng = np.random.default_rng(2)
    for _ in range(30):
        places = np.cumsum(rng.integers(1, 9, 40))
        costs = rng.integers(0, 5, 40).astype(float)
        best, position = [0.0], [0, *places.tolist()]
        for k in range(1, 41):
            reach = [i for i in range(k) if position[k] - position[i] <= 16]
            best.append(min(best[i] + 16 - position[k] + position[i] for i in reach) + costs[k - 1])
        cuts = cut_windows(places, costs, 16)
        spans = np.diff([0, *cuts])
        assert spans.max() <= 16 and cuts[-1] == places[-1]
        assert (16 - spans).sum() + sum(costs[list(places).index(c)] for c in cuts) == pytest.approx(best[-1])


def test_packed_ids_come_back(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    texts = [None, "", "Hi there.", "don't <|endoftext|> stop", "é" * 3000, " " * 150_000, "ab" * 60_000, "One. Two! " * 900] + [f"Text {k}. " * k for k in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("length", F.lit("clash")).repartition(3)
    pieces = pack_documents(docs, folder).toPandas()
    for k, rows in pieces.sort_values("start").groupby("doc_id"):
        ids = np.array([*plain.encode(texts[k] or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for row in rows.itertuples():
            assert (row.start, row.doc_tokens, row.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + row.length].tobytes()))
            at += row.length
        assert at == len(ids)
    assert pieces.doc_id.nunique() == len(texts)
    ordered = pieces.sort_values(["sequence_id", "offset"])
    lengths = ordered.groupby("sequence_id").length.sum()
    assert (ordered.offset == ordered.groupby("sequence_id").length.cumsum() - ordered.length).all() and lengths.max() <= 1024
    assert sum(0 if n & (n - 1) == 0 else 1024 - n for n in lengths) < 0.03 * lengths.sum()


def test_url_rules_and_links(spark):
    rows = [
        (1, "http://a.example.org/en/15", None), (2, "HTTP://A.EXAMPLE.ORG?x", None), (3, "x://org/", ""), (4, None, None), (5, "no scheme", None),
        (6, "http://bad.com/de/x?y#z", '<a href="http://other.net/q">'), (7, "http://other.net/", "<a href='//BAD.com/z'>"), (8, "http://third.net/", "<a href=/local>"),
        (9, "http://example.org/es/", None), (10, "http://notorg/x", None),
        (11, "http://fine.com/fr/", None), (12, "http://good.com/fr/a", None),
    ]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {
        1: ("a.example.org", "/en/15", "example.org/en/1", "block"), 2: ("a.example.org", "", None, "block"), 3: ("org", "/", "org/", "allow"),
        4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("bad.com", "/de/x", "com/de/", "block"), 7: ("other.net", "/", None, "block"),
        8: ("third.net", "/", None, "allow"), 9: ("example.org", "/es/", "example.org/es/", "block"), 10: ("notorg", "/x", None, "allow"),
        11: ("fine.com", "/fr/", "com/fr/", "allow"), 12: ("good.com", "/fr/a", "com/fr/", "allow"),
    }


def test_trust_equals_matrix_powers(spark):
    links = [("a", "b", 2), ("a", "c", 1), ("b", "c", 1), ("c", "a", 3)]
    found = spread_trust(spark.createDataFrame(links, "host string, to string, links long"), spark.createDataFrame([("a", 4, 0), ("b", 0, 1)], "host string, trust long, distrust long"), steps=5)
    step = np.array([[0, 2 / 3, 1 / 3], [0, 0, 1], [1, 0, 0]]) * 0.85
    want = sum(np.array([1, 0, 0]) @ np.linalg.matrix_power(step, k) for k in range(6))
    assert {r.host: r.trust for r in found.collect()} == pytest.approx(dict(zip("abc", want)))


def test_many_small_blocked_sites_outweigh_one_large_allowed_site(spark):
    # Made-up hosts: "middle" is linked from the allowed site and links to all blocked ones.
    links = [("large", "middle", 1), ("large", "other", 9)] + [("middle", f"bad{k}", 1) for k in range(5)]
    seeds = [("large", 1000, 0)] + [(f"bad{k}", 0, 1) for k in range(5)]
    found = spread_trust(spark.createDataFrame(links, "host string, to string, links long"), spark.createDataFrame(seeds, "host string, trust long, distrust long"))
    middle = found.filter("host = 'middle'").first()
    assert (middle.trust, middle.distrust) == pytest.approx((0.085, 0.85))


def test_scores_travel_until_settled(spark):
    chain = [(f"h{k}", f"h{k + 1}", 1) for k in range(20)]
    ring = [("a", "b", 1), ("b", "a", 1)]
    seeds = spark.createDataFrame([("h20", 0, 1), ("a", 1, 0)], "host string, trust long, distrust long")
    found = {r.host: r for r in spread_trust(spark.createDataFrame(chain + ring, "host string, to string, links long"), seeds).collect()}
    assert {h: r.distrust for h, r in found.items() if r.distrust} == pytest.approx({f"h{k}": 0.85 ** (20 - k) for k in range(21)})
    assert (found["a"].trust, found["b"].trust) == pytest.approx((1 / (1 - 0.85**2), 0.85 / (1 - 0.85**2)), rel=1e-4)


def test_preference_pairs(spark):
    # Made-up conversations.
    schema = "conv_id long, turn long, role string, text string, prompt string"
    shared = [(1, 0, "user", "Hi", "x"), (1, 1, "assistant", "Hello", "x")]
    chosen = spark.createDataFrame([*shared, (1, 2, "user", "Why?", "x"), (1, 3, "assistant", "Because.", "x"), (2, 0, "user", None, "x"), (3, 0, "user", "only here", "x"), (None, 0, "user", "a", "x")], schema)
    rejected = spark.createDataFrame([*shared, shared[0], (1, 2, "user", "Why?", "x"), (1, 3, "assistant", "No", "x"), (2, 0, "user", None, "x")], schema)
    found = {r.conv_id: r for r in format_preferences(chosen, rejected).collect()}
    assert set(found) == {1, 2}
    one = found[1]
    assert one.n_shared_turns == 3 and one.prompt.endswith("Why?<|end|>\n")
    assert one.chosen == "<|assistant|>\nBecause.<|end|>\n"
    assert [one.rejected[s.start : s.end] for s in one.rejected_spans] == ["No<|end|>\n"]
    assert (found[2].chosen, found[2].rejected, found[2].chosen_spans) == ("", "", [])


def test_pipeline_keeps_documents_in_form(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns
    pieces = corpus_pipeline.run(spark, sf0001)
    assert 0 < pieces.select("doc_id").distinct().count() < docs.count()
