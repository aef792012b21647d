"""Quality rules on text statistics, and an isolation forest for documents that no single rule catches."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgrid.llm.arrow_text import slices, text_bytes
from rentgrid.llm.samples import hashed_sample
from rentgrid.llm.words import BLANK, LEAD, SHINGLE, find_words, hash_shingles, hash_words
from rentgrid.operators.quantiles import exact_quantiles
from rentgrid.session import cut_lineage

FEWEST_WORDS = 10
MOST_REPEATED_PERCENT = 20
#: Share of the good labelled documents that the forest's threshold keeps.
GOOD_KEPT = 0.99
#: Share of documents labelled bad in what a tree sees: rare, as the forest expects of anomalies.
BAD_SHARE = 0.03
#: Rows that the trees are grown from: a bounded sample, since each tree splits only a few hundred.
FOREST_ROWS = 20_000
STEP_BYTES = 1 << 22
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks", "n_lines")

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_UPPER = np.zeros(256, bool)
_UPPER[ord("A") : ord("Z") + 1] = True
_MARK = np.array([chr(b) in string.punctuation for b in range(256)])


def repeated_words(runs: np.ndarray, words: int) -> int:
    """Words inside five-word runs that occur at least twice; ``runs`` holds the hash of each run."""
    order = np.argsort(runs, kind="stable")
    ordered = runs[order]
    same = ordered[1:] == ordered[:-1]
    if not same.any():
        return 0
    twice = np.zeros(len(runs), bool)
    twice[1:] = same
    twice[:-1] |= same
    change = np.zeros(words + 1, np.int64)
    at = order[twice]
    change[at] += 1
    np.subtract.at(change, at + SHINGLE, 1)
    return int((np.cumsum(change) > 0).sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def text_counts(texts: pa.Array) -> pa.Array:
    """The rule statistics of whole texts; null texts have none."""
    data, offsets = text_bytes(texts)
    parts = []
    for a, b in slices(offsets, STEP_BYTES):
        part, ends = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        words = find_words(part, ends)
        runs, first = hash_shingles(hash_words(part, words, ignore_case=False), words.first, short_texts=False)
        n = np.diff(words.first)

        def within(test: np.ndarray, ends=ends) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(test)])[ends])

        repeats = [repeated_words(runs[first[k] : first[k + 1]], int(n[k])) if n[k] > SHINGLE else 0 for k in range(b - a)]
        lines = [repeated_lines(t or "") for t in texts.slice(a, b - a).to_pylist()]
        parts.append([n, within(LEAD[part] & ~BLANK[part]), within(_SYMBOL[part]), lines, repeats, within(_UPPER[part]), within(_MARK[part]), within(part == 10)])
    columns = [np.concatenate([np.zeros(0, np.int64), *(np.asarray(p[k], np.int64) for p in parts)]) for k in range(len(COUNTS))]
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=list(COUNTS))


@dataclass
class IsolationForest:
    """Random axis-parallel trees; anomalies are separated after few splits."""

    feature: np.ndarray
    split: np.ndarray
    leaf_depth: np.ndarray
    usual: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Between 0 and 1; higher is more unusual."""
        total = np.zeros(len(rows))
        at_row = np.arange(len(rows))
        for feature, split, depth in zip(self.feature, self.split, self.leaf_depth):
            node = np.zeros(len(rows), np.int64)
            while True:
                inner = feature[node] >= 0
                if not inner.any():
                    break
                right = rows[at_row, np.maximum(feature[node], 0)] >= split[node]
                node = np.where(inner, 2 * node + 1 + right, node)
            total += depth[node]
        return 2.0 ** (-total / len(self.feature) / self.usual)


def _expected_depth(n: int) -> float:
    """Mean depth of an unsuccessful search in a random binary tree of ``n`` rows."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else 1.0


def grow_forest(rows: np.ndarray, weights: np.ndarray, trees: int = 100, sample: int = 256, seed: int = 11) -> IsolationForest:
    """Trees over random subsamples, drawn with the given weights."""
    rng = np.random.default_rng(seed)
    sample = min(sample, np.count_nonzero(weights))
    height = max(1, int(np.ceil(np.log2(max(sample, 2)))))
    nodes = 2 ** (height + 1) - 1
    feature, split, depth = np.full((trees, nodes), -1), np.zeros((trees, nodes)), np.zeros((trees, nodes))
    for t in range(trees):
        waiting = [(0, rows[rng.choice(len(rows), sample, replace=False, p=weights / weights.sum())], 0)]
        while waiting:
            node, part, level = waiting.pop()
            varied = np.flatnonzero(part.min(axis=0) < part.max(axis=0)) if len(part) else np.zeros(0, int)
            if level == height or not len(varied):
                depth[t, node] = level + _expected_depth(len(part))
                continue
            f = rng.choice(varied)
            at = rng.uniform(part[:, f].min(), part[:, f].max())
            right = part[:, f] >= at
            feature[t, node], split[t, node] = f, at
            waiting += [(2 * node + 1, part[~right], level + 1), (2 * node + 2, part[right], level + 1)]
    return IsolationForest(feature, split, depth, max(_expected_depth(sample), 1.0))


def rule_shares(counts: str) -> list[Column]:
    """Length-independent statistics of a text, from its counts."""
    c = F.col(counts)
    words, chars = F.greatest(c["n_words"], F.lit(1)), F.greatest(c["word_chars"], F.lit(1))
    return [
        F.log1p(c["n_words"].cast("double")),
        c["word_chars"] / words,
        c["n_symbols"] / chars,
        c["n_dup_lines"] / (c["n_lines"] + 1),
        c["n_repeat_words"] / words,
        c["n_upper"] / chars,
        c["n_marks"] / chars,
        c["n_lines"] / words,
    ]


def judge_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """Rule statistics of every row, ``base_failed``, ``unusual`` (0 to 1) and ``kept``.

    A text fails the fixed rules with too few words or too many repeated ones. Of the rest, those
    are dropped that an isolation forest finds more unusual than nearly all documents labelled good
    (``label_col`` 1). The trees split a bounded sample of labelled documents in which bad ones are
    made rare, so that frequent kinds of junk stand out as well. Null texts count as empty, so they fail. Without
    good labels, the fixed rules alone decide. Other columns of ``docs`` are ignored; repeated rows repeat their result.
    """
    count = F.arrow_udf(text_counts, "struct<" + ",".join(f"{c}:long" for c in COUNTS) + ">").asNondeterministic()
    counted = docs.select(F.col(id_col), count(F.col(text_col).cast("string")).alias("counts"))
    counted = cut_lineage(counted.select(id_col, "counts", F.array(*rule_shares("counts")).alias("shares")))
    failed = (F.col("counts.n_words") < FEWEST_WORDS) | (100 * F.col("counts.n_repeat_words") > MOST_REPEATED_PERCENT * F.col("counts.n_words"))
    rows = counted.select(id_col, "counts", "shares", failed.alias("base_failed"))
    known = labels.filter(F.col(label_col).isNotNull()).groupBy(id_col).agg(F.min(F.col(label_col)).alias("label"))
    labelled = cut_lineage(rows.filter("not base_failed").join(known, id_col).select(id_col, "shares", "label"))
    sample = hashed_sample(labelled, id_col, FOREST_ROWS).select("shares", "label").toPandas()
    is_good = sample["label"].to_numpy() == 1
    if is_good.sum() < 2:
        return rows.select(id_col, "counts.*", "base_failed", F.lit(0.0).alias("unusual"), (~F.col("base_failed")).alias("kept"))
    weights = np.where(is_good, 1.0, BAD_SHARE * is_good.sum() / max((~is_good).sum(), 1))
    forest = grow_forest(np.stack(sample["shares"].to_list()).astype(float), weights)

    @F.arrow_udf("double")
    def unusual(shares: pa.Array) -> pa.Array:
        flat = shares.flatten().to_numpy(zero_copy_only=False).reshape(len(shares), -1)
        return pa.array(forest.score(flat) if len(flat) else np.zeros(0))

    score = unusual.asNondeterministic()
    good = labelled.filter("label = 1").select("label", score("shares").alias("unusual"))
    limit = exact_quantiles(good, ["label"], "unusual", {"limit": GOOD_KEPT}).first().limit
    rows = rows.withColumn("unusual", score("shares"))
    kept = ~F.col("base_failed") & (F.col("unusual") <= limit)
    return rows.select(id_col, "counts.*", "base_failed", "unusual", kept.alias("kept"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics and verdict of every document."""
    judged = judge_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "unusual")
