"""Phrase collocations by SETM: sorted occurrence relations, merge-joined with their neighbours level by level."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rentgrid.llm.arrow_text import slices, text_bytes
from rentgrid.llm.scratch import ScratchTables
from rentgrid.llm.words import LOWER, find_words, word_codes
from rentgrid.operators.joins import join_totals
from rentgrid.session import cut_lineage

LONGEST = 4
LEAST_COUNT = 30
#: A phrase goes if a longer one that holds it has at least this percentage of its occurrences.
COVERED_PERCENT = 80
BEST_PER_LANG = 2000
#: Frequent groups sent to every executor in one go (24 bytes each); more are joined to the blocks instead.
BROADCAST_GROUPS = 1 << 20
#: Text bytes in one block of an occurrence relation.
BLOCK_BYTES = 1 << 21

_PIECE_END = np.zeros(256, bool)
_PIECE_END[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BETWEEN = _PIECE_END.copy()
_BETWEEN[[0x20, 0x09]] = True
_SMALL = LOWER.astype(np.uint8)

#: A block of occurrences in text order: ``step`` is the distance to the occurrence before (more than
#: one across pieces), ``code`` the group in this block, whose keys are ``left[code]`` and ``right[code]``.
_RELATION = "block long, step array<int>, code array<int>, left array<long>, right array<long>, n array<long>"


def _arrays(block: int, columns: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x)) for x in columns]
    return pa.RecordBatch.from_arrays([pa.array([block], pa.int64()), *lists], ["block", *names])


def _word_relation(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Blocks of word occurrences; a word's two keys are a 128-bit digest of its language and letters."""
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        langs = batch.column(0).dictionary_encode()
        names, lang_of = langs.dictionary.to_pylist(), langs.indices.to_numpy()
        data, offsets = text_bytes(batch.column(1))
        for a, b in slices(offsets, block_bytes):
            part, ends = _SMALL[data[offsets[a] : offsets[b]]], offsets[a : b + 1] - offsets[a]
            words = find_words(part, ends, _BETWEEN)
            size = len(words.start)
            if not size:
                continue
            piece = np.cumsum(_PIECE_END[part], dtype=np.int32)[words.start]
            step = np.ones(size, np.int32)
            step[1:] += piece[1:] != piece[:-1]
            step[words.first[:-1][np.diff(words.first) > 0]] = 2
            word, distinct = word_codes(part, words, _BETWEEN)
            lang = np.repeat(lang_of[a:b], np.diff(words.first)).astype(np.int64)
            group, code, count = np.unique(lang * len(distinct) + word, return_inverse=True, return_counts=True)
            word = distinct.take(pa.array(group % len(distinct))).cast(pa.string())
            lang = pa.array(names, pa.string()).take(pa.array(group // len(distinct)))
            digest = b"".join(
                hashlib.blake2b(f"{len(x)}:{x}{w}".encode(), digest_size=16).digest() for x, w in zip(lang.to_pylist(), word.to_pylist())
            )
            keys = np.frombuffer(digest, np.int64).reshape(-1, 2)
            rows = _arrays(block, [step, code.astype(np.int32), keys[:, 0].copy(), keys[:, 1].copy(), count], ["step", "code", "left", "right", "n"])
            for name, values in (("lang", lang), ("word", word)):
                rows = rows.append_column(name, pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values))
            yield rows
            block += 1


def longer_occurrences(step: np.ndarray, code: np.ndarray, ids: np.ndarray) -> list[np.ndarray]:
    """The relation of phrases one word longer: a merge join of the sorted relation with itself.

    ``ids`` holds the id of each frequent group of the block and -1 for others, whose occurrences go
    first. Two occurrences at adjacent places of one piece then make a longer one.
    """
    place = np.cumsum(step, dtype=np.int64)
    kept = np.flatnonzero(ids[code] >= 0)
    place, code = place[kept], code[kept].astype(np.int64)
    at = np.flatnonzero(place[1:] == place[:-1] + 1)
    pair, new, count = np.unique(code[at] * len(ids) + code[at + 1], return_inverse=True, return_counts=True)
    step = np.diff(place[at], prepend=0).astype(np.int32)
    return [step, new.astype(np.int32), ids[pair // len(ids)], ids[pair % len(ids)], count]


def _lookup(left: np.ndarray, right: np.ndarray, ids: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function from keys to the id of their group, or -1."""
    lefts, rights = np.unique(left), np.unique(right)
    key = np.searchsorted(lefts, left) * len(rights) + np.searchsorted(rights, right)
    order = np.argsort(key)
    key, ids = key[order], ids[order]

    def find(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        if not len(ids):
            return np.full(len(x), -1)
        i = np.minimum(np.searchsorted(lefts, x), len(lefts) - 1)
        j = np.minimum(np.searchsorted(rights, y), len(rights) - 1)
        wanted = i * len(rights) + j
        at = np.minimum(np.searchsorted(key, wanted), len(key) - 1)
        return np.where((lefts[i] == x) & (rights[j] == y) & (key[at] == wanted), ids[at], -1)

    return find


def _values(batch: pa.RecordBatch, name: str, row: int) -> np.ndarray:
    return batch.column(name)[row].values.to_numpy(zero_copy_only=False)


def _next_level(relation: DataFrame, frequent: DataFrame) -> DataFrame:
    """Occurrences of phrases one word longer, from those of the frequent groups."""
    names = ["step", "code", "left", "right", "n"]
    if frequent.count() <= BROADCAST_GROUPS:
        groups = frequent.select("left", "right", "id").toArrow()
        sent = relation.sparkSession.sparkContext.broadcast([groups.column(k).to_numpy() for k in range(3)])

        def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            find = _lookup(*sent.value)
            for batch in batches:
                for row in range(batch.num_rows):
                    ids = find(_values(batch, "left", row), _values(batch, "right", row))
                    yield _arrays(batch.column("block")[row].as_py(), longer_occurrences(_values(batch, "step", row), _values(batch, "code", row), ids), names)

        return relation.select("block", "step", "code", "left", "right").mapInArrow(extend, _RELATION)

    def extend_joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                code = _values(batch, "code", row)
                ids = np.full(int(code.max()) + 1, -1)
                ids[_values(batch, "found_code", row)] = _values(batch, "found_id", row)
                yield _arrays(batch.column("block")[row].as_py(), longer_occurrences(_values(batch, "step", row), code, ids), names)

    groups = relation.select("block", F.posexplode(F.arrays_zip("left", "right")).alias("code", "g")).select("block", "code", "g.*")
    found = join_totals(groups, frequent.select("left", "right", "id"), ["left", "right"])
    found = found.groupBy(F.col("block").alias("found_block")).agg(F.collect_list(F.struct("code", "id")).alias("found"))
    joined = relation.join(found, F.col("block") == F.col("found_block"))
    return joined.select("block", "step", "code", F.col("found.code").alias("found_code"), F.col("found.id").alias("found_id")).mapInArrow(
        extend_joined, _RELATION
    )


def _frequent(relation: DataFrame, least: int, names: list[str]) -> DataFrame:
    """Groups with at least ``least`` occurrences over all blocks, each with a new id."""
    keys = ["left", "right", *names]
    groups = relation.select(F.explode(F.arrays_zip(*keys, "n")).alias("g")).select("g.*")
    found = groups.groupBy(*keys).agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
    return cut_lineage(found.withColumn("id", F.monotonically_increasing_id()))


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(2,000,000 a / (left + right)), exact where the product passes 64 bits."""
    return F.call_function("div", F.lit(2_000_000).cast("decimal(7,0)") * a.cast("decimal(20,0)"), (left + right).cast("decimal(20,0)"))


def _with_parts(levels: list[DataFrame]) -> list[DataFrame]:
    """The groups of each level with their words and the counts of all their first and last parts.

    ``heads[k]`` counts the first ``k + 1`` words of the phrase, ``tails[k]`` the last ``k + 1``.
    """
    out = [levels[0].select("id", "lang", F.col("word").alias("phrase"), F.col("word").alias("ending"), "n", F.array("n").alias("heads"), F.array("n").alias("tails"))]
    for level in levels[1:]:
        first = out[-1].select(F.col("id").alias("left"), "lang", "phrase", "heads")
        last = out[-1].select(F.col("id").alias("right"), "ending", "tails")
        joined = level.join(first, "left").join(last, "right")
        out.append(
            cut_lineage(
                joined.select(
                    "id", "left", "right", "lang", F.concat_ws(" ", "phrase", "ending").alias("phrase"), "ending", "n",
                    F.array_append("heads", F.col("n")).alias("heads"), F.array_append("tails", F.col("n")).alias("tails"),
                )
            )
        )
    return out


def mine_phrases(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = LONGEST, least: int = LEAST_COUNT, best: int = BEST_PER_LANG
) -> DataFrame:
    """The ``best`` collocations of two to ``longest`` words in each language, strongest first.

    Texts are lower-cased (A-Z), split into pieces at ``.,;:!?`` and line ends, and into words at blanks
    and tabs. A phrase is a run of words in one piece that occurs at least ``least`` times (``a``). Its
    score is that of its weakest cut into two parts with ``l`` and ``r`` occurrences, the first such cut
    where several are equal. Phrases that mostly occur inside a longer one are left out. Equal scores
    are ordered by ``a``, then by the phrase's bytes. ``n`` counts all words of the language.

    A null language is ``und``; null and blank texts hold no words; a repeated row counts again; other
    columns are ignored. Every level's occurrences are stored in text order. The next level is a merge
    join of neighbours, after occurrences of rare groups are removed, so that only phrases whose parts
    are all frequent are ever counted.
    """
    rows = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("string").alias("text"))
    with ScratchTables(docs.sparkSession, "phrases") as tables:
        relation = tables.write("1", rows.mapInArrow(partial(_word_relation, block_bytes=BLOCK_BYTES), f"{_RELATION}, lang array<string>, word array<string>"), large_rows=True)
        words = relation.select(F.explode(F.arrays_zip("lang", "n")).alias("g")).groupBy("g.lang").agg(F.sum("g.n").alias("total"))
        words = cut_lineage(words)
        levels = [_frequent(relation, least, ["lang", "word"])]
        for size in range(2, longest + 1):
            longer = _next_level(relation, levels[-1])
            if size < longest:
                longer = tables.write(str(size), longer, large_rows=True)
                tables.drop(str(size - 1))
            levels.append(_frequent(longer, least, []))
            relation = longer

    groups = _with_parts(levels)
    candidates = []
    for size in range(2, longest + 1):
        cuts = [(F.col("heads")[k - 1], F.col("tails")[size - k - 1]) for k in range(1, size)]
        scored = [F.struct(_score(F.col("n"), left, right).alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r")) for k, (left, right) in enumerate(cuts)]
        rows = groups[size - 1].select("id", "lang", "phrase", F.col("n").alias("a"), F.array_min(F.array(*scored)).alias("cut"))
        if size < longest:
            inside = groups[size].select(F.explode(F.array("left", "right")).alias("id"), "n").groupBy("id").agg(F.max("n").alias("longer"))
            rows = rows.join(inside, "id", "left").filter(F.coalesce(100 * F.col("longer") < COVERED_PERCENT * F.col("a"), F.lit(True)))
        candidates.append(rows.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    found = candidates[0]
    for rows in candidates[1:]:
        found = found.unionByName(rows)

    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    found = found.withColumn("rank", F.row_number().over(part)).filter(F.col("rank") <= best)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).filter(F.col("rank") <= best)
    return found.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of every language in the documents."""
    return mine_phrases(spark.read.parquet(f"{data_dir}/documents.parquet"))
