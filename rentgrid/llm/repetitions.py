"""Periodic runs of words in whole texts, found by internal pattern matching over suffix arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentgrid.llm.arrow_text import slices, text_bytes
from rentgrid.llm.suffixes import SuffixIndex
from rentgrid.llm.words import BLANK, find_words, hash_shingles, mix, word_codes

#: A run repeats its period at least this often and has at least this many words.
LEAST_REPEATS = 4
LEAST_WORDS = 6
STEP_BYTES = 1 << 22
#: Words indexed together; a longer text has an index of its own.
INDEX_WORDS = 1 << 17


def periodic_runs(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Rows of (start, length, period) of all runs, in order, for texts with words ``first[i]`` to ``first[i + 1]``.

    A run of period q repeats every block inside it after q words. For each power of two s, blocks of
    2 s words start every s words, so a run with s <= q < 2 s holds one that is followed by its next
    occurrence after exactly q words: occurrences closer than their own length form a progression, and
    its difference is the smallest period. Each candidate is then stretched as far as it goes.
    """
    sizes = np.diff(first)
    texts = len(sizes)
    begin = first[:-1] - first[0] + np.arange(texts)
    symbols = np.zeros(int(sizes.sum()) + texts, np.int64)
    ends = begin + sizes
    inside = np.ones(len(symbols), bool)
    inside[ends] = False
    symbols[inside] = codes[first[0] : first[-1]] + texts
    symbols[ends] = np.arange(texts)  # a symbol of its own ends each text
    index = SuffixIndex(symbols)
    found = []
    for level in range(1, len(index.ranks)):
        half = 1 << (level - 1)
        if half * LEAST_REPEATS > sizes.max(initial=0):
            break
        start = np.arange(0, len(symbols), half)
        period = index.next_occurrences(level, start) - start
        close = (period >= half) & (period < 2 * half)
        start, period = start[close], period[close]
        left, right = index.stretch(start, period)
        long = right - left >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
        found.append(np.unique(np.stack([left, right - left, period], axis=1)[long], axis=0))
    runs = np.concatenate([np.zeros((0, 3), np.int64), *found])
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    runs[:, 0] += first[0] - np.searchsorted(begin, runs[:, 0], side="right") + 1
    return runs


def _with_repeats(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Numbers of the texts in which five words in a row occur twice; others hold no run."""
    hashes, begin = hash_shingles(mix(codes.astype(np.uint64)), first, short_texts=False)
    text = np.repeat(np.arange(len(first) - 1), np.diff(begin))
    hashes = mix(hashes + text.astype(np.uint64))
    order = np.argsort(hashes)
    twice = hashes[order[1:]] == hashes[order[:-1]]
    return np.unique(text[order[1:][twice]])


def text_runs(codes: np.ndarray, first: np.ndarray, together: int = INDEX_WORDS) -> np.ndarray:
    """The runs of all texts; texts are indexed in groups of bounded size."""
    texts = _with_repeats(codes, first)
    sizes = first[texts + 1] - first[texts]
    found = [np.zeros((0, 3), np.int64)]
    for a, b in slices(np.concatenate([[0], np.cumsum(sizes)]), together):
        edges = np.concatenate([[0], np.cumsum(sizes[a:b])])
        shift = first[texts[a:b]] - edges[:-1]
        runs = periodic_runs(codes[np.arange(edges[-1]) + np.repeat(shift, sizes[a:b])], edges)
        runs[:, 0] += shift[np.searchsorted(edges, runs[:, 0], side="right") - 1]
        found.append(runs)
    return np.concatenate(found)


def _collapsed(data: np.ndarray, words, last: np.ndarray, kept: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one blank; ``last`` marks each text's last kept word."""
    change = np.zeros(len(data) + 1, np.int8)
    change[words.start[kept]] += 1
    np.add.at(change, words.end[kept], np.int8(-1))
    keep = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
    data = data.copy()
    between = words.end[kept & ~last]
    data[between] = 0x20
    keep[between] = True
    ends = np.concatenate([[0], np.cumsum(keep)])[offsets]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(ends), pa.py_buffer(data[keep])]).cast(pa.string())


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        for a, b in slices(offsets, STEP_BYTES):
            part, ends = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
            words = find_words(part, ends)
            codes, _ = word_codes(part, words, BLANK)
            runs = text_runs(codes, words.first)
            text = np.searchsorted(words.first, runs[:, 0], side="right") - 1
            depth = np.zeros(len(codes) + 1, np.int64)
            np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
            np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
            kept = np.cumsum(depth[:-1]) == 0
            owner = np.repeat(np.arange(b - a), np.diff(words.first))
            at = np.flatnonzero(kept)
            last = np.zeros(len(codes), bool)
            last[at[np.append(owner[at[1:]] != owner[at[:-1]], True)[: len(at)]]] = True
            lists = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(text, np.arange(b - a + 1)), pa.int32()),
                pa.StructArray.from_arrays([pa.array(runs[:, 0] - words.first[text]), pa.array(runs[:, 1]), pa.array(runs[:, 2])], fields=list(run)),
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(a, b - a), pa.array(np.diff(words.first)), lists, _collapsed(part, words, last, kept, ends)],
                ["id", "n_words", "runs", "collapsed"],
            )


def find_repetitions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_words``, ``runs`` and ``collapsed`` for every row of ``docs``.

    A run is a longest stretch of words in which every word equals the one ``period`` words before it,
    four periods and six words long at least; ``period`` is the smallest possible and ``start`` counts
    words from 0. Runs are listed by start, then period, and may overlap. ``collapsed`` is the text
    with only the first period of each run, its words joined by one blank.

    A null or blank text has no words and no runs. Repeated rows and null ids keep their own results;
    other columns are ignored. Texts never leave their task, and memory follows the longest one.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = f"id {id_type}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return rows.mapInArrow(_describe, schema).withColumnRenamed("id", id_col)


def summarize_repetitions(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One flat row per text of ``find_repetitions``: the longest run, and digests of all runs and of the rest.

    Of equally long runs the first counts, then the one with the smallest period. A text without runs
    has nulls there.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), -r["start"], -r["period"])))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    found = found.withColumns({"longest": longest, "listed": listed})
    start, length, period = -F.col("longest")["col2"], F.col("longest")["length"], -F.col("longest")["col3"]
    return found.select(
        id_col,
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2("listed", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
