"""Exact duplicates by Grace hashing: texts are dealt to buckets until each fits a table that compares them whole."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgrid.llm.arrow_text import slices, text_bytes
from rentgrid.llm.scratch import ScratchTables
from rentgrid.llm.words import BLANK
from rentgrid.operators.joins import join_totals
from rentgrid.session import cut_lineage

#: Distinct texts that one table may hold, in bytes.
TABLE_BYTES = 1 << 26
#: A key with more rows than this is dealt to several buckets, whose first texts meet in the next round.
CROWD_ROWS = 64
#: Crowded keys sent to every executor; beyond that number they are joined by a shuffle.
BROADCAST_KEYS = 1 << 20
#: Bytes of a text's digest that choose its bucket; texts that agree in them are still compared.
KEY_BYTES = 8
STEP_BYTES = 1 << 22


class ContentTable:
    """An open-addressing table of whole texts with linear probing, at most ``most_bytes`` large."""

    def __init__(self, most_bytes: int) -> None:
        self.most_bytes = most_bytes
        self.bytes = self.used = 0
        self._slots: list[tuple[int, bytes, int] | None] = [None] * 1024

    def _free_or_equal(self, key: int, text: bytes) -> int:
        last = len(self._slots) - 1
        at = key & last
        while (entry := self._slots[at]) is not None and (entry[0] != key or entry[1] != text):
            at = (at + 1) & last
        return at

    def first_with(self, key: int, text: bytes, row: int) -> int | None:
        """The row that first brought this text, perhaps ``row`` itself; None if it is new and the table full."""
        at = self._free_or_equal(key, text)
        if self._slots[at] is not None:
            return self._slots[at][2]
        if self.used and self.bytes + len(text) > self.most_bytes:
            return None
        self._slots[at] = (key, text, row)
        self.bytes += len(text)
        self.used += 1
        if 2 * self.used > len(self._slots):
            entries = [entry for entry in self._slots if entry]
            self._slots = [None] * (4 * len(self._slots))
            for entry in entries:
                self._slots[self._free_or_equal(entry[0], entry[1])] = entry
        return row


def even_blanks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with every run of blanks, tabs and line ends replaced by one blank."""
    blank = BLANK[data]
    again = np.zeros(len(data), bool)
    again[1:] = blank[1:] & blank[:-1]
    starts = offsets[:-1]
    again[starts[starts < len(data)]] = False
    out = np.where(blank, np.uint8(0x20), data)[~again]
    return out, np.concatenate([[0], np.cumsum(~again)])[offsets]


def _combine(batches: Iterator[pa.RecordBatch], table_bytes: int, key_bytes: int) -> Iterator[pa.RecordBatch]:
    """Every row with the first row of its task that has the same text, which alone carries the text on."""
    row = TaskContext.get().partitionId() << 36
    table = ContentTable(table_bytes)
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        for a, b in slices(offsets, STEP_BYTES):
            even, ends = even_blanks(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            rows = np.arange(row, row + b - a)
            row += b - a
            content = even.tobytes()
            digests, keys, first = [], [], []
            for k, (start, end) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())):
                text = content[start:end]
                digest = hashlib.sha256(text).digest()
                key = int.from_bytes(digest[:key_bytes], "little", signed=True)
                found = table.first_with(key, text, int(rows[k]))
                if found is None:
                    table = ContentTable(table_bytes)
                    found = table.first_with(key, text, int(rows[k]))
                digests.append(digest)
                keys.append(key)
                first.append(found)
            texts = pa.Array.from_buffers(pa.large_string(), b - a, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(content)])
            new = pa.array(np.array(first, np.int64) == rows)
            columns = [
                batch.column(0).slice(a, b - a), pa.array(digests, pa.binary()), pa.array(rows), pa.array(first, pa.int64()),
                pa.array(keys, pa.int64()), pc.if_else(new, texts, pa.scalar(None, pa.large_string())).cast(pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "digest", "row", "first", "key", "text"])


def _compare(batches: Iterator[pa.RecordBatch], table_bytes: int) -> Iterator[pa.RecordBatch]:
    """The first equal row of each row's bucket; rows to be compared again elsewhere carry their text on."""
    table = ContentTable(table_bytes)
    for batch in batches:
        rows, texts = batch.column("row").to_pylist(), batch.column("text")
        first, more = [], []
        for k, (key, row, crowded) in enumerate(zip(batch.column("key").to_pylist(), rows, batch.column("crowded").to_pylist())):
            found = table.first_with(key, texts[k].as_buffer().to_pybytes(), row)
            more.append(found is None or (crowded and found == row))
            first.append(row if found is None else found)
        texts = pc.if_else(pa.array(more, pa.bool_()), texts, pa.scalar(None, texts.type))
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(first, pa.int64()), batch.column("key"), texts], ["row", "first", "key", "text"])


def _compare_buckets(rows: DataFrame, depth: int, table_bytes: int) -> DataFrame:
    """One round: deal the texts to buckets by their keys and compare those of each bucket.

    The limit of a crowd doubles each round, so different texts with one key end up in one bucket.
    """
    most = CROWD_ROWS << depth
    crowds = rows.groupBy("key").agg(F.count("*").alias("rows")).filter(F.col("rows") > most)
    crowds = cut_lineage(crowds.select("key", F.ceil(F.col("rows") / most).alias("blocks")))
    if crowds.count() <= BROADCAST_KEYS:
        crowds = F.broadcast(crowds)
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(math.ceil(2 * total / table_bytes), rows.sparkSession.sparkContext.defaultParallelism)
    block = F.coalesce(F.pmod(F.xxhash64("row"), "blocks"), F.lit(0))
    dealt = rows.join(crowds, "key", "left").select("row", "key", "text", F.col("blocks").isNotNull().alias("crowded"), F.xxhash64("key", block, F.lit(depth)).alias("bucket"))
    return dealt.repartition(buckets, "bucket").select("row", "key", "text", "crowded").mapInArrow(
        partial(_compare, table_bytes=table_bytes), "row long, first long, key long, text string"
    )


def exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", table_bytes: int = TABLE_BYTES, key_bytes: int = KEY_BYTES
) -> DataFrame:
    """``id_col``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row of ``docs``.

    Texts are equal when they agree after each run of blanks, tabs and line ends became one blank; a
    null text is empty. Of equal texts the row with the smallest id stays: its id is ``keep_id``. Of
    rows with one id, one stays; rows without an id stay only if their whole group has none, and then
    one does. Other columns are ignored.

    Each task first reduces its own copies to one text. What is left goes to buckets by a hash, and a
    table of bounded size compares whole texts there. Texts that do not fit go to smaller buckets in
    the next round. So do the first texts of a key with very many rows, which is dealt to several buckets.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    with ScratchTables(docs.sparkSession, "copies") as tables:
        combine = partial(_combine, table_bytes=table_bytes, key_bytes=key_bytes)
        found = tables.write("rows", texts.mapInArrow(combine, f"id {id_type}, digest binary, row long, first long, key long, text string"))
        rounds, rest = [], found.filter("text is not null").select("row", "key", "text")
        while not rest.isEmpty():
            compared = tables.write(f"round{len(rounds)}", _compare_buckets(rest, len(rounds), table_bytes))
            rounds.append(compared.select("row", "first"))
            rest = compared.filter("text is not null").select("row", "key", "text")

        groups = None
        for compared in reversed(rounds):
            step = compared.select(F.col("row").alias("first"), F.col("first").alias("group"))
            if groups is not None:
                later = groups.select(F.col("first").alias("group"), F.col("group").alias("later"))
                step = step.join(later, "group", "left").select("first", F.coalesce("later", "group").alias("group"))
            groups = step
        rows = found.select("id", "digest", "row", "first")
        rows = rows.join(groups, "first") if groups is not None else rows.withColumn("group", F.col("first"))
        best = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row"))
        stays = rows.groupBy("group").agg(best.alias("stays"), F.count("*").alias("group_size"))
        return cut_lineage(
            join_totals(rows, stays, ["group"]).select(
                F.col("id").alias(id_col), F.col("stays.id").alias("keep_id"), "group_size",
                (F.col("row") == F.col("stays.row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"),
            )
        )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which document with the same text stays."""
    return exact_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
