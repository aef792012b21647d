"""Near-duplicate documents: SuperMinHash signatures, banding, exact verification and components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgrid.llm.arrow_text import group_starts, linked_neighbours, slices, text_bytes, whole_groups, without_repeats
from rentgrid.llm.components import connected_components
from rentgrid.llm.words import find_words, hash_shingles, hash_words, mix
from rentgrid.operators.joins import join_totals
from rentgrid.session import cut_lineage

#: Two texts are near-duplicates when they share at least this percentage of their shingles.
SIMILAR_PERCENT = 75
#: Signature slots, and slots in a band: a pair at the limit misses all 32 bands once in 190,000.
SLOTS = 128
BAND = 4
#: Share of equal slots below which a pair is not followed up: five deviations under the limit.
LIKELY = 0.55
#: Rows of a band's group compared with each other in one go; larger groups are dealt into blocks that meet in pairs.
BLOCK_ROWS = 1000
#: Shingles of a block when a family of similar texts is too large for one task.
BLOCK_SHINGLES = 2_000_000
STEP_BYTES = 1 << 22
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order."""
    data, offsets = text_bytes(column)
    for a, b in slices(offsets, STEP_BYTES):
        part, ends = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        words = find_words(part, ends)
        hashes, first = hash_shingles(hash_words(part, words, ignore_case=True), words.first, short_texts=True)
        for k in range(b - a):
            yield np.unique(hashes[first[k] : first[k + 1]])


def super_minhash(sets: list[np.ndarray], slots: int = SLOTS) -> np.ndarray:
    """SuperMinHash signatures, one row of ``slots`` values for each non-empty set.

    Every element walks through its own random permutation of the slots. Its rank in the walk is
    the leading part of the value it offers a slot, so once all slots of a set hold values of an
    earlier rank, no later step can lower them and the set is finished.
    """
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    element = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    empty = np.uint64(2**64 - 1)
    best = np.full(len(sets) * slots, empty)

    def draw(step: int) -> np.ndarray:
        return mix(element + np.uint64((step + 1) * int(_STEP) % 2**64))

    def choice(random: np.ndarray, step: int) -> np.ndarray:
        return step + ((random & np.uint64(0xFFFFFF)) * np.uint64(slots - step) >> np.uint64(24)).astype(np.int64)

    for step in range(slots):
        random = draw(step)
        slot = choice(random, step)
        for earlier in range(step - 1, -1, -1):  # undo the swaps made before this step
            slot[slot == choice(draw(earlier), earlier)] = earlier
        np.minimum.at(best, owner * slots + slot, np.uint64(step << 56) | (random >> np.uint64(8)))
        unfinished = (best.reshape(-1, slots) == empty).any(axis=1)
        if not unfinished.any():
            break
        keep = unfinished[owner]
        owner, element = owner[keep], element[keep]
    return best.reshape(-1, slots)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1)
        _, offsets = text_bytes(texts)
        for a, b in slices(offsets, STEP_BYTES):
            sets = list(shingle_sets(texts.slice(a, b - a)))
            size = np.array([len(s) for s in sets], np.int64)
            full = np.flatnonzero(size)
            slots = super_minhash([sets[k] for k in full])
            bands = np.zeros((len(full), SLOTS // BAND), np.uint64)
            for k in range(BAND):
                bands = mix(bands + slots[:, k::BAND]) * _STEP
            bands += np.arange(SLOTS // BAND, dtype=np.uint64)
            marks = [np.zeros(len(sets), np.uint64) for _ in range(2)]
            for k in full:
                marks[0][k] = mix(sets[k] + _STEP).sum()
                marks[1][k] = np.bitwise_xor.reduce(mix(sets[k] ^ _STEP)) + np.uint64(size[k])
            sketch = pa.array([row.tobytes() for row in mix(slots).astype(np.uint8)], pa.binary())
            place = np.full(len(sets), -1)
            place[full] = np.arange(len(full))
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(len(full) + 1, dtype=np.int32) * (SLOTS // BAND)), pa.array(mix(bands).view(np.int64).ravel())
            )
            at = pa.array(place, mask=place < 0)
            yield pa.RecordBatch.from_arrays(
                [ids.slice(a, b - a), pa.array(size), pa.array(marks[0].view(np.int64)), pa.array(marks[1].view(np.int64)), lists.take(at), sketch.take(at)],
                ["id", "n_shingles", "mark1", "mark2", "bands", "sketch"],
            )


def _likely_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs that connect the rows of each band group whose sketches agree well enough."""
    keys = ["band", "left_block", "right_block"]
    for table in whole_groups(batches, keys):
        starts = group_starts(table, keys)
        group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, table.num_rows)))
        ids = table.column("id").to_numpy()
        sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(-1, SLOTS)

        def alike(x: np.ndarray, y: np.ndarray, sketch=sketch) -> np.ndarray:
            return np.concatenate(
                [(sketch[x[k : k + 8192]] == sketch[y[k : k + 8192]]).sum(axis=1) >= LIKELY * SLOTS for k in range(0, len(x), 8192)]
            )

        left, right = linked_neighbours(group, alike, table.num_rows)
        yield pa.RecordBatch.from_arrays([pa.array(ids[left]), pa.array(ids[right])], ["a", "b"])


def similar_classes(sets: list[np.ndarray], percent: int = SIMILAR_PERCENT) -> np.ndarray:
    """Index of the first set reachable from each set through pairs that share enough elements.

    A search takes each found set in turn and counts its elements in all sets not reached yet, so
    no pair inside a finished class is looked at twice.
    """
    size = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    begin = np.concatenate([[0], np.cumsum(size)])
    marked = np.zeros(codes.max() + 1 if len(codes) else 0, bool)
    out = np.arange(len(sets))
    rest = np.arange(len(sets))
    flat, edge = codes, begin[:-1]
    while len(rest) > 1:
        found, root = [rest[0]], rest[0]
        near = np.zeros(len(rest), bool)
        near[0] = True
        while True:
            if near.any():
                keep = ~near
                flat = flat[np.repeat(keep, size[rest])]
                rest = rest[keep]
                edge = np.concatenate([[0], np.cumsum(size[rest])[:-1]]).astype(np.int64)
            if not found or not len(rest):
                break
            x = found.pop()
            own = codes[begin[x] : begin[x + 1]]
            marked[own] = True
            shared = np.add.reduceat(marked[flat], edge, dtype=np.int64)
            marked[own] = False
            near = 100 * shared >= percent * (size[rest] + size[x] - shared)
            out[rest[near]] = root
            found.extend(rest[near].tolist())
    return out


def _exact_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys = ["family", "left_block", "right_block"]
    for table in whole_groups(without_repeats(batches, [*keys, "id"]), keys, rows=2000):
        starts = np.append(group_starts(table, keys), table.num_rows)
        ids = table.column("id").to_numpy()
        texts = table.column("text").combine_chunks()
        texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
        a, b = [], []
        for k in range(len(starts) - 1):
            rows = slice(starts[k], starts[k + 1])
            if starts[k + 1] - starts[k] > 1:
                own = ids[rows]
                a.append(own)
                b.append(own[similar_classes(list(shingle_sets(texts.slice(starts[k], starts[k + 1] - starts[k]))))])
        none = np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([none, *a])), pa.array(np.concatenate([none, *b]))], ["a", "b"])


def _meet_in_pairs(rows: DataFrame, own: Column) -> DataFrame:
    """``rows`` once for each pair of blocks with their own block, or once if ``blocks`` is 1."""
    others = F.array_remove(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), F.col("own"))
    rows = rows.withColumn("own", own).withColumn("other", F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(others)))
    return rows.withColumns({"left_block": F.least("own", "other"), "right_block": F.greatest("own", "other")}).drop("blocks", "own", "other")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Texts are lower-cased (A-Z) and cut into words; two documents are linked when they share at
    least 75 % of their distinct five-word shingles, and a component holds all documents reachable
    by links, under its smallest id. Other columns of ``docs`` are ignored. A text with one to four
    words is one shingle; a null or blank text has none and links with nothing. A repeated row gets
    the same result again. A row without an id links with nothing and is kept.

    Equal shingle sets are first reduced to one row, so copies cost nothing later. SuperMinHash
    bands then propose pairs, and wherever sketches agree well enough the texts form a family.
    Links are decided on the full shingle sets within each family. A family too large for a task
    is dealt into blocks that meet in pairs.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    found = cut_lineage(
        rows.select("id", "text").mapInArrow(
            _describe, "id long, n_shingles long, mark1 long, mark2 long, bands array<long>, sketch binary"
        )
    )
    usable = found.filter("id is not null and n_shingles > 0")
    marks = ["n_shingles", "mark1", "mark2"]
    texts = cut_lineage(usable.groupBy(*marks).agg(F.min("id").alias("id"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")))

    member = texts.select("id", F.explode("bands").alias("band"))
    shared = member.groupBy("band").agg(F.count("*").alias("rows")).filter("rows > 1")
    shared = shared.select("band", F.ceil(F.col("rows") / BLOCK_ROWS).alias("blocks"))
    near = join_totals(member, shared, ["band"]).join(texts.select("id", "sketch"), "id")
    near = _meet_in_pairs(near, F.pmod(F.xxhash64("id", "band"), "blocks"))
    keys = ["band", "left_block", "right_block"]
    likely = near.repartition(*keys).sortWithinPartitions(*keys, "id").mapInArrow(_likely_pairs, "a long, b long")
    family = connected_components(likely).select(F.col("node").alias("id"), F.col("component").alias("family"))

    family = cut_lineage(family.join(texts.select("id", "n_shingles"), "id"))
    width = family.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    pairs = _meet_in_pairs(join_totals(family, width, ["family"]).select("id", "family", "blocks"), F.pmod(F.xxhash64("id"), "blocks"))
    keys = ["family", "left_block", "right_block"]
    links = (
        pairs.join(rows, "id").repartition(*keys).sortWithinPartitions(*keys, "id").select(*keys, "id", "text").mapInArrow(_exact_links, "a long, b long")
    )
    component = connected_components(links).withColumnRenamed("node", "id")

    classes = texts.select(*marks, "id").join(component, "id", "left").select(*marks, F.coalesce("component", "id").alias("component"))
    result = found.select("id", *marks).join(classes, marks, "left")
    component_id = F.when(F.col("id").isNotNull(), F.coalesce("component", F.col("id")))
    return result.select(
        F.col("id").alias(id_col), "n_shingles", component_id.alias("component_id"), F.coalesce(component_id == F.col("id"), F.lit(True)).alias("kept")
    )


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each component, the one with the smallest id, and all rows without an id."""
    kept = near_duplicates(docs, id_col, text_col).filter("kept").select(id_col)
    named = docs.join(kept, id_col, "left_semi").dropDuplicates([id_col])
    return named.select(docs.columns).unionByName(docs.filter(F.col(id_col).isNull()))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document, and the one document of each to keep."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
