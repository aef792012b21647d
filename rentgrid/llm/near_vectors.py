"""Near-duplicate vectors: passes over random sort orders until they join nothing new, exact link counts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgrid.llm.arrow_text import group_starts, whole_groups
from rentgrid.llm.components import connected_components
from rentgrid.operators.joins import join_totals
from rentgrid.session import cut_lineage

SIMILAR = 0.98
#: Sort orders made at a time, and random hyperplanes that make up the sort key of each.
PASSES = 12
BITS = 32
#: Times in a row that new sort orders must join nothing before the search ends.
QUIET = 3
#: Rows after a vector that it is compared with in each order, at least.
WINDOW = 256
#: Rows of the sort orders in a task: many windows, as no window reaches into the next task.
ORDER_ROWS = 50_000
BLOCK_ROWS = 2048


def unit_rows(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long vectors as a matrix of unit rows in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)  # squares of very large or small numbers
    return flat / np.sqrt(np.einsum("ij,ij->i", flat, flat))[:, None]


def _sort_keys(batches: Iterator[pa.RecordBatch], turn: int) -> Iterator[pa.RecordBatch]:
    """The rows with their place in each of ``PASSES`` orders, which differ from turn to turn."""
    columns = ["id", "label", "dims", "component", "vector"]
    for batch in batches:
        size = np.diff(batch.column("vector").offsets.to_numpy())
        for n in np.unique(size):
            rows = pa.array(np.flatnonzero(size == n))
            units = unit_rows(batch.column("vector").take(rows))
            planes = np.random.default_rng([int(n), turn]).normal(size=(int(n), PASSES * BITS))
            sides = ((units @ planes) > 0).reshape(-1, PASSES, BITS)
            keys = (sides << np.arange(BITS)[::-1]).sum(axis=2)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * PASSES), pa.array(keys.ravel()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c).take(rows) for c in columns), lists], [*columns, "keys"])


def _similar_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of components with similar vectors at most ``WINDOW`` rows apart in one order.

    A vector names only the first such component before or beside it; the others follow in later
    orders, so large groups of near-copies do not yield all their pairs.
    """
    last = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if last is None else [*last, batch])
        last = table.slice(max(0, table.num_rows - WINDOW)).to_batches()
        starts = np.append(group_starts(table, ["label", "dims", "pass"]), table.num_rows)
        component = table.column("component").to_numpy()
        a, b = [], []
        for first, end in zip(starts[:-1], starts[1:]):
            units = unit_rows(table.column("vector").slice(first, end - first))
            own = component[first:end]
            for k in range(0, len(units), WINDOW):
                left, right = np.nonzero(units[k : k + WINDOW] @ units[k : k + 2 * WINDOW].T >= SIMILAR)
                apart = own[k + left] != own[k + right]
                right, at = np.unique(right[apart], return_index=True)
                a.append(own[k + left[apart][at]])
                b.append(own[k + right])
        none = np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([none, *a])), pa.array(np.concatenate([none, *b]))], ["a", "b"])


def _similar_components(distinct: DataFrame) -> DataFrame:
    """``node`` and ``component`` of all vectors that links join to others.

    One order shows a given pair side by side only with some chance, which falls as a label gets
    larger or denser. So new orders follow until ``QUIET`` turns in a row have joined nothing.
    """
    tasks = distinct.count() * PASSES // ORDER_ROWS + 1
    order = ["label", "dims", "pass", "key", "id"]
    found = distinct.sparkSession.createDataFrame([], "node long, component long")
    turn = quiet = 0
    while quiet < QUIET:
        rows = distinct.join(found, F.col("id") == F.col("node"), "left").select("id", "label", "dims", F.coalesce("component", "id").alias("component"), "vector")
        orders = rows.mapInArrow(lambda batches, turn=turn: _sort_keys(batches, turn), "id long, label long, dims long, component long, vector array<double>, keys array<long>")
        orders = orders.select("id", "label", "dims", "component", "vector", F.posexplode("keys").alias("pass", "key")).withColumn("pass", F.col("pass").cast("long"))
        pairs = cut_lineage(orders.repartitionByRange(tasks, *order).sortWithinPartitions(*order).mapInArrow(_similar_neighbours, "a long, b long"))
        turn, quiet = turn + 1, quiet + 1
        if not pairs.isEmpty():
            quiet = 0
            found = connected_components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(pairs))
    return found


def _count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copies of similar vectors, for each vector of a component and one pair of its blocks."""
    keys = ["component", "left_block", "right_block"]
    for table in whole_groups(batches, keys, rows=5000):
        starts = np.append(group_starts(table, keys), table.num_rows)
        copies, own = table.column("copies").to_numpy(), table.column("own").to_numpy()
        links = np.zeros(table.num_rows, np.int64)
        for a, b in zip(starts[:-1], starts[1:]):
            units = unit_rows(table.column("vector").slice(a, b - a))
            first = own[a:b] == own[a]
            left, right = np.flatnonzero(first), np.flatnonzero(~first)
            if not len(right):
                links[a:b] = (units @ units.T >= SIMILAR) @ copies[a:b]
                continue
            near = units[left] @ units[right].T >= SIMILAR
            links[a + left] = near @ copies[a + right]
            links[a + right] = copies[a + left] @ near
        yield pa.RecordBatch.from_arrays([table.column("id").combine_chunks(), pa.array(links)], ["id", "links"])


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``id_col``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Vectors with the same label are linked when their cosine is at least ``SIMILAR``. ``n_links``
    counts the others linked to a vector, and a component holds all that links reach, under its
    smallest id. A vector that is null, empty or zero, or has null or non-finite components, links
    with nothing; so does one without label or id, or of another length. Repeated rows are vectors
    of their own with equal ids. Other columns are ignored.

    Equal vectors are first reduced to one with a count. Each pass sorts all vectors by the sides of
    random hyperplanes on which they lie, compares close neighbours and keeps verified pairs; passes
    go on until many in a row join no more components. Inside the components all cosines are
    computed, in blocks, so large groups of near-copies have exact counts as well.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    alone = rows.filter("not usable").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    rows = rows.filter("usable").drop("usable")
    distinct = cut_lineage(rows.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")).withColumn("dims", F.size("vector").cast("long")))

    members = cut_lineage(distinct.join(_similar_components(distinct).withColumnRenamed("node", "id"), "id").select("id", "component", "copies", "vector"))

    blocks = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    dealt = join_totals(members, blocks, ["component"]).withColumn("own", F.pmod(F.xxhash64("id"), "blocks"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = dealt.select("component", F.least("own", "other").alias("left_block"), F.greatest("own", "other").alias("right_block"), "own", "id", "copies", "vector")
    keys = ["component", "left_block", "right_block"]
    counts = dealt.repartition(*keys).sortWithinPartitions(*keys, "own", "id").mapInArrow(_count_links, "id long, links long")
    counts = counts.groupBy("id").agg(F.sum("links").alias("links"))

    found = distinct.join(members.select("id", "component").join(counts, "id"), "id", "left")
    found = found.select("label", "vector", (F.coalesce("links", "copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    result = rows.join(found, ["label", "vector"]).select("id", "n_links", "component_id").unionByName(alone)
    return result.select(F.col("id").alias(id_col), "n_links", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Similar vectors of each label: links, component and the one vector to keep."""
    return near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
