"""Arrow string columns as flat byte arrays, and record batches regrouped for bounded work in a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offsets of its texts in them; a null text is empty."""
    column = column.fill_null("") if column.null_count else column
    wide = pa.types.is_large_string(column.type)
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of texts with at most ``most`` bytes together, or one longer text alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1
        last = min(n, max(last, first + 1))
        yield first, last
        first = last


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int = 20_000) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows that never split a group.

    The batches must arrive sorted by ``keys``. Only the last, unfinished group is held back, so
    memory is bounded by ``rows`` and the largest group.
    """
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        starts = group_starts(table, keys)
        cut = int(starts[-1])
        if cut:
            yield table.slice(0, cut).combine_chunks()
            table = table.slice(cut).combine_chunks()
        held, count = table.to_batches(), table.num_rows
        rows = max(rows, 2 * count)
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def without_repeats(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """The sorted batches without rows whose keys equal those of the row before."""
    last = None
    for batch in batches:
        if batch.num_rows:
            table = pa.Table.from_batches([batch])
            new = np.zeros(batch.num_rows, bool)
            new[group_starts(table, keys)] = True
            ends = [tuple(batch.column(k)[row].as_py() for k in keys) for row in (0, batch.num_rows - 1)]
            new[0] = ends[0] != last
            last = ends[1]
            yield batch if new.all() else batch.filter(pa.array(new))


def group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """First row of each run of equal, non-null integer keys."""
    new = np.zeros(table.num_rows, bool)
    new[:1] = True
    for key in keys:
        values = table.column(key).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def linked_neighbours(
    group: np.ndarray, alike: Callable[[np.ndarray, np.ndarray], np.ndarray], reach: int
) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs that connect all alike rows of a group at most ``reach`` rows apart.

    ``group`` holds the sorted group number of each row. Instead of every alike pair, only those
    are returned that join two rows not connected before: fewer than there are rows.
    """
    root = np.arange(len(group))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return int(x)

    left: list[int] = []
    right: list[int] = []
    rows = np.arange(len(group))
    for step in range(1, reach + 1):
        rows = rows[rows + step < len(group)]
        rows = rows[group[rows] == group[rows + step]]
        if not len(rows):
            break
        top = root
        while True:
            up = top[top]
            if np.array_equal(up, top):
                break
            top = up
        root[:] = top
        apart = rows[root[rows] != root[rows + step]]
        if len(apart):
            apart = apart[alike(apart, apart + step)]
        for x in apart.tolist():
            a, b = find(x), find(x + step)
            if a != b:
                root[max(a, b)] = min(a, b)
                left.append(x)
                right.append(x + step)
    return np.array(left, np.int64), np.array(right, np.int64)
