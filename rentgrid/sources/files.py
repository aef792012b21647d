"""Readers for exported sheets, CSV tables and warehouse extracts.

Exported sheets carry no row order of their own, so the reader numbers rows at
the scan: by file, by the file block a task reads, and by position inside the
block (``monotonically_increasing_id`` follows the read order within a task).
Global numbers come from per-block counts and their running offsets, never a
one-partition window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgrid.functions.cells import blank_to_null
from rentgrid.operators.batches import sequence_numbers


class EmptySheetError(ValueError):
    """An exported sheet held no data rows."""


def _numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the export as string columns ``_c0..`` with its 1-based ``_line`` number."""
    raw = spark.read.option("header", "false").option("mode", "PERMISSIVE").csv(path)
    ordered = raw.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    return sequence_numbers(ordered, ["_file", "_block", "_pos"], name="_line").drop("_file", "_block", "_pos")


def read_sheet_export(spark: SparkSession, path: str, columns: list[str] | None = None,
                      header_row: int = 1) -> DataFrame:
    """Load an exported sheet (CSV) whose header sits on ``header_row``.

    Column names are trimmed and lower-cased (or given by ``columns``, by
    position); short rows are padded with nulls; blank cells become null;
    rows are numbered in file order as ``row_id`` from 1. An export without
    data rows is an error.
    """
    lines = _numbered_lines(spark, path)
    data_cols = [c for c in lines.columns if c != "_line"]
    if columns is None:
        header = lines.where(F.col("_line") == header_row).select(*data_cols).first()
        if header is None:
            raise EmptySheetError(f"{path}: no header on row {header_row}")
        columns = [(v or f"column_{i}").strip().lower() for i, v in enumerate(header)]
    names = list(columns) + [f"column_{i}" for i in range(len(columns), len(data_cols))]
    body = lines.where(F.col("_line") > header_row)
    out = body.select(
        (F.col("_line") - F.lit(header_row)).cast("bigint").alias("row_id"),
        *[blank_to_null(F.col(c)).alias(n) for c, n in zip(data_cols, names)],
        *[F.lit(None).cast("string").alias(n) for n in names[len(data_cols):]],
    )
    if out.isEmpty():
        raise EmptySheetError(f"{path}: no data rows below the header")
    return out


def read_csv_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A CSV table with a header row, typed by an explicit schema (no inference pass)."""
    return spark.read.schema(schema).option("header", "true").option("mode", "PERMISSIVE").csv(path)


def read_warehouse(spark: SparkSession, source: str, date_column: str, since=None, until=None,
                   skus: DataFrame | None = None, sku_column: str = "product_sku",
                   fmt: str = "parquet") -> DataFrame:
    """Scan a snapshot or order extract with a date bound and an optional SKU list.

    ``source`` is a table name of the catalog or a path in ``fmt``. The date
    bounds (``since`` inclusive, ``until`` exclusive) are pushed to the scan;
    the SKU list is a semi join, broadcast by Spark when it is small.
    """
    df = spark.read.table(source) if "/" not in source else spark.read.format(fmt).load(source)
    col = F.col(date_column)
    if since is not None:
        df = df.where(col >= F.lit(_as_date(since)))
    if until is not None:
        df = df.where(col < F.lit(_as_date(until)))
    if skus is not None:
        wanted = skus.select(F.col(skus.columns[0]).alias("_sku")).distinct()
        df = df.join(wanted, df[sku_column] == wanted["_sku"], "left_semi")
    return df


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
