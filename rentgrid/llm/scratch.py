"""Intermediate tables as Parquet files in the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from rentgrid.session import checkpoint_dir


class ScratchTables:
    """Tables written to a new folder beside the checkpoints, which goes when the block is left.

    Columns that a later step does not need are never read again, in contrast to a checkpoint.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.folder = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"

    def __enter__(self) -> ScratchTables:
        return self

    def __exit__(self, *error: object) -> None:
        self._delete(self.folder)

    def write(self, name: str, rows: DataFrame, large_rows: bool = False) -> DataFrame:
        """``rows``, written as table ``name`` and read again.

        Parquet looks at the size of a page only every 100 rows. With ``large_rows`` it does so after each
        row, so that rows of several megabytes do not pile up in one page and its buffers.
        """
        writer = rows.write.option("parquet.page.size.row.check.min", 1) if large_rows else rows.write
        writer.parquet(f"{self.folder}/{name}")
        return self.spark.read.schema(rows.schema).parquet(f"{self.folder}/{name}")

    def drop(self, name: str) -> None:
        """Delete a table written before."""
        self._delete(f"{self.folder}/{name}")

    def _delete(self, folder: str) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
