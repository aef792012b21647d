"""From raw documents to packed training sequences, stage by stage.

Every stage reads what the one before has written, so a run can be resumed or inspected between
stages, and no stage recomputes another.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgrid.llm.mixing import mix_documents
from rentgrid.llm.near_text import without_near_duplicates
from rentgrid.llm.packing import pack_documents
from rentgrid.llm.quality import good_documents, learnable
from rentgrid.llm.secrets import redact_secrets
from rentgrid.session import checkpoint_dir


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return good_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet").filter(learnable()))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace live credentials in the texts; no document goes.

    Owners are counted over the whole corpus, because a widely copied example has lost its copies here.
    """
    return redact_secrets(docs, corpus=spark.read.parquet(f"{data_dir}/documents.parquet")).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's documents as often as its target asks."""
    return mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the tokenized documents into sequences."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces.

    Each result is written to a new folder beside the checkpoints and read again. A null text counts as
    empty, rows without an id or source stay, repeated rows are near-duplicates of each other, extra
    columns are carried along up to packing, and an empty table gives no pieces.
    """
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
