"""Text quality with a byte convolutional network over overlapping chunks of the whole document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgrid.llm.text_classifier import TextClassifier, fit_classifier

#: Documents at or above this score count as good.
GOOD_SCORE = 0.3


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> TextClassifier:
    """Learn ``label_col`` (0 or 1) from the texts of the labelled documents."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    known = labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label"))
    return fit_classifier(rows, known, length=512, step=448, widths=(3, 5, 8), most_texts=12_000, windows_per_text=3)


def quality_score(text: Column, model: TextClassifier) -> Column:
    """Probability that a text is good. Null and empty texts score 0; without labels, texts score 1."""
    if 1 not in model.classes:
        good = F.lit(0.0 if model.classes else 1.0)
    else:
        good = F.get(model.probabilities(text), F.lit(model.classes.index(1)))
    return F.when(F.coalesce(F.length(text), F.lit(0)) > 0, good).otherwise(0.0)


def learnable(id_col: str = "doc_id") -> Column:
    """Four fifths of the labelled documents teach; the others measure."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 != 0, F.lit(False))


def good_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score ``GOOD_SCORE`` or more after learning from ``labels``."""
    score = quality_score(F.col(text_col), fit_quality(docs, labels, id_col, text_col))
    return docs.select(F.struct("*").alias("row"), score.alias("score")).filter(F.col("score") >= GOOD_SCORE).select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet").filter(learnable()))
    scored = docs.select("doc_id", quality_score(F.col("text"), model).alias("score"))
    return scored.select("doc_id", (~learnable()).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
