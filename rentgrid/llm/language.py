"""Language identification with a byte convolutional network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgrid.llm.text_classifier import TextClassifier, fit_classifier

UNDETERMINED = "und"


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> TextClassifier:
    """Learn the values of ``lang_col`` from texts; rows without a language are left out."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("label"))
    return fit_classifier(rows, rows.select("id", "label"), length=256, step=256, widths=(2, 3, 4))


def predict_languages(docs: DataFrame, model: TextClassifier, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` for every row; other columns are ignored.

    The most likely language of the whole text counts; ties go to the one that sorts first. A text
    that is null, empty or without any letter is ``und`` with score 0, and so is every text if the
    model had nothing to learn from.
    """
    chances = docs.select(F.col(id_col), F.col(text_col).rlike(r"\p{L}").alias("readable"), model.probabilities(F.col(text_col)).alias("chances"))
    best = F.array_max("chances")
    names = F.array(*[F.lit(str(c)) for c in model.classes]) if model.classes else F.array(F.lit(UNDETERMINED))
    known = F.coalesce(F.col("readable"), F.lit(False)) & F.col("chances").isNotNull()
    return chances.select(
        id_col,
        F.when(known, F.get(names, F.array_position("chances", best).cast("int") - 1)).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(known, best).otherwise(0.0).alias("score"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out from learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_languages(docs.filter(~held_out))
    return predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
