"""Fit the byte network on a bounded sample of labelled rows and apply it to every whole text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentgrid.llm.arrow_text import slices, text_bytes
from rentgrid.llm.byte_cnn import ByteNetwork, cut_windows, train_network, window_bytes
from rentgrid.llm.samples import hashed_sample

STEP_BYTES = 1 << 22


@dataclass
class TextClassifier:
    """A trained network, the labels of its classes, and how texts are cut into windows."""

    network: ByteNetwork | None
    classes: list
    length: int
    step: int

    def probabilities(self, text: Column) -> Column:
        """An array with the probability of each class for a text; null without a trained network.

        The whole text is covered by windows. Null and empty texts get equal probabilities.
        """
        if self.network is None:
            return F.lit(None).cast("array<double>")
        network, length, step, n = self.network, self.length, self.step, len(self.classes)

        @F.arrow_udf("array<double>")
        def classify(texts: pa.Array) -> pa.Array:
            data, offsets = text_bytes(texts)
            parts = [np.zeros((0, n))]
            for a, b in slices(offsets, STEP_BYTES):
                parts.append(network.text_probabilities(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], length, step))
            flat = np.concatenate(parts).ravel()
            return pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * n), pa.array(flat))

        return classify.asNondeterministic()(text)  # keeps the optimiser from running it twice


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    length: int,
    step: int,
    widths: tuple[int, ...],
    most_texts: int = 4000,
    windows_per_text: int = 4,
    epochs: int = 10,
) -> TextClassifier:
    """Learn ``labels`` (``id``, ``label``) from ``docs`` (``id``, ``text``).

    At most ``most_texts`` labelled rows are used, chosen by a hash of their id, and at most
    ``windows_per_text`` windows of each, so the training data on the driver stays below
    ``most_texts * windows_per_text * length`` bytes however large the corpus is. Rows with a null
    label, and texts that are null or empty, teach nothing.
    """
    chosen = hashed_sample(labels.filter("id is not null and label is not null"), "id", most_texts, "label")
    named = docs.select("id", "text").join(F.broadcast(chosen), "id")  # at most most_texts rows

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            start, text = cut_windows(data, offsets, length, step)
            count = np.bincount(text, minlength=batch.num_rows)
            rank = np.arange(len(start)) - np.repeat(np.cumsum(count) - count, count)
            spread = np.maximum(count[text], windows_per_text)  # evenly spaced over a long text
            keep = rank * windows_per_text // spread != (rank - 1) * windows_per_text // spread
            start, text = start[keep], text[keep]
            taken = window_bytes(data, start, offsets[text + 1], length)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(text)), pa.array(start - offsets[text]), batch.column("label").take(pa.array(text)), pa.array([w.tobytes() for w in taken], pa.binary())],
                ["id", "place", "label", "bytes"],
            )

    kind = dict(labels.dtypes)["label"]
    found = named.select("id", "text", "label").mapInArrow(cut, f"id long, place long, label {kind}, bytes binary").toPandas()
    if found["label"].nunique() == 0:
        return TextClassifier(None, [], length, step)
    found = found.sort_values(["id", "place"], kind="stable")
    classes = sorted(found["label"].unique().tolist())
    codes = found["label"].map({c: k for k, c in enumerate(classes)}).to_numpy(np.int64)
    windows = np.frombuffer(b"".join(found["bytes"]), np.uint8).reshape(-1, length)
    # Short texts are rare in most samples: learn from shortened copies of the windows as well.
    room = np.random.default_rng(5).integers(12, length, len(windows))
    short = np.where(np.arange(length) < room[:, None], windows, 0)[::3]
    network = train_network(np.concatenate([windows, short]), np.concatenate([codes, codes[::3]]), len(classes), widths=widths, epochs=epochs)
    return TextClassifier(network, classes, length, step)
