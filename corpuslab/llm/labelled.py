"""A bounded sample of labelled documents, and classifiers scored over whole tables.

Both text classifiers turn a document into a row of numbers in an Arrow
function, fit a small model on at most ``SAMPLE`` labelled rows where the job is
started, and then score all documents where they lie, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslab.llm.text import slices, text_bytes

#: Labelled rows a classifier learns from at most, chosen by a hash of their key.
SAMPLE = 20_000

#: From a slice's bytes and the texts' bounds in them to one row of numbers a text.
Measure = Callable[[np.ndarray, np.ndarray], np.ndarray]


def fold(key: str, of: int) -> Column:
    """A document's fold, 0 to ``of`` - 1, from its key."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % of


def sample(docs: DataFrame, labels: DataFrame, label: str, learn_from: Column, *, key: str = "doc_id", text: str = "text", most: int = SAMPLE) -> DataFrame:
    """``label`` and ``text`` of at most ``most`` labelled documents for which ``learn_from`` holds.

    Null labels and keys are left out. A label's key may repeat; the chosen
    keys are few enough to send to every task.
    """
    chosen = (
        labels.filter(F.col(label).isNotNull() & F.col(key).isNotNull() & learn_from)
        .select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("key"), "key", "label")
        .limit(most)
        .dropDuplicates(["key"])
    )
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key").select("label", "text")


def measured(rows: DataFrame, measure: Measure) -> tuple[np.ndarray, np.ndarray]:
    """The numbers and labels of a sample's texts, where the job is started."""

    def numbers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1):
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(list(measure(*text_bytes(part.column(1)))), pa.list_(pa.float64()))], ["label", "x"])

    found = rows.mapInArrow(numbers, "label int, x array<double>").toPandas()
    return (np.vstack(found["x"]) if len(found) else np.zeros((0, 1))), found["label"].to_numpy(float)


def score(docs: DataFrame, measure: Measure, model: Callable[[np.ndarray], np.ndarray], *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``model``'s score, 0 to 1, of each text; one row for each input row."""

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1):
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(model(measure(*text_bytes(part.column(1)))), pa.float64())], ["key", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(scored, f"key {kind}, score double").withColumnRenamed("key", key)


def keep_below(docs: DataFrame, measure: Measure, model: Callable[[np.ndarray], np.ndarray], threshold: float, *, text: str = "text") -> DataFrame:
    """The rows whose text scores below ``threshold``, with all their columns."""
    place = docs.columns.index(text)

    def kept(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, place):
            yield part.filter(pa.array(model(measure(*text_bytes(part.column(place)))) < threshold))

    return docs.mapInArrow(kept, docs.schema)
