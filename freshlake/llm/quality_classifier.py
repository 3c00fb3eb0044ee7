"""Text quality by logistic regression over hashed word n-grams.

A text becomes a sparse vector: its words, marks and pairs of neighbours are hashed into a fixed
number of places, weighted by the square root of how often they occur, and scaled to length one. The
weights are learned by follow-the-regularised-leader updates, which keep rare places at zero. A
score is the dot product of both, passed through the logistic function.

Words are runs of letters and digits, A to Z lower-cased; runs of one other character (such as "!!" or
"***") are marks, and a word equal to the one before it is seen as a repetition, whatever the word.

Training reads a bounded sample: the documents of the ``MAX_TRAINING_ROWS`` labels with the smallest
hashes of their ids, in that order. Every document is scored, whole.

Defined results: null, empty and blank texts are scored by the bias alone. Labels that are null or
belong to no document are left out, and so are documents without an id. Repeated rows get the same
score. Without any labels all scores are 0.5.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from freshlake.llm.text import lowered_words

PLACES = 1 << 18
MAX_TRAINING_ROWS = 12_000
PASSES = 5

#: Learning rate and its smoothing, and the L1 and L2 penalties of the updates.
ALPHA, BETA, L1, L2 = 2.0, 1.0, 0.02, 0.01

_PARTS = re.compile(rb"[0-9a-z\x80-\xff]+|([^0-9a-z\x80-\xff])\1*")
_REPEATED = xxh64_intdigest(b" repeated", 0)


def features(raw: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of a text's sparse vector."""
    hashes = np.array([xxh64_intdigest(m[0]) for w in lowered_words(raw) for m in _PARTS.finditer(w)], np.uint64)
    if not len(hashes):
        return np.zeros(0, np.int64), np.zeros(0)
    hashes[1:][hashes[1:] == hashes[:-1]] = _REPEATED
    pairs = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]
    place, n = np.unique(np.concatenate([hashes, pairs]) >> np.uint64(64 - PLACES.bit_length() + 1), return_counts=True)
    value = np.sqrt(n)
    return place.astype(np.int64), value / np.sqrt(n.sum())


def train(rows: Iterator[tuple[np.ndarray, np.ndarray, int]] | list) -> np.ndarray:
    """Weights learned from (places, values, label) in order; the last weight is the bias."""
    z, n = np.zeros(PLACES + 1), np.zeros(PLACES + 1)
    rows = [(np.append(p, PLACES), np.append(v, 1.0), y) for p, v, y in rows]
    penalty = np.append(np.full(PLACES, L1), 0.0)  # none on the bias

    def weights(at) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - penalty[at], 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for _ in range(PASSES):
        for place, value, label in rows:
            w = weights(place)
            error = 1 / (1 + np.exp(-np.clip(w @ value, -35, 35))) - label
            slope = error * value
            z[place] += slope - (np.sqrt(n[place] + slope**2) - np.sqrt(n[place])) / ALPHA * w
            n[place] += slope**2
    return weights(slice(None))


def _train_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [(*features(t.as_py()), y.as_py()) for b in batches for t, y in zip(b.column("text"), b.column("label"))]
    yield pa.RecordBatch.from_arrays([pa.array([train(rows).astype(np.float32).tobytes()], pa.binary())], ["weights"])


def fit(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Weights from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label`` 0 or 1). One task
    learns, as every update builds on the one before."""
    order = [F.xxhash64("doc_id"), F.col("doc_id"), F.col("label")]
    known = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").select("doc_id", "label").distinct()
    chosen = known.orderBy(*order).limit(MAX_TRAINING_ROWS)
    # The sample's size is bounded, so the texts needn't move to meet it.
    sample = docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "label", F.col("text").cast("binary").alias("text"))
    learned = sample.repartition(1).sortWithinPartitions(*order).mapInArrow(_train_sorted, "weights binary").collect()
    return np.frombuffer(learned[0].weights, np.float32) if learned else np.zeros(PLACES + 1, np.float32)


def score(spark: SparkSession, text: Column, weights: np.ndarray) -> Column:
    """Probability of label 1 for a text. The weights have a fixed size and are sent to the workers."""
    sent = spark.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def column(raw: pd.Series) -> pd.Series:
        w = sent.value
        products = [float(w[place] @ value) for place, value in map(features, raw)]
        return pd.Series(1 / (1 + np.exp(-np.clip(np.array(products) + w[PLACES], -35, 35))))

    return column(text.cast("binary"))


#: Documents are dealt into folds by a checksum of their id; fold 0 is left out of training.
FOLDS = 5

#: Score from which a document counts as good.
GOOD = 0.3


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document of the ``documents`` table, learned from ``labels``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    held_out = lambda i: F.coalesce(F.crc32(i.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    weights = fit(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(spark, F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
