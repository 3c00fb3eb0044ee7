"""Near-duplicate documents by the words they share.

A document's set holds its different runs of five words. Two documents are linked if their sets share
at least 85 percent of what they hold together, and documents that links connect form one group.

Candidates come from ``similarity_sketch``: sketches are cut into 40 bands of eight values, and
documents with an equal band may be near. A pair that is just similar enough has no equal band in about 3
of a million cases, a more similar one far more rarely. Documents that bands connect, directly or not, are
brought together with their full sets, and every link is confirmed there. A set that many documents have
is compared once. Where the sets to compare are too many for one task they are cut into pieces, and
every two pieces meet in a task of their own.

Defined results: a document without words (null, empty or blank) has no set and is linked with nothing; one
with fewer than five words has its whole wording as one run. Rows that repeat a ``doc_id`` are in one group only
if their texts are near. A group's ``component_id`` is null where none of its documents has an id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from xxhash import xxh3_128_digest

from freshlake.llm.similarity_sketch import band_keys, shingle_set, sketch
from freshlake.operators.graph import connected_components
from freshlake.session import stored

SHINGLE_WORDS = 5
LEAST_PERCENT = 85

BANDS, BAND_VALUES = 40, 8

#: Runs of words in the sets of one piece.
PIECE = 250_000

#: Texts whose sets a task holds at once.
_ROWS = 256

#: Bits of the filter that keeps texts without candidates from being moved (8 MB), and of one part of it.
FILTER_BITS, _PART_BITS = 2**26, 2**15


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS):
            yield batch.slice(start, _ROWS)


def _sketches(width: int):
    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            sets = [shingle_set(raw.as_py(), width) for raw in part.column("raw")]
            full = np.array([len(s) > 0 for s in sets])
            codes = pa.array([xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary())
            keys = np.zeros((len(sets), BANDS), np.int64)
            if full.any():
                keys[full] = band_keys(np.array([sketch(s, BANDS * BAND_VALUES) for s in sets if len(s)]), BANDS)
            keys = pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel()), BANDS).cast(pa.list_(pa.int64()))
            columns = [*part.drop_columns(["raw"]).columns, pa.array([len(s) for s in sets], pa.int64()), codes, keys]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "n_shingles", "code", "keys"])

    return sketched


def _sets(width: int):
    """Replaces each text by its set, as bytes."""

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            sets = pa.array([shingle_set(raw.as_py(), width).tobytes() for raw in part.column("raw")], pa.binary())
            yield pa.RecordBatch.from_arrays([*part.drop_columns(["raw"]).columns, sets], ["node", "root", "pieces", "set"])

    return made


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the number of one that it is connected to, the same for all that links connect."""
    by_size = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in by_size])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    values, elements = np.unique(np.concatenate([sets[i] for i in by_size]), return_inverse=True)
    root, marked, left = np.full(len(sets), -1), np.zeros(len(values), np.int32), len(sets)
    for first in range(len(sets)):
        if root[first] >= 0:
            continue
        root[first], left, waiting = first, left - 1, [first]
        while waiting and left:
            i = waiting.pop()
            own = elements[starts[i] : starts[i + 1]]
            # Only sets of a similar size can be near.
            low = np.searchsorted(sizes, -(-percent * sizes[i] // 100))
            high = np.searchsorted(sizes, 100 * sizes[i] // percent, "right")
            marked[own] = 1
            shared = np.add.reduceat(marked[elements[starts[low] : starts[high]]], starts[low:high] - starts[low])
            marked[own] = 0
            near = 100 * shared >= percent * (sizes[i] + sizes[low:high] - shared)
            new = low + np.flatnonzero(near & (root[low:high] < 0))
            root[new] = first
            left -= len(new)
            waiting += new.tolist()
    out = np.empty(len(sets), np.int64)
    out[by_size] = np.array(by_size)[root]
    return out


def _confirmed(percent: int):
    """Links that connect the near sets of each group; rows come sorted by group."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
        for _, group in groupby(rows, key=lambda row: row[:3]):
            sets = {row[3]: row[4] for row in group}  # a repeated row counts once
            nodes = np.array(list(sets), np.int64)
            root = linked_sets([np.frombuffer(s, np.uint64) for s in sets.values()], percent)
            moved = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(nodes[root[moved]])], ["a", "b"])

    return linked


def _candidates(keyed: DataFrame) -> DataFrame:
    """Links (a, b) between nodes and the first node of each of their bands; ``keyed`` has ``node`` and ``keys``."""
    bands = keyed.select("node", F.posexplode("keys").alias("band", "key"))
    shared = bands.groupBy("band", "key").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    return bands.join(shared, ["band", "key"]).select(F.col("node").alias("a"), "b")


def _with_candidates(texts: DataFrame, members: DataFrame) -> DataFrame:
    """``texts`` less most of those that ``members`` (``id`` and ``hash``) doesn't list: each member sets one bit of a
    filter of fixed size, and texts whose bit isn't set stay where they are."""
    bit = lambda *keys: F.pmod(F.xxhash64(*keys), F.lit(FILTER_BITS))
    part, place = F.expr(f"bit div {_PART_BITS}"), F.expr(f"bit % {_PART_BITS}")
    parts = members.select(bit("id", "hash").alias("bit")).groupBy(part.alias("part")).agg(F.bitmap_construct_agg(place).alias("bits"))
    met = texts.withColumn("bit", bit("doc_id", "text_hash")).withColumn("part", part).join(F.broadcast(parts), "part")
    byte = F.conv(F.hex(F.substring("bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return met.where(F.call_function("shiftright", byte, (place % 8).cast("int")).bitwiseAND(F.lit(1)) == 1).select(*texts.columns)


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, least_percent: int = LEAST_PERCENT, piece: int = PIECE) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` (size of its set) and ``component_id``, the smallest
    doc_id among the documents it is connected to, itself included.

    ``docs`` needs ``doc_id`` and ``text``; further columns are ignored. ``least_percent`` should not lie far
    below its default, for which the bands are made.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("raw"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = texts.mapInArrow(_sketches(shingle_words), f"doc_id {kind}, text_hash long, n_shingles long, code binary, keys array<long>")
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "sketches")

    # Each different set is a node, named by its first row.
    nodes = stored(found.where("code IS NOT NULL").groupBy("code").agg(F.min("row").alias("node"), F.min("doc_id").alias("first_id")), "different-sets")
    keyed = found.withColumnRenamed("row", "node").join(nodes.select("node"), "node", "left_semi")
    near = connected_components(_candidates(keyed.select("node", "keys")))
    members = near.join(keyed.select("node", "doc_id", "text_hash", "n_shingles"), "node")
    pieces = members.groupBy("root").agg(F.ceil(F.sum("n_shingles") / piece).cast("int").alias("pieces"))
    members = stored(members.join(pieces, "root").select("node", "root", "pieces", F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")), "sets-to-compare")

    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))
    sets = _with_candidates(texts, members).join(members, same).select("node", "root", "pieces", "raw").mapInArrow(_sets(shingle_words), "node long, root long, pieces int, set binary")
    own = F.pmod(F.xxhash64("node"), F.col("pieces")).cast("int")
    # A group in one piece meets itself; of several pieces, each two meet, which covers each alone.
    other = F.when(F.col("pieces") == 1, F.array(F.lit(0))).otherwise(F.filter(F.sequence(F.lit(0), F.col("pieces") - 1), lambda x: x != own))
    met = sets.withColumn("other", F.explode(other)).select("root", F.least(own, "other").alias("low"), F.greatest(own, "other").alias("high"), "node", "set")
    group = ["root", "low", "high"]
    links = met.repartition(*group).sortWithinPartitions(*group).mapInArrow(_confirmed(least_percent), StructType([StructField(c, LongType()) for c in "ab"]))

    groups = connected_components(links).join(nodes, "node")
    groups = groups.join(groups.groupBy("root").agg(F.min("first_id").alias("component_id")), "root").select("code", "component_id")
    owner = nodes.join(groups.withColumn("linked", F.lit(True)), "code", "left").select("code", F.when(F.col("linked"), F.col("component_id")).otherwise(F.col("first_id")).alias("component_id"))
    out = found.select("doc_id", "n_shingles", "code").join(owner, "code", "left")
    return out.select("doc_id", "n_shingles", F.when(F.col("code").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document of the ``documents`` table, and whether it is the one to keep."""
    found = near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
