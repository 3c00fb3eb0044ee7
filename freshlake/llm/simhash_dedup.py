"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; each is the majority vote of the hashes of the text's word shingles, so
texts that share most shingles differ in few bits. Fingerprints at most ``radius`` bits apart are
linked, and documents that links connect form one group.

To find all links without comparing all pairs, the 64 bits are cut into radius + 2 parts: two
linked fingerprints agree in at least two of them. Fingerprints that agree in two parts meet in one
bucket, where ``bit_slices`` compares them. Equal fingerprints are merged first, so a text copied a
million times counts once. A bucket too large for one task is cut into pieces, and every two pieces
meet in a task of their own.

Defined results: a text without words (null, empty or blank) has fingerprint zero and is linked like
any other; a text with fewer words than a shingle is one shingle. Repeated rows share a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from freshlake.llm.bit_slices import linked_sets
from freshlake.llm.text import lowered_words
from freshlake.operators.graph import connected_components
from freshlake.session import stored

SHINGLE_WORDS = 3
RADIUS = 3

#: Fingerprints of one bucket that a task compares at once.
PIECE = 16_384

_SEED = 42


def fingerprint(raw: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text as an unsigned 64-bit number."""
    found = lowered_words(raw)
    if not found:
        return 0
    width = min(shingle_words, len(found))
    shingles = map(b" ".join, zip(*[found[k:] for k in range(width)]))
    hashes = np.fromiter((xxh64_intdigest(s, _SEED) for s in shingles), np.uint64, len(found) - width + 1)
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 8192):
        part = hashes[start : start + 8192].astype(">u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes)).view(">u8")[0])


def _fingerprint_column(shingle_words: int):
    @F.pandas_udf("long")
    def column(raw: pd.Series) -> pd.Series:
        return pd.Series(np.fromiter((fingerprint(x, shingle_words) for x in raw), np.uint64, len(raw)).view(np.int64))

    return column


def _buckets(radius: int) -> list[int]:
    """Masks that keep two of radius + 2 nearly equal parts of 64 bits, as signed numbers."""
    cuts = [round(64 * k / (radius + 2)) for k in range(radius + 3)]
    parts = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [int(np.uint64(x | y).astype(np.int64)) for x, y in combinations(parts, 2)]


def _link_buckets(radius: int):
    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Batches are sorted by bucket; each group is compared once all its rows have come."""
        names = ("mask", "key", "low", "high", "code")
        waiting = [np.zeros(0, np.int64)] * len(names)

        def compared(columns: list[np.ndarray]) -> pa.RecordBatch:
            codes = columns[-1]
            new = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns[:-1]], axis=0)) + 1
            bounds = np.concatenate([[0], new, [len(codes)]])
            sizes = np.diff(bounds)
            root = linked_sets(codes.view(np.uint64), np.repeat(bounds[1:], sizes), radius)
            moved = np.flatnonzero(root != np.arange(len(root)))
            return pa.RecordBatch.from_arrays([pa.array(codes[moved]), pa.array(codes[root[moved]])], ["a", "b"])

        for batch in batches:
            waiting = [np.concatenate([w, batch.column(n).to_numpy(zero_copy_only=False).astype(np.int64)]) for w, n in zip(waiting, names)]
            if not len(waiting[0]):
                continue
            open_from = np.flatnonzero(np.any([c != c[-1] for c in waiting[:-1]], axis=0))
            split = int(open_from[-1]) + 1 if len(open_from) else 0
            if split:
                yield compared([c[:split] for c in waiting])
                waiting = [c[split:] for c in waiting]
        if len(waiting[0]):
            yield compared(waiting)

    return linked


def linked_fingerprints(codes: DataFrame, radius: int = RADIUS, piece: int = PIECE) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``radius`` bits of each other.

    ``codes`` has one column ``code`` of distinct signed 64-bit numbers. Links within a bucket are
    reduced to a tree, so a dense group of n codes gives n - 1 links and not one for every pair.
    """
    keys = F.array(*[F.struct(F.lit(t).alias("mask"), F.col("code").bitwiseAND(F.lit(m)).alias("key")) for t, m in enumerate(_buckets(radius))])
    keyed = codes.select("code", F.explode(keys).alias("k")).select("k.*", "code")
    shared = keyed.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1").withColumn("pieces", F.ceil(F.col("n") / piece).cast("int"))
    own = F.pmod(F.xxhash64("code"), F.col("pieces")).cast("int")
    met = keyed.join(shared, ["mask", "key"]).withColumn("own", own)
    # A bucket in one piece meets itself; of several pieces, each two meet, which covers each alone.
    other = F.when(F.col("pieces") == 1, F.array(F.lit(0))).otherwise(F.filter(F.sequence(F.lit(0), F.col("pieces") - 1), lambda x: x != F.col("own")))
    met = met.withColumn("other", F.explode(other)).select("mask", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "code")
    groups = ["mask", "key", "low", "high"]
    return met.repartition(*groups).sortWithinPartitions(*groups).mapInArrow(_link_buckets(radius), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row per document: ``doc_id``, ``code`` (its fingerprint as a signed long) and
    ``component_id``, the smallest doc_id among the documents it is connected to, itself included.

    ``docs`` needs ``doc_id`` and ``text``; further columns are ignored.
    """
    codes = docs.select("doc_id", _fingerprint_column(shingle_words)(F.col("text").cast("binary")).alias("code"))
    codes = stored(codes, "fingerprints")
    first = stored(codes.groupBy("code").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(linked_fingerprints(first.select("code"), radius))
    members = roots.withColumnRenamed("node", "code").join(first, "code")
    ids = members.join(members.groupBy("root").agg(F.min("first_id").alias("component_id")), "root").select("code", "component_id")
    owner = first.join(ids, "code", "left").select("code", F.coalesce("component_id", "first_id").alias("component_id"))
    return codes.join(owner, "code").select("doc_id", "code", "component_id")


def keep_one_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One document of every group, the one with the smallest doc_id, with all its columns.

    Rows that share a doc_id count as copies of one document, of which one row stays. Documents
    without an id are kept only where no document of their group has one, one row for each fingerprint.
    """
    found = near_duplicates(docs, shingle_words, radius)
    named = found.where("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("rows"))
    kept = docs.join(named.where("rows = 1").select("doc_id"), "doc_id", "left_semi")
    repeated = docs.join(named.where("rows > 1").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    nameless = docs.where("doc_id IS NULL").select(F.struct("*").alias("document"), _fingerprint_column(shingle_words)(F.col("text").cast("binary")).alias("code"))
    alone = found.where("component_id IS NULL").groupBy("code").count().select("code")
    nameless = nameless.join(alone, "code", "left_semi").dropDuplicates(["code"]).select("document.*")
    return kept.unionByName(repeated).unionByName(nameless)


def document_groups(spark, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of the ``documents`` table."""
    found = near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    text = F.lpad(F.lower(F.hex("code")), 16, "0")
    return found.select("doc_id", text.alias("fingerprint"), "component_id")
