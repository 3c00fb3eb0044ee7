"""A tamper-evident manifest of a document collection: a Merkle tree kept as an append-only log.

Every document becomes a leaf, the SHA-256 digest of its fields. The leaves of one language form a tree
in which every eight nodes become one, and the tops of these trees, ordered by language, form another
tree whose top, the root, stands for the whole collection. With the few digests beside its path, a
document can be checked against the root without any other document.

The nodes of a tree are logged in the order in which they are complete, each right after the last of its
children. So the place of any node in the log follows from its level and number alone, and aligned runs of
512 leaves fill a stretch of the log of their own: one task builds each stretch (a page), the tops of the
pages are the leaves of the next pass, and a proof reads its digests by their places.

Defined results: a null field counts as ``-``. Null languages form a tree of their own, before all others.
Documents are ordered by ``doc_id`` (nulls first), then by digest, so repeated rows lie side by side and
reruns agree. An empty table has no nodes. Texts of any length count whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freshlake.operators.joins import join_stored
from freshlake.session import stored

#: Nodes that become one.
FAN_OUT = 8

#: Levels above the leaves that one task builds, and the leaves below such a top.
PAGE_LEVELS = 3
PAGE_LEAVES = FAN_OUT**PAGE_LEVELS

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_PATH = "path array<struct<before: string, after: string>>"


# ---------------------------------------------------------------------------------------------
# Digests
# ---------------------------------------------------------------------------------------------


def document_digest(*values: Column) -> Column:
    """Digest of a document's fields, each written as its length in bytes, a colon and its value."""
    written = lambda v: F.concat(F.octet_length(v).cast("string"), F.lit(":"), v)
    return F.sha2(F.concat(*[F.coalesce(written(v.cast("string")), F.lit("-")) for v in values]), 256)


def fold(digest: Column, path: Column) -> Column:
    """The root that a leaf's ``digest`` leads to along ``path``."""
    return F.aggregate(path, digest, lambda node, beside: F.sha2(F.concat(beside["before"], node, beside["after"]), 256))


def siblings_digest(path: Column) -> Column:
    """Digest of all digests on a path, from the leaf to the root and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["before"], beside["after"])), ""), 256)


# ---------------------------------------------------------------------------------------------
# The log
# ---------------------------------------------------------------------------------------------


def height(leaves: int) -> int:
    """Levels above the leaves of a tree."""
    levels = 0
    while FAN_OUT**levels < leaves:
        levels += 1
    return levels


def position(level: int, index: int, leaves: int) -> int:
    """Place in the log of node ``index`` of a level: the number of nodes complete before it."""
    last = min(leaves, (index + 1) * FAN_OUT**level)  # leaves logged by then
    below = sum(-(-last // FAN_OUT**k) for k in range(level))
    above, rest = 0, index
    while rest:
        rest //= FAN_OUT
        above += rest
    return below + index + above


def siblings(level: int, index: int, leaves: int) -> tuple[range, range]:
    """Numbers of the nodes that become one with node ``index`` of a level: those before it, those after."""
    first, nodes = index - index % FAN_OUT, -(-leaves // FAN_OUT**level)
    return range(first, index), range(index + 1, min(first + FAN_OUT, nodes))


def completed(nodes: list[str], levels: int) -> Iterator[tuple[int, int, str]]:
    """``nodes`` and the ``levels`` levels above them as (level, number, digest), in the order in which they
    are complete. Where a run is cut short by the end, what there is becomes one."""
    waiting, count = [[] for _ in range(levels)], [0] * (levels + 1)
    for k, node in enumerate(nodes, 1):
        for level in range(levels + 1):
            yield level, count[level], node
            count[level] += 1
            if level == levels:
                break
            waiting[level].append(node)
            if len(waiting[level]) < FAN_OUT and k < len(nodes):
                break
            node = hashlib.sha256("".join(waiting[level]).encode()).hexdigest()
            waiting[level].clear()


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


_PAGES = pa.schema([("tree", pa.string()), ("leaves", pa.int64()), ("page", pa.int64()), ("position", pa.int64()), ("nodes", pa.binary()), ("asks", pa.list_(pa.int64()))])
_NODES = pa.schema([("tree", pa.string()), ("leaves", pa.int64()), ("level", pa.int64()), ("number", pa.int64()), ("position", pa.int64()), ("digest", pa.string())])


def _build_page(rows: pa.Table) -> pa.Table:
    """The stretch of the log over up to 512 leaves, and the places above it that proofs of them ask for."""
    rows = rows.sort_by("number")
    tree, leaves, first = (rows[c][0].as_py() for c in ("tree", "leaves", "number"))
    page, top = first // PAGE_LEAVES, height(leaves)
    nodes = [digest for _, _, digest in completed(rows["digest"].to_pylist(), min(PAGE_LEVELS, top))]
    path = [(level, page // FAN_OUT ** (level - PAGE_LEVELS)) for level in range(PAGE_LEVELS, top)]
    asks = [position(level, i, leaves) for level, index in path for beside in siblings(level, index, leaves) for i in beside]
    return _table([(tree, leaves, page, position(0, first, leaves), bytes.fromhex("".join(nodes)), asks)], _PAGES)


def _build_above(base: int) -> Callable[[pa.Table], pa.Table]:
    """Builder of the three levels above up to 512 nodes of level ``base``."""

    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("number")
        tree, leaves, first = (rows[c][0].as_py() for c in ("tree", "leaves", "number"))
        new = completed(rows["digest"].to_pylist(), min(PAGE_LEVELS, height(leaves) - base))
        placed = [(base + k, first // FAN_OUT**k + i, digest) for k, i, digest in new if k]
        return _table([(tree, leaves, level, i, position(level, i, leaves), digest) for level, i, digest in placed], _NODES)

    return build


def _spark_schema(schema: pa.Schema) -> str:
    names = {pa.string(): "string", pa.int64(): "long", pa.binary(): "binary", pa.list_(pa.int64()): "array<long>"}
    return ", ".join(f"{f.name} {names[f.type]}" for f in schema)


@dataclass
class Log:
    """The log of one or more trees: ``pages`` over the leaves, and the single ``nodes`` from the pages' tops up."""

    pages: DataFrame
    nodes: DataFrame
    most_leaves: int

    def tops(self) -> DataFrame:
        """The top of every tree: ``tree``, ``digest``."""
        return self.nodes.groupBy("tree").agg(F.max_by("digest", "position").alias("digest"))


def write_log(leaves: DataFrame) -> Log:
    """Builds the trees over ``leaves``: ``tree``, ``leaves`` (how many it has), ``number`` (from 0, in order)
    and ``digest``. Each pass builds three levels, so the number of passes grows with the logarithm."""
    most = leaves.agg(F.max("leaves")).first()[0] or 0
    chunk = lambda df: df.groupBy("tree", F.expr(f"number div {PAGE_LEAVES}").alias("page"))
    pages = stored(chunk(leaves.select("tree", "leaves", "number", "digest")).applyInArrow(_build_page, _spark_schema(_PAGES)), "manifest-pages")
    last = F.expr("octet_length(nodes) div 32 - 1")
    level = reduce(lambda x, k: F.when(F.col("leaves") <= FAN_OUT**k, k).otherwise(x), reversed(range(PAGE_LEVELS)), F.lit(PAGE_LEVELS))
    tops = pages.select("tree", "leaves", level.cast("long").alias("level"), F.col("page").alias("number"), (F.col("position") + last).alias("position"),
                        F.lower(F.hex(F.substring("nodes", -32, 32))).alias("digest"))
    passes, base = [tops], PAGE_LEVELS
    while FAN_OUT**base < most:
        below = passes[-1].where((F.col("level") == base) & (F.col("leaves") > FAN_OUT**base))
        passes.append(stored(chunk(below.select("tree", "leaves", "number", "digest")).applyInArrow(_build_above(base), _spark_schema(_NODES)), "manifest-nodes"))
        base += PAGE_LEVELS
    return Log(pages, reduce(DataFrame.unionByName, passes), most)


def _read_paths(asked: pa.Table, pages: pa.Table) -> pa.Table:
    """Adds to leaves of one page the digests beside their paths, read from the log by place."""
    start, leaves = pages["position"][0].as_py(), pages["leaves"][0].as_py()
    page, top = pages["nodes"][0].as_py().hex(), height(leaves)
    above = {x["position"]: x["digest"] for x in pages["above"][0].as_py() or []}
    read = lambda place: above.get(place) or page[64 * (place - start) : 64 * (place - start + 1)]
    known: dict[tuple[int, int], dict] = {}

    def beside(level: int, index: int) -> dict:
        if (level, index) not in known:
            before, after = ("".join(read(position(level, i, leaves)) for i in side) for side in siblings(level, index, leaves))
            known[level, index] = {"before": before, "after": after}
        return known[level, index]

    paths = [[beside(level, n // FAN_OUT**level) for level in range(top)] for n in asked["number"].to_pylist()]
    kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    return asked.append_column("path", pa.array(paths, kind))


def prove(log: Log, asked: DataFrame) -> DataFrame:
    """``asked`` (``tree``, ``number`` and more; any of the leaves) with ``path``: for each level from the leaf
    up, the digests before and after the node on the way to the top."""
    wanted = log.pages.select("tree", "page", F.explode("asks").alias("position"))
    found = wanted.join(log.nodes.select("tree", "position", "digest"), ["tree", "position"])
    above = found.groupBy("tree", "page").agg(F.collect_list(F.struct("position", "digest")).alias("above"))
    pages = log.pages.drop("asks").join(above, ["tree", "page"], "left")
    asked = asked.withColumn("page", F.expr(f"number div {PAGE_LEAVES}"))
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in asked.schema)}, {_PATH}"
    return asked.groupBy("tree", "page").cogroup(pages.groupBy("tree", "page")).applyInArrow(_read_paths, schema).drop("page")


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with ``number``, how many rows of their group come before them, and ``leaves``, the size of
    the group. Rows are sorted as a whole over all tasks, so a group may be of any size."""
    marked = rows.withColumn("_row", F.monotonically_increasing_id())  # parts rows that are equal
    ranged = stored(marked, "leaves").repartitionByRange(group, *order, "_row").sortWithinPartitions(group, *order, "_row")
    placed = stored(ranged.drop("_row").withColumn("_at", F.monotonically_increasing_id()), "ordered-leaves")
    part = F.shiftright("_at", 33).alias("_part")
    runs = placed.groupBy(group, part).agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy(group)
    before = F.sum("_rows").over(whole.orderBy("_part")) - F.col("_rows")
    runs = runs.select(group, "_part", (before - F.col("_first")).alias("_shift"), F.sum("_rows").over(whole).alias("leaves"))
    out = join_stored(placed.withColumn("_part", F.shiftright("_at", 33)), runs, [group, "_part"])
    return out.withColumn("number", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift")


# ---------------------------------------------------------------------------------------------
# Documents
# ---------------------------------------------------------------------------------------------


def check_copies(docs: DataFrame, copy_of_text: str | None = None) -> DataFrame:
    """Builds the manifest of ``docs`` and checks a copy of every document against its root.

    ``docs`` needs ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``; the column ``copy_of_text`` holds the
    text of the copy to check (by default the text itself). One row per document: ``doc_id``, its ``leaf``, the
    ``subroot`` of its language, the ``root``, the ``path`` to it, ``folded_root``, which the copy leads to along the
    path, and ``verified``, whether that is the root.
    """
    fields = {name: F.col(name) for name in FIELDS}
    leaf = document_digest(*fields.values())
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit(""))  # sorts as lang does, null first
    text, copy = F.col("text"), F.col(copy_of_text or "text")
    changed = F.when(~copy.eqNullSafe(text), document_digest(*(fields | {"text": copy}).values()))
    leaves = stored(numbered(docs.select(tree.alias("tree"), "doc_id", leaf.alias("digest"), changed.alias("changed")), "tree", "doc_id", "digest"), "numbered-leaves")

    log = write_log(leaves)
    tops = stored(numbered(log.tops().withColumnRenamed("tree", "of").withColumn("tree", F.lit("")), "tree", "of"), "subroots")
    upper = write_log(tops)
    root = upper.tops().select(F.col("digest").alias("root"))
    ways = prove(upper, tops.drop("leaves")).select(F.col("of").alias("tree"), F.col("digest").alias("subroot"), F.col("path").alias("way"))
    ways = stored(ways.join(F.broadcast(root)), "subroot-paths")  # one root

    proofs = prove(log, leaves.select("tree", "number", "doc_id", "digest", "changed")).join(ways, "tree")
    path = F.concat("path", "way")
    out = proofs.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", path.alias("path"), fold(F.coalesce("changed", "digest"), path).alias("folded_root"))
    return out.withColumn("verified", F.col("folded_root") == F.col("root"))


def document_proofs(docs: DataFrame, copy_of_text: str | None = None) -> DataFrame:
    """As ``check_copies``, with the digest of each path in place of the path."""
    out = check_copies(docs, copy_of_text)
    return out.select("doc_id", "leaf", "subroot", "root", siblings_digest(F.col("path")).alias("proof_sha256"), "folded_root", "verified")
