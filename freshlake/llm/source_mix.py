"""Mixing sources to target weights, where a document may belong to several sources.

Documents with the same set of sources form one pattern; a pattern can serve each of its sources.
Routing words from patterns to source quotas is a minimum-cost flow: a first use of a text is free,
every further repetition costs more than the one before. As the cost of a route depends only on how
often its pattern is used already, the flow is found by filling quotas with first uses as far as
they go, rerouting where that helps, then with second uses, and so on.

Each pattern then takes its words from its documents: all of them as often as it is used in full,
and a seeded selection once more. The selection goes from long to short documents, so its length
profile is that of the pattern, and the short ones at the end bring the sum close to what was routed.

Sizes are counted and documents selected by Spark. Only the patterns, and the quotas that the caller
names anyway, pass through the driver.

Defined results: null and blank texts have size 0 and are never taken. A null source is a source of
its own. Repeated rows count each on their own. A source whose patterns can't fill its quota within
``max_copies`` gets all they have.
"""

from __future__ import annotations

import json
from collections import defaultdict, deque

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshlake.llm.text import count_words
from freshlake.session import stored

MAX_COPIES = 2

#: Parts into which documents of similar length are dealt by hash; a part is taken or left as a whole.
PARTS = 256

_SEED = 17


def route_words(supply: dict[tuple, int], quotas: dict, max_copies: int = MAX_COPIES) -> dict[tuple, int]:
    """Words that each pattern (a tuple of sources) gives in all, so that quotas are filled as far as
    possible with as little repetition as possible."""
    serves = defaultdict(list)
    for pattern in supply:
        for source in pattern:
            serves[source].append(pattern)
    used, given, missing = dict.fromkeys(supply, 0), defaultdict(int), dict(quotas)

    def route(source, copies: int):
        """Shortest chain of (source, pattern) pairs that ends at a pattern with words left: each
        pattern on the way passes words from the next source in the chain to the one before."""
        came, queue = {source: None}, deque([source])
        while queue:
            at = queue.popleft()
            for pattern in serves[at]:
                if used[pattern] < copies * supply[pattern]:
                    chain = [(at, pattern)]
                    while came[chain[-1][0]]:
                        chain.append(came[chain[-1][0]])
                    return chain
                for other in pattern:
                    if other not in came and given[pattern, other]:
                        came[other] = (at, pattern)
                        queue.append(other)
        return None

    for copies in range(1, max_copies + 1):
        for source in missing:
            while missing[source] and (chain := route(source, copies)):
                last = chain[0][1]
                words = min(missing[source], copies * supply[last] - used[last])
                words = min([words, *(given[p, taker] for (_, p), (taker, _) in zip(chain[1:], chain))])
                for taker, pattern in chain:
                    given[pattern, taker] += words
                for (_, pattern), (loser, _) in zip(chain[1:], chain):
                    given[pattern, loser] -= words
                used[last] += words
                missing[source] -= words
    return used


def _key(sources: Column) -> Column:
    """A pattern as text: its distinct sources in order, nulls included."""
    return F.to_json(F.sort_array(F.array_distinct(sources)), {"ignoreNullFields": "false"})


def _cell(size: Column, identity: Column) -> list[Column]:
    """Length class (sizes within a factor of two) and seeded part of a document."""
    return [F.floor(F.log2(F.greatest(size, F.lit(1)))).cast("int").alias("length_class"),
            F.pmod(F.xxhash64(identity, F.lit(_SEED)), F.lit(PARTS)).cast("int").alias("part")]


def _choose(cells: pd.DataFrame) -> pd.DataFrame:
    """For one pattern: up to which part each length class is taken once more, so that the words taken
    follow the share wanted from the longest class to the shortest. At most 64 * PARTS rows."""
    cells = cells.sort_values(["length_class", "part"], ascending=[False, True])
    total = int(cells["size"].sum())
    whole, rest = divmod(int(cells["used"].iloc[0]), total) if total else (0, 0)
    rows, seen, taken = [], 0, 0
    for length_class, group in cells.groupby("length_class", sort=False):
        seen += int(group["size"].sum())
        sums = [0, *group["size"].cumsum()]
        wanted = rest * seen / total - taken if total else 0
        best = min(range(len(sums)), key=lambda i: abs(sums[i] - wanted))
        taken += int(sums[best])
        rows.append((cells["pattern"].iloc[0], length_class, whole, int(group["part"].iloc[best - 1]) if best else -1))
    return pd.DataFrame(rows, columns=["pattern", "length_class", "whole", "last_part"])


def plan_mix(docs: DataFrame, quotas: dict, sources: Column, max_copies: int = MAX_COPIES) -> DataFrame:
    """How often documents are taken, by pattern and length class. ``docs`` needs ``doc_id`` and ``size``."""
    cells = docs.select(_key(sources).alias("pattern"), *_cell(F.col("size"), F.col("doc_id")), "size")
    cells = stored(cells.groupBy("pattern", "length_class", "part").agg(F.sum("size").alias("size")), "mix-cells")
    found = cells.groupBy("pattern").agg(F.sum("size").alias("size")).orderBy("pattern").collect()
    patterns = {tuple(json.loads(r["pattern"])): r for r in found}
    used = route_words({p: r["size"] for p, r in patterns.items()}, quotas, max_copies)
    routed = docs.sparkSession.createDataFrame([(patterns[p]["pattern"], n) for p, n in used.items()], "pattern string, used long")
    plan = cells.join(routed, "pattern").groupBy("pattern").applyInPandas(_choose, "pattern string, length_class int, whole int, last_part int")
    return stored(plan, "mix-plan")


def count_copies(docs: DataFrame, plan: DataFrame, sources: Column) -> DataFrame:
    """All columns of ``docs`` (which has ``doc_id`` and ``size``) and ``copies``, how often the mix takes the document."""
    placed = docs.select("*", _key(sources).alias("pattern"), *_cell(F.col("size"), F.col("doc_id")))
    taken = placed.join(plan, ["pattern", "length_class"], "left")
    copies = F.when(F.col("size") == 0, 0).otherwise(F.col("whole") + (F.col("part") <= F.col("last_part")).cast("int"))
    return taken.select(*docs.columns, F.coalesce(copies, F.lit(0)).alias("copies"))


#: Weights of sources in order of their names, repeated as often as needed; the size of the mix and the
#: most that a source gives, both relative to what there is.
WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5


def share_out(sizes: dict, weights: tuple = WEIGHTS, mix_share: float = MIX_SHARE, most: float = MAX_COPIES) -> dict:
    """Target words of each source. Sources are weighted in code point order, null last; what a source
    can't give within ``most`` times its size goes to the others by weight."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, open_to = {}, mix_share * sum(sizes.values()), list(order)
    while open_to:
        unit = left / sum(weight[s] for s in open_to)
        full = [s for s in open_to if unit * weight[s] > most * sizes[s]]
        for s in full or open_to:
            target[s] = most * sizes[s] if full else unit * weight[s]
        if not full:
            break
        left -= sum(target[s] for s in full)
        open_to = [s for s in open_to if s not in target]
    return {s: float(t) for s, t in target.items()}


def _source_sizes(sized: DataFrame) -> dict:
    """Words of each source; one row per source comes to the driver, as the targets are set there."""
    return {r["source"]: r["words"] for r in sized.groupBy("source").agg(F.sum("size").alias("words")).collect()}


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mixed documents, with their columns: each row as often as the mix takes it. The texts stay
    where they are; they are read once to plan the mix and once to take it."""
    sized = docs.select(F.struct("*").alias("document"), "doc_id", "source", count_words(F.col("text")).alias("size"))
    counted = stored(sized.drop("document"), "mix-sizes")
    quotas = {s: round(t) for s, t in share_out(_source_sizes(counted)).items()}
    plan = plan_mix(counted, quotas, F.array("source"))
    taken = count_copies(sized, plan, F.array("source")).where("copies > 0")
    return taken.select("document", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("document.*")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the mix takes of every document of the ``documents`` table, next to its source's size and target."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    counted = stored(docs.select("doc_id", "source", count_words(F.col("text")).alias("size")), "mix-sizes")
    sizes = _source_sizes(counted)
    targets = share_out(sizes)
    plan = plan_mix(counted, {s: round(t) for s, t in targets.items()}, F.array("source"))
    sources = spark.createDataFrame([(s, sizes[s], targets[s]) for s in sizes], "name string, source_size long, target double")
    mixed = count_copies(counted, plan, F.array("source"))
    known = mixed.join(sources, F.col("source").eqNullSafe(F.col("name")), "left")
    return known.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
