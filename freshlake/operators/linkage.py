"""Record linkage: entries whose names are alike, found without comparing all of them.

A name is taken as its set of pieces of three characters, and two names are as similar as the share of
pieces they have in common. Names that are similar enough must share one of their rarest pieces, so
only those that do are compared; pieces that most names have, such as those of frequent words, bring
nobody together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshlake.session import stored

PIECE_CHARS = 3


def name_pieces(name: Column) -> Column:
    """The different pieces of three successive characters of a name, in lower case and with each run of spaces
    and tabs as one space, none at the ends. Shorter names have none."""
    plain = F.trim(F.regexp_replace(F.lower(name), "[ \t]+", " "))
    places = F.sequence(F.lit(1), F.length(plain) - PIECE_CHARS + 1)
    pieces = F.array_distinct(F.transform(places, lambda i: F.substring(plain, i, F.lit(PIECE_CHARS))))
    return F.when(F.length(plain) >= PIECE_CHARS, pieces).otherwise(F.array().cast("array<string>"))


def similar_names(entries: DataFrame, blocks: list[str], least: float) -> DataFrame:
    """Pairs of ``entries`` (``id``, one row each, and ``name``) with equal ``blocks`` whose names are at least
    ``least`` similar: ``id_a``, ``id_b`` (the greater id) and ``similarity``. Null names and blocks pair with nothing.
    """
    known = entries.dropna(subset=["id", "name", *blocks]).select("id", *blocks, name_pieces(F.col("name")).alias("pieces"))
    known = stored(known.where(F.size("pieces") > 0), "name-pieces")
    each = known.select("id", *blocks, F.explode("pieces").alias("piece"))
    rarity = each.groupBy(*blocks, "piece").agg(F.count("*").alias("n"))
    ranked = each.join(rarity, [*blocks, "piece"]).groupBy("id").agg(F.sort_array(F.collect_list(F.struct("n", "piece"))).alias("ranked"))
    # Of n pieces, similar names share at least ceil(least * n): more than the others can hold.
    count = F.size("ranked")
    rare = F.slice("ranked", F.lit(1), (count - F.ceil(least * count - 1e-9) + 1).cast("int"))
    keyed = stored(known.join(ranked, "id").select("id", *blocks, "pieces", F.transform(rare, lambda x: x["piece"]).alias("rare")), "rare-pieces")

    side = lambda s: keyed.select(*blocks, F.explode("rare").alias("piece"), *[F.col(c).alias(f"{c}_{s}") for c in ("id", "pieces", "rare")])
    met = side("a").join(side("b"), [*blocks, "piece"]).where("id_a < id_b")
    size_a, size_b = F.size("pieces_a"), F.size("pieces_b")
    # Each pair is compared at the first rare piece that both have, and only if the sizes allow it.
    met = met.where(F.least(size_a, size_b) >= least * F.greatest(size_a, size_b) - 1e-9)
    met = met.where(F.col("piece") == F.get(F.array_intersect("rare_a", "rare_b"), F.lit(0)))
    shared = F.size(F.array_intersect("pieces_a", "pieces_b"))
    return met.select("id_a", "id_b", (shared / (size_a + size_b - shared)).alias("similarity")).where(F.col("similarity") >= least)
