"""Matching places that have too much with places that lack it, nearest pairs first."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freshlake.functions.geo import EARTH_RADIUS_M, distance_m, grid_cells, with_touching_cells
from freshlake.session import stored


def _near_pairs(givers: DataFrame, takers: DataFrame, within_m: float) -> DataFrame:
    """All pairs at most ``within_m`` metres apart, with what both can still give and take."""
    side = lambda df, s: df.select(*[F.col(c).alias(f"{s}_{c}") for c in ("id", "lat", "lon", "left")], *grid_cells(within_m))
    met = with_touching_cells(side(givers, "from")).join(side(takers, "to"), ["x", "y", "z"])
    apart = distance_m(*map(F.col, ("from_lat", "from_lon", "to_lat", "to_lon")))
    return met.select("from_id", "to_id", "from_left", "to_left", apart.alias("distance_m")).where(F.col("distance_m") <= within_m)


def _round(pairs: DataFrame) -> DataFrame:
    """One round: pairs that are the nearest for both of their places move what both allow, as ``moved``.

    No other pair of either place comes before such a pair, so all of them can move at once."""
    rank = F.struct("distance_m", "from_id", "to_id")
    of_from, of_to = Window.partitionBy("from_id"), Window.partitionBy("to_id")
    first = (rank == F.min(rank).over(of_from)) & (rank == F.min(rank).over(of_to))
    out = pairs.withColumn("moved", F.when(first, F.least("from_left", "to_left")))
    spent = lambda place: F.coalesce(F.sum("moved").over(place), F.lit(0))
    return out.select("from_id", "to_id", "distance_m", "moved", (F.col("from_left") - spent(of_from)).alias("from_left"), (F.col("to_left") - spent(of_to)).alias("to_left"))


def match_nearest(givers: DataFrame, takers: DataFrame, first_m: float = 1000.0) -> DataFrame:
    """What to carry from ``givers`` to ``takers`` (both ``id``, ``lat``, ``lon`` and ``amount``): of all pairs with
    something left on both sides the nearest moves as much as both allow, until no pair is left. Of equally near
    pairs, the one with the lower ids goes first. One row per pair that moves something: ``from_id``, ``to_id``,
    ``moved`` and ``distance_m``.

    Near pairs are settled before farther ones are looked for: the search begins within ``first_m`` metres and
    reaches four times as far each time, so far pairs only come up for places that still need them.
    """
    moves: list[DataFrame] = []

    def remaining(places: DataFrame, side: str) -> DataFrame:
        if not moves:
            return places.withColumn("left", F.col("amount")).where("left > 0")
        spent = reduce(DataFrame.unionByName, moves).groupBy(F.col(f"{side}_id").alias("id")).agg(F.sum("moved").alias("spent"))
        left = F.col("amount") - F.coalesce("spent", F.lit(0))
        return places.join(spent, "id", "left").withColumn("left", left).where("left > 0").drop("spent")

    within, farthest = first_m, 3.15 * EARTH_RADIUS_M
    while True:
        left, needed = remaining(givers, "from"), remaining(takers, "to")
        if left.isEmpty() or needed.isEmpty():
            break
        pairs = _near_pairs(left, needed, within)
        while True:
            pairs = stored(_round(pairs), "moves")
            found = pairs.where("moved IS NOT NULL").select("from_id", "to_id", "moved", "distance_m")
            if found.isEmpty():
                break
            moves.append(found)
            pairs = pairs.where("from_left > 0 AND to_left > 0").drop("moved")
        if within > farthest:
            break
        within *= 4
    empty = givers.limit(0).select(F.col("id").alias("from_id"), F.col("id").alias("to_id"), F.col("amount").alias("moved"), F.col("lat").alias("distance_m"))
    return reduce(DataFrame.unionByName, moves, empty)
