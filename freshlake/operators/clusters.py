"""Density clusters of places on the globe."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshlake.functions.geo import distance_m, grid_cells, with_touching_cells
from freshlake.operators.graph import connected_components
from freshlake.session import stored


def hotspots(things: DataFrame, within_m: float = 300.0, least: int = 3) -> DataFrame:
    """Clusters of ``things`` (``id``, ``lat``, ``lon``; one row each).

    A thing with at least ``least`` things within ``within_m`` metres, itself included, is a core; cores near each
    other share a cluster, and what else is near a core joins the cluster of its nearest one (of equally near
    ones, the one with the lower id). One row per cluster: ``id``, the lowest of its cores, ``members`` and their
    mean ``lat`` and ``lon``.

    Things at one place count as one row with a weight, and only places in the same or touching cells of a grid
    are compared, so the work grows with the places near each other, not with all pairs.
    """
    places = stored(things.groupBy("lat", "lon").agg(F.min("id").alias("id"), F.count("*").alias("n")), "places")
    side = lambda s: places.select(*[F.col(c).alias(f"{c}_{s}") for c in ("id", "lat", "lon", "n")], *grid_cells(within_m))
    apart = distance_m(*map(F.col, ("lat_a", "lon_a", "lat_b", "lon_b")))
    near = with_touching_cells(side("a")).join(side("b"), ["x", "y", "z"]).select("id_a", "id_b", "n_b", apart.alias("apart")).where(F.col("apart") <= within_m)
    near = stored(near, "near-places")

    cores = stored(near.groupBy("id_a").agg(F.sum("n_b").alias("around")).where(F.col("around") >= least).select(F.col("id_a").alias("core")), "cores")
    reached = near.join(cores, F.col("id_b") == F.col("core")).drop("core")
    links = reached.join(cores, F.col("id_a") == F.col("core"), "left_semi").select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
    roots = cores.join(connected_components(links), F.col("core") == F.col("node"), "left").select("core", F.coalesce("root", "core").alias("cluster"))
    # A core is its own nearest core.
    nearest = reached.groupBy("id_a").agg(F.min(F.struct("apart", "id_b")).alias("to")).select(F.col("id_a").alias("id"), F.col("to.id_b").alias("core"))
    members = places.join(nearest, "id").join(roots, "core")
    mean = lambda c: (F.sum(F.col(c) * F.col("n")) / F.sum("n")).alias(c)
    return members.groupBy(F.col("cluster").alias("id")).agg(F.sum("n").alias("members"), mean("lat"), mean("lon"))
