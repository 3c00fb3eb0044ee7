"""Exact nearest neighbours of binary codes by Hamming distance.

Codes of 64 bits are cut into segments, and an index lists the codes under each of their segment values.
A search looks up the query's segments as they are, then all values one bit away, two bits away and so
on, each time by a join with the index. After radius r, every code closer than segments * (r + 1) bits has
been met, since one of its segments must lie within r bits. Once the kth best distance found is below
that, the query's result is proven complete; only the other queries go on to the next radius.

A segment has about as many values as there are codes, so the most remote query meets each code a few times
at most. Equal codes are merged before the search, so a vector that occurs a million times is one entry.

Defined results: neighbours are ranked by distance, then id; a row is no neighbour of itself. Null
vectors have no code: they are neither searched nor found. A null value sets no bit, a NaN value sets one. Vectors
of more than 64 values are an error. Rows that share an id count as one, with the smallest of their codes.
Rows without an id are left out.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freshlake.session import stored


NEIGHBOURS = 10

CODE_BITS = 64

#: Fewest bits of a segment; small tables have short ones.
LEAST_WIDTH = 4


def sign_code(vector: Column) -> Column:
    """Code of a vector of up to 64 dimensions: bit i says whether value i is above zero (NaN is)."""
    bits = F.transform(vector, lambda x, i: F.when(x > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long")))
    code = F.aggregate(bits, F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))
    too_long = F.raise_error(F.lit(f"a vector has more than {CODE_BITS} values")).cast("long")
    return F.when(F.size(vector) > CODE_BITS, too_long).when(vector.isNotNull(), code)


def segments_for(codes: int) -> list[tuple[int, int]]:
    """First bit and width of each segment, for a table of so many codes."""
    n = -(-CODE_BITS // max(LEAST_WIDTH, codes.bit_length() - 1))
    starts = [CODE_BITS * s // n for s in range(n + 1)]
    return [(a, b - a) for a, b in zip(starts, starts[1:])]


def _segment(code: Column, start: int, width: int) -> Column:
    return F.shiftrightunsigned(code, start).bitwiseAND(F.lit((1 << width) - 1))


def _filed(codes: DataFrame, segments: list[tuple[int, int]]) -> DataFrame:
    """``codes`` under each of their segment values: adds ``segment`` and ``value``."""
    values = [F.struct(F.lit(s).alias("segment"), _segment(F.col("code"), *cut).alias("value")) for s, cut in enumerate(segments)]
    return codes.select("*", F.inline(F.array(*values)))


def _probes(asked: DataFrame, segments: list[tuple[int, int]], radii: range) -> DataFrame:
    """The segment values so many bits (``radius``) away from those of each query."""
    flips = lambda width: F.lit([sum(1 << b for b in bits) for radius in radii for bits in combinations(range(width), radius)] or None)
    by_width = {width: F.coalesce(flips(width), F.array()).cast("array<long>") for _, width in segments}
    parts = [F.struct(F.lit(s).alias("segment"), _segment(F.col("query"), *cut).alias("own"), by_width[cut[1]].alias("flips")) for s, cut in enumerate(segments)]
    cuts = asked.select("*", F.inline(F.array(*parts)))
    return cuts.select(*asked.columns, "segment", "own", F.explode("flips").alias("flip")).select(
        *asked.columns, "segment", F.col("own").bitwiseXOR(F.col("flip")).alias("value"), F.bit_count("flip").alias("radius"))


def _first_met(segments: list[tuple[int, int]]) -> Column:
    """Whether a pair is met at this segment and radius for the first time: no segment is nearer, and none
    before this one as near."""
    apart = F.col("query").bitwiseXOR(F.col("code"))
    nearer = [F.bit_count(_segment(apart, *cut)) < F.col("radius") + (F.col("segment") > s).cast("int") for s, cut in enumerate(segments)]
    own = [F.col("segment") == s for s in range(len(segments))]
    met_before = F.lit(False)
    for here, near in zip(own, nearer, strict=True):
        met_before = met_before | (~here & near)
    return ~met_before


def _met(asked: DataFrame, index: DataFrame, segments: list[tuple[int, int]], radii: range) -> DataFrame:
    """The pairs of a query and a code that are met first at these ``radii``.

    Spark takes the probes for as few as the queries they come from and would broadcast them, though a query
    has thousands; the hint keeps them off the driver."""
    return _probes(asked, segments, radii).hint("merge").join(index, ["segment", "value"]).where(_first_met(segments))


def nearest_distinct(held: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """For each distinct ``query`` of ``asked`` the ``k`` nearest of the distinct codes ``held`` (``code`` and
    ``first_id``, which breaks ties): ``query``, ``code``, ``first_id`` and ``distance``."""
    n = held.count()
    segments, k = segments_for(n), min(k, n)
    index = stored(_filed(held.select("code", "first_id"), segments), "segment-index")
    columns = ["query", "code", "first_id", "distance"]
    rank = F.row_number().over(Window.partitionBy("query").orderBy("distance", "first_id"))
    asked = asked.select("query", F.lit(CODE_BITS).alias("reach"))  # codes beyond a query's reach can't be among its best
    found, done = None, []
    for radius in range(1, max(width for _, width in segments) + 1):
        radii = range(0 if radius == 1 else radius, radius + 1)  # the first join looks up values as they are, too
        met = _met(asked, index, segments, radii)
        near = met.withColumn("distance", F.bit_count(F.col("query").bitwiseXOR(F.col("code")))).where("distance <= reach").select(*columns)
        if found is not None:
            near = near.unionByName(found)
        best = stored(near.withColumn("rank", rank).where(F.col("rank") <= k), "nearest-codes")
        # Full lists tell how far a query still has to look.
        reach = best.where(F.col("rank") == k).select("query", F.col("distance").alias("reach"))
        proven = reach.where(F.col("reach") < len(segments) * (radius + 1)).select("query")
        done.append(best.join(proven, "query", "left_semi").select(*columns))
        found = best.join(proven, "query", "left_anti").select(*columns)
        asked = asked.select("query").join(proven, "query", "left_anti").join(reach, "query", "left").select("query", F.coalesce("reach", F.lit(CODE_BITS)).alias("reach"))
        asked = stored(asked, "unproven-queries")
        if asked.isEmpty():
            break
    else:
        done.append(found)  # every code was met
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest ids of each query: ``query_id``, ``rank`` (from 1), ``neighbour_id``, ``distance``.

    Both tables have ``id`` and ``code`` (long); queries are found among the codes like all others.
    """
    one_each = lambda df: df.where("id IS NOT NULL AND code IS NOT NULL").groupBy("id").agg(F.min("code").alias("code"))
    codes, queries = stored(one_each(codes), "codes"), stored(one_each(queries), "query-codes")
    # k + 1 ids of each code are enough: one of them may be the query itself.
    first = codes.withColumn("r", F.row_number().over(Window.partitionBy("code").orderBy("id"))).where(F.col("r") <= k + 1)
    held = stored(first.groupBy("code").agg(F.min("id").alias("first_id"), F.sort_array(F.collect_list("id")).alias("ids")), "distinct-codes")
    asked = stored(queries.select(F.col("code").alias("query")).distinct(), "distinct-queries")
    met = nearest_distinct(held, asked, k + 1)

    ranked = lambda by: F.row_number().over(Window.partitionBy(by).orderBy("distance", "neighbour_id"))
    near = met.join(held.select("code", "ids"), "code").select("query", "distance", F.explode("ids").alias("neighbour_id"))
    near = near.withColumn("r", ranked("query")).where(F.col("r") <= k + 1)
    lists = near.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("distance", "neighbour_id"))).alias("near"))
    others = F.slice(F.filter("near", lambda x: x["neighbour_id"] != F.col("id")), 1, k)
    out = queries.join(lists, F.col("code") == F.col("query")).select("id", F.posexplode(others).alias("at", "n"))
    return out.select(F.col("id").alias("query_id"), (F.col("at") + 1).alias("rank"), "n.neighbour_id", "n.distance")


#: Every row whose id is divisible by this is a query.
QUERY_STEP = 50


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest neighbours among all rows of the ``embeddings`` table by sign codes."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    codes = vectors.select(F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code"))
    return nearest_codes(codes, codes.where(F.col("id") % QUERY_STEP == 0))
