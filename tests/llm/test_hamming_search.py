import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from freshlake.llm import hamming_search as hs


def slow_nearest(rows, queries, k):
    out = []
    for q in queries:
        near = sorted(((rows[q] ^ c) & (2**64 - 1)).bit_count() * 10**9 + i for i, c in rows.items() if i != q)[:k]
        out += [(q, r + 1, n % 10**9, n // 10**9) for r, n in enumerate(near)]
    return sorted(out)


def codes(n, seed=1):
    """Made-up codes: clusters, copies of one code and unrelated ones, as signed numbers."""
    rng = random.Random(seed)
    centres = [rng.getrandbits(64) for _ in range(8)]
    kinds = [lambda: centres[0], lambda: rng.getrandbits(64), lambda: rng.choice(centres) ^ sum(1 << b for b in rng.sample(range(64), 6))]
    return [int(np.uint64(rng.choice(kinds)()).astype(np.int64)) for _ in range(n)]


def test_neighbours_equal_brute_force(spark):
    for n, k in ((1, 3), (12, 20), (700, 5), (5000, 7)):
        rows = dict(enumerate(codes(n)))
        table = spark.createDataFrame([(i, c, "x") for i, c in rows.items()] + [(0, rows[0], "x"), (None, 5, "x"), (9000, None, "x")], "id long, code long, query string")
        want = slow_nearest(rows, [i for i in rows if i % 50 == 0], k)
        assert sorted(map(tuple, hs.nearest_codes(table, table.where("id % 50 = 0"), k).collect())) == want


def test_remote_queries_are_searched_to_the_end(spark):
    """Codes with few bits set, and one query with all of them."""
    rows = {i: 1 << i for i in range(60)} | {60: -1}
    table = spark.createDataFrame(list(rows.items()), "id long, code long")
    got = hs.nearest_codes(table, table.where("id = 60"), 4)
    assert sorted(map(tuple, got.collect())) == slow_nearest(rows, [60], 4)


def test_probes_are_not_broadcast(spark):
    """A few queries have many probes, which must not pass through the driver."""
    segments = hs.segments_for(1000)
    index = hs._filed(spark.createDataFrame([(5, 1)], "code long, first_id long"), segments)
    asked = spark.range(3).select(F.col("id").alias("query"), F.lit(64).alias("reach"))
    plan = hs._met(asked, index, segments, range(2, 3))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_empty_tables(spark):
    table = spark.createDataFrame([(1, 5)], "id long, code long")
    assert hs.nearest_codes(table.limit(0), table.limit(0)).count() == 0
    assert hs.nearest_codes(table, table.limit(0)).count() == 0
    assert hs.nearest_codes(table.limit(0), table).count() == 0


def test_segments_cover_all_bits():
    for n in (0, 1, 100, 10**5, 10**9):
        cuts = hs.segments_for(n)
        assert cuts[0][0] == 0 and all(a + w == b for (a, w), (b, _) in zip(cuts, cuts[1:])) and sum(cuts[-1]) == 64


def test_sign_codes(spark):
    rows = [([0.5, -1.0, 0.0, 2.0],), ([],), (None,), ([1.0] * 64,)]
    got = spark.createDataFrame(rows, "v array<float>").select(hs.sign_code(F.col("v"))).collect()
    assert [r[0] for r in got] == [0b1001, 0, None, -1]
    with pytest.raises(Exception, match="more than 64 values"):
        spark.createDataFrame([([1.0] * 65,)], "v array<float>").select(hs.sign_code(F.col("v"))).collect()
