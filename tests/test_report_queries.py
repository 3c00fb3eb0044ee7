"""The crosstab queries against a brute-force count in Python over the reference SQL's history."""

import os
from collections import Counter, defaultdict

import pytest

from freshlake.plans import directory
from oracle import duckdb_rows


def brute_force(rows, latest_only):
    if not rows:
        return ["country", "Total", "dat_ref_carga"], []
    newest = max(r["date_ref_carga"] for r in rows)
    if latest_only:
        rows = [r for r in rows if r["date_ref_carga"] == newest]
    types = sorted({r["brewery_type"] for r in rows if r["brewery_type"] is not None})
    if any(r["brewery_type"] is None for r in rows):
        types.append(None)
    cells = defaultdict(Counter)
    for r in rows:
        cells[r["country"]][r["brewery_type"]] += 1
    table = []
    for country, counts in cells.items():
        table.append((country, sum(counts.values()), *[counts.get(t, 0) for t in types], newest))
    table.sort(key=lambda t: (-t[1], t[0] is None, t[0] or ""))
    names = ["country", "Total"] + ["null" if t is None else t for t in types] + ["dat_ref_carga"]
    return names, table


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("latest_only", [True, False])
def test_crosstab_matches_brute_force(spark, data_root, folder, latest_only):
    tables_dir = os.path.join(data_root, folder)
    cols, rows = duckdb_rows(tables_dir, directory.DIRECTORY_HISTORY_SQL)
    names, want = brute_force([dict(zip(cols, r)) for r in rows], latest_only)
    query = directory.directory_type_report if latest_only else directory.country_type_crosstab_history
    got = query(spark, tables_dir)
    assert got.columns == names
    # Order matters here: largest total first, then country with null last.
    assert [tuple(r) for r in got.collect()] == want
