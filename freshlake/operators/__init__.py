"""DataFrame -> DataFrame operators.

- ``snapshots``: promote envelopes, flatten entities, history, current state, snapshot checks.
- ``upsert``: merge a source into a current-state table as a join.
- ``current``: named current-state refreshes from history.
- ``directory``: cleanse listing records, per-day key checks, accepted records, latest per id.
- ``reports``: counts and country-by-category crosstabs.
- ``checks``: key, row-count and reconciliation checks.
- ``metrics``: per-load updated / inserted / untouched counts.
- ``landing``: page plans and bounded-size landing files.
- ``retention``: expired landing files by the date in their names.
- ``running``: prefix aggregates without a single-task window.
- ``joins``: joins with a side that is small by its measured size or by its nature.
"""
