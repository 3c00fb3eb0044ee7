"""freshlake: Spark jobs that turn polled JSON feed snapshots and paged directory listings into
history, current-state and report tables.

Subpackages:

- ``functions``: column expressions (text cleansing, flag parsing, epoch and path dates).
- ``operators``: DataFrame -> DataFrame building blocks (snapshot promotion, flattening,
  upsert, checks, crosstab reports, retention).
- ``sources``: readers, landing writers, table sinks, catalog setup and the run log.
- ``plans``: end-to-end jobs and the named queries built from the operators.
- ``streaming``: Structured Streaming ingestion and current-state maintenance.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
