"""mercurio: a PySpark engine for daily commercial reporting.

Turns raw commercial loads (relational snapshots, landed order-API responses and
captured competitor price pages) into typed staging tables, keyed state, type 2
customer history, a daily commercial-health mart and data-quality checks.

Subpackages:

- ``functions``: column expressions (typing, parsing, labels, rounding) and the
  small per-page HTML helper used inside Arrow batches.
- ``sources``: table readers, landing writers, raw partition loads, JDBC reads
  and the API envelope flattener.
- ``operators``: joins, aggregates, dedup, keyed state, SCD2, checks,
  fingerprints, profiles and the price-page extraction job.
- ``plans``: the models users call (staging, dimensions, facts, marts), the
  multi-load runs and the daily batch.
- ``streaming``: Structured Streaming versions of the API upsert, the quote
  history and the request statistics.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
