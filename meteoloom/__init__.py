"""meteoloom: daily weather series for many locations, as Spark DataFrame jobs.

The package turns saved weather-API responses into a raw daily table, upserts
load batches into it, cleans it into one staged row per location and day,
derives rolling metrics and a per-location summary, checks the results and
keeps a type-2 history of forecast revisions.

Layout:

* ``schemas``    -- fixed schemas of every table.
* ``functions``  -- column expressions (rounding, keys, predicates).
* ``sources``    -- reading tables and payloads, publishing, extracts.
* ``operators``  -- DataFrame -> DataFrame building blocks.
* ``plans``      -- end-to-end jobs over a folder of input tables.
* ``streaming``  -- Structured Streaming versions of the load jobs.
"""

__all__ = ["schemas", "functions", "sources", "operators", "plans", "streaming"]
