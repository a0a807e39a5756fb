"""tablewright: Spark-native cleaning, exploration and reporting jobs for large tables.

The library is organised in layers:

* ``functions``  -- column expressions (number parsing from text, safe ratios,
  address splitting, calendar parts).  Pure ``Column -> Column`` helpers.
* ``operators``  -- reusable ``DataFrame -> DataFrame`` transforms (filters,
  projections, grouped maxima, running totals, peer filling, de-duplication,
  top-k, sketches).
* ``sources``    -- declared schemas, typed ingestion of raw exports, snapshot
  writes, report exports and view publishing.
* ``plans``      -- the three workflows composed from operators: the epidemic
  panel exploration, the property-sale cleaning and the retail reports.
* ``streaming``  -- Structured Streaming and incremental-merge versions of the
  jobs that must stay current while new rows arrive.
* ``jobs``       -- entry points taking ``(spark, data_dir)`` that read the
  raw tables from a folder and run one job each.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
