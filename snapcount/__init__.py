"""snapcount: Spark jobs for periodic snapshots of cumulative counters.

A snapshot row records an entity's running totals (views, likes, comments of a
video; views, subscribers, video count of a channel) at the moment it was
polled.  The package turns API payloads and landed files into typed tables,
repairs missing values, derives per-poll changes and engagement rates, loads
the results, and answers the timeline, top-k and trend questions behind a
dashboard -- in batch and incrementally with Structured Streaming.

Subpackages:
    sources    -- table readers, CSV/JDBC/Parquet sinks, API fetch
    functions  -- column expressions (UTC time grains, rates, counter parsing)
    operators  -- DataFrame -> DataFrame building blocks (fills, changes, top-k)
    plans      -- whole jobs over a folder of tables
    streaming  -- incremental and streaming forms of the jobs
"""

__all__ = ["schemas", "session"]
