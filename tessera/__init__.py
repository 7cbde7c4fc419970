"""tessera: batch and streaming data jobs on Spark DataFrames.

Two families of jobs live here:

* dataflow transforms over text and keyed records (tokenising, word and
  character counts, co-grouping, mergeable aggregates, unions, routing to
  tagged outputs, per-row user functions);
* table operations (typed loads from CSV and newline-delimited JSON feeds,
  idempotent appends, hourly and integer-range partitioned tables,
  clustered tables, copies and moves, nested records, time-zone-aware
  partition filters and parameterised SQL).

Everything is expressed with the DataFrame API so Catalyst can prune
columns, push filters into the Parquet scans and pick the physical plan.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
