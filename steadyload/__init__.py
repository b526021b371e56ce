"""steadyload: batch table loads that are safe to run again.

A retry, a double trigger or a backfill must leave a table exactly as one
run would. The package offers the Spark building blocks for that:

* ``operators`` - table setup, the write modes (append, static, dynamic and
  named partition overwrite), the keyed merge, and the checks that prove a
  load repeatable (multiset diffs, fingerprints, duplicate audits).
* ``functions`` - column expressions shared by the jobs: input rules, key
  normalisation, dated keys, row orderings.
* ``sources`` - readers that enforce the order feed's declared schema.
* ``plans`` - the jobs themselves: daily load, range backfill, fixes,
  feed and run-log analytics, each a function of ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming versions of the feed upsert,
  per-day counts, version de-duplication and failure alerts.

Everything runs as DataFrame / Spark SQL plans on Parquet tables; only
counts and lists of partition values ever reach the Spark driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "workspace"]
