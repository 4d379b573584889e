"""larder: retail data-quality and analytics jobs on Spark DataFrames.

The package turns raw retail feeds (till baskets, delivery notes and
replenishment orders) into validated, enriched and aggregated tables, keeps
type-2 history of master data loaded from spreadsheets, and derives daily
profit, inventory movements and sales analytics.

Layout:

* ``functions``  - column expressions (parsing, date categories, rules text).
* ``operators``  - reusable DataFrame operators (SCD2, rule tagging,
  expectation counts, point-in-time lookups, layout).
* ``sources``    - readers and writers (feed files, tables, JDBC, workbooks).
* ``plans``      - the datasets of each feed and the cross-feed reports.
* ``streaming``  - incremental runners built on Structured Streaming.
* ``jobs``       - one callable per published report, taking a session and
  the folder that holds the input tables.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
