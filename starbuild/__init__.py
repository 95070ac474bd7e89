"""starbuild: dimensional loading of a flat sales feed on Spark.

The package turns a landed sales feed (21 text columns per line, one batch per
load date) into a star model: ten versioned (SCD Type 2) dimensions, a calendar
and a sales fact table, with data-quality audits returned as DataFrames.

Layout:

* ``functions``  column expressions (trimming, typing, calendar parts)
* ``sources``    readers for the landed feed and for staged CSV text
* ``operators``  generic DataFrame operators: members, SCD2, keys, facts, audits
* ``plans``      the sales model specs, the batch load with snapshots, reports
* ``streaming``  Structured Streaming versions of landing and batch application
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
