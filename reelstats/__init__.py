"""reelstats: video-channel engagement analytics on Apache Spark.

The package turns landed video-API responses and raw video records into typed,
deduplicated video tables, engagement metrics, rankings and quality reports.

Layout:

- ``functions``: column expressions (strict typing, engagement rate, path parsing).
- ``sources``: readers and writers (tables, raw JSON zone, landed files, catalog, JDBC).
- ``operators``: ``DataFrame -> DataFrame`` building blocks.
- ``plans``: jobs that read the tables of a folder and compose the operators.
- ``streaming``: Structured Streaming and incremental jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
