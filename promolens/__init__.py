"""promolens: marketing-campaign measurement on Apache Spark.

The library turns raw campaign folders (a template plus send lists) into a
resolved audience, measures each member's behaviour over cumulative date
windows, rolls it up by test cell and responder class, and formats the KPIs
as a report.  Every step is a function from DataFrames to DataFrames, so a
whole batch of campaigns runs as one lazy Spark plan.

Subpackages:

- ``sources``   reading campaign files, templates, send lists and warehouse
                tables; CSV and Parquet sinks.
- ``functions`` column-level helpers (local dates, week gaps, JSON fields,
                report text formats).
- ``operators`` the relational building blocks: identity resolution,
                periods, features, responder labels, rollups, KPIs,
                analytics, approximate and graph jobs, propensity models.
- ``plans``     end-to-end jobs (ingest, metrics, report, batch) and the
                query entry points that take ``(spark, tables_root)``.
- ``streaming`` Structured Streaming jobs over the tracking tables.
"""

__version__ = "0.1.0"
