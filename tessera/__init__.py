"""tessera: claims, campaign, quality, workload, churn and fraud analytics as Spark jobs.

Every operator is a plain ``DataFrame -> DataFrame`` function built from the
DataFrame API, so Catalyst prunes columns, pushes filters to the Parquet scan
and picks join strategies.  Jobs that take ``(spark, tables_dir)`` read the
raw tables from ``tables_dir`` and return one result DataFrame.
"""

__version__ = "0.1.0"
