"""Every job as one call ``(spark, data_dir) -> DataFrame`` over a directory of Parquet inputs.

Intended for notebooks and ad hoc analysis: each query starts from the raw tables and writes only to
a temporary workspace. Scheduled jobs should use ``shelfcast.plans`` with a persistent workspace.
"""
