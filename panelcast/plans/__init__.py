"""Batch jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write output also take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each module has a companion ``<module>_sql`` containing the equivalent
DuckDB reference queries that the jobs are tested against.
"""
