"""Entry points for running each job and report on a directory of exported tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output use a new
directory under ``spark.checkpoint.dir``. Each module's ``_sql`` counterpart provides reference
implementations in DuckDB SQL where possible, and the tests compare their results.
"""
