"""Predefined queries: each takes ``(spark, data_dir)`` and runs with the default parameters.

``data_dir`` is a landing directory. Queries that write output use a new directory under the
session's ``spark.checkpoint.dir``; call the job directly to choose the output path.
"""
