"""Predefined queries over a collection's tables. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that persist data write to a new directory under `spark.checkpoint.dir`. Queries that run
inference use the models that need no pretrained weights. The `*_sql` modules provide equivalent
DuckDB SQL as an independent reference for validating the results.
"""
