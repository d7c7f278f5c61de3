"""Named queries over a directory of landed tables, each a function of `(spark, data_dir)`.

Queries that write tables get a new output directory under `spark.checkpoint.dir`. Queries that can
be expressed in SQL have an equivalent DuckDB constant next to them, and the tests compare the two.
"""
