"""Named queries over a directory of tables.

Each query takes ``(spark, data_dir)``, applies operators to tables and returns a DataFrame. Queries
that write output use a new directory under ``spark.checkpoint.dir``. A ``*_SQL`` constant next to a
query is its DuckDB reference implementation, not designed to scale; the tests compare the two.
"""
