"""Query functions that compute each library result from a Spark session and a directory of input tables.

These are for ad hoc analysis and trial runs, and require no prior build. Queries that write output
take an `out_dir`, which defaults to a new directory under `spark.checkpoint.dir`. The `sql` directory
holds a DuckDB reference query for each exact result, which the tests compare against.
"""
