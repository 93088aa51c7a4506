"""Batch jobs that read input tables, apply the operators and write any output tables.

Every job is called as `job(spark, data_dir)` and returns its result as a DataFrame. Jobs that
write tables also take `output`, a directory or a `Workspace`. By default they write to a new
directory under `spark.checkpoint.dir`. All other options are keyword arguments.

Modules ending in `_sql` contain equivalent queries in plain DuckDB SQL. They serve as readable
reference implementations, and the tests compare the jobs against them.
"""
