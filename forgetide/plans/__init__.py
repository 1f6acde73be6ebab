"""Named queries over a stored copy of the feed.

Each query is a function of ``(spark, data_dir)`` that composes operators and jobs with their standard
settings. Queries that write output use a new directory on shared storage and return the data read back from it.

If a query can be expressed in SQL, it is followed by a constant holding the equivalent DuckDB SQL. This
reference SQL is written for clarity rather than scale, and the tests compare the query's result against it.
"""
