"""Named queries that run each job, report and model against the tables in a data directory.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Streaming queries
replay a stored topic through the production job and return its output from a scratch directory.

Where a result can be expressed in SQL, a ``*_SQL`` constant next to the query holds a DuckDB
reference implementation, written for clarity rather than scale. The tests compare the two.
"""
