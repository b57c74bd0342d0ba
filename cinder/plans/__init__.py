"""Named queries: each binds operators to the tables it reads.

Every query function takes ``(spark, folder)``, where ``folder`` holds one
Parquet table per name, and returns a DataFrame without running it. Where
SQL can state the result exactly, the reference SQL sits next to the query
as a module-level constant; the tests compare the two with DuckDB.
"""
