"""Jobs and reports as functions of `(spark, folder)`, where `folder` holds the five input tables.

Jobs that write output use a new directory under the session's checkpoint directory and return the
data read back from it, so no query modifies its input. For queries with exact results, companion
`*_sql.py` modules provide DuckDB reference SQL that the tests compare with the Spark output.
"""
