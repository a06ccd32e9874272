"""Named reports over a folder of Parquet tables, each a function of ``(spark, folder)``.

Each module has a companion ``<module>_sql`` with equivalent DuckDB queries for the tests.
"""
