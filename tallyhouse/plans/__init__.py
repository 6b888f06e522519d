"""Job entry points: each plan takes ``(spark, data_dir)`` and returns its result.

Plans that depend on a day, season or year accept it as an optional third argument. Plans that
maintain tables write to a scratch warehouse and read their result back from it.

Each module has a companion ``<module>_sql`` with DuckDB reference queries for the default
periods, named after their plans in uppercase. They are used in tests and favour clarity over speed.
"""
