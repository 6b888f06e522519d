"""Warehouse modelling and product analytics on Apache Spark.

The packages build on each other in this order:

* ``functions``: column expressions.
* ``sources``: readers and writers for files, tables, topics and databases.
* ``operators``: DataFrame transformations parameterized by column name.
* ``jobs`` and ``streaming``: warehouse table definitions, load jobs and reports.
* ``plans``: predefined pipelines that run those jobs on a directory of raw tables.
"""
