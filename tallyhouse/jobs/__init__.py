"""Warehouse table definitions, batch load jobs and reports.

Load jobs take a ``Warehouse``, their input data and the period to load. A ``seed`` builds one
snapshot from the full history, a ``backfill`` builds every snapshot, and an ``advance`` builds one
incrementally from the previous snapshot and the current period's rows. All loads are idempotent.
"""
