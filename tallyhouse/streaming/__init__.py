"""Structured Streaming jobs.

Each job takes a source stream, a target and a ``StreamRun``, and returns the started query.
"""
