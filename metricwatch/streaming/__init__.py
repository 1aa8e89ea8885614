"""Structured Streaming jobs.

Every job returns a ``DataStreamWriter``, so the caller sets the trigger and starts the query.
"""
