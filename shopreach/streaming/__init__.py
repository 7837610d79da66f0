"""Streaming jobs that keep stored results exact despite late, duplicate or out-of-order exports.

The jobs do not use watermarks because they must never drop rows. Per-client, per-contact and per-favourite
state is kept in Spark's state store. Per-event state is kept in tables and read only for the days affected
by a micro-batch.
"""
