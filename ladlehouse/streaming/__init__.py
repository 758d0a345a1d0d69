"""Structured Streaming versions of the loads.

The streams use no watermarks, because late data is always accepted: state is stored in the warehouse tables, and
each micro-batch is merged into them idempotently.
"""
