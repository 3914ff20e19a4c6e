"""Structured Streaming jobs that incrementally maintain output tables.

Each job is a class with `follow(landing)` to start it and `read()` to get its result. The jobs
accept arbitrarily late data, so a watermark could never evict any state. Unbounded state is
therefore stored in the output tables, which commit each batch ID exactly once.
"""
