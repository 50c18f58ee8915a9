"""Structured Streaming jobs that incrementally update tables from a feed.

Each micro-batch is published as one release of the output, containing both the results and the job's
state. Every step is idempotent and orders changes by ``seq`` itself, so batch boundaries, restarts,
duplicates and late-arriving rows do not affect the result. There is no watermark, because a backdated
call must never be dropped.

State is kept in tables rather than Spark's state store, which would send all rows of a catch-all
enrollment (a hot key) to a single task and, without a watermark, could never evict state.
"""
