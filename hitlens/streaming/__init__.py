"""Structured Streaming jobs that keep the result tables current.

All jobs share the batch transforms.  Each micro-batch is written to its
own ``batch_id=N`` folder by ``foreachBatch``: a replayed batch after a
restart overwrites the same folder, so output is idempotent, and readers
resolve the latest write per key (``max_by`` over batch ids).
"""
