"""Structured Streaming jobs: change logs, requests and landing folders.

Each job reads a folder of arriving files with ``readStream`` and a
checkpoint, so a restart resumes after the last committed micro-batch.
Sinks are written from ``foreachBatch`` in an idempotent way: append
sinks overwrite their own ``batch=<id>`` folder, and maintained tables are
versioned with the batch id, so a batch replayed after a crash is applied
once.
"""
